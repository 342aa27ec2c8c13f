"""UTC instants: parsing, formatting, days and hours.

Everything here is computed from epoch values, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 UTC instant: YYYY-MM-DDTHH:MM:SS, optional fraction, then Z.
ISO_INSTANT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?Z\\z"


def epoch() -> Column:
    """1970-01-01T00:00:00Z as a timestamp."""
    return F.timestamp_seconds(F.lit(0))


def parse_instant_millis(text: Column) -> Column:
    """Timestamp for ISO-8601 UTC text, cut to milliseconds; null if invalid.

    The shape is checked first (Spark would also accept a bare date); the
    calendar fields are then validated by a strict parse, so month 13 or
    hour 99 give null. Fraction digits past the third are dropped.
    """
    seconds = F.try_to_timestamp(F.concat(F.substring(text, 1, 19), F.lit("Z")),
                                 F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    fraction = F.regexp_extract(text, "\\.([0-9]+)Z", 1)
    millis = F.rpad(F.substring(fraction, 1, 3), 3, "0").cast("long")
    parsed = F.timestamp_millis(F.unix_millis(seconds) + millis)
    return F.when(text.rlike(ISO_INSTANT), parsed)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3600)


def utc_midnight_after(day: Column) -> Column:
    """The instant at the end of a UTC day (the next midnight)."""
    return F.timestamp_seconds((F.unix_date(day).cast("long") + 1) * 86_400)


def format_instant(ts: Column) -> Column:
    """ISO-8601 UTC text of a millisecond instant, as ``Instant.toString`` writes it.

    ``yyyy-MM-ddTHH:mm:ss``, then ``.SSS`` only when the milliseconds are not
    zero, then ``Z``.
    """
    ms = F.unix_millis(ts)
    secs = F.floor(ms / 1000)
    milli = (ms - secs * 1000).cast("int")
    sod = (secs - F.floor(secs / 86_400) * 86_400).cast("int")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_day(ts), "yyyy-MM-dd"), F.lit("T"),
        two(F.floor(sod / 3600)), F.lit(":"), two(F.floor(sod / 60) % 60), F.lit(":"),
        two(sod % 60),
        F.when(milli != 0, F.concat(F.lit("."), F.lpad(milli.cast("string"), 3, "0")))
         .otherwise(F.lit("")),
        F.lit("Z"))
