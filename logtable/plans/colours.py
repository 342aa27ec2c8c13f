"""Favourite colours: votes re-keyed by user, a user-colour table, and counts
per colour that fall again when a user changes colour.

Counting the *current* colour of each user needs retraction: when a user's
colour changes, the old colour loses one and the new one gains one. These jobs
express the user-colour table's updates as signed rows ``(sub, colour,
weight)`` and sum them, so a colour that empties stays with count 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtable.functions import DEFAULT_COLOURS, parse_vote, utc_day, utc_hour_start
from logtable.operators.records import drop_copies
from logtable.operators.scan import neighbour_value, running_aggregates, time_bucket
from logtable.operators.tables import latest_per_key
from logtable.sources.logs import LOG_ORDER, read_table

VOTES = "vote_records"

# The span the daily report covers: 28 UTC days from 2026-05-01.
SPAN_START = dt.date(2026, 5, 1)
SPAN_DAYS = 28


def parsed_votes(spark: SparkSession, base_dir: str,
                 colours: tuple[str, ...] = DEFAULT_COLOURS) -> DataFrame:
    """De-duplicated votes with user, colour and reject reason."""
    raw = drop_copies(read_table(spark, base_dir, VOTES).select(
        "topic_partition", "record_offset", "record_ts", "value"))
    return raw.select("topic_partition", "record_offset", "record_ts",
                      parse_vote(F.col("value"), colours).alias("v")).select(
        "topic_partition", "record_offset", "record_ts", "v.user", "v.colour", "v.reason")


def accepted_votes(spark: SparkSession, base_dir: str,
                   colours: tuple[str, ...] = DEFAULT_COLOURS) -> DataFrame:
    """Accepted votes: topic_partition, record_offset, record_ts, user, colour."""
    return parsed_votes(spark, base_dir, colours).where(F.col("reason").isNull()).drop("reason")


def vote_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vote split into user and colour, or with the reason it is rejected."""
    return parsed_votes(spark, base_dir).select(
        "topic_partition", "record_offset", "user", "colour", "reason")


def vote_reject_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected votes per UTC arrival day and reason, for watching the vote quarantine."""
    rejected = parsed_votes(spark, base_dir).where(F.col("reason").isNotNull())
    return rejected.groupBy(utc_day(F.col("record_ts")).alias("day"), "reason") \
        .agg(F.count("*").alias("records"))


def user_colours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged user-colour table: user, colour of the latest accepted vote, updated_ts."""
    latest = latest_per_key(accepted_votes(spark, base_dir), ["user"], ["colour", "record_ts"])
    return latest.select("user", "colour", F.col("record_ts").alias("updated_ts"))


def favourite_colour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per colour by their latest accepted vote; colours ever voted stay, at 0.

    One pass per user collects the current colour and the (allow-list sized)
    set of colours voted; each set element becomes a row weighted 1 for the
    current colour and 0 otherwise. Both aggregations combine map-side, so bot
    users and the three colours never pile up in one task.
    """
    per_user = accepted_votes(spark, base_dir).groupBy("user").agg(
        F.max_by("colour", F.struct(*LOG_ORDER)).alias("current"),
        F.collect_set("colour").alias("voted"))
    rows = per_user.select(F.explode("voted").alias("colour"), "current")
    return rows.groupBy("colour").agg(
        F.sum((F.col("colour") == F.col("current")).cast("long")).alias("count"))


def retraction_rows(accepted: DataFrame, bucket_seconds: int = 60, keep: Sequence[str] = ()) -> DataFrame:
    """Signed rows for the user-colour table's updates.

    With ``old`` the user's previous accepted colour: a first vote gives
    (1, new, +1); a changed colour gives (0, old, -1) and (1, new, +1); the
    same colour again gives (1, new, 0). Keeps record_ts for later windows, and
    the columns named in ``keep``.
    The previous colour comes from a two-level scan, so a bot user's votes
    spread over many tasks.
    """
    with_old = neighbour_value(accepted, ["user"], LOG_ORDER,
                               time_bucket("record_ts", bucket_seconds), F.col("colour"), "old")
    old, new = F.col("old"), F.col("colour")
    leave = F.when(old.isNotNull() & (old != new),
                   F.struct(F.lit(0).alias("sub"), old.alias("colour"), F.lit(-1).alias("weight")))
    enter = F.struct(F.lit(1).alias("sub"), new.alias("colour"),
                     F.when(old == new, F.lit(0)).otherwise(F.lit(1)).alias("weight"))
    rows = F.filter(F.array(leave, enter), lambda r: r.isNotNull())
    return with_old.select("topic_partition", "record_offset", "record_ts", *keep,
                           F.inline(rows))


def colour_retraction_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """topic_partition, record_offset, sub, colour, weight for every accepted vote."""
    return retraction_rows(accepted_votes(spark, base_dir)).select(
        "topic_partition", "record_offset", F.col("sub").cast("int").alias("sub"), "colour",
        F.col("weight").cast("int").alias("weight"))


def favourite_colour_changelog(spark: SparkSession, base_dir: str,
                               bucket_seconds: int = 60) -> DataFrame:
    """The colour's count of current users right after each signed row.

    Only a handful of colours exist, so a window per colour would run in that
    many tasks; the running sum is a two-level scan over (colour, time bucket).
    """
    rows = retraction_rows(accepted_votes(spark, base_dir), bucket_seconds)
    out = running_aggregates(rows, ["colour"], [*LOG_ORDER, "sub"],
                             time_bucket("record_ts", bucket_seconds),
                             {"count": ("sum", F.col("weight").cast("long"))})
    return out.select("topic_partition", "record_offset", F.col("sub").cast("int").alias("sub"),
                      "colour", F.col("count").cast("long").alias("count"))


def colour_changelog_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coalesced updates: per UTC hour, each colour touched then and its count at hour end."""
    rows = retraction_rows(accepted_votes(spark, base_dir))
    hourly = rows.groupBy(utc_hour_start(F.col("record_ts")).alias("window_start"), "colour") \
        .agg(F.sum("weight").alias("delta"))
    w = Window.partitionBy("colour").orderBy("window_start") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hourly.select("window_start", "colour", F.sum("delta").over(w).cast("long").alias("count"))


def colour_counts_daily(spark: SparkSession, base_dir: str, start: dt.date = SPAN_START,
                        days: int = SPAN_DAYS) -> DataFrame:
    """Colour counts as they stood at the end of each day of the span.

    Votes before the span count toward its first day; later ones are ignored.
    Per colour, days run from the first day it was voted to the span end.
    """
    last = start + dt.timedelta(days=days - 1)
    rows = retraction_rows(accepted_votes(spark, base_dir))
    day = F.greatest(utc_day(F.col("record_ts")), F.lit(start))
    daily = rows.select(day.alias("day"), "colour", "weight").where(F.col("day") <= F.lit(last)) \
        .groupBy("colour", "day").agg(F.sum("weight").alias("delta"))
    firsts = daily.groupBy("colour").agg(F.min("day").alias("first_day"))
    grid = firsts.select("colour", F.explode(F.sequence("first_day", F.lit(last))).alias("day"))
    w = Window.partitionBy("colour").orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(daily, ["colour", "day"], "left").select(
        "day", "colour", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("long").alias("count"))


def colour_switches(spark: SparkSession, base_dir: str, bucket_seconds: int = 60) -> DataFrame:
    """Per voter: accepted votes, switches of colour, and the current colour."""
    acc = accepted_votes(spark, base_dir)
    with_old = neighbour_value(acc, ["user"], LOG_ORDER, time_bucket("record_ts", bucket_seconds),
                               F.col("colour"), "old")
    return with_old.groupBy("user").agg(
        F.count("*").alias("votes"),
        F.count(F.when(F.col("old").isNotNull() & (F.col("old") != F.col("colour")), 1))
         .alias("switches"),
        F.max_by("colour", F.struct(*LOG_ORDER)).alias("colour"))


def colour_vote_latency(spark: SparkSession, base_dir: str, block: int = 65_536) -> DataFrame:
    """How fresh the published colour counts are, per UTC hour of vote arrival.

    A vote is published with the earliest update that covers its offset. Votes and
    updates are merged by offset and scanned from the end of each partition, in
    slices of ``block`` offsets, keeping the earliest time published so far.
    Returns window_start, votes, pending (in no update yet), avg_delay_ms and
    max_delay_ms.
    """
    log = drop_copies(read_table(spark, base_dir, VOTES).select("topic_partition", "record_offset", "record_ts", "value"))
    votes = log.where(parse_vote(F.col("value"))["reason"].isNull()).select(
        "topic_partition", F.col("record_offset").alias("place"), "record_ts", F.lit(None).cast("timestamp").alias("published_ts"))
    # An update covers all offsets below its own, so it comes before the vote at the last of them.
    updates = read_table(spark, base_dir, "colour_updates").select(
        "topic_partition", (F.col("next_offset") - 1).alias("place"), F.lit(None).cast("timestamp").alias("record_ts"), "published_ts")
    found = running_aggregates(
        votes.unionByName(updates), ["topic_partition"], [F.desc("place"), F.desc_nulls_last("published_ts")],
        -F.floor(F.col("place") / block), {"published": ("min", F.col("published_ts"))}).where("record_ts is not null")
    delay = (F.unix_micros("published") - F.unix_micros("record_ts")) / 1000
    return found.groupBy(utc_hour_start(F.col("record_ts")).alias("window_start")).agg(
        F.count("*").alias("votes"), F.count_if(F.col("published").isNull()).alias("pending"),
        F.avg(delay).alias("avg_delay_ms"), F.max(delay).alias("max_delay_ms"))
