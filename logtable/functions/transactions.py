"""Decoding of JSON transaction payloads ``{"name", "amount", "time"}``.

Payloads are parsed once into a VARIANT (JVM-side, typed), which tells a
missing field from an explicit null and a boolean from a string. The payload
``name`` is never read: balances are keyed by the record key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtable.functions.instants import parse_instant_millis

# Reject reasons, in the order they are tested.
BAD_JSON = "bad_json"
MISSING_AMOUNT = "missing_amount"
MISSING_TIME = "missing_time"
BAD_TIME = "bad_time"


def lenient_amount(field: Column) -> Column:
    """Amount as a long: integers as they are, decimals and numeric strings
    truncated toward zero, ``true`` as 1, anything else (null, false, text,
    arrays, objects, out-of-range numbers) as 0."""
    as_decimal = F.try_variant_get(field, "$", "decimal(38,18)")
    return F.coalesce(as_decimal.try_cast("long"), F.lit(0).cast("long"))


def decode_transactions(records: DataFrame, value: str = "value") -> DataFrame:
    """Add amount, event_time and reject_reason, parsing each payload once.

    The payload is parsed in its own projection and the fields are read from
    the parsed value in the next, so the parse is not repeated per field. The
    decoded fields are then produced by a one-row generator: a later filter on
    them (say, ``reject_reason IS NULL``) stays above it instead of being
    pushed down and re-evaluating the parse inside the filter.
    """
    cols = records.columns
    doc = records.select(*cols, F.try_parse_json(F.col(value)).alias("_doc"))
    fields = doc.select(
        *cols, "_doc",
        (F.col("_doc").isNotNull() & F.col(value).rlike("^\\s*\\{")).alias("_is_object"),
        F.variant_get("_doc", "$.amount", "variant").alias("_amount"),
        F.variant_get("_doc", "$.time", "variant").alias("_time"),
        F.try_variant_get("_doc", "$.time", "string").alias("_time_text"))
    timed = fields.select(*cols, "_is_object", "_amount", "_time",
                          parse_instant_millis(F.col("_time_text")).alias("_event_time"))
    reason = (F.when(~F.col("_is_object"), F.lit(BAD_JSON))
              .when(F.col("_amount").isNull(), F.lit(MISSING_AMOUNT))
              .when(F.col("_time").isNull(), F.lit(MISSING_TIME))
              .when(F.col("_event_time").isNull(), F.lit(BAD_TIME)))
    decoded = F.struct(
        F.when(reason.isNull(), lenient_amount(F.col("_amount"))).alias("amount"),
        F.when(reason.isNull(), F.col("_event_time")).alias("event_time"),
        reason.alias("reject_reason"))
    return timed.select(*cols, F.inline(F.array(decoded)))
