"""Record-level clean-up: exported copies, producer retries, null keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtable.sources.logs import LOG_ORDER, RECORD_ID


def drop_copies(records: DataFrame) -> DataFrame:
    """One row per record id (topic_partition, record_offset).

    Copies are identical in every column, so de-duplicating whole rows that
    include the record id is the same as keeping one row per id, and it plans
    as a hash aggregate (no sort) with a map-side partial step. Record ids are
    unique per record, so no key is hot.
    """
    missing = [c for c in RECORD_ID if c not in records.columns]
    if missing:
        raise ValueError(f"drop_copies needs the record id columns; missing {missing}")
    return records.distinct()


def _delivery_group() -> list[Column]:
    """Group of deliveries that stand for one transaction.

    Records of a producer share (producer_id, producer_seq) with their retries.
    Records without a producer (producer_id -1) are their own group, keyed by
    record id, so they never collapse into one giant group.
    """
    has_producer = F.col("producer_id") >= 0
    return [F.when(has_producer, F.col("producer_id")),
            F.when(has_producer, F.col("producer_seq")),
            F.when(~has_producer, F.col("topic_partition")),
            F.when(~has_producer, F.col("record_offset"))]


def first_deliveries(records: DataFrame) -> DataFrame:
    """Drop exported copies and producer retries in one shuffle.

    Among records with producer_id >= 0 only the first in log order per
    (producer_id, producer_seq) is kept; records with producer_id -1 are all
    kept (once each), even when their key and value are equal. Spark plans the
    ``row_number() == 1`` filter as a partial group limit before the shuffle.
    """
    w = Window.partitionBy(*_delivery_group()).orderBy(*LOG_ORDER)
    return (records.withColumn("_delivery", F.row_number().over(w))
            .where(F.col("_delivery") == 1).drop("_delivery"))


def mark_retries(records: DataFrame, name: str = "is_retry") -> DataFrame:
    """Flag producer retries: deliveries after the first of their group.

    Expects copies already dropped.
    """
    w = Window.partitionBy(*_delivery_group()).orderBy(*LOG_ORDER)
    return records.withColumn(name, F.row_number().over(w) > 1)


def with_keys(records: DataFrame, need_value: bool = False) -> DataFrame:
    """Keep records with a non-null key (and value, when asked)."""
    cond = F.col("key").isNotNull()
    if need_value:
        cond = cond & F.col("value").isNotNull()
    return records.where(cond)
