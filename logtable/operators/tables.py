"""Reading a log as a table: latest value per key, tombstones, compaction, merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtable.sources.logs import LOG_ORDER


def latest_per_key(log: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """One row per key: ``columns`` of the key's last row in ``order``.

    ``max_by`` over a struct order is reduced map-side before the shuffle, so a
    key with a third of the log costs one partial row per input partition.
    """
    wanted = [c for c in columns if c not in keys]
    picked = F.max_by(F.struct(*wanted), F.struct(*order)).alias("_latest")
    return log.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c)
                                                          for c in wanted])


def table_snapshot(log: DataFrame, key: str = "key", value: str = "value",
                   order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """The table a changelog describes: per non-null key, the latest value;
    a null value (tombstone) deletes the key, an empty string is a value.

    Returns key, value and updated_ts (record_ts of the latest record).
    """
    latest = latest_per_key(log.where(F.col(key).isNotNull()), [key],
                            [value, "record_ts"], order)
    return (latest.where(F.col(value).isNotNull())
            .select(key, value, F.col("record_ts").alias("updated_ts")))


def compact_log(log: DataFrame, key: str = "key",
                order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Log compaction: each key's last record with all columns, tombstones kept."""
    return latest_per_key(log.where(F.col(key).isNotNull()), [key], log.columns, order) \
        .select(*log.columns)


def merge_upserts(saved: DataFrame, updates: DataFrame, key: str = "key",
                  value: str = "value", order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Apply changelog records to a saved table (key, value, updated_ts).

    A record replaces its key's row, a null value deletes it; the last record
    per key in ``order`` wins over the saved row. Keys absent from the updates
    keep their saved row. One shuffle by key; no join.
    """
    saved_rows = saved.select(
        F.col(key).alias(key), F.col(value).alias(value),
        F.col("updated_ts").alias("record_ts"), F.lit(0).alias("_src"),
        *[F.lit(None).cast(updates.schema[c].dataType).alias(c)
          for c in order if c != "record_ts"])
    update_rows = updates.where(F.col(key).isNotNull()).select(
        key, value, "record_ts", F.lit(1).alias("_src"),
        *[c for c in order if c != "record_ts"])
    both = saved_rows.unionByName(update_rows)
    latest = latest_per_key(both, [key], [value, "record_ts"], ["_src", *order])
    return (latest.where(F.col(value).isNotNull())
            .select(key, value, F.col("record_ts").alias("updated_ts")))
