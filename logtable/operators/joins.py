"""Enriching an event log from a keyed table.

Two forms, because the answer depends on *when* the lookup happens:

* ``lookup_join``: every event sees the final table (a replay after the
  table has been loaded in full).
* ``asof_lookup``: every event sees the table version live at its position
  in a log order shared by both logs (a live run).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtable.operators.scan import last_seen, time_bucket

# Largest table (in bytes of data) shipped whole to every executor. Above it
# the join is a shuffle join, whose skewed partitions adaptive execution splits.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def data_bytes(table: DataFrame) -> int:
    """Bytes of data in ``table``: string and binary lengths, 8 per other value.

    One aggregation over the table; it bounds what a broadcast would ship.
    """
    sizes = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
             if isinstance(f.dataType, (T.StringType, T.BinaryType)) else F.lit(8)
             for f in table.schema.fields]
    total = table.agg(F.sum(sum(sizes[1:], sizes[0])).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_if_small(table: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``table`` with a broadcast hint when its measured size is within ``max_bytes``."""
    return F.broadcast(table) if data_bytes(table) <= max_bytes else table


def lookup_join(events: DataFrame, table: DataFrame, key: str, how: str = "left",
                max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Equi-join events to a table with a unique ``key``.

    The table is replicated to every task (no shuffle of the events, so a hot
    event key costs nothing) when its measured size is within
    ``max_broadcast_bytes``. A larger table is joined by shuffle, and adaptive
    execution splits the hot event keys.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    return events.join(broadcast_if_small(table, max_broadcast_bytes), key, how)


def asof_lookup(events: DataFrame, table_log: DataFrame, key: str, value: str, name: str,
                order: Sequence[str] = ("record_ts", "topic_partition", "record_offset"),
                bucket_seconds: int = 60, later: bool = False) -> DataFrame:
    """Add ``name`` = struct(value, time) of the table record live at each event.

    Both logs are merged in one order: ``order[0]`` (the time), table records
    before events on a tie, then the remaining order columns. The struct is
    null when the key has no table record yet; it holds a null value when the
    last record was a tombstone. With ``later`` the first table record after the
    event is taken instead. Implemented as a last-seen scan over the merged log
    (backwards for later records), split into (key, time bucket) slices so a hot
    key spreads over many tasks. Events must have a non-null key; table records
    with a null key are ignored.
    """
    time_col, rest = order[0], list(order[1:])
    ev = events.select(*events.columns, F.lit(1).alias("_side"),
                       F.lit(None).cast(f"struct<{value}: string, {time_col}: timestamp>").alias("_tv"))
    tb = table_log.where(F.col(key).isNotNull()).select(
        *[F.col(c) if c in table_log.columns and c in (key, time_col, *rest)
          else F.lit(None).cast(events.schema[c].dataType).alias(c) for c in events.columns],
        F.lit(0).alias("_side"), F.struct(F.col(value).alias(value), F.col(time_col).alias(time_col)).alias("_tv"))
    merged_order, bucket = [F.col(c) for c in (time_col, "_side", *rest)], time_bucket(time_col, bucket_seconds)
    if later:
        merged_order, bucket = [c.desc() for c in merged_order], -bucket
    seen = last_seen(ev.unionByName(tb), [key], merged_order, bucket, F.col("_tv"), name)
    return seen.where(F.col("_side") == 1).drop("_side", "_tv")
