"""Skew-safe running computations over keyed logs.

A per-record changelog is a running aggregate per key in log order. The plain
form, ``Window.partitionBy(key).orderBy(order)``, sends every row of a key to
one task: a key holding a third of the log would then be sorted by a single
task. These operators split each key's log into consecutive *buckets* (a
non-decreasing function of the order, normally a time slice of ``record_ts``)
and compute in two levels:

1. within ``(key, bucket)``: an ordinary window, so a hot key spreads over as
   many tasks as it has buckets;
2. across buckets: one row per ``(key, bucket)`` (pre-aggregated before the
   shuffle), whose running values are carried into the next bucket.

The number of bucket rows per key is bounded by the log's time span divided by
the bucket width, not by the data volume. Keys must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

# Width of a bucket in seconds: 28 days of log give at most 40,320 bucket rows
# per key, and a key holding a third of a 100 TB log still splits into slices
# a single task sorts quickly.
DEFAULT_BUCKET_SECONDS = 60

# A time bucket before any record's.
BEFORE_ALL = -(1 << 62)

_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def time_bucket(ts: Column | str, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of an instant: whole ``seconds`` slices since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                       bucket: Column, specs: dict[str, tuple[str, Column]],
                       inclusive: bool = True) -> DataFrame:
    """Add one running aggregate per entry of ``specs`` (name -> (kind, column)).

    ``kind`` is ``sum``, ``count``, ``max`` or ``min``. Each value covers the
    key's rows before the current one in ``order`` and, when ``inclusive``,
    the current row. ``order`` must be unique within a key and ``bucket``
    non-decreasing along it.
    """
    d = df.withColumn(BUCKET, bucket)
    end = Window.currentRow if inclusive else -1
    w_slice = Window.partitionBy(*keys, BUCKET).orderBy(*_cols(order))
    w_local = w_slice.rowsBetween(Window.unboundedPreceding, end)
    # The whole-bucket total rides along in the same window operator, so the
    # bucket rows below come from the windowed rows: one shuffle of the input,
    # which is computed once.
    local = d.select("*", *[_AGG[k](c).over(w_local).alias(f"_local_{n}")
                            for n, (k, c) in specs.items()],
                     *[_AGG[k](c).over(w_slice.rowsBetween(Window.unboundedPreceding,
                                                           Window.unboundedFollowing))
                       .alias(f"_whole_{n}") for n, (k, c) in specs.items()])
    totals = local.groupBy(*keys, BUCKET).agg(*[F.max(f"_whole_{n}").alias(f"_total_{n}")
                                                for n in specs])
    w_prev = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, BUCKET, *[_CARRY[k](f"_total_{n}").over(w_prev).alias(f"_carry_{n}")
                                           for n, (k, _) in specs.items()])

    out = local.join(carry, [*keys, BUCKET], "left")
    results = []
    for n, (k, _) in specs.items():
        c, lo = F.col(f"_carry_{n}"), F.col(f"_local_{n}")
        if k == "count":
            v = F.coalesce(c, F.lit(0)) + F.coalesce(lo, F.lit(0))
        elif k == "sum":
            v = F.when(c.isNull() & lo.isNull(), F.lit(None)).otherwise(
                F.coalesce(c, F.lit(0)) + F.coalesce(lo, F.lit(0)))
        elif k == "max":
            v = F.greatest(c, lo)
        else:
            v = F.least(c, lo)
        results.append(v.alias(n))
    helper = [BUCKET] + [f"_{p}_{n}" for n in specs for p in ("local", "whole", "carry")]
    return out.select(*[c for c in out.columns if c not in helper and c not in specs], *results)


def continued_aggregates(df: DataFrame, saved: DataFrame, keys: Sequence[str], order: Sequence[str],
                         bucket: Column, specs: dict[str, tuple[str, Column]]) -> DataFrame:
    """``running_aggregates`` that go on from ``saved`` values.

    ``saved`` has at most one row per key, with a column for each of ``specs``
    (``sum``, ``max`` or ``min``); a key without one starts anew. The saved values
    enter the scan as the key's first row, so a busy key stays spread over many tasks.
    """
    rows = df.select("*", *[c.alias(f"_in_{n}") for n, (_, c) in specs.items()], F.lit(True).alias("_fresh"))
    first = saved.select(*keys, *[F.col(n).alias(f"_in_{n}") for n in specs], F.lit(False).alias("_fresh"))
    out = running_aggregates(rows.unionByName(first, allowMissingColumns=True), keys, ["_fresh", *order],
                             F.when(F.col("_fresh"), bucket).otherwise(F.lit(BEFORE_ALL)),
                             {n: (kind, F.col(f"_in_{n}")) for n, (kind, _) in specs.items()})
    return out.where("_fresh").drop("_fresh", *[f"_in_{n}" for n in specs])


def neighbour_value(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    bucket: Column, value: Column, name: str,
                    direction: str = "previous") -> DataFrame:
    """Add ``name`` = ``value`` of the key's previous (or next) row in ``order``.

    Null when there is no such row. Wrap ``value`` in a struct when a real
    null must be told apart from "no row".
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    d = df.withColumn(BUCKET, bucket).withColumn("_nv", value)
    order_cols = _cols(order)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order_cols)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w_b = Window.partitionBy(*keys).orderBy(BUCKET)
    if direction == "previous":
        local = d.select("*", F.lag("_nv").over(w).alias("_nlocal"),
                         (F.row_number().over(w) == 1).alias("_nedge"),
                         F.last("_nv").over(whole).alias("_nend"))
        edges = local.groupBy(*keys, BUCKET).agg(F.first("_nend").alias("_nb"))
        cross = edges.select(*keys, BUCKET, F.lag("_nb").over(w_b).alias("_ncross"))
    else:
        local = d.select("*", F.lead("_nv").over(w).alias("_nlocal"),
                         F.lead(F.lit(1)).over(w).isNull().alias("_nedge"),
                         F.first("_nv").over(whole).alias("_nend"))
        edges = local.groupBy(*keys, BUCKET).agg(F.first("_nend").alias("_nb"))
        cross = edges.select(*keys, BUCKET, F.lead("_nb").over(w_b).alias("_ncross"))
    out = local.join(cross, [*keys, BUCKET], "left")
    v = F.when(F.col("_nedge"), F.col("_ncross")).otherwise(F.col("_nlocal")).alias(name)
    return out.select(*[c for c in df.columns if c != name], v)


def last_seen(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              bucket: Column, value: Column, name: str) -> DataFrame:
    """Add ``name`` = the last non-null ``value`` of the key at or before each row.

    The as-of building block: rows of a table log carry a (struct) value and
    rows of an event log carry null; each event then sees the table row live
    at its position. Wrap the value in a struct so that a tombstone (a struct
    holding a null) is still "seen". With a falling order and bucket it finds the
    next value instead.
    """
    d = df.withColumn(BUCKET, bucket).withColumn("_sv", value)
    order_cols = _cols(order)
    w_slice = Window.partitionBy(*keys, BUCKET).orderBy(*order_cols)
    w = w_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = d.select("*", F.last("_sv", ignorenulls=True).over(w).alias("_slocal"),
                     F.last("_sv", ignorenulls=True).over(whole).alias("_send"))
    edges = local.groupBy(*keys, BUCKET).agg(F.first("_send").alias("_sb"))
    w_b = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    cross = edges.select(*keys, BUCKET, F.last("_sb", ignorenulls=True).over(w_b).alias("_scross"))
    out = local.join(cross, [*keys, BUCKET], "left")
    v = F.coalesce(F.col("_slocal"), F.col("_scross")).alias(name)
    return out.select(*[c for c in df.columns if c != name], v)
