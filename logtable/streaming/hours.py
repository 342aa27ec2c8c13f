"""Hourly totals on a stream whose files may arrive in any order across partitions.

A partition's records come in order, but one partition may be far ahead of
another. So an hour closes only when every partition has passed it, and no
record is dropped for being behind the fastest one. Partial totals, the highest
time of each partition, and the closed hours are all written per micro-batch in
overwrite mode; a replayed batch replaces itself.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.functions import utc_hour_start
from logtable.sources.logs import read_table
from logtable.streaming.runtime import read_batches

MARKS_SCHEMA = "topic_partition int, latest timestamp, batch_id long"


def table_partitions(spark: SparkSession, base_dir: str, table: str) -> list[int]:
    """The topic partitions a table holds."""
    return [r[0] for r in read_table(spark, base_dir, table).select("topic_partition").distinct().collect()]


def passed_by_all(marks: DataFrame, partitions: Collection[int], upto: int | None = None):
    """The time that all ``partitions`` have reached after batch ``upto``; None while one has no record yet."""
    if upto is not None:
        marks = marks.where(F.col("batch_id") <= upto)
    latest = {r.topic_partition: r.latest for r in
              marks.groupBy("topic_partition").agg(F.max("latest").alias("latest")).collect()}
    return min(latest.values()) if latest and set(partitions) <= set(latest) else None


def _closed(mark) -> Column:
    """Whether an hour ended an hour or more before ``mark``."""
    return F.lit(False) if mark is None else F.col("window_start") + F.expr("INTERVAL 2 HOURS") <= F.lit(mark)


def hour_writer(run_dir: str, time: str, keys: Sequence[str], sums: dict[str, Column], partials_schema: str,
                finish: Callable[[DataFrame], DataFrame], partitions: Collection[int]
                ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps partial totals and emits each hour once, to ``run_dir/output``.

    ``sums`` are the totals per hour and ``keys``; ``finish`` makes the hours' rows from all partial totals.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        hour = utc_hour_start(F.col(time)).alias("window_start")
        totals = batch.groupBy(hour, *keys).agg(*[c.alias(n) for n, c in sums.items()])
        totals.write.mode("overwrite").parquet(f"{run_dir}/partials/batch_id={batch_id}")
        batch.groupBy("topic_partition").agg(F.max(time).alias("latest")) \
            .write.mode("overwrite").parquet(f"{run_dir}/marks/batch_id={batch_id}")
        batch.unpersist()
        marks = read_batches(spark, f"{run_dir}/marks", MARKS_SCHEMA)
        now, before = (passed_by_all(marks, partitions, n) for n in (batch_id, batch_id - 1))
        partials = read_batches(spark, f"{run_dir}/partials", partials_schema).where(F.col("batch_id") <= batch_id)
        finish(partials.where(_closed(now) & ~_closed(before))) \
            .write.mode("overwrite").parquet(f"{run_dir}/output/batch_id={batch_id}")
    return write


def all_hours(spark: SparkSession, run_dir: str, output_schema: str, partials_schema: str,
              finish: Callable[[DataFrame], DataFrame], partitions: Collection[int]) -> DataFrame:
    """The hours emitted so far, and those still open at the end of input, from the same partial totals."""
    mark = passed_by_all(read_batches(spark, f"{run_dir}/marks", MARKS_SCHEMA), partitions)
    emitted = read_batches(spark, f"{run_dir}/output", f"{output_schema}, batch_id long").drop("batch_id")
    rest = read_batches(spark, f"{run_dir}/partials", partials_schema).where(~_closed(mark))
    return emitted.unionByName(finish(rest))
