"""Dropping redelivered transactions on the live stream.

A record is a redelivery if the first record of its producer sequence, in log
order, arrived at most ten minutes earlier. Topic partitions may be read far
apart, so a record is held until every partition has passed its time; by then
the first delivery is known. First deliveries are kept for ten minutes. After
that one bit per sequence number remains, which tells a later delivery from a
first one, and one bit per record id, which finds exported copies.

Everything is written per micro-batch in overwrite mode, from what earlier
batches wrote, so a replayed batch replaces itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtable.operators.seen import SEEN_SCHEMA, flag_seen, merge_seen, seen_numbers
from logtable.sources.logs import LOG_ORDER, RECORD_ID
from logtable.streaming.hours import MARKS_SCHEMA, passed_by_all
from logtable.streaming.runtime import read_batches

SURVIVOR_SCHEMA = ("topic_partition int, record_offset long, record_ts timestamp, key string, "
                   "value string, producer_id long, producer_seq int")
FIRSTS_SCHEMA = "producer_id long, producer_seq int, first_ts timestamp, batch_id long"
WINDOW = dt.timedelta(minutes=10)
# Every so many batches the bits of all earlier ones are merged into one set.
MERGE_EVERY = 16


class Memory(NamedTuple):
    """What the batches so far left: recent first deliveries, and the bits of record ids and sequence numbers."""

    firsts: DataFrame
    records: DataFrame
    sequences: DataFrame


def _memory(spark: SparkSession, run_dir: str, last: int) -> Memory:
    """The memory after batch ``last``."""
    merged = last - last % MERGE_EVERY

    def bits(name: str) -> DataFrame:
        batches = read_batches(spark, f"{run_dir}/{name}", f"{SEEN_SCHEMA}, batch_id long")
        return merge_seen(batches.where(F.col("batch_id").between(merged, last)))

    firsts = read_batches(spark, f"{run_dir}/firsts", FIRSTS_SCHEMA).where(F.col("batch_id") == last)
    return Memory(firsts.drop("batch_id"), bits("records"), bits("sequences"))


def _decide(rows: DataFrame, memory: Memory) -> DataFrame:
    """Each new record id of ``rows`` once, with the time of its first delivery and whether it is kept.

    first_ts is null where the first delivery is long past.
    """
    ids = rows.select(*LOG_ORDER, "producer_id", "producer_seq").distinct()
    new = flag_seen(ids, memory.records, "topic_partition", "record_offset", "_copy").where(~F.col("_copy"))
    alone = F.col("producer_id") < 0
    delivery = Window.partitionBy("producer_id", "producer_seq", F.when(alone, F.struct(*RECORD_ID))).orderBy(*LOG_ORDER)
    known = flag_seen(new, memory.sequences, "producer_id", "producer_seq", "_known") \
        .join(memory.firsts.withColumnRenamed("first_ts", "_recent"), ["producer_id", "producer_seq"], "left")
    ranked = known.withColumns({
        "_is_first": ~F.col("_known") & (F.row_number().over(delivery) == 1),
        "first_ts": F.when(F.col("_known"), F.col("_recent")).otherwise(F.first("record_ts").over(delivery))})
    late = F.col("first_ts").isNull() | (F.col("record_ts") > F.col("first_ts") + F.lit(WINDOW))
    return ranked.withColumn("kept", alone | F.col("_is_first") | late).drop("_copy", "_known", "_recent", "_is_first")


def _survivors(rows: DataFrame, decided: DataFrame) -> DataFrame:
    """The kept records with their source columns; texts are shuffled once, by record id."""
    return rows.dropDuplicates(list(RECORD_ID)).join(
        decided.where("kept").select(*RECORD_ID), list(RECORD_ID), "left_semi")


def survivor_writer(run_dir: str, partitions: Collection[int]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends the records decided by each batch to ``run_dir/output``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def put(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{run_dir}/{name}/batch_id={batch_id}")

        batch.persist()
        put(batch.groupBy("topic_partition").agg(F.max("record_ts").alias("latest")), "marks")
        marks = read_batches(spark, f"{run_dir}/marks", MARKS_SCHEMA)
        now, before = (passed_by_all(marks, partitions, n) for n in (batch_id, batch_id - 1))
        put(batch if now is None else batch.where(F.col("record_ts") >= F.lit(now)), "held")
        memory = _memory(spark, run_dir, batch_id - 1)
        ripe = batch.limit(0) if now is None else batch.where(F.col("record_ts") < F.lit(now)).unionByName(
            _held(spark, run_dir, before, batch_id - 1).where(F.col("record_ts") < F.lit(now)))
        decided = _decide(ripe, memory).persist()
        put(_survivors(ripe, decided), "output")
        firsts = decided.where((F.col("producer_id") >= 0) & F.col("first_ts").isNotNull()) \
            .select("producer_id", "producer_seq", "first_ts").unionByName(memory.firsts).distinct()
        put(firsts if now is None else firsts.where(F.col("first_ts") + F.lit(WINDOW) >= F.lit(now)), "firsts")
        for name, known, owner, number in (("records", memory.records, "topic_partition", "record_offset"),
                                           ("sequences", memory.sequences, "producer_id", "producer_seq")):
            bits = seen_numbers(decided, owner, number)
            put(bits if batch_id % MERGE_EVERY else merge_seen(bits.unionByName(known)), name)
        decided.unpersist()
        batch.unpersist()
    return write


def _held(spark: SparkSession, run_dir: str, mark, last: int | None = None) -> DataFrame:
    """Records still undecided when all partitions had reached ``mark``, from the batches up to ``last``."""
    held = read_batches(spark, f"{run_dir}/held", f"{SURVIVOR_SCHEMA}, batch_id long")
    if last is not None:
        held = held.where(F.col("batch_id") <= last)
    return (held if mark is None else held.where(F.col("record_ts") >= F.lit(mark))).drop("batch_id")


def all_survivors(spark: SparkSession, run_dir: str, partitions: Collection[int]) -> DataFrame:
    """The survivors written so far, and those among the records still held at the end of input."""
    marks = read_batches(spark, f"{run_dir}/marks", MARKS_SCHEMA)
    last = marks.agg(F.max("batch_id")).first()[0]
    written = read_batches(spark, f"{run_dir}/output", f"{SURVIVOR_SCHEMA}, batch_id long").drop("batch_id")
    if last is None:
        return written
    rest = _held(spark, run_dir, passed_by_all(marks, partitions))
    return written.unionByName(_survivors(rest, _decide(rest, _memory(spark, run_dir, last))))
