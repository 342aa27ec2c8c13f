"""Streams that work through several partitions in one log order.

A topic's partitions may be read far apart, while running totals and as-of lookups
need records in the order of their time. A record is therefore held until every
partition has passed its time. What a job has to know of earlier records (totals,
latest values, record numbers seen) it keeps in small tables, one folder per
micro-batch. Every so many batches a table is written whole, and the folders before
that are removed, so their number stays bounded however long a stream runs.

Everything a batch writes follows from its input and the batches before it, and is
written in overwrite mode: a batch that runs again after a crash replaces itself.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtable.operators.seen import SEEN_SCHEMA, merge_seen
from logtable.streaming import runtime
from logtable.streaming.hours import passed_by_all
from logtable.streaming.runtime import batch_writer, read_batches, table_before

Sink = Callable[[DataFrame, int], None]


class BatchTable:
    """A table that micro-batches add to; ``merge`` makes one row per key of all that was added."""

    def __init__(self, path: str, schema: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        self.path, self.schema, self.merge = path, schema, merge
        self.made: set[int] = set()

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as the batches before ``batch_id`` left it."""
        return self.merge(table_before(spark, self.path, self.schema, batch_id))

    def write(self, rows: DataFrame, batch_id: int, needed: Column | None = None) -> None:
        """Add rows; a full batch also takes over all earlier rows that are still ``needed``."""
        if runtime.is_full_batch(batch_id):
            earlier = table_before(rows.sparkSession, self.path, self.schema, batch_id)
            rows = self.merge(rows.unionByName(earlier if needed is None else earlier.where(needed)))
        batch_writer(self.path)(rows, batch_id)
        self.made.add(batch_id)
        self._forget(rows.sparkSession, batch_id)

    def _forget(self, spark: SparkSession, batch_id: int) -> None:
        """Remove what this object wrote and neither ``batch_id``, should it run again, nor a later batch reads."""
        full = (batch_id - 1) // runtime.FULL_TABLE_EVERY * runtime.FULL_TABLE_EVERY
        for old in [b for b in self.made if b < full]:
            folder = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch_id={old}")
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            self.made.remove(old)


class LogOrder:
    """Holds the records of a stream until all ``partitions`` have passed their time.

    ``lane`` is the column that tells the partitions apart.
    """

    def __init__(self, run_dir: str, schema: str, partitions: Collection[int], lane: str = "topic_partition") -> None:
        self.partitions, self.lane, self.staged = partitions, lane, f"{run_dir}/released"
        self.held = BatchTable(f"{run_dir}/held", schema)
        self.marks = BatchTable(f"{run_dir}/marks", "topic_partition int, latest timestamp", lambda rows: rows.groupBy(
            "topic_partition").agg(F.max("latest").alias("latest")))

    def release(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records, of this batch or held by earlier ones, that no older one can follow any more."""
        spark, time = batch.sparkSession, F.col("record_ts")
        latest = batch.groupBy(F.col(self.lane).alias("topic_partition")).agg(F.max("record_ts").alias("latest"))
        self.marks.write(latest, batch_id)
        now = passed_by_all(self.marks.before(spark, batch_id + 1), self.partitions)
        if now is None:
            self.held.write(batch, batch_id)
            return batch.limit(0)
        waiting = self.waiting(spark, batch_id)
        self.held.write(batch.where(time >= F.lit(now)), batch_id, time >= F.lit(now))
        return batch.unionByName(waiting).where(time < F.lit(now))

    def stage(self, released: DataFrame) -> DataFrame:
        """Released records, read from files that the next batch replaces.

        Running totals use their records several times. Spark computes a shuffle of
        file rows once for all uses, but a shuffle of cached rows anew for each.
        """
        released.write.mode("overwrite").parquet(self.staged)
        return released.sparkSession.read.schema(self.held.schema).parquet(self.staged)

    def waiting(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The records that the batches before ``batch_id`` have not released."""
        held = self.held.before(spark, batch_id)
        past = passed_by_all(self.marks.before(spark, batch_id), self.partitions)
        return held if past is None else held.where(F.col("record_ts") >= F.lit(past))


class OrderedJob(NamedTuple):
    """What a stream makes of records in log order.

    ``changes(records, known)`` gives the output rows, where ``known`` holds the
    ``tables`` as earlier records left them; ``learned(records, changes)`` gives the
    rows to add to them. Tables are named, with a schema and a merge function.

    Changes are a log that grows, unless the job has a ``merge`` of its own: then they
    are a table like the others, known to ``changes`` as ``output``.
    """

    records: str
    output: str
    tables: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]
    changes: Callable[[DataFrame, dict[str, DataFrame]], DataFrame]
    learned: Callable[[DataFrame, DataFrame], dict[str, DataFrame]]
    lane: str = "topic_partition"
    merge: Callable[[DataFrame], DataFrame] | None = None

    def start(self, stream: DataFrame, run_dir: str, partitions: Collection[int] | None = None,
              sink: Sink | None = None, trigger: dict | None = None) -> StreamingQuery:
        """Start (or resume) the job; changes are written below ``run_dir/changes``.

        Without ``partitions`` records are taken as they come, for jobs whose result
        does not depend on their order. ``sink`` receives each batch of changes with
        its id, by which it can tell a batch that is sent again.
        """
        order = None if partitions is None else LogOrder(run_dir, self.records, partitions, self.lane)
        tables = {name: BatchTable(f"{run_dir}/{name}", *table) for name, table in self.tables.items()}
        output = self.merge and BatchTable(f"{run_dir}/changes", self.output, self.merge)

        def write(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            batch.persist()
            ripe = order.release(batch, batch_id) if order else batch
            known = {name: table.before(spark, batch_id) for name, table in tables.items()}
            if output:
                known["output"] = output.before(spark, batch_id)
            changes = self.changes(order.stage(ripe) if order else ripe, known)
            try:
                if output:
                    output.write(changes, batch_id)
                    changes = spark.read.schema(self.output).parquet(f"{run_dir}/changes/batch_id={batch_id}")
                else:
                    batch_writer(f"{run_dir}/changes")(changes.persist(), batch_id)
                for name, rows in self.learned(ripe, changes).items():
                    tables[name].write(rows, batch_id)
                if sink:
                    sink(changes, batch_id)
            finally:
                changes.unpersist()
                batch.unpersist()

        columns = [c.split()[0] for c in self.records.split(", ")]
        return (stream.select(*columns).writeStream.foreachBatch(write)
                .option("checkpointLocation", f"{run_dir}/checkpoint")
                .trigger(**trigger or {"availableNow": True})
                .start())

    def read(self, spark: SparkSession, run_dir: str) -> DataFrame:
        """The changes written so far, or the table that they make up."""
        rows = read_batches(spark, f"{run_dir}/changes", f"{self.output}, batch_id long").drop("batch_id")
        return self.merge(rows) if self.merge else rows

    def rest(self, spark: SparkSession, run_dir: str, partitions: Collection[int]) -> DataFrame:
        """The changes of the records still held, for when no more will come."""
        marks = read_batches(spark, f"{run_dir}/marks", "topic_partition int, latest timestamp, batch_id long")
        last = marks.agg(F.max("batch_id")).first()[0]
        after = 0 if last is None else last + 1
        known = {name: BatchTable(f"{run_dir}/{name}", *table).before(spark, after) for name, table in self.tables.items()}
        return self.changes(LogOrder(run_dir, self.records, partitions, self.lane).waiting(spark, after), known)

    def read_to_end(self, spark: SparkSession, run_dir: str, partitions: Collection[int]) -> DataFrame:
        """The changes written so far, and those of the records still held."""
        return self.read(spark, run_dir).unionByName(self.rest(spark, run_dir, partitions))


SEEN = (SEEN_SCHEMA, merge_seen)
