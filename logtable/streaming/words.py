"""Word counts kept current while lines stream in.

The line log is read as a stream from its earliest record. Each micro-batch adds
its words to the counts before it and publishes the changed ones. Exported copies
are told by the record numbers seen, kept as one bit each, so what the stream
remembers grows with its words and not with its records. A stop and restart
resumes from the checkpoint.

The per-record changelog (``word_count_stream_changelog``) emits every word
occurrence with the word's running count instead. Each micro-batch runs the same
two-level scan as the batch job, started from the counts of the batches before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.functions import explode_words
from logtable.operators.scan import BEFORE_ALL, running_aggregates, time_bucket
from logtable.operators.seen import flag_seen, seen_numbers
from logtable.sources.logs import RECORD_ID
from logtable.streaming.ordered import SEEN, OrderedJob, Sink
from logtable.streaming.runtime import (
    batch_writer,
    is_full_batch,
    new_run_dir,
    read_batches,
    run_to_end,
    stream_table,
    table_before,
)


def _counts(records: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """The new counts of the words in ``records``."""
    lines = flag_seen(records.dropDuplicates(list(RECORD_ID)), known["record_numbers"], "topic_partition", "record_offset", "copy")
    new = explode_words(lines.where("not copy and value is not null"), "value", []).groupBy("word").agg(F.count("*").alias("more"))
    return new.join(known["output"], "word", "left").select("word", (F.coalesce("count", F.lit(0)) + F.col("more")).alias("count"))


WORD_COUNTS = OrderedJob(
    records="topic_partition int, record_offset long, value string", output="word string, count long",
    tables={"record_numbers": SEEN}, changes=_counts,
    learned=lambda records, changes: {"record_numbers": seen_numbers(records, "topic_partition", "record_offset")},
    merge=lambda rows: rows.groupBy("word").agg(F.max("count").alias("count")))


def start_word_count(spark: SparkSession, base_dir: str, run_dir: str,
                     max_files_per_trigger: int | None = None, source: DataFrame | None = None,
                     publish: Sink | None = None, trigger: dict | None = None):
    """Start (or resume) the word-count stream; returns the running query.

    Record numbers seen are kept as bits, so copies are dropped however late they
    come. ``source`` replaces the file stream under ``base_dir`` (for example a Kafka
    topic read with ``logtable.sources.kafka.read_kafka_stream``). ``publish`` receives
    each batch of changed counts with its id.
    """
    lines = source if source is not None else stream_table(spark, base_dir, "line_records", max_files_per_trigger)
    return WORD_COUNTS.start(lines, run_dir, sink=publish, trigger=trigger)


def read_word_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    """The published counts: word, count."""
    return WORD_COUNTS.read(spark, run_dir)


def word_count_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the word-count stream over everything available and return the counts."""
    run_dir = new_run_dir(spark, "word_count_stream", work_dir)
    run_to_end(start_word_count(spark, base_dir, run_dir, max_files_per_trigger))
    return read_word_counts(spark, run_dir)


# --- per-record changelog ---------------------------------------------------

CHANGELOG_SCHEMA = "topic_partition int, record_offset long, pos int, word string, count long"
TOTALS_SCHEMA = "word string, count long"


def start_word_changelog(spark: SparkSession, base_dir: str, run_dir: str,
                         max_files_per_trigger: int | None = None,
                         source: DataFrame | None = None, trigger: dict | None = None):
    """Start (or resume) the per-record changelog, written per batch below ``run_dir/changelog``.

    Every word occurrence gets the word's running count right after it, the
    rows a reader replays to rebuild the counts. Log order is restored within
    each micro-batch; micro-batches follow the log. ``source`` replaces the
    file stream and ``trigger`` the one-time run, for example
    ``{"processingTime": "1 minute"}``.
    """
    lines = (source if source is not None else
             stream_table(spark, base_dir, "line_records", max_files_per_trigger)) \
        .dropDuplicates(["topic_partition", "record_offset"]) \
        .where(F.col("value").isNotNull())

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        occurrences = explode_words(batch, "value", ["topic_partition", "record_offset", "record_ts"]) \
            .select("topic_partition", "record_offset", "record_ts", F.col("pos").cast("int").alias("pos"),
                    "word", F.lit(1).cast("long").alias("n"), F.lit(True).alias("fresh"))
        # A word's earlier count is the first row of its scan.
        known = table_before(session, f"{run_dir}/totals", TOTALS_SCHEMA, batch_id) \
            .groupBy("word").agg(F.max("count").alias("count"))
        rows = occurrences.unionByName(
            known.select("word", F.col("count").alias("n"), F.lit(False).alias("fresh")), allowMissingColumns=True)
        bucket = F.when(F.col("fresh"), time_bucket("record_ts")).otherwise(F.lit(BEFORE_ALL))
        counted = running_aggregates(
            rows, ["word"], ["fresh", "record_ts", "topic_partition", "record_offset", "pos"], bucket,
            {"count": ("sum", F.col("n"))})
        batch_writer(f"{run_dir}/changelog")(
            counted.where("fresh").select("topic_partition", "record_offset", "pos", "word", "count"), batch_id)

        written = session.read.schema(CHANGELOG_SCHEMA).parquet(f"{run_dir}/changelog/batch_id={batch_id}")
        totals = written.select("word", "count")
        if is_full_batch(batch_id):
            totals = totals.unionByName(known)
        batch_writer(f"{run_dir}/totals")(totals.groupBy("word").agg(F.max("count").alias("count")), batch_id)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            publish(batch, batch_id)
        finally:
            batch.unpersist()

    return (lines.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{run_dir}/changelog-checkpoint")
            .trigger(**trigger or {"availableNow": True})
            .start())


def read_word_changelog(spark: SparkSession, run_dir: str) -> DataFrame:
    """The published changelog: topic_partition, record_offset, pos, word, count."""
    return read_batches(spark, f"{run_dir}/changelog", f"{CHANGELOG_SCHEMA}, batch_id long").drop("batch_id")


def word_count_stream_changelog(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the per-record changelog stream over everything available and return it."""
    run_dir = new_run_dir(spark, "word_count_stream_changelog", work_dir)
    run_to_end(start_word_changelog(spark, base_dir, run_dir, max_files_per_trigger))
    return read_word_changelog(spark, run_dir)
