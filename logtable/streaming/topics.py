"""Results of the live jobs as keyed binary records of their output topics.

A topic is written through a sink that receives each micro-batch with its id. A batch
that runs again after a crash has the same id and the same records, so a sink that
remembers ids, or writes each batch to a place of its own, holds every record once.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.functions import encode_key, encode_long
from logtable.plans.balances import balance_json
from logtable.streaming.balances import start_bank_balance
from logtable.streaming.colours import start_colour_counts
from logtable.streaming.ordered import Sink
from logtable.streaming.purchases import LIVE_ENRICHMENT, enrichment_lanes, start_live_enrichment
from logtable.streaming.runtime import batch_writer, new_run_dir, read_batches, run_to_end
from logtable.streaming.words import start_word_count

WORDS, COLOURS, BALANCES = "word-count-output", "favorite-colours-output", "bank-balance-exactly-once"
PURCHASES, MATCHED = "user-purchases-enriched-left-join", "user-purchases-enriched-inner-join"
RECORDS = "key binary, value binary, source_partition int, source_offset long"


def count_records(counts: DataFrame, key: str) -> DataFrame:
    """Counts as records: the word or colour, and the count as 8 big-endian bytes."""
    return counts.select(encode_key(F.col(key)).alias("key"), encode_long(F.col("count")).alias("value"))


def balance_records(balances: DataFrame) -> DataFrame:
    """Balances as records: the customer's key, and count, balance and time as JSON."""
    value = balance_json(F.col("txn_count"), F.col("balance"), F.col("last_time"))
    return balances.select(encode_key(F.col("key")).alias("key"), F.encode(value, "UTF-8").alias("value"))


def purchase_records(enriched: DataFrame) -> DataFrame:
    """Enriched purchases as records, with the partition and offset they came from."""
    return enriched.select(encode_key(F.col("key")).alias("key"), encode_key(F.col("enriched")).alias("value"),
                           F.col("topic_partition").alias("source_partition"), F.col("record_offset").alias("source_offset"))


def topic_folder(path: str) -> Sink:
    """A sink that keeps a topic as files, each batch in a folder named by its id."""
    def write(records: DataFrame, batch_id: int) -> None:
        places = {"source_partition": F.lit(-1), "source_offset": F.lit(-1).cast("long")}
        new = {name: value for name, value in places.items() if name not in records.columns}
        batch_writer(path)(records.withColumns(new) if new else records, batch_id)
    return write


def publish_results(spark: SparkSession, base_dir: str, run_dir: str, sinks: dict[str, Sink],
                    max_files_per_trigger: int | None = None, trigger: dict | None = None,
                    lanes: Collection[int] | None = None) -> list:
    """Start (or resume) all four live jobs, each publishing to the sinks of its topics.

    ``lanes`` are those of ``start_live_enrichment``.
    """
    def purchases(enriched: DataFrame, batch_id: int) -> None:
        sinks[PURCHASES](purchase_records(enriched), batch_id)
        sinks[MATCHED](purchase_records(enriched.where("matched")), batch_id)

    options = {"max_files_per_trigger": max_files_per_trigger, "trigger": trigger}
    return [
        start_word_count(spark, base_dir, f"{run_dir}/words", **options,
                         publish=lambda rows, i: sinks[WORDS](count_records(rows, "word"), i)),
        start_colour_counts(spark, base_dir, f"{run_dir}/colours", **options,
                            publish=lambda rows, i: sinks[COLOURS](count_records(rows, "colour"), i)),
        start_bank_balance(spark, base_dir, f"{run_dir}/balances", **options,
                           publish=lambda rows, i: sinks[BALANCES](balance_records(rows), i)),
        start_live_enrichment(spark, base_dir, f"{run_dir}/purchases", **options, lanes=lanes, publish=purchases)]


def read_topics(spark: SparkSession, topics_dir: str) -> DataFrame:
    """What a reader of the topic folders is left with: topic, key, value, source_partition, source_offset.

    Of counts and balances that is the last record of each key, of purchases every record.
    """
    def records(topic: str) -> DataFrame:
        return read_batches(spark, f"{topics_dir}/{topic}", f"{RECORDS}, batch_id long").withColumn("topic", F.lit(topic))

    columns = ["topic", "key", "value", "source_partition", "source_offset"]
    tables = records(WORDS).unionByName(records(COLOURS)).unionByName(records(BALANCES))
    last = tables.groupBy("topic", "key", "source_partition", "source_offset").agg(F.max_by("value", "batch_id").alias("value"))
    return last.select(columns).unionByName(records(PURCHASES).unionByName(records(MATCHED)).select(columns))


def result_topics_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish the results of all four live jobs over everything available, and read the topics back."""
    run_dir = new_run_dir(spark, "result_topics_stream", work_dir)
    sinks = {topic: topic_folder(f"{run_dir}/topics/{topic}") for topic in (WORDS, COLOURS, BALANCES, PURCHASES, MATCHED)}
    lanes = enrichment_lanes(spark, base_dir)
    for query in publish_results(spark, base_dir, run_dir, sinks, max_files_per_trigger, lanes=lanes):
        run_to_end(query)
    # Purchases still held at the end of input are published as well.
    rest = LIVE_ENRICHMENT.rest(spark, f"{run_dir}/purchases", lanes)
    published = read_topics(spark, f"{run_dir}/topics")
    for topic, rows in ((PURCHASES, rest), (MATCHED, rest.where("matched"))):
        published = published.unionByName(purchase_records(rows).withColumn("topic", F.lit(topic)))
    return published
