"""Purchase streams: live enrichment, replay enrichment and hourly counts.

* ``purchase_enrichment_stream``: one query reads purchases and profile changes. Both
  are released in their shared log order, and each purchase gets the profile live at
  its arrival. All rows go to one output and matched rows to another.
* ``purchase_enrichment_replay_stream``: the final profile table is built and
  checkpointed before the first micro-batch; every purchase sees that table.
* ``purchases_hourly_stream``: hourly purchases and distinct buyers by arrival
  time, each hour emitted once when every partition is an hour past it.

Outputs are written per ``batch_id`` in overwrite mode, so a micro-batch
replayed after a restart replaces its earlier attempt instead of adding rows.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.functions import format_enriched
from logtable.operators.joins import broadcast_if_small
from logtable.operators.seen import flag_seen, seen_numbers
from logtable.operators.tables import latest_per_key
from logtable.plans import enrichment as batch
from logtable.session import checkpoint_root
from logtable.sources.logs import LOG_ORDER, RECORD_ID
from logtable.streaming.hours import all_hours, hour_writer, table_partitions
from logtable.streaming.ordered import SEEN, OrderedJob, Sink
from logtable.streaming.runtime import (
    batch_writer,
    new_run_dir,
    read_batches,
    run_to_end,
    stream_table,
)

ENRICHED_SCHEMA = ("topic_partition int, record_offset long, key string, enriched string, "
                   "matched boolean, batch_id long")
OUTPUT_COLUMNS = ["topic_partition", "record_offset", "key", "enriched", "matched"]


def _purchase_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None,
                     source: DataFrame | None = None):
    p = (source if source is not None else
         stream_table(spark, base_dir, "purchase_records", max_files_per_trigger)) \
        .dropDuplicates(["topic_partition", "record_offset"])
    return p.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        "topic_partition", "record_offset", "record_ts", "key", "value")


def _write_both(enriched: DataFrame, run_dir: str, batch_id: int) -> None:
    """Write all rows to the left output and matched rows to the inner output."""
    enriched.persist()
    try:
        enriched.write.mode("overwrite").parquet(f"{run_dir}/left/batch_id={batch_id}")
        enriched.where("matched").write.mode("overwrite").parquet(
            f"{run_dir}/inner/batch_id={batch_id}")
    finally:
        enriched.unpersist()


# --- live enrichment ----------------------------------------------------------

PROFILES = "key string, record_ts timestamp, topic_partition int, record_offset long, value string"


def _last_profiles(rows: DataFrame) -> DataFrame:
    """Each user's last profile record, deletions included."""
    return latest_per_key(rows.where("key is not null"), ["key"], [*LOG_ORDER, "value"])


def _enrich(records: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    bought = records.where("lane >= 0 and key is not null and value is not null").drop("lane").dropDuplicates(list(RECORD_ID))
    new = flag_seen(bought, known["record_numbers"], "topic_partition", "record_offset", "copy").where("not copy").drop("copy")
    log = records.where("lane < 0").drop("lane").unionByName(known["profiles"])
    return batch.enrich_asof(new, log.join(new.select("key").distinct(), "key", "left_semi")).select(*OUTPUT_COLUMNS)


# Purchases and profile records share one log order. A lane is a partition of either
# topic: purchases have their own numbers, profiles the numbers below zero.
LIVE_ENRICHMENT = OrderedJob(
    records="lane int, topic_partition int, record_offset long, record_ts timestamp, key string, value string",
    output="topic_partition int, record_offset long, key string, enriched string, matched boolean",
    tables={"profiles": (PROFILES, _last_profiles), "record_numbers": SEEN},
    changes=_enrich,
    learned=lambda records, changes: {
        "profiles": _last_profiles(records.where("lane < 0").drop("lane")),
        "record_numbers": seen_numbers(records.where("lane >= 0"), "topic_partition", "record_offset")},
    lane="lane")


def enrichment_lanes(spark: SparkSession, base_dir: str) -> list[int]:
    """The lanes of the partitions that the purchase and profile tables hold."""
    return [*table_partitions(spark, base_dir, "purchase_records"),
            *(-1 - p for p in table_partitions(spark, base_dir, "profile_records"))]


def start_live_enrichment(spark: SparkSession, base_dir: str, run_dir: str,
                          max_files_per_trigger: int | None = None,
                          purchases: DataFrame | None = None, profiles: DataFrame | None = None,
                          lanes: Collection[int] | None = None, publish: Sink | None = None,
                          trigger: dict | None = None):
    """Start (or resume) the enrichment of purchases with the profile live when they arrived.

    One query reads both logs. A purchase waits until all partitions of both have
    passed its time (``lanes``, by default those the tables hold now), so a profile
    change that is read late is still seen. ``purchases`` and ``profiles`` replace the
    file streams. ``publish`` receives each batch of enriched purchases with its id.
    """
    if lanes is None:
        lanes = enrichment_lanes(spark, base_dir)
    bought = purchases if purchases is not None else \
        stream_table(spark, base_dir, "purchase_records", max_files_per_trigger)
    changed = profiles if profiles is not None else \
        stream_table(spark, base_dir, "profile_records", max_files_per_trigger)
    both = bought.withColumn("lane", F.col("topic_partition")).unionByName(
        changed.withColumn("lane", -1 - F.col("topic_partition")))

    def write(enriched: DataFrame, batch_id: int) -> None:
        batch_writer(f"{run_dir}/inner")(enriched.where("matched"), batch_id)
        if publish:
            publish(enriched, batch_id)

    return LIVE_ENRICHMENT.start(both, run_dir, lanes, write, trigger)


def purchase_enrichment_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Enrich every available purchase as of its arrival; return the left output (with ``matched``)."""
    run_dir = new_run_dir(spark, "purchase_enrichment_stream", work_dir)
    lanes = enrichment_lanes(spark, base_dir)
    run_to_end(start_live_enrichment(spark, base_dir, run_dir, max_files_per_trigger, lanes=lanes))
    return LIVE_ENRICHMENT.read_to_end(spark, run_dir, lanes)


# --- replay against the final table -------------------------------------------

def read_enriched(spark: SparkSession, run_dir: str, output: str = "left") -> DataFrame:
    """An enriched output of the replay (``left`` or ``inner``) without its batch column."""
    return read_batches(spark, f"{run_dir}/{output}", ENRICHED_SCHEMA).drop("batch_id")


def start_replay_enrichment(spark: SparkSession, base_dir: str, run_dir: str,
                            max_files_per_trigger: int | None = None,
                            source: DataFrame | None = None, trigger: dict | None = None):
    """Start the replay: load the final profile table once, then enrich the purchase stream."""
    checkpoint_root(spark)
    table = batch.profile_table(spark, base_dir).select(
        "key", F.col("value").alias("profile")).checkpoint(eager=True)
    # The table is fixed for the whole replay: check its size once.
    lookup = broadcast_if_small(table)

    def enrich(purchases: DataFrame, batch_id: int) -> None:
        joined = purchases.join(lookup, "key", "left")
        out = joined.select("topic_partition", "record_offset", "key",
                            format_enriched(F.col("value"), F.col("profile")).alias("enriched"),
                            F.col("profile").isNotNull().alias("matched"))
        _write_both(out, run_dir, batch_id)

    return (_purchase_stream(spark, base_dir, max_files_per_trigger, source).writeStream
            .option("checkpointLocation", f"{run_dir}/purchase-checkpoint")
            .foreachBatch(enrich)
            .trigger(**trigger or {"availableNow": True})
            .start())


def purchase_enrichment_replay_stream(spark: SparkSession, base_dir: str,
                                      work_dir: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay every available purchase against the final profile table; return
    the left output (with ``matched``)."""
    run_dir = new_run_dir(spark, "purchase_enrichment_replay_stream", work_dir)
    run_to_end(start_replay_enrichment(spark, base_dir, run_dir, max_files_per_trigger))
    return read_enriched(spark, run_dir, "left")


# --- hourly purchases ------------------------------------------------------

HOURLY_SCHEMA = "window_start timestamp, purchases long, buyers long"
HOURLY_PARTIALS = "window_start timestamp, key string, n long, batch_id long"


def _purchase_hours(partials: DataFrame) -> DataFrame:
    """window_start, purchases and distinct buyers from totals per hour and buyer."""
    per_buyer = partials.groupBy("window_start", "key").agg(F.sum("n").alias("n"))
    return per_buyer.groupBy("window_start").agg(
        F.sum("n").cast("long").alias("purchases"), F.count("*").alias("buyers"))


def start_purchases_hourly(spark: SparkSession, base_dir: str, run_dir: str,
                           max_files_per_trigger: int | None = None,
                           source: DataFrame | None = None,
                           partitions: Collection[int] | None = None,
                           trigger: dict | None = None):
    """Start (or resume) the hourly count; each closed hour is written once below ``run_dir/output``.

    An hour closes when all ``partitions`` of the topic are an hour past it (by
    default those the table holds now). ``source`` replaces the file stream and
    ``trigger`` the one-time run, for example ``{"processingTime": "1 minute"}``.
    """
    if partitions is None:
        partitions = table_partitions(spark, base_dir, "purchase_records")
    log = source if source is not None else \
        stream_table(spark, base_dir, "purchase_records", max_files_per_trigger)
    p = log.dropDuplicates(["topic_partition", "record_offset"]) \
        .where(F.col("key").isNotNull() & F.col("value").isNotNull())
    write = hour_writer(run_dir, "record_ts", ["key"], {"n": F.count("*")}, HOURLY_PARTIALS,
                        _purchase_hours, partitions)
    return (p.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{run_dir}/checkpoint")
            .trigger(**trigger or {"availableNow": True})
            .start())


def purchases_hourly_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly stream, then add the hours still open at the end of input."""
    run_dir = new_run_dir(spark, "purchases_hourly_stream", work_dir)
    partitions = table_partitions(spark, base_dir, "purchase_records")
    run_to_end(start_purchases_hourly(spark, base_dir, run_dir, max_files_per_trigger, partitions=partitions))
    return all_hours(spark, run_dir, HOURLY_SCHEMA, HOURLY_PARTIALS, _purchase_hours, partitions)
