"""Balances and transaction streams with checkpointed state.

* ``bank_balance_stream``: balances exactly once. Each micro-batch adds its
  transactions to the balances before it and publishes the absolute balances it
  changed. Copies and producer retries are told by the numbers seen, kept as one
  bit each. A batch that runs again after a crash replaces all it wrote.
* ``transaction_dedupe_stream``: drops redelivered transactions within ten
  minutes of the first delivery (see ``redeliveries``).
* ``transaction_windows_stream``: hourly totals by payload time, each hour
  emitted once after a one-hour watermark passes it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.functions import decode_transactions
from logtable.operators.seen import flag_seen, seen_numbers
from logtable.operators.tables import latest_per_key
from logtable.plans import balances as batch
from logtable.streaming.hours import all_hours, hour_writer, table_partitions
from logtable.streaming.ordered import SEEN, OrderedJob, Sink
from logtable.streaming.redeliveries import SURVIVOR_SCHEMA, all_survivors, survivor_writer
from logtable.streaming.runtime import new_run_dir, run_to_end, stream_table


def _delivery_key(df: DataFrame) -> DataFrame:
    """One value per transaction: its producer sequence, or its record id
    when it has no producer."""
    has_producer = F.col("producer_id") >= 0
    return df.withColumn("_delivery", F.when(
        has_producer, F.concat_ws(":", F.lit("p"), F.col("producer_id"), F.col("producer_seq")))
        .otherwise(F.concat_ws(":", F.lit("r"), F.col("topic_partition"), F.col("record_offset"))))


def _balances(records: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """The new balances of the customers in ``records``."""
    first = flag_seen(batch.deliveries(records), known["record_numbers"], "topic_partition", "record_offset", "copy")
    first = flag_seen(first, known["sequences"], "producer_id", "producer_seq", "retry")
    new = batch.fold_balances(first.where("accepted and not copy and not retry"))
    # The join uses the new balances once, so their transactions are decoded once.
    saved = known["output"].select("key", *[F.col(c).alias(f"saved_{c}") for c in ("txn_count", "balance", "last_time")])
    return new.join(saved, "key", "left").select(
        "key", *[(F.col(c) + F.coalesce(f"saved_{c}", F.lit(0))).alias(c) for c in ("txn_count", "balance")],
        F.greatest("last_time", "saved_last_time").alias("last_time"))


def _seen_deliveries(records: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    delivered = records.where("key is not null and value is not null")
    return {"record_numbers": seen_numbers(delivered, "topic_partition", "record_offset"),
            "sequences": seen_numbers(delivered, "producer_id", "producer_seq")}


BALANCES = OrderedJob(
    records=SURVIVOR_SCHEMA, output="key string, txn_count long, balance long, last_time timestamp",
    tables={"record_numbers": SEEN, "sequences": SEEN}, changes=_balances, learned=_seen_deliveries,
    merge=lambda rows: latest_per_key(rows, ["key"], ["txn_count", "balance", "last_time"], ["txn_count"]))


def start_bank_balance(spark: SparkSession, base_dir: str, run_dir: str,
                       max_files_per_trigger: int | None = None,
                       source: DataFrame | None = None, publish: Sink | None = None, trigger: dict | None = None):
    """Start (or resume) the balance stream; returns the running query.

    A retry carries the same key and value as its first delivery, so keeping
    whichever arrives first gives the same balances. ``source`` replaces the
    file stream under ``base_dir`` (for example a Kafka topic in the record
    layout, with producer columns). ``publish`` receives each batch of changed
    balances with its id.
    """
    txns = source if source is not None else \
        stream_table(spark, base_dir, "transaction_records", max_files_per_trigger)
    return BALANCES.start(txns, run_dir, sink=publish, trigger=trigger)


def read_balances(spark: SparkSession, run_dir: str) -> DataFrame:
    """The published balance table: key, txn_count, balance, last_time."""
    return BALANCES.read(spark, run_dir)


def bank_balance_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the balance stream over everything available and return the balances."""
    run_dir = new_run_dir(spark, "bank_balance_stream", work_dir)
    run_to_end(start_bank_balance(spark, base_dir, run_dir, max_files_per_trigger))
    return read_balances(spark, run_dir)


# --- redelivery removal with bounded state --------------------------------

def start_transaction_dedupe(spark: SparkSession, base_dir: str, run_dir: str,
                             max_files_per_trigger: int | None = None,
                             source: DataFrame | None = None,
                             partitions: Collection[int] | None = None,
                             trigger: dict | None = None):
    """Start (or resume) the redelivery filter; survivors are appended to ``run_dir/output``.

    A record is decided once all ``partitions`` (by default those the table
    holds now) have passed its time. ``trigger`` replaces the one-time run.
    """
    if partitions is None:
        partitions = table_partitions(spark, base_dir, "transaction_records")
    txns = source if source is not None else \
        stream_table(spark, base_dir, "transaction_records", max_files_per_trigger)
    columns = [c.split()[0] for c in SURVIVOR_SCHEMA.split(", ")]
    return (txns.select(*columns).writeStream.foreachBatch(survivor_writer(run_dir, partitions))
            .option("checkpointLocation", f"{run_dir}/checkpoint")
            .trigger(**trigger or {"availableNow": True})
            .start())


def transaction_dedupe_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the redelivery filter over everything available and return the survivors."""
    run_dir = new_run_dir(spark, "transaction_dedupe_stream", work_dir)
    partitions = table_partitions(spark, base_dir, "transaction_records")
    run_to_end(start_transaction_dedupe(spark, base_dir, run_dir, max_files_per_trigger, partitions=partitions))
    return all_survivors(spark, run_dir, partitions)


# --- hourly totals by event time ------------------------------------------

WINDOW_SCHEMA = "window_start timestamp, txn_count long, amount_sum long"
WINDOW_PARTIALS = f"{WINDOW_SCHEMA}, batch_id long"


def _transaction_hours(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start").agg(
        F.sum("txn_count").cast("long").alias("txn_count"), F.sum("amount_sum").cast("long").alias("amount_sum"))


def start_transaction_windows(spark: SparkSession, base_dir: str, run_dir: str,
                              max_files_per_trigger: int | None = None,
                              source: DataFrame | None = None,
                              partitions: Collection[int] | None = None,
                              trigger: dict | None = None):
    """Start (or resume) the hourly stream; each closed hour is written once below ``run_dir/output``.

    An hour closes when the event times of all ``partitions`` (by default those
    the table holds now) are an hour past it; transactions for it that come even
    later are left out. ``trigger`` replaces the one-time run, for example
    ``{"processingTime": "1 minute"}``.
    """
    if partitions is None:
        partitions = table_partitions(spark, base_dir, "transaction_records")
    txns = source if source is not None else \
        stream_table(spark, base_dir, "transaction_records", max_files_per_trigger)
    clean = _delivery_key(txns.where(F.col("key").isNotNull() & F.col("value").isNotNull())) \
        .dropDuplicates(["_delivery"])
    accepted = decode_transactions(clean.select("topic_partition", "value")) \
        .where(F.col("reject_reason").isNull()).select("topic_partition", "amount", "event_time")
    write = hour_writer(run_dir, "event_time", [],
                        {"txn_count": F.count("*"), "amount_sum": F.sum("amount").cast("long")},
                        WINDOW_PARTIALS, _transaction_hours, partitions)
    return (accepted.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{run_dir}/checkpoint")
            .trigger(**trigger or {"availableNow": True})
            .start())


def transaction_windows_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly stream, then add the hours still open at the end of input."""
    run_dir = new_run_dir(spark, "transaction_windows_stream", work_dir)
    partitions = table_partitions(spark, base_dir, "transaction_records")
    run_to_end(start_transaction_windows(spark, base_dir, run_dir, max_files_per_trigger, partitions=partitions))
    return all_hours(spark, run_dir, WINDOW_SCHEMA, WINDOW_PARTIALS, _transaction_hours, partitions)
