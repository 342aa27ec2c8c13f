"""Every single change of balances and colour counts, from the live logs.

Balances and counts are running totals in log order, so both jobs take records as
``ordered`` releases them and go on from the totals of the batches before.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.functions import epoch, parse_vote
from logtable.operators.scan import continued_aggregates, time_bucket
from logtable.operators.seen import flag_seen, seen_numbers
from logtable.operators.tables import latest_per_key
from logtable.plans.balances import deliveries
from logtable.plans.colours import retraction_rows
from logtable.sources.logs import LOG_ORDER
from logtable.streaming.hours import table_partitions
from logtable.streaming.ordered import SEEN, OrderedJob, Sink
from logtable.streaming.runtime import new_run_dir, run_to_end, stream_table
from logtable.streaming.topics import balance_records, count_records


def _known_to(saved: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The saved rows of the keys that occur in ``rows``."""
    return saved.join(rows.select(key).distinct(), key, "left_semi")


# --- balances ---------------------------------------------------------------

TOTALS = "key string, txn_count long, balance long, last_time timestamp"


def _balance_changes(records: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    first = flag_seen(deliveries(records), known["record_numbers"], "topic_partition", "record_offset", "copy")
    first = flag_seen(first, known["sequences"], "producer_id", "producer_seq", "retry")
    new = first.where("accepted and not copy and not retry").select(*LOG_ORDER, "key", "amount", "event_time")
    return continued_aggregates(new, _known_to(known["totals"], new, "key"), ["key"], LOG_ORDER, time_bucket("record_ts"), {
        "txn_count": ("sum", F.lit(1).cast("long")), "balance": ("sum", F.col("amount")),
        "last_time": ("max", F.greatest(epoch(), F.col("event_time")))}).select(
        "topic_partition", "record_offset", "key", *[F.col(c).cast("long").alias(c) for c in ("txn_count", "balance")],
        "last_time")


def _balance_memory(records: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    delivered = records.where("key is not null and value is not null")
    return {"totals": _last_totals(changes),
            "record_numbers": seen_numbers(delivered, "topic_partition", "record_offset"),
            "sequences": seen_numbers(delivered, "producer_id", "producer_seq")}


def _last_totals(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["key"], ["txn_count", "balance", "last_time"], ["txn_count"])


BALANCE_CHANGES = OrderedJob(
    records="topic_partition int, record_offset long, record_ts timestamp, key string, value string, "
            "producer_id long, producer_seq int",
    output=f"topic_partition int, record_offset long, {TOTALS}",
    tables={"totals": (TOTALS, _last_totals), "record_numbers": SEEN, "sequences": SEEN},
    changes=_balance_changes, learned=_balance_memory)


def start_balance_changelog(spark: SparkSession, base_dir: str, run_dir: str, max_files_per_trigger: int | None = None,
                            source: DataFrame | None = None, partitions: Collection[int] | None = None,
                            publish: Sink | None = None, trigger: dict | None = None):
    """Start (or resume) the changelog of balances: a row after every accepted transaction.

    ``publish`` receives each batch as keyed records of the balance topic, with the
    batch's id (see ``topics``). ``source`` replaces the file stream, ``partitions`` names the
    partitions to wait for (by default those the table holds now), and ``trigger``
    replaces the one-time run.
    """
    if partitions is None:
        partitions = table_partitions(spark, base_dir, "transaction_records")
    log = source if source is not None else stream_table(spark, base_dir, "transaction_records", max_files_per_trigger)
    sink = publish and (lambda changes, batch_id: publish(balance_records(changes), batch_id))
    return BALANCE_CHANGES.start(log, run_dir, partitions, sink, trigger)


def bank_balance_stream_changelog(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the balance changelog over everything available and return all changes."""
    run_dir = new_run_dir(spark, "bank_balance_stream_changelog", work_dir)
    partitions = table_partitions(spark, base_dir, "transaction_records")
    run_to_end(start_balance_changelog(spark, base_dir, run_dir, max_files_per_trigger, partitions=partitions))
    return BALANCE_CHANGES.read_to_end(spark, run_dir, partitions)


# --- favourite colours --------------------------------------------------------

PLACE = "record_ts timestamp, topic_partition int, record_offset long"


def _votes(records: DataFrame) -> DataFrame:
    # Every accepted vote has a user. Joins by user tell Spark so for one of their sides only,
    # which would then be computed apart from the other.
    return records.select(*LOG_ORDER, parse_vote(F.col("value")).alias("v")).where(F.col("v.reason").isNull()) \
        .select(*LOG_ORDER, "v.user", "v.colour").where("user is not null")


def _colour_changes(records: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    votes = flag_seen(_votes(records).distinct(), known["record_numbers"], "topic_partition", "record_offset", "copy") \
        .where("not copy").drop("copy")
    # A user's last known colour enters as an earlier vote, which gives no rows of its own.
    both = votes.withColumn("fresh", F.lit(True)).unionByName(
        _known_to(known["users"], votes, "user").withColumn("fresh", F.lit(False)))
    signed = retraction_rows(both, keep=["fresh"]).where("fresh").drop("fresh")
    return continued_aggregates(signed, known["counts"], ["colour"], [*LOG_ORDER, "sub"], time_bucket("record_ts"),
                                {"count": ("sum", F.col("weight").cast("long"))}).select(
        *LOG_ORDER, F.col("sub").cast("int").alias("sub"), "colour", F.col("count").cast("long").alias("count"))


def _last_votes(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["user"], [*LOG_ORDER, "colour"])


def _last_counts(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["colour"], [*LOG_ORDER, "sub", "count"], [*LOG_ORDER, "sub"])


COLOUR_CHANGES = OrderedJob(
    records="topic_partition int, record_offset long, record_ts timestamp, value string",
    output=f"{PLACE}, sub int, colour string, count long",
    tables={"users": (f"user string, {PLACE}, colour string", _last_votes),
            "counts": (f"colour string, {PLACE}, sub int, count long", _last_counts), "record_numbers": SEEN},
    changes=_colour_changes,
    learned=lambda records, changes: {
        "users": _last_votes(_votes(records)), "counts": _last_counts(changes),
        "record_numbers": seen_numbers(records, "topic_partition", "record_offset")})


def start_colour_changelog(spark: SparkSession, base_dir: str, run_dir: str, max_files_per_trigger: int | None = None,
                           source: DataFrame | None = None, partitions: Collection[int] | None = None,
                           publish: Sink | None = None, trigger: dict | None = None):
    """Start (or resume) the changelog of colour counts: the old colour's loss, then the new one's gain.

    The parameters are those of ``start_balance_changelog``.
    """
    if partitions is None:
        partitions = table_partitions(spark, base_dir, "vote_records")
    log = source if source is not None else stream_table(spark, base_dir, "vote_records", max_files_per_trigger)
    sink = publish and (lambda changes, batch_id: publish(count_records(changes, "colour"), batch_id))
    return COLOUR_CHANGES.start(log, run_dir, partitions, sink, trigger)


def favourite_colour_stream_changelog(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the colour changelog over everything available and return all changes."""
    run_dir = new_run_dir(spark, "favourite_colour_stream_changelog", work_dir)
    partitions = table_partitions(spark, base_dir, "vote_records")
    run_to_end(start_colour_changelog(spark, base_dir, run_dir, max_files_per_trigger, partitions=partitions))
    return COLOUR_CHANGES.read_to_end(spark, run_dir, partitions).drop("record_ts")
