"""Favourite-colour counts kept current as votes stream in.

Each micro-batch publishes two outputs in its own ``batch_id`` folder:

1. ``user_colours``: the users who voted, with their latest colour, the colour
   it replaces (``old``) and the colours they voted in the batch (``voted``).
   Read as a table, this is the staged user-colour table.
2. ``counts``: the colours touched, with their counts. A user who changed
   leaves ``old`` (-1) and enters the new colour (+1); a colour that was only
   voted in passing is listed without moving a count.

A batch needs a user's latest vote and set of colours only, which exported
copies do not change, and which combine before the shuffle, so busy users and
colours never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.functions import DEFAULT_COLOURS, parse_vote
from logtable.sources.logs import LOG_ORDER
from logtable.streaming.ordered import Sink
from logtable.streaming.runtime import (
    batch_writer,
    is_full_batch,
    latest_by_batch,
    new_run_dir,
    read_batches,
    run_to_end,
    stream_table,
    table_before,
)

USERS_SCHEMA = ("user string, record_ts timestamp, topic_partition int, record_offset long, "
                "colour string, old string, voted array<string>")
COUNTS_SCHEMA = "colour string, count long, batch_id long"


def _latest_vote() -> Column:
    """A group's latest vote: its place in the log, then its colour."""
    return F.max(F.struct(*LOG_ORDER, "colour"))


def start_colour_counts(spark: SparkSession, base_dir: str, run_dir: str,
                        max_files_per_trigger: int | None = None,
                        colours: tuple[str, ...] = DEFAULT_COLOURS,
                        source: DataFrame | None = None, publish: Sink | None = None, trigger: dict | None = None):
    """Start (or resume) the colour counts; outputs are written below ``run_dir``.

    ``source`` replaces the file stream under ``base_dir`` (for example a Kafka
    topic in the record layout) and ``trigger`` the one-time run, for example
    ``{"processingTime": "10 seconds"}``. ``publish`` receives each batch of changed
    counts with its id.
    """
    log = source if source is not None else \
        stream_table(spark, base_dir, "vote_records", max_files_per_trigger)
    votes = log.select(*LOG_ORDER, parse_vote(F.col("value"), colours).alias("v")) \
        .where(F.col("v.reason").isNull()).select(*LOG_ORDER, "v.user", "v.colour")

    def count(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = table_before(session, f"{run_dir}/user_colours", USERS_SCHEMA, batch_id) \
            .groupBy("user").agg(_latest_vote().alias("before"))
        voted = batch.groupBy("user").agg(_latest_vote().alias("latest"), F.collect_set("colour").alias("voted"))
        users = voted.join(known, "user", "full" if is_full_batch(batch_id) else "left").select(
            "user", F.greatest("latest", "before").alias("now"), F.col("before.colour").alias("old"), "voted")
        batch_writer(f"{run_dir}/user_colours")(users.select("user", "now.*", "old", "voted"), batch_id)

        staged = session.read.schema(USERS_SCHEMA).parquet(f"{run_dir}/user_colours/batch_id={batch_id}")
        touched = staged.select(F.col("colour").alias("now"), "old",
                                F.explode(F.array_union("voted", F.array("old"))).alias("colour"))
        weight = F.col("colour").eqNullSafe(F.col("now")).cast("long") \
            - F.col("colour").eqNullSafe(F.col("old")).cast("long")
        moved = touched.where(F.col("colour").isNotNull()).groupBy("colour").agg(F.sum(weight).alias("moved"))
        before = latest_by_batch(read_batches(session, f"{run_dir}/counts", COUNTS_SCHEMA)
                                 .where(F.col("batch_id") < batch_id), ["colour"], ["count"])
        counts = moved.join(before, "colour", "left").select(
            "colour", (F.coalesce("count", F.lit(0)) + F.col("moved")).alias("count"))
        batch_writer(f"{run_dir}/counts")(counts, batch_id)
        if publish:
            publish(session.read.schema("colour string, count long").parquet(f"{run_dir}/counts/batch_id={batch_id}"), batch_id)

    return (votes.writeStream.foreachBatch(count)
            .option("checkpointLocation", f"{run_dir}/checkpoint")
            .trigger(**trigger or {"availableNow": True})
            .start())


def read_colour_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    """The published colour counts: colour, count."""
    return latest_by_batch(read_batches(spark, f"{run_dir}/counts", COUNTS_SCHEMA), ["colour"], ["count"])


def read_user_colours(spark: SparkSession, run_dir: str) -> DataFrame:
    """The staged user-colour table: user, colour, updated_ts."""
    staged = read_batches(spark, f"{run_dir}/user_colours", f"{USERS_SCHEMA}, batch_id long")
    latest = staged.groupBy("user").agg(_latest_vote().alias("l"))
    return latest.select("user", F.col("l.colour").alias("colour"), F.col("l.record_ts").alias("updated_ts"))


def favourite_colour_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available and return the colour counts."""
    run_dir = new_run_dir(spark, "favourite_colour_stream", work_dir)
    run_to_end(start_colour_counts(spark, base_dir, run_dir, max_files_per_trigger))
    return read_colour_counts(spark, run_dir)
