"""Operational reports over the exported logs: partition health, consumer lag
and hot keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.operators.positions import latest_commits, partition_positions
from logtable.operators.records import drop_copies
from logtable.operators.scan import neighbour_value
from logtable.sources.logs import TABLE_TOPICS, read_table

RECORD_TABLES = ["line_records", "vote_records", "transaction_records", "profile_records",
                 "purchase_records"]

# Consumer groups and the topic each one reads.
GROUP_TOPICS = {
    "word-agg": "text-lines",
    "colour-agg": "colour-votes",
    "balance-agg": "txn-inbound",
    "enricher": "purchase-events",
}

# Offsets per slice of a partition in the time-order check.
OFFSET_SLICE = 1 << 16


def _all_records(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    frames = [read_table(spark, base_dir, t).select(*columns) for t in RECORD_TABLES]
    return reduce(DataFrame.unionByName, frames)


def offset_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: rows, records, copies, offset range, gaps, time range
    and time regressions (a record older than the record just below it).

    Copies are counted while de-duplicating (one shuffle by record id). The
    regression check compares neighbours in offset order, sliced into offset
    ranges so a large partition spreads over many tasks.
    """
    raw = _all_records(spark, base_dir, ["topic", "topic_partition", "record_offset", "record_ts"])
    recs = raw.groupBy("topic", "topic_partition", "record_offset").agg(
        F.count("*").alias("n"), F.first("record_ts").alias("record_ts"))
    prev = neighbour_value(recs, ["topic", "topic_partition"], ["record_offset"],
                           F.floor(F.col("record_offset") / OFFSET_SLICE), F.col("record_ts"),
                           "_prev_ts")
    agg = prev.groupBy("topic", "topic_partition").agg(
        F.sum("n").alias("rows"), F.count("*").alias("records"),
        F.min("record_offset").alias("first_offset"), F.max("record_offset").alias("last_offset"),
        F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts"),
        F.count(F.when(F.col("record_ts") < F.col("_prev_ts"), 1)).alias("ts_regressions"))
    return agg.select(
        "topic", "topic_partition", F.col("rows").cast("long").alias("rows"), "records",
        (F.col("rows") - F.col("records")).cast("long").alias("copies"),
        "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
        "first_ts", "last_ts", "ts_regressions")


def flagged_partitions(audit: DataFrame) -> DataFrame:
    """Partitions of an ``offset_audit`` with copies, gaps or time regressions."""
    return audit.where((F.col("copies") > 0) | (F.col("gaps") > 0) | (F.col("ts_regressions") > 0))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer group and partition of its topic: committed offset, log
    range, and lag = distinct offsets at or past the group's position."""
    commits = latest_commits(read_table(spark, base_dir, "consumer_offsets"))
    topic_tables = {topic: table for table, topic in TABLE_TOPICS.items()}
    parts = []
    for group, topic in GROUP_TOPICS.items():
        offsets = drop_copies(read_table(spark, base_dir, topic_tables[topic])
                              .select("topic_partition", "record_offset"))
        mine = commits.where((F.col("group_id") == group) & (F.col("topic") == topic))
        # No record lies below the log's start, so "at or past the position" is
        # "at or past the commit, or no commit". Commits are one row per partition.
        ahead = F.coalesce(F.col("record_offset") >= F.col("committed_offset"), F.lit(True))
        ranges = offsets.join(F.broadcast(mine.select("topic_partition", "committed_offset")),
                              "topic_partition", "left").groupBy("topic_partition").agg(
            F.max("committed_offset").alias("committed_offset"),
            F.min("record_offset").alias("log_start"),
            (F.max("record_offset") + 1).alias("log_end"),
            F.count_if(ahead).alias("lag"))
        parts.append(ranges.select(
            F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "topic_partition",
            "committed_offset", "log_start", "log_end", "lag"))
    return reduce(DataFrame.unionByName, parts)


def hot_keys(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their topic's keyed records.

    Counting per (topic, key) combines map-side, so the hot keys being looked
    for never overload a task; the per-topic totals are a handful of rows.
    """
    # Copies are identical rows, so whole-row de-duplication (a hash aggregate)
    # keeps one row per record of each topic.
    recs = _all_records(spark, base_dir, ["topic", "topic_partition", "record_offset", "key"]) \
        .distinct()
    per_key = recs.where(F.col("key").isNotNull()).groupBy("topic", "key") \
        .agg(F.count("*").alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("n"))
    return per_key.join(F.broadcast(totals), "topic").where(F.col("records") >= F.col("n") * F.lit(share)) \
        .select("topic", "key", "records", (F.col("records") / F.col("n")).alias("share"))
