"""Consumer-group positions from the offset commit log.

The latest commit per (group, topic, partition) counts: greatest commit_ts,
then greatest committed_offset. A partition without a commit, or with a commit
below its first retained offset, starts at that first offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.sources.logs import read_table


def latest_commits(offsets: DataFrame) -> DataFrame:
    """group_id, topic, topic_partition, committed_offset of the latest commit."""
    pick = F.max_by("committed_offset", F.struct("commit_ts", "committed_offset"))
    return offsets.groupBy("group_id", "topic", "topic_partition").agg(pick.alias("committed_offset"))


def partition_positions(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per partition of ``records``: log_start, log_end, committed_offset, position.

    ``commits`` holds one group's latest commits for the topic. Both sides are
    one row per partition, so the join is small.
    """
    ranges = records.groupBy("topic_partition").agg(
        F.min("record_offset").alias("log_start"),
        (F.max("record_offset") + 1).alias("log_end"))
    joined = ranges.join(commits.select("topic_partition", "committed_offset"),
                         "topic_partition", "left")
    position = F.greatest(F.coalesce(F.col("committed_offset"), F.col("log_start")),
                          F.col("log_start"))
    return joined.withColumn("position", position)


def split_at_positions(spark: SparkSession, base_dir: str, records: DataFrame,
                       group_id: str, topic: str) -> tuple[DataFrame, DataFrame]:
    """(records before the group's position, records at or past it)."""
    commits = latest_commits(read_table(spark, base_dir, "consumer_offsets")
                             .where((F.col("group_id") == group_id) & (F.col("topic") == topic)))
    pos = partition_positions(records, commits).select("topic_partition", "position")
    tagged = records.join(F.broadcast(pos), "topic_partition", "inner")  # one row per partition
    before = tagged.where(F.col("record_offset") < F.col("position")).drop("position")
    after = tagged.where(F.col("record_offset") >= F.col("position")).drop("position")
    return before, after
