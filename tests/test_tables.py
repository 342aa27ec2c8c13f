"""Latest-per-key tables, compaction and upsert merges on small built logs."""

from __future__ import annotations

import datetime as dt

from logtable.operators.tables import compact_log, merge_upserts, table_snapshot

T0 = dt.datetime(2026, 5, 1)
SCHEMA = ("topic string, topic_partition int, record_offset long, record_ts timestamp, "
          "key string, value string")


def log(spark, rows):
    """rows: (key, value) in arrival order; made up for the test."""
    return spark.createDataFrame(
        [("profile-updates", 0, i, T0 + dt.timedelta(minutes=i), k, v) for i, (k, v) in enumerate(rows)],
        SCHEMA)


def test_snapshot_and_compaction(spark):
    df = log(spark, [("a", "v1"), ("b", "x"), ("a", None), ("c", ""), ("a", "v2"), (None, "z"),
                     ("b", None)])
    assert sorted((r.key, r.value) for r in table_snapshot(df).collect()) == [("a", "v2"), ("c", "")]
    compacted = sorted((r.key, r.value) for r in compact_log(df).collect())
    assert compacted == [("a", "v2"), ("b", None), ("c", "")]


def test_merge_upserts(spark):
    saved = table_snapshot(log(spark, [("a", "v1"), ("b", "x"), ("d", "keep")]))
    updates = log(spark, [("a", None), ("b", "y"), ("a", "back"), ("e", "new"), ("b", None),
                          (None, "ignored")])
    updates = updates.withColumn("record_offset", updates.record_offset + 100) \
        .withColumn("record_ts", updates.record_ts + dt.timedelta(days=1))
    merged = sorted((r.key, r.value) for r in merge_upserts(saved, updates).collect())
    assert merged == [("a", "back"), ("d", "keep"), ("e", "new")]
