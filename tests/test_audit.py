"""Operational reports against SQL oracles."""

from __future__ import annotations

import pytest

from logtable.plans import audit, audit_sql
from tests.oracle import assert_same, run_sql


@pytest.mark.parametrize("name,key", [
    ("offset_audit", ["topic", "topic_partition"]),
    ("hot_keys", ["topic", "key"]),
    ("consumer_lag", ["group_id", "topic_partition"]),
])
def test_oracles(spark, sf001, name, key):
    got = getattr(audit, name)(spark, sf001)
    assert_same(got, run_sql(sf001, getattr(audit_sql, name.upper())), key)


def test_flagged(spark):
    rows = spark.createDataFrame([("a", 0, 0, 0), ("b", 2, 0, 0), ("c", 0, 1, 0), ("d", 0, 0, 3)],
                                 "topic string, copies long, gaps long, ts_regressions long")
    assert {r.topic for r in audit.flagged_partitions(rows).collect()} == {"b", "c", "d"}
