"""Purchase enrichment and profile reports: the demo scenarios and SQL oracles."""

from __future__ import annotations

import datetime as dt

import pytest

from logtable.plans import enrichment, enrichment_sql
from tests.oracle import assert_same, run_sql

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("topic string, topic_partition int, record_offset long, record_ts timestamp, "
          "key string, value string")

# (log, key, value) in arrival order, made up for the test: a buyer known only
# later, one deleted between two purchases, and one never known.
SCENARIO = [
    ("purchases", "mo", "lamp"),
    ("profiles", "mo", "mo-a"),
    ("profiles", "pia", "pia-a"),
    ("purchases", "pia", "rug"),
    ("profiles", "mo", "mo-b"),
    ("profiles", "pia", None),
    ("purchases", "pia", "vase"),
    ("purchases", "mo", "chair"),
    ("purchases", "zed", "desk"),
]


def write_scenario(spark, tmp_path, rows=SCENARIO, same_time=False):
    prof, purch = [], []
    for i, (log, key, value) in enumerate(rows):
        ts = T0 if same_time else T0 + dt.timedelta(seconds=i)
        target = prof if log == "profiles" else purch
        target.append((log, 0, len(target), ts, key, value))
    spark.createDataFrame(prof, SCHEMA).write.parquet(f"{tmp_path}/profile_records.parquet")
    spark.createDataFrame(purch, SCHEMA).write.parquet(f"{tmp_path}/purchase_records.parquet")
    return str(tmp_path)


def enriched(df):
    return [r.enriched for r in df.orderBy("record_offset").collect()]


def test_final_table_joins(spark, tmp_path):
    base = write_scenario(spark, tmp_path)
    left = enriched(enrichment.purchase_enrichment_left(spark, base))
    assert left == ["Purchase=lamp,UserInfo=[mo-b]", "Purchase=rug,UserInfo=null",
                    "Purchase=vase,UserInfo=null", "Purchase=chair,UserInfo=[mo-b]",
                    "Purchase=desk,UserInfo=null"]
    assert len(enriched(enrichment.purchase_enrichment_inner(spark, base))) == 2


def test_asof_joins(spark, tmp_path):
    base = write_scenario(spark, tmp_path)
    left = enriched(enrichment.purchase_enrichment_asof_left(spark, base))
    assert left == ["Purchase=lamp,UserInfo=null", "Purchase=rug,UserInfo=[pia-a]",
                    "Purchase=vase,UserInfo=null", "Purchase=chair,UserInfo=[mo-b]",
                    "Purchase=desk,UserInfo=null"]
    assert len(enriched(enrichment.purchase_enrichment_asof_inner(spark, base))) == 2


def test_asof_tie_profile_first(spark, tmp_path):
    base = write_scenario(spark, tmp_path, [("purchases", "u", "a"), ("profiles", "u", ""),
                                            ("purchases", "u", "b")], same_time=True)
    assert enriched(enrichment.purchase_enrichment_asof_left(spark, base)) == [
        "Purchase=a,UserInfo=[]", "Purchase=b,UserInfo=[]"]


def test_profile_reports(spark, tmp_path):
    base = write_scenario(spark, tmp_path)
    assert {r.key: r.value for r in enrichment.profile_table(spark, base).collect()} == {
        "mo": "mo-b"}
    compact = {r.key: r.value for r in enrichment.compact_profile_log(spark, base).collect()}
    assert compact == {"mo": "mo-b", "pia": None}
    orphans = {r.key: (r.purchases, r.ever_profiled) for r in
               enrichment.orphan_purchases(spark, base).collect()}
    assert orphans == {"pia": (2, True), "zed": (1, False)}


@pytest.mark.parametrize("name,key", [
    ("purchase_enrichment_left", ["topic_partition", "record_offset"]),
    ("purchase_enrichment_inner", ["topic_partition", "record_offset"]),
    ("purchase_enrichment_asof_left", ["topic_partition", "record_offset"]),
    ("purchase_enrichment_asof_inner", ["topic_partition", "record_offset"]),
    ("purchase_enrichment_backfill", ["topic_partition", "record_offset"]),
    ("profile_table", ["key"]),
    ("profile_table_as_of", ["key"]),
    ("compact_profile_log", ["key"]),
    ("profile_upsert_merge", ["key"]),
    ("profile_history", ["topic_partition", "record_offset"]),
    ("profile_churn", ["key"]),
    ("orphan_purchases", ["key"]),
    ("buyer_summary", ["key"]),
    ("purchase_sessions", ["key", "session_start"]),
    ("enrichment_match_daily", ["day"]),
])
def test_oracles(spark, sf001, name, key):
    got = getattr(enrichment, name)(spark, sf001)
    assert_same(got, run_sql(sf001, getattr(enrichment_sql, name.upper())), key)
