"""Runnable jobs: outputs, quarantines, and incremental runs over versioned state."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logtable import jobs
from logtable.plans import balances, enrichment, words
from logtable.sources.logs import LOG_ORDER, TABLE_SCHEMAS, read_table, table_path
from logtable.sources.sinks import PARTS_SCHEMA, latest_version, read_parts, read_state


def same(a, b):
    cols = a.columns
    assert sorted(tuple(r) for r in a.select(*cols).collect()) == \
        sorted(tuple(r) for r in b.select(*cols).collect())


def copy_prefix(spark, src, dst, table, fraction):
    """The first ``fraction`` of a log in log order, written under ``dst``."""
    df = read_table(spark, src, table)
    ranked = df.withColumn("_r", F.percent_rank().over(Window.orderBy(*LOG_ORDER)))
    ranked.where(F.col("_r") <= fraction).drop("_r").write.mode("overwrite") \
        .parquet(table_path(dst, table))


def test_pipelines_write_outputs(spark, sf001, tmp_path):
    out = str(tmp_path)
    paths = jobs.run_bank_balance(spark, sf001, out)
    same(spark.read.parquet(paths["balances"]), balances.bank_balance(spark, sf001))
    quarantine = spark.read.parquet(paths["quarantine"])
    assert quarantine.where("reject_reason is null").count() == 0
    assert quarantine.count() == balances.transaction_decode(spark, sf001) \
        .where("reject_reason is not null").count()
    paths = jobs.run_purchase_enrichment(spark, sf001, out)
    assert spark.read.parquet(paths["inner"]).count() == \
        enrichment.purchase_enrichment_inner(spark, sf001).count()
    paths = jobs.run_word_count(spark, sf001, out)
    same(words.decode_counts(spark.read.parquet(paths["wire"])), words.word_count(spark, sf001))


def test_incremental_word_counts(spark, sf001, tmp_path):
    part = str(tmp_path / "part")
    copy_prefix(spark, sf001, part, "line_records", 0.5)
    read_table(spark, sf001, "consumer_offsets").write.parquet(table_path(part, "consumer_offsets"))
    state = str(tmp_path / "state")
    jobs.resume_word_counts(spark, part, state, 1)
    jobs.resume_word_counts(spark, sf001, state, 2)
    counts, version = read_state(spark, state, jobs.COUNTS_SCHEMA)
    assert version == 2 and latest_version(spark, state) == 2
    same(counts, words.word_count(spark, sf001))


def test_first_resume_starts_from_group_commits(spark, sf001, tmp_path):
    state = str(tmp_path / "balances")
    jobs.resume_balances(spark, sf001, state, 1)
    got, _ = read_state(spark, state, jobs.BALANCES_SCHEMA)
    same(got, balances.balance_restart(spark, sf001))
    counts = str(tmp_path / "counts")
    jobs.resume_word_counts(spark, sf001, counts, 1)
    got, _ = read_state(spark, counts, jobs.COUNTS_SCHEMA)
    same(got, words.word_count_restart(spark, sf001))


def test_incremental_profiles(spark, sf001, tmp_path):
    part = str(tmp_path / "part")
    copy_prefix(spark, sf001, part, "profile_records", 0.4)
    table = str(tmp_path / "profiles")
    jobs.merge_profiles(spark, part, table)
    jobs.merge_profiles(spark, sf001, table)
    jobs.merge_profiles(spark, sf001, table)
    assert latest_version(spark, table) == 3
    same(read_parts(spark, table, jobs.PROFILES_SCHEMA), enrichment.profile_table(spark, sf001))


def test_merge_leaves_other_parts_alone(spark, tmp_path):
    """One changed and one deleted profile rewrite their own parts only."""
    base, table = str(tmp_path / "log"), str(tmp_path / "profiles")

    def arrive(offset, *rows):
        at = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
        spark.createDataFrame(
            [("profile-updates", 0, offset + i, at + dt.timedelta(minutes=offset + i), key, value) for i, (key, value) in enumerate(rows)],
            TABLE_SCHEMAS["profile_records"]).write.mode("append").parquet(table_path(base, "profile_records"))

    arrive(0, *((f"u{i}", f"first={i}") for i in range(40)))
    jobs.merge_profiles(spark, base, table, parts=1000)
    arrive(100, ("u1", "first=new"), ("u2", None))
    jobs.merge_profiles(spark, base, table, parts=1000)
    written = read_state(spark, table, PARTS_SCHEMA)[0].groupBy("written").count().collect()
    assert sorted(tuple(r) for r in written)[1] == (2, 1)
    got = {r.key: r.value for r in read_parts(spark, table, jobs.PROFILES_SCHEMA).collect()}
    assert got == {f"u{i}": f"first={i}" for i in range(40) if i != 2} | {"u1": "first=new"}


def test_retry_after_the_first_run_counts_once(spark, tmp_path):
    """A retry read by a later run adds nothing; a new transaction does."""
    base, state = str(tmp_path / "log"), str(tmp_path / "state")
    for table in ("balance_state", "consumer_offsets"):
        spark.createDataFrame([], TABLE_SCHEMAS[table]).write.parquet(table_path(base, table))

    def arrive(*rows):
        paid = '{"name": "ida", "amount": %d, "time": "2026-05-01T00:00:00Z"}'
        at = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
        spark.createDataFrame(
            [("txn-inbound", 0, offset, at + dt.timedelta(minutes=offset), "ida", paid % amount, producer, seq)
             for offset, amount, producer, seq in rows],
            TABLE_SCHEMAS["transaction_records"]).write.mode("append").parquet(table_path(base, "transaction_records"))

    arrive((3, 5, 1, 40), (4, 7, -1, -1))
    jobs.resume_balances(spark, base, state, 1)
    arrive((5, 5, 1, 40), (6, 7, -1, -1), (7, 20, 1, 41))
    jobs.resume_balances(spark, base, state, 2)
    arrive((8, 20, 1, 41), (9, 5, 1, 40), (10, 1, 2, 40))
    with pytest.raises(ValueError):
        jobs.resume_balances(spark, base, state, 2)
    jobs.resume_balances(spark, base, state, 3)
    got, _ = read_state(spark, state, jobs.BALANCES_SCHEMA)
    assert [(r.txn_count, r.balance) for r in got.collect()] == [(5, 40)]
    same(got, balances.bank_balance(spark, base))


def test_repaired_enrichment_is_repeatable(spark, sf001, tmp_path):
    before = enrichment.enrich_with_live_profiles(spark, sf001)
    added = enrichment.purchase_enrichment_backfill(spark, sf001)
    for _ in range(2):
        paths = jobs.repair_enrichment(spark, sf001, str(tmp_path))
    left, inner = (spark.read.parquet(f"{paths[x]}/state") for x in ("left", "inner"))
    assert paths["left"].endswith("version=2") and left.count() == before.count()
    assert inner.count() == before.where("matched").count() + added.count()
    same(left.where("matched").drop("matched"), inner)
    same(left.join(added, ["topic_partition", "record_offset"], "left_semi").select("key", "enriched"),
         added.select("key", "enriched"))


def test_transactions_over_more_partitions(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "transaction_records").distinct()
    new = spark.read.parquet(jobs.repartition_transactions(spark, sf001, str(tmp_path)))
    same(new.drop("new_partition", "new_offset"), log)
    rows = new.toPandas().sort_values(["record_ts", "topic_partition", "record_offset"])
    assert rows.groupby("new_partition").new_offset.apply(lambda x: x.tolist() == list(range(len(x)))).all()
    assert rows.groupby("key").new_partition.nunique().max() == 1
    assert rows.new_partition.between(0, 2 * rows.topic_partition.nunique() - 1).all()
    keys = rows.groupby("new_partition").key.nunique()
    assert keys.mean() < 100 or keys.max() <= 2 * keys.mean()


def test_erased_profiles_are_in_no_output(spark, sf001, tmp_path):
    paths = jobs.erase_profiles(spark, sf001, str(tmp_path))
    left, inner, log = (spark.read.parquet(paths[x]) for x in ("left", "inner", "log"))
    assert left.where("erased").count() > 0
    assert inner.count() == left.where("matched").count() == left.where("enriched not like '%UserInfo=null'").count()
    same(enrichment.table_snapshot(log), enrichment.profile_table(spark, sf001))
