"""Streaming jobs: final results equal their batch twins however the log is
cut into micro-batches, across stops, restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logtable.plans import balances, colours, enrichment, words
from logtable.sources.logs import LOG_ORDER, read_table, table_path
from logtable.streaming import balances as sbal
from logtable.streaming import colours as scol
from logtable.streaming import purchases as spur
from logtable.streaming import runtime
from logtable.streaming import words as swords
from logtable.streaming.runtime import run_to_end

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
TABLES = ["line_records", "vote_records", "transaction_records", "profile_records",
          "purchase_records"]


def same(a, b):
    cols = a.columns
    assert sorted(cols) == sorted(b.columns)
    rows_a = sorted(tuple(r) for r in a.select(*cols).collect())
    rows_b = sorted(tuple(r) for r in b.select(*cols).collect())
    assert rows_a == rows_b


def write_slices(spark, src_dir, dst_dir, table, slices, upto=None):
    """Write ``table`` as ``slices`` files cut in log order; only the first
    ``upto`` are written (the rest can follow later, as new arrivals)."""
    df = read_table(spark, src_dir, table).withColumn(
        "_slice", F.ntile(slices).over(Window.orderBy(*LOG_ORDER))).toPandas()
    folder = table_path(dst_dir, table)
    os.makedirs(folder, exist_ok=True)
    for i in range(1, slices + 1):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if (upto is not None and i > upto) or os.path.exists(path):
            continue
        part = df[df["_slice"] == i].drop(columns="_slice")
        spark.createDataFrame(part, read_table(spark, src_dir, table).schema) \
            .coalesce(1).write.mode("overwrite").parquet(path + ".d")
        produced = [f for f in os.listdir(path + ".d") if f.endswith(".parquet")][0]
        os.replace(os.path.join(path + ".d", produced), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def sliced(spark, sf001):
    """The sf0.01 logs cut into three files each."""
    d = tempfile.mkdtemp(prefix="logtable-sliced-")
    for t in TABLES:
        write_slices(spark, sf001, d, t, 3)
    return d


def drop_last_commit(run_dir, checkpoint="checkpoint"):
    """Make the last micro-batch look unfinished, as after a crash before its commit."""
    commits = os.path.join(run_dir, checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_word_count_restart_and_replay(spark, sf001, tmp_path):
    src = str(tmp_path / "src")
    write_slices(spark, sf001, src, "line_records", 4, upto=2)
    run = str(tmp_path / "run")
    run_to_end(swords.start_word_count(spark, src, run, max_files_per_trigger=1))
    write_slices(spark, sf001, src, "line_records", 4)
    run_to_end(swords.start_word_count(spark, src, run, max_files_per_trigger=1))
    drop_last_commit(run)
    run_to_end(swords.start_word_count(spark, src, run, max_files_per_trigger=1))
    same(swords.read_word_counts(spark, run), words.word_count(spark, sf001))


def test_word_count_stream(spark, sliced, sf001):
    same(swords.word_count_stream(spark, sliced, max_files_per_trigger=1),
         words.word_count(spark, sf001))


def test_favourite_colour_restart_and_replay(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "FULL_TABLE_EVERY", 2)
    src = str(tmp_path / "src")
    write_slices(spark, sf001, src, "vote_records", 5, upto=2)
    run = str(tmp_path / "run")
    run_to_end(scol.start_colour_counts(spark, src, run, max_files_per_trigger=1))
    drop_last_commit(run)
    write_slices(spark, sf001, src, "vote_records", 5)
    run_to_end(scol.start_colour_counts(spark, src, run, max_files_per_trigger=1))
    same(scol.read_colour_counts(spark, run), colours.favourite_colour(spark, sf001))
    same(scol.read_user_colours(spark, run), colours.user_colours(spark, sf001))


def test_bank_balance_restart_and_replay(spark, sf001, tmp_path):
    src = str(tmp_path / "src")
    write_slices(spark, sf001, src, "transaction_records", 3, upto=2)
    run = str(tmp_path / "run")
    run_to_end(sbal.start_bank_balance(spark, src, run, max_files_per_trigger=1))
    drop_last_commit(run)
    write_slices(spark, sf001, src, "transaction_records", 3)
    run_to_end(sbal.start_bank_balance(spark, src, run, max_files_per_trigger=1))
    same(sbal.read_balances(spark, run), balances.bank_balance(spark, sf001))


def brute_force_redeliveries(spark, base_dir):
    """Survivors by the definition, computed in pandas over the whole log."""
    df = read_table(spark, base_dir, "transaction_records").toPandas() \
        .drop_duplicates(["topic_partition", "record_offset"]) \
        .sort_values(["record_ts", "topic_partition", "record_offset"])
    keep = []
    first = {}
    for row in df.itertuples(index=False):
        if row.producer_id < 0:
            keep.append((row.topic_partition, row.record_offset))
            continue
        k = (row.producer_id, row.producer_seq)
        if k not in first:
            first[k] = row.record_ts
            keep.append((row.topic_partition, row.record_offset))
        elif row.record_ts - first[k] > pd.Timedelta(minutes=10):
            keep.append((row.topic_partition, row.record_offset))
    return set(keep)


def test_transaction_dedupe_stream(spark, sliced, sf001):
    got = sbal.transaction_dedupe_stream(spark, sliced, max_files_per_trigger=1)
    ids = {(r.topic_partition, r.record_offset) for r in
           got.select("topic_partition", "record_offset").collect()}
    assert got.count() == len(ids)
    assert ids == brute_force_redeliveries(spark, sf001)


def test_transaction_windows_stream(spark, sliced, sf001):
    got = {r.window_start: (r.txn_count, r.amount_sum) for r in
           sbal.transaction_windows_stream(spark, sliced, max_files_per_trigger=1).collect()}
    acc = balances.accepted(balances.transactions(spark, sf001))
    run_max = F.max("event_time").over(Window.orderBy(*LOG_ORDER).rowsBetween(
        Window.unboundedPreceding, -1))
    flagged = acc.withColumn("late", F.col("event_time") < run_max - F.expr("INTERVAL 1 HOUR"))
    hours = flagged.groupBy(F.window("event_time", "1 hour").start.alias("h")).agg(
        F.count(F.when(~F.coalesce("late", F.lit(False)), 1)).alias("lo_n"),
        F.count("*").alias("hi_n")).collect()
    hour_set = {r.h for r in hours if r.lo_n > 0}
    assert hour_set <= set(got)
    for r in hours:
        if r.h in got:
            assert r.lo_n <= got[r.h][0] <= r.hi_n


def test_purchases_hourly_stream(spark, sliced, sf001):
    got = spur.purchases_hourly_stream(spark, sliced, max_files_per_trigger=1)
    want = enrichment.purchases(spark, sf001).groupBy(F.date_trunc("hour", "record_ts").alias("window_start")).agg(
        F.count("*").alias("purchases"), F.count_distinct("key").alias("buyers"))
    same(got, want)


def test_purchase_enrichment_stream(spark, sliced, sf001):
    got = spur.purchase_enrichment_stream(spark, sliced, max_files_per_trigger=1)
    want = enrichment.enrich_with_live_profiles(spark, sf001).select(*spur.OUTPUT_COLUMNS)
    same(got, want)


def test_purchase_enrichment_replay_stream(spark, sliced, sf001):
    got = spur.purchase_enrichment_replay_stream(spark, sliced, max_files_per_trigger=1)
    want = enrichment.enrich_with_final_table(spark, sf001, "left")
    same(got, want)


def test_word_changelog_stream_across_restart(spark, sf001, tmp_path, monkeypatch):
    """Counts go on over restarts, a replayed batch, and full and partial totals."""
    monkeypatch.setattr(runtime, "FULL_TABLE_EVERY", 2)
    src = str(tmp_path / "src")
    write_slices(spark, sf001, src, "line_records", 5, upto=2)
    run = str(tmp_path / "run")
    run_to_end(swords.start_word_changelog(spark, src, run, max_files_per_trigger=1))
    drop_last_commit(run, "changelog-checkpoint")
    write_slices(spark, sf001, src, "line_records", 5)
    run_to_end(swords.start_word_changelog(spark, src, run, max_files_per_trigger=1))
    same(swords.read_word_changelog(spark, run), words.word_count_changelog(spark, sf001))


def write_arrivals(spark, base, table, files, columns=""):
    """One file per list of rows, in the order in which a stream will read them."""
    folder = table_path(base, table)
    os.makedirs(folder, exist_ok=True)
    schema = ("topic string, topic_partition int, record_offset long, record_ts timestamp, "
              "key string, value string" + columns)
    for i, rows in enumerate(files):
        made = tempfile.mkdtemp()
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(made)
        name = next(f for f in os.listdir(made) if f.endswith(".parquet"))
        path = os.path.join(folder, f"part-{i}.parquet")
        os.replace(os.path.join(made, name), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_older_vote_read_late_keeps_its_colour(spark, tmp_path):
    """A vote file read after a newer one moves no count, but its colour is listed."""
    votes = [("colour-votes", 0, i, T0 + dt.timedelta(minutes=i), None, v)
             for i, v in enumerate(["kai,blue", "lou,green", "kai,red"])]
    write_arrivals(spark, str(tmp_path / "log"), "vote_records", [votes[2:], votes[:2]])
    got = scol.favourite_colour_stream(spark, str(tmp_path / "log"), max_files_per_trigger=1)
    assert {r.colour: r["count"] for r in got.collect()} == {"blue": 0, "green": 1, "red": 1}


def test_hours_wait_for_the_slowest_partition(spark, tmp_path):
    """One file per partition and trigger: every record counts, and each hour comes once."""
    base = str(tmp_path / "log")
    hours = [T0 + dt.timedelta(hours=h, minutes=5) for h in range(8)]
    write_arrivals(spark, base, "purchase_records", [
        [("purchase-events", p, i, t, f"b{i % 2}{p}", "x") for i, t in enumerate(hours)] for p in range(3)])
    got = spur.purchases_hourly_stream(spark, base, max_files_per_trigger=1).collect()
    assert sorted((r.purchases, r.buyers) for r in got) == [(3, 3)] * 8

    paid = '{"name": "c", "amount": %d, "time": "%s"}'
    write_arrivals(spark, base, "transaction_records", [
        [("txn-inbound", p, i, t, "c", paid % (p + 1, t.strftime("%Y-%m-%dT%H:%M:%SZ")), 5, 100 * p + i)
         for i, t in enumerate(hours)] for p in range(3)], ", producer_id long, producer_seq int")
    got = sbal.transaction_windows_stream(spark, base, max_files_per_trigger=1).collect()
    assert sorted((r.txn_count, r.amount_sum) for r in got) == [(3, 6)] * 8


def test_redeliveries_across_distant_partitions(spark, tmp_path):
    """One file per partition and trigger: only deliveries within ten minutes of the first are dropped."""
    base = str(tmp_path / "log")

    def row(part, offset, minute, producer, seq):
        return ("txn-inbound", part, offset, T0 + dt.timedelta(minutes=minute), "c", "{}", producer, seq)

    retried = [row(0, 10, 0, 5, 1), row(0, 11, 4, 5, 1), row(0, 12, 62, 5, 1), row(0, 13, 64, 5, 1)]
    crossing = [row(1, 7, 1, 8, 3), row(1, 8, 300, -1, -1), row(1, 8, 300, -1, -1)]
    behind = [row(2, 0, 3, 8, 3), row(2, 1, 90, 8, 3), row(2, 2, 301, 9, 1)]
    after = [row(0, 14, 400, 5, 1), row(0, 13, 64, 5, 1), row(1, 9, 401, 8, 3), row(2, 3, 402, 9, 1)]
    write_arrivals(spark, base, "transaction_records", [behind, crossing, retried, after],
                   ", producer_id long, producer_seq int")
    got = sbal.transaction_dedupe_stream(spark, base, max_files_per_trigger=1).collect()
    assert sorted((r.topic_partition, r.record_offset) for r in got) == [
        (0, 10), (0, 12), (0, 13), (0, 14), (1, 7), (1, 8), (1, 9), (2, 1), (2, 2), (2, 3)]


def test_stream_keeps_running_between_arrivals(spark, tmp_path):
    """One started query counts a file that is there and one that arrives later."""
    base, run = str(tmp_path / "log"), str(tmp_path / "run")
    first, second = ([("text-lines", 0, i, T0, None, line)] for i, line in enumerate(["sun moon", "moon"]))
    write_arrivals(spark, base, "line_records", [first])
    query = swords.start_word_count(spark, base, run, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert {r.word: r["count"] for r in swords.read_word_counts(spark, run).collect()} == {"sun": 1, "moon": 1}
        write_arrivals(spark, base, "line_records", [[], second])
        query.processAllAvailable()
        assert {r.word: r["count"] for r in swords.read_word_counts(spark, run).collect()} == {"sun": 1, "moon": 2}
    finally:
        query.stop()
