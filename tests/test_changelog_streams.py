"""Live changelogs equal their batch forms however partitions are read, and across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logtable.plans import balances, colours, enrichment
from logtable.plans import words as word_plans
from logtable.sources.logs import read_table, table_path
from logtable.streaming import changelogs, purchases, runtime, topics, words
from logtable.streaming.hours import table_partitions
from logtable.streaming.runtime import run_to_end
from tests.test_streaming import T0, drop_last_commit, same, sliced, write_arrivals

JOBS = {
    "transaction_records": (changelogs.start_balance_changelog, changelogs.BALANCE_CHANGES, balances.bank_balance_changelog),
    "vote_records": (changelogs.start_colour_changelog, changelogs.COLOUR_CHANGES, colours.favourite_colour_changelog),
}


def write_by_partition(spark, src, dst, table, upto=None):
    """Each partition of ``table`` as one file with its first half, and then one with the rest."""
    folder = table_path(dst, table)
    os.makedirs(folder, exist_ok=True)
    log = read_table(spark, src, table)
    middle = log.groupBy("topic_partition").agg(F.expr("percentile_approx(record_offset, 0.5)").alias("middle"))
    halves = log.join(middle, "topic_partition").withColumn("late", (F.col("record_offset") > F.col("middle")).cast("int"))
    partitions = sorted(table_partitions(spark, src, table))
    wanted = [(late, p) for late in (0, 1) for p in partitions]
    for i, (late, p) in enumerate(wanted[:upto]):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            halves.where((F.col("late") == late) & (F.col("topic_partition") == p)).select(*log.columns) \
                .toPandas().to_parquet(path, coerce_timestamps="us", index=False)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.mark.parametrize("table", JOBS)
def test_changelog_of_partitions_read_far_apart(spark, sf001, tmp_path, monkeypatch, table):
    monkeypatch.setattr(runtime, "FULL_TABLE_EVERY", 2)
    start, job, batch_form = JOBS[table]
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    partitions = table_partitions(spark, sf001, table)
    topic = {}

    def publish(records, batch_id):
        topic[batch_id] = records.count()

    write_by_partition(spark, sf001, src, table, upto=len(partitions) + 1)
    options = {"max_files_per_trigger": 1, "partitions": partitions, "publish": publish}
    run_to_end(start(spark, src, run, **options))
    drop_last_commit(run)
    write_by_partition(spark, sf001, src, table)
    run_to_end(start(spark, src, run, **options))
    assert sum(topic.values()) == job.read(spark, run).count() > 0
    want = batch_form(spark, sf001)
    same(job.read_to_end(spark, run, partitions).select(want.columns), want)
    # Only the folders since the last full batch but one remain, apart from those of the first run.
    assert len([f for f in os.listdir(f"{run}/record_numbers") if f.startswith("batch")]) <= 2 * 4


def test_purchases_wait_for_profiles_read_late(spark, sf001, tmp_path):
    """Profile partitions are read after the purchases they belong to, and the stream stops in between."""
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    lanes = purchases.enrichment_lanes(spark, sf001)
    write_by_partition(spark, sf001, src, "purchase_records")
    write_by_partition(spark, sf001, src, "profile_records", upto=1)
    run_to_end(purchases.start_live_enrichment(spark, src, run, max_files_per_trigger=3, lanes=lanes))
    assert purchases.LIVE_ENRICHMENT.read(spark, run).isEmpty()
    write_by_partition(spark, sf001, src, "profile_records")
    drop_last_commit(run)
    run_to_end(purchases.start_live_enrichment(spark, src, run, max_files_per_trigger=3, lanes=lanes))
    want = enrichment.enrich_with_live_profiles(spark, sf001).select(*purchases.OUTPUT_COLUMNS)
    same(purchases.LIVE_ENRICHMENT.read_to_end(spark, run, lanes), want)
    written = purchases.LIVE_ENRICHMENT.read(spark, run)
    assert written.count() > 0.9 * want.count()
    same(purchases.read_enriched(spark, run, "inner"), written.where("matched"))


def test_a_long_stream_keeps_few_folders(spark, tmp_path, monkeypatch):
    """Many small batches leave a bounded number of folders, and a restart goes on from the same counts."""
    monkeypatch.setattr(runtime, "FULL_TABLE_EVERY", 3)
    src, run = str(tmp_path / "src"), str(tmp_path / "run")
    lines = [[("text-lines", 0, i, T0, None, f"sun w{i % 4}")] * 2 for i in range(14)]
    write_arrivals(spark, src, "line_records", lines[:12])
    run_to_end(words.start_word_count(spark, src, run, max_files_per_trigger=1))
    for table in ("changes", "record_numbers"):
        assert len([f for f in os.listdir(f"{run}/{table}") if f.startswith("batch")]) <= 6
    write_arrivals(spark, src, "line_records", lines)
    run_to_end(words.start_word_count(spark, src, run))
    assert {r.word: r["count"] for r in words.read_word_counts(spark, run).collect()} == {
        "sun": 14, "w0": 4, "w1": 4, "w2": 3, "w3": 3}


def test_topics_hold_each_record_once(spark, sliced, sf001, tmp_path):
    """A sink that gets the last batch of every job twice still holds the same records."""
    run = str(tmp_path)
    folders = {t: topics.topic_folder(f"{run}/topics/{t}") for t in (
        topics.WORDS, topics.COLOURS, topics.BALANCES, topics.PURCHASES, topics.MATCHED)}
    for attempt in range(2):
        for query in topics.publish_results(spark, sliced, run, folders, max_files_per_trigger=1):
            run_to_end(query)
        if not attempt:
            for job in ("words", "colours", "balances", "purchases"):
                drop_last_commit(f"{run}/{job}")
    got = topics.read_topics(spark, f"{run}/topics")
    want = {
        topics.WORDS: topics.count_records(word_plans.word_count(spark, sf001), "word"),
        topics.COLOURS: topics.count_records(colours.favourite_colour(spark, sf001), "colour"),
        topics.BALANCES: topics.balance_records(balances.bank_balance(spark, sf001))}
    for topic, records in want.items():
        same(got.where(F.col("topic") == topic).select("key", "value"), records)
    sent = got.where(F.col("topic") == topics.PURCHASES)
    assert sent.count() == sent.select("source_partition", "source_offset").distinct().count() > 0
