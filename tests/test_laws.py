"""Laws between jobs, and plan checks: no Python in batch jobs, no
single-partition exchange except after a top-n limit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtable.operators.tables import table_snapshot
from logtable.plans import audit, balances, colours, enrichment, words


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_compaction_keeps_the_table(spark, sf001):
    compacted = enrichment.compact_profile_log(spark, sf001)
    assert rows(table_snapshot(compacted)) == rows(enrichment.profile_table(spark, sf001))


def test_colour_counts_sum_to_users(spark, sf001):
    total = colours.favourite_colour(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == colours.user_colours(spark, sf001).count()


def test_word_counts_sum_to_words(spark, sf001):
    total = words.word_count(spark, sf001).agg(F.sum("count")).first()[0]
    assert total == words.tokenize_lines(spark, sf001).count()


def test_retraction_rows_sum_to_counts(spark, sf001):
    summed = colours.colour_retraction_rows(spark, sf001).groupBy("colour") \
        .agg(F.sum("weight").cast("long").alias("count"))
    assert rows(summed) == rows(colours.favourite_colour(spark, sf001))


def test_changelog_last_rows_equal_balances(spark, sf001):
    log = balances.bank_balance_changelog(spark, sf001)
    last = log.groupBy("key").agg(F.max_by(F.struct("txn_count", "balance", "last_time"),
                                           F.col("txn_count")).alias("b")) \
        .select("key", "b.txn_count", "b.balance", "b.last_time")
    assert rows(last) == rows(balances.bank_balance(spark, sf001))


BATCH_JOBS = [
    (words, ["word_count", "tokenize_lines", "word_count_changelog", "word_count_by_hour",
             "distinct_words_approx", "heavy_hitter_words", "wire_decode_roundtrip",
             "word_count_restart"]),
    (colours, ["favourite_colour", "vote_parse", "user_colours", "colour_retraction_rows",
               "favourite_colour_changelog", "colour_changelog_hourly", "colour_counts_daily",
               "colour_switches", "vote_reject_daily"]),
    (balances, ["bank_balance", "transaction_decode", "bank_balance_changelog", "balance_payloads",
                "balance_restart", "dedupe_retries", "late_transactions", "balance_as_of",
                "daily_closing_balances", "lowest_running_balance", "balance_quantiles",
                "daily_transaction_totals", "approx_daily_customers", "customer_activity_summary",
                "producer_sequence_audit", "transaction_reject_daily", "balance_daily_activity"]),
    (enrichment, ["purchase_enrichment_left", "purchase_enrichment_asof_left", "profile_table",
                  "profile_table_as_of",
                  "compact_profile_log", "profile_upsert_merge", "profile_history",
                  "profile_churn", "orphan_purchases", "buyer_summary", "purchase_sessions",
                  "enrichment_match_daily"]),
    (audit, ["consumer_lag", "offset_audit", "hot_keys"]),
]


# Jobs whose answer is one global aggregate: each task sends one partial row
# (a sketch or a sum) to a single final task, which is bounded by the task count.
GLOBAL_MERGES = {"distinct_words_approx", "heavy_hitter_words", "balance_quantiles"}


@pytest.mark.parametrize("module,name", [(m, n) for m, names in BATCH_JOBS for n in names])
def test_plan_is_jvm_side_and_partitioned(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    if name in GLOBAL_MERGES:
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "SinglePartition" in line:
                below = "\n".join(lines[i + 1:i + 4])
                assert "partial_" in below or "HashAggregate" in below or "ObjectHashAggregate" in below
    else:
        assert "SinglePartition" not in plan
