"""Bank balances: the fold, decoding edge cases, lateness, SQL oracles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtable.plans import balances, balances_sql
from tests.oracle import assert_same, run_sql

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("topic string, topic_partition int, record_offset long, record_ts timestamp, "
          "key string, value string, producer_id long, producer_seq int")


def write_txns(spark, tmp_path, rows):
    """rows: (key, value) or (key, value, producer_id, producer_seq), in arrival order."""
    full = []
    for i, r in enumerate(rows):
        pid, seq = (r[2], r[3]) if len(r) > 2 else (-1, -1)
        full.append(("txn-inbound", 0, i, T0 + dt.timedelta(seconds=i), r[0], r[1], pid, seq))
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{tmp_path}/transaction_records.parquet")
    return str(tmp_path)


# Transactions made up for the test, including a deliberately truncated payload.
FOLD_ROWS = [
    ("mara", '{"name":"mara","amount":40,"time":"2024-01-01T00:00:02Z"}'),
    ("ove", '{"name":"ove","amount":0,"time":"2024-01-01T00:00:00.123999Z"}'),
    ("mara", '{"name":"mara","amount":"12","time":"2024-01-01T00:00:01Z"}'),
    ("mara", '{"name":"MARA","amount":-2.9,"time":"2024-01-01T00:00:03.100Z"}'),
    ("bob", '{"name":"bob","amount":null,"time":"1969-12-31T00:00:00Z"}'),
    ("bob", '{"name":"bob","amount":'),
    ("bob", '{"name":"bob","time":"2024-01-01T00:00:00Z"}'),
    ("bob", '{"name":"bob","amount":5}'),
    ("bob", '{"name":"bob","amount":5,"time":"2024-01-01"}'),
    (None, '{"name":"x","amount":5,"time":"2024-01-01T00:00:00Z"}'),
    ("carl", None),
]


def test_fold(spark, tmp_path):
    base = write_txns(spark, tmp_path, FOLD_ROWS)
    got = {r.key: (r.txn_count, r.balance, r.last_time) for r in
           balances.bank_balance(spark, base).collect()}
    assert got == {
        "mara": (3, 50, dt.datetime(2024, 1, 1, 0, 0, 3, 100000)),
        "ove": (1, 0, dt.datetime(2024, 1, 1, 0, 0, 0, 123000)),
        "bob": (1, 0, dt.datetime(1970, 1, 1)),
    }
    payload = {r.key: r.value for r in balances.balance_payloads(spark, base).collect()}
    assert payload["mara"] == '{"count":3,"balance":50,"time":"2024-01-01T00:00:03.100Z"}'
    assert payload["bob"] == '{"count":1,"balance":0,"time":"1970-01-01T00:00:00Z"}'
    reasons = [r.reject_reason for r in
               balances.transaction_decode(spark, base).orderBy("record_offset").collect()]
    assert reasons == [None] * 5 + ["bad_json", "missing_amount", "missing_time", "bad_time"]


def test_changelog_and_late(spark, tmp_path):
    base = write_txns(spark, tmp_path, FOLD_ROWS[:5])
    rows = balances.bank_balance_changelog(spark, base).orderBy("record_offset").collect()
    assert [(r.key, r.txn_count, r.balance) for r in rows] == [
        ("mara", 1, 40), ("ove", 1, 0), ("mara", 2, 52), ("mara", 3, 50), ("bob", 1, 0)]
    late = balances.late_transactions(spark, base).collect()
    assert [(r.record_offset, r.lateness_ms) for r in late] == [(2, 1000)]


@pytest.mark.parametrize("amount,expected", [
    ("12", 12), ('"12"', 12), ("12.9", 12), ("-12.9", -12), ('"-3.5"', -3), ("true", 1),
    ("false", 0), ("null", 0), ('"x"', 0), ('"true"', 0), ("[1]", 0), ("3000000000", 3000000000),
])
def test_amounts(spark, amount, expected):
    df = spark.createDataFrame([(f'{{"amount":{amount},"time":"2024-01-01T00:00:00Z"}}',)], "value string")
    assert balances.decode(df).select("amount").first()[0] == expected


def test_retries(spark, tmp_path):
    v = '{"amount":10,"time":"2024-01-01T00:00:00Z"}'
    base = write_txns(spark, tmp_path, [("a", v, 7, 1), ("a", v, 7, 1), ("a", v), ("a", v),
                                        ("a", v, 7, 2)])
    assert balances.bank_balance(spark, base).first().balance == 40
    assert balances.dedupe_retries(spark, base).count() == 4


@pytest.mark.parametrize("name,key", [
    ("bank_balance", ["key"]),
    ("transaction_quarantine_replay", ["key"]),
    ("transaction_decode", ["topic_partition", "record_offset"]),
    ("bank_balance_changelog", ["topic_partition", "record_offset"]),
    ("dedupe_retries", ["topic_partition", "record_offset"]),
    ("late_transactions", ["topic_partition", "record_offset"]),
    ("balance_as_of", ["key"]),
    ("daily_closing_balances", ["key", "day"]),
    ("balance_daily_activity", ["key", "day"]),
    ("lowest_running_balance", ["key"]),
    ("top_balances", ["rank"]),
    ("daily_transaction_totals", ["day"]),
    ("balance_payloads", ["key"]),
    ("producer_sequence_audit", ["producer_id"]),
    ("transaction_reject_daily", ["day", "reject_reason"]),
    ("customer_activity_summary", ["key"]),
])
def test_oracles(spark, sf001, name, key):
    got = getattr(balances, name)(spark, sf001)
    assert_same(got, run_sql(sf001, getattr(balances_sql, name.upper())), key)


def test_quantiles(spark, sf001):
    b = sorted(r.balance for r in balances.bank_balance(spark, sf001).collect())
    n = len(b)
    for r in balances.balance_quantiles(spark, sf001).collect():
        ranks = [i for i, x in enumerate(b, 1) if x == r.balance]
        assert ranks and min(abs(i - r.q * n) for i in ranks) <= 0.01 * n + 1


def test_approx_daily_customers(spark, sf001):
    from logtable.operators.records import drop_copies
    from logtable.functions import utc_day
    exact = {r.day: r.n for r in drop_copies(balances.transactions(spark, sf001))
             .where("key is not null").groupBy(utc_day(F.col("record_ts")).alias("day"))
             .agg(F.count_distinct("key").alias("n")).collect()}
    got = {r.day: r.customers for r in balances.approx_daily_customers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_restart_merges_state(spark, sf001):
    out = balances.balance_restart(spark, sf001)
    keys = {r.key for r in out.select("key").collect()}
    state = {r.key for r in balances.saved_balances(spark, sf001).select("key").collect()}
    assert state <= keys


def test_restart_oracle(spark, sf001):
    assert_same(balances.balance_restart(spark, sf001), run_sql(sf001, balances_sql.BALANCE_RESTART),
                ["key"])
