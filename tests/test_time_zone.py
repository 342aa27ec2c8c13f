"""Results do not depend on the session time zone: days and hours are UTC."""

from __future__ import annotations

import pandas as pd
import pytest

from logtable.plans import balances, balances_sql, colours, colours_sql, words, words_sql
from tests.oracle import normalise, run_sql


@pytest.mark.parametrize("job,sql,key", [
    (balances.daily_closing_balances, balances_sql.DAILY_CLOSING_BALANCES, ["key", "day"]),
    (balances.balance_payloads, balances_sql.BALANCE_PAYLOADS, ["key"]),
    (balances.transaction_decode, balances_sql.TRANSACTION_DECODE, ["topic_partition", "record_offset"]),
    (colours.colour_counts_daily, colours_sql.COLOUR_COUNTS_DAILY, ["day", "colour"]),
    (words.word_count_by_hour, words_sql.WORD_COUNT_BY_HOUR, ["window_start", "word"]),
])
def test_other_session_zone(spark, sf001, job, sql, key):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = job(spark, sf001).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for c in got.columns:
        if pd.api.types.is_datetime64_any_dtype(got[c]):
            got[c] = got[c].dt.tz_localize("Asia/Kolkata")
    want = run_sql(sf001, sql)
    g, w = normalise(got, key), normalise(want, key)
    assert list(g.columns) == list(w.columns) and len(g) == len(w)
    for c in g.columns:
        assert [None if pd.isna(x) else x for x in g[c]] == [None if pd.isna(x) else x for x in w[c]], c
