"""Word counting: golden changelogs, tokenizer edge cases, and SQL oracles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtable.functions import tokenize
from logtable.plans import words
from logtable.plans import words_sql
from tests.oracle import assert_same, run_sql

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def line_log(spark, values, copies=()):
    """A text-line log with one partition; ``copies`` repeats rows by index."""
    rows = [("text-lines", 0, i, T0 + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    rows += [rows[i] for i in copies]
    return spark.createDataFrame(
        rows, "topic string, topic_partition int, record_offset long, record_ts timestamp, "
              "key string, value string")


def write_lines(spark, tmp_path, values, copies=()):
    base = str(tmp_path)
    line_log(spark, values, copies).write.parquet(f"{base}/line_records.parquet")
    return base


def test_changelog_counts_each_occurrence(spark, tmp_path):
    base = write_lines(spark, tmp_path, ["rain", "wind rain wind", "snow"])
    got = words.word_count_changelog(spark, base).orderBy("record_offset", "pos").collect()
    assert [(r.word, r["count"]) for r in got] == [
        ("rain", 1), ("wind", 1), ("rain", 2), ("wind", 2), ("snow", 1)]


def test_changelog_folds_case_across_lines(spark, tmp_path):
    base = write_lines(spark, tmp_path, ["Oak", "elm oAK", "OAK ELM"])
    got = words.word_count_changelog(spark, base).orderBy("record_offset", "pos").collect()
    assert [(r.word, r["count"]) for r in got] == [
        ("oak", 1), ("elm", 1), ("oak", 2), ("oak", 3), ("elm", 2)]


def test_copies_count_once(spark, tmp_path):
    base = write_lines(spark, tmp_path, ["tin tin", "lead", "tin zinc", "lead"], copies=[1, 0, 1])
    got = {r.word: r["count"] for r in words.word_count(spark, base).collect()}
    assert got == {"tin": 3, "lead": 2, "zinc": 1}


def test_empty_word_rule(spark, tmp_path):
    base = write_lines(spark, tmp_path, ["a!", "!a", "!!!", "", None, "   ", "\t"])
    got = {r.word: r["count"] for r in words.word_count(spark, base).collect()}
    assert got == {"a": 2, "": 2}


@pytest.mark.parametrize("text,expected", [
    ("Café olé", ["caf", "ol"]),
    ("don't", ["don", "t"]),
    ("a_b 1", ["a_b", "1"]),
    ("İstanbul", ["i", "stanbul"]),
    (" lead", ["", "lead"]),
    ("trail. ", ["trail"]),
    ("", [""]),
    ("...", []),
    ("Ωmega", ["", "mega"]),
])
def test_tokenize(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(tokenize(F.col("v"))).first()[0]
    assert got == expected


def test_changelog_last_equals_count(spark, sf001):
    log = words.word_count_changelog(spark, sf001)
    last = log.groupBy("word").agg(F.max("count").alias("count"))
    assert last.exceptAll(words.word_count(spark, sf001)).count() == 0
    assert words.word_count(spark, sf001).exceptAll(last).count() == 0


def test_word_count_oracle(spark, sf001):
    assert_same(words.word_count(spark, sf001), run_sql(sf001, words_sql.WORD_COUNT), ["word"])


def test_tokenize_lines_oracle(spark, sf001):
    assert_same(words.tokenize_lines(spark, sf001), run_sql(sf001, words_sql.TOKENIZE_LINES),
                ["topic_partition", "record_offset", "pos"])


def test_wire_roundtrip(spark, sf001):
    back = words.wire_decode_roundtrip(spark, sf001)
    wc = words.word_count(spark, sf001)
    assert back.exceptAll(wc).count() == 0 and wc.exceptAll(back).count() == 0


def test_wire_rejects(spark):
    recs = spark.createDataFrame([(b"ok", b"\x00" * 7 + b"\x05"), (b"\xff\xfe", b"\x00" * 8),
                                  (b"short", b"\x01\x02")], "key binary, value binary")
    assert [tuple(r) for r in words.decode_counts(recs).collect()] == [("ok", 5)]
    reasons = sorted(r.reject_reason for r in words.quarantine_counts(recs).collect())
    assert reasons == ["key_not_utf8", "value_not_8_bytes"]


def test_encode_negative(spark):
    df = spark.createDataFrame([("w", -2)], "word string, count long")
    rec = words.encode_counts(df).first()
    assert bytes(rec.value) == (-2).to_bytes(8, "big", signed=True)


def test_restart_equals_full(spark, sf001):
    a, b = words.word_count_restart(spark, sf001), words.word_count(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_top_words_and_heavy_hitters(spark, sf001):
    wc = words.word_count(spark, sf001).toPandas()
    wc["b"] = wc.word.map(lambda w: w.encode())
    exp = wc.sort_values(["count", "b"], ascending=[False, True]).head(100)
    got = words.top_words(spark, sf001).toPandas()
    assert got.word.tolist() == exp.word.tolist() and got["rank"].tolist() == list(range(1, 101))
    n = wc["count"].sum()
    hh = set(words.heavy_hitter_words(spark, sf001).toPandas().word)
    assert set(wc[wc["count"] >= 0.001 * n].word) <= hh
    assert not (hh & set(wc[wc["count"] < 0.0005 * n].word))


def test_distinct_words_estimate(spark, sf001):
    exact = words.word_count(spark, sf001).count()
    est = words.distinct_words_approx(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("name,key", [
    ("word_count_changelog", ["topic_partition", "record_offset", "pos"]),
    ("word_count_by_hour", ["window_start", "word"]),
    ("top_words", ["rank"]),
])
def test_more_oracles(spark, sf001, name, key):
    got = getattr(words, name)(spark, sf001)
    assert_same(got, run_sql(sf001, getattr(words_sql, name.upper())), key)


def test_wire_encode_oracle(spark, sf001):
    assert_same(words.word_count_wire_encode(spark, sf001),
                run_sql(sf001, words_sql.WORD_COUNT_WIRE_ENCODE), ["key"])
