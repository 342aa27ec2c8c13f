"""Favourite colours: the changelog, parsing edge cases, SQL oracles."""

from __future__ import annotations

import datetime as dt

import pytest

from logtable.plans import colours, colours_sql
from tests.oracle import assert_same, run_sql

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def write_votes(spark, tmp_path, values, copies=()):
    rows = [("colour-votes", 0, i, T0 + dt.timedelta(minutes=i), None, v)
            for i, v in enumerate(values)]
    rows += [rows[i] for i in copies]
    spark.createDataFrame(rows, "topic string, topic_partition int, record_offset long, "
                                "record_ts timestamp, key string, value string") \
        .write.parquet(f"{tmp_path}/vote_records.parquet")
    return str(tmp_path)


def snapshot(spark, base):
    return {r.colour: r["count"] for r in colours.favourite_colour(spark, base).collect()}


def test_changelog_retracts_before_it_adds(spark, tmp_path):
    base = write_votes(spark, tmp_path, ["u7,green", "u7,red", "u2,red", "u7,green", "u2,red"], copies=[1])
    got = colours.favourite_colour_changelog(spark, base).orderBy("record_offset", "sub").collect()
    changes = [(r.colour, r["count"]) for r in got if r.record_offset < 4]
    assert changes == [("green", 1), ("green", 0), ("red", 1), ("red", 2), ("red", 1), ("green", 1)]
    assert snapshot(spark, base) == {"green": 1, "red": 1}


@pytest.mark.parametrize("values,expected", [
    (["u1,green", "u1,blue", "u1,green", "u3,green", "u4,blue"], {"blue": 1, "green": 2}),
    (["Ann,BLUE", "ANN,Red"], {"blue": 0, "red": 1}),
    (["ann,red", "ann,yellow"], {"red": 1}),
    (["ann,red", "ann,red"], {"red": 1}),
    (["ann", "ann,", ",", "ann, red", "ann,,red", None, "ann,red ", "ann,red,,,"], {"red": 1}),
    ([",red", "ann,red,extra"], {"red": 2}),
])
def test_vote_rules(spark, tmp_path, values, expected):
    assert snapshot(spark, write_votes(spark, tmp_path, values)) == expected


def test_reasons(spark, tmp_path):
    base = write_votes(spark, tmp_path, [None, "ann", "ann,", ",", "ann,,red", "ann,red",
                                         "ann,red\n", "u,\n"])
    got = [(r.user, r.colour, r.reason) for r in
           colours.vote_parse(spark, base).orderBy("record_offset").collect()]
    assert got == [(None, None, "null_value"), (None, None, "no_comma"),
                   (None, None, "missing_colour"), (None, None, "missing_colour"),
                   ("ann", "", "colour_not_allowed"), ("ann", "red", None),
                   ("ann", "red\n", "colour_not_allowed"), ("u", "\n", "colour_not_allowed")]


def test_same_colour_row(spark, tmp_path):
    base = write_votes(spark, tmp_path, ["ann,red", "ann,red"])
    rows = colours.colour_retraction_rows(spark, base).orderBy("record_offset", "sub").collect()
    assert [(r.sub, r.colour, r.weight) for r in rows] == [(1, "red", 1), (1, "red", 0)]


@pytest.mark.parametrize("name,key", [
    ("vote_parse", ["topic_partition", "record_offset"]),
    ("user_colours", ["user"]),
    ("favourite_colour", ["colour"]),
    ("colour_retraction_rows", ["topic_partition", "record_offset", "sub"]),
    ("favourite_colour_changelog", ["topic_partition", "record_offset", "sub"]),
    ("colour_changelog_hourly", ["window_start", "colour"]),
    ("colour_counts_daily", ["day", "colour"]),
    ("colour_switches", ["user"]),
    ("vote_reject_daily", ["day", "reason"]),
    ("colour_vote_latency", ["window_start"]),
])
def test_oracles(spark, sf001, name, key):
    got = getattr(colours, name)(spark, sf001)
    assert_same(got, run_sql(sf001, getattr(colours_sql, name.upper())), key)
