"""Functions of the caller's: folds over slices of a busy key, and row functions inside scans."""

from __future__ import annotations

import random
from itertools import groupby

import pandas as pd
from pyspark.sql import functions as F

from logtable.operators.folds import fold_by_key
from logtable.operators.scan import running_aggregates

RUNS = "size long, first string, head long, last string, tail long, longest long"


def runs(rows):
    """The longest run of equal values, and the runs at both ends, which may go on in the next slice."""
    found = [(value, len(list(group))) for value, group in groupby(rows.value)]
    return {"size": len(rows), "first": found[0][0], "head": found[0][1], "last": found[-1][0], "tail": found[-1][1],
            "longest": max(n for _, n in found)}


def join_runs(a, b):
    joined = a["tail"] + b["head"] if a["last"] == b["first"] else 0
    return {"size": a["size"] + b["size"], "first": a["first"], "last": b["last"],
            "head": joined if joined and a["head"] == a["size"] else a["head"],
            "tail": joined if joined and b["tail"] == b["size"] else b["tail"],
            "longest": max(a["longest"], b["longest"], joined)}


def test_fold_of_a_busy_key_runs_in_slices(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aaaaaab"), i, rng.choice("xxxy")) for i in range(900)] + [("c", 1, "y")]
    table = spark.createDataFrame(rows, "key string, at long, value string").repartition(4)
    slices = table.select("key", F.floor(F.col("at") / 20)).where("key = 'a'").distinct().count()
    assert slices > 40
    got = fold_by_key(table, ["key"], ["at"], F.floor(F.col("at") / 20), runs, join_runs, RUNS)
    want = {key: runs(part) for key, part in pd.DataFrame(rows, columns=["key", "at", "value"]).groupby("key")}
    assert {r.key: r.asDict() for r in got.collect()} == {key: {"key": key} | state for key, state in want.items()}
    assert fold_by_key(table.limit(0), ["key"], ["at"], F.lit(0), runs, join_runs, RUNS).isEmpty()


def test_row_function_of_the_caller_in_a_running_total(spark):
    @F.pandas_udf("long")
    def points(values: pd.Series) -> pd.Series:
        return values.str.len() ** 2

    table = spark.createDataFrame([("k", i, "x" * i) for i in range(6)], "key string, at long, value string")
    got = running_aggregates(table.withColumn("points", points("value")), ["key"], ["at"], F.floor(F.col("at") / 2),
                             {"total": ("sum", F.col("points"))})
    assert sorted((r.at, r.total) for r in got.collect()) == [(0, 0), (1, 1), (2, 5), (3, 14), (4, 30), (5, 55)]
