"""The two-level scans equal plain per-key windows on random skewed logs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logtable.operators.scan import last_seen, neighbour_value, running_aggregates, time_bucket

ORDER = ["ts", "part", "off"]


def random_log(spark, seed: int, n: int = 400):
    """A log where one key holds about a third of the rows, times tie often,
    and some values are null."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.34 else f"k{rng.randrange(12)}"
        ts = 1_700_000_000 + rng.randrange(0, 900)
        value = None if rng.random() < 0.1 else rng.randrange(-50, 100)
        rows.append((key, ts, rng.randrange(3), i, value))
    return spark.createDataFrame(rows, "key string, t long, part int, off long, v long") \
        .withColumn("ts", F.timestamp_seconds("t")).drop("t")


@pytest.mark.parametrize("seed,seconds", [(1, 7), (2, 60), (3, 1)])
def test_running_aggregates(spark, seed, seconds):
    df = random_log(spark, seed)
    specs = {"n": ("count", F.lit(1)), "s": ("sum", F.col("v")), "mx": ("max", F.col("v")),
             "mn": ("min", F.col("v"))}
    for inclusive in (True, False):
        got = running_aggregates(df, ["key"], ORDER, time_bucket("ts", seconds), specs, inclusive)
        w = Window.partitionBy("key").orderBy(*ORDER).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1)
        want = df.select("*", F.count(F.lit(1)).over(w).alias("n"), F.sum("v").over(w).alias("s"),
                         F.max("v").over(w).alias("mx"), F.min("v").over(w).alias("mn"))
        cols = ["key", "off", "n", "s", "mx", "mn"]
        assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())


@pytest.mark.parametrize("seed,seconds", [(4, 5), (5, 120)])
def test_neighbours(spark, seed, seconds):
    df = random_log(spark, seed)
    w = Window.partitionBy("key").orderBy(*ORDER)
    for direction, fn in (("previous", F.lag), ("next", F.lead)):
        got = neighbour_value(df, ["key"], ORDER, time_bucket("ts", seconds), F.col("v"), "nb",
                              direction)
        want = df.withColumn("nb", fn("v").over(w))
        assert sorted(got.select("off", "nb").collect()) == sorted(want.select("off", "nb").collect())


def test_last_seen(spark):
    df = random_log(spark, 6).withColumn(
        "tv", F.when(F.col("part") == 0, F.struct(F.col("v").alias("v"))))
    got = last_seen(df, ["key"], ORDER, time_bucket("ts", 11), F.col("tv"), "seen")
    w = Window.partitionBy("key").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("seen", F.last("tv", ignorenulls=True).over(w))
    assert sorted(got.select("off", "seen").collect()) == sorted(want.select("off", "seen").collect())
