"""Connected components of a distributed graph, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtable.llm.staging import Staging


def _star(links: DataFrame) -> DataFrame:
    """Link every neighbour v of a node u to the least node in u's neighbourhood."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"), F.col("u").alias("centre"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its least node.

    Links may repeat, point either way or link a node to itself. Each round is
    two joins on node ids, which adaptive execution splits where a node has very
    many links; no component is gathered anywhere. Rounds grow with the
    logarithm of the longest chain.
    """
    stage = Staging(links.sparkSession)
    nodes = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    tree, at, before = stage.write(pairs.distinct(), "links-0"), 0, None
    while True:
        found = tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == before or not found[0]:
            break
        before, at = found, at + 1
        ways = tree.unionByName(tree.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(ways).where("u > centre").select("u", "v").distinct()
        small = _star(large)
        up = large.groupBy("u").agg(F.min("v").alias("v"))
        tree = stage.write(small.select("u", "v").unionByName(up).where("u <> v").distinct(), f"links-{at}")
        stage.drop(f"links-{at - 1}")
    members = tree.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = tree.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return members.unionByName(roots).unionByName(nodes).groupBy("node").agg(F.min("component").alias("component"))
