"""Ranked word search and nearest vectors against plain versions that look at every row."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtable.llm.neighbours import Router, balanced_parts, nearest, nearest_vectors
from logtable.llm.ranking import rank_documents
from tests.llm.corpus import ODD, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(texts, items, k):
    counts = [Counter(terms(t)) for t in texts]
    sizes = [sum(c.values()) for c in counts]
    n_docs, n_terms, df = sum(s > 0 for s in sizes), sum(sizes), Counter(t for c in counts for t in c)
    for item_id, text in items:
        scores = []
        for doc, (count, size) in enumerate(zip(counts, sizes, strict=True)):
            length = 75 + 25 * size * n_docs // n_terms
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                * (10**9 * count[t] // (1000 * count[t] + 12 * length)) for t in terms(text) if count[t]), doc))
        yield from ((item_id, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k]) if s < 0)


@pytest.mark.parametrize("short", [1, 16, 512])
def test_ranked_documents(spark, short):
    rng = random.Random(2)
    vocabulary = [f"{x}{y}" for x in "abcdeÉß" for y in "FGhij7"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [rng.choice([" ", "-", "\n", "_"]).join(rng.choices(vocabulary, weights, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [*ODD, *texts[:40], texts[3].upper(), "a" * 50_000]
    items = [(i, " ".join(rng.choices(vocabulary, k=9))) for i in range(8)]
    items += [(50, None), (51, ""), (52, "unheard"), (53, "aF, aF; af bG"), (54, texts[3])]
    table = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, score string")
    # Several documents a task, so that later shards start from what the earlier ones found.
    got = rank_documents(documents(spark, texts).coalesce(2), table, k=7, short=short).collect()
    assert sorted(map(tuple, got)) == sorted(plain_ranking(texts, items, 7))


def test_ranking_of_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(documents(spark, []), items).isEmpty()
    assert rank_documents(documents(spark, ["a b"]), items.limit(0)).isEmpty()
    assert [tuple(r) for r in rank_documents(documents(spark, ["a b", "a b"]), items).select("rank", "doc_id").collect()] \
        == [(1, 0), (2, 1)]


def test_parts_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16)) * 3
    rows = np.repeat(centres, 50, axis=0) + rng.normal(size=(2000, 16)) * 0.3
    near = nearest(rows, rows, 10, itself=True)
    part = balanced_parts(near, 8)
    assert np.bincount(part, minlength=8).max() <= 1.06 * 2000 / 8 + 1
    assert (part[near] == part[:, None]).mean() > 0.9
    router = Router.fit(rows, 8, 0.97)
    assert router.visits <= 3


@pytest.mark.parametrize("kind", ["float", "double"])
def test_nearest_vectors(spark, monkeypatch, kind):
    monkeypatch.setattr("logtable.llm.neighbours.PART_ROWS", 200)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 12)) * rng.uniform(0.5, 3, (60, 1))
    rows = np.repeat(centres, 40, axis=0) + rng.normal(size=(2400, 12)) * 0.4
    rows[500:560] = rows[500]  # more copies than are asked for
    rows = rows.astype("f4" if kind == "float" else "f8").astype(float)
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] * 12, [None] + [1.0] * 11]
    short = [[1.0, 2.0], [3.0, 1.0], [1.0, 2.0]]
    table = [(i, v.tolist(), 0) for i, v in enumerate(rows)]
    table += [(10_000 + 20 * i, v, 0) for i, v in enumerate([*odd, *short])] + [(None, [1.0] * 12, 0)]
    vectors = spark.createDataFrame(table, f"vec_id long, embedding array<{kind}>, score int")
    got = {}
    for r in nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == {*range(0, 2400, 20), 10_120, 10_140, 10_160}
    assert [v for _, v, _ in sorted(got[10_120])] == [10_140, 10_160]
    hits = 0
    for query in range(0, 2400, 20):
        score = (rows * rows[query]).sum(1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(2400), -score))[:20]
        found = sorted(got[query])
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert [s for *_, s in found] == pytest.approx(score[[v for _, v, _ in found]].tolist())
        hits += len({v for _, v, _ in found} & set(best.tolist()))
    assert hits >= 0.9 * 20 * 120
    assert nearest_vectors(vectors.limit(0), F.col("vec_id") % 20 == 0).isEmpty()
