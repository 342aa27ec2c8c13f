"""Approximate nearest neighbours by learned partitions.

A sample of the vectors is joined into a neighbour graph, and the graph is cut into
parts of equal size that keep neighbours together. A small classifier learns which
parts hold a vector's neighbours. It then gives every vector a part, and sends a
query to its most probable parts, where exact inner products rank the candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtable.llm.staging import Staging

SAMPLE_ROWS = 12_000
SAMPLE_VALUES = 4_000_000
LEAST_PARTS = 16
PART_ROWS = 2048
PART_SAMPLE = 40
SLICE_ROWS = 8192
GRAPH_LINKS = 10
_BLOCK = 256

FOUND = "query_id long, vec_id long, score double"


def nearest(rows: np.ndarray, others: np.ndarray, k: int, itself: bool = False) -> np.ndarray:
    """For each row the places of its ``k`` nearest ``others`` by inner product, in no order."""
    out = []
    for at in range(0, len(rows), _BLOCK):
        score = rows[at : at + _BLOCK] @ others.T
        if itself:
            score[np.arange(len(score)), np.arange(at, at + len(score))] = -np.inf
        out.append(np.argpartition(-score, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(near: np.ndarray, parts: int, rounds: int = 8, slack: float = 1.05) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size with few links between them.

    Nodes are dealt one by one to the part that holds most of their neighbours,
    weighed by the room left in it; later rounds deal them anew, knowing all others.
    """
    size, links = near.shape
    ends = np.concatenate([np.repeat(np.arange(size), links), near.ravel()])
    order = np.argsort(ends, kind="stable")
    others = np.concatenate([near.ravel(), np.repeat(np.arange(size), links)])[order]
    first = np.searchsorted(ends[order], np.arange(size + 1))
    part, filled, room = np.full(size, parts), np.zeros(parts + 1), slack * size / parts + 1
    filled[parts] = size
    for _ in range(rounds):
        for node in range(size):
            filled[part[node]] -= 1
            held = np.bincount(part[others[first[node] : first[node + 1]]], minlength=parts + 1)[:parts]
            part[node] = ((held + 0.01) * (1 - filled[:parts] / room)).argmax()
            filled[part[node]] += 1
    return part


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


class Router(NamedTuple):
    """A linear classifier from vectors to parts, and the number of parts that a query visits."""

    scale: float
    weights: np.ndarray
    visits: int

    @classmethod
    def fit(cls, sample: np.ndarray, parts: int, recall: float) -> Router:
        """Learn from three quarters of the sample; the rest tells how many parts hold enough neighbours."""
        rng = np.random.default_rng(5)
        sample = sample[rng.permutation(len(sample))]
        scale = float(np.median(np.linalg.norm(sample, axis=1)))
        router = cls(scale, np.zeros((sample.shape[1] + 1, parts)), parts)
        known, held_out = np.split(sample, [len(sample) * 3 // 4])
        if parts == 1 or len(held_out) <= GRAPH_LINKS:
            return router
        near = nearest(known, known, GRAPH_LINKS, itself=True)
        part = balanced_parts(near, parts)
        wanted = np.zeros((len(known), parts))
        np.add.at(wanted, (np.arange(len(known))[:, None], part[np.column_stack([near, np.arange(len(known))])]), 1)
        router = router._replace(weights=_learn(router.features(known), wanted / wanted.sum(1, keepdims=True), rng))
        order = (-router.scores(held_out)).argsort(1).argsort(1)
        home = router.scores(held_out).argmax(1)
        close = home[nearest(held_out, held_out, GRAPH_LINKS // 2, itself=True)]
        needed = order[np.arange(len(held_out))[:, None], close]
        return router._replace(visits=int(np.quantile(needed, recall, method="higher")) + 1)

    def features(self, rows: np.ndarray) -> np.ndarray:
        length = np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), self.scale)
        return np.column_stack([rows / length, np.ones(len(rows))])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """How probable each part is, on a scale that keeps the order."""
        return self.features(rows) @ self.weights


def fit_router(sample: np.ndarray, many: int, recall: float) -> Router:
    """A router for ``many`` vectors, with as many parts as pay.

    More parts are tried as long as queries skip half of those there are. Vectors
    without any structure have no parts to skip, and more of them would only send
    each query to more places.
    """
    parts = min(LEAST_PARTS, max(len(sample) // PART_SAMPLE, 1))
    router = Router.fit(sample, parts, recall)
    while 2 * router.visits <= parts and 4 * parts * PART_ROWS <= many and 4 * parts * PART_SAMPLE <= len(sample):
        parts *= 4
        router = Router.fit(sample, parts, recall)
    return router


def _learn(rows: np.ndarray, wanted: np.ndarray, rng: np.random.Generator, rounds: int = 40) -> np.ndarray:
    """Softmax regression by Adam on small batches."""
    weights, mean, spread = (np.zeros((rows.shape[1], wanted.shape[1])) for _ in range(3))
    step = 0
    for _ in range(rounds):
        for batch in np.array_split(rng.permutation(len(rows)), max(len(rows) // 256, 1)):
            step += 1
            slope = rows[batch].T @ (_softmax(rows[batch] @ weights) - wanted[batch]) / len(batch) + 1e-4 * weights
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            weights -= 0.05 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return weights


def _rank_slice(table: pa.Table, k: int, kind: type) -> pa.Table:
    """The ``k`` nearest residents of a slice for each query in it."""
    table = table.sort_by("vec_id")
    ids, asks = np.asarray(table["vec_id"]), np.asarray(table["query"])
    vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), kind).reshape(len(ids), -1).astype(np.float64)
    queries, residents, query_ids, ids = vectors[asks], vectors[~asks], ids[asks], ids[~asks]
    kept_q, kept_v, kept_s = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
    for at in range(0, len(queries) if len(ids) else 0, _BLOCK):
        block, names = queries[at : at + _BLOCK], query_ids[at : at + _BLOCK]
        score = block @ residents.T
        score[names[:, None] == ids] = -np.inf
        least = -np.partition(-score, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        # Products of equal vectors may differ in the last digits here, so near misses are kept and scored alike.
        row, resident = np.nonzero((score >= (least - 1e-9 * np.abs(least))[:, None]) & (score > -np.inf))
        exact = (block[row] * residents[resident]).sum(1)
        order = np.lexsort((ids[resident], -exact, row))
        row, resident, exact = row[order], resident[order], exact[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        kept_q.append(names[row[best]])
        kept_v.append(ids[resident[best]])
        kept_s.append(exact[best])
    return pa.table({"query_id": np.concatenate(kept_q), "vec_id": np.concatenate(kept_v), "score": np.concatenate(kept_s)})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding (an array of floats or doubles); the rows
    for which ``is_query`` holds are the queries, and all rows but those of the
    query's own vec_id are candidates. score is the inner product in double precision;
    equal ones are ranked by vec_id. Vectors are compared with those of their own
    length. Rows without a vec_id and vectors that are null, empty, zero or hold null
    or non-finite components take no part. ``recall`` is the share of close neighbours
    whose parts are visited, measured on vectors that the classifier did not learn from.
    For each length it is fitted on at most 12,000 vectors, chosen by a hash.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("query")).where(
        F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().collect()
    nothing = vectors.sparkSession.createDataFrame([], FOUND)
    found = reduce(DataFrame.unionAll, [_search(rows.where(F.size("embedding") == n), n, many, k, recall)
                                        for n, many in sorted(lengths)], nothing)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, length: int, many: int, k: int, recall: float) -> DataFrame:
    """The nearest of each part slice for every query, among ``many`` vectors of one length."""
    stage = Staging(rows.sparkSession)
    kind = np.float32 if "float" in rows.schema["embedding"].dataType.simpleString() else np.float64
    taken = min(SAMPLE_ROWS, max(SAMPLE_VALUES // length, 100))
    sample = rows.select("embedding").orderBy(F.xxhash64("embedding"), F.xxhash64("vec_id")).limit(taken).toArrow()["embedding"].combine_chunks()
    learned = np.unique(np.asarray(sample.flatten()).reshape(-1, length).astype(np.float64), axis=0)
    router = fit_router(learned, many, recall)

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 4096) for at in range(0, batch.num_rows, 4096)):
                raw = np.asarray(part.column("embedding").flatten()).astype(kind).reshape(-1, length)
                scores = router.scores(raw.astype(np.float64))
                asks = np.flatnonzero(part.column("query").to_numpy(zero_copy_only=False).astype(bool))
                visited = np.argpartition(-scores[asks], router.visits - 1, axis=1)[:, : router.visits]
                take = np.concatenate([np.arange(len(raw)), np.repeat(asks, router.visits)])
                binary = np.array([x.tobytes() for x in raw], dtype=object)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([scores.argmax(1), visited.ravel()]).astype(np.int32)),
                     pa.array(np.arange(len(take)) >= len(raw)), part.column("vec_id").take(pa.array(take)),
                     pa.array(binary[take], pa.binary())], ["part", "query", "vec_id", "vector"])

    routed = stage.write(
        rows.withColumn("query", F.coalesce("query", F.lit(False))).mapInArrow(
            route, "part int, query boolean, vec_id long, vector binary"), "routed")
    # A large part is cut into slices of residents, and each meets the part's queries in turns.
    sizes = routed.groupBy("part").agg(
        F.greatest(F.ceil(F.count_if(~F.col("query")) / SLICE_ROWS), F.lit(1)).cast("int").alias("slices"),
        F.greatest(F.ceil(F.count_if("query") / SLICE_ROWS), F.lit(1)).cast("int").alias("turns"))
    own = F.pmod(F.xxhash64("vec_id"), F.when(F.col("query"), F.col("turns")).otherwise(F.col("slices"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("query"), F.col("slices")).otherwise(F.col("turns")) - 1)
    dealt = routed.join(F.broadcast(sizes), "part").select(
        "part", "query", "vec_id", "vector", own.alias("own"), F.explode(others).alias("other"))
    blocks = dealt.select("part", "query", "vec_id", "vector",
                          F.when(F.col("query"), F.col("other")).otherwise(F.col("own")).alias("slice"),
                          F.when(F.col("query"), F.col("own")).otherwise(F.col("other")).alias("turn"))
    return blocks.groupBy("part", "slice", "turn").applyInArrow(lambda table: _rank_slice(table, k, kind), FOUND)
