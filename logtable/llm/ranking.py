"""Ranked word search: the best-scoring documents for each of a set of queries.

Every task indexes its documents in shards: one posting list per query term, in
document order, with a sparse table that answers which posting of a range has the
greatest impact. A query starts with the whole shard as one interval of documents.
The sum of its terms' range maxima bounds every score inside. The interval with the
highest bound is split at the document of greatest impact, until no interval can
hold a better document than those already found. Short intervals are scored whole.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtable.llm.staging import Staging
from logtable.llm.words import LOWER, HashSet, Words, split_words, text_buffers, text_chunks, tidy

SHARD_DOCS = 8192
SHARD_POSTINGS = 1 << 20
SHORT_INTERVAL = 512
QUERY_BYTES = 4 << 20
_CHUNK_BYTES = 1 << 20

# A term is a run of ASCII letters, digits and characters beyond ASCII, A to Z lower-cased.
_TERM_BYTES = LOWER.copy()
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = 32

SHARDS = "n_docs long, n_terms long, docs binary, sizes binary, terms binary, places binary, counts binary"
FOUND = "query int, item_id long, doc_id long, score long"


def split_terms(column: pa.Array) -> Words:
    """The terms of every text."""
    data, offsets = text_buffers(column)
    folded = pa.py_buffer(_TERM_BYTES[data].tobytes())
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64).tobytes()), folded)
    return split_words(texts)


class Queries(NamedTuple):
    """The terms of all queries: ``terms[i]`` are places in ``vocabulary``, ``repeats[i]`` how often each occurs."""

    vocabulary: HashSet
    ids: list
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def build(cls, ids: list, texts: list) -> Queries:
        words = split_terms(pa.array(texts, pa.string()))
        hashes = words.hashes()
        vocabulary = HashSet(hashes)
        found = [Counter(np.searchsorted(vocabulary.hashes, hashes[a:b]).tolist())
                 for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        return cls(vocabulary, ids, [np.array(sorted(c), np.int64) for c in found],
                   [np.array([c[t] for t in sorted(c)], np.int64) for c in found])


def _shard_row(docs: list, sizes: list, postings: list) -> pa.RecordBatch:
    """One shard with its documents by id and its postings by term and document."""
    ids, size = np.concatenate(docs), np.concatenate(sizes)
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    doc, term, count = np.concatenate(postings, axis=1)
    by_term = np.lexsort((place[doc], term))
    row = [[int((size > 0).sum())], [int(size.sum())], [ids[order].astype(np.int64).tobytes()],
           [size[order].astype(np.int64).tobytes()],
           *([x[by_term].astype(np.int32).tobytes()] for x in (term, place[doc], count))]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in row], [c.split()[0] for c in SHARDS.split(", ")])


def _shards(batches: Iterable[pa.RecordBatch], vocabulary: HashSet) -> Iterator[pa.RecordBatch]:
    docs, sizes, postings, n_docs, n_postings = [], [], [], 0, 0
    many = max(len(vocabulary.hashes), 1)
    for chunk in text_chunks(batches, limit=_CHUNK_BYTES):
        for part in (chunk.slice(at, SHARD_DOCS) for at in range(0, chunk.num_rows, SHARD_DOCS)):
            words = split_terms(part.column("text"))
            hashes = words.hashes()
            at = vocabulary.positions(hashes)
            term = np.searchsorted(vocabulary.hashes, hashes[at])
            pair, count = np.unique(words.text_of_word()[at] * many + term, return_counts=True)
            docs.append(part.column("doc_id").to_numpy())
            sizes.append(np.diff(words.first))
            postings.append(np.stack([pair // many + n_docs, pair % many, count]))
            n_docs, n_postings = n_docs + part.num_rows, n_postings + len(pair)
            if n_docs >= SHARD_DOCS or n_postings >= SHARD_POSTINGS:
                yield _shard_row(docs, sizes, postings)
                docs, sizes, postings, n_docs, n_postings = [], [], [], 0, 0
    if docs:
        yield _shard_row(docs, sizes, postings)


class Statistics(NamedTuple):
    """What scores need to know of all documents: their number, their terms, and the weight of each query term."""

    n_docs: int
    n_terms: int
    weights: np.ndarray


class Shard:
    """Posting lists with their impacts and a table of range maxima."""

    def __init__(self, row: dict, stats: Statistics) -> None:
        self.docs, sizes = (np.frombuffer(row[c], np.int64) for c in ("docs", "sizes"))
        term, self.place, count = (np.frombuffer(row[c], np.int32).astype(np.int64) for c in ("terms", "places", "counts"))
        self.keys = term * len(self.docs) + self.place
        length = 75 + 25 * sizes * stats.n_docs // max(stats.n_terms, 1)
        self.impact = stats.weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[self.place]))
        # best[k, i] is the posting of greatest impact among the 2^k from i on.
        levels = max(int(np.bincount(term).max(initial=1)).bit_length(), 1)
        self.best = np.zeros((levels, len(term)), np.int32)
        self.best[0] = np.arange(len(term))
        for k in range(1, levels):
            left, right = self.best[k - 1, : -(1 << k - 1)], self.best[k - 1, 1 << k - 1 :]
            self.best[k, : len(left)] = np.where(self.impact[right] > self.impact[left], right, left)

    def ranges(self, terms: np.ndarray, low, high) -> tuple[np.ndarray, np.ndarray]:
        """For each interval of documents and term: the postings inside, as first and one past the last."""
        base = terms * len(self.docs)
        return (np.searchsorted(self.keys, base + np.reshape(x, (-1, 1))) for x in (low, high))

    def bounds(self, terms: np.ndarray, repeats: np.ndarray, low, high) -> tuple[np.ndarray, np.ndarray]:
        """For each interval: a bound of its scores, and the document where a term has its greatest impact."""
        first, last = self.ranges(terms, low, high)
        some = last > first
        level = np.frexp(np.maximum(last - first, 1))[1] - 1
        first, last = np.where(some, first, 0), np.where(some, last - (1 << level), 0)
        a, b = self.best[level, first], self.best[level, last]
        top = np.where(self.impact[b] > self.impact[a], b, a)
        most = np.where(some, self.impact[top] * repeats, 0)
        return most.sum(1), self.place[top[np.arange(len(top)), most.argmax(1)]]

    def scores(self, terms: np.ndarray, repeats: np.ndarray, low: int, high: int) -> np.ndarray:
        """The exact scores of the documents from ``low`` to ``high``."""
        first, last = (x[0] for x in self.ranges(terms, low, high))
        many = last - first
        at = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        out = np.zeros(high - low, np.int64)
        np.add.at(out, self.place[at] - low, self.impact[at] * np.repeat(repeats, many))
        return out


class Best:
    """The ``k`` highest scores found so far, equal ones by ascending document id."""

    def __init__(self, k: int) -> None:
        self.k, self.docs, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score below which a document is of no use."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            docs, scores = np.concatenate([self.docs, docs[good]]), np.concatenate([self.scores, scores[good]])
            order = np.lexsort((docs, -scores))[: self.k]
            self.docs, self.scores = docs[order], scores[order]


def search_shard(shard: Shard, terms: np.ndarray, repeats: np.ndarray, best: Best, short: int) -> None:
    """Add the shard's documents to ``best``, visiting intervals in the order of their bounds."""
    if not len(shard.keys) or not len(terms):
        return
    (bound,), (top,) = shard.bounds(terms, repeats, [0], [len(shard.docs)])
    waiting = [(-int(bound), 0, len(shard.docs), int(top))]
    while waiting and -waiting[0][0] >= best.least:
        _, low, high, top = heapq.heappop(waiting)
        if high - low <= short:
            best.add(shard.docs[low:high], shard.scores(terms, repeats, low, high))
            continue
        best.add(shard.docs[top : top + 1], shard.scores(terms, repeats, top, top + 1))
        lows, highs = [low, top + 1], [top, high]
        for bound, split, a, b in zip(*shard.bounds(terms, repeats, lows, highs), lows, highs, strict=True):
            if bound >= best.least:
                heapq.heappush(waiting, (-int(bound), a, b, int(split)))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, short: int = SHORT_INTERVAL) -> DataFrame:
    """The ``k`` highest-scoring documents for each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns are
    ignored. With N documents that hold a term and L terms in all of them, a term
    found in df documents weighs floor(1000 ln((2N+2)/(2df+1))), and a document of n
    terms that holds it tf times scores the weight times 10^9 tf div (1000 tf + 12 m),
    where m = 75 + 25nN div L. Repeated terms of an item count again. Scores are whole
    numbers, equal ones are ranked by ascending doc_id, and documents with score 0 are
    left out. Null texts hold no term; rows without a doc_id are ignored. Repeated
    items, and repeated documents, are each ranked. Items are sent to the executors in
    portions of about 4 MB of text, with one pass over the documents for each.
    Intervals of up to ``short`` documents are scored whole.
    """
    stage = Staging(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .where("doc_id is not null")
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = -(-size // QUERY_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(portions))

    def search(portion: int) -> DataFrame:
        held = wanted.where(part == portion).collect()
        queries = Queries.build([x.item_id for x in held], [x.text for x in held])
        vocabulary = queries.vocabulary
        shards = stage.write(rows.mapInArrow(tidy(lambda batches: _shards(batches, vocabulary)), SHARDS), f"shards-{portion}")
        stats = corpus_statistics(shards, len(vocabulary.hashes))

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [Best(k) for _ in queries.ids]
            for batch in batches:
                for at in range(batch.num_rows):
                    shard = Shard(batch.slice(at, 1).to_pylist()[0], stats)
                    for terms, repeats, found in zip(queries.terms, queries.repeats, best, strict=True):
                        search_shard(shard, terms, repeats, found, short)
            for number, found in enumerate(best):
                if many := len(found.docs):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number] * many, pa.int32()), pa.array([queries.ids[number]] * many, pa.int64()),
                         pa.array(found.docs), pa.array(found.scores)], ["query", "item_id", "doc_id", "score"])

        return shards.mapInArrow(tidy(find), FOUND).withColumn("portion", F.lit(portion))

    found = reduce(DataFrame.unionAll, [search(i) for i in range(portions)])
    order = Window.partitionBy("portion", "query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("item_id", "rank", "doc_id", "score")


def corpus_statistics(shards: DataFrame, n_terms: int) -> Statistics:
    """Sizes of the whole corpus and the weight of every query term, from all shards."""

    def holders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms in batch.column("terms").to_pylist():
                many += np.bincount(np.frombuffer(terms, np.int32), minlength=n_terms)
        held = np.flatnonzero(many)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(many[held])], ["term", "df"])

    total = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs = total[0] or 0
    weights = np.zeros(n_terms, np.int64)
    held = shards.select("terms").mapInArrow(holders, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    for row in held.collect():
        weights[row.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row.df + 1)))
    return Statistics(n_docs, total[1] or 0, weights)
