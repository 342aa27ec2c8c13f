"""Quality scores by nearest-neighbour voting in a latent semantic space."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtable.llm.words import mix, split_words, text_buffers, text_chunks, tidy

# Hashed terms: pairs of bytes, words, and pairs of neighbouring words.
BYTE_PAIRS, WORDS, WORD_PAIRS = 1024, 512, 512
TERMS = BYTE_PAIRS + WORDS + WORD_PAIRS
# Texts counted at a time: Python workers keep the memory of their largest chunk between stages.
CHUNK_BYTES, CHUNK_ROWS = 1 << 19, 512
_PAIR_TERM = np.random.default_rng(7).integers(0, BYTE_PAIRS, 1 << 16)


def term_counts(column: pa.Array) -> np.ndarray:
    """Term frequencies of texts.

    A pair of words is hashed by the difference of their hashes, so a word said
    twice is one and the same term whatever the word.
    """
    data, offsets = text_buffers(column)
    n = len(offsets) - 1
    counts = np.zeros((n, TERMS), np.float32)

    def add(owner: np.ndarray, terms: np.ndarray) -> None:
        counts[:] += np.bincount(owner * TERMS + terms, minlength=n * TERMS).reshape(n, TERMS)

    if len(data) > 1:
        text = np.repeat(np.arange(n), np.diff(offsets))
        same = text[:-1] == text[1:]
        add(text[:-1][same], _PAIR_TERM[data[:-1].astype(np.int64) << 8 | data[1:]][same])
    words = split_words(column)
    if len(words.starts):
        owner, hashes = words.text_of_word(), words.hashes()
        add(owner, BYTE_PAIRS + (hashes % np.uint64(WORDS)).astype(np.int64))
        same = owner[:-1] == owner[1:]
        steps = mix(np.diff(hashes)[same]) % np.uint64(WORD_PAIRS)
        add(owner[:-1][same], BYTE_PAIRS + WORDS + steps.astype(np.int64))
    return counts


def label_weights(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How unevenly each term is spread over the two labels: the log ratio of its shares of their terms."""
    if labels.min() == labels.max():
        return np.ones(counts.shape[1], np.float32)
    sums = np.stack([counts[labels == x].sum(0, dtype=np.float64) + 5 for x in (0, 1)])
    shares = sums / sums.sum(1, keepdims=True)
    return (np.abs(np.log(shares[1] / shares[0])) + 0.3).astype(np.float32)


class Neighbours(NamedTuple):
    """Labelled documents as unit vectors, and how to project others next to them."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int) -> Neighbours:
        idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        weights = idf * label_weights(counts, labels)
        weighted = _unit(np.sqrt(counts) * weights)
        values, axes = np.linalg.eigh(weighted.T @ weighted)
        axes = np.ascontiguousarray(axes[:, ::-1][:, :dimensions]).astype(np.float32)
        return cls(weights, axes, _unit(weighted @ axes), labels.astype(np.float32))

    def score(self, counts: np.ndarray, k: int) -> np.ndarray:
        """Share of label 1 among the k nearest, weighted by cosine; the overall share where nothing is near."""
        vectors = _unit(_unit(np.sqrt(counts) * self.weights) @ self.axes)
        out = np.empty(len(vectors))
        for at in range(0, len(vectors), 512):
            close = vectors[at : at + 512] @ self.vectors.T
            near = np.argpartition(close, -min(k, close.shape[1]), axis=1)[:, -min(k, close.shape[1]) :]
            weight = np.maximum(np.take_along_axis(close, near, 1), 0) ** 4
            total = weight.sum(1)
            vote = (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-12)
            out[at : at + 512] = np.where(total > 1e-9, vote, self.labels.mean())
        return np.clip(out, 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column | None = None,
    label: str = "quality",
    per_label: int = 2000,
    dimensions: int = 48,
    k: int = 15,
) -> DataFrame:
    """(doc_id, score, predicted) for every document, from its whole text alone.

    ``labels`` has doc_id and a 0/1 label. At most ``per_label`` documents of each
    label are used as neighbours, picked by a hash of their id, so the vectors
    sent to the executors never exceed a few megabytes; ``held_out`` (a condition
    on doc_id) excludes rows from them. The score is the similarity-weighted
    share of label 1 among the ``k`` nearest; predicted is 1 from 0.5 on. Labels
    other than 0 and 1, and documents whose labels disagree, are not learned
    from; of rows that share a doc_id the smallest text is. Terms count by how
    unevenly they are spread over the two labels. Null and empty texts are near nothing and get the neighbours' overall
    share; without any usable label every score is 0.5.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if held_out is not None:
        usable = usable.where(~held_out)
    known = (
        usable.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("most"))
        .where("label = most")
    )
    filled = rows.where("length(trim(text)) > 0")
    known = known.join(filled.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = [known.where(F.col("label") == x).orderBy(F.xxhash64("doc_id")).limit(per_label) for x in (0, 1)]
    picked = {x.doc_id: x.label for x in chosen[0].unionAll(chosen[1]).select("doc_id", "label").collect()}
    ids = docs.sparkSession.createDataFrame([(x,) for x in picked], "doc_id long")

    def count(batches):
        for chunk in text_chunks(batches, limit=CHUNK_BYTES, rows=CHUNK_ROWS):
            counts = term_counts(chunk.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array([x.tobytes() for x in counts], pa.binary())], ["doc_id", "counts"]
            )

    model = None
    if picked:
        texts = filled.join(F.broadcast(ids), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
        sample = texts.mapInArrow(tidy(count), "doc_id long, counts binary")
        learned = {x.doc_id: bytes(x.counts) for x in sample.collect()}
        order = sorted(learned)
        matrix = np.frombuffer(b"".join(learned[x] for x in order), np.float32).reshape(-1, TERMS)
        fitted = Neighbours.fit(matrix, np.array([picked[x] for x in order]), dimensions)
        model = docs.sparkSession.sparkContext.broadcast(fitted)

    def score(batches):
        for chunk in text_chunks(batches, limit=CHUNK_BYTES, rows=CHUNK_ROWS):
            n = chunk.num_rows
            scores = model.value.score(term_counts(chunk.column("text")), k) if model else np.full(n, 0.5)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return rows.mapInArrow(tidy(score), "doc_id long, score double, predicted int")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents with a quality score of at least 0.5, all columns unchanged.

    Rows that share a doc_id are one document: if one of them is poor, all go.
    Rows without a doc_id stay.
    """
    poor = score_quality(docs, labels).where("predicted = 0").select("doc_id").distinct()
    return docs.join(poor, "doc_id", "left_anti")
