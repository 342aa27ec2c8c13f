"""Removal of word runs that occur more than once in a corpus.

Anchors are runs of 15 words, hashed only where the word position modulo 21 is
in a perfect difference set. For any two positions some offset below 21 brings
both onto the set, so two equal runs of 35 words always share an aligned
anchor. Only windows around repeated anchors are then extended to 35 words and
compared over the whole corpus.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtable.llm.repeats import (
    PACKED,
    answer_owners,
    bucket_count,
    owner_of,
    owners_of,
    pack_keys,
    pack_stream,
    with_answers,
)
from logtable.llm.words import HashSet, Words, run_hashes, run_starts, split_words, text_chunks

#: Modulo 21, every difference occurs between two of these positions.
COVER = (0, 1, 4, 14, 16)
PERIOD = 21

CLEANED = "doc_id long, n_words long, n_removed long, kept_sha256 string, text string"


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of the anchors of all texts."""
    hashes = run_hashes(words.hashes(), length)
    place = np.arange(len(words.starts)) - np.repeat(words.first[:-1], np.diff(words.first))
    on = np.isin(np.arange(PERIOD), COVER)[place % PERIOD] & run_starts(words.first, length)
    at = np.flatnonzero(on)
    return at, hashes[at]


def remove_repeated_runs(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word covered by a run of ``window`` words that also starts elsewhere.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Runs are
    judged on the input, so all copies of a repeated run go, the first one too,
    also within one document. Returns doc_id, n_words, n_removed, kept_sha256
    and text (the kept words joined by one space). Null, empty and short texts
    lose nothing; an empty table gives an empty result. Runs are compared by
    64-bit hashes.
    """
    length = window - PERIOD + 1
    if length < 1:
        raise ValueError(f"window must be at least {PERIOD} words")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = bucket_count(rows)

    def anchors(batches):
        def found():
            for chunk in text_chunks(batches):
                words = split_words(chunk.column("text"))
                at, keys = _anchors(words, length)
                owners = owners_of(chunk.column("doc_id").to_pylist(), buckets)
                yield keys, owners[words.text_of_word()[at]]

        return pack_stream(found(), buckets)

    def windows(table: pa.Table, repeated: np.ndarray) -> pa.Table:
        held, near_keys = [(np.zeros(0, np.uint64), np.zeros(0, np.int32))], HashSet(repeated)
        for chunk in text_chunks(table.to_batches()):
            words = split_words(chunk.column("text"))
            at, keys = _anchors(words, length)
            near = np.zeros(len(words.starts) + 1, np.int64)
            hit = at[near_keys.positions(keys)]
            np.add.at(near, np.maximum(hit - PERIOD + 1, 0), 1)
            np.add.at(near, hit + 1, -1)
            starts = np.flatnonzero((np.cumsum(near[:-1]) > 0) & run_starts(words.first, window))
            keys = run_hashes(words.hashes(), window)[starts]
            held.append((keys, np.full(len(keys), table["owner"][0].as_py(), np.int32)))
        return pa.Table.from_batches([pack_keys(*map(np.concatenate, zip(*held, strict=True)), buckets)])

    def cut(table: pa.Table, repeated: np.ndarray) -> pa.Table:
        out: list[tuple] = []
        repeated_keys = HashSet(repeated)
        for chunk in text_chunks(table.to_batches()):
            words = split_words(chunk.column("text"))
            covered = np.zeros(len(words.starts) + 1, np.int64)
            if len(repeated):
                starts = np.flatnonzero(run_starts(words.first, window))
                starts = starts[repeated_keys.positions(run_hashes(words.hashes(), window)[starts])]
                covered[starts] += 1
                covered[starts + window] -= 1
            keep = np.cumsum(covered[:-1]) == 0
            for doc, text, low, high in zip(
                chunk.column("doc_id").to_pylist(),
                chunk.column("text").to_pylist(),
                words.first[:-1],
                words.first[1:],
                strict=True,
            ):
                parts = (text or "").encode().split()
                if not keep[low:high].all():
                    parts = [x for x, kept in zip(parts, keep[low:high], strict=True) if kept]
                kept = b" ".join(parts)
                out.append(
                    (doc, int(high - low), int(high - low) - len(parts), hashlib.sha256(kept).hexdigest(), kept.decode())
                )
        columns = list(zip(*out, strict=True)) or [()] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        names = ("doc_id", "n_words", "n_removed", "kept_sha256", "text")
        return pa.table({n: pa.array(x, t) for n, x, t in zip(names, columns, types, strict=True)})

    owned = rows.withColumn("owner", owner_of(F.col("doc_id"), buckets))
    near = answer_owners(rows.mapInArrow(anchors, PACKED))
    repeated = answer_owners(with_answers(owned, near, windows, PACKED))
    return with_answers(owned, repeated, cut, CLEANED)
