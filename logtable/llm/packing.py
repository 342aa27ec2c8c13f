"""Tokenize documents and pack them into training sequences of fixed length.

Packing works on the histogram of piece lengths, which is small whatever the
corpus: lengths are placed longest first, each into the emptiest pack that
still has room, many equal packs at a time. The resulting patterns are then
joined back to the pieces by their rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtable.llm.staging import Staging
from logtable.llm.words import LOWER, Words, split_words, text_chunks, tidy

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
END_ID = 1
SLICE_ROWS = 50_000

#: Bytes by kind: 1 letters, 2 signs that never join with what follows, 0 all others.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_KINDS[list(b"!\"#$%&()*+,-./:;=?@[]^_`{|}~")] = 2


class WordEncoder:
    """Token ids of texts by a tokenizer for which white space only separates.

    Most words come again and again, so ids are kept by the hash of a unit: a
    run of letters or of signs in a plain word, or else the whole word. The
    store is emptied when it holds ``most`` units.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 2_000_000) -> None:
        self.tokenizer, self.most = tokenizer, most
        self._empty()

    def _empty(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text."""
        words, plain = _units(texts)
        hashes, sample, where = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > self.most:
            self._empty()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            self._learn(words, plain, hashes[new], sample[new], at[new])
            at = np.searchsorted(self.hashes, hashes)
        begins, sizes = self.begins[at][where], self.sizes[at][where]
        ends = np.cumsum(sizes)
        ids = self.flat[np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return np.split(ids, np.concatenate([[0], ends])[words.first[1:-1]])

    def _learn(self, words: Words, plain: np.ndarray, hashes: np.ndarray, sample: np.ndarray, at: np.ndarray) -> None:
        raw = words.data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(words.starts[sample].tolist(), words.ends[sample].tolist(), strict=True)]
        simple = plain[sample].tolist()
        whole = self.tokenizer.encode_batch_fast(
            [t for t, p in zip(texts, simple, strict=True) if not p], add_special_tokens=False
        )
        whole_ids, tokenize = iter([x.ids for x in whole]), self.tokenizer.model.tokenize
        coded = [[x.id for x in tokenize(t)] if p else next(whole_ids) for t, p in zip(texts, simple, strict=True)]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        begins = len(self.flat) + np.cumsum(sizes) - sizes
        self.flat = np.concatenate([self.flat, np.fromiter((i for x in coded for i in x), np.uint32, int(sizes.sum()))])
        self.hashes, self.begins = np.insert(self.hashes, at, hashes), np.insert(self.begins, at, begins)
        self.sizes = np.insert(self.sizes, at, sizes)


def _units(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words cut into runs of letters and of signs where they hold nothing else, and which units are such runs."""
    words = split_words(texts)
    kinds = _KINDS[words.data]
    special = np.concatenate([[0], np.cumsum(kinds == 0)])
    simple = special[words.ends] == special[words.starts]
    size = words.ends - words.starts
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts[simple]] += 1
    inside[words.ends[simple]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    begins = np.zeros(len(words.data) + 1, bool)
    begins[1:-1] = (kinds[1:] != kinds[:-1]) & inside[1:] & inside[:-1]
    begins[words.starts] = True
    starts = np.flatnonzero(begins)
    word = np.searchsorted(words.starts, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(words.data)), (words.starts + size)[word])
    data = np.where(inside, LOWER[words.data], words.data)
    return Words(data, starts, ends, np.searchsorted(word, words.first)), simple[word]


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``size``.

    Every document ends with id 1, so a null or empty text is one piece of one
    id. Returns doc_id, start (ids of the document before the piece), length,
    doc_tokens (ids of the document, the end included) and ids (unsigned
    little-endian 32-bit numbers). The tokenizer file is read on the driver and
    sent to the executors. It must treat white space as a separator only.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = WordEncoder(Tokenizer.from_str(model.value))
        for chunk in text_chunks(batches):
            rows = []
            coded = encoder.encode(chunk.column("text"))
            for doc, ids in zip(chunk.column("doc_id").to_pylist(), coded, strict=True):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for at in range(0, len(ids), size):
                    piece = ids[at : at + size]
                    rows.append((doc, at, len(piece), len(ids), piece.tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = ("doc_id", "start", "length", "doc_tokens", "ids")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(tidy(cut), PIECES)


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a pack, number of such packs) for a histogram of lengths, shortest pack first."""
    packs: list[tuple[int, tuple[int, ...], int]] = []  # a heap by length so far
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and packs and packs[0][0] + length <= size:
            filled, lengths, many = heapq.heappop(packs)
            used = min(many, left)
            left -= used
            if many > used:
                heapq.heappush(packs, (filled, lengths, many - used))
            heapq.heappush(packs, (filled + length, (*lengths, length), used))
        each = size // length
        if left // each:
            heapq.heappush(packs, (each * length, (length,) * each, left // each))
        if left % each:
            heapq.heappush(packs, (left % each * length, (length,) * (left % each), 1))
    return sorted(((lengths, many) for _, lengths, many in packs), reverse=True)


def _slots(packs: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: which pack takes which ranks of a length."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, many in packs:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            rows.append((length, rank, sequence, offset))
            taken[length] = rank + many
            offset += length
        sequence += many
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; other columns stay.

    ``pieces`` has doc_id, start and length (1 to ``size``). Sequences are numbered
    from 0 and hold their pieces without gaps. An empty table stays empty.
    """
    pieces = Staging(pieces.sparkSession).write(pieces, "pieces")
    counts = {x.length: x["count"] for x in pieces.groupBy("length").count().collect()}
    slots = _slots(pack_histogram(counts, size))
    slices = max(256, -(-sum(counts.values()) // SLICE_ROWS))

    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(slices)))
    by_length = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sliced.groupBy("length", "_slice")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("length", "_slice", F.coalesce(F.sum("_rows").over(by_length), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("length", "_slice").orderBy("doc_id", "start")
    ranked = (
        sliced.withColumn("_rank", F.row_number().over(within) - 1)
        .join(before, ["length", "_slice"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .select(*pieces.columns, "_rank")
    )
    keys = slots[:, 0] << 44 | slots[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = np.asarray(batch.column("length")), np.asarray(batch.column("_rank"))
            slot = slots[np.searchsorted(keys, length << 44 | rank, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)
