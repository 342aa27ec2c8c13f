"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Two fingerprints that differ in at most k bits agree on one of k + 1 blocks of
bits. So the fingerprints are laid out k + 1 times, each time with another
block in front, and each layout is a binary trie whose subtrees below the front
block are joined with themselves: pairs of nodes go down together, adding up
the bits on which they differ, and a pair is dropped once they are too many.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtable.llm.components import connected_components
from logtable.llm.forest import roots
from logtable.llm.staging import Staging
from logtable.llm.words import Words, split_words, text_chunks, tidy

BITS = 64
GROUP_ROWS = 50_000
_FRONTIER = 1_000_000

SEED = 42
#: The five primes of XXH64.
P1, P2, P3 = 0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9
P4, P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def simhashes(texts: pa.Array, shingle: int = 3) -> np.ndarray:
    """The 64-bit SimHash of each text's word shingles; 0 for a text without words.

    A to Z are lower-cased; words are runs other than space and characters 9 to
    13. Shingles are joined by one space and hashed with XXH64 (seed 42),
    repeats counted. A bit is set if more than half of the hashes set it. A text
    with fewer words than a shingle counts as one shingle.
    """
    words = split_words(texts, lower=True)
    sizes = np.diff(words.first)
    width = np.minimum(sizes, shingle)
    counts = sizes - width + (sizes > 0)
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(sizes)), counts)
    left = np.arange(counts.sum()) - np.repeat(ends - counts - words.first[:-1], counts)
    hashes = _shingle_hashes(words, left, left + width[text] - 1)

    # Eight bits at a time, one to a byte; 255 hashes cannot overflow a byte.
    part = np.flatnonzero((np.arange(len(text)) - np.repeat(ends - counts, counts)) % 255 == 0)
    ones = np.zeros((len(sizes), BITS), np.int64)
    if len(part):
        for bit in range(8):
            lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
            sums = np.add.reduceat(lanes, part).view(np.uint8).reshape(-1, 8).astype(np.int64)
            some = np.flatnonzero(counts)
            ones[some, bit::8] = np.add.reduceat(sums, np.searchsorted(part, (ends - counts)[some]), axis=0)
    return np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def _shingle_hashes(words: Words, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """XXH64 of the words from ``left`` to ``right``, joined by one space."""
    gap = np.zeros(len(words.starts), np.int64)
    gap[1:] = words.starts[1:] - words.ends[:-1] != 1
    gaps = np.cumsum(gap)
    data = np.where(words.data <= 32, np.where((words.data >= 9) & (words.data <= 13), 32, words.data), words.data)
    start, size = words.starts[left], words.ends[right] - words.starts[left]
    direct = (gaps[left] == gaps[right]) & (size < 32)
    out = np.empty(len(left), np.uint64)
    out[direct] = xxh64_short(data.astype(np.uint8), start[direct], size[direct])
    raw = words.data.tobytes()
    for i in np.flatnonzero(~direct):
        out[i] = xxhash.xxh64_intdigest(b" ".join(raw[start[i] : start[i] + size[i]].split()), SEED)
    return out


def _rotate(values: np.ndarray, by: int) -> np.ndarray:
    return (values << np.uint64(by)) | (values >> np.uint64(64 - by))


def xxh64_short(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XXH64 with seed 42 of byte ranges shorter than 32 bytes, all at once."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(data) + 1,), (1,))
    out = sizes.astype(np.uint64) + np.uint64((SEED + P5) % 2**64)
    for k in range(3):
        on = np.flatnonzero(sizes >= 8 * (k + 1))
        lane = _rotate(words[starts[on] + 8 * k] * np.uint64(P2), 31) * np.uint64(P1)
        out[on] = _rotate(out[on] ^ lane, 27) * np.uint64(P1) + np.uint64(P4)
    at = starts + sizes // 8 * 8
    on = np.flatnonzero(sizes % 8 >= 4)
    lane = (words[at[on]] & np.uint64(0xFFFFFFFF)) * np.uint64(P1)
    out[on] = _rotate(out[on] ^ lane, 23) * np.uint64(P2) + np.uint64(P3)
    at = starts + sizes // 4 * 4
    for k in range(3):
        on = np.flatnonzero(sizes % 4 > k)
        out[on] = _rotate(out[on] ^ padded[at[on] + k].astype(np.uint64) * np.uint64(P5), 11) * np.uint64(P1)
    out = (out ^ (out >> np.uint64(33))) * np.uint64(P2)
    out = (out ^ (out >> np.uint64(29))) * np.uint64(P3)
    return out ^ (out >> np.uint64(32))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits) with the SimHash of every text, as a signed long."""

    def hashed(batches):
        for chunk in text_chunks(batches):
            bits = simhashes(chunk.column("text"), shingle)
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(tidy(hashed), "doc_id long, bits long")


def trie_links(values: np.ndarray, depth: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``values`` that agree on the first ``depth`` bits and differ in at most ``budget``.

    ``values`` are sorted and distinct. A trie node is a range of them. The open
    node pairs are kept in blocks of bounded size, deepest first.
    """
    n = len(values)
    tops = values >> np.uint64(BITS - depth)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(tops)) + 1, [n]])
    zeros: dict[int, np.ndarray] = {}
    found: list[tuple[np.ndarray, np.ndarray]] = []
    start = np.stack([edges[:-1], edges[1:], edges[:-1], edges[1:], np.zeros(len(edges) - 1, np.int64)])
    todo = [(depth, start[:, start[1] - start[0] > 1])]
    while todo:
        level, pairs = todo.pop()
        if pairs.shape[1] > _FRONTIER:
            half = pairs.shape[1] // 2
            todo += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        a, a_end, b, b_end, differ = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        if leaves.any():
            left, right = a[leaves], b[leaves]
            near = (left != right) & (np.bitwise_count(values[left] ^ values[right]) <= budget)
            found.append((left[near], right[near]))
            a, a_end, b, b_end, differ = pairs[:, ~leaves]
        if not len(a) or level == BITS:
            continue
        if level not in zeros:
            bit = (values >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            zeros[level] = np.concatenate([[0], np.cumsum(bit == 0)])
        below = zeros[level]
        a_mid, b_mid = a + below[a_end] - below[a], b + below[b_end] - below[b]
        other = a != b
        children = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, differ]),
                np.stack([a_mid, a_end, b_mid, b_end, differ]),
                np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, other],
            ],
            axis=1,
        )
        alive = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= budget)
        alive &= (children[0] != children[2]) | (children[1] - children[0] > 1)
        if alive.any():
            todo.append((level + 1, children[:, alive]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def fingerprint_links(prints: DataFrame, budget: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (node, bits) within ``budget`` bits.

    Every pair within the budget is connected, directly or through others. A
    group of fingerprints with the same front bits that is too large for one
    task is cut into slices, and each pair of slices is joined on its own.
    """
    total = prints.count()
    block = BITS // (budget + 1)
    front = min(block, max(8, int(np.ceil(np.log2(max(1, total / GROUP_ROWS)))) + 4))
    turned = prints.select(
        "node", "bits", F.explode(F.array(*[F.lit(i * block) for i in range(budget + 1)])).alias("turn")
    ).withColumn(
        "turned",
        F.expr("if(turn = 0, bits, shiftleft(bits, turn) | shiftrightunsigned(bits, 64 - turn))"),
    )
    keyed = turned.withColumn("front", F.shiftrightunsigned("turned", BITS - front))
    slices = keyed.groupBy("turn", "front").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("slices"))
    sliced = (
        keyed.join(slices, ["turn", "front"])
        .withColumn("own", F.pmod(F.xxhash64("bits"), F.col("slices")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select("turn", "front", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "turned")
    )

    def join(table: pa.Table) -> pa.Table:
        values, nodes = np.asarray(table["turned"]).view(np.uint64), np.asarray(table["node"])
        order = np.argsort(values)
        values, nodes = values[order], nodes[order]
        root = roots(len(values), *trie_links(values, block, budget))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": nodes[linked], "b": nodes[root[linked]]})

    return sliced.groupBy("turn", "front", "i", "j").applyInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    texts without words like any other; component_id is the smallest doc_id that
    can be reached over links, the document's own included. Null texts count as
    empty, rows without a doc_id are in no component (null), an empty table
    gives an empty result, and other columns are ignored.
    """
    stage = Staging(docs.sparkSession)
    prints = stage.write(fingerprints(docs, shingle), "fingerprints")
    distinct = stage.write(
        prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct"
    )
    classes = connected_components(fingerprint_links(distinct, max_bits))
    named = distinct.join(classes, "node", "left").select("bits", F.coalesce("component", "node").alias("component"))
    return prints.join(named, "bits", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, all columns unchanged.

    Rows that share a doc_id are one document, of which one row stays. Rows
    without a doc_id are in no group and all stay.
    """
    kept = near_duplicates(docs, shingle, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return named.unionAll(docs.where("doc_id is null"))
