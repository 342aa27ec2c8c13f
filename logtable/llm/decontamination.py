"""Find documents that hold benchmark items, word for word or nearly so.

A window similar to an item lacks few of its word shingles, so it holds one of
the item's rarest few. These place the windows, and only the items that placed a
window are compared with it: first by SimHash, where two fingerprints within a
radius of r bits agree on at least one of r + 1 blocks, then shingle by shingle.
Openings that many items share place no windows.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtable.llm.words import HashSet, run_hashes, run_starts, split_words, text_chunks, tidy

MATCHES = "doc_id long, item_id long, similarity double, start_word long, n_words long"
ITEM_BYTES = 8 << 20
CHUNK_BYTES = 1 << 20
PORTION = 500_000


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Row i holds, for each bit, in how many of the first i hashes it is set."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(bits, axis=0, dtype=np.int64)])


def _fingerprints(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of the shingle ranges [start, end)."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = _bit_sums(hashes)
    ones = sums[ends] - sums[starts]
    return np.packbits(2 * ones > (ends - starts)[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingle occurrences over all shingle occurrences (multiset Jaccard)."""
    values, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = np.bincount(where[: len(a)], minlength=len(values))
    right = np.bincount(where[len(a) :], minlength=len(values))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


def _least_shared(item: np.ndarray, window: np.ndarray, similarity: float) -> np.ndarray:
    """Shingles that an item and a window of these sizes share at least, if they are similar."""
    return np.ceil(similarity * (item + window) / (1 + similarity) - 1e-9).astype(np.int64)


class ItemIndex(NamedTuple):
    """Different benchmark items: their shingles, fingerprints, and the rare shingles that place windows.

    ``seeds`` is sorted; ``rank`` says how many shingles of ``seed_item`` are rarer.
    """

    shingle: int
    ids: list[list[int | None]]
    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    prints: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    rank: np.ndarray

    @classmethod
    def build(cls, named: list[tuple[int | None, np.ndarray]], shingle: int, similarity: float) -> ItemIndex:
        """Index items given as (id, word hashes), each of at least ``shingle`` words."""
        same: dict[bytes, list[int | None]] = {}
        for item_id, words in named:
            same.setdefault(words.tobytes(), []).append(item_id)
        runs = [run_hashes(np.frombuffer(words, np.uint64), shingle) for words in same]
        hashes, sizes = np.concatenate(runs), np.array([len(x) for x in runs])
        starts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(runs)), sizes)
        _, where, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        order = np.lexsort((counts[where], owner))
        rank = np.arange(len(order)) - starts[owner]
        # The smallest window that can be similar leaves out the most.
        smallest = np.ceil(similarity * sizes - 1e-9).astype(np.int64)
        seed = rank <= (sizes - _least_shared(sizes, smallest, similarity))[owner]
        seeds = hashes[order[seed]]
        by_hash = np.argsort(seeds, kind="stable")
        prints = _fingerprints(hashes, starts, starts + sizes)
        return cls(shingle, list(same.values()), hashes, starts, sizes, prints,
                   seeds[by_hash], owner[seed][by_hash], rank[seed][by_hash])

    def within(self, prints: np.ndarray, items: np.ndarray, radius: int) -> np.ndarray:
        """Which fingerprints differ from those of their items in at most ``radius`` bits."""
        differ = prints ^ self.prints[items]
        edges = np.linspace(0, 64, radius + 2).astype(int)
        agree = np.zeros(len(differ), bool)
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            agree |= differ & np.uint64((1 << int(high)) - (1 << int(low))) == 0
        near = np.flatnonzero(agree)
        return near[np.bitwise_count(differ[near]) <= radius]


def _index_items(ids: list[int | None], texts: list[str | None], shingle: int, similarity: float) -> list[ItemIndex]:
    """An index of all items with a full shingle, and one for each smaller number of words."""
    words = split_words(pa.array(texts, pa.string()), lower=True)
    hashes = words.hashes()
    groups: dict[int, list[tuple[int | None, np.ndarray]]] = {}
    for item_id, low, high in zip(ids, words.first[:-1], words.first[1:], strict=True):
        if high > low:
            groups.setdefault(min(shingle, int(high - low)), []).append((item_id, hashes[low:high]))
    return [ItemIndex.build(named, size, similarity) for size, named in sorted(groups.items())]


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, shingle: int = 5, similarity: float = 0.8, radius: int = 21
) -> DataFrame:
    """One row per document and benchmark item found in it.

    ``docs`` has doc_id and text, ``items`` has item_id and text. A document
    holds an item if one of its windows of the item's length (or the whole text,
    if that is shorter) has a weighted similarity of word shingles of at least
    ``similarity``; words are compared with A to Z lower-cased. An item with
    fewer words than a shingle is one shingle: it is found word for word. Returns doc_id, item_id, similarity, start_word and
    n_words of the best window (the first of equal ones). The default radius
    keeps more than 99.9% of windows right at a similarity of 0.8 and practically
    all closer ones. Null texts and those without words match nothing; equal items
    and repeated documents are each reported, empty tables give an empty result,
    and other columns are ignored. Items are sent to the executors in portions
    of at most about 8 MB of text, with one pass over the documents for each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = -(-size // ITEM_BYTES) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(portions))

    def search(portion: int) -> DataFrame:
        held = wanted.where(part == portion).distinct().collect()
        indexes = _index_items([x.item_id for x in held], [x.text for x in held], shingle, similarity)

        def find(batches):
            for chunk in text_chunks(batches, limit=CHUNK_BYTES):
                found = _search_chunk(chunk, indexes, similarity, radius)
                columns = list(zip(*found, strict=True)) or [()] * 5
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                names = ("doc_id", "item_id", "similarity", "start_word", "n_words")
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        return rows.mapInArrow(tidy(find), MATCHES)

    return reduce(DataFrame.unionAll, [search(i) for i in range(portions)])


def _search_chunk(chunk: pa.RecordBatch, indexes: list[ItemIndex], similarity: float, radius: int) -> list[tuple]:
    words = split_words(chunk.column("text"), lower=True)
    hashes, text_of = words.hashes(), words.text_of_word()
    ids = chunk.column("doc_id").to_pylist()
    found = []
    for index in indexes:
        best = _best_windows(words.first, text_of, run_hashes(hashes, index.shingle), index, similarity, radius)
        for (text, item), (score, start, size) in best.items():
            found += [(ids[text], x, score, start, size + index.shingle - 1) for x in index.ids[item]]
    return found


def _best_windows(
    first: np.ndarray, text_of: np.ndarray, hashes: np.ndarray, index: ItemIndex, similarity: float, radius: int
) -> dict[tuple[int, int], tuple[float, int, int]]:
    """For (text, item), the similarity, first word and number of shingles of the most similar window."""
    shared = HashSet(index.hashes).positions(hashes)
    shared = shared[run_starts(first, index.shingle)[shared]]
    seen = np.zeros(len(hashes) + 1, np.int64)
    seen[shared + 1] = 1
    seen = np.cumsum(seen)

    low = np.searchsorted(index.seeds, hashes[shared], "left")
    many = np.searchsorted(index.seeds, hashes[shared], "right") - low
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for part in _portions(many):
        entry, at = _ranges(low[part], many[part]), np.repeat(shared[part], many[part])
        item, text = index.seed_item[entry], text_of[at]
        begin, end = first[text], first[text + 1] - index.shingle + 1
        size = np.minimum(index.sizes[item], end - begin)
        least = _least_shared(index.sizes[item], size, similarity)
        # All windows around the shingle lie between these; they need enough shingles of any items.
        start, last = np.maximum(at - size + 1, begin), np.minimum(at, end - size)
        good = (least <= size) & (index.rank[entry] <= index.sizes[item] - least)
        good &= seen[last + size] - seen[start] >= least
        start, last, item, size, least = (x[good] for x in (start, last, item, size, least))
        for some in _portions(last - start + 1):
            count = (last - start + 1)[some]
            place = _ranges(start[some], count)
            of, long, need = (np.repeat(x[some], count) for x in (item, size, least))
            full = seen[place + long] - seen[place] >= need
            if full.any():
                windows = np.unique(np.stack([place[full], long[full], of[full]]), axis=1)
                _verify(windows, first, text_of, hashes, index, similarity, radius, best)
    return best


def _portions(counts: np.ndarray) -> list[slice]:
    """Cut rows that stand for ``counts`` entries each into slices of about ``PORTION`` entries."""
    if not len(counts):
        return []
    at = np.flatnonzero(np.diff(np.cumsum(counts) // PORTION)) + 1
    return [slice(a, b) for a, b in zip([0, *at], [*at, len(counts)], strict=True)]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _verify(windows, first, text_of, hashes, index, similarity, radius, best) -> None:
    """Enter the (start, size, item) windows that are similar to their item into ``best``."""
    start, size, item = windows
    # Only the shingles inside windows are expanded into bits.
    used = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(used, start, 1)
    np.add.at(used, start + size, -1)
    inside = np.cumsum(used[:-1]) > 0
    place = np.concatenate([[0], np.cumsum(inside)])
    prints = _fingerprints(hashes[inside], place[start], place[start + size])
    for i in index.within(prints, item, radius):
        a, n, j = int(start[i]), int(size[i]), int(item[i])
        score = weighted_similarity(hashes[a : a + n], index.hashes[index.starts[j] :][: index.sizes[j]])
        text = int(text_of[a])
        rival = best.get((text, j), (0.0, 0, 0))
        word = a - int(first[text])
        if score >= similarity and (score, -word) > (rival[0], -rival[1]):
            best[text, j] = (score, word, n)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark item, all columns unchanged."""
    return docs.join(find_benchmark_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")
