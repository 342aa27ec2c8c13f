"""Vectorised word hashing over Arrow text columns.

A word is a run of bytes other than space and the control characters 9 to 13.
Hashes are 64-bit polynomials over bytes (for words) or over word hashes (for
runs of words), read off prefix sums, so that every position costs a few
arithmetic operations whatever the length of the run.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BYTE_VALUES = np.random.default_rng(20260501).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Words(NamedTuple):
    """Words of several texts: text i holds words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            begin = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, begin + CHUNK_BYTES, "right")))
            piece = _BYTE_VALUES[self.data[begin : self.ends[to - 1]]]
            piece *= _power_table(_BASE, len(piece) + 1)[: len(piece)]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece, dtype=np.uint64)])
            low, high = self.starts[at:to] - begin, self.ends[at:to] - begin
            out[at:to] = (sums[high] - sums[low]) * _power_table(_INVERSE, len(piece) + 1)[low]
            at = to
        return mix(out)


class HashSet:
    """Fast membership in a fixed set of hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        bits = min(24, max(12, len(self.hashes).bit_length() + 5))
        self.shift = np.uint64(64 - bits)
        self.tops = np.zeros(1 << bits, bool)
        self.tops[self.hashes >> self.shift] = True

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """The positions of ``hashes`` that are in the set."""
        maybe = np.flatnonzero(self.tops[hashes >> self.shift])
        at = np.searchsorted(self.hashes, hashes[maybe])
        at[at == len(self.hashes)] = 0
        return maybe[self.hashes[at] == hashes[maybe]] if len(self.hashes) else maybe[:0]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` folds the letters A to Z."""
    data, offsets = text_buffers(column)
    if lower:
        data = LOWER[data]
    inside = _IS_WORD[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the run of ``length`` hashes from each position; runs past the end are left out."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.cumsum(hashes * _power_table(_BASE, len(hashes) + 1)[: len(hashes)], dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), sums])
    return mix((sums[length:] - sums[:-length]) * _power_table(_INVERSE, len(hashes) + 1)[:n])


def run_starts(first: np.ndarray, length: int) -> np.ndarray:
    """Whether a run of ``length`` words from each word stays within its text."""
    rest = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return rest >= length


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES, rows: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a chunk holds at most ``limit`` bytes of text and ``rows`` rows, or one row."""
    for batch in batches:
        _, offsets = text_buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            to = min(max(to, at + 1), at + rows, batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


BatchStep = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(step: BatchStep) -> BatchStep:
    """A ``mapInArrow`` function that gives its memory back to the system at the end of a task.

    Python workers stay alive between stages. What they keep of their last task
    is missing to the JVM stage that runs next on the same executor.
    """

    @wraps(step)
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release_memory()

    return run


def release_memory() -> None:
    """Return freed memory to the system, the tables of powers included."""
    _powers.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
