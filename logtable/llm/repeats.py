"""Find hash keys that occur more than once in a corpus, without one row per key.

Each map task packs its keys into one binary row per bucket of the key space,
and each bucket is searched by one numpy task. A key that already repeats
within a map task is answered there; the bucket only gets one witness of it.
So a passage shared by a third of all documents costs a bucket one entry per
map task, not one per document.

The answer goes to owners: groups of documents, numbered by a checksum of the
document id, which later steps process together.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20
LEAST_BUCKETS = 1024
_PACK_KEYS = 4_000_000
SINGLE, WITNESS, ANSWERED = 0, 1, 2
PACKED = "bucket int, kind int, owners binary, keys binary"
ANSWERS = "owner int, keys binary"

Keys = tuple[np.ndarray, np.ndarray]


def bucket_count(docs: DataFrame, text: str = "text") -> int:
    """A power of two that gives a bucket at most 16 MB of text, and 1024 at least."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(LEAST_BUCKETS, 1 << int(np.ceil(np.log2(max(1, size / BUCKET_BYTES)))))


def owner_of(doc_id: Column, buckets: int) -> Column:
    """The owner group of a document id."""
    name = F.coalesce(doc_id.cast("string"), F.lit("None"))
    return (F.crc32(name.cast("binary")) % buckets).cast("int")


def owners_of(doc_ids: Iterable[int], buckets: int) -> np.ndarray:
    """``owner_of`` for ids in Python."""
    return np.array([zlib.crc32(str(x).encode()) % buckets for x in doc_ids], dtype=np.int32)


def _cuts(sorted_values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(value, from, to) of every run of equal values."""
    if len(sorted_values):
        at = np.flatnonzero(np.diff(sorted_values)) + 1
        for low, high in zip([0, *at], [*at, len(sorted_values)], strict=True):
            yield int(sorted_values[low]), int(low), int(high)


def pack_keys(keys: np.ndarray, owners: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Rows of ``PACKED`` for one set of (key, owner) entries, an entry per occurrence."""
    _, where, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = counts[where] > 1
    shift = np.uint64(64 - buckets.bit_length() + 1)
    rows: list[tuple[int, int, bytes, bytes]] = []

    single_keys, single_owners = keys[~repeated], owners[~repeated]
    order = np.argsort(single_keys >> shift, kind="stable")
    single_keys, single_owners = single_keys[order], single_owners[order]
    for bucket, low, high in _cuts(single_keys >> shift):
        rows.append((bucket, SINGLE, single_owners[low:high].tobytes(), single_keys[low:high].tobytes()))

    witnesses = np.unique(keys[repeated])
    for bucket, low, high in _cuts(witnesses >> shift):
        rows.append((bucket, WITNESS, b"", witnesses[low:high].tobytes()))

    answered_keys, answered_owners = keys[repeated], owners[repeated]
    order = np.lexsort((answered_keys, answered_owners))
    answered_keys, answered_owners = answered_keys[order], answered_owners[order]
    for owner, low, high in _cuts(answered_owners):
        rows.append((owner, ANSWERED, b"", np.unique(answered_keys[low:high]).tobytes()))

    columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
    types = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["bucket", "kind", "owners", "keys"]
    )


def pack_stream(found: Iterable[Keys], buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack entries as they come, some millions at a time."""
    held: list[Keys] = []
    for keys, owners in found:
        held.append((keys, owners))
        if sum(len(k) for k, _ in held) >= _PACK_KEYS:
            yield pack_keys(*map(np.concatenate, zip(*held, strict=True)), buckets)
            held = []
    if held:
        yield pack_keys(*map(np.concatenate, zip(*held, strict=True)), buckets)


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all binary values of a column, one after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def answer_owners(packed: DataFrame) -> DataFrame:
    """From ``PACKED`` rows, the keys that occur more than once, for each owner that holds them."""

    def match(table: pa.Table) -> pa.Table:
        kinds = np.asarray(table["kind"])
        rows = table.filter(pa.array(kinds == SINGLE))
        keys, owners = joined(rows["keys"], np.uint64), joined(rows["owners"], np.int32)
        seen = joined(table.filter(pa.array(kinds == WITNESS))["keys"], np.uint64)
        _, where, counts = np.unique(np.concatenate([keys, seen]), return_inverse=True, return_counts=True)
        hit = counts[where[: len(keys)]] > 1
        keys, owners = keys[hit], owners[hit]
        order = np.argsort(owners, kind="stable")
        keys, owners = keys[order], owners[order]
        out = [(owner, np.unique(keys[low:high]).tobytes()) for owner, low, high in _cuts(owners)]
        done = table.filter(pa.array(kinds == ANSWERED))
        return pa.table(
            {
                "owner": pa.array([x for x, _ in out] + done["bucket"].to_pylist(), pa.int32()),
                "keys": pa.array([x for _, x in out] + done["keys"].to_pylist(), pa.binary()),
            }
        )

    return packed.groupBy("bucket").applyInArrow(match, ANSWERS)


def with_answers(
    docs: DataFrame, answers: DataFrame, step: Callable[[pa.Table, np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """Run ``step`` on the documents of each owner, together with the repeated keys sent to it."""

    def both(rows: pa.Table, keys: pa.Table) -> pa.Table:
        return step(rows, np.unique(joined(keys["keys"], np.uint64)))

    return docs.groupBy("owner").cogroup(answers.groupBy("owner")).applyInArrow(both, schema)
