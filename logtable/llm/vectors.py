"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vectors has a codebook of its own; the two nearest codewords
name a vector's cell in the product grid. A vector visits further cells in the
order of how far it stands from their borders, until a distance is reached that
finds the wanted share of neighbours. Cells are searched by exact cosine.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtable.llm.components import connected_components
from logtable.llm.forest import roots
from logtable.llm.staging import Staging

SAMPLE_ROWS = 10_000
CELL_ROWS = 200
GROUP_ROWS = 2048
_BLOCK = 512


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the first division keeps very large and very small ones in range."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _halves(rows: np.ndarray) -> np.ndarray:
    """Rows with something in both halves: a single component gets a zero beside it."""
    return rows if rows.shape[1] > 1 else np.column_stack([rows, np.zeros(len(rows))])


def _codebook(rows: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of a k-means clustering."""
    rows = np.unique(rows, axis=0)
    centres = rows[rng.choice(len(rows), min(size, len(rows)), replace=False)]
    for _ in range(12):
        near = ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)
        many = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        centres = np.where(many[:, None] > 0, sums / np.maximum(many, 1)[:, None], centres)
    return np.unique(centres, axis=0)


class MultiIndex(NamedTuple):
    """Two codebooks and the border distance up to which cells are visited."""

    left: np.ndarray
    right: np.ndarray
    reach: float

    @classmethod
    def fit(cls, sample: np.ndarray, size: int, cosine: float, recall: float) -> MultiIndex:
        """Codebooks from unit vectors; the reach comes from made neighbours exactly at the threshold."""
        rng = np.random.default_rng(3)
        half = sample.shape[1] // 2
        index = cls(_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng), 0.0)
        # A small sample is used several times, as the share is measured on single neighbours.
        sample = np.tile(sample, (-(-SAMPLE_ROWS // len(sample)), 1))
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        neighbours = cosine * sample + np.sqrt(max(0.0, 1 - cosine**2)) * aside
        (_, a), (_, b), (i, _), (j, _) = *index.borders(sample), *index.borders(neighbours)
        rows = np.arange(len(sample))
        needed = np.hypot(a[rows, i], b[rows, j])
        return index._replace(reach=float(np.quantile(needed, recall)) + 1e-9)

    def borders(self, rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half: the nearest codeword, and the distance to the border of every codeword's region."""
        half, out = rows.shape[1] // 2, []
        for part, book in ((rows[:, :half], self.left), (rows[:, half:], self.right)):
            far = (book**2).sum(1) - 2 * part @ book.T
            own = far.argmin(1)
            apart = np.sqrt(((book[:, None] - book) ** 2).sum(2))[own]
            margin = (far - far.min(1)[:, None]) / np.maximum(2 * apart, 1e-12)
            margin[np.arange(len(own)), own] = 0
            out.append((own, margin))
        return out

    def cells(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Own cell of each row, and (row, cell) of all further cells within reach, nearest first."""
        (i, a), (j, b) = self.borders(rows)
        own = i * len(self.right) + j
        row_a, code_a = np.nonzero(a <= self.reach)
        row_b, code_b = np.nonzero(b <= self.reach)
        many = np.bincount(row_b, minlength=len(rows))
        begin = np.cumsum(many) - many
        each = many[row_a]
        other = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - begin[row_a], each)
        row, left, right = np.repeat(row_a, each), np.repeat(code_a, each), code_b[other]
        distance = np.hypot(a[row, left], b[row, right])
        order = np.lexsort((distance, row))
        order = order[distance[order] <= self.reach]
        return own, row[order], (left * len(self.right) + right)[order]


def _compare(table: pa.Table, cosine: float, kind: type) -> pa.Table:
    """Links in one slice of a cell: per vector its number of linked vectors and a link to its group's first."""
    resident = np.asarray(table["resident"])
    order = np.argsort(~resident, kind="stable")
    vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), kind).reshape(len(order), -1)[order]
    vectors = _unit(vectors.astype(np.float64))
    nodes, copies = np.asarray(table["node"])[order], np.asarray(table["copies"])[order]
    home = int(resident.sum())
    inner = table["visit"][0].as_py() == 0
    links, found = np.zeros(len(nodes), np.int64), [np.zeros((2, 0), np.int64)]
    for at in range(0 if inner else home, len(nodes), _BLOCK):
        a, b = np.nonzero(vectors[at : at + _BLOCK] @ vectors[:home].T >= cosine)
        a = a + at
        once = (a > b) & (inner | (a >= home))
        a, b = a[once], b[once]
        links += np.bincount(a, copies[b], len(nodes)).astype(np.int64)
        links += np.bincount(b, copies[a], len(nodes)).astype(np.int64)
        tree = roots(len(nodes), a, b)
        member = np.flatnonzero(tree != np.arange(len(tree)))
        found.append(np.stack([member, tree[member]]))
    root = roots(len(nodes), *np.concatenate(found, axis=1))
    linked = np.flatnonzero(links)
    return pa.table({"node": nodes[linked], "links": links[linked], "root": nodes[root[linked]]})


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.95, recall: float = 0.9999, codewords: int | None = None
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    ``vectors`` has vec_id and embedding (an array of floats or doubles). Two
    vectors are linked if their cosine, in double precision, is at least
    ``cosine``; no pair below it is ever linked. ``recall`` is the share of
    neighbours exactly at the threshold whose cells are visited; closer ones are
    found more often. component_id is the smallest vec_id reachable over links
    and kept marks that vector. Vectors are compared with those of their own length,
    which have an index of their own; those that are null, empty, zero or hold null
    or non-finite components link with nothing.
    Equal vectors are compared once and counted as often as they occur. The
    codebooks are fitted on at most 10,000 vectors of a length, chosen by a hash of their id.
    """
    kind = np.float32 if "float" in vectors.schema["embedding"].dataType.simpleString() else np.float64
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fine = rows.where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad & F.exists("embedding", lambda x: x != 0)
    )
    lengths = [x.n for x in fine.select(F.size("embedding").alias("n")).distinct().orderBy("n").collect()]
    if not lengths:
        return rows.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
        )
    named = reduce(
        DataFrame.unionAll, [_groups(fine.where(F.size("embedding") == n), kind, cosine, recall, codewords) for n in lengths]
    )
    usable = F.col("vec_id").isNotNull()
    joined = rows.join(named, "embedding", "left").select(
        "vec_id",
        F.when(usable, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        F.when(usable, F.coalesce("component_id", "vec_id")).alias("component_id"),
    )
    return joined.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _groups(same: DataFrame, kind: type, cosine: float, recall: float, codewords: int | None) -> DataFrame:
    """(embedding, n_links, component_id) for the distinct vectors of one length."""
    spark = same.sparkSession
    stage = Staging(spark)
    distinct = stage.write(
        same.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct"
    )
    sample = distinct.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"]
    size = codewords or int(np.clip(np.sqrt(distinct.count() / CELL_ROWS), 2, 256))
    learned = _halves(_unit(np.array(sample.to_pylist(), np.float64)))
    index = spark.sparkContext.broadcast(MultiIndex.fit(learned, size, cosine, recall))

    def visit(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                raw = np.array(part.column("embedding").to_pylist(), kind)
                own, row, cell = index.value.cells(_halves(_unit(raw.astype(np.float64))))
                # Of two cells, the vectors of the lower one visit the higher one.
                up = cell > own[row]
                take = np.concatenate([np.arange(len(own)), row[up]])
                binary = np.array([x.tobytes() for x in raw], dtype=object)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([own, cell[up]]), pa.int64()),
                        pa.array(np.arange(len(take)) < len(own)),
                        part.column("node").take(pa.array(take)),
                        part.column("copies").take(pa.array(take)),
                        pa.array(binary[take], pa.binary()),
                    ],
                    ["cell", "resident", "node", "copies", "vector"],
                )

    visits = stage.write(
        distinct.mapInArrow(visit, "cell long, resident boolean, node long, copies long, vector binary"), "visits"
    )
    # Large cells are cut into slices of residents, each compared with slices of visitors.
    sizes = visits.groupBy("cell").agg(
        F.greatest(F.ceil(F.count_if("resident") / GROUP_ROWS), F.lit(1)).cast("int").alias("slices"),
        F.ceil(F.count(F.lit(1)) / (4 * GROUP_ROWS)).cast("int").alias("turns"),
    )
    own = F.when(F.col("resident"), F.pmod(F.xxhash64("node"), F.col("slices"))).otherwise(-1).cast("int")
    turn = F.pmod(F.xxhash64("node", F.lit(1)), F.col("turns")).cast("int")
    at_home = F.transform(
        F.sequence(F.lit(0), F.col("turns") - 1),
        lambda t: F.struct(F.col("own").alias("slice"), t.alias("visit"), F.lit(True).alias("home")),
    )
    away = F.transform(
        F.filter(F.sequence(F.lit(0), F.col("slices") - 1), lambda s: s > F.col("own")),
        lambda s: F.struct(s.alias("slice"), F.col("turn").alias("visit"), F.lit(False).alias("home")),
    )
    dealt = (
        visits.join(sizes, "cell")
        .withColumns({"own": own, "turn": turn})
        .withColumn("place", F.explode(F.when(F.col("resident"), F.concat(at_home, away)).otherwise(away)))
        .select("cell", "place.slice", "place.visit", F.col("place.home").alias("resident"), "node", "copies", "vector")
    )
    found = stage.write(
        dealt.groupBy("cell", "slice", "visit").applyInArrow(
            lambda table: _compare(table, cosine, kind), "node long, links long, root long"
        ),
        "links",
    )
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return (
        distinct.join(counts, "node", "left")
        .join(classes, "node", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
