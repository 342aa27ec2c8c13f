"""Repeated passages, lines, fingerprints and vectors against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from logtable.llm.components import connected_components
from logtable.llm.forest import roots
from logtable.llm.lines import drop_repeated_lines
from logtable.llm.simhash import drop_near_duplicates, near_duplicates
from logtable.llm.substrings import remove_repeated_runs
from logtable.llm.vectors import similar_vectors
from tests.llm.corpus import ODD, documents, prose


def kept_words(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
        yield len(w), b" ".join(x for i, x in enumerate(w) if i not in gone)


def test_repeated_passages(spark):
    shared, loop = prose(7, 60), " ".join(["ha"] * 50)
    texts = [*ODD, f"{prose(2, 20)} {shared} {prose(3, 31)}", f"{prose(4, 3)}\t{shared.replace(' ', '  ')}", loop]
    texts += [prose(5, 34), prose(5, 34), prose(6, 35), prose(6, 35), f"x {prose(8, 36)}", f"y z {prose(8, 36)} w"]
    got = {r.doc_id: r for r in remove_repeated_runs(documents(spark, texts)).collect()}
    for i, (n, kept) in enumerate(kept_words(texts, 35)):
        assert (got[i].n_words, got[i].text) == (n, kept.decode())
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert got[i].n_removed == n - len(kept.split())


def test_repeated_lines(spark):
    texts = ["a\nb\nc\nd", "x\na\n b \n\nc\ny", "a\nb\nx", "a\nb\nc\nd", *ODD, "k\nk\nk\nk\n"]
    rows = documents(spark, texts)
    got = {r.doc_id: r for r in drop_repeated_lines(rows).collect()}
    assert [got[i].text for i in range(4)] == ["a\nb\nc\nd", "x\ny", "a\nb\nx", ""]
    assert [got[4 + i].text for i in range(len(ODD))] == ODD
    assert got[len(texts) - 1].text == "k"
    assert got[1].n_lines == 5 and got[1].n_removed == 3 and got[1].row == "y"
    twice = drop_repeated_lines(rows.unionAll(rows))
    assert sorted(str(r) for r in twice.distinct().collect()) == sorted(str(r) for r in got.values())


def kept_lines(texts):
    """Texts without later windows of three lines, found one after the other."""
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        full = [i for i, x in enumerate(lines) if x.strip(" ")]
        gone = set()
        for k in range(len(full) - 2):
            window = tuple(lines[i].strip(" ") for i in full[k : k + 3])
            if window in seen:
                for at in range(k, k + 3):
                    gone |= set(range(full[at], [*full, len(lines)][at + 1]))
            seen.add(window)
        rest = [x for i, x in enumerate(lines) if i not in gone]
        yield text if not gone else "\n".join(rest) if any(x.strip(" ") for x in rest) else ""


def test_repeated_lines_with_blank_lines(spark):
    rng = np.random.default_rng(4)
    lines = ["", "  ", "\t", "a", " b", "c ", "d", "é f"]
    texts = ["\n".join(lines[i] for i in rng.integers(0, 8, n)) for n in rng.integers(0, 14, 150)]
    texts += ["x1\n\ny1\n\n q\nr\ns", "\n \nx2\n\ny2\nq\n\nr\ns\n\nz2\n\n"]
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == list(kept_lines(texts))
    assert got[len(texts) - 1] == "\n \nx2\n\ny2\nz2\n\n"


def slow_simhash(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups(spark):
    texts = [*ODD, "A  b C"]
    for seed in range(30):
        words = prose(seed, 400).split()
        texts += [" ".join(words[k:]) for k in range(seed % 4 + 1)]
    got = sorted(near_duplicates(documents(spark, texts)).collect())
    prints = np.array([slow_simhash(t) for t in texts], np.uint64)
    assert [int(r.fingerprint, 16) for r in got] == prints.tolist()
    near = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    want = roots(len(texts), *near)
    assert len(set(want.tolist())) < len(texts) - 5
    assert [r.component_id for r in got] == want.tolist()
    kept = drop_near_duplicates(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(set(want.tolist()))


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(1, 50)), (3, prose(2, 50)), (None, prose(1, 50)), (None, "a")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], *rows[3:]]))


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 7), (3, 900), (900, 5), (5, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(100, 141), 100), 7: 7, 3: 3, 5: 3, 900: 3}


@pytest.mark.parametrize("kind", ["float", "double"])
def test_similar_vectors(spark, kind):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 16))
    near = base[:60] + rng.normal(size=(60, 16)) * 0.05
    rows = [*base, *near, *near[:9], *(3 * base[:5])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    table = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = sorted(similar_vectors(spark.createDataFrame(table, f"vec_id long, embedding array<{kind}>")).collect())
    unit = np.array(rows).astype("f4" if kind == "float" else "f8").astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    assert [r.n_links for r in got[: len(rows)]] == (links.sum(1) - 1).tolist()
    assert [r.component_id for r in got[: len(rows)]] == roots(len(rows), *np.nonzero(links)).tolist()
    assert all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for r in got[len(rows) :])


def test_empty_tables(spark):
    nothing = documents(spark, [])
    assert remove_repeated_runs(nothing).isEmpty()
    assert drop_repeated_lines(nothing).isEmpty()
    assert near_duplicates(nothing).isEmpty()
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()


def test_similar_vectors_of_every_length(spark):
    rng = np.random.default_rng(2)
    rows = [[1.0], [-2.0], [5.0], *(rng.normal(size=2).tolist() for _ in range(60)), *(rng.normal(size=3).tolist() for _ in range(90))]
    got = sorted(similar_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect())
    links = np.array([[len(a) == len(b) and np.dot(a, b) >= 0.95 * np.linalg.norm(a) * np.linalg.norm(b) for b in rows] for a in rows])
    assert [r.n_links for r in got] == (links.sum(1) - 1).tolist()
    assert [r.component_id for r in got] == roots(len(rows), *np.nonzero(links)).tolist()
