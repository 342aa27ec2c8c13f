"""Conversation repair against a plain search over whole edit scripts."""

from __future__ import annotations

import hashlib
import random

import pytest

from logtable.llm import repair
from logtable.llm.repair import repair_conversations, repair_report

GRAMMAR = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
TURNS = "conv_id long, turn long, role string, text string, place int, cost string"
FAULTS = ("blank", "duplicate", "truncated")


def in_order(rows):
    def key(row):
        return row[0] is not None, row[0] or 0, hashlib.md5(f"{row[1] or ''}\0{row[2] or ''}".encode()).hexdigest()
    return [(t, r or "", x or "") for t, r, x in sorted(rows, key=key)]


def faults_of(rows):
    seen = set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        yield "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))


def cheapest(rows, faults):
    """(cost, audit, turns) by trying every edit at every row, from the last to the first."""
    def insert(best):
        for _ in range(4):
            for state, after in GRAMMAR.items():
                for role in ("user", "assistant"):
                    to = best.get(after.get(role[0]))
                    if to:
                        way = (5 + to[0], "I" + to[1], (f"{role}:", *to[2]))
                        best[state] = min(best.get(state) or way, way)
        return best

    best = insert({"": (0, "", ()), "a": (0, "", ())})
    for (_, role, text), fault in reversed(list(zip(rows, faults, strict=True))):
        now = {}
        for state, after in GRAMMAR.items():
            ways = [(2 + best[state][0], "D" + best[state][1], best[state][2])]
            for new, price, letter in ((role, 0, "K"), ("user", 1, "R"), ("assistant", 1, "R")):
                to = after.get(new[:1])
                if to and fault not in ("blank", "duplicate"):
                    price += 5 * (fault == "truncated")
                    ways.append((price + best[to][0], letter + best[to][1], (f"{new}:{text}", *best[to][2])))
            now[state] = min(ways)
        best = insert(now)
    return best[""]


@pytest.mark.parametrize("slice_rows", [3, 1024])
def test_repairs_are_the_cheapest(spark, monkeypatch, slice_rows):
    # Made-up conversations with every kind of fault, some of them longer than a slice.
    monkeypatch.setattr(repair, "SLICE_ROWS", slice_rows)
    rng = random.Random(8)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "cut off", "  ", "", None, "Why? \n", "é", *[f"Line {i}." for i in range(12)]]
    talks = {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 11))]
             for c in range(150)}
    talks[500] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(60)]
    table = spark.createDataFrame([(c, *row, 1, "x") for c, rows in talks.items() for row in rows] + [(None, 1, "user", "?", 1, "x")], TURNS)
    got = {r.conv_id: r for r in repair_report(table).collect()}
    assert set(got) == set(talks)
    for conv_id, rows in talks.items():
        rows, row = in_order(rows), got[conv_id]
        faults = list(faults_of(rows))
        cost, audit, turns = cheapest(rows, faults)
        numbers = [t for t, _, _ in rows if t is not None]
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(turns).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(f) for f in FAULTS)
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_edits_as_rows(spark):
    # A made-up conversation: the answer is missing after the first question.
    rows = [(1, 0, "user", "Hi.", 0, ""), (1, 1, "user", "Hi.", 0, ""), (1, 2, "user", "Still there?", 0, ""),
            (1, 3, "assistant", "Yes.", 0, "")]
    table = spark.createDataFrame(rows, TURNS)
    edits = sorted(tuple(r) for r in repair_conversations(table)[1].select("place", "edit", "cost", "role", "text").collect())
    assert edits == [(1, "D", 2, None, None), (2, "D", 2, None, None), (3, "K", 0, "user", "Still there?"),
                     (4, "K", 0, "assistant", "Yes.")]
    assert repair_report(table.limit(0)).isEmpty()
