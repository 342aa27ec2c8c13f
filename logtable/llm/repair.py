"""Conversation structure repair: the cheapest edits that make turns alternate.

A sound conversation is an optional system turn, then user and assistant turns in
pairs. Each conversation becomes a signature, one sign per row for its role and
fault. Signatures sorted from their end form an automaton that shares suffixes: what
an ending costs from each state of the grammar, and by which edits, is worked out once
for all conversations that end alike. Long conversations are cut into slices, whose
costs are chained afterwards.
"""

from __future__ import annotations

import hashlib
import os.path
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtable.llm.staging import Staging
from logtable.operators.scan import neighbour_value, running_aggregates

SLICE_ROWS = 1024
_BEFORE_ALL = -(1 << 62)
_WHITE = " \t\n\x0b\f\r"

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

# States of the grammar: nothing yet, after a system, a user and an assistant turn.
# Each names the role it expects next; a conversation may end in the first and the last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_EXPECTS = ("u", "u", "a", "u")
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_CLOSING = ((0, ""), (2 * INSERT, "IuIa"), (INSERT, "Ia"), (0, ""))

WAYS = "tail string, ways array<struct<enter int, leave int, cost long, edits array<string>>>"
REPORT = "conv_id long, cost long, audit string, repaired_sha256 string"

# (enter, leave) -> cost, edits of this row, state after it.
Node = dict[tuple[int, int], tuple[int, str, int]]
_END: Node = {(state, state): (0, "", state) for state in range(4)}


def _moves(sign: str) -> list[tuple[int, int, str, int]]:
    """(enter, cost, edits, state after) for all ways to deal with one row.

    Edits are written as two characters each, the edit and the role it gives.
    ``sign`` is the initial of the row's role, in capitals if the row is truncated, or
    ``-`` if it has to go.
    """
    moves = []
    for enter in range(4):
        state, cost, edits = enter, 0, ""
        for _ in range(3):
            moves.append((enter, cost + DELETE, edits + "D ", state))
            if sign != "-":
                fault, role, wanted = TRUNCATED * sign.isupper(), sign.lower(), _EXPECTS[state]
                if role == wanted or (role == "s" and state == NOTHING):
                    moves.append((enter, cost + KEEP + fault, edits + "K ", _AFTER[role]))
                moves.append((enter, cost + REROLE + fault, edits + "R" + wanted, _AFTER[wanted]))
            edits += "I" + _EXPECTS[state]
            cost, state = cost + INSERT, _AFTER[_EXPECTS[state]]
    return moves


_MOVES = {sign: _moves(sign) for sign in "suaxSUAX-"}


def _node(sign: str, after: Node) -> Node:
    """The cheapest way through a row and all that follows, for every state before and after.

    Of equally cheap ways the one whose edits come first in the alphabet is taken. The
    edits of one row never begin like others in full, so the first difference decides.
    """
    best: Node = {}
    for enter, cost, edits, state in _MOVES[sign]:
        for leave in range(4):
            if (state, leave) in after:
                way = (cost + after[state, leave][0], edits, state)
                if (enter, leave) not in best or way < best[enter, leave]:
                    best[enter, leave] = way
    return best


def _suffix_ways(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All ways through each signature; ``tail`` is the signature from its end, in sorted order."""
    path, before = [_END], ""
    for batch in batches:
        rows = []
        for tail in batch.column("tail").to_pylist():
            shared = len(os.path.commonprefix([before, tail]))
            del path[shared + 1 :]
            for sign in tail[shared:]:
                path.append(_node(sign, path[-1]))
            before, ways = tail, []
            for (enter, leave), (cost, _, _) in path[-1].items():
                edits, state = [], enter
                for node in reversed(path[1:]):
                    _, step, state = node[state, leave]
                    edits.append(step)
                ways.append({"enter": enter, "leave": leave, "cost": cost, "edits": edits})
            rows.append({"tail": tail, "ways": sorted(ways, key=lambda way: way["edits"])})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("tail", pa.string()), ("ways", pa.list_(pa.struct([
                    ("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()),
                    ("edits", pa.list_(pa.string()))])))]))


def _chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of each conversation the way to take, and what to append after the last one."""
    for batch in batches:
        out = []
        for conv_id, slices in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "slices")), strict=True):
            onward, picks = [cost for cost, _ in _CLOSING], []
            for part in reversed(slices):
                best: dict[int, tuple[int, int, int]] = {}
                for number, way in enumerate(part["ways"]):
                    total = way["cost"] + onward[way["leave"]]
                    if way["enter"] not in best or total < best[way["enter"]][0]:
                        best[way["enter"]] = (total, number, way["leave"])
                picks.append(best)
                onward = [best[state][0] for state in range(4)]
            state = NOTHING
            for part, best in zip(slices, reversed(picks), strict=True):
                _, number, state = best[state]
                out.append([conv_id, part["slice"], number, ""])
            out[-1][3] = _CLOSING[state][1]
        columns = list(zip(*out, strict=True)) or [()] * 4
        types = (pa.int64(), pa.int64(), pa.int32(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         ["conv_id", "slice", "way", "closing"])


def _mark() -> Column:
    """A digest of a row's role and text."""
    return F.md5(F.concat_ws("\0", "role", "text"))


def _plain(turns: DataFrame) -> DataFrame:
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def turn_faults(turns: DataFrame) -> DataFrame:
    """Every row's place in its conversation and what is wrong with it.

    conv_id, place (from 1), turn, mark, initial, fault and misplaced. Rows are placed
    by turn, those without one first, equal turns by a digest of role and text. fault
    is the first that applies of blank, duplicate (role and text occurred earlier) and
    truncated (the text does not end in ``.``, ``!`` or ``?``), else null. misplaced
    tells whether the role cannot follow the one before it. Null roles and texts count
    as empty; rows without a conv_id are left out.
    """
    end = F.rtrim(F.col("text"), F.lit(_WHITE))
    rows = _plain(turns).select(
        "conv_id", "turn", _mark().alias("mark"), F.substring("role", 1, 1).alias("initial"), (end == "").alias("blank"),
        (~F.substring(end, -1, 1).isin(".", "!", "?")).alias("open"))
    placed = running_aggregates(
        rows, ["conv_id"], [F.col("turn").asc_nulls_first(), "mark"],
        F.coalesce(F.floor(F.col("turn") / SLICE_ROWS), F.lit(_BEFORE_ALL)), {"place": ("count", F.lit(1))})
    part = F.floor(F.col("place") / SLICE_ROWS)
    seen = running_aggregates(placed, ["conv_id", "mark"], ["place"], part, {"earlier": ("count", F.lit(1))}, inclusive=False)
    follows = neighbour_value(seen, ["conv_id"], ["place"], part, F.col("initial"), "previous")
    fault = F.when(F.col("blank"), "blank").when(F.col("earlier") > 0, "duplicate").when(F.col("open"), "truncated")
    pair = F.concat("previous", "initial")
    return follows.select("conv_id", "place", "turn", "mark", "initial", fault.alias("fault"),
                          F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("misplaced"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows' faults as ``turn_faults`` gives them, and the cheapest edits of every conversation.

    ``turns`` has conv_id, turn, role and text. After the edits a conversation is empty,
    or an optional system turn followed by pairs of user and assistant turns; a role is
    known by its first letter, and one without a letter fits nowhere. Keeping a row (K)
    costs nothing, giving it the role user or assistant (R) 1, deleting it (D) 2, and
    inserting a user or assistant turn without text (I) 5. Blank and duplicate rows have
    to go, and each truncated row that stays costs 5 more. Of equally cheap edits those
    that come first in the alphabet are taken.

    Edits have conv_id, place and step (their order), edit, cost, and role and text of the
    repaired turn (null for deleted rows). An empty table gives empty results; further
    columns are ignored.
    """
    stage = Staging(turns.sparkSession)
    faults = stage.write(turn_faults(turns), "faults")
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    sign = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(initial)) \
        .otherwise(initial)
    rows = faults.select("conv_id", (F.col("place") - 1).alias("at"), sign.alias("sign"))
    signs = F.array_sort(F.collect_list(F.struct("at", "sign")))["sign"]
    slices = rows.groupBy("conv_id", F.floor(F.col("at") / SLICE_ROWS).alias("slice")).agg(
        F.reverse(F.array_join(signs, "")).alias("tail"))
    slices = stage.write(slices, "slices")
    ways = stage.write(slices.select("tail").distinct().orderBy("tail").mapInArrow(_suffix_ways, WAYS), "ways")

    costs = F.transform("ways", lambda way: F.struct(way["enter"].alias("enter"), way["leave"].alias("leave"),
                                                     way["cost"].alias("cost")))
    chained = slices.join(ways, "tail").groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("slice", costs.alias("ways")))).alias("slices"))
    taken = chained.mapInArrow(_chain, "conv_id long, slice long, way int, closing string")
    steps = F.concat(F.col("ways")[F.col("way")]["edits"], F.array("closing"))
    planned = slices.join(taken, ["conv_id", "slice"]).join(ways, "tail").select(
        "conv_id", "slice", F.posexplode(steps).alias("at", "steps")).select(
        "conv_id", (F.col("slice") * SLICE_ROWS + F.col("at") + 1).alias("place"),
        F.posexplode(F.regexp_extract_all("steps", F.lit(".."), 0)).alias("step", "code"))

    # A turn that stays is the only one of its role and text, so each text is looked up once.
    edits = planned.select("conv_id", "place", "step", F.substring("code", 1, 1).alias("edit"),
                           F.substring("code", 2, 1).alias("new")).join(
        faults.select("conv_id", "place", "mark", (F.col("fault") == "truncated").alias("open")), ["conv_id", "place"], "left")
    stays = F.col("edit").isin("K", "R")
    edits = edits.withColumn("mark", F.when(stays, F.col("mark")))
    texts = _plain(turns).select("conv_id", _mark().alias("mark"), "role", "text").dropDuplicates(["conv_id", "mark"])
    role = F.when(F.col("new") == "u", ROLES["u"]).when(F.col("new") == "a", ROLES["a"]).otherwise(F.col("role"))
    price = F.when(F.col("edit") == "I", INSERT).when(F.col("edit") == "D", DELETE).when(F.col("edit") == "R", REROLE) \
        .otherwise(KEEP) + F.when(stays & F.col("open"), TRUNCATED).otherwise(0)
    return faults, edits.join(texts, ["conv_id", "mark"], "left").select(
        "conv_id", "place", "step", "edit", price.alias("cost"), role.alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations whose edits arrive in order, a conversation at a time."""

    def row() -> dict:
        return {"conv_id": current, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    types = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    current, cost, audit, digest, started = None, 0, [], None, False
    for batch in batches:
        done = []
        for conv_id, edit, price, role, text in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "edit", "cost", "role", "text")), strict=True):
            if conv_id != current:
                if current is not None:
                    done.append(row())
                current, cost, audit, digest, started = conv_id, 0, [], hashlib.sha256(), False
            cost += price
            audit.append(edit)
            if edit != "D":
                digest.update(f"{chr(10) * started}{role}:{text}".encode())
                started = True
        yield pa.RecordBatch.from_pylist(done, types)
    if current is not None:
        yield pa.RecordBatch.from_pylist([row()], types)


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what the cheapest repair does.

    conv_id; gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated and misplaced rows (illegal); cost; audit, the letters of the edits in
    order; and repaired_sha256, the SHA-256 digest of the repaired turns as ``role:text``
    lines. Texts pass through a task one after the other and are not gathered.
    """
    faults, edits = repair_conversations(turns)
    numbers = faults.groupBy("conv_id", "turn").agg(
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("misplaced").alias("illegal"))
    found = numbers.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated", "illegal")])
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return found.join(ordered.mapInArrow(_report, REPORT), "conv_id")
