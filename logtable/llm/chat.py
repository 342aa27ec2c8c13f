"""Chat training texts from reply trees, with DataFrame functions only.

Messages point to the message they answer. Root-to-leaf paths are enumerated by
self-joins that double the distance covered each time, branches are ranked by
score, and each chosen path becomes one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtable.llm.staging import Staging

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text in which no control string can occur: each ``<|`` gets a second bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, branch, place, message_id) for the messages of the best paths of each tree.

    ``messages`` has tree_id, message_id (unique), parent_id (null at a root) and
    score. A path runs from a root to a message without replies; its score is the
    sum of its messages' scores (null: 0). The ``branches`` highest paths of each
    tree are kept, ties going to the smaller last message_id. A message whose
    parent is missing counts as a root; messages on a cycle are in no path.
    """
    stage = Staging(messages.sparkSession)
    known = messages.select(F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    rows = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    rows = stage.write(
        rows.join(known, "parent_id", "left")
        .select("tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("parent_id"), "score"),
        "messages",
    )
    answered = rows.where("parent_id is not null").select(F.col("parent_id").alias("message_id")).distinct()
    leaves = rows.join(answered, "message_id", "left_anti")

    # After k rounds a path reaches 2^k messages up, and a jump goes as far.
    path = leaves.select("tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("up"))
    jump = rows.where("parent_id is not null").select("message_id", F.col("parent_id").alias("target"))
    at, reach = 0, 1
    total = rows.count()
    while reach <= total and not jump.isEmpty():
        further = path.join(jump, "message_id").select(
            "tree_id", "leaf", F.col("target").alias("message_id"), (F.col("up") + reach).alias("up")
        )
        path = stage.write(path.unionByName(further), f"paths-{at}")
        onward = jump.select(F.col("message_id").alias("target"), F.col("target").alias("next"))
        jump = stage.write(jump.join(onward, "target").select("message_id", F.col("next").alias("target")), f"jumps-{at}")
        at, reach = at + 1, 2 * reach

    scored = path.join(rows.select("message_id", "score"), "message_id")
    best = Window.partitionBy("tree_id").orderBy(F.desc("total"), "leaf")
    ranked = (
        scored.groupBy("tree_id", "leaf")
        .agg(F.sum("score").alias("total"), F.max("up").alias("depth"))
        .withColumn("branch", F.row_number().over(best))
        .where(F.col("branch") <= branches)
    )
    return path.join(ranked.drop("tree_id"), "leaf").select(
        "tree_id", "branch", (F.col("depth") - F.col("up")).alias("place"), "message_id"
    )


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One training text per chosen path: tree_id, branch, formatted, loss.

    ``messages`` has the columns of ``reply_paths`` and role and text. A turn
    reads ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
    feed. ``loss`` lists where the assistant's texts lie, as (start, length) in
    characters of ``formatted``. Null roles and texts count as empty; control
    strings inside them are escaped, and a line feed in a role is written ``<|n|>``.
    Further columns are ignored, and an empty table gives an empty result.
    """
    said = messages.select(
        "message_id",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("<|n|>"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    turn = F.struct(
        "place",
        F.concat(head, escape(F.col("text")), F.lit(END + "\n")).alias("turn"),
        F.length(head).alias("head"),
        (F.col("role") == LEARNED_ROLE).alias("learned"),
    )
    chats = (
        reply_paths(messages, branches)
        .join(said, "message_id")
        .groupBy("tree_id", "branch")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    )

    def step(state: Column, turn: Column) -> Column:
        size = F.length(turn["turn"])
        span = F.struct(
            (state["at"] + turn["head"]).alias("start"), (size - turn["head"] - len(END) - 1).alias("length")
        )
        return F.struct(
            (state["at"] + size).alias("at"),
            F.when(turn["learned"], F.concat(state["loss"], F.array(span))).otherwise(state["loss"]).alias("loss"),
        )

    nothing = F.expr("named_struct('at', 0, 'loss', cast(array() as array<struct<start: int, length: int>>))")
    return chats.select(
        "tree_id",
        "branch",
        F.array_join(F.col("turns.turn"), "").alias("formatted"),
        F.aggregate("turns", nothing, step)["loss"].alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were given."""
    pieces = F.filter(F.split(formatted, r"\Q" + START + r"\E", -1), lambda x: x != "")

    def turn(piece: Column) -> Column:
        line = F.locate("\n", piece)
        size = F.length(piece) - line - len(END) - 1
        role = F.replace(F.substr(piece, F.lit(1), line - 1), F.lit("<|n|>"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(piece, line + 1, size)).alias("text"))

    return F.transform(pieces, turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was given."""
    return F.array_join(F.transform(loss, lambda x: unescape(F.substr(formatted, x["start"] + 1, x["length"]))), "")


def chain_messages(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees with one branch each.

    Turns follow each other by turn number; rows that share it, by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("n"))

    def name(n: Column) -> Column:
        return F.struct(F.col("conv_id").alias("tree"), n.alias("n"))

    return numbered.select(
        F.col("conv_id").alias("tree_id"),
        name(F.col("n")).alias("message_id"),
        F.when(F.col("n") > 1, name(F.col("n") - 1)).alias("parent_id"),
        F.lit(0.0).alias("score"),
        "role",
        "text",
    )


def conversation_digests(chats: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations, as sizes and SHA-256 digests."""
    turns, learned = read_turns(F.col("formatted")), learned_text(F.col("formatted"), F.col("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.withColumns({"turns": turns, "learned": learned}).select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

