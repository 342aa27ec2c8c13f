"""Removal of line passages that were already seen earlier in a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A line feed in front of a line that is not blank.
_NEXT_LINE = r"\n(?= *+[^ \n])"


def _windows(lines: Column, size: int) -> Column:
    """Two independent hashes of every run of ``size`` lines, with its position."""
    # The lines are laid side by side first: an array looked up inside the function would be built anew for every run.
    shifted = [F.slice(lines, k + 1, F.size(lines)) for k in range(size)]
    runs = F.slice(F.arrays_zip(*shifted), 1, F.greatest(F.size(lines) - size + 1, F.lit(0)))

    def window(run: Column, i: Column) -> Column:
        held = [run.getField(str(k)) for k in range(size)]
        return F.struct(i.alias("pos"), F.xxhash64(*held).alias("h1"), F.xxhash64(*held[::-1]).alias("h2"))

    return F.transform(runs, window)


def drop_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove later occurrences of ``window`` consecutive lines, over the whole corpus.

    Lines are compared trimmed, and blank lines are passed over. The first
    occurrence by (doc_id, position) stays; every line covered by a later one
    goes, also where it overlaps the first (of four equal lines one stays), and
    takes the blank lines after it along. Returns the columns of ``docs`` with the new ``text``, plus
    ``n_lines`` (lines that are not blank) and ``n_removed`` in front of any
    columns of those names, which are replaced. A document that loses nothing
    keeps its text byte for byte, and one that loses lines keeps the others with
    the blank lines around them; one that loses all has an empty text. Null and short
    texts lose nothing. Rows that agree in doc_id and text count as one
    document and keep the same lines.
    """
    text = F.col("text").cast("string")
    held = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("doc_id").alias("id"),
        F.xxhash64(text).alias("version"),
        F.split(F.coalesce(text, F.lit("")), _NEXT_LINE).alias("parts"),
    )
    # Each part is a line with the blank lines after it; only the first can be blank throughout.
    blank = F.trim(F.translate(F.get("parts", F.lit(0)), "\n", "")) == ""
    held = held.withColumn("blank", blank.cast("int"))
    held = held.withColumn("lines", F.slice("parts", F.col("blank") + 1, F.size("parts")))
    trimmed = F.transform("lines", lambda x: F.trim(F.substring_index(x, "\n", 1))).alias("trimmed")
    runs = held.select("id", "version", trimmed).select("id", "version", F.inline(_windows(F.col("trimmed"), window)))
    place = F.struct("id", "version", "pos")
    first = (
        runs.groupBy("h1", "h2")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(~F.col("first").eqNullSafe(F.col("last")))
        .select("h1", "h2", "first")
    )
    later = runs.join(first, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
    covered = later.groupBy("id", "version").agg(F.collect_set("pos").alias("starts"))
    covered = covered.select(F.col("id").alias("cut_id"), F.col("version").alias("cut_version"), "starts")

    same = F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("version") == F.col("cut_version"))
    gone = F.flatten(F.transform("starts", lambda p: F.sequence(p, p + window - 1)))
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.when(F.col("starts").isNotNull(), F.array_except(every, gone))
    result = held.join(covered, same, "left").withColumn("kept", kept)
    left = F.transform("kept", lambda i: F.get(F.col("lines"), i))
    front = F.when(F.size("kept") > 0, F.slice("parts", 1, F.col("blank"))).otherwise(F.array())
    cut = F.array_join(F.concat(front, left), "\n")
    return result.select(
        *[
            F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(cut).alias(c)
            if c.lower() == "text"
            else F.col(f"row.`{c}`").alias(c)
            for c in docs.columns
            if c.lower() not in ("n_lines", "n_removed")
        ],
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
    )
