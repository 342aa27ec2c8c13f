"""Text functions: case folding and the word tokenizer.

All are built-in Column expressions, evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of ASCII word characters; everything else separates words.
NON_WORD_RUN = "[^A-Za-z0-9_]+"


def fold_case(text: Column) -> Column:
    """Unicode, locale-independent lower case ('İ' becomes 'i' + U+0307)."""
    return F.lower(text)


def tokenize(text: Column) -> Column:
    """Split a line into its ordered words, as ``String.split("\\\\W+")`` does.

    The text is lower-cased, then split on runs of non-word characters. Java's
    split keeps a leading empty piece and drops trailing ones, so:

    * an empty line gives one empty word;
    * otherwise the non-empty pieces, preceded by one empty word when the line
      starts with a non-word character and holds a word character;
    * a blank or punctuation-only line gives no words.

    A null line gives null (no words).
    """
    low = fold_case(text)
    pieces = F.split(low, NON_WORD_RUN)
    words = F.filter(pieces, lambda w: w != "")
    leading_empty = (F.element_at(pieces, 1) == "") & (F.size(words) > 0)
    return (F.when(low == "", F.array(F.lit("")))
            .when(leading_empty, F.concat(F.array(F.lit("")), words))
            .otherwise(words))


def explode_words(lines: DataFrame, text: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns, ``pos`` and ``word``.

    Same rule as ``tokenize``; the lower-cased text and its pieces are computed
    in their own projections first, so the regular-expression split runs once
    per line instead of once per branch of the rule.
    """
    keep = list(keep if keep is not None else [c for c in lines.columns if c != text])
    low = lines.select(*keep, fold_case(F.col(text)).alias("_low"))
    pieces = low.select(*keep, "_low", F.split(F.col("_low"), NON_WORD_RUN).alias("_pieces"))
    words = pieces.select(*keep, "_low", "_pieces",
                          F.filter("_pieces", lambda w: w != "").alias("_words"))
    leading_empty = (F.element_at("_pieces", 1) == "") & (F.size("_words") > 0)
    rule = (F.when(F.col("_low") == "", F.array(F.lit("")))
            .when(leading_empty, F.concat(F.array(F.lit("")), F.col("_words")))
            .otherwise(F.col("_words")))
    return words.select(*keep, F.posexplode(rule).alias("pos", "word"))
