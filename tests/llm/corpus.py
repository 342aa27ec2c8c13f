"""Small made-up corpora for the tests: random words with planted repeats and odd rows."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, first string, bits string, row string, starts string"


def prose(seed: int, words: int) -> str:
    """Random words from a seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 9))) for _ in range(words))


def documents(spark, texts):
    """Documents numbered from 0, with extra columns named like internal ones."""
    return spark.createDataFrame([(i, t, "x", None, "y", "z") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", "   \n\t ", "one", "a b c", "\n\n", prose(1, 4000)]
