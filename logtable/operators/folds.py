"""Folds that a caller writes in Python, over keyed logs with very busy keys.

A fold that goes through a key's rows one after the other would run in one task for
each key. Here a key's log is cut into slices of consecutive rows, which are folded
apart; a function of the caller's then merges the slices' states in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame

from logtable.operators.scan import BUCKET

State = dict


def fold_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, fold: Callable[[pd.DataFrame], State],
                merge: Callable[[State, State], State], state: str) -> DataFrame:
    """One row per key: ``keys`` and the columns of ``state``, a schema such as ``"best int, last long"``.

    ``fold`` gets a slice of a key's rows in ``order`` and returns its state, a value per
    column of ``state``. ``merge`` joins the states of two neighbouring slices, the earlier
    one first, and must be associative: the result is then that of folding all rows at
    once. ``bucket`` numbers the slices and never decreases along ``order``. Keys must be
    non-null; an empty table gives an empty result.
    """
    names = [column.split()[0] for column in state.split(", ")]
    typed = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in df.select(*keys).schema)

    def slice_state(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[*key, *map(fold(rows.sort_values(list(order))).get, names)]], columns=[*keys, BUCKET, *names])

    def key_state(key: tuple, slices: pd.DataFrame) -> pd.DataFrame:
        states = slices.sort_values(BUCKET)[names].to_dict("records")
        return pd.DataFrame([[*key, *map(reduce(merge, states).get, names)]], columns=[*keys, *names])

    slices = df.withColumn(BUCKET, bucket.cast("long")).groupBy(*keys, BUCKET).applyInPandas(
        slice_state, f"{typed}, {BUCKET} long, {state}")
    return slices.groupBy(*keys).applyInPandas(key_state, f"{typed}, {state}")
