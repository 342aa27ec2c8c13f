"""Remembering which numbers were seen, one bit each.

Record offsets and producer sequence numbers count upwards, so what was seen
of them fits into blocks of 32,768 bits: one row per owner (a partition or a
producer) and block, however many records there are in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEEN_SCHEMA = "owner long, block long, bits binary"


def seen_numbers(rows: DataFrame, owner: str, number: str) -> DataFrame:
    """(owner, block, bits) of the numbers in ``rows``; rows without an owner (null or negative) are left out."""
    return rows.where(F.col(owner) >= 0).groupBy(
        F.col(owner).cast("long").alias("owner"), F.bitmap_bucket_number(F.col(number)).alias("block")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col(number))).alias("bits"))


def merge_seen(seen: DataFrame) -> DataFrame:
    """One row per owner and block."""
    return seen.groupBy("owner", "block").agg(F.bitmap_or_agg("bits").alias("bits"))


def _is_set(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    return F.getbit(byte.cast("long"), (position % 8).cast("int")) == 1


def flag_seen(rows: DataFrame, seen: DataFrame, owner: str, number: str, name: str) -> DataFrame:
    """Add the boolean ``name``: whether the row's number is in ``seen`` (one row per owner and block)."""
    keyed = rows.withColumns({"_owner": F.col(owner).cast("long"), "_block": F.bitmap_bucket_number(F.col(number))})
    blocks = seen.select(F.col("owner").alias("_owner"), F.col("block").alias("_block"), F.col("bits").alias("_bits"))
    found = F.coalesce(_is_set(F.col("_bits"), F.bitmap_bit_position(F.col(number))), F.lit(False))
    return keyed.join(blocks, ["_owner", "_block"], "left").withColumn(name, found).drop("_owner", "_block", "_bits")
