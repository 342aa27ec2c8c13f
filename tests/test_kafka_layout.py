"""Kafka rows map to the record layout and back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logtable.sources.kafka import from_kafka, keyed_by_batch, to_kafka
from logtable.sources.logs import RECORD_SCHEMA

KAFKA_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
                "timestamp timestamp, timestampType int")


def test_from_kafka(spark):
    ts = dt.datetime(2026, 5, 1, 12, 0, 0)
    raw = spark.createDataFrame([(b"ann", "ann,red".encode(), "colour-votes", 2, 41, ts, 0),
                                 (None, None, "colour-votes", 2, 42, ts, 0)], KAFKA_SCHEMA)
    recs = from_kafka(raw)
    assert recs.schema.simpleString() == RECORD_SCHEMA.simpleString()
    assert [tuple(r) for r in recs.collect()] == [
        ("colour-votes", 2, 41, ts, "ann", "ann,red"), ("colour-votes", 2, 42, ts, None, None)]
    txn = from_kafka(raw, with_producer=True)
    assert txn.select("producer_id", "producer_seq").distinct().collect()[0] == (-1, -1)


def test_to_kafka(spark):
    df = spark.createDataFrame([("café", 3)], "word string, count long")
    out = to_kafka(df, "word", "count").first()
    assert bytes(out.key) == "café".encode() and bytes(out.value) == b"3"
    assert to_kafka(df.select(F.lit(None).cast("string").alias("key"),
                              F.lit("x").alias("value"))).first().key is None


def test_records_carry_their_batch(spark):
    row = keyed_by_batch(spark.createDataFrame([(b"k", b"v", 3)], "key binary, value binary, source_offset int"), 7).first()
    assert (row.key, row.value, [tuple(h) for h in row.headers]) == (b"k", b"v", [("batch_id", b"7")])
