"""Kafka topics in the record layout the jobs read.

The Kafka source yields ``key``/``value`` as bytes with ``topic``,
``partition``, ``offset`` and ``timestamp``; the jobs read string keys and
values with ``topic_partition``, ``record_offset`` and ``record_ts``. The
mapping is a projection, so it runs on batch and streaming frames alike.
The connector package must be on the cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_kafka(raw: DataFrame, with_producer: bool = False) -> DataFrame:
    """Kafka source rows as log records (UTF-8 keys and values).

    With ``with_producer`` the frame also gets ``producer_id`` and
    ``producer_seq`` columns set to -1: a broker with idempotent producers has
    already removed retries, so no record names a producer sequence.
    """
    records = raw.select(
        F.col("topic"), F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    if with_producer:
        records = records.withColumn("producer_id", F.lit(-1).cast("long")) \
            .withColumn("producer_seq", F.lit(-1).cast("int"))
    return records


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      with_producer: bool = False, **options: str) -> DataFrame:
    """Read ``topic`` as a stream from its earliest offset, in the record layout."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return from_kafka(reader.load(), with_producer)


def to_kafka(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Rows as Kafka sink records: ``key`` and ``value`` as UTF-8 bytes."""
    return df.select(F.encode(F.col(key).cast("string"), "UTF-8").alias("key"),
                     F.encode(F.col(value).cast("string"), "UTF-8").alias("value"))


def kafka_sink(bootstrap_servers: str, topic: str, **options: str) -> Callable[[DataFrame, int], None]:
    """A sink for streaming jobs that writes each batch of (key, value) records to ``topic``.

    Every record carries its batch's id in the header ``batch_id``, by which a reader
    recognises a batch that was sent again after a crash.
    """
    def write(records: DataFrame, batch_id: int) -> None:
        keyed_by_batch(records, batch_id).write.format("kafka").options(**options) \
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic) \
            .option("includeHeaders", "true").save()
    return write


def keyed_by_batch(records: DataFrame, batch_id: int) -> DataFrame:
    """Kafka sink records with the batch's id as a header."""
    header = F.struct(F.lit("batch_id").alias("key"), F.encode(F.lit(str(batch_id)), "UTF-8").alias("value"))
    return records.select("key", "value", F.array(header).alias("headers"))
