"""Declared schemas and readers for exported topic logs.

Every record table shares one layout: topic, partition, offset, broker time,
key and value. A record is identified by (topic_partition, record_offset); the
exporter may deliver a record twice as identical rows. Log order is
(record_ts, topic_partition, record_offset).

Schemas are declared, never inferred, so a scan reads exactly the columns a job
selects (Parquet column pruning) and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_ID = ("topic_partition", "record_offset")
LOG_ORDER = ("record_ts", "topic_partition", "record_offset")

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TRANSACTION_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [
    T.StructField("producer_id", T.LongType()),
    T.StructField("producer_seq", T.IntegerType()),
])

BALANCE_STATE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("written_ts", T.TimestampType()),
])

CONSUMER_OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("commit_ts", T.TimestampType()),
    T.StructField("commit_metadata", T.StringType()),
])

COLOUR_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("published_ts", T.TimestampType()),
])

# Table name -> declared schema, for the tables a base folder holds.
TABLE_SCHEMAS = {
    "line_records": RECORD_SCHEMA,
    "vote_records": RECORD_SCHEMA,
    "profile_records": RECORD_SCHEMA,
    "purchase_records": RECORD_SCHEMA,
    "transaction_records": TRANSACTION_SCHEMA,
    "balance_state": BALANCE_STATE_SCHEMA,
    "consumer_offsets": CONSUMER_OFFSETS_SCHEMA,
    "colour_updates": COLOUR_UPDATES_SCHEMA,
}

# Topic each record table was exported from.
TABLE_TOPICS = {
    "line_records": "text-lines",
    "vote_records": "colour-votes",
    "transaction_records": "txn-inbound",
    "profile_records": "profile-updates",
    "purchase_records": "purchase-events",
}


def table_path(base_dir: str, table: str) -> str:
    """Location of ``table`` under a base folder (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(base_dir, table))


def read_stream_table(spark: SparkSession, directory: str, table: str,
                      file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder as a stream from its earliest file.

    ``directory`` is watched for new files; ``file_glob`` keeps only matching
    file names (a folder may hold several tables). In deployment the same job
    reads ``format("kafka")`` with ``startingOffsets=earliest`` instead.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)
