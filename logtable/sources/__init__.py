"""Schemas, readers and sinks for topic logs and the tables derived from them."""

from logtable.sources.logs import (
    BALANCE_STATE_SCHEMA,
    CONSUMER_OFFSETS_SCHEMA,
    LOG_ORDER,
    RECORD_ID,
    RECORD_SCHEMA,
    TABLE_SCHEMAS,
    TABLE_TOPICS,
    TRANSACTION_SCHEMA,
    read_stream_table,
    read_table,
    table_path,
)

__all__ = [
    "BALANCE_STATE_SCHEMA", "CONSUMER_OFFSETS_SCHEMA", "LOG_ORDER", "RECORD_ID",
    "RECORD_SCHEMA", "TABLE_SCHEMAS", "TABLE_TOPICS", "TRANSACTION_SCHEMA",
    "read_stream_table", "read_table", "table_path",
]
