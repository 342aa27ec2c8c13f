"""Binary wire format of count records: UTF-8 keys and 8-byte big-endian longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reject reasons when reading records back.
BAD_VALUE_LENGTH = "value_not_8_bytes"
BAD_KEY_UTF8 = "key_not_utf8"


def encode_key(text: Column) -> Column:
    """UTF-8 bytes of a string key (empty for the empty string)."""
    return F.encode(text, "UTF-8")


def encode_long(n: Column) -> Column:
    """A long as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


def decode_long(b: Column) -> Column:
    """8 big-endian bytes back to a signed long (null unless exactly 8 bytes)."""
    return F.when(F.octet_length(b) == 8,
                  F.conv(F.hex(b), 16, -10).cast("long"))


def decode_key(b: Column) -> Column:
    """UTF-8 bytes back to a string (null when the bytes are not valid UTF-8)."""
    return F.try_validate_utf8(F.decode(b, "UTF-8"))


def wire_reject_reason(key: Column, value: Column) -> Column:
    """Why a binary count record cannot be decoded, or null when it can."""
    return (F.when(value.isNull() | (F.octet_length(value) != 8), F.lit(BAD_VALUE_LENGTH))
            .when(key.isNull() | ~F.is_valid_utf8(key), F.lit(BAD_KEY_UTF8)))
