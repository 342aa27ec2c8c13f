"""Column expressions used by the jobs; all are built-in Spark functions."""

from logtable.functions.enrich import format_enriched
from logtable.functions.instants import (
    epoch,
    format_instant,
    parse_instant_millis,
    utc_day,
    utc_hour_start,
    utc_midnight_after,
)
from logtable.functions.text import explode_words, fold_case, tokenize
from logtable.functions.transactions import decode_transactions, lenient_amount
from logtable.functions.votes import DEFAULT_COLOURS, parse_vote
from logtable.functions.wire import (
    decode_key,
    decode_long,
    encode_key,
    encode_long,
    wire_reject_reason,
)

__all__ = [
    "DEFAULT_COLOURS", "decode_key", "decode_long", "decode_transactions", "encode_key",
    "encode_long", "epoch", "explode_words", "fold_case", "format_enriched", "format_instant",
    "lenient_amount", "parse_instant_millis", "parse_vote", "tokenize", "utc_day",
    "utc_hour_start", "utc_midnight_after", "wire_reject_reason",
]
