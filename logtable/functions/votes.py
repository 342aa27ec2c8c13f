"""Parsing of ``user,colour`` votes.

A vote is accepted when its value is non-null, holds a comma, still has two
fields after dropping trailing empty fields (Java's split), and its lower-cased
second field is an allowed colour. Fields are lower-cased but never trimmed,
so blanks matter; extra fields are ignored and the empty user is a user.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtable.functions.text import fold_case

# The colours a vote may name.
DEFAULT_COLOURS = ("red", "green", "blue")

# Reject reasons, in the order they are tested.
NULL_VALUE = "null_value"
NO_COMMA = "no_comma"
MISSING_COLOUR = "missing_colour"
COLOUR_NOT_ALLOWED = "colour_not_allowed"


def parse_vote(value: Column, colours: tuple[str, ...] = DEFAULT_COLOURS) -> Column:
    """Struct(user, colour, reason) for a raw vote value.

    ``user`` and ``colour`` are set whenever two fields exist; ``reason`` is
    null for an accepted vote.
    """
    # Dropping trailing empty fields = dropping trailing commas (\z: true end).
    two_fields = F.regexp_replace(value, ",+\\z", "").contains(",")
    user = F.when(two_fields, fold_case(F.split_part(value, F.lit(","), F.lit(1))))
    colour = F.when(two_fields, fold_case(F.split_part(value, F.lit(","), F.lit(2))))
    reason = (F.when(value.isNull(), F.lit(NULL_VALUE))
              .when(~value.contains(","), F.lit(NO_COMMA))
              .when(~two_fields, F.lit(MISSING_COLOUR))
              .when(~colour.isin(*colours), F.lit(COLOUR_NOT_ALLOWED)))
    return F.struct(user.alias("user"), colour.alias("colour"), reason.alias("reason"))
