"""Text of an enriched purchase."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_enriched(purchase: Column, profile: Column) -> Column:
    """``Purchase=p,UserInfo=[u]``, or ``Purchase=p,UserInfo=null`` without a profile.

    A bare concat would turn the whole text null when the profile is null.
    """
    user_info = F.when(profile.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("["), profile, F.lit("]")))
    return F.concat(F.lit("Purchase="), purchase, F.lit(",UserInfo="), user_info)
