"""Purchase enrichment from the changing profile table, and profile reports.

The profile log is a changelog: per non-null key the latest record wins, a
null value deletes the key and an empty string is a live, empty profile.
Purchases are enriched either against the final table (a replay) or against
the version live when each purchase arrived (a live run).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.functions import format_enriched, utc_day
from logtable.operators.joins import asof_lookup, lookup_join
from logtable.operators.records import drop_copies, with_keys
from logtable.operators.scan import neighbour_value, running_aggregates, time_bucket
from logtable.operators.tables import compact_log, merge_upserts, table_snapshot
from logtable.sources.logs import LOG_ORDER, read_table

PROFILES = "profile_records"
PURCHASES = "purchase_records"

# Saved-table cut-off of the incremental profile load.
MERGE_CUTOFF = dt.datetime(2026, 5, 15, tzinfo=dt.timezone.utc)

# Purchases further apart than this start a new session.
SESSION_GAP_SECONDS = 30 * 60


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The de-duplicated profile log."""
    return drop_copies(read_table(spark, base_dir, PROFILES))


def purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """De-duplicated purchases with a key and a value."""
    return with_keys(drop_copies(read_table(spark, base_dir, PURCHASES).select(
        "topic_partition", "record_offset", "record_ts", "key", "value")), need_value=True)


def profile_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final profile table: key, value, updated_ts."""
    return table_snapshot(profiles(spark, base_dir))


def enrich_with_final_table(spark: SparkSession, base_dir: str, how: str = "left") -> DataFrame:
    """Purchases enriched against the final profile table, with ``matched``."""
    table = profile_table(spark, base_dir).select("key", F.col("value").alias("profile"))
    joined = lookup_join(purchases(spark, base_dir), table, "key", how)
    return joined.select("topic_partition", "record_offset", "key",
                         format_enriched(F.col("value"), F.col("profile")).alias("enriched"),
                         F.col("profile").isNotNull().alias("matched"))


def purchase_enrichment_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with its buyer's final profile, or ``UserInfo=null``."""
    return enrich_with_final_table(spark, base_dir, "left").drop("matched")


def purchase_enrichment_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases whose buyer has a live profile in the final table."""
    return enrich_with_final_table(spark, base_dir, "inner").drop("matched")


def enrich_asof(purchase_df: DataFrame, profile_log: DataFrame) -> DataFrame:
    """Purchases with the profile live at arrival: adds enriched and matched."""
    seen = asof_lookup(purchase_df, profile_log, "key", "value", "_live")
    profile = F.col("_live.value")
    return seen.select(*purchase_df.columns,
                       format_enriched(F.col("value"), profile).alias("enriched"),
                       profile.isNotNull().alias("matched"))


def enrich_with_live_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases enriched as of arrival, with ``matched``."""
    return enrich_asof(purchases(spark, base_dir), profiles(spark, base_dir))


def purchase_enrichment_asof_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with the profile version live when it arrived."""
    return enrich_with_live_profiles(spark, base_dir).select("topic_partition", "record_offset", "key", "enriched")


def purchase_enrichment_asof_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases that found a live profile when they arrived."""
    return enrich_with_live_profiles(spark, base_dir).where("matched").select(
        "topic_partition", "record_offset", "key", "enriched")


def purchase_enrichment_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases that arrived while their buyer had no profile, with the first profile that came later.

    topic_partition, record_offset, key, enriched, profile_ts. Profile changes after
    that first one alter nothing, so a repair can be repeated.
    """
    log = profiles(spark, base_dir)
    live = asof_lookup(purchases(spark, base_dir), log, "key", "value", "_live")
    bare = live.where(F.col("_live.value").isNull()).drop("_live")
    found = asof_lookup(bare, log.where(F.col("value").isNotNull()), "key", "value", "_next", later=True)
    return found.where(F.col("_next").isNotNull()).select(
        "topic_partition", "record_offset", "key",
        format_enriched(F.col("value"), F.col("_next.value")).alias("enriched"), F.col("_next.record_ts").alias("profile_ts"))


def last_deletions(log: DataFrame) -> DataFrame:
    """The last deletion of each user who was ever deleted: key, deleted (its place in the log)."""
    return log.where(F.col("key").isNotNull() & F.col("value").isNull()).groupBy("key").agg(
        F.max(F.struct(*LOG_ORDER)).alias("deleted"))


def erased_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases as enriched on arrival, without the profiles of users deleted since.

    topic_partition, record_offset, key, enriched, erased, and matched (a profile is
    shown). Purchases after a user's last deletion keep their profile.
    """
    enriched = enrich_with_live_profiles(spark, base_dir)
    joined = lookup_join(enriched, last_deletions(profiles(spark, base_dir)), "key", "left")
    erased = F.col("matched") & F.coalesce(F.col("deleted.record_ts") > F.col("record_ts"), F.lit(False))
    return joined.select(
        "topic_partition", "record_offset", "key",
        F.when(erased, format_enriched(F.col("value"), F.lit(None).cast("string"))).otherwise(F.col("enriched")).alias("enriched"),
        erased.alias("erased"), (F.col("matched") & ~erased).alias("matched"))


def profile_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every enriched purchase, and whether its profile was erased as its user was deleted later."""
    return erased_purchases(spark, base_dir).drop("matched")


def erased_profile_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile log without the versions that a later deletion of their user erases."""
    log = profiles(spark, base_dir)
    joined = log.join(last_deletions(log), "key", "left")
    return joined.where(F.col("deleted").isNull() | (F.struct(*LOG_ORDER) >= F.col("deleted"))).select(*log.columns)


def profile_table_as_of(spark: SparkSession, base_dir: str,
                        cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """The profile table as it stood at an arrival cut-off, for point-in-time
    audits: key, value, updated_ts. The cut-off filter reaches the scan."""
    log = drop_copies(read_table(spark, base_dir, PROFILES)
                      .where(F.col("record_ts") < F.lit(cutoff)))
    return table_snapshot(log)


def compact_profile_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key's last profile record, tombstones kept, all source columns."""
    return compact_log(profiles(spark, base_dir))


def profile_upsert_merge(spark: SparkSession, base_dir: str,
                         cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Apply the records from ``cutoff`` on to the table saved at ``cutoff``."""
    log = profiles(spark, base_dir)
    saved = table_snapshot(log.where(F.col("record_ts") < F.lit(cutoff)))
    updates = log.where(F.col("record_ts") >= F.lit(cutoff))
    return merge_upserts(saved, updates)


def profile_history(spark: SparkSession, base_dir: str, bucket_seconds: int = 60) -> DataFrame:
    """One validity interval per profile version: valid_from to the next record."""
    log = profiles(spark, base_dir).where(F.col("key").isNotNull())
    nxt = neighbour_value(log, ["key"], LOG_ORDER, time_bucket("record_ts", bucket_seconds),
                          F.col("record_ts"), "valid_to", direction="next")
    return nxt.where(F.col("value").isNotNull()).select(
        "topic_partition", "record_offset", "key", "value",
        F.col("record_ts").alias("valid_from"), "valid_to")


def profile_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: versions written, deletions, first and last change, live now."""
    log = profiles(spark, base_dir).where(F.col("key").isNotNull())
    return log.groupBy("key").agg(
        F.count("value").alias("versions"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("deletes"),
        F.min("record_ts").alias("first_ts"), F.max("record_ts").alias("last_ts"),
        F.max_by(F.col("value").isNotNull(), F.struct(*LOG_ORDER)).alias("live"))


def orphan_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers without a live profile at the end: purchases and whether they ever had one.

    Purchases are counted per key before any join, so the joins see one row
    per buyer.
    """
    per_key = purchases(spark, base_dir).groupBy("key").agg(F.count("*").alias("purchases"))
    log = profiles(spark, base_dir).where(F.col("key").isNotNull())
    ever = log.groupBy("key").agg(
        F.max_by(F.col("value").isNotNull(), F.struct(*LOG_ORDER)).alias("live"))
    joined = per_key.join(ever, "key", "left")
    return joined.where(~F.coalesce(F.col("live"), F.lit(False))).select(
        "key", "purchases", F.col("live").isNotNull().alias("ever_profiled"))


def buyer_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per buyer: purchases, first and last purchase time, and the final profile."""
    per_key = purchases(spark, base_dir).groupBy("key").agg(
        F.count("*").alias("purchases"), F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"))
    table = profile_table(spark, base_dir).select("key", F.col("value").alias("profile"))
    return per_key.join(table, "key", "left").select(
        "key", "purchases", "first_ts", "last_ts", "profile")


def purchase_sessions(spark: SparkSession, base_dir: str,
                      gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = 60) -> DataFrame:
    """Per buyer, runs of purchases with gaps under ``gap_seconds``.

    A purchase starts a session when the previous purchase of its key is at
    least ``gap_seconds`` earlier; each purchase belongs to the latest start at
    or before it. Both steps are two-level scans, so the guest account's many
    purchases spread over many tasks.
    """
    p = purchases(spark, base_dir).select("key", *LOG_ORDER)
    bucket = time_bucket("record_ts", bucket_seconds)
    prev = neighbour_value(p, ["key"], LOG_ORDER, bucket, F.col("record_ts"), "_prev")
    starts = prev.withColumn("_start", F.when(
        F.col("_prev").isNull()
        | (F.unix_micros("record_ts") - F.unix_micros("_prev") >= gap_seconds * 1_000_000),
        F.col("record_ts")))
    tagged = running_aggregates(starts, ["key"], LOG_ORDER, bucket,
                                {"session_start": ("max", F.col("_start"))})
    return tagged.groupBy("key", "session_start").agg(
        F.max("record_ts").alias("session_end"), F.count("*").alias("purchases"))


def enrichment_match_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of purchase: purchases, matches as of arrival, matches at the end."""
    asof = enrich_with_live_profiles(spark, base_dir).select("topic_partition", "record_offset", "record_ts",
                                                "key", F.col("matched").alias("m_asof"))
    live_keys = profile_table(spark, base_dir).select("key", F.lit(True).alias("m_final"))
    both = lookup_join(asof, live_keys, "key", "left")
    return both.groupBy(utc_day(F.col("record_ts")).alias("day")).agg(
        F.count("*").alias("purchases"),
        F.count(F.when(F.col("m_asof"), 1)).alias("matched_asof"),
        F.count(F.when(F.col("m_final"), 1)).alias("matched_final"))
