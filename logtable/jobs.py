"""Runnable jobs: read the logs, compute, and write the outputs.

``run`` writes any batch job's result as a table. The pipelines below also
write what a production run needs beside the result:

* ``run_bank_balance``: the balance table, its JSON payloads, and the
  quarantine of rejected transactions with their reasons.
* ``run_favourite_colour``: the colour counts, the staged user-colour table,
  and the quarantine of rejected votes.
* ``run_word_count``: the word counts and their binary wire records.
* ``run_purchase_enrichment``: the left and inner enriched logs.
* ``resume_word_counts`` / ``resume_balances``: incremental runs over
  versioned state. Each run reads the last committed state and the log
  positions it covers, processes only records past them, and commits the
  merged state together with the new positions as the next version. A version
  number may be given, so that a scheduler cannot run the same step twice.
* ``repair_enrichment``: completes purchases whose buyer got a profile later.
* ``merge_profiles``: applies new profile records to the saved profile table
  and commits the result as the next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.operators.positions import latest_commits, partition_positions
from logtable.operators.records import with_keys
from logtable.operators.seen import SEEN_SCHEMA, flag_seen, merge_seen, seen_numbers
from logtable.operators.tables import merge_upserts
from logtable.plans import balances, colours, enrichment, words
from logtable.sources.logs import RECORD_ID, TABLE_TOPICS, read_table
from logtable.sources.sinks import (
    commit_parts,
    commit_version,
    key_part,
    latest_version,
    read_parts,
    read_positions,
    read_state,
    write_table,
)

COUNTS_SCHEMA = "word string, count long"
BALANCES_SCHEMA = "key string, txn_count long, balance long, last_time timestamp"
ENRICHED_SCHEMA = "topic_partition int, record_offset long, key string, enriched string, matched boolean"
PROFILES_SCHEMA = "key string, value string, updated_ts timestamp"


def run(spark: SparkSession, job, base_dir: str, out_path: str) -> str:
    """Run a batch job ``(spark, base_dir) -> DataFrame`` and write its result."""
    return write_table(job(spark, base_dir), out_path)


def run_word_count(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    counts = words.word_count(spark, base_dir)
    return {"counts": write_table(counts, f"{out_dir}/word_counts"),
            "wire": write_table(words.encode_counts(spark.read.parquet(f"{out_dir}/word_counts")),
                                f"{out_dir}/word_counts_wire")}


def run_favourite_colour(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    return {
        "user_colours": write_table(colours.user_colours(spark, base_dir), f"{out_dir}/user_colours"),
        "colour_counts": write_table(colours.favourite_colour(spark, base_dir),
                                     f"{out_dir}/colour_counts"),
        "quarantine": write_table(colours.vote_parse(spark, base_dir)
                                  .where(F.col("reason").isNotNull()), f"{out_dir}/vote_quarantine"),
    }


def run_bank_balance(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    table = write_table(balances.bank_balance(spark, base_dir), f"{out_dir}/balances")
    saved = spark.read.parquet(table)
    payloads = saved.select("key", balances.balance_json(
        F.col("txn_count"), F.col("balance"), F.col("last_time")).alias("value"))
    rejected = balances.transaction_decode(spark, base_dir).where(F.col("reject_reason").isNotNull())
    return {"balances": table,
            "payloads": write_table(payloads, f"{out_dir}/balance_payloads"),
            "quarantine": write_table(rejected, f"{out_dir}/transaction_quarantine")}


def run_purchase_enrichment(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    left = write_table(enrichment.enrich_with_final_table(spark, base_dir, "left"),
                       f"{out_dir}/enriched_left")
    inner = spark.read.parquet(left).where("matched").drop("matched")
    return {"left": left, "inner": write_table(inner, f"{out_dir}/enriched_inner")}


def repair_enrichment(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Give purchases made before their buyer had a profile the first one that came later.

    The first run starts from the purchases as enriched on arrival. The repaired rows
    replace theirs in ``left`` and join ``inner``; each run commits both as the next
    version, and a repeated run changes nothing.
    """
    saved, _ = read_state(spark, f"{out_dir}/left", ENRICHED_SCHEMA)
    if saved is None:
        saved = enrichment.enrich_with_live_profiles(spark, base_dir)
    repaired = enrichment.purchase_enrichment_backfill(spark, base_dir).select(*RECORD_ID, F.col("enriched").alias("repaired"))
    left = saved.join(repaired, list(RECORD_ID), "left").select(
        *RECORD_ID, "key", F.coalesce("repaired", "enriched").alias("enriched"),
        (F.col("matched") | F.col("repaired").isNotNull()).alias("matched"))
    folder = commit_version(f"{out_dir}/left", None, left)
    inner = spark.read.schema(ENRICHED_SCHEMA).parquet(f"{folder}/state").where("matched").drop("matched")
    return {"left": folder, "inner": commit_version(f"{out_dir}/inner", None, inner)}


def repartition_transactions(spark: SparkSession, base_dir: str, out_dir: str, factor: int = 2) -> str:
    """Write the transaction log over ``factor`` times as many partitions, one folder each, in offset order."""
    log = balances.transaction_repartition(spark, base_dir, factor)
    # Ranges of offsets, so that a large partition is written by several tasks.
    ordered = log.repartitionByRange("new_partition", "new_offset").sortWithinPartitions("new_partition", "new_offset")
    return write_table(ordered, f"{out_dir}/{balances.TXNS}", partition_by=["new_partition"])


def _log_end(records: DataFrame, topic: str) -> DataFrame:
    """Next offset to read per partition: one past the last record."""
    return records.groupBy("topic_partition").agg((F.max("record_offset") + 1).alias("next_offset")) \
        .select(F.lit(topic).alias("topic"), "topic_partition", "next_offset")


def _past(records: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Records at or past the committed positions (all records without any).

    Positions are one row per topic partition, so they are sent to the log.
    """
    if positions is None:
        return records
    pos = positions.select("topic_partition", "next_offset")
    return records.join(F.broadcast(pos), "topic_partition", "left").where(
        F.col("next_offset").isNull() | (F.col("record_offset") >= F.col("next_offset"))
    ).drop("next_offset")


def group_positions(spark: SparkSession, base_dir: str, records: DataFrame, group_id: str,
                    topic: str) -> DataFrame:
    """A consumer group's positions as next offsets: the latest commit per
    partition, or the partition's first offset when uncommitted or lower."""
    commits = latest_commits(read_table(spark, base_dir, "consumer_offsets")
                             .where((F.col("group_id") == group_id) & (F.col("topic") == topic)))
    return partition_positions(records.select("topic_partition", "record_offset"), commits) \
        .select(F.lit(topic).alias("topic"), "topic_partition",
                F.col("position").alias("next_offset"))


def _before(records: DataFrame, positions: DataFrame) -> DataFrame:
    pos = positions.select("topic_partition", "next_offset")
    return records.join(F.broadcast(pos), "topic_partition").where(
        F.col("record_offset") < F.col("next_offset")).drop("next_offset")


def resume_word_counts(spark: SparkSession, base_dir: str, state_dir: str, version: int | None = None,
                       group_id: str = "word-agg") -> str:
    """Add the lines past the committed positions to the saved counts; commit
    the merged counts with the new positions as ``version``.

    Without a committed version, the run starts where the consumer group
    stopped: its committed offsets are the positions and the lines before
    them are the saved counts.
    """
    saved, last = read_state(spark, state_dir, COUNTS_SCHEMA)
    # Counts and positions come from one listing of the files, so a file that
    # arrives meanwhile is left to the next run.
    raw = read_table(spark, base_dir, "line_records")
    log = words.clean_lines(raw)
    if last is not None:
        positions = read_positions(spark, state_dir, last)
    else:
        positions = group_positions(spark, base_dir, log, group_id, TABLE_TOPICS["line_records"])
        saved = words.count_words(_before(log, positions))
    new = words.count_words(_past(log, positions))
    merged = new if saved is None else saved.unionByName(new)
    merged = merged.groupBy("word").agg(F.sum("count").cast("long").alias("count"))
    ends = _log_end(raw, TABLE_TOPICS["line_records"])
    return commit_version(state_dir, version, merged, ends)


def resume_balances(spark: SparkSession, base_dir: str, state_dir: str, version: int | None = None,
                    group_id: str = "balance-agg") -> str:
    """Add the transactions past the committed positions to the saved balances;
    commit the merged balances with the new positions as ``version``.

    Without a committed version, the run starts from the saved balance state
    table and the consumer group's committed offsets. The producer sequences
    read so far are committed too, so a retry that arrives in a later run is
    not added again.
    """
    saved, last = read_state(spark, state_dir, BALANCES_SCHEMA)
    raw = balances.transactions(spark, base_dir)
    if last is not None:
        positions = read_positions(spark, state_dir, last)
    else:
        positions = group_positions(spark, base_dir, raw, group_id,
                                    TABLE_TOPICS["transaction_records"])
        saved = balances.saved_balances(spark, base_dir)
    fresh = _past(raw, positions)
    # As for the balances, a record without a key or value is no delivery.
    seen = seen_numbers(with_keys(raw if last is None else fresh, need_value=True), "producer_id", "producer_seq")
    if last is not None:
        earlier = spark.read.schema(SEEN_SCHEMA).parquet(f"{state_dir}/version={last}/seen")
        fresh = flag_seen(fresh, earlier, "producer_id", "producer_seq", "_seen").where(~F.col("_seen"))
        seen = merge_seen(earlier.unionByName(seen))
    new = balances.fold_balances(balances.accepted(fresh))
    merged = new if saved is None else saved.unionByName(new)
    merged = merged.groupBy("key").agg(
        F.sum(F.coalesce("txn_count", F.lit(0))).cast("long").alias("txn_count"),
        F.sum(F.coalesce("balance", F.lit(0))).cast("long").alias("balance"),
        F.greatest(balances.epoch(), F.max("last_time")).alias("last_time"))
    ends = _log_end(raw.select("topic_partition", "record_offset"),
                    TABLE_TOPICS["transaction_records"])
    return commit_version(state_dir, version, merged, ends, seen)


def merge_profiles(spark: SparkSession, base_dir: str, table_dir: str, version: int | None = None, parts: int = 64) -> str:
    """Apply the profile records past the committed positions to the saved
    profile table (upserts and deletes) and commit it as ``version``.

    The table is saved in ``parts`` by key, a number that has to stay the same. Only
    parts with new records are read and written; the others keep their files. Read it
    with ``read_parts``.
    """
    last = latest_version(spark, table_dir)
    positions = read_positions(spark, table_dir, last) if last is not None else None
    log = enrichment.profiles(spark, base_dir)
    updates = _past(log, positions).where(F.col("key").isNotNull())
    changed = {row.part for row in updates.select(key_part("key", parts).alias("part")).distinct().collect()}
    saved = read_parts(spark, table_dir, PROFILES_SCHEMA, changed)
    ends = _log_end(log.select("topic_partition", "record_offset"), TABLE_TOPICS["profile_records"])
    return commit_parts(table_dir, version, merge_upserts(saved, updates), "key", parts, changed, ends)


def erase_profiles(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Write the enriched purchases and the profile log without the data of users deleted since."""
    left = write_table(enrichment.erased_purchases(spark, base_dir), f"{out_dir}/enriched_left")
    return {"left": left,
            "inner": write_table(spark.read.parquet(left).where("matched").drop("matched", "erased"), f"{out_dir}/enriched_inner"),
            "log": write_table(enrichment.erased_profile_log(spark, base_dir), f"{out_dir}/profile_records")}
