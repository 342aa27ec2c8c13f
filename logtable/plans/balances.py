"""Bank balances folded from JSON transactions.

Records are de-duplicated by record id, producer retries are dropped (first
delivery per producer sequence wins), payloads are decoded against a declared
shape and malformed ones are quarantined with a reason. Balances group by the
exact record key; the payload's name is never read. Amounts are 64-bit.

Per-key totals are hash aggregates combined map-side, so the customer with a
tenth of all transactions costs one partial row per input partition. Running
values (changelog, lateness, lowest balance) use the two-level scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtable.functions import (
    decode_transactions,
    epoch,
    format_instant,
    parse_instant_millis,
    utc_day,
)
from logtable.functions.transactions import BAD_TIME, MISSING_TIME, lenient_amount
from logtable.operators.positions import split_at_positions
from logtable.operators.records import drop_copies, first_deliveries, mark_retries, with_keys
from logtable.operators.scan import continued_aggregates, running_aggregates, time_bucket
from logtable.sources.logs import LOG_ORDER, read_table

TXNS = "transaction_records"
SOURCE_COLUMNS = ["topic", "topic_partition", "record_offset", "record_ts", "key", "value",
                  "producer_id", "producer_seq"]

# Arrival time before which the as-of report counts transactions.
AS_OF_CUTOFF = dt.datetime(2026, 5, 15, tzinfo=dt.timezone.utc)


def transactions(spark: SparkSession, base_dir: str, before: dt.datetime | None = None) -> DataFrame:
    """The raw transaction log, optionally only records that arrived before ``before``."""
    df = read_table(spark, base_dir, TXNS)
    if before is not None:
        df = df.where(F.col("record_ts") < F.lit(before))
    return df


def decode(records: DataFrame) -> DataFrame:
    """Add amount, event_time and reject_reason decoded from ``value``."""
    return decode_transactions(records)


def deliveries(records: DataFrame) -> DataFrame:
    """First deliveries of a raw log, decoded: copies and retries dropped, nulls skipped.

    Payloads are decoded first, so the shuffle that finds the retries carries
    an amount and a time instead of the payload text. Rejected ones have
    ``accepted`` false.
    """
    columns = ["topic_partition", "record_offset", "record_ts", "key", "producer_id", "producer_seq"]
    return first_deliveries(decode(with_keys(records, need_value=True).select(*columns, "value")).select(
        *columns, "amount", "event_time", F.col("reject_reason").isNull().alias("accepted")))


def accepted(records: DataFrame) -> DataFrame:
    """Accepted transactions of a raw log: copies and retries dropped, nulls
    skipped, decoded, rejects removed."""
    return deliveries(records).where("accepted").select(
        "topic_partition", "record_offset", "record_ts", "key", "amount", "event_time")


def fold_balances(acc: DataFrame) -> DataFrame:
    """key, txn_count, balance, last_time (never before the epoch)."""
    return acc.groupBy("key").agg(
        F.count("*").alias("txn_count"),
        F.sum("amount").cast("long").alias("balance"),
        F.greatest(epoch(), F.max("event_time")).alias("last_time"))


def bank_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's transaction count, balance and latest transaction time."""
    return fold_balances(accepted(transactions(spark, base_dir)))


def transaction_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-null transaction record decoded, or set aside with a reason (retries kept)."""
    recs = with_keys(drop_copies(transactions(spark, base_dir).select(
        "topic_partition", "record_offset", "key", "value")), need_value=True)
    return decode(recs).select("topic_partition", "record_offset", "key", "amount",
                               "event_time", "reject_reason")


def bank_balance_changelog(spark: SparkSession, base_dir: str,
                           bucket_seconds: int = 60) -> DataFrame:
    """The key's balance after every accepted transaction, in log order."""
    acc = accepted(transactions(spark, base_dir))
    out = running_aggregates(acc, ["key"], LOG_ORDER, time_bucket("record_ts", bucket_seconds), {
        "txn_count": ("count", F.lit(1)),
        "balance": ("sum", F.col("amount")),
        "last_time": ("max", F.col("event_time")),
    })
    return out.select("topic_partition", "record_offset", "key",
                      F.col("txn_count").cast("long").alias("txn_count"),
                      F.col("balance").cast("long").alias("balance"),
                      F.greatest(epoch(), F.col("last_time")).alias("last_time"))


def balance_json(count: Column, balance: Column, time: Column) -> Column:
    """``{"count":C,"balance":B,"time":"T"}``: no spaces, that field order."""
    return F.concat(F.lit('{"count":'), count.cast("string"), F.lit(',"balance":'),
                    balance.cast("string"), F.lit(',"time":"'), format_instant(time), F.lit('"}'))


def balance_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each balance as a keyed JSON record of the balance topic."""
    b = bank_balance(spark, base_dir)
    return b.select("key", balance_json(F.col("txn_count"), F.col("balance"),
                                        F.col("last_time")).alias("value"))


def saved_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved balance state: key, txn_count, balance, last_time (cut to ms)."""
    doc = F.try_parse_json(F.col("value"))
    return read_table(spark, base_dir, "balance_state").select(
        "key",
        F.try_variant_get(doc, "$.count", "long").alias("txn_count"),
        F.try_variant_get(doc, "$.balance", "long").alias("balance"),
        parse_instant_millis(F.try_variant_get(doc, "$.time", "string")).alias("last_time"))


def balance_restart(spark: SparkSession, base_dir: str, group_id: str = "balance-agg") -> DataFrame:
    """Resume balances after a stop: saved state plus transactions past the
    group's committed positions. Missing state counts as (0, 0, epoch)."""
    _, new_records = split_at_positions(spark, base_dir, transactions(spark, base_dir),
                                        group_id, "txn-inbound")
    new = fold_balances(accepted(new_records))
    merged = saved_balances(spark, base_dir).unionByName(new)
    return merged.groupBy("key").agg(
        F.sum(F.coalesce("txn_count", F.lit(0))).cast("long").alias("txn_count"),
        F.sum(F.coalesce("balance", F.lit(0))).cast("long").alias("balance"),
        F.greatest(epoch(), F.max("last_time")).alias("last_time"))


def dedupe_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log without copies and producer retries, source columns unchanged."""
    return first_deliveries(transactions(spark, base_dir)).select(*SOURCE_COLUMNS)


def transaction_repartition(spark: SparkSession, base_dir: str, factor: int = 2, bucket_seconds: int = 60) -> DataFrame:
    """The transaction log dealt anew over ``factor`` times as many partitions, to scale its readers out.

    A customer's records stay together and in log order; records without a key are
    spread by their id. Adds new_partition and new_offset, which counts from 0 without
    gaps. Offsets are numbered in slices of time, so a partition with a very busy
    customer is not sorted in one task, and the log is shuffled once.
    """
    log = transactions(spark, base_dir).select(*SOURCE_COLUMNS)
    partitions = log.agg(F.count_distinct("topic_partition")).first()[0]
    spread = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64("topic_partition", "record_offset"))
    dealt = log.select("*", F.pmod(spread, F.lit(max(factor * partitions, 1))).cast("int").alias("new_partition"),
                       time_bucket("record_ts", bucket_seconds).alias("slice"))
    # Copies of a record are neighbours in its slice.
    record = F.struct("topic_partition", "record_offset")
    before = F.lag(record).over(Window.partitionBy("new_partition", "slice").orderBy(*LOG_ORDER))
    once = dealt.withColumn("before", before).where(~record.eqNullSafe(F.col("before")))
    return running_aggregates(once, ["new_partition"], LOG_ORDER, F.col("slice"), {"new_offset": ("count", F.lit(1))},
                              inclusive=False).select(*SOURCE_COLUMNS, "new_partition", F.col("new_offset").cast("long").alias("new_offset"))


def late_transactions(spark: SparkSession, base_dir: str, bucket_seconds: int = 60) -> DataFrame:
    """Accepted transactions older than a time already seen for their key."""
    acc = accepted(transactions(spark, base_dir))
    out = running_aggregates(acc, ["key"], LOG_ORDER, time_bucket("record_ts", bucket_seconds),
                             {"prior_max": ("max", F.col("event_time"))}, inclusive=False)
    return out.where(F.col("event_time") < F.col("prior_max")).select(
        "topic_partition", "record_offset", "key", "event_time", "prior_max",
        (F.unix_millis("prior_max") - F.unix_millis("event_time")).alias("lateness_ms"))


def balance_as_of(spark: SparkSession, base_dir: str, cutoff: dt.datetime = AS_OF_CUTOFF) -> DataFrame:
    """Balances counting only records that arrived before ``cutoff``.

    The arrival filter reaches the Parquet scan; a retry never precedes its
    first delivery, so filtering first keeps the same first deliveries.
    """
    return fold_balances(accepted(transactions(spark, base_dir, before=cutoff)))


def daily_closing_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and UTC arrival day with a transaction: running totals to day end.

    Days are aggregated first (one row per key and day), so the running window
    sees at most one row per day of the log for any key.
    """
    acc = accepted(transactions(spark, base_dir))
    daily = acc.groupBy("key", utc_day(F.col("record_ts")).alias("day")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("s"), F.max("event_time").alias("t"))
    w = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("key", "day",
                        F.sum("n").over(w).cast("long").alias("txn_count"),
                        F.sum("s").over(w).cast("long").alias("balance"),
                        F.greatest(epoch(), F.max("t").over(w)).alias("last_time"))


def balance_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and UTC arrival day: accepted transactions and their net amount,
    the movement behind each daily closing balance."""
    acc = accepted(transactions(spark, base_dir))
    return acc.groupBy("key", utc_day(F.col("record_ts")).alias("day")).agg(
        F.count("*").alias("txn_count"), F.sum("amount").cast("long").alias("net_amount"))


def lowest_running_balance(spark: SparkSession, base_dir: str, bucket_seconds: int = 60) -> DataFrame:
    """Per key: the least running balance and when it was first reached."""
    acc = accepted(transactions(spark, base_dir))
    run = running_aggregates(acc, ["key"], LOG_ORDER, time_bucket("record_ts", bucket_seconds),
                             {"running": ("sum", F.col("amount"))})
    lowest = F.min_by(F.struct("running", "record_ts"), F.struct("running", *LOG_ORDER))
    return run.groupBy("key").agg(lowest.alias("m")).select(
        "key", F.col("m.running").cast("long").alias("min_balance"),
        F.col("m.record_ts").alias("first_reached"))


def top_balances(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` highest balances: rank, key, balance (ties by key bytes)."""
    order = [F.col("balance").desc(), F.col("key").asc()]
    top = bank_balance(spark, base_dir).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "key", "balance")


def balance_quantiles(spark: SparkSession, base_dir: str,
                      quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                      accuracy: int = 10_000) -> DataFrame:
    """Balances at the given quantiles; rank error at most 1/``accuracy`` of the keys.

    ``percentile_approx`` merges per-partition sketches, so no sort of all
    balances is needed.
    """
    b = bank_balance(spark, base_dir)
    est = b.agg(F.percentile_approx("balance", list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("balance")))) \
        .select(F.col("q").cast("double"), F.col("balance").cast("long"))


def daily_transaction_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted transactions per UTC day of their payload time."""
    acc = accepted(transactions(spark, base_dir))
    return acc.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
        F.count("*").alias("txn_count"), F.sum("amount").cast("long").alias("amount_sum"),
        F.count_distinct("key").alias("customers"))


def approx_daily_customers(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per UTC arrival day (HyperLogLog++, merged map-side)."""
    recs = drop_copies(transactions(spark, base_dir).select(
        "topic_partition", "record_offset", "record_ts", "key")).where(F.col("key").isNotNull())
    return recs.groupBy(utc_day(F.col("record_ts")).alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("long").alias("customers"))


def customer_activity_summary(spark: SparkSession, base_dir: str,
                              bucket_seconds: int = 60) -> DataFrame:
    """Per key: accepted, rejected, retried and late transactions."""
    recs = with_keys(drop_copies(transactions(spark, base_dir).select(
        "topic_partition", "record_offset", "record_ts", "key", "value",
        "producer_id", "producer_seq")), need_value=True)
    marked = decode(mark_retries(recs))
    ok = ~F.col("is_retry") & F.col("reject_reason").isNull()
    timed = marked.withColumn("_t", F.when(ok, F.col("event_time")))
    run = running_aggregates(timed, ["key"], LOG_ORDER, time_bucket("record_ts", bucket_seconds),
                             {"_prior": ("max", F.col("_t"))}, inclusive=False)
    ok = ~F.col("is_retry") & F.col("reject_reason").isNull()
    return run.groupBy("key").agg(
        F.count(F.when(ok, 1)).alias("accepted"),
        F.count(F.when(~F.col("is_retry") & F.col("reject_reason").isNotNull(), 1)).alias("rejected"),
        F.count(F.when(F.col("is_retry"), 1)).alias("retries"),
        F.count(F.when(ok & (F.col("event_time") < F.col("_prior")), 1)).alias("late"))


def producer_sequence_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per producer: records, distinct sequence numbers, range, retries and gaps."""
    recs = drop_copies(transactions(spark, base_dir).select(
        "topic_partition", "record_offset", "producer_id", "producer_seq")) \
        .where(F.col("producer_id") != -1)
    agg = recs.groupBy("producer_id").agg(
        F.count("*").alias("records"), F.count_distinct("producer_seq").alias("distinct_seqs"),
        F.min("producer_seq").alias("first_seq"), F.max("producer_seq").alias("last_seq"))
    return agg.select("producer_id", "records", "distinct_seqs", "first_seq", "last_seq",
                      (F.col("records") - F.col("distinct_seqs")).alias("retries"),
                      (F.col("last_seq").cast("long") - F.col("first_seq") + 1
                       - F.col("distinct_seqs")).alias("missing"))


def transaction_reject_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected transactions per UTC arrival day and reason."""
    recs = with_keys(drop_copies(transactions(spark, base_dir).select(
        "topic_partition", "record_offset", "record_ts", "key", "value")), need_value=True)
    rej = decode(recs).where(F.col("reject_reason").isNotNull())
    return rej.groupBy(utc_day(F.col("record_ts")).alias("day"), "reject_reason") \
        .agg(F.count("*").alias("records"))


def transaction_quarantine_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balances corrected by the transactions whose only fault is their time.

    Such a transaction is dated by its arrival. Per key with one: key, repaired,
    amount_added, and txn_count, balance and last_time over its accepted and
    repaired transactions. Computed from the log each time, so a repeated run
    adds nothing twice; records with other faults stay rejected.
    """
    keyed = with_keys(transactions(spark, base_dir), need_value=True).select(
        "topic_partition", "record_offset", "record_ts", "key", "value", "producer_id", "producer_seq")
    late = F.col("reject_reason").isin(MISSING_TIME, BAD_TIME)
    amount = lenient_amount(F.variant_get(F.try_parse_json("value"), "$.amount", "variant"))
    rows = decode(first_deliveries(keyed)).where(F.col("reject_reason").isNull() | late).select(
        "key", F.when(late, amount).otherwise(F.col("amount")).alias("amount"),
        F.when(late, F.date_trunc("millisecond", "record_ts")).otherwise(F.col("event_time")).alias("event_time"),
        F.coalesce(late, F.lit(False)).alias("late"))
    return rows.groupBy("key").agg(
        F.count_if("late").alias("repaired"),
        F.sum(F.when(F.col("late"), F.col("amount"))).cast("long").alias("amount_added"),
        F.count("*").alias("txn_count"), F.sum("amount").cast("long").alias("balance"),
        F.greatest(epoch(), F.max("event_time")).alias("last_time")).where("repaired > 0")


def closing_balance_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily closing balances that later arrivals of that day or earlier ones change.

    key, day, issued_balance, late_txns, restated_balance. A transaction is late for
    the days from its own up to the one before its arrival, so it counts from the first
    of them and stops at its arrival: one running sum per key over days, not one row per
    transaction and day.
    """
    own, arrived = utc_day(F.col("event_time")), utc_day(F.col("record_ts"))
    acc = accepted(transactions(spark, base_dir)).select("key", "amount", own.alias("own"), arrived.alias("arrived"))

    def entry(day: str, issued: int, late: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(issued).alias("issued"), (F.col("amount") * issued).alias("booked"),
                        F.lit(late).alias("late"), (F.col("amount") * late).alias("added"))

    entries = F.when(F.col("own") < F.col("arrived"), F.array(entry("own", 0, 1), entry("arrived", 1, -1))) \
        .otherwise(F.array(entry("arrived", 1, 0)))
    sums = ["issued", "booked", "late", "added"]
    days = acc.select("key", F.inline(entries)).groupBy("key", "day").agg(*[F.sum(c).cast("long").alias(c) for c in sums])
    upto = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("key", "day", "issued", *[F.sum(c).over(upto).cast("long").alias(c) for c in sums[1:]]) \
        .where("issued > 0 and late > 0").select(
            "key", "day", F.col("booked").alias("issued_balance"), F.col("late").alias("late_txns"),
            (F.col("booked") + F.col("added")).alias("restated_balance"))


def overdraft_periods(spark: SparkSession, base_dir: str, bucket_seconds: int = 60) -> DataFrame:
    """Every period in which a customer's balance was below zero.

    topic_partition and record_offset of its first transaction, key, start_ts, end_ts
    (null while it lasts) and lowest_balance. Balances go on from the saved state.
    """
    balance = lenient_amount(F.variant_get(F.try_parse_json("value"), "$.balance", "variant"))
    opening = read_table(spark, base_dir, "balance_state").select("key", balance.alias("balance"), F.lit(0).cast("long").alias("nth"))
    acc, bucket = accepted(transactions(spark, base_dir)), time_bucket("record_ts", bucket_seconds)
    run = continued_aggregates(acc, opening, ["key"], LOG_ORDER, bucket, {
        "balance": ("sum", F.col("amount")), "nth": ("sum", F.lit(1).cast("long"))})
    below, was_below = F.col("balance") < 0, (F.col("nth") > 1) & (F.col("balance") < F.col("amount"))
    numbered = running_aggregates(run.withColumns({"below": below, "was_below": was_below}), ["key"], LOG_ORDER, bucket,
                                  {"period": ("count", F.when(below & ~was_below, 1))})
    first = F.min(F.when(F.col("below"), F.struct(*LOG_ORDER))).alias("first")
    return numbered.where("below or was_below").groupBy("key", "period").agg(
        first, F.max(F.when(~F.col("below"), F.col("record_ts"))).alias("end_ts"),
        F.min("balance").cast("long").alias("lowest_balance")).select(
        "first.topic_partition", "first.record_offset", "key", F.col("first.record_ts").alias("start_ts"), "end_ts", "lowest_balance")
