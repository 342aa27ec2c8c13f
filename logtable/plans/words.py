"""Word counting over the text-line log.

The line log is read with its declared schema, exported copies are dropped,
lines are lower-cased and tokenized (see ``logtable.functions.text.tokenize``)
and the words are counted. Counting is a hash aggregate with a map-side
partial step, so frequent words are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtable.functions import decode_key, decode_long, encode_key, encode_long
from logtable.functions import explode_words, utc_hour_start, wire_reject_reason
from logtable.operators.positions import split_at_positions
from logtable.operators.records import drop_copies
from logtable.operators.scan import running_aggregates, time_bucket
from logtable.sources.logs import read_table

LINES = "line_records"


def clean_lines(records: DataFrame) -> DataFrame:
    """The records with a value, without exported copies."""
    return drop_copies(records.select(
        "topic_partition", "record_offset", "record_ts", "value")).where(F.col("value").isNotNull())


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """De-duplicated text lines with a value."""
    return clean_lines(read_table(spark, base_dir, LINES))


def words_of(line_df: DataFrame) -> DataFrame:
    """One row per word occurrence: record id, record_ts, pos and word."""
    return explode_words(line_df, "value", ["topic_partition", "record_offset", "record_ts"])


def count_words(line_df: DataFrame) -> DataFrame:
    """word, count over the given lines."""
    return words_of(line_df).groupBy("word").agg(F.count("*").alias("count"))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line as its ordered words: topic_partition, record_offset, pos, word."""
    return words_of(lines(spark, base_dir)).select(
        "topic_partition", "record_offset", F.col("pos").cast("int").alias("pos"), "word")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every case-folded word over all lines: word, count."""
    return count_words(lines(spark, base_dir))


def word_count_changelog(spark: SparkSession, base_dir: str,
                         bucket_seconds: int = 60) -> DataFrame:
    """The running count of a word after each of its occurrences.

    Order is log order, then position within the line. Frequent words would
    put most of the log into one window partition, so the running count is a
    two-level scan over (word, time bucket).
    """
    w = words_of(lines(spark, base_dir))
    out = running_aggregates(
        w, ["word"], ["record_ts", "topic_partition", "record_offset", "pos"],
        time_bucket("record_ts", bucket_seconds), {"count": ("count", F.lit(1))})
    return out.select("topic_partition", "record_offset", F.col("pos").cast("int").alias("pos"),
                      "word", F.col("count").cast("long").alias("count"))


def top_words(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words: rank, word, count.

    Ties on count go to the word that sorts first by UTF-8 bytes (Spark's
    string order). The sort is a per-partition top-n followed by a merge of
    ``n`` rows per partition, never a global sort.
    """
    top = word_count(spark, base_dir).orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


def word_count_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words per UTC hour of arrival: window_start, word, count."""
    w = words_of(lines(spark, base_dir))
    return w.groupBy(utc_hour_start(F.col("record_ts")).alias("window_start"), "word") \
        .agg(F.count("*").alias("count"))


def distinct_words_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (empty word included).

    Sketches merge across partitions, so no word list is ever shuffled.
    """
    w = words_of(lines(spark, base_dir))
    return w.agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"))


def heavy_hitter_words(spark: SparkSession, base_dir: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all word occurrences: word, approx_count.

    Counts come from the partial-aggregated word count and are exact; the
    total is a scalar subquery over the same counts.
    """
    counts = word_count(spark, base_dir)
    total = counts.agg(F.sum("count")).scalar()
    return counts.where(F.col("count") >= total * F.lit(share)) \
        .select("word", F.col("count").alias("approx_count"))


def encode_counts(counts: DataFrame) -> DataFrame:
    """Word counts as binary wire records: key = UTF-8 word, value = 8-byte count."""
    return counts.select(encode_key(F.col("word")).alias("key"),
                         encode_long(F.col("count")).alias("value"))


def decode_counts(records: DataFrame) -> DataFrame:
    """Binary wire records back to word, count; undecodable records are dropped.

    ``quarantine_counts`` gives the dropped records with their reason.
    """
    ok = records.where(wire_reject_reason(F.col("key"), F.col("value")).isNull())
    return ok.select(decode_key(F.col("key")).alias("word"),
                     decode_long(F.col("value")).alias("count"))


def quarantine_counts(records: DataFrame) -> DataFrame:
    """Binary records that cannot be decoded, with ``reject_reason``."""
    reason = wire_reject_reason(F.col("key"), F.col("value"))
    return records.select("*", reason.alias("reject_reason")).where(reason.isNotNull())


def word_count_wire_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word-count table as binary key/value records."""
    return encode_counts(word_count(spark, base_dir))


def wire_decode_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode the word counts, then read them back: word, count."""
    return decode_counts(word_count_wire_encode(spark, base_dir))


def word_count_restart(spark: SparkSession, base_dir: str, group_id: str = "word-agg") -> DataFrame:
    """Resume counting after a stop.

    The counts saved at the group's committed positions are built from the
    lines before those positions; the lines at or past them are counted and
    merged in. Merging is a union and one more partial-aggregated count.
    """
    saved_lines, new_lines = split_at_positions(spark, base_dir, lines(spark, base_dir),
                                                group_id, "text-lines")
    saved = count_words(saved_lines)
    new = count_words(new_lines)
    return saved.unionByName(new).groupBy("word").agg(F.sum("count").cast("long").alias("count"))
