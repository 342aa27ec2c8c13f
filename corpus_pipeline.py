"""From raw documents to packed training sequences, one operator after the other.

Each stage takes (spark, docs, base_dir), works on all documents that the stage
before it kept, and returns a DataFrame; all but the last return the columns of
``docs``. ``run`` writes every result as Parquet below the shared checkpoint
folder and reads it back for the next stage, so a lost executor never repeats
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.llm.decontamination import drop_contaminated
from logtable.llm.jobs import packed_pieces, read_corpus, tokenizer_path
from logtable.llm.lines import drop_repeated_lines
from logtable.llm.quality import drop_low_quality
from logtable.llm.simhash import drop_near_duplicates
from logtable.llm.staging import Staging


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_corpus(spark, base_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove passages of three lines that an earlier document holds; n_chars follows the text."""
    # The operator's own counts must not replace columns of the same names.
    other = {c: f"document_{c}" for c in docs.columns if c.lower() in ("n_lines", "n_removed")}
    cleaned = drop_repeated_lines(docs.withColumnsRenamed(other))
    if "n_chars" in docs.columns:
        changed = F.col("n_removed") > 0
        cleaned = cleaned.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return cleaned.select(*[F.col(other.get(c, c)).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packed_pieces(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_quality),
    ("lines", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    stage = Staging(spark)
    docs = read_corpus(spark, base_dir, "documents")
    for number, (_, step) in enumerate(STAGES):
        docs = stage.write(step(spark, docs, base_dir), f"documents-{number}")
        stage.drop(f"documents-{number - 1}")
    return docs
