"""Corpus jobs over the tables of one folder: each takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds ``<table>.parquet`` for documents, embeddings, pages,
benchmark, labels and conversations. Every job works on its whole table. The
tokenizer files are found in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtable.llm.chat import chain_messages, conversation_digests, format_conversations
from logtable.llm.decontamination import find_benchmark_items
from logtable.llm.language_model import score_texts
from logtable.llm.lines import drop_repeated_lines
from logtable.llm.neighbours import nearest_vectors
from logtable.llm.packing import pack_pieces, token_pieces
from logtable.llm.pages import extract_pages
from logtable.llm.quality import score_quality
from logtable.llm.ranking import rank_documents
from logtable.llm.simhash import near_duplicates
from logtable.llm.substrings import remove_repeated_runs
from logtable.llm.vectors import similar_vectors


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A corpus table of the folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def id_remainder(parts: int) -> Column:
    """The checksum of a doc_id's digits modulo ``parts``, which splits documents for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document without its runs of 35 words that occur more than once in the corpus.

    doc_id, n_words, n_removed, and the SHA-256 digest of the words kept.
    """
    return remove_repeated_runs(read_corpus(spark, base_dir, "documents")).drop("text")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, similarity and the words where it stands."""
    return find_benchmark_items(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates: doc_id, fingerprint, component_id."""
    return near_duplicates(read_corpus(spark, base_dir, "documents"), shingle=3, max_bits=3)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the three-line passages seen earlier: doc_id, text, n_lines, n_removed."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)


def tokenizer_path() -> str:
    """The tokenizer used for packing."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Documents in sequences of 2048 tokens: where each piece lies, and a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file, 2048)
    digest = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(pieces.select("doc_id", "start", "length", digest, "doc_tokens"), 2048)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences.

    Per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    """
    return packed_pieces(read_corpus(spark, base_dir, "documents"), tokenizer_path())


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted.

    A third of the documents, by a checksum of the id, is held out: their labels are not learned from.
    """
    held_out = id_remainder(3) == 1
    scores = score_quality(
        read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "labels"), held_out=held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's links at a cosine of 0.95 or more: vec_id, n_links, component_id, kept."""
    return similar_vectors(read_corpus(spark, base_dir, "embeddings"), cosine=0.95)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one: query_id, rank, vec_id, score."""
    return nearest_vectors(read_corpus(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best: item_id, rank, doc_id, score."""
    return rank_documents(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"), k=20)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every web page: page_id, url, text, n_chars."""
    return extract_pages(read_corpus(spark, base_dir, "pages"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations.

    conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars.
    """
    return conversation_digests(format_conversations(chain_messages(turns)))


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model and a unigram baseline.

    doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score. A seventh of the documents, by a
    checksum of the id, is held out of training.
    """
    held_out = id_remainder(7) == 2
    scores = score_texts(read_corpus(spark, base_dir, "documents"), held_out)
    return scores.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
