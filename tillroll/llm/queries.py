"""Each operator applied to the tables of a folder: ``(spark, folder) -> DataFrame``.

The operators return texts, ids, spans and files; these queries reduce them to
counts and checksums, which are small to keep and quick to compare. Tokenizer
files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    benchmark_overlap,
    filter_audit,
    lattice_scoring,
    ngram_join,
    packing,
    paragraph_dedup,
    piece_encoding,
    quality_rules,
    repeated_text,
    token_files,
    tokenizer_alignment,
    vector_neighbours,
    warc,
)
from tillroll.sources.writers import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as bit-packed token ids and read back."""
    path = new_run_dir(spark, "token-files")
    files = token_files.write_token_files(_table(spark, folder, "documents"), path, _vocabulary("word_bpe_49k.json"))
    return token_files.read_token_files(spark, files, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pages_in_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to archives, equal payloads once, and read back."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures and the verdict on every document."""
    return quality_rules.apply_quality_rules(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_words_left",
    )


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded in subword pieces and decoded again."""
    texts = piece_encoding.encode_and_decode(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))
    return texts.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_corrected",
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document, learned from four fifths of them."""
    return lattice_scoring.score_documents(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by their three-word runs, of which nine tenths must agree."""
    return ngram_join.group_by_ngrams(_table(spark, folder, "documents"), width=3, percent=90)


def paragraphs_to_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that recur across the documents, and the one of each group that stays."""
    return paragraph_dedup.repeated_paragraphs(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings grouped by links of cosine 0.95 or more."""
    return vector_neighbours.near_vectors(_table(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that occur elsewhere.

    ``n_repeated_250`` tells of shorter passages, which stay: the bytes in strings
    of 250 bytes (some 50 words) that occur elsewhere.
    """
    docs = _table(spark, folder, "documents")
    found = repeated_text.remove_repeats(docs)
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    found = found.select(
        repeated_text.row_key().alias("row"),
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    shorter = repeated_text.repeated_bytes(docs, 250)
    n_repeated = F.coalesce("n_repeated", F.lit(0).cast("bigint")).alias("n_repeated_250")
    return found.join(shorter, "row", "left").select(*found.columns[1:], n_repeated)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = benchmark_overlap.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from the documents of each language, in all orders."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    labels = _table(spark, folder, "labels").groupBy("doc_id")
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = filter_audit.failed_filters(docs).join(labels, "doc_id", "left")
    return filter_audit.audit_filters(failed, "ABCDE", "part", ["good", "toxic"])


def aligned_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    aligned = tokenizer_alignment.align_tokens(
        _table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    return tokenizer_alignment.rate_links(aligned)
