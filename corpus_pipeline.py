"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it kept and returns
documents with the same columns; the last one returns sequences. ``run`` writes
every stage's result to the cluster's shared folder, and the next one reads it.
The tokenizer lies in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, stored
from tillroll.llm.ngram_join import group_by_ngrams
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality_rules import apply_quality_rules
from tillroll.llm.repeated_text import remove_repeats

#: Passages of this many bytes are cut out where they recur; 50 words are about as long.
PASSAGE_BYTES = 250


def _with_text(docs: DataFrame, found: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from ``found``, with a new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text)}
    return found.select(*(new[c].cast(docs.schema[c].dataType).alias(c) if c in new else c for c in docs.columns))


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes a host's boilerplate lines, then documents that fail the quality rules."""
    return _with_text(docs, apply_quality_rules(docs).where("kept"), "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of similar ones."""
    copies = group_by_ngrams(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(broadcast_if_small(stored(copies, "near-copies"), 2_000_000), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages that occur elsewhere, and documents left without a word."""
    return _with_text(docs, remove_repeats(docs, PASSAGE_BYTES), "kept_text").where(r"text RLIKE '[^\\x20\\x09-\\x0D]'")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the documents and packs them into sequences of 2048 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("n-gram join", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
