"""Quality rules: texts that are too short, repeat themselves, or are boilerplate.

Boilerplate shows across documents. Lines are normalised and hashed, and for
every host the documents that hold a line are counted, exact copies once. A
line above either limit, a number or a share of the host's documents, is removed
from all documents of the host but the first that holds it. Documents that lose most of their words are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import broadcast_if_small, forget_encoders, ship_package, stored, texts_of

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def measure(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, words in repeated runs of three.

    Words are separated by blanks, tabs and line ends, nothing else.
    """
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    runs = list(zip(words, words[1:], words[2:], strict=False))
    often = {run for run, n in Counter(runs).items() if n > 1} if len(set(runs)) < len(runs) else set()
    covered, upto = 0, 0
    for at, run in enumerate(runs if often else ()):
        if run in often:
            covered += at + 3 - max(at, upto)
            upto = at + 3
    characters = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    return len(words), characters, sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), covered


def _line_hash(line: Column) -> Column:
    """A line's hash: case and outer or repeated blanks don't count; null without a word."""
    plain = F.lower(F.trim(F.regexp_replace(line, "[ \\t\\x0B\\f\\r]+", " ")))
    return F.when(plain != "", F.xxhash64(plain))


def _held_lines(docs: DataFrame, host: str) -> DataFrame:
    """``host, doc_id, copy, line``: each document's distinct line hashes, and a null one for itself.

    ``copy`` is a hash of the text; a null host is a host.
    """
    lines = F.array_distinct(F.filter(F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _line_hash), F.isnotnull))
    return docs.select(
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("copy"),
        F.explode(F.array_append(lines, F.lit(None).cast("bigint"))).alias("line"),
    )


def frequent_lines(
    docs: DataFrame, host: str = "source", min_docs: int = 50, min_share: float = 0.05, least_docs: int = 5
) -> DataFrame:
    """Lines that over ``min_docs`` documents, or over ``min_share`` of a host's documents, hold.

    A share counts from ``least_docs`` documents on, so that a chance repeat in a
    small host is none. Documents of equal text count as one. Returns ``host,
    line, first_doc``: a hash, and the smallest doc_id that holds it.
    """
    # The null line stands for the document itself: its count is the host's size.
    counts = (
        _held_lines(docs, host)
        .groupBy("host", "line", "copy")
        .agg(F.min("doc_id").alias("first_doc"))
        .groupBy("host", "line")
        .agg(F.count(F.lit(1)).alias("n"), F.min("first_doc").alias("first_doc"))
    )
    counts = stored(counts.where((F.col("n") >= min(least_docs, min_docs + 1)) | F.col("line").isNull()), "line-counts")
    sizes = broadcast_if_small(counts.where("line IS NULL").select("host", F.col("n").alias("of")))
    often = (F.col("n") > min_docs) | ((F.col("n") >= least_docs) & (F.col("n") > min_share * F.col("of")))
    return counts.where("line IS NOT NULL").join(sizes, "host").where(often).select("host", "line", "first_doc")


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 50,
    max_repeated: int = 50,
    min_left: int = 30,
    min_docs: int = 50,
    min_share: float = 0.05,
    least_docs: int = 5,
) -> DataFrame:
    """Measures each document, removes its frequent lines and judges the rest.

    ``base_failed``: under ``min_words`` words, or over ``max_repeated`` percent
    of them in runs of three words that recur. ``kept``: not ``base_failed``,
    and at least ``min_left`` percent of the words left. A null text has no
    words. Each row is judged for itself, also among equal or null doc_ids.

    Returns all columns of ``docs`` (``text`` without the removed lines),
    then the measures, ``n_words_left``, ``base_failed`` and ``kept``, which
    replace columns of these names.
    """
    ship_package(docs.sparkSession)
    measures = [x.split()[0] for x in MEASURES.split(", ")]
    docs = docs.drop(*measures, "n_words_left", "base_failed", "kept")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for rows in batches:
            found = list(zip(*map(measure, texts_of(rows["text"])), strict=True)) or [()] * len(measures)
            columns = [*rows.columns, *(pa.array(x, pa.int64()) for x in found)]
            yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, *measures])

    often = broadcast_if_small(stored(frequent_lines(docs, host, min_docs, min_share, least_docs), "frequent-lines"), 1_000_000)
    # Rows of equal doc_id, host and text lose the same lines, so these name a row.
    lost = (
        _held_lines(docs, host)
        .join(often, ["host", "line"])
        .where("doc_id IS DISTINCT FROM first_doc AND first_doc IS NOT NULL")
        .groupBy(F.xxhash64("host", "doc_id", "copy").alias("_row"))
        .agg(F.collect_set("line").alias("_lost"))
    )
    lost = broadcast_if_small(stored(lost, "lost-lines"))
    own_host = F.coalesce(F.col(host).cast("string"), F.lit(""))
    row = F.xxhash64(own_host, F.col("doc_id").cast("bigint"), F.xxhash64("text"))

    def stays(line: Column) -> Column:
        return ~F.coalesce(F.array_contains("_lost", _line_hash(line)), F.lit(False))

    schema = T.StructType([*docs.schema, *T.StructType.fromDDL(MEASURES)])
    left = F.array_join(F.filter(F.split("text", "\n"), stays), "\n")
    words_left = F.when(F.col("_lost").isNull(), F.col("n_words")).otherwise(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))
    short = F.col("n_words") < min_words
    repeating = 100 * F.col("n_repeat_words") > max_repeated * F.col("n_words")
    return (
        docs.mapInArrow(measured, schema)
        .withColumn("_row", row)
        .join(lost, "_row", "left")
        .withColumn("text", F.when(F.col("_lost").isNull(), F.col("text")).otherwise(left))
        .withColumn("n_words_left", F.coalesce(words_left, F.lit(0)).cast("bigint"))
        .withColumn("base_failed", short | repeating)
        .withColumn("kept", ~F.col("base_failed") & (100 * F.col("n_words_left") >= min_left * F.col("n_words")))
        .drop("_row", "_lost")
    )
