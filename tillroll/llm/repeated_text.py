"""Removing long byte strings that occur more than once, wherever they start.

Every string of ``length`` bytes (a window) holds many shorter ones, of which
the one with the least hash is its anchor. Equal windows have equal anchors at
the same place in them. So suffixes are compared at anchors only, one in about
a hundred bytes, and windows with a unique anchor are unique.

An anchor stands for the span of neighbouring windows that share it. Spans that
recur as a whole are repeated throughout. What is left are the edges of repeated
passages: spans with a known anchor in new surroundings. There the windows are
compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.common import broadcast_if_small, forget_encoders, ship_package, stored

#: Windows that start in one stretch of so many bytes are worked on together.
_STRETCH = 1 << 20
#: An anchor with more different surroundings is compared by a shuffle, not in one task.
_CROWDED = 20_000
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any substrings of a text in constant time each."""

    def __init__(self, text: bytes):
        size = 1 << max(12, len(text).bit_length())
        up, self._down = _powers(size)
        letters = _LETTERS[np.frombuffer(text, "u1")] * up[: len(text)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters, dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[ends] - self._sums[starts]) * self._down[starts])


def spans(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First windows of a text's spans, their numbers of windows, anchors' and whole spans' hashes."""
    short = length // 2
    places = length - short + 1  # of the anchor in a window
    windows = len(text) - length + 1
    hashes = Hashes(text)
    at = np.arange(len(text) - short + 1)
    order = hashes.of(at, at + short)
    # The place in the low bits finds the leftmost of the least.
    keys = (order & ~np.uint64(2 * _STRETCH - 1)) | at.astype(np.uint64)
    padded = np.full(-(-len(keys) // places) * places, ~np.uint64(0))
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, places)
    upto = np.minimum.accumulate(rows, axis=1).reshape(-1)
    since = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    least = np.minimum(since[:windows], upto[places - 1 : places - 1 + windows])
    anchors = (least & np.uint64(2 * _STRETCH - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    n = np.diff(first, append=windows)
    whole = hashes.of(first, first + n - 1 + length) ^ _mixed((anchors[first] - first).astype(np.uint64) + np.uint64(1))
    return first, n, order[anchors[first]], whole


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _runs(repeated: np.ndarray, owner: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins neighbouring repeated windows: their owner, first byte and end."""
    owner, start = owner[repeated], start[repeated]
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    last = np.append(new[1:], len(start))[: len(new)] - 1
    return owner[new], start[new], start[last] + length


def row_key() -> Column:
    """Names a document by its id and text, as rows of equal doc_id may differ."""
    return F.xxhash64(F.col("doc_id").cast("string"), "text")


def repeated_bytes(docs: DataFrame, length: int) -> DataFrame:
    """How many bytes of a document lie in strings of ``length`` bytes that also start elsewhere.

    Returns ``row`` (see ``row_key``) and ``n_repeated``, for documents with such bytes only.
    """
    none = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast("bigint").alias("n"))

    def add(total: Column, x: Column) -> Column:
        new = F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], total["upto"]))
        return F.struct(F.greatest(total["upto"], x["end"]).alias("upto"), (total["n"] + new).alias("n"))

    covered = F.aggregate(F.array_sort("ranges"), none, add)["n"]
    return stored(_repeated_ranges(docs, length).select("row", covered.alias("n_repeated")), "repeated-bytes")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Removes every byte that lies in a string of ``length`` bytes that also starts elsewhere.

    Texts are UTF-8 bytes; null is empty. Strings don't reach over documents;
    another place in the same document counts, and so does one that overlaps.
    All are judged by the input. Rows of equal doc_id are documents of their own.

    Returns all columns of ``docs`` and (in place of columns of these names) ``removed``, an array of ``start, end``
    (byte offsets; apart and ascending), ``kept_bytes``, what is left, and
    ``kept_text``, the same without characters that were cut in two.
    """
    ranges = broadcast_if_small(stored(_repeated_ranges(docs, length), "repeated-ranges"))
    docs = docs.drop("removed", "kept_bytes", "kept_text")
    longer = "_" * max(map(len, docs.columns))  # than the names of all other columns
    key, found = f"{longer}row", f"{longer}ranges"

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                removed, kept, whole_characters = [], [], []
                for text, ranges in zip(batch["text"].to_pylist(), batch[found].to_pylist(), strict=True):
                    data, runs = (text or "").encode(), merge_ranges([(x["start"], x["end"]) for x in ranges or ()])
                    removed.append([{"start": a, "end": b} for a, b in runs])
                    ends = [0, *(b for _, b in runs)]
                    parts = [data[a:b] for a, b in zip(ends, [*(a for a, _ in runs), len(data)], strict=True)]
                    kept.append(b"".join(parts))
                    whole_characters.append("".join(x.decode(errors="ignore") for x in parts))
                own = [x for x in batch.schema.names if x not in (key, found)]
                columns = [batch[x] for x in own]
                columns += [pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), pa.array(kept, pa.binary())]
                columns.append(pa.array(whole_characters, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*own, "removed", "kept_bytes", "kept_text"])

    schema = T.StructType([*docs.schema, *T.StructType.fromDDL("removed array<struct<start:bigint,end:bigint>>, kept_bytes binary, kept_text string")])
    return docs.withColumn(key, row_key()).join(ranges.toDF(key, found), key, "left").mapInArrow(cut_out, schema)


def _repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """Per document the byte ranges, overlapping ones too, of its repeated strings."""
    ship_package(docs.sparkSession)
    texts = docs.select(row_key().alias("row"), F.col("text").cast("binary").alias("text")).where(F.octet_length("text") >= length)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        names = ["row", "start", "n", "anchor", "whole"]
        for batch in batches:
            found = []
            for number, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for at in range(0, len(text) - length + 1, _STRETCH):
                    start, n, anchor, whole = spans(text[at : at + _STRETCH + length - 1], length)
                    found.append((np.full(len(start), number), start + at, n, anchor.view(np.int64), whole.view(np.int64)))
                if sum(len(x[0]) for x in found) > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names)
                    found = []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names)

    all_spans = stored(texts.mapInArrow(find, "row bigint, start bigint, n bigint, anchor bigint, whole bigint"), "text-spans")
    anchors = all_spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("of"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    anchors = stored(anchors.where("of > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "repeated-anchors")
    known = stored(all_spans.join(broadcast_if_small(anchors, 2_000_000), "anchor"), "repeated-spans")
    kinds = known.groupBy("anchor", "whole", "mixed").agg(F.count(F.lit(1)).alias("of"), F.min(F.struct("row", "start", "n")).alias("one"))
    kinds = stored(kinds, "span-kinds")
    throughout = known.join(kinds.where("of > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
    throughout = throughout.select("row", "start", (F.col("start") + F.col("n") - 1 + length).alias("end"))

    # One span of each kind brings its bytes, so that every window meets its equals.
    crowds = kinds.where("mixed").groupBy("anchor").count().where(F.col("count") > _CROWDED).select("anchor", F.lit(True).alias("crowded"))
    edges = kinds.where("mixed").join(broadcast_if_small(stored(crowds, "crowded-anchors")), "anchor", "left")
    edges = edges.select("one.*", "anchor", "of", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    by_row = edges.groupBy("row").agg(F.collect_list(F.struct("start", "n", "anchor", "of", "crowded")).alias("edges"))
    cut = (
        texts.join(broadcast_if_small(stored(by_row, "edges-by-text")), "row")
        .select("row", "text", F.explode("edges").alias("edge"))
        .select("row", "edge.*", F.substring("text", F.col("edge.start").cast("int") + 1, (F.col("edge.n") - 1 + length).cast("int")).alias("bytes"))
        .drop("n")
    )
    cut = stored(cut, "edge-bytes").dropDuplicates(["row", "start"])

    def windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every window of the spans: its span, first byte and hash."""
        spans_of, starts, hashes = [], [], []
        for number, (start, text) in enumerate(zip(batch["start"].to_pylist(), batch["bytes"].to_pylist(), strict=True)):
            at = np.arange(len(text) - length + 1)
            spans_of.append(np.full(len(at), number))
            starts.append(at + start)
            hashes.append(Hashes(text).of(at, at + length))
        return np.concatenate(spans_of), np.concatenate(starts), np.concatenate(hashes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged(part: pa.Table) -> pa.RecordBatch:
            part = part.combine_chunks()
            owner, start, hashes = windows(part)
            of = part["of"].to_numpy()
            _, same, n = np.unique(hashes, return_inverse=True, return_counts=True)
            # Spans of a kind with more than one are repeated throughout already.
            owner, first, end = _runs((n[same] > 1) & (of[owner] == 1), owner, start, length)
            return pa.RecordBatch.from_arrays([part["row"].combine_chunks().take(pa.array(owner)), pa.array(first), pa.array(end)], ["row", "start", "end"])

        held = None
        for batch in batches:  # in the order of anchors; one anchor's spans stay together
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            if held.num_rows >= 5000:
                anchor = held["anchor"].to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))
                if whole:
                    yield judged(held.slice(0, whole))
                    held = held.slice(whole)
        if held:
            yield judged(held)

    together = cut.where("NOT crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "row bigint, start bigint, end bigint")

    def scattered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                owner, start, hashes = windows(batch)
                yield pa.RecordBatch.from_arrays([batch["row"].take(pa.array(owner)), pa.array(start), _signed(hashes)], ["row", "start", "window"])

    single = cut.where("crowded").mapInArrow(scattered, "row bigint, start bigint, window bigint")
    often = single.groupBy("window").count().where("count > 1").select("window")
    single = single.join(often, "window", "left_semi").select("row", "start", (F.col("start") + length).alias("end"))

    return throughout.unionByName(together).unionByName(single).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same bytes in ranges that lie apart, ascending."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
