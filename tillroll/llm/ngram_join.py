"""Grouping documents whose word n-grams overlap (set similarity join by partitions).

Hashes of n-grams are dealt to parts by their value. Where similar sets can differ
in at most d members and there are more than d parts, one part at least is the same
in both: its members together are a key. A part has several members, so boilerplate
alone seldom makes a key, however many documents hold it.

d grows with the size, so sizes are dealt to classes, each with its number of parts.
Sets that may be similar to some of the next class are split its way too. Few parts
are empty, and some are spared for that. A set with more empty parts could agree with
another in those alone. Such sets also have the members of their prefix as keys: of n
members in order, the first n(100 - p)/100 + 1, of which similar sets share one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.llm.common import broadcast_if_small, forget_encoders, ship_package, stored, texts_of
from tillroll.llm.similar_sets import components, link_similar, shingles

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a set's sketch, doubled until there is one for each member.
_BITS = 2048


@functools.cache
def _splits(n: int, percent: int) -> list[tuple[int, int]]:
    """How sets of ``n`` members are split: numbers of parts, and of members that similar sets may differ in."""
    top, splits = 1, []
    while True:
        if top >= n:
            differ = 2 * top * (100 - percent) // (100 + percent)
            splits.append((differ + differ * (100 - percent) // 140 + 2, differ))
        if top >= 100 * n // percent:
            return splits
        top = max(top * 3 // 2, 100 * top // percent) + 1


def _keys(members: np.ndarray, percent: int) -> np.ndarray:
    """The keys of a set, of which it shares one at least with every similar set."""
    keys = []
    for parts, differ in _splits(len(members), percent):
        part = (members >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        keys.append((np.add.reduceat(members, starts) + np.uint64(parts)) * _MIX)
        if len(starts) <= differ:
            keys.append(members[: (100 - percent) * len(members) // 100 + 1])
    return np.unique(np.concatenate(keys))


def _sketch(members: np.ndarray) -> np.ndarray:
    """For each remainder modulo the sketch's length, whether an odd number of members has it, as 64-bit integers.

    Unrelated sets differ in nearly half of the bits, so a sketch far shorter than its set would tell nothing.
    """
    bits = max(_BITS, 1 << (len(members) - 1).bit_length())
    odd = np.bincount((members % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Some rows at a time, with their texts' sets and the hash that each set is known by."""
    forget_encoders()
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            sets = [shingles(x, width) for x in texts_of(rows["text"])]
            ids = [xxh3_64_intdigest(x.tobytes()) if len(x) else 0 for x in sets]
            yield rows, sets, np.array(ids, np.uint64).view(np.int64)


def group_by_ngrams(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups ``doc_id, text`` by links between texts with similar n-gram sets.

    Two texts link if their sets of ``width``-word runs share ``percent`` of
    their union. A text with fewer words is one run. Texts without words, null
    ones too, link with nothing. Other columns are ignored. Rows of equal
    doc_id each give a row; a null doc_id is in no group with others' ids.

    Returns ``doc_id, n_shingles, component_id``, the smallest doc_id that can
    be reached over links, the own one included.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets, ids in _sets(batches, width):
            sketches = pa.array([_sketch(x) for x in sets], pa.list_(pa.int64()))
            columns = [rows["doc_id"], pa.array([len(x) for x in sets], pa.int64()), pa.array(ids), sketches]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "id", "sketch"])

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets, ids in _sets(batches, width):
            # Sets that allow no difference need no keys.
            keys = [_keys(x, percent).view(np.int64) if (100 - percent) * len(x) >= percent else [] for x in sets]
            columns = [rows["doc_id"], pa.array([len(x) for x in sets], pa.int64()), pa.array(ids), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "id", "keys"])

    def members_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets, ids in _sets(batches, width):
            members = pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))
            # Another text may have the speaker's doc_id.
            yield pa.RecordBatch.from_arrays([rows["id"], members], ["id", "members"]).filter(pa.array(ids == rows["id"].to_numpy()))

    profiles = stored(docs.mapInArrow(profile, "doc_id bigint, n bigint, id bigint, sketch array<bigint>"), "ngram-profiles")
    # The smallest doc_id speaks for all documents with the same set.
    speakers = stored(profiles.where("n > 0").groupBy("id").agg(F.min("doc_id").alias("doc_id")), "ngram-speakers")
    copies = profiles.join(speakers.withColumnRenamed("doc_id", "speaker"), "id").where("doc_id != speaker").select("doc_id", "id")
    sets = docs.mapInArrow(keys_of, "doc_id bigint, n bigint, id bigint, keys array<bigint>")
    sets = sets.join(broadcast_if_small(stored(copies, "ngram-copies"), 2_000_000), ["doc_id", "id"], "left_anti")
    sketches = profiles.where("n > 0").select("id", "n", "sketch").dropDuplicates(["id"])
    same = Window.partitionBy("key")
    index = sets.select(F.explode("keys").alias("key"), "id", "n")
    index = index.select("*", F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high")).where("low != high")

    def members_of(ids: DataFrame) -> DataFrame:
        chosen = stored(speakers.join(ids, "id", "left_semi"), "ngram-chosen")
        texts = docs.join(broadcast_if_small(chosen, 2_000_000), "doc_id").select("id", "text")
        return stored(texts.mapInArrow(members_in, "id bigint, members array<bigint>"), "ngram-members").dropDuplicates(["id"])

    groups = components(link_similar(index.select("key", "id", "n"), members_of, percent, sketches))
    whole = speakers.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    lowest = whole.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    whole = whole.join(lowest, "component").select("id", "component_id")
    own = F.when(F.col("n") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return profiles.join(whole, "id", "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))
