"""Linking similar sets: candidates from shared keys, exact overlap, components.

Sets are known by a 64-bit hash of their members, so equal sets are one.
Candidates share a key. Rather than all pairs of a key's sets, only those with
its lowest and highest set are compared at first; most sets that belong together
are connected by that. Then the key's sets that are still in different
components are compared with each other, so no similar pair stays apart. Where a
key has many sets, that is done in blocks, by sketches or products of 0/1 matrices.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.llm.common import broadcast_if_small, stored

#: A key with more sets than this is compared in blocks, which gives no row per pair.
#: Sketches are short enough to send that for small keys too.
_CROWDED, _CROWDED_SKETCHES = 100, 16
#: Sets of a block, and their members in all, unless one set has more.
_BLOCK, _MEMBERS = 1500, 1_500_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingles(text: str, width: int) -> np.ndarray:
    """Hashes of a text's distinct runs of ``width`` words, ascending.

    A-Z are lower-cased; words are separated by blanks, tabs and line ends. A
    text with fewer words is one run; without words there is none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        runs = (runs ^ hashes[at : len(words) - width + 1 + at]) * _FACTORS[at % len(_FACTORS)]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def shared_keys(index: DataFrame) -> DataFrame:
    """The rows of ``key, id, ...`` whose key at least two ids have."""
    keys = index.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")
    return index.join(broadcast_if_small(stored(keys.select("key"), "shared-keys"), 500_000), "key", "left_semi")


def _alike_in_size(x: str, y: str, percent: int) -> Column:
    return (100 * F.col(x) >= percent * F.col(y)) & (100 * F.col(y) >= percent * F.col(x))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of ``id, members`` that share ``percent`` of their union."""
    x, y = (sets.select(F.col("id").alias(k), F.col("members").alias(f"of_{k}")) for k in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    return pairs.join(x, "a").join(y, "b").where(100 * both >= percent * union).select("a", "b")


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Connects the similar sets in a block of a key's sets, or between two blocks."""
    ids, n, component, own = (table[c].to_numpy() for c in ("id", "n", "component", "own"))
    sets = table["members"].combine_chunks()
    of = np.array(sets.value_parent_indices())
    _, number, often = np.unique(np.array(sets.flatten()), return_inverse=True, return_counts=True)
    shared = often[number] > 1
    of, number = of[shared], (np.cumsum(often > 1) - 1)[number[shared]]
    both = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, int(number.max(initial=-1)) + 1, 4096):
        here = (number >= start) & (number < start + 4096)
        holds = np.zeros((len(ids), 4096), np.float32)
        holds[of[here], number[here] - start] = 1
        both += holds @ holds.T
    link = (100 * both >= percent * (n[:, None] + n - both)) & (component[:, None] != component)
    if table["low"][0].as_py() != table["high"][0].as_py():
        link &= own[:, None] != own
    roots, before = ids.copy(), None
    while before is None or (roots != before).any():
        before = roots
        roots = np.minimum(roots, np.where(link, roots, np.iinfo(np.int64).max).min(axis=1))
    return pa.table({"a": ids, "b": roots}).filter(pa.array(ids != roots))


def _alike(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of a block of a key's sets, or between two blocks, that may be similar by their sketches."""
    ids, n, component, own = (table[c].to_numpy() for c in ("id", "n", "component", "own"))
    sketches = table["sketch"].combine_chunks()
    words, size = np.array(sketches.flatten()).view(np.uint64), np.array(sketches.value_lengths())
    start, lengths = np.cumsum(size) - size, np.unique(size)
    within = table["low"][0].as_py() == table["high"][0].as_py()
    a, b = [], []
    for length in lengths:
        # Sketches of this length with each other and with longer ones, folded to it.
        rows = [np.flatnonzero(size == x) for x in lengths[lengths >= length]]
        folded = [words[start[x, None] + np.arange(size[x[0]])].reshape(len(x), -1, length) for x in rows]
        folded = np.concatenate([np.bitwise_xor.reduce(x, axis=1) for x in folded])
        order = np.concatenate(rows)
        for at in range(len(rows[0])):
            one, rest = order[at], order[at + 1 :]
            differ = np.bitwise_count(folded[at] ^ folded[at + 1 :]).sum(axis=1, dtype=np.int64)
            may = ((100 + percent) * differ <= (100 - percent) * (n[one] + n[rest])) & (component[one] != component[rest])
            may &= (100 * n[one] >= percent * n[rest]) & (100 * n[rest] >= percent * n[one])
            others = ids[rest[may if within else may & (own[one] != own[rest])]]
            a.append(np.minimum(ids[one], others))
            b.append(np.maximum(ids[one], others))
    return pa.table({"a": np.concatenate([ids[:0], *a]), "b": np.concatenate([ids[:0], *b])})


def _folded(x: str, y: str) -> Column:
    """Sketch ``x``, if longer than ``y`` folded to half its length: the one that its set has at that length."""
    half = (F.size(x) / 2).cast("int")
    halves = F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda p, q: p.bitwiseXOR(q))
    return F.when(F.size(x) > F.size(y), halves).otherwise(F.col(x))


def _may_link(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Drops pairs whose sketches differ in more bits than similar sets do in members."""
    x, y = (sketches.select(F.col("id").alias(k), F.col("n").alias(f"n_{k}"), F.col("sketch").alias(f"of_{k}")) for k in "ab")
    bits = F.zip_with("of_a", "of_b", lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    differ = F.aggregate(bits, F.lit(0), lambda total, more: total + more)
    pairs = pairs.join(x, "a").join(y, "b")
    for _ in range(math.ceil(math.log2(100 / percent))):  # similar sets' sketches are as long after that
        pairs = pairs.select("a", "b", "n_a", "n_b", _folded("of_a", "of_b").alias("of_a"), _folded("of_b", "of_a").alias("of_b"))
    return pairs.where((F.size("of_a") == F.size("of_b")) & ((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))))


def link_similar(
    index: DataFrame,
    members_of: Callable[[DataFrame], DataFrame],
    percent: int,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Links ``a, b`` between the sets of ``key, id, n`` that are similar enough.

    Similar sets have a key in common; ``n`` is a set's size. Keys of one set
    only are best left out. ``members_of`` gives ``id, members`` for a table of
    ids. Pairs are thinned out before that by ``sketches``, if given: ``id, n, sketch``
    of every set, where two sketches differ in no more bits than their sets do in
    members. A larger set's may be longer: twice as long for up to twice the members,
    and so on. Its halves combined by exclusive or are the shorter sketch. The links connect what is similar: they lie within its components, but
    aren't all pairs.
    """
    index = stored(index, "shared-key-rows")
    crowded = _CROWDED if sketches is None else min(_CROWDED, _CROWDED_SKETCHES)

    def check(pairs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        pairs = stored((_may_link(pairs, sketches, percent) if sketches is not None else pairs).select("a", "b"), f"{name}-pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        sets = members_of(broadcast_if_small(stored(ids, f"{name}-ids"), 2_000_000))
        return pairs, stored(verified(pairs, sets, percent), f"{name}-links")

    ends = index.groupBy("key").agg(F.min(F.struct("id", "n")).alias("low"), F.max(F.struct("id", "n")).alias("high"))
    first = (
        index.join(ends, "key")
        .select("id", "n", F.explode(F.array("low", "high")).alias("end"))
        .select("id", "n", F.col("end.id").alias("end"), F.col("end.n").alias("m"))
        .where((F.col("id") != F.col("end")) & _alike_in_size("n", "m", percent))
        .select(F.least("id", "end").alias("a"), F.greatest("id", "end").alias("b"))
        .distinct()
    )
    _, links = check(first, "first")
    groups = components(links)
    placed = index.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    each = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("of"), F.sum("n").alias("members")
    )
    blocks = F.greatest(F.ceil(F.col("of") / _BLOCK), F.ceil(F.col("members") / _MEMBERS)).alias("blocks")
    apart = stored(each.where("low != high").select("key", blocks, (F.col("of") > crowded).alias("crowded")), "mixed-keys")
    placed = stored(placed.join(broadcast_if_small(apart), "key"), "sets-to-compare")
    few, many = placed.where("NOT crowded"), placed.where("crowded")
    x, y = (few.select("key", *(F.col(c).alias(f"{c}_{k}") for c in ("id", "n", "component"))) for k in "ab")
    rest = (
        x.join(y, "key")
        .where((F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b")) & _alike_in_size("n_a", "n_b", percent))
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
        .distinct()
    )
    blocks = (
        many.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "n", "component")
    )
    if sketches is not None:
        blocks = blocks.join(sketches.select("id", "sketch"), "id")
        alike = blocks.groupBy("key", "low", "high").applyInArrow(lambda x: _alike(x, percent), "a bigint, b bigint")
        _, more = check(rest.union(alike).distinct(), "further")
        return groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more)
    blocks = blocks.join(members_of(stored(many.select("id").distinct(), "crowded-ids")), "id")
    crowds = blocks.groupBy("key", "low", "high").applyInArrow(lambda x: _linked(x, percent), "a bigint, b bigint")
    crowds = stored(crowds.distinct(), "crowded-links")
    _, more = check(rest, "further")
    return groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more).union(crowds)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``a, b``: ``id, component``, the smallest id of each.

    Every id in a link has a row. Links are moved to ever smaller neighbours,
    in turn those to larger and to smaller ids, until all point at the smallest
    id of their component: each id has one smaller neighbour or is one.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = stored(links, "component-links")
    while not _all_settled(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = stored(smaller.where("a != b").distinct(), "component-links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _all_settled(links: DataFrame) -> bool:
    """Whether no id has two smaller neighbours, or both a smaller and a larger one."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    each = ends.groupBy("id").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return each.where("smaller + larger > 1").isEmpty()
