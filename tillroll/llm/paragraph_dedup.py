"""Near-equal paragraphs across documents: MinHash bands, exact check, components.

A paragraph is a line of enough words. The least hash of its word runs under
several hash functions is its signature; equal bands of signatures bring two
paragraphs together, and their sets of runs decide. Of each group of paragraphs
that are linked, the first stays and the others can be removed.

A passage may also stand inside longer lines or be broken over short ones. So
what stays is read again as a row of words, whatever the lines. Of every few
neighbouring places the one whose following words have the least hash begins
a run. Only words decide that, so copies of a passage have equal runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.llm.common import broadcast_if_small, ship_package, stored, texts_of
from tillroll.llm.repeated_text import Hashes
from tillroll.llm.similar_sets import components, link_similar, shared_keys, shingles

#: One of so many neighbouring places at least begins a run of words.
_PLACES = 16


def tune_bands(percent: int, recall: float, most: int = 12) -> tuple[int, int]:
    """``bands, rows``: the longest bands that find a pair at the limit with this probability.

    A pair that shares ``percent`` of its union agrees in a band of r rows with
    probability ``(percent / 100) ** r``. At most ``most`` bands are used if
    any length allows it.
    """
    needed = [(math.ceil(math.log(1 - recall) / math.log(1 - (percent / 100) ** rows)), rows) for rows in range(1, 9)]
    return max((x for x in needed if x[0] <= most), key=lambda x: x[1], default=needed[0])


def minhash_bands(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """A hash for each band of each set (none of them empty); bands differ in their hashes."""
    random = np.random.default_rng(1)
    factors = random.integers(0, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    members, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band + 1, np.uint64)
        for factor in factors[band * rows : (band + 1) * rows]:
            mixed = members * factor
            mixed ^= mixed >> np.uint64(32)
            key = (key ^ np.minimum.reduceat(mixed * factor, starts)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        out[:, band] = key
    return out


def paragraphs(text: str, min_words: int) -> Iterator[tuple[int, int, str, int]]:
    """``number, start, line, words`` of the lines with enough words."""
    start = 0
    for number, line in enumerate(text.split("\n")):
        words = len(line.encode().split())
        if words >= min_words:
            yield number, start, line, words
        start += len(line) + 1


def word_runs(text: str, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends in characters, and hashes, of chosen runs of ``size`` words.

    Equal passages of ``size + _PLACES - 1`` words have an equal run. A run that
    overlaps an equal one before it is left out.
    """
    data = text.encode().lower()
    letters = np.frombuffer(data, "u1")
    inside = np.concatenate([[False], (letters != 32) & ((letters < 9) | (letters > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    n = len(starts) - size + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    words, runs = Hashes(data).of(starts, ends), np.zeros(n, np.uint64)
    for at in range(size):
        runs = (runs ^ words[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    near = np.lib.stride_tricks.sliding_window_view(runs, min(_PLACES, n))
    chosen = np.unique(near.argmin(axis=1) + np.arange(len(near)))
    if len(np.unique(runs[chosen])) < len(chosen):
        last: dict[int, int] = {}
        apart = []
        for at, run in zip(chosen.tolist(), runs[chosen].tolist(), strict=True):
            if at - last.get(run, -size) >= size:
                last[run] = at
                apart.append(at)
        chosen = np.array(apart)
    characters = np.append(0, np.cumsum((letters & 0xC0) != 0x80))
    return characters[starts[chosen]], characters[ends[chosen + size - 1]], runs[chosen]


def runs_between(text: str, gone: set[int], size: int) -> Iterator[tuple[int, int, int, int]]:
    """``line, start, length, hash`` of the runs of words in a text; none reaches over a line in ``gone``."""
    lines = text.split("\n")
    line_starts = np.cumsum([0, *(len(x) + 1 for x in lines)])
    cuts = [-1, *sorted(x for x in gone if x < len(lines)), len(lines)]
    for before, after in zip(cuts, cuts[1:], strict=False):
        offset = line_starts[before + 1]
        starts, ends, runs = word_runs(text[offset : line_starts[after]], size)
        numbers = np.searchsorted(line_starts, starts + offset, "right") - 1
        yield from zip(numbers.tolist(), (starts + offset).tolist(), (ends - starts).tolist(), runs.view(np.int64).tolist(), strict=True)


def _repeated_runs(docs: DataFrame, lines: DataFrame, size: int) -> DataFrame:
    """Runs of words that recur in what stays of ``docs`` without the ``lines`` to remove."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = [
                    (doc_id, *run)
                    for doc_id, text, gone in zip(batch["doc_id"].to_pylist(), texts_of(batch["text"]), batch["gone"].to_pylist(), strict=True)
                    for run in runs_between(text, set(gone or ()), size)
                ]
                if found:
                    columns = [pa.array(x, pa.int64()) for x in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "paragraph", "start", "length", "run"])

    gone = lines.where("NOT kept").groupBy("doc_id").agg(F.collect_set("paragraph").alias("gone"))
    left = docs.join(broadcast_if_small(stored(gone, "lines-to-remove"), 1_000_000), "doc_id", "left")
    runs = left.select("doc_id", "text", "gone").mapInArrow(find, "doc_id bigint, paragraph bigint, start bigint, length bigint, run bigint")
    runs = stored(runs, "word-runs")
    first = runs.groupBy("run").agg(F.min(F.struct("doc_id", "start", "paragraph")).alias("first"), F.count(F.lit(1)).alias("of")).where("of > 1")
    return runs.join(broadcast_if_small(stored(first.drop("of"), "repeated-runs"), 1_000_000), "run").select(
        "doc_id",
        "paragraph",
        "start",
        "length",
        F.lit(size).cast("bigint").alias("n_words"),
        F.col("first.doc_id").alias("first_doc"),
        F.col("first.paragraph").alias("first_paragraph"),
        ((F.col("doc_id") == F.col("first.doc_id")) & (F.col("start") == F.col("first.start"))).alias("kept"),
    )


def repeated_paragraphs(
    docs: DataFrame, width: int = 5, percent: int = 80, min_words: int = 20, recall: float = 0.998
) -> DataFrame:
    """Finds the paragraphs of ``doc_id, text`` that recur, exactly or nearly.

    Two paragraphs link if their sets of ``width``-word runs share ``percent``
    of their union; a linked pair is compared at all with probability
    ``recall`` or more. In what stays without the paragraphs to remove, runs of
    ``min_words`` words that recur are found too, inside longer lines and over
    line ends; a shorter repeat is left alone. Other columns are ignored. Rows of equal doc_id
    are told apart by nothing, so all their paragraphs are listed alike; rows
    without doc_id are left out.

    Returns one row per paragraph or run in a group of at least two: ``doc_id,
    paragraph`` (the number from 0 of the line where it starts), ``start, length`` in characters,
    ``n_words``, ``first_doc`` and ``first_paragraph`` (the one that stays) and
    ``kept``.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL")
    bands, rows = tune_bands(percent, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                found = [
                    (doc_id, number, start, len(line), words, shingles(line, width))
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), texts_of(batch["text"]), strict=True)
                    for number, start, line, words in paragraphs(text, min_words)
                ]
                if not found:
                    continue
                doc_ids, numbers, starts, lengths, words, sets = zip(*found, strict=True)
                ids = np.array([xxh3_64_intdigest(x.tobytes()) for x in sets], np.uint64).view(np.int64)
                keys = minhash_bands(list(sets), bands, rows).view(np.int64)
                cuts = pa.array(np.arange(len(found) + 1, dtype=np.int32) * bands)
                columns = {"doc_id": doc_ids, "paragraph": numbers, "start": starts, "length": lengths, "n_words": words}
                columns |= {"id": ids, "n": list(map(len, sets))}
                arrays = [pa.array(x, pa.int64()) for x in columns.values()]
                keys = pa.ListArray.from_arrays(cuts, pa.array(keys.reshape(-1)))
                yield pa.RecordBatch.from_arrays([*arrays, keys], [*columns, "keys"])

    signed = stored(
        docs.mapInArrow(
            sign,
            "doc_id bigint, paragraph bigint, start bigint, length bigint, n_words bigint, id bigint, n bigint, keys array<bigint>",
        ),
        "paragraph-signatures",
    )
    # Copies of a paragraph are one from here on.
    held = signed.groupBy("id").agg(F.min(F.struct("doc_id", "paragraph", "n", "keys")).alias("at"), F.count(F.lit(1)).alias("copies"))
    different = stored(held, "different-paragraphs")

    def members_of(ids: DataFrame) -> DataFrame:
        def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    lines = (batch["text"][row].as_py() or "").split("\n")
                    numbers = [x for x in batch["numbers"][row].as_py() if x < len(lines)]
                    sets = [shingles(lines[x], width) for x in numbers]
                    own = np.array([xxh3_64_intdigest(x.tobytes()) for x in sets], np.uint64).view(np.int64)
                    members = pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array(own), members], ["id", "members"])

        chosen = different.join(ids, "id", "left_semi")
        chosen = chosen.groupBy("at.doc_id").agg(F.collect_list("at.paragraph").alias("numbers"))
        texts = docs.join(broadcast_if_small(stored(chosen, "chosen-paragraphs"), 1_000_000), "doc_id")
        sets = stored(texts.select("text", "numbers").mapInArrow(sets_of, "id bigint, members array<bigint>"), "paragraph-sets")
        return sets.dropDuplicates(["id"])

    index = different.select("id", "at.n", F.explode("at.keys").alias("key")).select("key", "id", "n")
    groups = components(link_similar(shared_keys(index), members_of, percent))
    placed = different.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    first = placed.groupBy("component").agg(F.min(F.struct("at.doc_id", "at.paragraph")).alias("first"), F.sum("copies").alias("of"))
    first = stored(placed.select("id", "component").join(first.where("of > 1"), "component").select("id", "first"), "first-paragraphs")
    lines = signed.join(broadcast_if_small(first, 2_000_000), "id").select(
        "doc_id",
        "paragraph",
        "start",
        "length",
        "n_words",
        F.col("first.doc_id").alias("first_doc"),
        F.col("first.paragraph").alias("first_paragraph"),
        ((F.col("doc_id") == F.col("first.doc_id")) & (F.col("paragraph") == F.col("first.paragraph"))).alias("kept"),
    )
    lines = stored(lines, "repeated-lines")
    return lines.unionByName(_repeated_runs(docs, lines, min_words))
