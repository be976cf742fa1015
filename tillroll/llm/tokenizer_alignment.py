"""Aligning the tokens that two vocabularies cut the same text into.

A byte-level vocabulary (a) and a merge-type one of pieces (b) encode each text.
Places where tokens of both end cut the text into groups; tokens of one group
cover the same bytes and are linked. A text falls into stretches that start at a
blank after a letter. Both encode a stretch alike wherever it stands, so each
distinct one is aligned once and a text's groups are those of its stretches.

The common ends are found by galloping: the shorter list of ends drives. For each
of its ends, doubling steps through the longer list pass the place, then halving
steps find it. The list is driven in many lanes at once, so numpy does the steps.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, ship_package, stored, texts_of

MARK = "▁"
_START = re.compile(r"(?<=\S)(?= )")
#: Stretches a worker remembers; a fuller memory keeps those that came up again.
_REMEMBERED = 300_000
_LANE = 64
#: What follows an id in writing: more of its side, the other side, the next group.
_AFTER = ",|;"
_LINK = np.dtype([("pair", "<i8"), ("times", "<i8")])


def common_ends(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the ascending ``x`` and ``y`` hold equal values: places in each."""
    if len(x) > len(y):
        return common_ends(y, x)[::-1]
    if not len(x):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places = np.empty(len(x), np.int64)
    heads = np.arange(0, len(x), _LANE)
    at = np.searchsorted(y, x[heads])
    for step in range(_LANE):
        driven = heads + step
        driven = driven[driven < len(x)]
        low, sought = at[: len(driven)], x[driven]
        high, reach = low, 1
        while (behind := (high < len(y)) & (y[np.minimum(high, len(y) - 1)] < sought)).any():
            low, high = np.where(behind, high + 1, low), np.where(behind, high + reach, high)
            reach *= 2
        high = np.minimum(high, len(y))
        while (low < high).any():
            middle = (low + high) // 2
            behind = (low < high) & (y[np.minimum(middle, len(y) - 1)] < sought)
            low, high = np.where(behind, middle + 1, low), np.where(behind, high, middle)
        places[driven] = at = low
    same = (places < len(y)) & (y[np.minimum(places, len(y) - 1)] == x)
    return np.flatnonzero(same), places[same]


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: visible ones for themselves, then from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in visible]
    return {chr(x): x for x in visible} | {chr(256 + n): x for n, x in enumerate(hidden)}


def _collapsed(group: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group, and how often each occurs."""
    keys, times = np.unique(group * size + ids, return_counts=True)
    return keys // size, keys % size, times


class Aligner:
    """Aligns texts under one pair of vocabulary files."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_file(byte_file)
        self._a.encode_special_tokens = True
        self._b = b = SentencePieceProcessor(model_file=piece_file)
        pieces = [b.id_to_piece(n) for n in range(b.get_piece_size())]
        if any(re.search(f"[^{MARK}]{MARK}", x) for x in pieces):
            raise ValueError("pieces that reach over the start of a word are not supported")
        letters = _byte_letters()
        self._bytes_a = [b""] * self._a.get_vocab_size()
        for token, n in self._a.get_vocab().items():
            self._bytes_a[n] = bytes(letters[x] for x in token) if all(x in letters for x in token) else token.encode()
        self._bytes_b = [bytes([int(x[3:5], 16)]) if b.is_byte(n) else x.replace(MARK, " ").encode() for n, x in enumerate(pieces)]
        self._size_a, self._size_b = (np.array([len(x) for x in of]) for of in (self._bytes_a, self._bytes_b))
        self._written = [f"{n}{after}" for n in range(max(len(self._bytes_a), len(self._bytes_b))) for after in _AFTER]
        self._blank = [b.piece_to_id(MARK)]
        self._number: dict[str, int] = {}
        self._groups: list[str] = []
        self._links: list[bytes] = []
        self._counts = np.empty((0, 5), np.int64)
        self._again = np.empty(0, bool)

    def _forget(self) -> None:
        """Keeps the stretches that came up again since the last time, unless they fill half the memory."""
        keep = np.flatnonzero(self._again)
        keep = keep[: 0 if 2 * len(keep) > _REMEMBERED else None]
        texts = list(self._number)
        self._number = {texts[x]: n for n, x in enumerate(keep.tolist())}
        self._groups = [self._groups[x] for x in keep.tolist()]
        self._links = [self._links[x] for x in keep.tolist()]
        self._counts, self._again = self._counts[keep], np.zeros(len(keep), bool)

    def _learn(self, new: list[str]) -> None:
        """Aligns new stretches: their groups, links and counts (tokens, groups, links, 1 if unusable)."""
        a = [x.ids for x in self._a.encode_batch_fast(new, add_special_tokens=False)]
        b = self._b.encode([x[1:] for x in new], num_threads=1)
        for n, text in enumerate(new):
            if text == " ":
                b[n] = self._blank
            data = text.encode()
            if data != b"".join([self._bytes_a[x] for x in a[n]]) or data != b"".join([self._bytes_b[x] for x in b[n]]):
                a[n] = b[n] = []
        of_a, of_b = (np.array([len(x) for x in ids]) for ids in (a, b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b))
        last_a, last_b = common_ends(np.cumsum(self._size_a[ids_a]), np.cumsum(self._size_b[ids_b]))
        taken_a, taken_b = (np.diff(x, prepend=-1) for x in (last_a, last_b))
        stretch = np.repeat(np.arange(len(new)), of_a)[last_a]

        # Each group's tokens of a, then those of b, every id written with what follows it.
        n_groups = np.bincount(stretch, minlength=len(new))
        numbers = np.arange(len(last_a))
        group_a, group_b = np.repeat(numbers, taken_a), np.repeat(numbers, taken_b)
        written = np.empty(len(ids_a) + len(ids_b), np.int64)
        written[np.arange(len(ids_a)) + (last_b + 1 - taken_b)[group_a]] = ids_a * len(_AFTER)
        written[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = ids_b * len(_AFTER)
        ends = last_a + last_b + 1
        written[ends - taken_b] += _AFTER.index("|")
        written[ends] += _AFTER.index(";")
        cuts = np.append(0, ends + 1)[np.append(0, np.cumsum(n_groups))].tolist()
        texts = list(map(self._written.__getitem__, written.tolist()))
        self._groups += ["".join(texts[x:y])[:-1] for x, y in zip(cuts, cuts[1:], strict=False)]

        # Equal ids of a group are taken together, so a long group without a common end stays small.
        group_a, ids_a, times_a = _collapsed(group_a, ids_a, len(self._bytes_a))
        group_b, ids_b, times_b = _collapsed(group_b, ids_b, len(self._bytes_b))
        partners = np.bincount(group_b, minlength=len(numbers))
        first = np.cumsum(partners) - partners
        many = partners[group_a]
        left = np.repeat(np.arange(len(group_a)), many)
        right = first[group_a[left]] + np.arange(len(left)) - np.repeat(np.cumsum(many) - many, many)
        links = np.empty(len(left), _LINK)
        links["pair"] = ids_a[left] << 32 | ids_b[right]
        links["times"] = times_a[left] * times_b[right]
        n_links = np.bincount(stretch, taken_a * taken_b, minlength=len(new)).astype(np.int64)
        cuts = np.cumsum(np.bincount(stretch[group_a[left]], minlength=len(new))) * _LINK.itemsize
        data = links.tobytes()
        self._links += [data[x:y] for x, y in zip([0, *cuts.tolist()], cuts.tolist(), strict=False)]

        counts = np.stack([of_a, of_b, n_groups, n_links, of_a == 0], axis=1)
        self._counts = np.concatenate([self._counts, counts])
        self._again = np.append(self._again, np.zeros(len(new), bool))
        self._number |= {x: n for n, x in enumerate(new, len(self._number))}

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Of each text: counts (tokens of both, groups, links), groups, number of distinct links; and those links."""
        split = [_START.split(" " + x) if x else [] for x in texts]
        new = set().union(*split).difference(self._number)
        if len(self._number) + len(new) > _REMEMBERED:
            self._forget()
            new = set().union(*split).difference(self._number)
        known = len(self._number)
        if new:
            self._learn(list(new))
        held = [list(map(self._number.__getitem__, x)) for x in split]
        numbers = np.fromiter(chain.from_iterable(held), np.int64)
        self._again[numbers[numbers < known]] = True
        text = np.repeat(np.arange(len(texts)), [len(x) for x in held])
        counts = np.stack([np.bincount(text, x, len(texts)) for x in self._counts[numbers].T], axis=1).astype(np.int64)
        usable = counts[:, 4] == 0
        counts[~usable] = 0
        groups = [";".join(map(self._groups.__getitem__, x)) if ok else "" for x, ok in zip(held, usable.tolist(), strict=True)]

        keys, often = np.unique((text * len(self._groups) + numbers)[usable[text]], return_counts=True)
        text, numbers = keys // max(len(self._groups), 1), (keys % max(len(self._groups), 1)).tolist()
        parts = list(map(self._links.__getitem__, numbers))
        many = np.fromiter(map(len, parts), np.int64, len(parts)) // _LINK.itemsize
        links = np.frombuffer(b"".join(parts), _LINK)
        text, times = np.repeat(text, many), links["times"] * np.repeat(often, many)
        order = np.lexsort((links["pair"], text))
        text, pair, times = text[order], links["pair"][order], times[order]
        starts = np.flatnonzero(np.diff(pair, prepend=-1) | np.diff(text, prepend=-1))
        found = np.empty(len(starts), _LINK)
        found["pair"], found["times"] = pair[starts], np.add.reduceat(times, starts) if len(starts) else 0
        return counts[:, :4], groups, np.bincount(text[starts], minlength=len(texts)), found


@functools.cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner per pair of files and Python worker, kept from task to task."""
    return Aligner(byte_file, piece_file)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Aligns the tokens of ``doc_id, text`` under two vocabularies.

    Vocabulary a encodes a blank and the text; b, which adds the blank itself,
    the text. Strings of special tokens are plain text. A null or empty text, or
    one that either vocabulary changes, has no tokens. Rows of equal or null
    doc_id each give a row; other columns are ignored.

    Returns ``doc_id, n_a, n_b, n_groups, n_links``; ``groups``, written as
    ``a1,a2|b1;a3|b2,b3`` in ids; and ``links``, the distinct pairs of ids that
    share a group, with how many pairs of tokens they stand for.
    """
    ship_package(docs.sparkSession)
    names = ["n_a", "n_b", "n_groups", "n_links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_file, piece_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 400):
                rows = batch.slice(at, 400)
                counts, groups, many, links = own.align(texts_of(rows["text"]))
                pair, times = links["pair"], links["times"]
                fields = {"a": (pair >> 32).astype(np.int32), "b": (pair & 0xFFFFFFFF).astype(np.int32), "times": times.copy()}
                held = pa.StructArray.from_arrays([pa.array(x) for x in fields.values()], list(fields))
                cuts = pa.array(np.cumsum([0, *many]).astype(np.int32))
                columns = [rows["doc_id"], *(pa.array(x) for x in counts.T.copy()), pa.array(groups, pa.string()), pa.ListArray.from_arrays(cuts, held)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names, "groups", "links"])

    schema = f"doc_id bigint, {', '.join(f'{x} bigint' for x in names)}, groups string, links array<struct<a: int, b: int, times: bigint>>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def rate_links(aligned: DataFrame) -> DataFrame:
    """Adds how common each document's links are among all documents.

    A pair of ids counts the documents that hold it linked. ``count_sum`` adds
    up the counts of a document's links; ``n_best`` counts the links whose count
    is the highest of their id in vocabulary a, ties included.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    links = aligned.select("row", F.inline("links"))
    counts = stored(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs")), "linked-ids")
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    counts = counts.join(highest, "a").select("a", "b", "docs", (F.col("docs") == F.col("highest")).alias("best"))
    # Three numbers a row, so four million rows stay below 100 MB.
    rated = links.join(broadcast_if_small(stored(counts, "rated-ids"), 4_000_000), ["a", "b"])
    sums = rated.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")
    )
    return aligned.join(sums, "row", "left").drop("row", "links").na.fill(0, ["n_best", "count_sum"])
