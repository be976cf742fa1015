"""Probability of a text, summed over all its segmentations.

A word can be cut into pieces of an existing subword vocabulary in many ways.
They form a lattice: an arc per piece, weighted by the piece's probability. The
forward recursion adds up all paths in log space. A word that the training
texts hold has one more arc, which spans it, weighted by its own count.

The pieces' probabilities start from the vocabulary's own scores (its order of
merit) and are fitted to the distinct training words by expected counts. A text
is a row of words and an end; its probability is the product of theirs.

Words are counted and scored once per block of documents, not per document.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import ship_package, stored, texts_of

MARK = "▁"
STOP = -1
#: Rows whose words are scored together; the work on each length of words has a fixed cost.
TOGETHER = 50_000
SHORT = 64
SECTION = 4096
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """Log probabilities of a vocabulary's pieces, and sums over segmentations.

    ``first`` and ``further`` number the pieces that begin and continue a word;
    the empty first piece begins a word without a letter, ``STOP`` ends it.
    Words of up to ``SHORT`` bytes are worked on together, by length. Longer ones
    are worked on alone, ``SECTION`` starts at a time: the sums at places that
    pieces from there still reach are carried on.
    """

    def __init__(self, first: dict[bytes, int], further: dict[bytes, int], weights: np.ndarray):
        starts = np.zeros(len(weights), bool)
        starts[list(first.values())] = True
        self.log = np.log(weights) - np.where(starts, np.log(weights[starts].sum()), np.log(weights[~starts].sum()))
        self._empty = first[b""]
        self._longest = max(map(len, [*first, *further]))
        keys = [(piece, number, seed) for seed, of in ((1, first), (0, further)) for piece, number in of.items() if piece]
        self._index = pd.Index(np.array([_key(piece, seed) for piece, _, seed in keys], np.uint64))
        self._numbers = np.array([number for _, number, _ in keys] + [-1])

    def _arcs(self, letters: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``start, end, words, pieces`` for words of one length, a column each; starts ascend.

        Start -1 is before the first piece.
        """
        n, words = letters.shape
        yield -1, 0, np.arange(words), np.full(words, self._empty)
        for start in range(-1, n):
            key = np.full(words, 1 if start < 0 else 0, np.uint64)
            for end in range(max(start, 0) + 1, min(n, max(start, 0) + self._longest) + 1):
                key = key * _FACTOR + letters[end - 1] + np.uint64(2)
                found = self._numbers[self._index.get_indexer(key)]
                hit = np.flatnonzero(found >= 0)
                if len(hit):
                    yield start, end, hit, found[hit]

    def _by_length(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of the short words of one length, and their letters, a column each."""
        groups: dict[int, list[int]] = defaultdict(list)
        for number, word in enumerate(words):
            if 0 < len(word) <= SHORT:
                groups[len(word)].append(number)
        for n, numbers in groups.items():
            letters = np.frombuffer(b"".join(words[x] for x in numbers), "u1").reshape(-1, n).T.astype(np.uint64)
            yield np.array(numbers), letters

    def _forward(self, arcs: list, shape: tuple[int, int]) -> np.ndarray:
        sums = np.full((shape[0] + 1, shape[1]), -np.inf)
        for start, end, words, pieces in arcs:
            coming = self.log[pieces] + (sums[start, words] if start >= 0 else 0)
            sums[end, words] = np.logaddexp(sums[end, words], coming)
        return sums

    def _pieces(self, word: bytes, at: int, starts: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The pieces from each start on, a column per length from 1, and their logarithms; -1 is none."""
        letters = np.full(starts + self._longest, 256, np.uint64)  # past the word's end no piece matches
        own = np.frombuffer(word, "u1", min(len(letters), len(word) - at), at)
        letters[: len(own)] = own
        key, pieces = np.full(starts, seed, np.uint64), np.empty((starts, self._longest), np.int64)
        for k in range(self._longest):
            key = key * _FACTOR + letters[k : k + starts] + np.uint64(2)
            pieces[:, k] = self._numbers[self._index.get_indexer(key)]
        return pieces, np.where(pieces >= 0, self.log[pieces], -np.inf)

    def _section_sums(self, logs: np.ndarray, coming: np.ndarray) -> np.ndarray:
        """Sums from a section's first start to the last place that its pieces reach."""
        sums = np.concatenate([coming, np.full(len(logs), -np.inf)])
        for start, row in enumerate(logs):
            ahead = sums[start + 1 : start + 1 + self._longest]
            np.logaddexp(ahead, sums[start] + row, out=ahead)
        return sums

    def _begun(self, word: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First pieces of a long word by length from 0, and their logarithms."""
        pieces, logs = self._pieces(word, 0, 1, seed=1)
        return np.append(self._empty, pieces[0]), np.append(self.log[self._empty], logs[0])

    def _long_sum(self, word: bytes) -> float:
        sums = self._begun(word)[1]
        for at in range(0, len(word), SECTION):
            starts = min(SECTION, len(word) - at)
            sums = self._section_sums(self._pieces(word, at, starts)[1], sums)[starts:]
        return sums[0]

    def _add_long_counts(self, word: bytes, counts: np.ndarray) -> None:
        """Adds a long word's expected pieces; sums within a section are made again on the way back."""
        begun, coming = self._begun(word)
        sections = [(at, min(SECTION, len(word) - at)) for at in range(0, len(word), SECTION)]
        carried = [coming]
        for at, starts in sections:
            carried.append(self._section_sums(self._pieces(word, at, starts)[1], carried[-1])[starts:])
        total = carried.pop()[0]
        leaving = np.append(0.0, np.full(self._longest, -np.inf))
        for (at, starts), before in zip(reversed(sections), reversed(carried), strict=True):
            pieces, logs = self._pieces(word, at, starts)
            sums = self._section_sums(logs, before)[:starts]
            leaving = np.concatenate([np.full(starts, -np.inf), leaving])
            for start in range(starts - 1, -1, -1):
                logs[start] += leaving[start + 1 : start + 1 + self._longest]
                leaving[start] = np.logaddexp.reduce(logs[start])
            used = pieces >= 0
            counts += np.bincount(pieces[used], np.exp(logs + sums[:, None] - total)[used], len(counts))
            leaving = leaving[: self._longest + 1]
        used = begun >= 0
        counts += np.bincount(begun[used], np.exp(coming + leaving - total)[used], len(counts))

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithms of the words' probabilities over all segmentations."""
        out = np.full(len(words), self.log[STOP])
        for numbers, letters in self._by_length(words):
            out[numbers] += self._forward(self._arcs(letters), letters.shape)[-1]
        for number, word in enumerate(words):
            if len(word) > SHORT:
                out[number] += self._long_sum(word)
        return out

    def expected_counts(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in all segmentations of the words."""
        counts = np.zeros(len(self.log))
        counts[STOP] = len(words)
        for _, letters in self._by_length(words):
            arcs = list(self._arcs(letters))
            sums = self._forward(arcs, letters.shape)
            leaving = np.full(sums.shape, -np.inf)
            leaving[-1] = 0
            for start, end, at, pieces in reversed(arcs):
                going = self.log[pieces] + leaving[end, at]
                before = sums[start, at] if start >= 0 else 0
                counts += np.bincount(pieces, np.exp(before + going - sums[-1, at]), len(counts))
                if start >= 0:
                    leaving[start, at] = np.logaddexp(leaving[start, at], going)
        for word in words:
            if len(word) > SHORT:
                self._add_long_counts(word, counts)
        return counts


def _key(piece: bytes, seed: int) -> int:
    key = seed
    for letter in piece:
        key = (key * int(_FACTOR) + letter + 2) % 2**64
    return key


def vocabulary(model_file: str) -> tuple[dict[bytes, int], dict[bytes, int], np.ndarray]:
    """First and further pieces of a sentencepiece model, and weights from its scores.

    Its scores are orders of merit, so a piece weighs as one over its place.
    Single bytes that the vocabulary lacks are added with little weight.
    """
    from sentencepiece import sentencepiece_model_pb2

    with open(model_file, "rb") as file:
        pieces = sentencepiece_model_pb2.ModelProto.FromString(file.read()).pieces
    first, further, weights = {b"": 0}, {}, [1e-3]
    for piece in pieces:
        if piece.type == 6:  # a single byte
            of, key = further, bytes([int(piece.piece[3:5], 16)])
        elif piece.type == 1 and MARK not in piece.piece[1:]:
            of, key = first if piece.piece[0] == MARK else further, piece.piece.removeprefix(MARK).encode()
        else:
            continue
        if key not in of:
            of[key] = len(weights)
            weights.append(1 / (1000 - piece.score))
    for letter in (bytes([x]) for x in range(256)):
        if letter not in further:
            further[letter] = len(weights)
            weights.append(1e-5)
    return first, further, np.array([*weights, 0.3])  # the last one is STOP


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= TOGETHER:
            yield pa.concat_batches(held)
            held, rows = [], 0
    if held:
        yield pa.concat_batches(held)


def fit_lattice(words: DataFrame, model_file: str, rounds: int = 2) -> Lattice:
    """Fits piece probabilities to a table of distinct words (binary column ``word``).

    What reaches the driver is one number per piece of the vocabulary.
    """
    first, further, weights = vocabulary(model_file)
    for _ in range(rounds):
        lattice = Lattice(first, further, weights)

        def expected(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            counts = sum(lattice.expected_counts(batch["word"].to_pylist()) for batch in _together(batches))
            if np.ndim(counts):
                yield pa.RecordBatch.from_pydict({"piece": np.arange(len(counts)), "n": counts})

        found = words.select("word").mapInArrow(expected, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        weights = np.full(len(weights), 0.01)
        for row in found.collect():
            weights[row.piece] += row.n
    return Lattice(first, further, weights)


def score_documents(docs: DataFrame, model_file: str, block_bytes: int = 16 << 20) -> DataFrame:
    """Scores ``doc_id, text`` under word counts and under the lattice.

    Documents whose crc32 of the doc_id as text leaves 1 when divided by 5 are
    held out; the others train. A-Z are lower-cased; words are separated by
    blanks, tabs and line ends; each text ends in one more token. A null text
    has only that; a null doc_id trains. Each row is scored for itself, also
    among equal doc_ids. With no training text at all, the lattice alone scores.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``, the scores as base-10 logarithms.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    blocks = size // block_bytes + 1
    own = F.col("doc_id").cast("bigint")
    held_out = F.crc32(F.coalesce(own.cast("string"), F.lit("")).cast("binary")) % 5 == 1
    block = F.pmod(F.xxhash64(own, F.xxhash64("text")), F.lit(blocks))
    dealt = docs.select(own.alias("doc_id"), "text", held_out.alias("held_out"), block.alias("block"))

    def block_words(table: pa.Table) -> pa.Table:
        train, other = Counter(), set()
        for text, out in zip(texts_of(table["text"]), table["held_out"].to_pylist(), strict=True):
            words = text.encode().lower().split()
            other.update(words) if out else train.update(words)
        rest = other.difference(train)
        n = pa.array([*train.values(), *[0] * len(rest)], pa.int64())
        words = pa.array([*train, *rest], pa.binary())
        return pa.table({"block": pa.repeat(table["block"][0], len(n)), "word": words, "n": n})

    by_word = Window.partitionBy("word")
    found = dealt.groupBy("block").applyInArrow(block_words, "block bigint, word binary, n bigint")
    words = stored(
        found.select(
            "block",
            "word",
            F.sum("n").over(by_word).alias("n"),
            (F.row_number().over(by_word.orderBy("block")) == 1).alias("is_first"),
        ),
        "block-words",
    )
    distinct = words.where("is_first AND n > 0")
    totals = distinct.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
        F.count(F.lit(1)).alias("types"),
        F.count(F.when(F.col("n") == 1, 1)).alias("once"),
        F.count(F.when(F.col("n") == 2, 1)).alias("twice"),
    ).first()
    ends = docs.where(~held_out).count()
    tokens, types = totals.tokens + ends, totals.types + (ends > 0)
    lattice = fit_lattice(distinct, model_file)
    # What each count gives up for words that the training texts lack.
    discount = (totals.once + 0.5) / (totals.once + 2 * totals.twice + 1)
    spare = math.log(discount * totals.types / tokens) if totals.types else 0.0

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _together(batches):
            n = batch["n"].to_numpy()
            each = batch["word"].dictionary_encode()  # a word's rows come together, one for each block
            scores = spare + lattice.log_probabilities(each.dictionary.to_pylist())[each.indices.to_numpy()]
            known = n > 0
            scores[known] = np.logaddexp(scores[known], np.log((n[known] - discount) / tokens))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores / math.log(10))], ["block", "word", "n", "score"]
            )

    smoothing = math.log10(tokens + 0.5 * (types + 1))
    end_score = math.log10((ends - discount) / tokens) if ends else 0.0

    def score_block(table: pa.Table, known: pa.Table) -> pa.Table:
        place = {word: i for i, word in enumerate(known["word"].to_pylist())}
        counts = np.append(known["n"].to_numpy(), ends)
        scores = np.append(known["score"].to_numpy(), end_score)
        base = np.log10(counts + 0.5) - smoothing
        rows = []
        for text in texts_of(table["text"]):
            at = np.array([*map(place.__getitem__, text.encode().lower().split()), len(place)], np.int64)
            rows.append((len(at), np.count_nonzero(counts[at]), base[at].sum(), scores[at].sum()))
        n_tokens, n_known, base_score, score = zip(*rows, strict=True)
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "held_out": table["held_out"],
                "n_tokens": pa.array(n_tokens, pa.int64()),
                "n_known": pa.array(n_known, pa.int64()),
                "train_tokens": pa.repeat(pa.scalar(tokens, pa.int64()), len(rows)),
                "base_score": pa.array(base_score, pa.float64()),
                "score": pa.array(score, pa.float64()),
            }
        )

    scored = words.select("block", "word", "n").mapInArrow(score_words, "block bigint, word binary, n bigint, score double")
    return (
        dealt.groupBy("block")
        .cogroup(scored.groupBy("block"))
        .applyInArrow(
            score_block,
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        )
    )
