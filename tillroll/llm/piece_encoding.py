"""Subword encoding with merge-type SentencePiece vocabularies.

The agenda: a word starts as single characters. Every two neighbours whose
joined string is a piece wait in a priority queue, best score first, leftmost
among equals. The best pair is joined, the pairs with its new neighbours are
added, and pairs whose parts have changed meanwhile are skipped. What is no
piece in the end is spelled in bytes.

No piece has the word mark after another character, so words are encoded apart
and each distinct word once. The sentencepiece library encodes the new words of
every Arrow batch too; where it differs, its ids are taken and counted.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import ship_package, texts_of

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
_REMEMBERED = 1_200_000


class PieceEncoder:
    """Encodes and decodes texts with one model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = library = SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only merge-type vocabularies that leave the text as it is are supported")
        self._prefix = MARK if rules.add_dummy_prefix else ""
        plain = [(i, x) for i, x in enumerate(model.pieces) if x.type == 1]
        if any(re.search(f"[^{MARK}]{MARK}", x.piece) for _, x in plain):
            raise ValueError("pieces that reach over the start of a word are not supported")
        self._ids = {x.piece: i for i, x in plain}
        self._costs = {x.piece: -x.score for _, x in plain}
        self._bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """The ids of one word, by the agenda."""
        costs, parts = self._costs, list(word)
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = []
        for left in range(n - 1):
            joined = parts[left] + parts[left + 1]
            if joined in costs:
                agenda.append((costs[joined], left, left + 1, joined))
        heapify(agenda)
        while agenda:
            _, left, right, joined = heappop(agenda)
            if not parts[left] or not parts[right] or len(parts[left]) + len(parts[right]) != len(joined):
                continue
            parts[left], parts[right] = joined, ""
            after[left] = end = after[right]
            if end < n:
                before[end] = left
                longer = joined + parts[end]
                if longer in costs:
                    heappush(agenda, (costs[longer], left, end, longer))
            if (start := before[left]) >= 0:
                longer = parts[start] + joined
                if longer in costs:
                    heappush(agenda, (costs[longer], start, left, longer))
        ids = []
        for part in parts:
            if part in self._ids:
                ids.append(self._ids[part])
            elif part:
                ids += [self._bytes[b] for b in part.encode()]
        return ids

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[int]]:
        """Each text's ids, and how many of its new words the library encoded otherwise."""
        split = [_WORD.findall(self._prefix + x.replace(" ", MARK)) if x else [] for x in texts]
        new = set().union(*split).difference(self._known)
        if len(self._known) + len(new) > _REMEMBERED:
            self._known.clear()
            new = set().union(*split)
        checkable = [x for x in new if x.startswith(self._prefix) and len(x) > 1]
        plain = [x.removeprefix(self._prefix).replace(MARK, " ") for x in checkable]
        right = dict(zip(checkable, self.library.encode(plain, num_threads=1), strict=True))
        differing = set()
        for word in new:
            ids = self.merge(word)
            if right.get(word, ids) != ids:
                differing.add(word)
                ids = right[word]
            self._known[word] = np.array(ids, "<i4").tobytes()
        known = self._known.__getitem__
        ids = [np.frombuffer(b"".join(map(known, x)), "<i4") for x in split]
        return ids, [len(differing.intersection(x)) if differing else 0 for x in split]


@functools.cache
def piece_encoder(model_file: str) -> PieceEncoder:
    """One encoder per file and Python worker, kept from task to task."""
    return PieceEncoder(model_file)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Encodes ``doc_id, text`` with an end id, and decodes the ids again.

    A null text is an empty one: its only id is the end id. Rows of equal or
    null doc_id each give a row; other columns are ignored.

    Returns ``doc_id, ids, decoded, n_corrected``; the last counts the words
    for which the library's ids were taken, 0 if all agree.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        end = np.array([encoder.library.eos_id()], "<i4")
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                found, corrected = encoder.encode(texts_of(rows["text"]))
                ids = [np.concatenate([x, end]) for x in found]
                cuts = np.cumsum([0, *map(len, ids)]).astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(ids))),
                        pa.array(encoder.library.decode([x.tolist() for x in ids], num_threads=1), pa.string()),
                        pa.array(corrected, pa.int64()),
                    ],
                    ["doc_id", "ids", "decoded", "n_corrected"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, ids array<int>, decoded string, n_corrected bigint"
    )
