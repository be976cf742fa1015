"""Packing documents into sequences of fixed length for training.

Documents are dealt at random into groups of bounded size. In a group, whole
sequences are cut off long documents; the rest is packed first-fit decreasing:
the longest piece first, each into the first sequence with room for it. A
tournament tree over the sequences' free room, in which every node holds the
larger of its two children, finds that sequence in log n steps. Then the
emptiest sequences are dissolved and their pieces cut to fill the gaps, so a
group wastes less than one sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import ship_package, text_encoder, texts_of

SEQUENCE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class FreeRoom:
    """A tournament tree of bins: which is the first with enough free room?"""

    def __init__(self, bins: int, room: int):
        self._leaves = 1 << max(0, bins - 1).bit_length()
        self._most = [room] * (2 * self._leaves)

    def take(self, size: int) -> int:
        """Takes ``size`` from the first bin that has it; returns the bin."""
        most, node = self._most, 1
        while node < self._leaves:
            node *= 2
            if most[node] < size:
                node += 1
        found = node - self._leaves
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def pack_lengths(lengths: list[int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Packs texts of these lengths: ``(text, start, length, sequence, offset)``.

    Every unit of each text lies in exactly one piece; a sequence's pieces lie
    without gaps from 0. No length gives no piece, and neither does length 0.
    """
    sequences: list[list[tuple[int, int, int]]] = []
    rest = []
    for text, n in enumerate(lengths):
        sequences += [[(text, start, room)] for start in range(0, n - room + 1, room)]
        if n % room:
            rest.append((text, n - n % room, n % room))
    bins: list[list[tuple[int, int, int]]] = [[] for _ in rest]
    tree = FreeRoom(len(rest), room)
    for piece in sorted(rest, key=lambda x: -x[2]):
        bins[tree.take(piece[2])].append(piece)
    filled = sorted((sum(x[2] for x in b), b) for b in bins if b)[::-1]
    keep = -(-sum(n for n, _ in filled) // room)
    loose = [piece for _, b in filled[keep:] for piece in b]
    for n, pieces in filled[:keep]:
        while loose and n < room:
            text, start, length = loose.pop()
            cut = min(length, room - n)
            pieces.append((text, start, cut))
            n += cut
            if cut < length:
                loose.append((text, start + cut, length - cut))
        sequences.append(pieces)
    packed = []
    for number, pieces in enumerate(sequences):
        offset = 0
        for text, start, length in pieces:
            packed.append((text, start, length, number, offset))
            offset += length
    return packed


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, group_tokens: int = 1 << 21
) -> DataFrame:
    """Packs ``doc_id, text`` into sequences of at most ``length`` ids.

    A document's ids are those of its text and ``end_id``; a null text is an
    empty one. Rows of equal or null doc_id are packed each on its own; other
    columns are ignored; an empty table gives no rows. A group closes at
    ``group_tokens`` ids, which bounds a task's memory (a longer document makes
    a group by itself).

    Returns one row per piece: ``start`` counts its document's ids before it,
    ``offset`` its sequence's; ``ids`` are little-endian unsigned 32-bit.
    """
    ship_package(docs.sparkSession)

    def packed(group: list[tuple[int | None, bytes]], first: int) -> pa.RecordBatch:
        pieces = pack_lengths([len(ids) // 4 for _, ids in group], length)
        text, start, size, sequence, offset = np.array(pieces, np.int64).reshape(-1, 5).T
        return pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.array([group[x][0] for x in text], pa.int64()),
                "start": start,
                "length": size,
                "doc_tokens": np.array([len(ids) // 4 for _, ids in group])[text],
                "sequence_id": sequence + first,
                "offset": offset,
                "ids": pa.array([group[x][1][4 * a : 4 * (a + n)] for x, a, n, _, _ in pieces], pa.binary()),
            }
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 33
        group, held = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                rows = batch.slice(at, 250)
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoder.encode(texts_of(rows["text"])), strict=True):
                    group.append((doc_id, ids + end))
                    held += len(ids) // 4 + 1
                if held >= group_tokens:
                    yield (out := packed(group, first))
                    first = out["sequence_id"][-1].as_py() + 1
                    group, held = [], 0
        if group:
            yield packed(group, first)

    # Dealt in turn, then ordered by a hash: groups are random, and the same if a task is repeated.
    dealt = docs.select(F.col("doc_id").cast("bigint"), "text").repartition(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return dealt.sortWithinPartitions(F.xxhash64("doc_id", "text"), "doc_id").mapInArrow(pack, SEQUENCE_SCHEMA)
