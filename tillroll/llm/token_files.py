"""Token ids in bit-packed binary files, in document order.

Every id takes as many bits as the largest id of the vocabulary needs. 64 ids
fill ``bits`` 64-bit words exactly, so numpy packs and unpacks them by columns,
and blocks of ids start on whole bytes: any range of ids can be read alone.

A file, all numbers little-endian:

    blocks          packed ids, ``BLOCK`` each, the last one padded with zeros
    block offsets   int64 each
    doc_ids         int64 each, then one byte each: 1 where the id is null
    ends            int64 each: ids up to and with that document
    trailer         ``TRAILER``: magic, bits, ids per block, numbers of blocks,
                    ids and documents
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import open_folder, ship_package, stored, text_encoder, texts_of

BLOCK = 1 << 16
TRAILER = struct.Struct("<8sqqqqq")
MAGIC = b"idbits01"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each, in whole groups of 64 ids."""
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(lanes), bits), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """The ids of ``pack``, with the zeros that fill the last group."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    lanes = np.empty((len(words), 64), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        lanes[:, lane] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            lanes[:, lane] |= words[:, word + 1] << np.uint64(64 - shift)
    return (lanes & np.uint64((1 << bits) - 1)).astype("<u4").reshape(-1)


class TokenFileWriter:
    """Writes documents one after another; memory holds one block of ids."""

    def __init__(self, sink, bits: int):
        self._sink, self._bits, self._waiting = sink, bits, []
        self._held = self._at = self.n_ids = 0
        self._offsets: list[int] = []
        self._doc_ids: list[int | None] = []
        self._ends: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._held += len(ids)
        self.n_ids += len(ids)
        self._doc_ids.append(doc_id)
        self._ends.append(self.n_ids)
        if self._held >= BLOCK:
            self._flush(self._held // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate([*self._waiting, np.empty(0, np.uint32)])
        for start in range(0, n, BLOCK):
            block = pack(ids[start : min(start + BLOCK, n)], self._bits)
            self._offsets.append(self._at)
            self._at += len(block)
            self._sink.write(block)
        self._waiting, self._held = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self._flush(self._held)
        self._sink.write(np.array(self._offsets, "<i8").tobytes())
        self._sink.write(np.array([x or 0 for x in self._doc_ids], "<i8").tobytes())
        self._sink.write(np.array([x is None for x in self._doc_ids], "u1").tobytes())
        self._sink.write(np.array(self._ends, "<i8").tobytes())
        self._sink.write(TRAILER.pack(MAGIC, self._bits, BLOCK, len(self._offsets), self.n_ids, len(self._ends)))


class TokenFile:
    """Random access to the documents and ids of one file."""

    def __init__(self, source):
        self._source = source
        end = source.size() - TRAILER.size
        magic, self.bits, self._block, n_blocks, self.n_ids, n_docs = TRAILER.unpack(self._at(end, TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a token file, or cut short")
        table = end - 8 * n_blocks - 17 * n_docs
        self._offsets = np.append(np.frombuffer(self._at(table, 8 * n_blocks), "<i8"), table)
        docs = self._at(end - 17 * n_docs, 17 * n_docs)
        null = np.frombuffer(docs, "u1", n_docs, 8 * n_docs).astype(bool)
        self.doc_ids = pa.array(np.frombuffer(docs, "<i8", n_docs), pa.int64(), mask=null)
        self.ends = np.frombuffer(docs, "<i8", n_docs, 9 * n_docs)

    def _at(self, start: int, n: int) -> bytes:
        self._source.seek(start)
        return self._source.read(n)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``; reads only the blocks that hold them."""
        if start >= stop:
            return np.empty(0, "<u4")
        first, last = start // self._block, (stop - 1) // self._block
        at = int(self._offsets[first])
        found = unpack(self._at(at, int(self._offsets[last + 1]) - at), self.bits)
        return found[start - first * self._block : stop - first * self._block]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encodes ``doc_id, text`` and writes the ids in ascending order of doc_id.

    Each text's ids are followed by ``end_id``. A null text is an empty one; a
    null doc_id comes first; rows of equal doc_id all stay, in the order of a
    hash of their text. Other columns are ignored, and an empty table gives no
    file. ``folder`` must be open to all executors. A task writes under a name
    of its own and renames the finished file, so a repeated task leaves one.

    Returns one row per file in order: ``part, file, n_ids``.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        bits = max(encoder.size - 1, end_id).bit_length()
        system, path = open_folder(folder)
        system.create_dir(path)
        name, own = f"ids-{part:06d}.bin", f"{path}/_writing-{uuid.uuid4().hex}"
        writer, end = None, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                if writer is None:
                    sink = system.open_output_stream(own)
                    writer = TokenFileWriter(sink, bits)
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoder.encode(texts_of(rows["text"])), strict=True):
                    writer.add(doc_id, np.frombuffer(ids + end, "<u4"))
        if writer is not None:
            writer.close()
            sink.close()
            system.move(own, f"{path}/{name}")
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_ids": [writer.n_ids]})

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie")).repartitionByRange(
        "doc_id", "tie"
    )
    files = ordered.sortWithinPartitions("doc_id", "tie").mapInArrow(write, "part bigint, file string, n_ids bigint")
    return stored(files, "token-file-list").orderBy("part")


def read_token_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """The documents in the files that ``write_token_files`` listed.

    Returns ``doc_id, start, n_tokens, ids``: ``start`` counts the ids of all
    documents before, ``ids`` holds little-endian unsigned 32-bit integers.
    """
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(f"{path}/{row['file']}") as source:
                held = TokenFile(source)
                starts = np.concatenate([[0], held.ends[:-1]])
                at = 0
                while at < len(starts):  # about a million ids at a time
                    to = max(at + 1, int(np.searchsorted(held.ends, starts[at] + (1 << 20), "right")))
                    ids = held.ids(int(starts[at]), int(held.ends[to - 1]))
                    cuts = np.concatenate([starts[at:to], held.ends[to - 1 : to]]) - starts[at]
                    yield pa.RecordBatch.from_arrays(
                        [
                            held.doc_ids[at:to],
                            pa.array(starts[at:to] + row["before"]),
                            pa.array(np.diff(cuts)),
                            pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer((4 * cuts).astype("<i4")), pa.py_buffer(ids)]),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    at = to

    # One row per file: a list no longer than the folder's own.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(tasks, "part").mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
