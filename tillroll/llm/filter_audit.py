"""What each of several text filters removes, in every order of applying them.

Each text gets a bit mask of the filters it fails. What a filter removes in a
given order follows from how many documents have each mask, so the documents are
counted by mask once, and all orders are derived from these few counts.

One filter takes repeated texts. To find them, every partition counts its texts'
digests in a counting Bloom sketch, and the sketches are added up. A text with a
counter below two is surely unique and done. Only the others' digests are
shuffled to find each text's smallest id. The sketch has a fixed largest size;
where a corpus outgrows it, more texts are looked at, and the result is the same.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import ship_package, stored, texts_of

Filter = Callable[[bytes, list[bytes]], bool]

_CAPITALS = string.ascii_uppercase.encode()
#: Counters per block of the sketch, counters per text, and the most counters in all (a bit each once merged).
_BLOCK, _PROBES, _LARGEST = 1 << 16, 3, 1 << 27


def _count_of(text: bytes, letters: bytes) -> int:
    return len(text) - len(text.translate(None, letters))


def _characters(text: bytes) -> int:
    return len(text) - _count_of(text, bytes(range(0x80, 0xC0)))


#: Filters by letter: whether a text (in UTF-8) with these words fails.
TEXT_FILTERS: dict[str, Filter] = {
    "A": lambda text, words: len(words) < 100,
    "B": lambda text, words: 100 * len(set(words)) < 80 * len(words),
    "C": lambda text, words: 100 * _count_of(text, _CAPITALS) > 10 * _characters(text),
    "D": lambda text, words: _count_of(text, b"#$%&*|") > 0,
}


def failed_filters(docs: DataFrame, filters: dict[str, Filter] = TEXT_FILTERS, repeats: str = "E") -> DataFrame:
    """The filters that each document ``doc_id, text`` fails.

    ``repeats`` names the filter that takes texts which a smaller doc_id has
    too. A null text is an empty one. A row without doc_id counts as no copy,
    nor as the original of one; rows of equal doc_id aren't each other's copies.

    Returns the other columns with ``failed``: bit n is set if the text fails
    the nth filter; the repeats are the last one.
    """
    ship_package(docs.sparkSession)
    kept = [x for x in docs.columns if x not in ("text", "failed", "digest")]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed, digests = [], []
            for text in texts_of(batch["text"]):
                data = text.encode()
                words = data.split()
                failed.append(sum(fails(data, words) << n for n, fails in enumerate(filters.values())))
                digests.append(hashlib.sha256(data).digest())
            columns = [*(batch[x] for x in kept), pa.array(failed, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "failed", "digest"])

    schema = docs.select(*kept, F.lit(0).alias("failed"), F.unhex(F.lit("")).alias("digest")).schema
    found = stored(docs.select(*kept, "text").mapInArrow(profile, schema), "filter-profiles")
    maybe = stored(_possible_repeats(found.select("doc_id", "digest")), "possible-repeats")
    first = maybe.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = maybe.join(first.select("digest", F.col("first").alias("doc_id")), ["doc_id", "digest"], "left_anti").distinct()
    copies = copies.where("doc_id IS NOT NULL").select("doc_id", "digest", F.lit(1 << len(filters)).alias("copy"))
    failed = F.col("failed") + F.coalesce("copy", F.lit(0))
    return found.join(copies, ["doc_id", "digest"], "left").select(*kept, failed.alias("failed"))


def _cells(digests: pa.Array, size: int) -> np.ndarray:
    """The counters of each digest, a row each."""
    numbers = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)
    return (numbers[:, :_PROBES] % np.uint64(size)).astype(np.int64)


def _possible_repeats(digests: DataFrame) -> DataFrame:
    """The rows of ``doc_id, digest`` whose counters are all above one."""
    size = min(max(_BLOCK, 1 << (8 * digests.count()).bit_length()), _LARGEST)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, often = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            cells, counts = np.unique(_cells(batch["digest"], size), return_counts=True)
            often = np.unique(np.concatenate([often, cells[counts > 1], np.intersect1d(once, cells, assume_unique=True)]))
            once = np.union1d(once, cells)
        blocks, starts = np.unique(once // _BLOCK, return_index=True)
        marked = (once % _BLOCK * 2 + np.isin(once, often, assume_unique=True)).astype("<u4")
        parts = [x.tobytes() for x in np.split(marked, starts[1:])] if len(once) else []
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(parts, pa.binary())], ["block", "counters"])

    def add(block: pa.Table) -> pa.Table:
        total = np.zeros(_BLOCK, np.uint8)
        for part in block["counters"].to_pylist():
            cells = np.frombuffer(part, "<u4")
            total[cells >> 1] = np.minimum(total[cells >> 1] + 1 + (cells & 1), 2)
        return pa.table({"block": block["block"][:1], "repeated": pa.array([np.packbits(total > 1).tobytes()], pa.binary())})

    partial = digests.select("digest").mapInArrow(count, "block bigint, counters binary")
    merged = stored(partial.groupBy("block").applyInArrow(add, "block bigint, repeated binary"), "repeat-sketch")
    bits = np.zeros((size // _BLOCK, _BLOCK // 8), np.uint8)
    for row in merged.toLocalIterator():  # at most _LARGEST bits in all
        bits[row["block"]] = np.frombuffer(row["repeated"], np.uint8)
    sketch = digests.sparkSession.sparkContext.broadcast(bits.tobytes())

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(sketch.value, np.uint8)
        for batch in batches:
            cells = _cells(batch["digest"], size)
            yield batch.filter(pa.array((bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).all(axis=1)))

    return digests.mapInArrow(pick, digests.schema)


def audit_filters(failed: DataFrame, filters: str, part: str, marks: list[str]) -> DataFrame:
    """What each filter removes at each place of every order of ``filters``.

    ``failed`` has a row per document: a mask (see ``failed_filters``), the
    ``part`` of the corpus it is counted in, and ``marks``, true where a document
    is of a kind whose losses are of interest; null is false. An empty table
    gives no rows.

    Returns ``part``, ``filter_order`` (letters in the order they are applied),
    ``step`` from 1, and counts of documents: ``kept`` after the step, ``removed``
    by it, ``redundant`` (failing its filter, but removed before),
    ``unique_fails`` (failing no other filter), ``<mark>_lost`` (removed here) and
    ``shapley``, what the filter removes summed over all orders.
    """
    sums = [F.sum(F.col(x).cast("boolean").cast("bigint")).alias(x) for x in marks]
    counts = failed.groupBy(F.col(part).alias("part"), "failed").agg(F.count(F.lit(1)).alias("docs"), *sums).na.fill(0, marks)
    orders = list(permutations(range(len(filters))))

    def expand(rows: pa.Table) -> pa.Table:
        mask, docs = rows["failed"].to_numpy(), rows["docs"].to_numpy()
        found = []
        for order in orders:
            before = 0
            for step, n in enumerate(order, 1):
                fails, gone = (mask >> n & 1).astype(bool), mask & before != 0
                before |= 1 << n
                here = fails & ~gone
                figures = [docs[mask & before == 0], docs[here], docs[fails & gone], docs[mask == 1 << n]]
                figures += [rows[x].to_numpy()[here] for x in marks]
                found.append(["".join(filters[k] for k in order), step, *(int(x.sum()) for x in figures)])
        columns = list(zip(*found, strict=True))
        total = dict.fromkeys(filters, 0)
        for order, step, removed in zip(columns[0], columns[1], columns[3], strict=True):
            total[order[step - 1]] += removed
        columns.append([total[order[step - 1]] for order, step in zip(columns[0], columns[1], strict=True)])
        parts = pa.array([rows["part"][0].as_py()] * len(found), pa.string())
        types = [pa.string(), pa.int32(), *[pa.int64()] * (len(columns) - 2)]
        return pa.Table.from_arrays([parts, *map(pa.array, columns, types)], names)

    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *(f"{x}_lost" for x in marks), "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{x} bigint" for x in names[3:])
    return counts.groupBy("part").applyInArrow(expand, schema)
