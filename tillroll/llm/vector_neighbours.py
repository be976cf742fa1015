"""Groups of near-equal vectors, found with spherical-cap filters.

A filter is a direction; a vector passes it if their inner product exceeds a
limit. Close vectors pass many of the same filters, others hardly any. The
directions are a product code: every pair of one random codeword for the first
half of the dimensions and one for the second. Sorting a vector's products with
the second half's codewords lists all directions it passes, without trying them
all. Vectors meet in the filters they pass, and their exact cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import ship_package, stored
from tillroll.llm.similar_sets import components

#: Vectors of one filter that a task compares at once.
BLOCK = 2000


@cache
def product_code(dimensions: int, words: int, share: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Codewords for each half, and the limit that ``share`` of random directions exceed."""
    random = np.random.default_rng(dimensions)
    half = dimensions // 2
    codes = []
    for n in (half, dimensions - half):
        code = random.standard_normal((words, n))
        codes.append(code / np.linalg.norm(code, axis=1, keepdims=True).clip(1e-12))
    vectors = random.standard_normal((4000, dimensions))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    one, two = vectors[:, :half] @ codes[0].T, vectors[:, half:] @ codes[1].T
    chosen = random.integers(0, words, (2, 4000, 50))
    products = np.take_along_axis(one, chosen[0], 1) + np.take_along_axis(two, chosen[1], 1)
    return codes[0], codes[1], float(np.quantile(products, 1 - share))


def passed_filters(vectors: np.ndarray, words: int, share: float) -> list[np.ndarray]:
    """For each unit vector, the numbers of the filters that it passes, ascending.

    Its best filter is always among them.
    """
    one, two, limit = product_code(vectors.shape[1], words, share)
    half = one.shape[1]
    firsts, seconds = vectors[:, :half] @ one.T, vectors[:, half:] @ two.T
    out = []
    for first, second in zip(firsts, seconds, strict=True):
        order = np.argsort(-second)
        n = np.searchsorted(-second[order], first - limit, "right")
        n[first.argmax()] = max(n[first.argmax()], 1)
        starts = np.repeat(np.cumsum(n) - n, n)
        out.append(np.sort(np.repeat(np.arange(words), n) * words + order[np.arange(n.sum()) - starts]))
    return out


def _linked(table: pa.Table, min_cosine: float) -> pa.Table:
    """Links among the vectors of one filter, or between two blocks of them.

    A pair counts in the lowest filter that both vectors pass. ``root`` connects
    what is linked here.
    """
    n, number = table.num_rows, table["filter"][0].as_py()
    vectors = np.array(table["vector"].combine_chunks().flatten()).reshape(n, -1)
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    link = vectors @ vectors.T >= min_cosine
    np.fill_diagonal(link, False)
    if table["low"][0].as_py() != table["high"][0].as_py():
        own = table["own"].to_numpy()
        link &= own[:, None] != own
    rows = np.flatnonzero(link.any(axis=1))
    link, ids, copies = link[np.ix_(rows, rows)], ids[rows], copies[rows]
    passed = table["filters"].take(pa.array(rows)).combine_chunks()
    of, filters = np.array(passed.value_parent_indices()), np.array(passed.flatten())
    lower = filters < number
    names, columns = np.unique(filters[lower], return_inverse=True)
    holds = np.zeros((len(rows), len(names)), np.float32)
    holds[of[lower], columns] = 1
    counts = (link & (holds @ holds.T == 0)) @ copies
    roots, before = ids.copy(), None
    while before is None or (roots != before).any():
        before = roots
        roots = np.minimum(roots, np.where(link, roots, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
    return pa.table({"id": ids, "links": pa.array(counts, pa.int64()), "root": roots})


def near_vectors(vectors: DataFrame, min_cosine: float = 0.95, lists: int = 50, bucket: int = 100) -> DataFrame:
    """Links ``vec_id, embedding`` whose cosine in double precision is at least ``min_cosine``.

    Filters are chosen so that a vector passes about ``lists`` of them and about
    ``bucket`` vectors pass each. Vectors that are null, empty, zero or hold null
    or non-finite components link with nothing; vectors of different lengths
    neither. Equal vectors are compared once and counted each. Other columns are
    ignored; rows of equal vec_id each give a row.

    Returns ``vec_id, n_links`` (other vectors linked directly), ``component_id``
    (the smallest vec_id that can be reached) and ``kept``: whether that is its own.
    """
    ship_package(vectors.sparkSession)
    valid = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"), valid.alias("valid")
    )
    rows = rows.withColumn("equal", F.when(F.col("valid"), F.xxhash64("vector")))
    sizes = rows.where("valid").groupBy("equal").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    sizes = stored(sizes, "equal-vectors")
    n = sizes.count()
    share = min(0.25, bucket / max(n, 1))
    words = max(4, int(np.ceil(np.sqrt(lists / share))))

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lengths = np.array(whole["vector"].value_lengths())
            for length in np.unique(lengths):
                same = whole.filter(pa.array(lengths == length))
                for at in range(0, same.num_rows, 1000):
                    batch = same.slice(at, 1000)
                    found = np.array(batch["vector"].flatten()).reshape(-1, length)
                    found = found / np.abs(found).max(axis=1, keepdims=True)
                    found /= np.linalg.norm(found, axis=1, keepdims=True)
                    passed = passed_filters(np.pad(found, ((0, 0), (0, max(0, 2 - length)))), words, share)
                    # Other lengths have filters of their own.
                    passed = [x + int(length) * words**2 for x in passed]
                    unit = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * length), found.reshape(-1))
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"], batch["copies"], unit, pa.array(passed, pa.list_(pa.int64()))],
                        ["id", "copies", "vector", "filters"],
                    )

    distinct = rows.where("valid").join(sizes, (rows["equal"] == sizes["equal"]) & (rows["vec_id"] == sizes["id"]))
    distinct = distinct.dropDuplicates(["id"]).select("id", "copies", "vector")
    coded = stored(
        distinct.mapInArrow(filtered, "id bigint, copies bigint, vector array<double>, filters array<bigint>"), "filtered-vectors"
    )
    # A filter that many pass is split into blocks; every two blocks meet in a task.
    passing = coded.select(F.explode("filters").alias("filter")).groupBy("filter").count().where("count > 1")
    passing = stored(passing.select("filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "filter-sizes")
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = (
        coded.withColumn("filter", F.explode("filters"))
        .join(passing, "filter")
        .select("*", own.alias("own"), other.alias("other"))
        .select("filter", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "copies", "vector", "filters")
    )
    found = stored(
        met.groupBy("filter", "low", "high").applyInArrow(lambda x: _linked(x, min_cosine), "id bigint, links bigint, root bigint"),
        "vector-links",
    )
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = sizes.join(links, "id", "left").join(groups, "id", "left")
    result = result.select("equal", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return (
        rows.select("vec_id", "equal")
        .join(result, "equal", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
