"""Stateful operators over the receipts stream.

``receipt_changes`` turns the raw feed into a change stream: whenever a
receipt's current version changes (a first version, or a correction with a
later ``loaded_at``), it emits a retraction (``sign`` -1) of the old version
and an insertion (``sign`` +1) of the new one. Exact repeats and versions
older than the current one emit nothing. Sums of ``sign`` x value over the
changes therefore always equal the same sums over the current versions,
so downstream results can be kept as additive deltas.

``arrival_flags`` marks, per stored row, whether it is the first copy of a
distinct row and whether it is a correction (its receipt already had a row
with a smaller ``loaded_at``). If an older version arrives after a newer
one, an adjustment row moves the correction mark to the right row.

Both keep their state per hash bucket of receipt ids, so each call of
their pandas functions works on many receipts at once with vectorised
operations. Rows reach them as whole numbers, and the state is those numbers
compressed, so a bucket takes little memory. The state lives in Spark's state store (use the RocksDB
provider for large feeds), and nothing is dropped for lateness.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.operators.versions import RECEIPT_COLUMNS
from tillroll.sources.schemas import RECEIPTS

# Python functions of this module run on executors; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGES = T.StructType(
    [T.StructField("sign", T.IntegerType())] + list(RECEIPTS.fields)
)
# Rows of whole numbers, packed column by column (see _packed).
_PACKED = T.StructType([T.StructField("rows", T.LongType()), T.StructField("data", T.BinaryType())])

# Receipts are grouped into this many state buckets by a hash of their id.
# A bucket's receipts are held at once, in some hundred bytes each.
DEFAULT_BUCKETS = 1024

# Stands for null among whole numbers; no id or amount is that small.
_NULL = -(2**63)


def _number(field: T.StructField) -> Column:
    """A column as whole numbers, which Python functions hold in 8 bytes each."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.DateType):
        c = F.unix_date(c)
    elif isinstance(field.dataType, T.TimestampType):
        c = F.unix_micros(c)
    elif isinstance(field.dataType, T.DecimalType):
        c = c * 10**field.dataType.scale
    return F.coalesce(c.cast("bigint"), F.lit(_NULL)).alias(field.name)


def _value(field: T.StructField) -> Column:
    """The column that ``_number`` turned into whole numbers."""
    c = F.nullif(F.col(field.name), F.lit(_NULL))
    if isinstance(field.dataType, T.DateType):
        c = F.date_from_unix_date(c.cast("int"))
    elif isinstance(field.dataType, T.TimestampType):
        c = F.timestamp_micros(c)
    elif isinstance(field.dataType, T.DecimalType):
        c = c.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-field.dataType.scale))
    return c.cast(field.dataType).alias(field.name)


def _numbers(*names: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.LongType()) for name in names])


def _packed(columns: np.ndarray) -> tuple[int, bytes]:
    """Whole numbers, one row of the array per column, as a small state value."""
    return columns.shape[1], pa.compress(np.ascontiguousarray(columns), codec="zstd", asbytes=True)


def _unpacked(state: GroupState, width: int) -> np.ndarray:
    """The ``width`` columns that the state holds, without rows at first."""
    if not state.exists:
        return np.empty((width, 0), np.int64)
    rows, data = state.get
    return np.frombuffer(pa.decompress(bytes(data), 8 * width * rows, codec="zstd"), np.int64).reshape(width, rows)


def _receipt_changes(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    names = list(RECEIPT_COLUMNS)
    current = _unpacked(state, len(names))
    rows = np.hstack([current, *(x[names].to_numpy(np.int64).T for x in batches)])
    arrived = np.arange(rows.shape[1]) >= current.shape[1]
    ids, loaded_at = rows[names.index("receipt_id")], rows[names.index("loaded_at")]
    # Each receipt's newest row comes last; a stored row comes after its copies.
    order = np.lexsort((~arrived, loaded_at, ids))
    newest = order[np.append(ids[order][1:] != ids[order][:-1], True)]
    insert = newest[arrived[newest]]
    if not len(insert):
        return
    retract = np.flatnonzero(np.isin(ids[: current.shape[1]], ids[insert]))
    state.update(_packed(rows[:, newest]))
    changes = pd.DataFrame(rows[:, np.concatenate([retract, insert])].T, columns=names)
    changes.insert(0, "sign", np.repeat([-1, 1], [len(retract), len(insert)]))
    # The caller copies the changes while this function waits, so the rest is freed before.
    del current, rows, arrived, ids, loaded_at, order, newest
    yield changes


def _latest_in_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pdf.sort_values("loaded_at", kind="stable").drop_duplicates("receipt_id", keep="last")


def receipt_changes(receipts: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Change stream of the current receipt versions (see module doc).

    Each batch of input rows first keeps only its newest row per receipt (a
    stateless map-side combine), so copies of a receipt re-sent many times
    never reach the keyed exchange in bulk, and a large file is never held
    whole. State is kept per hash bucket of
    ``receipt_id`` so that each call of the Python function handles many
    receipts at once with vectorised pandas operations; raise ``buckets``
    with the size of the feed.
    """
    bucket = F.pmod(F.xxhash64("receipt_id"), F.lit(buckets)).alias("_bucket")
    fields = [RECEIPTS[name] for name in RECEIPT_COLUMNS]
    combined = receipts.select(*map(_number, fields)).mapInPandas(_latest_in_batch, _numbers(*RECEIPT_COLUMNS))
    return (
        combined.select(bucket, *RECEIPT_COLUMNS)
        .groupBy("_bucket")
        .applyInPandasWithState(
            _receipt_changes, _numbers("sign", *RECEIPT_COLUMNS), _PACKED, "append", GroupStateTimeout.NoTimeout
        )
        .select(*map(_value, CHANGES))
    )


ARRIVALS = T.StructType(
    [
        T.StructField("receipt_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("rows", T.IntegerType()),
        T.StructField("late", T.IntegerType()),
        T.StructField("distinct_rows", T.IntegerType()),
        T.StructField("corrections", T.IntegerType()),
    ]
)
_ARRIVAL_COLUMNS = [f.name for f in ARRIVALS.fields]
_LOAD_COLUMNS = ["receipt_id", "loaded_at", "rows", "late"]


def _arrival_flags(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen = _unpacked(state, 2)
    loads = np.hstack([np.vstack([seen, np.zeros_like(seen)]), *(x[_LOAD_COLUMNS].to_numpy(np.int64).T for x in batches)])
    arrived = np.arange(loads.shape[1]) >= seen.shape[1]
    # Equal loads stand together, a stored one first, and a receipt's loads in the order of their time.
    order = np.lexsort((arrived, loads[1], loads[0]))
    loads, arrived = loads[:, order], arrived[order]
    start = np.flatnonzero(np.append(True, (loads[:2, 1:] != loads[:2, :-1]).any(axis=0)))
    ids, loaded_at = loads[:2, start]
    rows, late = np.add.reduceat(loads[2:], start, axis=1)
    is_new = arrived[start]
    first = np.append(True, ids[1:] != ids[:-1])
    # A former first version that an older arrival displaced is a correction.
    known = np.flatnonzero(~is_new)
    former = known[np.append(True, ids[known][1:] != ids[known][:-1])[: len(known)]]
    displaced = np.zeros(len(ids), bool)
    displaced[former] = ~first[former]
    state.update(_packed(np.stack([ids, loaded_at])))
    flags = np.stack([ids, loaded_at, rows, late, is_new, (is_new & ~first) | displaced])[:, (rows > 0) | displaced]
    del seen, loads, arrived, order, start, ids, loaded_at, rows, late
    yield pd.DataFrame(flags.T, columns=_ARRIVAL_COLUMNS)


def _loads_in_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        pdf = pdf.assign(late=pdf["late"].astype("int64"))
        yield pdf.groupby(["receipt_id", "loaded_at"], as_index=False).agg(
            rows=("late", "size"), late=("late", "sum")
        )


def arrival_flags(receipts: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per receipt and load instant: rows, late rows, new distinct rows and
    corrections (see module doc). ``receipts`` needs a boolean ``late``.

    Each batch of input rows is first counted per (receipt, load instant),
    a stateless map-side combine, so copies never reach the keyed exchange
    in bulk; state is kept per hash bucket of receipt ids."""
    bucket = F.pmod(F.xxhash64("receipt_id"), F.lit(buckets)).alias("_bucket")
    loads = receipts.select(_number(RECEIPTS["receipt_id"]), _number(RECEIPTS["loaded_at"]), "late")
    counted = loads.mapInPandas(_loads_in_batch, _numbers("receipt_id", "loaded_at", "rows", "late"))
    return (
        counted.select(bucket, "receipt_id", "loaded_at", "rows", "late")
        .groupBy("_bucket")
        .applyInPandasWithState(
            _arrival_flags, _numbers(*_ARRIVAL_COLUMNS), _PACKED, "append", GroupStateTimeout.NoTimeout
        )
        .select(*map(_value, ARRIVALS))
    )
