import datetime as dt
import pickle
import tracemalloc
from decimal import Decimal as D

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tillroll.operators.versions import current_receipts
from tillroll.plans import reports
from tillroll.sources import schemas
from tillroll.streaming import day_table, feed
from tillroll.streaming import jobs as S

T0 = dt.datetime(2024, 3, 2, 1, 0, 0)
DAY = dt.date(2024, 3, 1)


def _rows():
    later = T0 + dt.timedelta(hours=5)
    return [
        [  # first arrival: a correction before its original, a re-sent row
            (1, DAY, 1, 1, 1, 2, D("20.00"), later),
            (2, DAY, 1, 2, None, 1, None, T0),
            (2, DAY, 1, 2, None, 1, None, T0),
            (3, DAY, 2, 1, 1, 1, D("7.00"), T0),
        ],
        [  # second arrival: the original of receipt 1, and a move of receipt 3
            (1, DAY, 1, 1, 1, 1, D("10.00"), T0),
            (3, DAY + dt.timedelta(days=1), 2, 9, 1, 1, D("8.00"), later),
        ],
    ]


def _run(spark, tmp_path, build):
    landing, run = str(tmp_path / "landing"), str(tmp_path / "run")
    for part in _rows():
        spark.createDataFrame(part, schemas.RECEIPTS).coalesce(1).write.mode("append").parquet(landing)
        stream, sink = build(S.read_receipts_stream(spark, landing), run)
        S.run(stream, sink, f"{run}/checkpoint")
    return run


def _all(spark):
    return spark.createDataFrame([r for part in _rows() for r in part], schemas.RECEIPTS)


def test_store_day_revenue_follows_corrections(spark, tmp_path):
    run = _run(spark, tmp_path, lambda st, run: S.store_day_revenue_stream(st, f"{run}/days"))
    got = {(r.store_id, r.sale_date): (r.revenue, r.lines) for r in S.read_store_day_totals(spark, f"{run}/days").collect()}
    assert got == {
        (1, DAY): (D("20.00"), 2),
        (2, DAY + dt.timedelta(days=1)): (D("8.00"), 1),
    }


def _days(spark, path):
    return sorted(map(tuple, S.read_store_day_totals(spark, path).collect()))


def test_folding_batches_changes_nothing_that_is_read(spark, tmp_path):
    run = _run(spark, tmp_path, lambda st, run: S.store_day_revenue_stream(st, f"{run}/days", compact_every=1))
    path = f"{run}/days"
    want = [(1, DAY, D("20.00"), 2), (2, DAY + dt.timedelta(days=1), D("8.00"), 1)]
    assert [x.name for x in (tmp_path / "run/days/_snapshots").glob("up_to=*")] == ["up_to=0"]
    assert _days(spark, path) == want

    # A compaction that stops before its end leaves a snapshot without its mark.
    day_table.compact(spark, path)
    (tmp_path / "run/days/_snapshots/up_to=1/_SUCCESS").rename(tmp_path / "mark")
    assert _days(spark, path) == want

    day_table.compact(spark, path)
    day_table.compact(spark, path)
    assert _days(spark, path) == want
    assert all("up_to=1" in x for x in day_table.read_deltas(spark, path).inputFiles() if "_snapshots" in x)

    # The stream sends the last folded batch again, then goes on.
    moved = spark.createDataFrame([(2, DAY, D("5.00"), 1, 1, DAY)], day_table._COLUMNS)
    day_table.write_batch(moved, path, 1)
    assert _days(spark, path) == want
    day_table.write_batch(moved, path, 2)
    assert _days(spark, path) == sorted([*want, (2, DAY, D("5.00"), 1)])


def test_category_report_equals_batch(spark, tmp_path):
    goods = spark.createDataFrame([(1, "A", "TVs", D("1.00")), (2, "B", None, D("1.00"))], schemas.PRODUCTS)
    run = _run(spark, tmp_path, lambda st, run: S.stream_sales_by_category(st, goods, f"{run}/r"))
    got = sorted(map(tuple, S.read_sales_by_category(spark, f"{run}/r").collect()), key=str)
    want = sorted(map(tuple, reports.sales_by_category(current_receipts(_all(spark)), goods).collect()), key=str)
    assert got == want


def test_load_volume_marks_repeats_and_corrections(spark, tmp_path):
    run = _run(spark, tmp_path, lambda st, run: S.stream_load_volume(st, f"{run}/v"))
    got = {r.window_start.hour: (r.rows, r.repeats, r.corrections, r.late)
           for r in S.read_load_volume(spark, f"{run}/v").collect()}
    # 01:00 holds four rows, one a re-send; 06:00 holds the two later versions.
    assert got == {1: (4, 1, 0, 0), 6: (2, 0, 2, 0)}


def test_ingest_stream_equals_batch_load(spark, tmp_path):
    stores = spark.createDataFrame([(1, "S", "R", "C"), (2, "T", "R", "C")], schemas.STORES)
    goods = spark.createDataFrame([(1, "A", "TVs", D("1.00")), (2, "B", None, D("1.00"))], schemas.PRODUCTS)
    shoppers = spark.createDataFrame([(1, "Retail")], schemas.CUSTOMERS)
    run = _run(spark, tmp_path, lambda st, run: S.stream_ingest_receipts(
        st, stores, goods, shoppers, f"{run}/sales", f"{run}/quarantine"))
    fact = {r.receipt_id: r.units_sold for r in spark.read.parquet(f"{run}/sales").collect()}
    # Receipt 2 has no amount and receipt 3 moved to an unknown product.
    assert fact == {1: 2}
    assert spark.read.parquet(f"{run}/quarantine").filter(F.col("receipt_id") == 3).count() == 1


def test_input_is_combined_batch_by_batch():
    """A large file is never held whole: each batch is answered before the next one is read."""
    at = pd.Timestamp("2025-01-01")

    def batches():
        yield pd.DataFrame({"receipt_id": [1, 1, 2], "loaded_at": [at, at + pd.Timedelta(days=1), at], "late": [True, False, True]})
        raise AssertionError("read ahead")

    assert list(next(feed._latest_in_batch(batches()))["receipt_id"]) == [2, 1]
    assert list(next(feed._loads_in_batch(batches()))["rows"]) == [1, 1, 1]


class _State:
    """Keeps what a stateful function stores for one key."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_state_of_a_bucket_is_small():
    """Receipts are kept as packed numbers, so that a bucket of many takes little memory."""
    n = 50_000
    rows = pd.DataFrame({name: np.arange(n) for name in feed.RECEIPT_COLUMNS})
    state = _State()
    assert [len(x) for x in feed._receipt_changes((0,), iter([rows[:100], rows[100:]]), state)] == [n]
    assert len(pickle.dumps(state.get)) < 64 * n

    later = rows[:2].assign(loaded_at=[0, 7], units_sold=5)
    (changes,) = feed._receipt_changes((0,), iter([later]), state)
    assert changes[["sign", "receipt_id", "units_sold"]].to_numpy().tolist() == [[-1, 1, 1], [1, 1, 5]]
    assert not list(feed._receipt_changes((0,), iter([later]), state))


def _held_for_a_row(function, columns):
    """Bytes per row held while the changes of a large bucket are passed on."""
    n = 100_000
    rows = pd.DataFrame({name: np.arange(1, n + 1) for name in columns})
    tracemalloc.start()
    try:
        answer = function((0,), iter([rows]), _State())
        part = next(answer)
        assert len(part) == n
        return tracemalloc.get_traced_memory()[0] / n
    finally:
        tracemalloc.stop()


def test_a_bucket_is_freed_while_its_changes_are_passed_on():
    assert _held_for_a_row(feed._receipt_changes, feed.RECEIPT_COLUMNS) < 110


def test_a_bucket_is_freed_while_its_arrivals_are_passed_on():
    assert _held_for_a_row(feed._arrival_flags, ["receipt_id", "loaded_at", "rows", "late"]) < 80


def test_a_load_displaced_by_an_older_one_becomes_a_correction():
    state, names = _State(), ["receipt_id", "loaded_at", "rows", "late"]
    first = pd.DataFrame([[1, 5, 1, 0], [2, 5, 1, 1]], columns=names)
    assert pd.concat(feed._arrival_flags((0,), iter([first]), state)).to_numpy().tolist() == [[1, 5, 1, 0, 1, 0], [2, 5, 1, 1, 1, 0]]
    second = pd.DataFrame([[1, 3, 1, 0], [1, 5, 2, 0], [2, 9, 1, 0]], columns=names)
    found = pd.concat(feed._arrival_flags((0,), iter([second]), state)).to_numpy().tolist()
    assert found == [[1, 3, 1, 0, 1, 0], [1, 5, 2, 0, 0, 1], [2, 9, 1, 0, 1, 1]]


def test_alerts_work_out_a_batch_once(spark, tmp_path):
    passed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(len(batch))
            yield batch

    changes = spark.createDataFrame([(1, *row) for row in _rows()[0][1:2]], feed.CHANGES).mapInPandas(count, feed.CHANGES)
    stores = spark.createDataFrame([(1, "S", "R", "C")], schemas.STORES)
    _, sink = S.stream_anomaly_alerts(_all(spark), stores, str(tmp_path / "days"), str(tmp_path / "findings"))
    sink(changes, 0)
    assert passed.value == 1
    assert spark.read.parquet(str(tmp_path / "findings")).filter("is_marker").count() == 5


def test_numbers_keep_every_value(spark):
    """Large ids, amounts, early dates and nulls come back from the state's numbers unchanged."""
    rows = [
        (2**62 + 1, dt.date(1960, 2, 29), 2**60 + 1, None, None, -3, D("-9999999999999999.99"), T0),
        (0, None, None, 0, 2**53 + 1, None, None, T0 + dt.timedelta(microseconds=1)),
    ]
    receipts = spark.createDataFrame(rows, schemas.RECEIPTS)
    numbers = receipts.select(*map(feed._number, schemas.RECEIPTS))
    assert numbers.select(*map(feed._value, schemas.RECEIPTS)).collect() == receipts.collect()
