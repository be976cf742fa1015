"""Taking loads back, mending stored findings and restating closed months."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_for
from tillroll.jobs import anomalies as anomaly_jobs
from tillroll.jobs import reports as report_jobs
from tillroll.operators.versions import RECEIPT_COLUMNS, current_receipts
from tillroll.plans import anomalies, closing, findings, loader, reports
from tillroll.sources import schemas, writers
from tillroll.sources.tables import Tables

FROM, TO = (dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in (11, 12))
START, END = dt.date(2024, 3, 1), dt.date(2024, 4, 30)


def content(df):
    return sorted(map(tuple, df.collect()), key=str)


def receipts_of(spark, rows):
    return spark.createDataFrame(rows, schemas.RECEIPTS)


class Loaded:
    """A fact and a quarantine table in a folder of their own."""

    def __init__(self, spark, t):
        self.spark, self.dims = spark, (t.outlets, t.goods, t.shoppers)
        run = writers.new_run_dir(spark, "loaded")
        self.paths = f"{run}/sales", f"{run}/quarantine"

    def ingest(self, rows):
        loader.ingest_receipts(rows, *self.dims, *self.paths)
        return self

    def withdraw(self, feed, start=FROM, end=TO):
        loader.withdraw_load(feed, *self.dims, *self.paths, start, end)
        return self

    def tables(self):
        fact = loader.read_fact(self.spark, self.paths[0]).select(*RECEIPT_COLUMNS)
        return content(fact), content(self.spark.read.parquet(self.paths[1]))


def test_a_withdrawn_load_leaves_no_trace_and_can_be_sent_again(spark, odd):
    t = Tables(spark, odd)
    bad = t.receipts.filter(F.col("loaded_at").between(F.lit(FROM), F.lit(TO)) & (F.col("loaded_at") < F.lit(TO)))
    rest = t.receipts.exceptAll(bad)
    full, without = Loaded(spark, t).ingest(t.receipts).tables(), Loaded(spark, t).ingest(rest).tables()
    assert full != without
    mended = Loaded(spark, t).ingest(t.receipts).withdraw(t.receipts)
    assert mended.tables() == without
    assert mended.withdraw(t.receipts).tables() == without
    assert mended.withdraw(t.receipts, TO, TO).tables() == without
    assert mended.ingest(bad).tables() == full


def test_a_withdrawal_stopped_between_its_tables_is_finished_by_the_next(spark, odd, monkeypatch):
    t = Tables(spark, odd)
    without = Loaded(spark, t).ingest(t.receipts).withdraw(t.receipts).tables()
    stopped = Loaded(spark, t).ingest(t.receipts)

    def fail(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(loader, "apply_fact_changes", fail)
        with pytest.raises(OSError, match="stopped"):
            stopped.withdraw(t.receipts)
    assert stopped.withdraw(t.receipts).tables() == without


def test_loads_without_a_valid_row_and_without_rows(spark, odd):
    t = Tables(spark, odd)
    invalid = t.receipts.filter("units_sold < 0").limit(5)
    loaded = Loaded(spark, t).ingest(t.receipts.limit(0)).ingest(invalid)
    fact, held = loaded.tables()
    assert fact == [] and len(held) == invalid.select("receipt_id").distinct().count()


def made_up_feed(spark):
    """Three stores with steady revenue; later rows move, add and correct some of it."""
    day, loaded = dt.date(2024, 2, 1), dt.datetime(2024, 5, 1, 1)
    rows, n = [], 0
    for store in (1, 2, 3):
        for k in range(90):
            n += 1
            d = day + dt.timedelta(days=k)
            amount = D(40 if (store, k) in {(1, 50), (2, 60)} else 100)
            rows.append((n, d, store, 1, None, 1, amount, loaded))
    later = loaded + dt.timedelta(days=3)
    late = [
        (900, day + dt.timedelta(days=50), 1, 1, None, 1, D(60), later),  # makes up for the drop of store 1
        (rows[150][0], rows[150][1], 3, 1, None, 1, D(100), later),  # moves from store 2 to store 3
        (rows[250][0], rows[250][1], 3, 1, None, 1, D(10), later),  # corrected to a drop
    ]
    return receipts_of(spark, rows + late), loaded


def test_mended_findings_equal_a_full_run(spark):
    feed, since = made_up_feed(spark)
    stores = spark.createDataFrame([(n, f"Store {n}", None, None) for n in (1, 2, 3)], schemas.STORES)
    path = writers.new_run_dir(spark, "findings")
    then = anomalies.anomaly_backfill(current_receipts(feed.filter(F.col("loaded_at") <= F.lit(since))), stores, START, END)
    writers.overwrite_partitions(then, path, ["check_date"])
    args = (spark, feed, stores, path, START, END, since)
    changes = findings.revise_anomaly_findings(*args)
    assert {x["change"] for x in changes.collect()} >= {"added", "withdrawn"}
    columns = schemas.FINDINGS.fieldNames()
    now = anomalies.anomaly_backfill(current_receipts(feed), stores, START, END).select(columns)
    assert content(spark.read.schema(schemas.FINDINGS).parquet(path).select(columns)) == content(now)
    assert findings.revise_anomaly_findings(*args).count() == 0


def test_findings_without_new_rows_stay(spark):
    feed, since = made_up_feed(spark)
    stores = spark.createDataFrame([(1, "Store 1", None, None)], schemas.STORES)
    path = writers.new_run_dir(spark, "findings")
    writers.overwrite_partitions(anomalies.anomaly_backfill(current_receipts(feed), stores, START, END), path, ["check_date"])
    assert findings.revise_anomaly_findings(spark, feed, stores, path, START, END, since + dt.timedelta(days=9)).count() == 0


def test_explained_parts_add_up_to_the_finding(spark, sf001):
    t = Tables(spark, sf001)
    sales, span = current_receipts(t.receipts), (dt.date(2025, 1, 1), dt.date(2025, 3, 31))
    parts = findings.explain_revenue_drops(sales, t.outlets, t.goods, *span).groupBy(*findings.KEYS)
    parts = parts.agg(F.sum("revenue").alias("r"), F.sum("baseline").alias("b"), F.sum("share").alias("s"))
    found = anomalies.anomaly_backfill(sales, t.outlets, *span)
    rows = found.join(parts, findings.KEYS, "left").collect()
    assert rows
    for x in rows:
        assert (x["r"], x["b"], x["s"]) == pytest.approx((x["revenue"], x["baseline"], 1.0))


def test_closed_months_tell_late_sales_from_corrections(spark):
    def at(month, day):
        return dt.datetime(2024, month, day)

    may, june = dt.date(2024, 5, 20), dt.date(2024, 6, 2)
    feed = receipts_of(spark, [
        (1, may, 1, 1, None, 1, D(10), at(5, 21)),
        (2, may, 1, 1, None, 1, D(20), at(6, 5)),  # loaded as the month closes, so late
        (3, may, 1, 1, None, 1, D(30), at(5, 21)),
        (3, may, 1, 1, None, 1, D(31), at(6, 4)),  # corrected before the close
        (3, may, 1, 1, None, 1, D(35), at(6, 9)),  # and after it
        (4, may, 1, 1, None, 1, D(40), at(5, 21)),
        (4, june, 1, 1, None, 1, D(40), at(6, 9)),  # moved to the next month
        (5, may, 1, 1, None, 1, None, at(5, 21)),
        (5, may, 1, 1, None, 1, None, at(5, 21)),
    ])
    assert content(closing.restate_closed_months(feed)) == [
        (dt.date(2024, 5, 1), D("81.00"), D("20.00"), D("-36.00"), D("65.00")),
        (dt.date(2024, 6, 1), D("0.00") + D("40.00"), D("0.00"), D("0.00"), D("40.00")),
    ]
    assert closing.restate_closed_months(feed.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_equal_their_statements(spark, folder, request):
    folder = request.getfixturevalue(folder)
    duck = duck_for(folder)
    assert_same_rows(report_jobs.restate_closed_months(spark, folder), duck, closing.RESTATE_CLOSED_MONTHS_SQL)
    assert_same_rows(report_jobs.ingested_sales_reports(spark, folder), duck, reports.INGESTED_SALES_REPORTS_SQL)
    assert_same_rows(anomaly_jobs.explain_revenue_drops(spark, folder), duck, anomaly_jobs.EXPLAIN_REVENUE_DROPS_SQL)


def test_reports_of_a_range_read_only_its_months(spark, odd, capsys):
    t = Tables(spark, odd)
    loaded = Loaded(spark, t).ingest(t.receipts)
    fact = loader.read_fact(spark, loaded.paths[0])
    start, end = dt.date(2025, 2, 10), dt.date(2025, 4, 3)
    found = reports.ingested_sales_reports(fact, t.goods, t.outlets, start, end)
    days = fact.filter(F.col("sale_date").between(start, end))
    assert content(found) == content(reports.ingested_sales_reports(days, t.goods, t.outlets))
    found.explain("formatted")
    scans = [x for x in capsys.readouterr().out.splitlines() if x.startswith("PartitionFilters")]
    assert len(scans) >= 4 and all("2025-02-01" in x and "2025-04-01" in x for x in scans)
    assert reports.ingested_sales_reports(fact, t.goods, t.outlets, end, start).count() == 0
