import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from fixtures import CHECK_DAY, DROP_EXPECTED, drop_sales
from tillroll.plans import anomalies
from tillroll.sources import schemas


def _flags(df):
    return {r.store_id for r in df.collect()}


def test_method_rules_on_edge_cases(spark):
    sales, stores = drop_sales(spark)
    m1 = _flags(anomalies.drop_vs_weekday_average(sales, stores, CHECK_DAY))
    m2 = _flags(anomalies.drop_vs_last_week(sales, stores, CHECK_DAY))
    assert m1 == {s for s, (a, _) in DROP_EXPECTED.items() if a}
    assert m2 == {s for s, (_, b) in DROP_EXPECTED.items() if b}


def test_baseline_counts_days_not_rows(spark):
    sales, stores = drop_sales(spark)
    base = {r.store_id: (r.days_found, r.trailing_avg)
            for r in anomalies.same_weekday_baseline(sales, stores, CHECK_DAY).collect()}
    assert base[1] == (4, 100.0)
    assert base[5] == (3, 100.0)
    assert base[8][0] == 3 and abs(base[8][1] - 200 / 3) < 1e-9
    assert base[12] == (0, 0.0)


def test_store_day_revenue_covers_every_store(spark):
    sales, stores = drop_sales(spark)
    rev = {r.store_id: r.revenue for r in anomalies.store_day_revenue(sales, stores, CHECK_DAY).collect()}
    assert len(rev) == 13 and rev[4] == 0.0 and rev[12] == 0.0 and rev[2] == 70.0


def test_anomaly_check_checks_the_day_before(spark):
    sales, stores = drop_sales(spark)
    found = anomalies.anomaly_check(sales, stores, CHECK_DAY + dt.timedelta(days=1))
    rows = found.collect()
    assert {r.check_date for r in rows} == {CHECK_DAY}
    silent = [r for r in rows if r.store_id == 4]
    assert sorted(r.method for r in silent) == [1, 2]
    assert all(r.pct_change == -1.0 for r in silent)


def test_backfill_equals_single_checks(spark):
    sales, stores = drop_sales(spark)
    start, end = CHECK_DAY - dt.timedelta(days=10), CHECK_DAY + dt.timedelta(days=8)
    back = {tuple(r) for r in anomalies.anomaly_backfill(sales, stores, start, end).collect()}
    single = set()
    d = start
    while d <= end:
        single |= {tuple(r) for r in anomalies.anomaly_check(sales, stores, d + dt.timedelta(days=1)).collect()}
        d += dt.timedelta(days=1)
    assert back == single and back


def test_reversed_backfill_range_is_empty(spark):
    sales, stores = drop_sales(spark)
    assert anomalies.anomaly_backfill(sales, stores, CHECK_DAY, CHECK_DAY - dt.timedelta(days=1)).count() == 0
    assert anomalies.check_dates(spark, CHECK_DAY, CHECK_DAY - dt.timedelta(days=1)).count() == 0


def test_report_layout_and_number_format(spark):
    d = dt.date(2025, 11, 9)
    rows = [
        (d, 1, 7, "Store A", 1740369.39, 2642780.03, (1740369.39 - 2642780.03) / 2642780.03),
        (d, 2, 7, "Store A", 1790816.01, 2815045.57, (1790816.01 - 2815045.57) / 2815045.57),
    ]
    findings = spark.createDataFrame(rows, schemas.FINDINGS)
    run_at = dt.datetime(2025, 11, 10, 7, 5, 9)
    report = anomalies.anomaly_report(findings, anomalies.check_dates(spark, d, d), run_at)
    lines = [r.line for r in report.orderBy("line_no").collect()]
    assert lines == [
        "Anomaly check run at 2025-11-10 07:05:09",
        "Checking sales for 2025-11-09",
        "",
        "Method 1 - same weekday, last 4 weeks average",
        "Store A: 1,740,369.39 vs avg 2,642,780.03 (-34.1%)",
        "",
        "Method 2 - same day last week (2025-11-02)",
        "Store A: 1,790,816.01 vs last week 2,815,045.57 (-36.4%)",
        "-" * 40,
    ]


def test_report_without_findings_says_so(spark):
    d = dt.date(2024, 6, 14)
    empty = spark.createDataFrame([], schemas.FINDINGS)
    report = anomalies.anomaly_report(empty, anomalies.check_dates(spark, d, d), dt.datetime(2024, 6, 15))
    lines = [r.line for r in report.orderBy("line_no").collect()]
    assert lines.count("no anomalies") == 2 and len(lines) == 9


def test_counts_and_streaks(spark):
    d0 = dt.date(2024, 3, 1)
    rows = [(d0 + dt.timedelta(days=k), 1, 5, "S", 0.0, 1.0, -1.0 + k / 100) for k in (0, 1, 2, 4, 7, 8)]
    findings = spark.createDataFrame(rows, schemas.FINDINGS)
    streaks = sorted((r.streak_start.day, r.days) for r in anomalies.anomaly_streaks(findings).collect())
    assert streaks == [(1, 3), (5, 1), (8, 2)]
    counts = anomalies.anomaly_counts_by_store(findings).collect()[0]
    assert counts.flagged_days == 6 and counts.worst_pct_change == -1.0


def test_single_check_scans_the_fact_once_with_a_date_range(spark):
    sales, stores = drop_sales(spark)
    path = spark.conf.get("spark.checkpoint.dir") + "/fact-scan-test"
    sales.write.mode("overwrite").parquet(path)
    plan = anomalies.anomaly_check(spark.read.parquet(path), stores, CHECK_DAY)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "GreaterThanOrEqual(sale_date" in plan and "LessThanOrEqual(sale_date" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_daily_job_appends_every_run(spark, tmp_path):
    sales, stores = drop_sales(spark)
    log = str(tmp_path / "log")
    as_of = CHECK_DAY + dt.timedelta(days=1)
    run_at = dt.datetime(2024, 6, 15, 6, 0, 0)
    anomalies.daily_anomaly_job(sales, stores, log, as_of, run_at, show=False)
    anomalies.daily_anomaly_job(sales, stores, log, as_of, run_at, show=False)
    assert spark.read.parquet(log).count() == 2 * spark.read.parquet(log).select("line_no").distinct().count()


def test_backfill_job_resumes_without_redoing(spark, tmp_path):
    sales, stores = drop_sales(spark)
    start, end = CHECK_DAY - dt.timedelta(days=20), CHECK_DAY + dt.timedelta(days=10)
    args = (sales, stores, start, end, str(tmp_path / "f"), str(tmp_path / "done"))
    # A run that stopped after two chunks leaves what a run over their dates leaves.
    anomalies.anomaly_backfill_job(*args[:3], start + dt.timedelta(days=13), *args[4:], chunk_days=7)
    resumed = anomalies.anomaly_backfill_job(*args, chunk_days=7)
    done = spark.read.parquet(str(tmp_path / "done"))
    assert done.count() == done.distinct().count() == (end - start).days + 1
    full = anomalies.anomaly_backfill(sales, stores, start, end)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, full.collect()))


def test_late_rows_recheck_sees_a_late_correction(spark):
    d = dt.date(2024, 6, 14)
    rows = []
    rid = 1
    for k in range(0, 5):
        day = d - dt.timedelta(days=7 * k)
        rows.append((rid, day, 1, 1, None, 1, D("100.00"), dt.datetime.combine(day + dt.timedelta(days=1), dt.time(1))))
        rid += 1
    # The check day's sale is corrected to 10.00 two days after the check ran.
    rows.append((1, d, 1, 1, None, 1, D("10.00"), dt.datetime.combine(d + dt.timedelta(days=3), dt.time(1))))
    receipts = spark.createDataFrame(rows, schemas.RECEIPTS)
    stores = spark.createDataFrame([(1, "S", "R", "C")], schemas.STORES)
    out = {r.check_date: (r.late_rows, r.findings_changed)
           for r in anomalies.late_rows_recheck(receipts, stores, d - dt.timedelta(days=30), d + dt.timedelta(days=30)).collect()}
    assert out[d] == (1, True)
    assert d + dt.timedelta(days=7) not in out  # loaded before that run


def test_findings_keep_double_semantics(spark):
    sales, stores = drop_sales(spark)
    f = anomalies.anomaly_check(sales, stores, CHECK_DAY + dt.timedelta(days=1))
    assert dict(f.dtypes)["pct_change"] == "double"
    assert f.filter(F.col("store_id") == 11).count() == 0
