"""Physical-plan properties the jobs rely on at scale."""

from tillroll.jobs import anomalies as anomaly_jobs
from tillroll.jobs import reports as report_jobs
from tillroll.operators.versions import current_receipts
from tillroll.plans import quality
from tillroll.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_version_resolution_limits_rows_before_the_exchange(spark, sf001):
    plan = _plan(current_receipts(Tables(spark, sf001).receipts))
    assert plan.count("WindowGroupLimit") == 2


def test_reports_aggregate_before_joining_and_stay_in_the_jvm(spark, sf001):
    for job in (report_jobs.sales_by_category, report_jobs.top_products, report_jobs.regional_performance):
        plan = _plan(job(spark, sf001))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        join_at = plan.find("Join")
        assert join_at > 0 and "HashAggregate" in plan[join_at:]


def test_report_scans_read_only_needed_columns(spark, sf001):
    df = report_jobs.monthly_revenue_trend(spark, sf001)
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "customer_id" not in scan and "store_id" not in scan


def test_daily_check_pushes_its_date_range_to_the_scan(spark, sf001):
    plan = _plan(anomaly_jobs.anomaly_check(spark, sf001))
    assert "GreaterThanOrEqual(sale_date," in plan and "LessThanOrEqual(sale_date," in plan


def test_copies_of_one_receipt_collapse_before_any_exchange(spark):
    import datetime as dt
    from decimal import Decimal

    from tillroll.operators import versions
    from tillroll.sources import schemas

    # Made-up feed where one receipt was re-sent 3,000 times.
    row = (7, dt.date(2024, 3, 1), 1, 1, 1, 1, Decimal("1.00"), dt.datetime(2024, 3, 2))
    feed = spark.createDataFrame([row] * 3000 + [(8, *row[1:])], schemas.RECEIPTS).repartition(8)
    dup = versions.duplicate_receipts(feed)
    assert [(r.receipt_id, r.rows, r.exact_repeats) for r in dup.collect()] == [(7, 3000, 2999)]
    for df in (dup, versions.receipt_current_versions(feed)):
        plan = _plan(df)
        starts = [i for i in range(len(plan)) if plan.startswith("Exchange hashpartitioning", i)]
        assert starts
        for i in starts:
            below = plan[i + 1:]
            segment = below[: below.find("Exchange")]
            assert "HashAggregate" in segment or "WindowGroupLimit" in segment
    assert versions.receipt_current_versions(feed).count() == 2


def test_check_on_the_loaded_fact_prunes_months(spark, sf001):
    plan = _plan(anomaly_jobs.anomaly_check_on_fact(spark, sf001))
    assert "PartitionFilters: [isnotnull(sale_month" in plan and "(sale_month#" in plan


def test_column_profile_deals_rows_to_tasks_before_it_keeps_distinct_values(spark, sf001):
    plan = _plan(quality.column_profile(Tables(spark, sf001).receipts, "receipts"))
    assert "HashAggregate" not in plan[plan.index("REBALANCE_PARTITIONS_BY_NONE") :]
