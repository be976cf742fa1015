"""Revenue-drop jobs over a folder of tables.

The sales span of the feed is fixed (2024-01-01 to 2026-07-18). The
single-day jobs check 2025-11-09, one of the dates the daily check logged
findings for; the range jobs check every day of the span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.versions import current_receipts, current_receipts_dated
from tillroll.functions.calendar import month_start
from tillroll.plans import anomalies, findings, loader
from tillroll.plans.anomalies_sql import (
    explained_drops_sql,
    findings_sql,
    late_rows_recheck_sql,
    report_sql,
    same_weekday_baseline_sql,
    single_method_sql,
    store_day_revenue_sql,
)
from tillroll.sources.tables import Tables
from tillroll.sources.writers import new_run_dir

SPAN_START = dt.date(2024, 1, 1)
SPAN_END = dt.date(2026, 7, 18)
CHECK_DAY = dt.date(2025, 11, 9)
AS_OF = CHECK_DAY + dt.timedelta(days=1)
RUN_AT = dt.datetime(2026, 7, 19, 6, 0, 0)


def _inputs(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return current_receipts(t.receipts), t.outlets


def _inputs_for_day(spark: SparkSession, folder: str, day: dt.date):
    """Current receipts of the dates one check reads: the day and 4 weeks back."""
    t = Tables(spark, folder)
    start = day - dt.timedelta(days=7 * anomalies.WEEKS)
    return current_receipts_dated(t.receipts, start, day), t.outlets


def store_day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    sales, stores = _inputs_for_day(spark, folder, CHECK_DAY)
    return anomalies.store_day_revenue(sales, stores, CHECK_DAY)


def same_weekday_baseline(spark: SparkSession, folder: str) -> DataFrame:
    sales, stores = _inputs_for_day(spark, folder, CHECK_DAY)
    return anomalies.same_weekday_baseline(sales, stores, CHECK_DAY)


def drop_vs_weekday_average(spark: SparkSession, folder: str) -> DataFrame:
    sales, stores = _inputs_for_day(spark, folder, CHECK_DAY)
    return anomalies.drop_vs_weekday_average(sales, stores, CHECK_DAY)


def drop_vs_last_week(spark: SparkSession, folder: str) -> DataFrame:
    sales, stores = _inputs_for_day(spark, folder, CHECK_DAY)
    return anomalies.drop_vs_last_week(sales, stores, CHECK_DAY)


def anomaly_check(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The check of the day before ``as_of``."""
    sales, stores = _inputs_for_day(spark, folder, as_of - dt.timedelta(days=1))
    return anomalies.anomaly_check(sales, stores, as_of)


def anomaly_backfill(spark: SparkSession, folder: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """The check of every date from ``start`` to ``end``."""
    sales, stores = _inputs(spark, folder)
    return anomalies.anomaly_backfill(sales, stores, start, end)


def anomaly_report(spark: SparkSession, folder: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    sales, stores = _inputs(spark, folder)
    findings = anomalies.anomaly_backfill(sales, stores, start, end)
    dates = anomalies.check_dates(spark, start, end)
    return anomalies.anomaly_report(findings, dates, RUN_AT)


def anomaly_counts_by_store(spark: SparkSession, folder: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    sales, stores = _inputs(spark, folder)
    findings = anomalies.anomaly_backfill(sales, stores, start, end)
    return anomalies.anomaly_counts_by_store(findings)


def anomaly_streaks(spark: SparkSession, folder: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    sales, stores = _inputs(spark, folder)
    findings = anomalies.anomaly_backfill(sales, stores, start, end)
    return anomalies.anomaly_streaks(findings)


def explain_revenue_drops(spark: SparkSession, folder: str, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    sales, stores = _inputs(spark, folder)
    return findings.explain_revenue_drops(sales, stores, Tables(spark, folder).goods, start, end)


_S, _E, _D = SPAN_START.isoformat(), SPAN_END.isoformat(), CHECK_DAY.isoformat()

STORE_DAY_REVENUE_SQL = store_day_revenue_sql(_D)
SAME_WEEKDAY_BASELINE_SQL = same_weekday_baseline_sql(_D)
DROP_VS_WEEKDAY_AVERAGE_SQL = single_method_sql(_D, 1)
DROP_VS_LAST_WEEK_SQL = single_method_sql(_D, 2)
ANOMALY_CHECK_SQL = findings_sql(_D, _D)
ANOMALY_BACKFILL_SQL = findings_sql(_S, _E)
EXPLAIN_REVENUE_DROPS_SQL = explained_drops_sql(ANOMALY_BACKFILL_SQL)
ANOMALY_COUNTS_BY_STORE_SQL = f"""
WITH f AS ({ANOMALY_BACKFILL_SQL})
SELECT store_id, max(store_name) AS store_name, method, COUNT(*) AS flagged_days,
       min(check_date) AS first_flagged, max(check_date) AS last_flagged,
       min(pct_change) AS worst_pct_change
FROM f GROUP BY store_id, method
"""
ANOMALY_STREAKS_SQL = f"""
WITH f AS ({ANOMALY_BACKFILL_SQL}),
k AS (SELECT store_id, method, check_date,
             check_date - CAST(row_number() OVER (
                 PARTITION BY store_id, method ORDER BY check_date) AS INTEGER) AS island
      FROM f)
SELECT store_id, method, min(check_date) AS streak_start, max(check_date) AS streak_end,
       CAST(max(check_date) - min(check_date) + 1 AS INTEGER) AS days
FROM k GROUP BY store_id, method, island
"""
ANOMALY_REPORT_SQL = report_sql(ANOMALY_BACKFILL_SQL, _S, _E, RUN_AT.isoformat(sep=" "))


def daily_anomaly_job(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Runs the check of the day before ``as_of`` into a fresh log, prints and returns its lines."""
    sales, stores = _inputs_for_day(spark, folder, as_of - dt.timedelta(days=1))
    log = new_run_dir(spark, "anomaly_log")
    return anomalies.daily_anomaly_job(sales, stores, log, as_of, RUN_AT)


DAILY_ANOMALY_JOB_SQL = report_sql(ANOMALY_CHECK_SQL, _D, _D, RUN_AT.isoformat(sep=" "))


def late_rows_recheck(spark: SparkSession, folder: str) -> DataFrame:
    """Rechecks every date from the start of the span to the latest sale date."""
    t = Tables(spark, folder)
    receipts = t.receipts
    latest = receipts.agg(F.max("sale_date").alias("d")).first()["d"]
    return anomalies.late_rows_recheck(receipts, t.outlets, SPAN_START, latest)


LATE_ROWS_RECHECK_SQL = late_rows_recheck_sql(_S)


def anomaly_check_on_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The daily check as it runs in production: on the loaded sales fact.

    The feed is loaded (versions resolved, invalid receipts quarantined) into
    a fresh fact partitioned by sale month; the check then reads only the
    month directories its dates fall in, and within them the Parquet scan
    gets the date range. Findings differ from the check on the raw feed
    where quarantined receipts carried revenue.
    """
    t = Tables(spark, folder)
    run = new_run_dir(spark, "anomaly_check_on_fact")
    loader.ingest_receipts(t.receipts, t.outlets, t.goods, t.shoppers, f"{run}/sales", f"{run}/quarantine")
    first = CHECK_DAY - dt.timedelta(days=7 * anomalies.WEEKS)
    fact = loader.read_fact(spark, f"{run}/sales").filter(
        F.col("sale_month").between(month_start(F.lit(first)), month_start(F.lit(CHECK_DAY)))
    )
    return anomalies.anomaly_check(fact, t.outlets, AS_OF)


ANOMALY_CHECK_ON_FACT_SQL = findings_sql(
    _D, _D, sources=loader.VALIDATION_SQL, sales="(SELECT * FROM classified WHERE reason IS NULL)"
)
