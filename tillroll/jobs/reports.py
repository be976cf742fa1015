"""Report jobs: each reads a folder of tables and returns the report.

Reports over the raw feed resolve receipt versions first, so that a
correction replaces the row it corrects and a re-sent row counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.versions import current_receipts
from tillroll.plans import closing, loader, reports
from tillroll.sources.tables import Tables
from tillroll.sources.writers import new_run_dir


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.sales_by_category(current_receipts(t.receipts), t.goods)


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.monthly_revenue_trend(current_receipts(t.receipts))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.top_products(current_receipts(t.receipts), t.goods, n=10)


def regional_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.regional_performance(current_receipts(t.receipts), t.outlets)


def publish_dashboard_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the reports twice into a fresh folder; returns the counts."""
    t = Tables(spark, folder)
    sales = current_receipts(t.receipts)
    run = new_run_dir(spark, "publish_dashboard_reports")
    reports.publish_dashboard_reports(spark, sales, t.goods, t.outlets, run)
    return reports.publish_dashboard_reports(spark, sales, t.goods, t.outlets, run)


def restate_closed_months(spark: SparkSession, folder: str) -> DataFrame:
    return closing.restate_closed_months(Tables(spark, folder).receipts)


def ingested_sales_reports(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Loads the feed into a fresh fact and reports on what it holds."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "ingested_sales_reports")
    loader.ingest_receipts(t.receipts, t.outlets, t.goods, t.shoppers, f"{run}/sales", f"{run}/quarantine")
    return reports.ingested_sales_reports(loader.read_fact(spark, f"{run}/sales"), t.goods, t.outlets, start, end)
