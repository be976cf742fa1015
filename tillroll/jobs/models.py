"""Learned jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.versions import current_receipts
from tillroll.plans import models
from tillroll.sources.tables import Tables
from tillroll.sources.writers import new_run_dir


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return models.customer_clusters(current_receipts(t.receipts), t.shoppers, k=4)


def customer_segment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return models.customer_segment_classifier(current_receipts(t.receipts), t.shoppers, t.goods)


def store_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return models.store_revenue_forecast(spark, current_receipts(t.receipts), t.outlets)


def store_revenue_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The errors at the last 13 cutoffs, written to a fresh monitoring table."""
    t = Tables(spark, folder)
    path = new_run_dir(spark, "forecast_errors")
    return models.monitor_store_forecast(spark, current_receipts(t.receipts), t.outlets, path)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return models.product_demand_forecast(current_receipts(t.receipts), t.outlets, t.goods)
