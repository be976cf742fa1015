"""Breakdown jobs: each reads a folder of tables and returns the breakdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.versions import current_receipts
from tillroll.plans import breakdowns as B
from tillroll.sources.tables import Tables
from tillroll.sources.writers import new_run_dir


def _sales(t: Tables) -> DataFrame:
    return current_receipts(t.receipts)


def revenue_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    return B.revenue_by_day_type(_sales(Tables(spark, folder)))


def revenue_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return B.revenue_by_season(_sales(Tables(spark, folder)))


def festival_lift_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.festival_lift_by_category(_sales(t), t.goods)


def monthly_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.monthly_revenue_by_region(_sales(t), t.outlets)


def category_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.category_share_by_region(_sales(t), t.outlets, t.goods)


def revenue_by_customer_segment(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.revenue_by_customer_segment(_sales(t), t.shoppers)


def weekly_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return B.weekly_store_revenue(_sales(Tables(spark, folder)))


def rolling_7day_store_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return B.rolling_7day_store_revenue(_sales(Tables(spark, folder)))


def store_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.store_rank_in_region(_sales(t), t.outlets)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.top_products_per_category(_sales(t), t.goods, k=5)


def pareto_products(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.pareto_products(_sales(t), t.goods, share=0.80)


def store_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return B.store_weekday_profile(_sales(Tables(spark, folder)))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    return B.month_over_month_growth(_sales(Tables(spark, folder)))


def year_over_year_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.year_over_year_monthly(_sales(t), t.outlets)


def cap_breach_days(spark: SparkSession, folder: str) -> DataFrame:
    return B.cap_breach_days(_sales(Tables(spark, folder)), "500000.00")


def product_returns(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.product_returns(_sales(t), t.goods)


def realized_discount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return B.realized_discount_by_category(_sales(t), t.goods)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    return B.late_arrival_profile(Tables(spark, folder).receipts)


def daily_sales_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Builds the aggregate table in a fresh folder and reads it back."""
    target = new_run_dir(spark, "daily_sales_aggregate")
    B.write_daily_sales_aggregate(B.daily_sales_aggregate(_sales(Tables(spark, folder))), target)
    return spark.read.parquet(target).select(
        "sale_date", "store_id", "product_id", "units", "revenue", "lines", "customers"
    )
