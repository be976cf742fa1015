"""Customer analytics and data-quality jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.versions import current_receipts
from tillroll.plans import customers as C
from tillroll.plans import quality as Q
from tillroll.sources import schemas
from tillroll.sources.tables import Tables
from tillroll.sources.writers import new_run_dir, overwrite_table

PROFILED_TABLES = ("receipts", "outlets", "goods", "shoppers", "draft_lines")


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.customer_purchase_summary(current_receipts(t.receipts), t.shoppers)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.customer_rfm_scores(current_receipts(t.receipts), t.shoppers)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return C.cohort_retention(current_receipts(Tables(spark, folder).receipts))


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    return C.new_vs_returning_customers(current_receipts(Tables(spark, folder).receipts))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return C.basket_size_distribution(current_receipts(t.receipts), t.shoppers)


def column_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.column_quality_profile({name: getattr(t, name) for name in PROFILED_TABLES})


COLUMN_QUALITY_PROFILE_SQL = Q.column_quality_profile_sql(
    {
        name: [(f.name, f.name == "loaded_at") for f in schemas.TABLE_SCHEMAS[name].fields]
        for name in PROFILED_TABLES
    }
)


def validate_rule_tables(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.validate_rule_tables(t.unit_bands, t.uplift_rules, t.unit_multipliers, t.goods)


def store_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Q.store_activity_span(current_receipts(t.receipts), t.outlets)


def clean_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the cleaned dimensions as tables in a fresh folder and returns
    the normalised text, computed from the tables read back."""
    t = Tables(spark, folder)
    stores, products, customers = Q.cleaned_dimension_tables(t.outlets, t.goods, t.shoppers)
    run = new_run_dir(spark, "clean_dimensions")
    overwrite_table(stores, f"{run}/stores", schemas.STORES)
    overwrite_table(products, f"{run}/products", schemas.PRODUCTS)
    overwrite_table(customers, f"{run}/customers", schemas.CUSTOMERS)
    return Q.clean_dimensions(
        spark.read.parquet(f"{run}/stores"),
        spark.read.parquet(f"{run}/products"),
        spark.read.parquet(f"{run}/customers"),
    )
