"""Loader jobs over a folder of tables.

Jobs that write take their targets under the cluster's shared folder
(``spark.checkpoint.dir``), each run in a fresh folder of its own, and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import versions
from tillroll.plans import loader
from tillroll.sources.tables import Tables
from tillroll.sources.writers import new_run_dir


def receipt_current_versions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.receipt_current_versions(Tables(spark, folder).receipts)


def duplicate_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return versions.duplicate_receipts(Tables(spark, folder).receipts)


def receipt_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return versions.receipt_version_history(Tables(spark, folder).receipts)


def quarantine_receipts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loader.quarantine_receipts(t.receipts, t.outlets, t.goods, t.shoppers)


def ingest_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the load twice into a fresh fact and returns the fact read back."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "ingest_receipts")
    for _ in range(2):
        loader.ingest_receipts(
            t.receipts, t.outlets, t.goods, t.shoppers, f"{run}/sales", f"{run}/quarantine"
        )
    return spark.read.parquet(f"{run}/sales").select(*versions.RECEIPT_COLUMNS)


def load_row_count(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loader.load_row_count(t.receipts, t.outlets, t.goods, t.shoppers)


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    sales = versions.current_receipts(t.receipts)
    return loader.orphan_fact_keys(sales, t.outlets, t.goods, t.shoppers)


def refresh_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshes the star schema twice in a fresh folder; returns the counts."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "refresh_star_schema")
    loader.refresh_star_schema(spark, t.outlets, t.goods, t.shoppers, t.receipts, run)
    return loader.refresh_star_schema(spark, t.outlets, t.goods, t.shoppers, t.receipts, run)
