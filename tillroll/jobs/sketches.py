"""Approximate-summary jobs and table-level utility jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.keys import assign_surrogate_keys as assign_keys
from tillroll.operators.keys import outlet_key_order
from tillroll.operators.versions import current_receipts
from tillroll.plans import sketches
from tillroll.sources.tables import Tables, read_table as read_fixed


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_customers(current_receipts(Tables(spark, folder).receipts))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sketches.approx_amount_quantiles(current_receipts(t.receipts), t.goods)


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_products(current_receipts(Tables(spark, folder).receipts), 0.001)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_fixed(spark, folder, "receipts")


READ_TABLE_SQL = """
SELECT receipt_id, sale_date, store_id, product_id, customer_id, units_sold, total_amount, loaded_at
FROM receipts
"""


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return assign_keys(Tables(spark, folder).outlets, outlet_key_order(), "new_key", start=1)


ASSIGN_SURROGATE_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY region NULLS LAST, store_name, store_id) AS new_key,
       store_id, store_name, region, city
FROM outlets
"""
