"""Basket mining and store-linkage jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.versions import CURRENT_RECEIPTS_SQL, current_receipts
from tillroll.plans import mining
from tillroll.sources.tables import Tables

MIN_BASKETS = 3
MIN_SHARED = 3


def frequent_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return mining.frequent_product_pairs(current_receipts(Tables(spark, folder).receipts), MIN_BASKETS)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return mining.frequent_itemsets(current_receipts(Tables(spark, folder).receipts), MIN_BASKETS)


def store_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return mining.store_customer_groups(current_receipts(t.receipts), t.outlets, MIN_SHARED)


_BASKETS = f"""
{CURRENT_RECEIPTS_SQL},
items AS (SELECT DISTINCT customer_id, store_id, sale_date, product_id FROM current_receipts
          WHERE units_sold >= 1 AND customer_id IS NOT NULL),
n AS (SELECT COUNT(*) AS b FROM (SELECT DISTINCT customer_id, store_id, sale_date FROM items)),
single AS (SELECT product_id, COUNT(*) AS k FROM items GROUP BY 1)"""

FREQUENT_PRODUCT_PAIRS_SQL = f"""
WITH {_BASKETS},
pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets
    FROM items x JOIN items y
      ON x.customer_id = y.customer_id AND x.store_id = y.store_id AND x.sale_date = y.sale_date
     AND x.product_id < y.product_id
    GROUP BY 1, 2 HAVING COUNT(*) >= {MIN_BASKETS})
SELECT p.product_a, p.product_b, p.baskets,
       CAST(p.baskets AS DOUBLE) / (SELECT b FROM n) AS support,
       CAST(p.baskets AS DOUBLE) / sa.k AS confidence_ab,
       CAST(p.baskets AS DOUBLE) / sb.k AS confidence_ba
FROM pairs p JOIN single sa ON sa.product_id = p.product_a JOIN single sb ON sb.product_id = p.product_b
"""

STORE_CUSTOMER_GROUPS_SQL = f"""
WITH RECURSIVE {CURRENT_RECEIPTS_SQL},
v AS (SELECT DISTINCT c.customer_id, c.store_id FROM current_receipts c
      JOIN outlets o ON o.store_id = c.store_id WHERE c.customer_id IS NOT NULL),
links AS (SELECT a.store_id AS s, b.store_id AS t FROM v a JOIN v b
          ON a.customer_id = b.customer_id AND a.store_id < b.store_id
          GROUP BY 1, 2 HAVING COUNT(*) >= {MIN_SHARED}),
e AS (SELECT s, t FROM links UNION SELECT t, s FROM links),
reach(store_id, other) AS (
    SELECT DISTINCT store_id, store_id FROM outlets
    UNION
    SELECT r.store_id, e.t FROM reach r JOIN e ON e.s = r.other),
g AS (SELECT store_id, min(other) AS group_id FROM reach GROUP BY 1)
SELECT store_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""
