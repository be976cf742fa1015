"""Transform jobs: calendar, grids, rule lookups, pricing, capping, draft load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.operators.versions import CURRENT_RECEIPTS_SQL, current_receipts
from tillroll.plans import transforms as T
from tillroll.sources.tables import Tables
from tillroll.sources.writers import new_run_dir

SPAN_START = dt.date(2024, 1, 1)
SPAN_END = dt.date(2026, 7, 18)
RECEIPT_DAY_CAP = "500000.00"
DRAFT_DAY_CAP = "2000000.00"


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    dates = Tables(spark, folder).receipts.select("sale_date").distinct()
    return T.calendar_features(dates, "sale_date")


def dense_grid(spark: SparkSession, folder: str) -> DataFrame:
    return T.dense_grid(spark, SPAN_START, SPAN_END, Tables(spark, folder).outlets)


def attach_rule_band(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.attach_rule_band(t.draft_lines, t.goods, t.unit_bands).select("line_id", "low", "high")


def apply_seasonal_uplift(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.apply_seasonal_uplift(t.draft_lines, t.goods, t.uplift_rules).select(
        "line_id", "units_uplifted"
    )


def apply_product_multiplier(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.apply_product_multiplier(t.draft_lines, t.goods, t.unit_multipliers).select(
        "line_id", "units_adjusted"
    )


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.price_lines(t.draft_lines, t.goods).select("line_id", "amount")


def cap_group_total(spark: SparkSession, folder: str) -> DataFrame:
    sales = current_receipts(Tables(spark, folder).receipts)
    return T.cap_group_total(sales, ["store_id", "sale_date"], RECEIPT_DAY_CAP).select(
        "receipt_id", "units_capped", "amount_capped"
    )


def band_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.band_violations(current_receipts(t.receipts), t.goods, t.unit_bands)


def dense_store_day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return T.dense_store_day_revenue(
        spark, current_receipts(t.receipts), t.outlets, SPAN_START, SPAN_END
    )


def load_draft_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Prices the draft lines, appends them to a fresh fact, reads them back."""
    t = Tables(spark, folder)
    rows = T.load_draft_lines(t.draft_lines, t.goods, t.uplift_rules, t.unit_multipliers, DRAFT_DAY_CAP)
    target = new_run_dir(spark, "load_draft_lines")
    rows.withColumn("sale_month", month_start("sale_date")).write.mode("append").partitionBy(
        "sale_month"
    ).parquet(target)
    return spark.read.parquet(target).select(
        "line_id", "sale_date", "store_id", "product_id", "customer_id", "units_sold",
        F.col("total_amount"),
    )


_DAY_TYPE = """CASE WHEN isodow({d}) = 5 THEN 'friday'
                WHEN isodow({d}) >= 6 THEN 'weekend' ELSE 'weekday' END"""
_SEASON = """CASE WHEN month({d}) IN (4, 5, 6) THEN 'summer'
                WHEN month({d}) IN (11, 12, 1) THEN 'winter' ELSE 'normal' END"""
_FESTIVAL = """(month({d}) IN (10, 11) OR (month({d}) = 12 AND day({d}) >= 20)
                OR (month({d}) = 1 AND day({d}) <= 5))"""
_GRID = f"""(SELECT CAST(unnest(generate_series(DATE '{SPAN_START}', DATE '{SPAN_END}',
                                               INTERVAL 1 DAY)) AS DATE) AS d)"""

CALENDAR_FEATURES_SQL = f"""
SELECT DISTINCT sale_date, {_DAY_TYPE.format(d='sale_date')} AS day_type,
       {_FESTIVAL.format(d='sale_date')} AS is_festival, {_SEASON.format(d='sale_date')} AS season
FROM receipts
"""

DENSE_GRID_SQL = f"""
SELECT g.d AS grid_date, o.store_id FROM outlets o, {_GRID} g
"""


def _band_sql(lines: str) -> str:
    return f"""
l AS ({lines}),
m AS (SELECT l.line_key, b.low, b.high,
             row_number() OVER (PARTITION BY l.line_key ORDER BY b.priority) AS rn
      FROM l JOIN unit_bands b
        ON (b.category IS NULL OR b.category = l.category)
       AND (b.day_type IS NULL OR b.day_type = l.day_type)
       AND (b.season IS NULL OR b.season = l.season)),
banded AS (SELECT l.*, CAST(COALESCE(m.low, 1) AS INTEGER) AS low,
                  CAST(COALESCE(m.high, 2) AS INTEGER) AS high
           FROM l LEFT JOIN m ON m.line_key = l.line_key AND m.rn = 1)"""


ATTACH_RULE_BAND_SQL = "WITH " + _band_sql(f"""
    SELECT d.line_id AS line_key, g.category, {_DAY_TYPE.format(d='d.plan_date')} AS day_type,
           {_SEASON.format(d='d.plan_date')} AS season
    FROM draft_lines d LEFT JOIN goods g ON g.product_id = d.product_id""") + """
SELECT line_key AS line_id, low, high FROM banded
"""

BAND_VIOLATIONS_SQL = f"WITH {CURRENT_RECEIPTS_SQL}," + _band_sql(f"""
    SELECT c.receipt_id AS line_key, c.store_id, c.sale_date, c.product_id, c.units_sold,
           g.category, {_DAY_TYPE.format(d='c.sale_date')} AS day_type,
           {_SEASON.format(d='c.sale_date')} AS season
    FROM current_receipts c JOIN goods g ON g.product_id = c.product_id
    WHERE c.units_sold IS NOT NULL""") + """
SELECT line_key AS receipt_id, store_id, sale_date, product_id, units_sold, low, high
FROM banded WHERE units_sold < low OR units_sold > high
"""

APPLY_SEASONAL_UPLIFT_SQL = f"""
SELECT d.line_id,
       CAST(CASE WHEN u.category IS NOT NULL
                  AND (u.season = {_SEASON.format(d='d.plan_date')}
                       OR (u.on_festival AND {_FESTIVAL.format(d='d.plan_date')}))
                 THEN floor(d.units * u.factor) ELSE d.units END AS INTEGER) AS units_uplifted
FROM draft_lines d LEFT JOIN goods g ON g.product_id = d.product_id
LEFT JOIN uplift_rules u ON u.category = g.category
"""

APPLY_PRODUCT_MULTIPLIER_SQL = """
SELECT * FROM (
    SELECT d.line_id,
           CAST(greatest(0, floor(d.units * COALESCE(m.multiplier, 1))) AS INTEGER) AS units_adjusted
    FROM draft_lines d LEFT JOIN goods g ON g.product_id = d.product_id
    LEFT JOIN unit_multipliers m ON m.product_name = g.product_name)
WHERE units_adjusted > 0
"""

PRICE_LINES_SQL = """
SELECT d.line_id, CAST(round(d.units * g.unit_price * (1 - d.discount), 2) AS DECIMAL(18,2)) AS amount
FROM draft_lines d JOIN goods g ON g.product_id = d.product_id
"""

# Capping in exact integer cents: amount x cap / total, rounded half away from zero.
CAP_GROUP_TOTAL_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
t AS (SELECT store_id, sale_date, CAST(SUM(total_amount) * 100 AS HUGEINT) AS tc
      FROM current_receipts GROUP BY 1, 2),
j AS (SELECT c.receipt_id, c.units_sold, c.total_amount,
             CAST(c.total_amount * 100 AS HUGEINT) AS ac, t.tc,
             t.tc > {int(float(RECEIPT_DAY_CAP) * 100)} AND t.tc > 0 AS capped
      FROM current_receipts c JOIN t
        ON t.store_id IS NOT DISTINCT FROM c.store_id AND t.sale_date IS NOT DISTINCT FROM c.sale_date)
SELECT receipt_id,
       CAST(CASE WHEN capped AND units_sold IS NOT NULL
                 THEN greatest(1, (units_sold * CAST({int(float(RECEIPT_DAY_CAP) * 100)} AS HUGEINT)) // tc)
                 ELSE units_sold END AS INTEGER) AS units_capped,
       CASE WHEN capped AND total_amount IS NOT NULL
            THEN CAST(CAST(sign(ac) * ((2 * abs(ac) * {int(float(RECEIPT_DAY_CAP) * 100)} + tc) // (2 * tc))
                           AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))
            ELSE total_amount END AS amount_capped
FROM j
"""

DENSE_STORE_DAY_REVENUE_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
d AS (SELECT store_id, sale_date, SUM(total_amount) AS r FROM current_receipts GROUP BY 1, 2)
SELECT o.store_id, g.d AS sale_date, d.store_id IS NOT NULL AS has_sales,
       CAST(COALESCE(d.r, 0) AS DECIMAL(28,2)) AS revenue
FROM outlets o CROSS JOIN {_GRID} g
LEFT JOIN d ON d.store_id = o.store_id AND d.sale_date = g.d
"""

_DRAFT_CAP_CENTS = int(float(DRAFT_DAY_CAP) * 100)

# Draft load in exact integers: a4 is the line amount in 1/10000 units.
LOAD_DRAFT_LINES_SQL = f"""
WITH l AS (
    SELECT d.*, g.unit_price, g.product_name, g.category
    FROM draft_lines d JOIN goods g ON g.product_id = d.product_id),
u1 AS (
    SELECT l.*, CASE WHEN u.category IS NOT NULL
                      AND (u.season = {_SEASON.format(d='l.plan_date')}
                           OR (u.on_festival AND {_FESTIVAL.format(d='l.plan_date')}))
                     THEN CAST(floor(l.units * u.factor) AS BIGINT) ELSE l.units END AS u1
    FROM l LEFT JOIN uplift_rules u ON u.category = l.category),
u2 AS (
    SELECT u1.*, CAST(floor(u1.u1 * COALESCE(m.multiplier, 1)) AS BIGINT) AS u2
    FROM u1 LEFT JOIN unit_multipliers m ON m.product_name = u1.product_name),
p AS (
    SELECT *, CAST(u2 AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT)
              * CAST((1 - discount) * 100 AS HUGEINT) AS a4
    FROM u2
    WHERE units IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL AND u2 > 0),
t AS (SELECT store_id, plan_date, SUM(a4) AS t4 FROM p GROUP BY 1, 2),
j AS (SELECT p.*, t.t4, t.t4 > CAST({_DRAFT_CAP_CENTS} AS HUGEINT) * 100 AND t.t4 > 0 AS capped
      FROM p JOIN t ON t.store_id = p.store_id AND t.plan_date = p.plan_date)
SELECT line_id, plan_date AS sale_date, store_id, product_id, customer_id,
       CAST(CASE WHEN capped THEN greatest(1, (u2 * CAST({_DRAFT_CAP_CENTS} AS HUGEINT) * 100) // t4)
                 ELSE u2 END AS INTEGER) AS units_sold,
       CAST(CAST(CASE WHEN capped
                      THEN sign(a4) * ((2 * abs(a4) * {_DRAFT_CAP_CENTS} + t4) // (2 * t4))
                      ELSE sign(a4) * ((abs(a4) + 50) // 100) END AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(18,2)) AS total_amount
FROM j
"""
