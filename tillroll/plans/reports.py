"""The dashboard's revenue reports over the star schema.

Every report takes ``sales`` (one row per valid sale line, e.g. the output of
``current_receipts``) and the dimensions it needs. Joins to a dimension are
inner, as the dashboard reports them: sales of unknown keys drop out.

Scale notes. The fact is first reduced to one row per join key (product or
store) with partial aggregation on the map side, and only then joined to
the dimension and regrouped. The join therefore sees one row per key instead
of one per sale line, hot keys collapse before the exchange, and Spark picks
a broadcast or a shuffle join from the measured size of the reduced sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.operators.versions import CURRENT_RECEIPTS_SQL
from tillroll.plans.loader import INGEST_RECEIPTS_SQL

SUM_TYPE = "decimal(28,2)"


def _totals_by(sales: DataFrame, key: str) -> DataFrame:
    """Partial totals per join key: revenue, units and line count."""
    return sales.groupBy(key).agg(
        F.sum("total_amount").alias("_revenue"),
        F.sum("units_sold").alias("_units"),
        F.count(F.lit(1)).alias("_lines"),
    )


def _rollup(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("_revenue").cast(SUM_TYPE).alias("total_revenue"),
        F.sum("_units").cast("bigint").alias("total_units"),
        F.sum("_lines").cast("bigint").alias("num_transactions"),
    )


def sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and line count per product category, highest revenue first."""
    per_product = _totals_by(sales, "product_id").join(
        products.select("product_id", "category"), "product_id"
    )
    return _rollup(per_product, "category").orderBy(
        F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_first()
    )


SALES_BY_CATEGORY_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT g.category,
       CAST(SUM(c.total_amount) AS DECIMAL(28,2)) AS total_revenue,
       CAST(SUM(c.units_sold) AS BIGINT) AS total_units,
       COUNT(*) AS num_transactions
FROM current_receipts c JOIN goods g ON c.product_id = g.product_id
GROUP BY g.category
ORDER BY total_revenue DESC NULLS FIRST, g.category NULLS FIRST
"""


def monthly_revenue_trend(sales: DataFrame) -> DataFrame:
    """Revenue and line count per calendar month, oldest first."""
    return (
        sales.groupBy(month_start("sale_date").alias("month"))
        .agg(
            F.sum("total_amount").cast(SUM_TYPE).alias("monthly_revenue"),
            F.count(F.lit(1)).alias("num_transactions"),
        )
        .orderBy("month")
    )


MONTHLY_REVENUE_TREND_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS monthly_revenue,
       COUNT(*) AS num_transactions
FROM current_receipts
GROUP BY 1
ORDER BY 1
"""


def top_products(sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (product_name, category) groups with the highest revenue."""
    per_product = _totals_by(sales, "product_id").join(
        products.select("product_id", "product_name", "category"), "product_id"
    )
    return (
        per_product.groupBy("product_name", "category")
        .agg(
            F.sum("_revenue").cast(SUM_TYPE).alias("total_revenue"),
            F.sum("_units").cast("bigint").alias("total_units"),
        )
        .orderBy(
            F.col("total_revenue").desc_nulls_first(),
            F.col("product_name").asc_nulls_first(),
            F.col("category").asc_nulls_first(),
        )
        .limit(n)
    )


TOP_PRODUCTS_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT g.product_name, g.category,
       CAST(SUM(c.total_amount) AS DECIMAL(28,2)) AS total_revenue,
       CAST(SUM(c.units_sold) AS BIGINT) AS total_units
FROM current_receipts c JOIN goods g ON c.product_id = g.product_id
GROUP BY g.product_name, g.category
ORDER BY total_revenue DESC NULLS FIRST, g.product_name NULLS FIRST, g.category NULLS FIRST
LIMIT 10
"""


def regional_performance(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, units, lines and revenue per selling store for each region."""
    per_store = _totals_by(sales, "store_id").join(
        stores.select("store_id", "region"), "store_id"
    )
    return (
        per_store.groupBy("region")
        .agg(
            F.sum("_revenue").cast(SUM_TYPE).alias("total_revenue"),
            F.sum("_units").cast("bigint").alias("total_units"),
            F.sum("_lines").cast("bigint").alias("num_transactions"),
            F.count_distinct("store_id").alias("_stores"),
        )
        .select(
            "region",
            "total_revenue",
            "total_units",
            "num_transactions",
            F.round(F.col("total_revenue") / F.col("_stores"), 2)
            .cast("decimal(38,2)")
            .alias("avg_revenue_per_store"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("region").asc_nulls_first())
    )


# The per-store average is rounded half away from zero in exact integer cents.
REGIONAL_PERFORMANCE_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
by_region AS (
    SELECT s.region,
           SUM(c.total_amount) AS revenue,
           SUM(c.units_sold) AS units,
           COUNT(*) AS lines,
           COUNT(DISTINCT s.store_id) AS stores
    FROM current_receipts c JOIN outlets s ON c.store_id = s.store_id
    GROUP BY s.region)
SELECT region,
       CAST(revenue AS DECIMAL(28,2)) AS total_revenue,
       CAST(units AS BIGINT) AS total_units,
       lines AS num_transactions,
       CAST(CAST(sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + stores)
                                  // (2 * stores)) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(38,2)) AS avg_revenue_per_store
FROM by_region
ORDER BY total_revenue DESC NULLS FIRST, region NULLS FIRST
"""


def publish_dashboard_reports(
    spark: SparkSession, sales: DataFrame, products: DataFrame, stores: DataFrame, target_root: str
) -> DataFrame:
    """Writes the four dashboard reports, each to its own table (replacing
    earlier contents); returns the rows read back per report."""
    built = {
        "sales_by_category": sales_by_category(sales, products),
        "monthly_revenue_trend": monthly_revenue_trend(sales),
        "top_products": top_products(sales, products, 10),
        "regional_performance": regional_performance(sales, stores),
    }
    counts = []
    for name, df in built.items():
        df.write.mode("overwrite").parquet(f"{target_root}/{name}")
        counts.append(
            spark.read.parquet(f"{target_root}/{name}").agg(
                F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


PUBLISH_DASHBOARD_REPORTS_SQL = f"""
SELECT 'sales_by_category' AS report, COUNT(*) AS row_count FROM ({SALES_BY_CATEGORY_SQL})
UNION ALL SELECT 'monthly_revenue_trend', COUNT(*) FROM ({MONTHLY_REVENUE_TREND_SQL})
UNION ALL SELECT 'top_products', COUNT(*) FROM ({TOP_PRODUCTS_SQL})
UNION ALL SELECT 'regional_performance', COUNT(*) FROM ({REGIONAL_PERFORMANCE_SQL})
"""


def incremental_report_refresh(
    spark: SparkSession, sales: DataFrame, batch: DataFrame, report_path: str
) -> DataFrame:
    """Refreshes a stored monthly trend (partitioned by ``month``) after a load.

    Only the months holding a sale date of a batch row (any version) are
    recomputed from ``sales`` and rewritten; other months keep their stored
    rows. A touched month left without sales is rewritten empty. Returns the
    whole trend read back, with ``changed`` marking the rewritten months.
    """
    touched = batch.select(month_start("sale_date").alias("month")).distinct()
    fresh = monthly_revenue_trend(
        sales.join(touched, month_start("sale_date") == F.col("month"), "left_semi")
    )
    fresh = fresh.select("monthly_revenue", "num_transactions", "month")
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "month"
    ).parquet(report_path)
    emptied = touched.join(fresh.select("month"), "month", "left_anti")
    for row in emptied.collect():  # at most the months of one batch
        spark.createDataFrame([], fresh.drop("month").schema).write.mode("overwrite").parquet(
            f"{report_path}/month={row['month'].isoformat()}"
        )
    stored = spark.read.parquet(report_path)
    return stored.join(touched.withColumn("changed", F.lit(True)), "month", "left").select(
        F.col("month").cast("date").alias("month"),
        "monthly_revenue",
        "num_transactions",
        F.coalesce(F.col("changed"), F.lit(False)).alias("changed"),
    )


def ingested_sales_reports(
    fact: DataFrame, products: DataFrame, stores: DataFrame, start=None, end=None, n: int = 10
) -> DataFrame:
    """The four dashboard reports on the loaded fact, for sale dates ``start`` to ``end``.

    ``fact`` is partitioned by ``sale_month`` and holds valid receipts only, so
    nothing is resolved again. The range is stated on the partition column too:
    only the months it touches are read. Without a date the range is open on that
    side; a reversed range gives no rows. ``report`` names the report of a row;
    columns that it lacks are null.
    """
    for date, bound in ((start, "ge"), (end, "le")):
        if date is not None:
            day = F.lit(date).cast("date")
            keep = (F.col("sale_month") >= month_start(day)) & (F.col("sale_date") >= day)
            if bound == "le":
                keep = (F.col("sale_month") <= month_start(day)) & (F.col("sale_date") <= day)
            fact = fact.filter(keep)
    built = {
        "sales_by_category": sales_by_category(fact, products),
        "monthly_revenue_trend": monthly_revenue_trend(fact).withColumnRenamed("monthly_revenue", "total_revenue"),
        "top_products": top_products(fact, products, n),
        "regional_performance": regional_performance(fact, stores),
    }
    columns = {
        "month": "date",
        "category": "string",
        "product_name": "string",
        "region": "string",
        "total_revenue": SUM_TYPE,
        "total_units": "bigint",
        "num_transactions": "bigint",
        "avg_revenue_per_store": "decimal(38,2)",
    }
    rows = [
        df.select(F.lit(name).alias("report"), *(F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()))
        for name, df in built.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def _on_fact(statement: str) -> str:
    """The statement with the loaded fact in place of the current receipts."""
    return statement.replace(f"WITH {CURRENT_RECEIPTS_SQL}", f"WITH current_receipts AS ({INGEST_RECEIPTS_SQL})")


INGESTED_SALES_REPORTS_SQL = f"""
SELECT 'sales_by_category' AS report, CAST(NULL AS DATE) AS month, category, NULL AS product_name, NULL AS region,
       total_revenue, total_units, num_transactions, CAST(NULL AS DECIMAL(38,2)) AS avg_revenue_per_store
FROM ({_on_fact(SALES_BY_CATEGORY_SQL)})
UNION ALL SELECT 'monthly_revenue_trend', month, NULL, NULL, NULL, monthly_revenue, NULL, num_transactions, NULL
FROM ({_on_fact(MONTHLY_REVENUE_TREND_SQL)})
UNION ALL SELECT 'top_products', NULL, category, product_name, NULL, total_revenue, total_units, NULL, NULL
FROM ({_on_fact(TOP_PRODUCTS_SQL)})
UNION ALL SELECT 'regional_performance', NULL, NULL, NULL, region, total_revenue, total_units, num_transactions, avg_revenue_per_store
FROM ({_on_fact(REGIONAL_PERFORMANCE_SQL)})
"""
