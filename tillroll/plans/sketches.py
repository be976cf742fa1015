"""Approximate and one-pass summaries over the whole fact.

Each is a single grouped aggregation whose partial state merges across tasks
(HyperLogLog++ registers, quantile summaries, per-key counts), so the work
is one scan with map-side combining and memory per group stays bounded
whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.sources.writers import ensure_checkpoint_dir

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per store and month (HyperLogLog++).

    With ``rsd`` 0.01 the estimate's relative standard error is 1%, and the
    sketch switches to exact linear counting for small groups. Rows are brought
    together by group first: else every task holds a sketch, some 13 KB, of every
    store and month.
    """
    return (
        sales.filter(F.col("customer_id").isNotNull())
        .select("store_id", month_start("sale_date").alias("month"), "customer_id")
        .repartition("store_id", "month")
        .groupBy("store_id", "month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))
    )


def approx_amount_quantiles(
    sales: DataFrame, products: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per category.

    ``percentile_approx`` returns values that occur in the group, with a rank
    error of at most 1/``accuracy`` of the group size.
    """
    lines = sales.filter(F.col("total_amount").isNotNull()).join(
        products.select("product_id", "category"), "product_id"
    )
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    ).select(
        "category",
        "lines",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


def heavy_hitter_products(sales: DataFrame, share: float = 0.001) -> DataFrame:
    """Products with more than ``share`` of all current lines, with their counts.

    The per-product count is one grouped pass with map-side partial counts,
    so a hot product is combined inside each task before the exchange and
    memory per task is bounded by the products it sees. The counts are exact,
    which is within any error allowance.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    per_product = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")).checkpoint(eager=True)
    total = per_product.agg(F.sum("lines")).scalar()
    return per_product.filter(F.col("lines") > total * F.lit(share)).select("product_id", "lines")
