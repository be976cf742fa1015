"""Revenue breakdowns by calendar, region, category, store and product.

All take ``sales`` (current sale lines) and the dimensions they need. As in
``reports``, the fact is reduced per join key (and per date where the
breakdown needs distinct sale days) before any join, so joins and windows
run over compact totals rather than sale lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import (
    day_type,
    is_festival,
    month_start,
    season,
    utc_date,
    week_start,
    weekday,
)
from tillroll.functions.money import ratio, relative_change
from tillroll.operators.keys import running_total
from tillroll.operators.versions import CURRENT_RECEIPTS_SQL
from tillroll.sources.writers import overwrite_partitions

SUM = "decimal(28,2)"


def _daily(sales: DataFrame, *keys: str) -> DataFrame:
    """Totals per ``keys`` and sale date: revenue, units, lines."""
    return sales.groupBy(*keys, "sale_date").agg(
        F.sum("total_amount").alias("revenue"),
        F.sum("units_sold").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_by_day_type(sales: DataFrame) -> DataFrame:
    """Revenue, units, lines and sale days by day type of the sale date."""
    return (
        _daily(sales)
        .groupBy(day_type("sale_date").alias("day_type"))
        .agg(
            F.sum("revenue").cast(SUM).alias("total_revenue"),
            F.sum("units").cast("bigint").alias("total_units"),
            F.sum("lines").cast("bigint").alias("num_transactions"),
            F.count(F.lit(1)).alias("sale_days"),
        )
    )


REVENUE_BY_DAY_TYPE_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT CASE WHEN isodow(sale_date) = 5 THEN 'friday'
            WHEN isodow(sale_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_revenue,
       CAST(SUM(units_sold) AS BIGINT) AS total_units,
       COUNT(*) AS num_transactions,
       COUNT(DISTINCT sale_date) AS sale_days
FROM current_receipts GROUP BY 1
"""

_SEASON_SQL = """CASE WHEN month({d}) IN (4, 5, 6) THEN 'summer'
            WHEN month({d}) IN (11, 12, 1) THEN 'winter' ELSE 'normal' END"""
_FESTIVAL_SQL = """(month({d}) IN (10, 11) OR (month({d}) = 12 AND day({d}) >= 20)
            OR (month({d}) = 1 AND day({d}) <= 5))"""


def revenue_by_season(sales: DataFrame) -> DataFrame:
    """Revenue, lines and sale days by season and festival flag."""
    return (
        _daily(sales)
        .groupBy(season("sale_date").alias("season"), is_festival("sale_date").alias("is_festival"))
        .agg(
            F.sum("revenue").cast(SUM).alias("total_revenue"),
            F.sum("lines").cast("bigint").alias("num_transactions"),
            F.count(F.lit(1)).alias("sale_days"),
        )
    )


REVENUE_BY_SEASON_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT {_SEASON_SQL.format(d='sale_date')} AS season,
       {_FESTIVAL_SQL.format(d='sale_date')} AS is_festival,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_revenue,
       COUNT(*) AS num_transactions,
       COUNT(DISTINCT sale_date) AS sale_days
FROM current_receipts GROUP BY 1, 2
"""


def festival_lift_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: revenue per sale day at festival time against other days."""
    per_day = (
        _daily(sales, "product_id")
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "sale_date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    fest = is_festival("sale_date")
    agg = per_day.groupBy("category").agg(
        F.sum(F.when(fest, F.col("revenue"))).cast(SUM).alias("festival_revenue"),
        F.sum(F.when(~fest, F.col("revenue"))).cast(SUM).alias("regular_revenue"),
        F.count(F.when(fest, 1)).alias("festival_days"),
        F.count(F.when(~fest, 1)).alias("regular_days"),
    )
    per_fest = F.try_divide(F.col("festival_revenue").cast("double"), F.col("festival_days").cast("double"))
    per_reg = F.try_divide(F.col("regular_revenue").cast("double"), F.col("regular_days").cast("double"))
    lift = F.when(
        (F.col("festival_days") > 0) & (F.col("regular_days") > 0) & (F.col("regular_revenue") != 0),
        F.try_divide(per_fest, per_reg),
    )
    return agg.withColumn("lift", lift)


FESTIVAL_LIFT_BY_CATEGORY_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
d AS (
    SELECT g.category, c.sale_date, SUM(c.total_amount) AS revenue,
           {_FESTIVAL_SQL.format(d='c.sale_date')} AS fest
    FROM current_receipts c JOIN goods g ON c.product_id = g.product_id
    GROUP BY g.category, c.sale_date),
a AS (
    SELECT category,
           CAST(SUM(revenue) FILTER (WHERE fest) AS DECIMAL(28,2)) AS festival_revenue,
           CAST(SUM(revenue) FILTER (WHERE NOT fest) AS DECIMAL(28,2)) AS regular_revenue,
           COUNT(*) FILTER (WHERE fest) AS festival_days,
           COUNT(*) FILTER (WHERE NOT fest) AS regular_days
    FROM d GROUP BY category)
SELECT *, CASE WHEN festival_days > 0 AND regular_days > 0 AND regular_revenue <> 0
               THEN (CAST(festival_revenue AS DOUBLE) / festival_days)
                    / (CAST(regular_revenue AS DOUBLE) / regular_days) END AS lift
FROM a
"""


def _monthly_by_store(sales: DataFrame) -> DataFrame:
    return sales.groupBy("store_id", month_start("sale_date").alias("month")).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def monthly_revenue_by_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, lines and selling stores per region and calendar month."""
    return (
        _monthly_by_store(sales)
        .join(stores.select("store_id", "region"), "store_id")
        .groupBy("region", "month")
        .agg(
            F.sum("revenue").cast(SUM).alias("revenue"),
            F.sum("lines").cast("bigint").alias("num_transactions"),
            F.count_distinct("store_id").alias("stores"),
        )
    )


MONTHLY_REVENUE_BY_REGION_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT o.region, CAST(date_trunc('month', c.sale_date) AS DATE) AS month,
       CAST(SUM(c.total_amount) AS DECIMAL(28,2)) AS revenue,
       COUNT(*) AS num_transactions,
       COUNT(DISTINCT c.store_id) AS stores
FROM current_receipts c JOIN outlets o ON c.store_id = o.store_id
GROUP BY 1, 2
"""


def category_share_by_region(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of revenue within each region."""
    cells = (
        sales.groupBy("store_id", "product_id")
        .agg(F.sum("total_amount").alias("revenue"))
        .join(stores.select("store_id", "region"), "store_id")
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("region", "category")
        .agg(F.sum("revenue").cast(SUM).alias("revenue"))
    )
    totals = cells.groupBy(F.col("region").alias("_region")).agg(
        F.sum("revenue").alias("_region_total")
    )
    return (
        cells.join(totals, F.col("region").eqNullSafe(F.col("_region")))
        .select("region", "category", "revenue",
                ratio(F.col("revenue"), F.col("_region_total")).alias("share"))
    )


CATEGORY_SHARE_BY_REGION_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
cells AS (
    SELECT o.region, g.category, SUM(c.total_amount) AS revenue
    FROM current_receipts c
    JOIN outlets o ON c.store_id = o.store_id
    JOIN goods g ON c.product_id = g.product_id
    GROUP BY 1, 2)
SELECT region, category, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY region) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY region) AS DOUBLE)
       END AS share
FROM cells
"""


def revenue_by_customer_segment(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, units, lines and buying customers per customer segment as stored."""
    per_customer = (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("total_amount").alias("_revenue"),
            F.sum("units_sold").alias("_units"),
            F.count(F.lit(1)).alias("_lines"),
        )
        .join(customers.select("customer_id", "customer_segment"), "customer_id")
    )
    return per_customer.groupBy("customer_segment").agg(
        F.sum("_revenue").cast(SUM).alias("total_revenue"),
        F.sum("_units").cast("bigint").alias("total_units"),
        F.sum("_lines").cast("bigint").alias("num_transactions"),
        F.count_distinct("customer_id").alias("customers"),
    )


REVENUE_BY_CUSTOMER_SEGMENT_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT s.customer_segment,
       CAST(SUM(c.total_amount) AS DECIMAL(28,2)) AS total_revenue,
       CAST(SUM(c.units_sold) AS BIGINT) AS total_units,
       COUNT(*) AS num_transactions,
       COUNT(DISTINCT c.customer_id) AS customers
FROM current_receipts c JOIN shoppers s ON c.customer_id = s.customer_id
GROUP BY 1
"""


def weekly_store_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, units, lines and sale days per store and ISO week (Monday start)."""
    return (
        _daily(sales, "store_id")
        .groupBy("store_id", week_start("sale_date").alias("week_start"))
        .agg(
            F.sum("revenue").cast(SUM).alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.count(F.lit(1)).alias("sale_days"),
        )
    )


WEEKLY_STORE_REVENUE_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT store_id, CAST(sale_date - CAST(isodow(sale_date) - 1 AS INTEGER) AS DATE) AS week_start,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(units_sold) AS BIGINT) AS units,
       COUNT(*) AS lines,
       COUNT(DISTINCT sale_date) AS sale_days
FROM current_receipts GROUP BY 1, 2
"""


def rolling_7day_store_revenue(sales: DataFrame) -> DataFrame:
    """Per store and sale day: revenue of the 7 calendar days ending that day.

    A range frame over the day number makes the window calendar days, not
    rows; each store's window holds one row per active day.
    """
    daily = sales.groupBy("store_id", "sale_date").agg(
        F.sum("total_amount").cast(SUM).alias("revenue")
    )
    w = (
        Window.partitionBy("store_id")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-6, Window.currentRow)
    )
    return daily.select(
        "store_id",
        "sale_date",
        "revenue",
        F.sum("revenue").over(w).cast(SUM).alias("revenue_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days"),
    )


ROLLING_7DAY_STORE_REVENUE_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
d AS (SELECT store_id, sale_date, SUM(total_amount) AS revenue
      FROM current_receipts GROUP BY 1, 2)
SELECT a.store_id, a.sale_date, CAST(a.revenue AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(b.revenue) AS DECIMAL(28,2)) AS revenue_7d,
       CAST(COUNT(*) AS INTEGER) AS active_days
FROM d a JOIN d b ON a.store_id = b.store_id
 AND b.sale_date BETWEEN a.sale_date - INTERVAL 6 DAY AND a.sale_date
GROUP BY a.store_id, a.sale_date, a.revenue
"""


def store_rank_in_region(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores ranked by revenue within their region (ties share a rank)."""
    per_store = (
        sales.groupBy("store_id")
        .agg(F.sum("total_amount").cast(SUM).alias("revenue"))
        .join(stores.select("store_id", "store_name", "region"), "store_id")
    )
    totals = per_store.groupBy(F.col("region").alias("_region")).agg(
        F.sum("revenue").alias("_region_total")
    )
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc_nulls_last())
    ranked = per_store.withColumn("rank_in_region", F.rank().over(w).cast("int"))
    return ranked.join(totals, F.col("region").eqNullSafe(F.col("_region"))).select(
        "region",
        "store_id",
        "store_name",
        "revenue",
        "rank_in_region",
        ratio(F.col("revenue"), F.col("_region_total")).alias("share"),
    )


STORE_RANK_IN_REGION_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
s AS (SELECT o.region, o.store_id, o.store_name, SUM(c.total_amount) AS revenue
      FROM current_receipts c JOIN outlets o ON c.store_id = o.store_id
      GROUP BY 1, 2, 3)
SELECT region, store_id, store_name, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(rank() OVER (PARTITION BY region ORDER BY revenue DESC NULLS LAST) AS INTEGER)
           AS rank_in_region,
       CASE WHEN SUM(revenue) OVER (PARTITION BY region) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY region) AS DOUBLE)
       END AS share
FROM s
"""


def _product_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    return (
        sales.groupBy("product_id")
        .agg(
            F.sum("total_amount").cast(SUM).alias("revenue"),
            F.sum("units_sold").cast("bigint").alias("units"),
        )
        .join(products.select("product_id", "product_name", "category"), "product_id")
    )


def top_products_per_category(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue within each category.

    ``row_number() <= k`` is planned as a WindowGroupLimit, so each task keeps
    only its own top ``k`` per category before the exchange.
    """
    w = Window.partitionBy("category").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_id").asc()
    )
    return (
        _product_totals(sales, products)
        .withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
        .select("category", "position", "product_id", "product_name", "revenue", "units")
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
p AS (SELECT g.category, g.product_id, g.product_name,
             CAST(SUM(c.total_amount) AS DECIMAL(28,2)) AS revenue,
             CAST(SUM(c.units_sold) AS BIGINT) AS units
      FROM current_receipts c JOIN goods g ON c.product_id = g.product_id
      GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category
                     ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS position
      FROM p)
SELECT category, position, product_id, product_name, revenue, units FROM r WHERE position <= 5
"""


def pareto_products(sales: DataFrame, products: DataFrame, share: float = 0.80) -> DataFrame:
    """The smallest set of top products that together earn ``share`` of revenue."""
    listed = (
        _product_totals(sales, products)
        .filter(F.col("revenue") > 0)
        .select("product_id", "product_name", "revenue")
    )
    total = listed.agg(F.sum("revenue")).scalar()
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    cum = running_total(listed, order, "revenue", "cum_revenue")
    return (
        cum.withColumn("cum_share", ratio(F.col("cum_revenue"), total))
        .filter(ratio(F.col("cum_revenue") - F.col("revenue"), total) < share)
        .select(
            "product_id",
            "product_name",
            "revenue",
            F.col("cum_revenue").cast("decimal(38,2)").alias("cum_revenue"),
            "cum_share",
        )
    )


PARETO_PRODUCTS_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
p AS (SELECT g.product_id, g.product_name, SUM(c.total_amount) AS revenue
      FROM current_receipts c JOIN goods g ON c.product_id = g.product_id
      GROUP BY 1, 2 HAVING SUM(c.total_amount) > 0),
r AS (SELECT *, SUM(revenue) OVER (ORDER BY revenue DESC, product_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(revenue) OVER () AS total
      FROM p)
SELECT product_id, product_name, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(cum AS DECIMAL(38,2)) AS cum_revenue,
       CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share
FROM r WHERE CAST(cum - revenue AS DOUBLE) / CAST(total AS DOUBLE) < 0.8
"""


def store_weekday_profile(sales: DataFrame) -> DataFrame:
    """Each store's average revenue per active day, by day of the week."""
    return (
        _daily(sales, "store_id")
        .groupBy("store_id", weekday("sale_date").alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("active_days"),
            F.sum("revenue").cast(SUM).alias("revenue"),
        )
        .withColumn("avg_daily_revenue", ratio(F.col("revenue"), F.col("active_days")))
    )


STORE_WEEKDAY_PROFILE_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT store_id, CAST(isodow(sale_date) - 1 AS INTEGER) AS weekday,
       COUNT(DISTINCT sale_date) AS active_days,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(total_amount) AS DOUBLE) / COUNT(DISTINCT sale_date) AS avg_daily_revenue
FROM current_receipts GROUP BY 1, 2
"""


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue against the calendar month just before (no gap skipping)."""
    monthly = (
        sales.filter(F.col("sale_date") >= F.lit("2024-01-01").cast("date"))
        .groupBy(month_start("sale_date").alias("month"))
        .agg(F.sum("total_amount").cast(SUM).alias("revenue"))
    )
    prev = monthly.select(
        F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev_revenue")
    )
    return monthly.join(prev, "month", "left").select(
        "month", "revenue", "prev_revenue",
        relative_change(F.col("revenue"), F.col("prev_revenue")).alias("growth"),
    )


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, SUM(total_amount) AS revenue
      FROM current_receipts WHERE sale_date >= DATE '2024-01-01' GROUP BY 1)
SELECT a.month, CAST(a.revenue AS DECIMAL(28,2)) AS revenue,
       CAST(b.revenue AS DECIMAL(28,2)) AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (CAST(a.revenue AS DOUBLE) - CAST(b.revenue AS DOUBLE))
                                      / CAST(b.revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""


def year_over_year_monthly(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per region and month against the same month a year earlier."""
    monthly = (
        _monthly_by_store(sales)
        .join(stores.select("store_id", "region"), "store_id")
        .groupBy("region", "month")
        .agg(F.sum("revenue").cast(SUM).alias("revenue"))
    )
    last_year = monthly.select(
        F.col("region").alias("_region"),
        F.add_months("month", 12).alias("_month"),
        F.col("revenue").alias("last_year_revenue"),
    )
    joined = monthly.join(
        last_year,
        monthly["region"].eqNullSafe(last_year["_region"]) & (monthly["month"] == last_year["_month"]),
        "left",
    )
    return joined.select(
        "region", "month", "revenue", "last_year_revenue",
        relative_change(F.col("revenue"), F.col("last_year_revenue")).alias("yoy"),
    )


YEAR_OVER_YEAR_MONTHLY_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
m AS (SELECT o.region, CAST(date_trunc('month', c.sale_date) AS DATE) AS month,
             SUM(c.total_amount) AS revenue
      FROM current_receipts c JOIN outlets o ON c.store_id = o.store_id GROUP BY 1, 2)
SELECT a.region, a.month, CAST(a.revenue AS DECIMAL(28,2)) AS revenue,
       CAST(b.revenue AS DECIMAL(28,2)) AS last_year_revenue,
       CASE WHEN b.revenue <> 0 THEN (CAST(a.revenue AS DOUBLE) - CAST(b.revenue AS DOUBLE))
                                      / CAST(b.revenue AS DOUBLE) END AS yoy
FROM m a LEFT JOIN m b ON a.region IS NOT DISTINCT FROM b.region
 AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
"""


def cap_breach_days(sales: DataFrame, cap: float | str = "500000.00") -> DataFrame:
    """Store-days whose revenue exceeded ``cap``, and by how much."""
    cap_c = F.lit(str(cap)).cast("decimal(18,2)")
    return (
        sales.groupBy("store_id", "sale_date")
        .agg(F.sum("total_amount").cast(SUM).alias("revenue"))
        .filter(F.col("revenue") > cap_c)
        .withColumn("over_by", (F.col("revenue") - cap_c).cast("decimal(29,2)"))
    )


CAP_BREACH_DAYS_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT store_id, sale_date, CAST(SUM(total_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(total_amount) - 500000.00 AS DECIMAL(29,2)) AS over_by
FROM current_receipts GROUP BY 1, 2 HAVING SUM(total_amount) > 500000.00
"""


def product_returns(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return lines and refunds per product, with the return rate."""
    is_return = F.col("units_sold") < 0
    per_product = sales.groupBy("product_id").agg(
        F.count(F.when(is_return, 1)).alias("return_lines"),
        (-F.sum(F.when(is_return, F.col("units_sold")))).cast("bigint").alias("returned_units"),
        (-F.sum(F.when(is_return, F.col("total_amount")))).cast(SUM).alias("refunded"),
        F.sum(F.when(F.col("units_sold") > 0, F.col("units_sold"))).cast("bigint").alias("sold_units"),
    )
    return (
        per_product.filter(F.col("return_lines") > 0)
        .join(products.select("product_id", "product_name"), "product_id")
        .select(
            "product_id", "product_name", "return_lines", "returned_units", "refunded",
            "sold_units", ratio(F.col("returned_units"), F.col("sold_units")).alias("return_rate"),
        )
    )


PRODUCT_RETURNS_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
p AS (SELECT g.product_id, g.product_name,
             COUNT(*) FILTER (WHERE c.units_sold < 0) AS return_lines,
             CAST(-SUM(c.units_sold) FILTER (WHERE c.units_sold < 0) AS BIGINT) AS returned_units,
             CAST(-SUM(c.total_amount) FILTER (WHERE c.units_sold < 0) AS DECIMAL(28,2)) AS refunded,
             CAST(SUM(c.units_sold) FILTER (WHERE c.units_sold > 0) AS BIGINT) AS sold_units
      FROM current_receipts c JOIN goods g ON c.product_id = g.product_id
      GROUP BY 1, 2)
SELECT *, CASE WHEN sold_units <> 0 THEN CAST(returned_units AS DOUBLE) / sold_units END AS return_rate
FROM p WHERE return_lines > 0
"""


def realized_discount_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Average discount actually given per category: paid against list value.

    List value is units times list price per line; as the price is per
    product, the per-product units total times the price is the same exact
    sum, so the fact is reduced per product before the join.
    """
    per_product = (
        sales.filter((F.col("units_sold") >= 1) & F.col("total_amount").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("units_sold").alias("_units"),
            F.sum("total_amount").alias("_paid"),
        )
        .join(
            products.filter(F.col("unit_price") > 0).select("product_id", "category", "unit_price"),
            "product_id",
        )
    )
    agg = per_product.groupBy("category").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum(F.col("_units").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)").alias("list_total"),
        F.sum("_paid").cast(SUM).alias("paid_total"),
    )
    return agg.withColumn(
        "discount",
        F.when(F.col("list_total") != 0, F.lit(1.0) - ratio(F.col("paid_total"), F.col("list_total"))),
    )


REALIZED_DISCOUNT_BY_CATEGORY_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
a AS (SELECT g.category, COUNT(*) AS lines,
             CAST(SUM(c.units_sold * g.unit_price) AS DECIMAL(38,2)) AS list_total,
             CAST(SUM(c.total_amount) AS DECIMAL(28,2)) AS paid_total
      FROM current_receipts c JOIN goods g ON c.product_id = g.product_id
      WHERE c.units_sold >= 1 AND c.total_amount IS NOT NULL AND g.unit_price > 0
      GROUP BY 1)
SELECT *, CASE WHEN list_total <> 0
               THEN 1.0 - CAST(paid_total AS DOUBLE) / CAST(list_total AS DOUBLE) END AS discount
FROM a
"""


def daily_sales_aggregate(sales: DataFrame) -> DataFrame:
    """Store, product and day totals that dashboards read instead of lines."""
    return sales.groupBy("sale_date", "store_id", "product_id").agg(
        F.sum("units_sold").cast("bigint").alias("units"),
        F.sum("total_amount").cast(SUM).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
    )


def write_daily_sales_aggregate(aggregate: DataFrame, path: str) -> None:
    """Stores the aggregate partitioned by sale month, replacing only the
    months present in ``aggregate``; other months keep their rows."""
    overwrite_partitions(
        aggregate.withColumn("sale_month", month_start("sale_date")), path, ["sale_month"]
    )


DAILY_SALES_AGGREGATE_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT sale_date, store_id, product_id,
       CAST(SUM(units_sold) AS BIGINT) AS units,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS revenue,
       COUNT(*) AS lines,
       COUNT(DISTINCT customer_id) AS customers
FROM current_receipts GROUP BY 1, 2, 3
"""


def late_arrival_profile(receipts: DataFrame) -> DataFrame:
    """How late rows reach the feed, per store and month of sale (all rows)."""
    lag = F.datediff(utc_date("loaded_at"), F.col("sale_date"))
    return (
        receipts.filter(F.col("sale_date") >= F.lit("2024-01-01").cast("date"))
        .groupBy("store_id", month_start("sale_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(lag > 1, 1)).alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
        .withColumn("late_share", ratio(F.col("late_rows"), F.col("rows")))
    )


LATE_ARRIVAL_PROFILE_SQL = """
SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - sale_date > 1) AS late_rows,
       CAST(MAX(CAST(timezone('UTC', loaded_at) AS DATE) - sale_date) AS INTEGER) AS max_lag_days,
       CAST(COUNT(*) FILTER (WHERE CAST(timezone('UTC', loaded_at) AS DATE) - sale_date > 1) AS DOUBLE)
           / COUNT(*) AS late_share
FROM receipts WHERE sale_date >= DATE '2024-01-01'
GROUP BY 1, 2
"""
