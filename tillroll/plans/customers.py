"""Customer analytics: purchase summaries, RFM scores, cohorts, baskets.

Customer-level work is a grouped aggregate keyed by customer; global
orderings (RFM quintiles) use the distributed position helper instead of an
unpartitioned window, so no step needs all customers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.money import ratio
from tillroll.functions.text import fold_segment
from tillroll.operators.keys import consecutive_index
from tillroll.operators.versions import CURRENT_RECEIPTS_SQL
from tillroll.sources.writers import ensure_checkpoint_dir

SUM = "decimal(28,2)"
FIRST_SALE_DATE = "2024-01-01"


def customer_purchase_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buying customer: lines, revenue, distinct stores, first and last purchase."""
    per_customer = (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("total_amount").cast(SUM).alias("revenue"),
            F.count_distinct("store_id").alias("stores"),
            F.min("sale_date").alias("first_purchase"),
            F.max("sale_date").alias("last_purchase"),
        )
    )
    return per_customer.join(customers.select("customer_id", "customer_segment"), "customer_id").select(
        "customer_id", "customer_segment", "lines", "revenue", "stores", "first_purchase", "last_purchase"
    )


CUSTOMER_PURCHASE_SUMMARY_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT c.customer_id, s.customer_segment, COUNT(*) AS lines,
       CAST(SUM(c.total_amount) AS DECIMAL(28,2)) AS revenue,
       COUNT(DISTINCT c.store_id) AS stores,
       min(c.sale_date) AS first_purchase, max(c.sale_date) AS last_purchase
FROM current_receipts c JOIN shoppers s ON s.customer_id = c.customer_id
GROUP BY 1, 2
"""


def _score(df: DataFrame, order: list, name: str, n) -> DataFrame:
    pos = consecutive_index(df, order, "_pos")
    return pos.withColumn(
        name, (F.lit(1) + F.floor(F.lit(5) * (F.col("_pos") - 1) / n)).cast("int")
    ).drop("_pos")


def customer_rfm_scores(sales: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 (5 best) per buying customer.

    Customers are ordered worst first for each measure, ties by id; the one
    at position i of n scores 1 + floor(5 (i - 1) / n). ``as_of`` defaults to
    the day after the latest sale date. The sales are read once; what follows
    works on the checkpointed totals per customer.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    per_customer = sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("_last"),
        F.count_distinct("sale_date").alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(SUM).alias("monetary"),
    ).checkpoint(eager=True)
    if as_of is None:
        ref = per_customer.agg(F.date_add(F.max("_last"), 1)).scalar()
    else:
        ref = F.lit(as_of).cast("date")
    base = per_customer.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id",
        F.datediff(ref, F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )
    n = base.agg(F.count(F.lit(1))).scalar()
    scored = _score(base, [F.col("recency_days").desc(), F.col("customer_id").asc()], "r_score", n)
    scored = _score(scored, [F.col("frequency").asc(), F.col("customer_id").asc()], "f_score", n)
    scored = _score(scored, [F.col("monetary").asc(), F.col("customer_id").asc()], "m_score", n)
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


CUSTOMER_RFM_SCORES_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
ref AS (SELECT max(sale_date) + 1 AS as_of FROM current_receipts),
b AS (SELECT c.customer_id, CAST((SELECT as_of FROM ref) - max(c.sale_date) AS INTEGER) AS recency_days,
             COUNT(DISTINCT c.sale_date) AS frequency,
             CAST(COALESCE(SUM(c.total_amount), 0) AS DECIMAL(28,2)) AS monetary
      FROM current_receipts c JOIN shoppers s ON s.customer_id = c.customer_id
      GROUP BY 1),
n AS (SELECT COUNT(*) AS n FROM b)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1)
                      / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1)
                      / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1)
                      / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM b
"""


def _customer_months(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(
            F.col("customer_id").isNotNull()
            & (F.col("sale_date") >= F.lit(FIRST_SALE_DATE).cast("date"))
        )
        .groupBy("customer_id", month_start("sale_date").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Monthly cohorts by first purchase and how many stay active later."""
    cm = _customer_months(sales)
    first = cm.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    active = cm.join(first, "customer_id").withColumn(
        "months_since", F.months_between("month", "cohort").cast("int")
    )
    counts = active.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy(F.col("cohort").alias("_cohort")).agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, F.col("cohort") == F.col("_cohort")).select(
        "cohort", "months_since", "active", "cohort_size",
        ratio(F.col("active"), F.col("cohort_size")).alias("retention"),
    )


COHORT_RETENTION_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month
       FROM current_receipts WHERE customer_id IS NOT NULL AND sale_date >= DATE '2024-01-01'),
f AS (SELECT customer_id, min(month) AS cohort FROM cm GROUP BY 1),
a AS (SELECT f.cohort, CAST(datediff('month', f.cohort, cm.month) AS INTEGER) AS months_since,
             COUNT(*) AS active
      FROM cm JOIN f USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT a.cohort, a.months_since, a.active, s.cohort_size,
       CAST(a.active AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s USING (cohort)
"""


def new_vs_returning_customers(sales: DataFrame) -> DataFrame:
    """Per month: buying customers, new ones, returning ones, new revenue."""
    cm = _customer_months(sales)
    first = cm.groupBy(F.col("customer_id").alias("_cid")).agg(F.min("month").alias("_first"))
    tagged = cm.join(first, F.col("customer_id") == F.col("_cid")).withColumn(
        "_new", F.col("month") == F.col("_first")
    )
    return tagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_new"), 1)).alias("new_customers"),
        F.count(F.when(~F.col("_new"), 1)).alias("returning"),
        F.coalesce(F.sum(F.when(F.col("_new"), F.col("revenue"))), F.lit(0)).cast(SUM).alias("new_revenue"),
    )


NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
cm AS (SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
              SUM(total_amount) AS revenue
       FROM current_receipts WHERE customer_id IS NOT NULL AND sale_date >= DATE '2024-01-01'
       GROUP BY 1, 2),
f AS (SELECT customer_id, min(month) AS first_month FROM cm GROUP BY 1)
SELECT month, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE month = first_month) AS new_customers,
       COUNT(*) FILTER (WHERE month <> first_month) AS returning,
       CAST(COALESCE(SUM(revenue) FILTER (WHERE month = first_month), 0) AS DECIMAL(28,2)) AS new_revenue
FROM cm JOIN f USING (customer_id) GROUP BY 1
"""


def basket_size_distribution(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Baskets (customer, store, day) by size and customer segment."""
    baskets = (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "store_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("size"), F.sum("total_amount").alias("revenue"))
    )
    seg = customers.select("customer_id", fold_segment("customer_segment").alias("segment"))
    return (
        baskets.join(seg, "customer_id")
        .groupBy("segment", "size")
        .agg(F.count(F.lit(1)).alias("baskets"), F.sum("revenue").cast(SUM).alias("revenue"))
    )


_FOLD_SQL = """CASE WHEN lower(trim({c})) = 'retail' THEN 'Retail'
                 WHEN lower(trim({c})) = 'corporate' THEN 'Corporate'
                 WHEN lower(trim({c})) = 'online' THEN 'Online' ELSE trim({c}) END"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
b AS (SELECT customer_id, store_id, sale_date, COUNT(*) AS size, SUM(total_amount) AS revenue
      FROM current_receipts WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT {_FOLD_SQL.format(c='s.customer_segment')} AS segment, b.size, COUNT(*) AS baskets,
       CAST(SUM(b.revenue) AS DECIMAL(28,2)) AS revenue
FROM b JOIN shoppers s ON s.customer_id = b.customer_id
GROUP BY 1, 2
"""
