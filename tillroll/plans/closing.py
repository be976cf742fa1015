"""Monthly revenue as reported at the close, and what has moved since.

A month is reported once it is closed, but receipts dated in it still arrive
late, and corrections replace others. Finance compares the closed figure with
today's and asks which of the two moved it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start

CLOSE_DAY = 5


def restate_closed_months(receipts: DataFrame, close_day: int = CLOSE_DAY) -> DataFrame:
    """Per month of sale: revenue ``reported`` at the close and ``restated`` now.

    A month closes at 00:00 UTC on ``close_day`` of the next one. ``late`` is the
    revenue of receipts first loaded after that; ``corrected`` is the rest of the
    difference, which includes receipts that a correction moved between months.
    Null amounts count as 0.

    A version of a receipt was current from its own load until the next
    version's. Whether it counts in its month's closed report follows from these
    two instants, so one pass over the versions gives both points in time.
    """
    versions = receipts.dropDuplicates(["receipt_id", "loaded_at"]).select(
        "receipt_id", "total_amount", month_start("sale_date").alias("month"), F.unix_micros("loaded_at").alias("at")
    )
    each = Window.partitionBy("receipt_id").orderBy("at")
    close = F.unix_date(F.date_add(F.add_months("month", 1), close_day - 1)).cast("bigint") * 86_400_000_000
    versions = versions.select(
        "*", F.lead("at").over(each).alias("until"), F.first("at").over(each).alias("first_at"), close.alias("close")
    )
    current = F.col("until").isNull()
    closing = (F.col("at") < F.col("close")) & (current | (F.col("until") >= F.col("close")))

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("total_amount"))), F.lit(0)).cast("decimal(28,2)")

    months = versions.filter(current | closing).groupBy("month").agg(
        total(closing).alias("reported"),
        total(current & (F.col("first_at") >= F.col("close"))).alias("late"),
        total(current).alias("restated"),
    )
    corrected = (F.col("restated") - F.col("reported") - F.col("late")).cast("decimal(28,2)")
    return months.select("month", "reported", "late", corrected.alias("corrected"), "restated")


RESTATE_CLOSED_MONTHS_SQL = f"""
WITH feed AS (
    SELECT DISTINCT *, timezone('UTC', loaded_at) AS loaded, CAST(date_trunc('month', sale_date) AS DATE) AS month,
           month + INTERVAL 1 MONTH + INTERVAL {CLOSE_DAY - 1} DAY AS close
    FROM receipts),
reported AS (
    SELECT month, SUM(total_amount) AS amount FROM feed f
    WHERE loaded < close AND NOT EXISTS (
        SELECT 1 FROM feed g WHERE g.receipt_id = f.receipt_id AND g.loaded > f.loaded AND g.loaded < f.close)
    GROUP BY month),
latest AS (
    SELECT *, EXISTS (SELECT 1 FROM feed g WHERE g.receipt_id = f.receipt_id AND g.loaded < f.close) AS known
    FROM feed f WHERE NOT EXISTS (SELECT 1 FROM feed g WHERE g.receipt_id = f.receipt_id AND g.loaded > f.loaded)),
now AS (
    SELECT month, SUM(total_amount) AS amount, SUM(total_amount) FILTER (NOT known) AS late FROM latest GROUP BY month)
SELECT month, CAST(COALESCE(r.amount, 0) AS DECIMAL(28,2)) AS reported, CAST(COALESCE(n.late, 0) AS DECIMAL(28,2)) AS late,
       CAST(COALESCE(n.amount, 0) - COALESCE(r.amount, 0) - COALESCE(n.late, 0) AS DECIMAL(28,2)) AS corrected,
       CAST(COALESCE(n.amount, 0) AS DECIMAL(28,2)) AS restated
FROM reported r FULL JOIN now n USING (month)
"""
