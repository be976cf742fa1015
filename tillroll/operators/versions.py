"""Version resolution of the receipts feed.

The feed re-sends whole rows (exact repeats) and sends corrections that
repeat a ``receipt_id`` with a later ``loaded_at``. The valid version of a
receipt is the row with the greatest ``loaded_at``; repeats of it count once.

``current_receipts`` is a ``row_number() = 1`` filter over ``receipt_id``
windows. Spark plans this as a WindowGroupLimit before the shuffle, so each
map task already keeps only its latest row per receipt and the exchange
carries at most one row per receipt and task. Receipt ids are never hot
(a receipt has a handful of versions), so the hash exchange is balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECEIPT_COLUMNS = (
    "receipt_id",
    "sale_date",
    "store_id",
    "product_id",
    "customer_id",
    "units_sold",
    "total_amount",
    "loaded_at",
)

# DuckDB form of the version resolution, shared by the SQL statements that
# state what the queries over current receipts return.
CURRENT_RECEIPTS_SQL = """
current_receipts AS (
    SELECT receipt_id, sale_date, store_id, product_id, customer_id,
           units_sold, total_amount, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY receipt_id ORDER BY loaded_at DESC) AS version_rank
        FROM receipts)
    WHERE version_rank = 1
)"""


def latest_per_key(df: DataFrame, key: str, order_col: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``."""
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_receipts(receipts: DataFrame) -> DataFrame:
    """The current version of every receipt, values unchanged."""
    return latest_per_key(receipts, "receipt_id")


def current_receipts_dated(receipts: DataFrame, start, end) -> DataFrame:
    """The current versions whose sale date lies from ``start`` to ``end``.

    Equal to filtering ``current_receipts`` by date, but only rows dated in
    the range are read in full (the range reaches the Parquet scan); of the
    rest of the feed only ``receipt_id`` and ``loaded_at`` are read, to drop
    in-range versions that a later version dated elsewhere replaced.
    """
    in_range = receipts.filter(
        F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    ids = in_range.select("receipt_id").distinct()
    latest = (
        receipts.select("receipt_id", "loaded_at")
        .join(ids, "receipt_id", "left_semi")
        .groupBy("receipt_id")
        .agg(F.max("loaded_at").alias("_latest"))
    )
    return (
        latest_per_key(in_range, "receipt_id")
        .join(latest, "receipt_id")
        .filter(F.col("loaded_at") == F.col("_latest"))
        .drop("_latest")
    )


def receipt_current_versions(receipts: DataFrame) -> DataFrame:
    """Current version of each receipt plus ``versions``, its number of
    distinct ``loaded_at`` values.

    The version count comes from distinct (receipt, load) pairs, which are
    collapsed map-side, so a receipt re-sent a huge number of times never
    lands whole in one task.
    """
    counts = (
        receipts.select("receipt_id", "loaded_at")
        .distinct()
        .groupBy("receipt_id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return current_receipts(receipts).join(counts, "receipt_id").select(*RECEIPT_COLUMNS, "versions")


def _distinct_rows_by_receipt(receipts: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity ``copies``.

    A grouped aggregate over all columns: copies collapse in each map task
    before the exchange, so even a row repeated a huge number of times costs
    one row per task downstream.
    """
    return receipts.groupBy(*RECEIPT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Receipt ids that arrived more than once: exact re-sends and corrections."""
    rows = _distinct_rows_by_receipt(receipts)
    return (
        rows.groupBy("receipt_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count_distinct("loaded_at").alias("versions"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min_by("total_amount", "loaded_at").alias("_first_amount"),
            F.max_by("total_amount", "loaded_at").alias("_last_amount"),
        )
        .filter(F.col("rows") > 1)
        .select(
            "receipt_id",
            F.col("rows").cast("bigint").alias("rows"),
            "versions",
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
            "first_loaded_at",
            "last_loaded_at",
            (~F.col("_last_amount").eqNullSafe(F.col("_first_amount"))).alias("amount_changed"),
        )
    )


def receipt_version_history(receipts: DataFrame) -> DataFrame:
    """Receipts sent in two or more distinct versions, first against last."""
    rows = _distinct_rows_by_receipt(receipts)
    first = F.min_by(F.struct("units_sold", "total_amount"), "loaded_at")
    last = F.max_by(F.struct("units_sold", "total_amount"), "loaded_at")
    return (
        rows.groupBy("receipt_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
            first.alias("_first"),
            last.alias("_last"),
        )
        .filter(F.col("versions") >= 2)
        .select(
            "receipt_id",
            "versions",
            "first_loaded",
            "last_loaded",
            F.col("_first.units_sold").alias("first_units"),
            F.col("_last.units_sold").alias("last_units"),
            F.col("_first.total_amount").alias("first_amount"),
            F.col("_last.total_amount").alias("last_amount"),
            (F.col("_last.total_amount") - F.col("_first.total_amount"))
            .cast("decimal(19,2)")
            .alias("amount_change"),
        )
    )


RECEIPT_CURRENT_VERSIONS_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
v AS (SELECT receipt_id, COUNT(DISTINCT loaded_at) AS versions FROM receipts GROUP BY 1)
SELECT c.*, v.versions FROM current_receipts c JOIN v USING (receipt_id)
"""

DUPLICATE_RECEIPTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM receipts),
per_id AS (
    SELECT receipt_id, COUNT(*) AS rows, COUNT(DISTINCT loaded_at) AS versions,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
    FROM receipts GROUP BY 1 HAVING COUNT(*) > 1),
ends AS (
    SELECT receipt_id, COUNT(*) AS distinct_rows,
           arg_min_null(total_amount, loaded_at) AS first_amount,
           arg_max_null(total_amount, loaded_at) AS last_amount
    FROM d GROUP BY 1)
SELECT p.receipt_id, p.rows, p.versions, p.rows - e.distinct_rows AS exact_repeats,
       p.first_loaded_at, p.last_loaded_at,
       e.last_amount IS DISTINCT FROM e.first_amount AS amount_changed
FROM per_id p JOIN ends e USING (receipt_id)
"""

RECEIPT_VERSION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM receipts)
SELECT receipt_id, COUNT(*) AS versions, min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded,
       arg_min_null(units_sold, loaded_at) AS first_units, arg_max_null(units_sold, loaded_at) AS last_units,
       arg_min_null(total_amount, loaded_at) AS first_amount,
       arg_max_null(total_amount, loaded_at) AS last_amount,
       CAST(arg_max_null(total_amount, loaded_at) - arg_min_null(total_amount, loaded_at) AS DECIMAL(19,2))
           AS amount_change
FROM d GROUP BY 1 HAVING COUNT(*) >= 2
"""
