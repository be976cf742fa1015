"""Upkeep and explanation of stored revenue-drop findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.versions import current_receipts_dated, latest_per_key
from tillroll.plans.anomalies import MIN_DAYS, THRESHOLD, WEEKS, anomaly_backfill, store_day_totals
from tillroll.sources.schemas import FINDINGS
from tillroll.sources.writers import ensure_checkpoint_dir, overwrite_partitions, overwrite_table

KEYS = ["check_date", "method", "store_id"]


def _informed_checks(days: DataFrame, start, end, weeks: int) -> DataFrame:
    """The checks ``store_id, check_date`` that read the store-days ``store_id, sale_date``."""
    weeks_later = F.explode(F.sequence(F.lit(0), F.lit(weeks)))
    checks = days.select("store_id", "sale_date", weeks_later.alias("k"))
    checks = checks.select("store_id", F.date_add("sale_date", F.col("k") * 7).alias("check_date"))
    return checks.filter(F.col("check_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).distinct()


def revise_anomaly_findings(
    spark: SparkSession,
    receipts: DataFrame,
    stores: DataFrame,
    findings_path: str,
    start,
    end,
    since,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Mends the findings stored for check dates ``start`` to ``end`` after new
    rows arrived, and lists what changed.

    The table at ``findings_path`` (partitioned by ``check_date``) was computed
    from the rows loaded up to ``since``. A receipt with a later row takes
    effect where it stood then and where it stands now. Only the stores and
    check dates that read one of these store-days are judged anew, and only
    check dates with a changed finding are rewritten. A stopped run can be
    repeated; a second run finds nothing to change.

    Returns ``check_date, method, store_id, change`` (``added``, ``withdrawn`` or
    ``changed``) with the old and the new revenue and baseline.
    """
    ensure_checkpoint_dir(spark)
    moment = F.lit(since).cast("timestamp")
    ids = receipts.filter(F.col("loaded_at") > moment).select("receipt_id").distinct()
    versions = receipts.join(ids, "receipt_id", "left_semi")
    before, now = latest_per_key(versions.filter(F.col("loaded_at") <= moment), "receipt_id"), latest_per_key(versions, "receipt_id")
    moved = before.select("store_id", "sale_date").union(now.select("store_id", "sale_date")).distinct()
    checks = _informed_checks(moved, start, end, WEEKS).checkpoint(eager=True)
    first, last = checks.agg(F.date_sub(F.min("check_date"), 7 * WEEKS), F.max("check_date")).first()

    stored = spark.read.schema(FINDINGS).parquet(findings_path)
    stored = stored.filter(F.col("check_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    columns = FINDINGS.fieldNames()
    old = stored.join(checks, ["store_id", "check_date"], "left_semi").select(columns)
    if first is None:
        new = old
    else:
        read = checks.select("store_id", "check_date", F.explode(F.sequence(F.lit(0), F.lit(WEEKS))).alias("k"))
        days = read.select("store_id", F.date_sub("check_date", F.col("k") * 7).alias("sale_date")).distinct()
        sales = store_day_totals(current_receipts_dated(receipts, first, last)).join(days, ["store_id", "sale_date"], "left_semi")
        found = anomaly_backfill(sales.withColumnRenamed("revenue", "total_amount"), stores, start, end, threshold, WEEKS, MIN_DAYS)
        new = found.join(checks, ["store_id", "check_date"], "left_semi").select(columns).checkpoint(eager=True)

    sides = [x.select(*KEYS, F.struct("revenue", "baseline").alias(name)) for x, name in ((old, "old"), (new, "new"))]
    changes = sides[0].join(sides[1], KEYS, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("changed")
    figures = [F.col(f"{side}.{x}").alias(f"{side}_{x}") for side in ("old", "new") for x in ("revenue", "baseline")]
    changes = changes.select(*KEYS, change.alias("change"), *figures).checkpoint(eager=True)

    dates = changes.select("check_date").distinct()
    kept = stored.join(dates, "check_date", "left_semi").join(checks, ["store_id", "check_date"], "left_anti").select(columns)
    mended = kept.unionByName(new.join(dates, "check_date", "left_semi")).checkpoint(eager=True)
    overwrite_partitions(mended, findings_path, ["check_date"])
    # Dates that lost their last finding; at most one per day of the range.
    for row in dates.join(mended, "check_date", "left_anti").collect():
        nothing = spark.createDataFrame([], mended.drop("check_date").schema)
        overwrite_table(nothing, f"{findings_path}/check_date={row['check_date'].isoformat()}")
    return changes


def explain_revenue_drops(
    sales: DataFrame, stores: DataFrame, products: DataFrame, start, end, threshold: float = THRESHOLD
) -> DataFrame:
    """Splits each finding's drop among the product categories.

    A finding on ``d`` compares with ``d-7`` (method 2), or with those of the
    last four same weekdays on which the store has an amount (method 1). Per
    category with a sale on any of these days, ``revenue`` is its part of the
    day, ``baseline`` its mean over the compare days, and ``share`` its part of
    the drop, negative where it rose. The parts sum to the finding's figures.
    A product that isn't in ``products`` has category null.

    The sales are totalled per store, day and category before anything is joined
    to the findings, so no sale line is copied to the check dates it informs.
    """
    findings = anomaly_backfill(sales, stores, start, end, threshold)
    parts = (
        sales.join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("store_id", "sale_date", "category")
        .agg(F.sum("total_amount").alias("amount"))
    )
    day = Window.partitionBy("store_id", "sale_date")
    parts = parts.withColumn("has_amount", F.count("amount").over(day) > 0)
    parts = parts.select("*", F.explode(F.sequence(F.lit(0), F.lit(WEEKS))).alias("k"))
    parts = parts.withColumn("check_date", F.date_add("sale_date", F.col("k") * 7))
    used = (F.col("k") == 0) | F.when(F.col("method") == 2, F.col("k") == 1).otherwise(F.col("has_amount"))
    found = findings.select(*KEYS, (F.col("revenue") - F.col("baseline")).alias("drop"))
    rows = parts.join(found, ["store_id", "check_date"]).filter(used)

    rows = rows.groupBy(*KEYS, "drop", "category").agg(
        F.sum(F.when(F.col("k") == 0, F.col("amount"))).cast("double").alias("on_day"),
        F.sum(F.when(F.col("k") > 0, F.col("amount"))).cast("double").alias("before"),
        F.collect_set(F.when(F.col("k") > 0, F.col("k"))).alias("weeks"),
    )
    compared = F.size(F.array_distinct(F.flatten(F.collect_list("weeks").over(Window.partitionBy(*KEYS)))))
    revenue = F.coalesce("on_day", F.lit(0.0))
    rows = rows.select(*KEYS, "category", "drop", revenue.alias("revenue"), (F.coalesce("before", F.lit(0.0)) / compared).alias("baseline"))
    return rows.select(*KEYS, "category", "revenue", "baseline", ((F.col("revenue") - F.col("baseline")) / F.col("drop")).alias("share"))
