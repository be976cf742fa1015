"""Learned jobs: customer clusters, segment classifier, revenue and demand forecasts.

Features are built with grouped aggregates (one row per customer, store or
product); models come from Spark ML, which trains on the distributed rows.
The store forecast takes the middle one of three weekday estimates; how it does
against the plain four-week weekday mean is monitored at past cutoffs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_type, month_start, weekday
from tillroll.functions.text import fold_segment
from tillroll.operators.versions import CURRENT_RECEIPTS_SQL
from tillroll.plans.transforms import dense_grid
from tillroll.sources.writers import ensure_checkpoint_dir, overwrite_partitions

SEED = 42


# ------------------------------------------------------------- customers


def customer_features(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per buying customer: volume, value, spread, timing and category mix."""
    ensure_checkpoint_dir(sales.sparkSession)
    # Stored once, as the latest date, the categories and both sets of features are read from it.
    sold = sales.join(products.select("product_id", "category"), "product_id", "left").select(
        "customer_id", "store_id", "sale_date", "units_sold", "total_amount", "category"
    ).checkpoint(eager=True)
    lines = sold.filter(F.col("customer_id").isNotNull())
    as_of = sold.agg(F.date_add(F.max("sale_date"), 1)).scalar()
    base = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("revenue"),
        F.avg("total_amount").cast("double").alias("avg_amount"),
        F.avg("units_sold").cast("double").alias("avg_units"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("sale_date").alias("days"),
        F.avg((day_type("sale_date") == "weekend").cast("double")).alias("weekend_share"),
        F.max("sale_date").alias("_last"),
        F.stddev_pop("total_amount").cast("double").alias("amount_spread"),
    )
    mix = (
        lines.withColumn("category", F.coalesce("category", F.lit("unknown")))
        .groupBy("customer_id")
        .pivot("category")
        .agg(F.count(F.lit(1)))
        .na.fill(0)
    )
    share_cols = [c for c in mix.columns if c != "customer_id"]
    mix = mix.select(
        "customer_id",
        *[(F.col(f"`{c}`") / F.greatest(F.lit(1), sum(F.col(f"`{x}`") for x in share_cols))).alias(f"share_{i}")
          for i, c in enumerate(share_cols)],
    )
    out = base.withColumn("recency_days", F.datediff(as_of, F.col("_last"))).drop("_last")
    return out.join(mix, "customer_id", "left").na.fill(0.0)


def customer_clusters(sales: DataFrame, customers: DataFrame, k: int = 4) -> DataFrame:
    """Customers of the customer table grouped by recency, frequency and spend.

    k-means on standardised (recency days, purchase days, log spend); the
    cluster ids are renumbered by mean spend, 0 the lowest.
    """
    known = sales.filter(F.col("customer_id").isNotNull()).join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )
    ensure_checkpoint_dir(sales.sparkSession)
    # One row per customer, stored once, as scaling, clustering and scoring each read it.
    totals = known.groupBy("customer_id").agg(
        F.max("sale_date").alias("_last"),
        F.count_distinct("sale_date").alias("frequency"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("monetary"),
    ).checkpoint(eager=True)
    as_of = totals.agg(F.date_add(F.max("_last"), 1)).scalar()
    rfm = totals.withColumn("recency_days", F.datediff(as_of, F.col("_last"))).withColumn(
        "_log_spend", F.log1p(F.greatest(F.lit(0.0), F.col("monetary").cast("double")))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["recency_days", "frequency", "_log_spend"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=SEED, featuresCol="_features", predictionCol="_cluster"),
        ]
    )
    scored = pipeline.fit(rfm).transform(rfm)
    order = scored.groupBy("_cluster").agg(F.avg("_log_spend").alias("_spend"))
    order = order.withColumn(
        "cluster", (F.row_number().over(Window.orderBy("_spend", "_cluster")) - 1).cast("int")
    )  # one row per cluster
    return scored.join(order, "_cluster").select(
        "customer_id", "cluster", F.col("recency_days").cast("int").alias("recency_days"),
        "frequency", "monetary",
    )


def customer_segment_classifier(
    sales: DataFrame, customers: DataFrame, products: DataFrame, holdout_mod: int = 5
) -> DataFrame:
    """Predicts each buying customer's segment from purchase behaviour.

    Labels are the folded segments; customers whose id is divisible by
    ``holdout_mod`` never inform training. A random forest is trained on
    80% of the other labelled customers and checked on the remaining 20%;
    unless it beats always answering the most common training label there
    by two standard errors, that label is the prediction for everyone.
    """
    feats = customer_features(sales, products)
    labelled = feats.join(
        customers.select("customer_id", fold_segment("customer_segment").alias("label")), "customer_id"
    ).checkpoint(eager=True)
    predict_on = labelled  # customers in the customer table with receipts
    train_pool = labelled.filter(
        (F.col("customer_id") % holdout_mod != 0) & F.col("label").isNotNull()
    )
    fold = F.abs(F.xxhash64("customer_id")) % 5
    fit_rows, check_rows = train_pool.filter(fold != 0), train_pool.filter(fold == 0)
    most = train_pool.groupBy("label").count().orderBy(F.desc("count"), "label").first()  # one row per label
    if most is None:  # nothing to learn from
        return predict_on.select("customer_id", F.lit(None).cast("string").alias("predicted_segment"))
    majority = most["label"]
    feature_cols = [c for c in feats.columns if c != "customer_id"]
    indexer = StringIndexer(inputCol="label", outputCol="_y", handleInvalid="skip").fit(train_pool)

    def fitted(rows):
        pipeline = Pipeline(
            stages=[
                indexer,
                VectorAssembler(inputCols=feature_cols, outputCol="_x"),
                RandomForestClassifier(
                    featuresCol="_x", labelCol="_y", predictionCol="_p", numTrees=60,
                    maxDepth=6, seed=SEED,
                ),
                IndexToString(inputCol="_p", outputCol="predicted_segment", labels=indexer.labels),
            ]
        )
        # A copy lacks the training summary. That holds the session, which can't be sent to tasks once it observes writes.
        return pipeline.fit(rows).copy()

    trial = fitted(fit_rows).transform(check_rows)
    acc = trial.agg(
        F.avg((F.col("predicted_segment") == F.col("label")).cast("double")).alias("model"),
        F.avg((F.col("label") == F.lit(majority)).cast("double")).alias("constant"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    # The model must beat the constant answer by two standard errors.
    if acc["n"] and acc["model"] is not None:
        p = acc["constant"]
        margin = 2.0 * (p * (1.0 - p) / acc["n"]) ** 0.5
    if acc["n"] and acc["model"] is not None and acc["model"] > acc["constant"] + margin:
        final = fitted(train_pool)
        return final.transform(predict_on).select("customer_id", "predicted_segment")
    return predict_on.select("customer_id", F.lit(majority).alias("predicted_segment"))


# ------------------------------------------------------------- forecasts

_HISTORY_WEEKS = 12
_HORIZON = 28


def _latest_sale(sales: DataFrame) -> dt.date:
    """The latest sale date; without sales any day, as nothing is forecast then."""
    return sales.agg(F.max("sale_date")).first()[0] or dt.date(2000, 1, 31)


def _store_days(sales: DataFrame) -> DataFrame:
    """Revenue per store and sale date, stored once, as every forecast reads it several times."""
    ensure_checkpoint_dir(sales.sparkSession)
    days = sales.groupBy("store_id", "sale_date").agg(F.sum("total_amount").cast("decimal(28,2)").alias("revenue"))
    return days.checkpoint(eager=True)


def _weekday_estimates(daily: DataFrame) -> DataFrame:
    """Candidate weekday forecasts per cutoff and store from the 12 weeks up to the cutoff."""
    h = daily.withColumn("_age", F.floor(F.datediff("cutoff", "sale_date") / 7)).withColumn("wd", weekday("sale_date"))
    per_wd = h.groupBy("cutoff", "store_id", "wd").agg(
        F.avg(F.when(F.col("_age") < 4, F.col("rev"))).alias("c_mean4"),
        F.avg(F.when(F.col("_age") < 8, F.col("rev"))).alias("c_mean8"),
        F.avg("rev").alias("_wd12"),
    )
    level = h.groupBy("cutoff", "store_id").agg(
        F.avg(F.when(F.col("_age") < 4, F.col("rev"))).alias("_level"),
        F.avg("rev").alias("_all12"),
    )
    return per_wd.join(level, ["cutoff", "store_id"]).withColumn(
        "c_indexed",
        F.when(F.col("_all12") > 0, F.col("_level") * F.col("_wd12") / F.col("_all12")).otherwise(
            F.col("_level")
        ),
    ).select("cutoff", "store_id", "wd", "c_mean4", "c_mean8", "c_indexed")


def _forecasts(days: DataFrame, stores: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Forecast and plain weekday mean for the 28 days after each cutoff.

    A store-day informs the cutoffs on or after it whose history reaches back to
    it, and no other. Stores without receipts in the 8 weeks up to a cutoff have
    no rows there.
    """
    ends = F.array(*[F.lit(c) for c in cutoffs]).cast("array<date>")
    day = F.col("sale_date")
    active = (
        days.select("store_id", F.explode(F.filter(ends, lambda c: (day <= c) & (day > F.date_sub(c, 56)))).alias("cutoff"))
        .distinct()
        .join(stores.select("store_id"), "store_id", "left_semi")
    )
    past = F.sequence(F.date_sub("cutoff", 7 * _HISTORY_WEEKS - 1), F.col("cutoff"))
    daily = active.select("*", F.explode(past).alias("sale_date")).join(days, ["store_id", "sale_date"], "left")
    daily = daily.withColumn("rev", F.coalesce("revenue", F.lit(0)).cast("double"))
    ahead = F.sequence(F.date_add("cutoff", 1), F.date_add("cutoff", _HORIZON))
    horizon = active.select("*", F.explode(ahead).alias("forecast_date")).withColumn("wd", weekday("forecast_date"))
    middle = F.sort_array(F.array("c_mean4", "c_mean8", "c_indexed"))[1]
    return horizon.join(_weekday_estimates(daily), ["cutoff", "store_id", "wd"]).select(
        "cutoff", "store_id", "forecast_date", F.greatest(F.lit(0.0), middle).alias("forecast"), F.col("c_mean4").alias("stand_in")
    )


def store_revenue_forecast(
    spark, sales: DataFrame, stores: DataFrame, cutoff: dt.date | None = None
) -> DataFrame:
    """Daily revenue forecast per active store for the 28 days after ``cutoff``.

    Only sales up to the cutoff are read. The forecast of a day is the middle
    one of three estimates for its weekday: the 4-week mean, the 8-week mean
    and the last 4 weeks' level scaled by the weekday's 12-week index. So a
    change of season that one of them misses does not carry the forecast away.
    Days without sales count as 0 throughout.
    """
    days = _store_days(sales)
    if cutoff is None:
        cutoff = _latest_sale(days) - dt.timedelta(days=_HORIZON)
    return _forecasts(days, stores, [cutoff]).select("store_id", "forecast_date", "forecast")


def store_forecast_errors(sales: DataFrame, stores: DataFrame, cutoffs: list[dt.date] | None = None) -> DataFrame:
    """How far the revenue forecast was off at past cutoffs, beside a plain weekday mean.

    One row per cutoff and store active then: the revenue of the next 28 days and
    the summed absolute errors of both forecasts. All cutoffs are worked out in one
    plan; by default they are the 13 that lie 28 days apart before the latest sale.
    """
    days = _store_days(sales)
    if cutoffs is None:
        latest = _latest_sale(days)
        cutoffs = [latest - dt.timedelta(days=_HORIZON * k) for k in range(1, 14)]
    rows = _forecasts(days, stores, cutoffs).withColumnRenamed("forecast_date", "sale_date")
    actual = F.coalesce("revenue", F.lit(0))
    return rows.join(days, ["store_id", "sale_date"], "left").groupBy("cutoff", "store_id").agg(
        F.sum(actual).cast("decimal(28,2)").alias("actual_revenue"),
        F.sum(F.abs(F.col("forecast") - actual.cast("double"))).alias("forecast_error"),
        F.sum(F.abs(F.col("stand_in") - actual.cast("double"))).alias("stand_in_error"),
    )


def monitor_store_forecast(
    spark, sales: DataFrame, stores: DataFrame, path: str, cutoffs: list[dt.date] | None = None
) -> DataFrame:
    """Writes the errors of ``cutoffs`` to the monitoring table at ``path`` and returns the table.

    Each cutoff is a partition: a rerun replaces its own cutoffs and keeps the others.
    """
    overwrite_partitions(store_forecast_errors(sales, stores, cutoffs), path, ["cutoff"])
    columns = "cutoff date, store_id bigint, actual_revenue decimal(28,2), forecast_error double, stand_in_error double"
    return spark.read.schema(columns).parquet(path).select("cutoff", "store_id", "actual_revenue", "forecast_error", "stand_in_error")


STORE_FORECAST_ERRORS_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
days AS (SELECT store_id, sale_date, SUM(total_amount) AS revenue FROM current_receipts GROUP BY 1, 2),
cutoffs AS (SELECT (SELECT MAX(sale_date) FROM days) - 28 * CAST(k AS INTEGER) AS cutoff FROM range(1, 14) t(k)),
active AS (SELECT DISTINCT cutoff, store_id FROM days JOIN cutoffs ON sale_date BETWEEN cutoff - 55 AND cutoff
           WHERE store_id IN (SELECT store_id FROM outlets)),
-- k is the distance to the cutoff: negative for the days to forecast
calendar AS (SELECT a.cutoff, a.store_id, k, (k + 28) % 7 AS weekday, CAST(COALESCE(revenue, 0) AS DECIMAL(28,2)) AS revenue
             FROM active a CROSS JOIN range(-28, 84) t(k)
             LEFT JOIN days d ON d.store_id = a.store_id AND d.sale_date = a.cutoff - CAST(k AS INTEGER)),
levels AS (SELECT cutoff, store_id, AVG(revenue) FILTER (k < 28) AS level, AVG(revenue) AS overall
           FROM calendar WHERE k >= 0 GROUP BY 1, 2),
weekdays AS (SELECT cutoff, store_id, weekday, AVG(revenue) FILTER (k < 28) AS mean4, AVG(revenue) FILTER (k < 56) AS mean8, AVG(revenue) AS mean12
             FROM calendar WHERE k >= 0 GROUP BY 1, 2, 3),
forecasts AS (SELECT cutoff, store_id, weekday, mean4,
                     GREATEST(0, list_sort([mean4, mean8, CASE WHEN overall > 0 THEN level * mean12 / overall ELSE level END])[2]) AS forecast
              FROM weekdays JOIN levels USING (cutoff, store_id))
SELECT cutoff, store_id, CAST(SUM(revenue) AS DECIMAL(28,2)) AS actual_revenue,
       SUM(ABS(forecast - CAST(revenue AS DOUBLE))) AS forecast_error, SUM(ABS(mean4 - CAST(revenue AS DOUBLE))) AS stand_in_error
FROM calendar JOIN forecasts USING (cutoff, store_id, weekday) WHERE k < 0 GROUP BY 1, 2
"""


def store_forecast_stand_in(
    spark, sales: DataFrame, stores: DataFrame, cutoff: dt.date
) -> DataFrame:
    """The plain same-weekday 4-week mean forecast, for comparison."""
    start = cutoff - dt.timedelta(days=27)
    known = sales.filter(F.col("sale_date").between(F.lit(start).cast("date"), F.lit(cutoff).cast("date")))
    totals = known.groupBy("store_id", "sale_date").agg(F.sum("total_amount").alias("_rev"))
    grid = dense_grid(spark, start, cutoff, stores.select("store_id"))
    daily = grid.join(
        totals, (grid["store_id"] == totals["store_id"]) & (grid["grid_date"] == totals["sale_date"]), "left"
    ).select(grid["store_id"], weekday("grid_date").alias("wd"),
             F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("rev"))
    return daily.groupBy("store_id", "wd").agg(F.avg("rev").alias("forecast"))


def product_demand_forecast(sales: DataFrame, stores: DataFrame, products: DataFrame,
                            horizon_months: int = 3) -> DataFrame:
    """Monthly units per product and store for the months after the last full month.

    Every pair that ever sold has a forecast: its mean units of the last three
    full months (of the last twelve if it sold nothing in three), scaled by the
    product's seasonal ratio when that history exists. The ratio compares the
    same month last year with the three months a year before those of the mean,
    across all stores.
    """
    units = (
        sales.filter(F.col("units_sold") > 0)
        .join(stores.select("store_id"), "store_id", "left_semi")
        .join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("product_id", "store_id", month_start("sale_date").alias("month"))
        .agg(F.sum("units_sold").cast("double").alias("units"))
    )
    last_day = _latest_sale(sales)
    last_full = (last_day.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    if (last_day + dt.timedelta(days=1)).day == 1:
        last_full = last_day.replace(day=1)
    lf = F.lit(last_full).cast("date")
    months_back = F.months_between(lf, "month")
    # Pairs that sold nothing lately go by their last twelve months.
    level = F.when(F.sum((months_back <= 2).cast("int")) > 0, F.sum(F.when(months_back <= 2, F.col("units"))) / 3.0).otherwise(
        F.coalesce(F.sum(F.when(months_back <= 11, F.col("units"))), F.lit(0.0)) / 12.0
    )
    levels = units.filter(F.col("month") <= lf).groupBy("product_id", "store_id").agg(level.alias("_level"))
    later = units.filter(F.col("month") > lf).select("product_id", "store_id").distinct()
    levels = levels.unionByName(
        later.join(levels, ["product_id", "store_id"], "left_anti").withColumn("_level", F.lit(0.0))
    )
    by_product = units.groupBy("product_id", "month").agg(F.sum("units").alias("_pu"))
    futures = F.explode(F.sequence(F.lit(1), F.lit(horizon_months)))
    ahead = levels.select("*", futures.alias("_h")).withColumn("month", F.add_months(lf, F.col("_h")))
    last_year = by_product.select("product_id", F.add_months("month", 12).alias("month"), F.col("_pu").alias("_ly"))
    base = (
        by_product.filter(F.col("month").between(F.add_months(lf, -14), F.add_months(lf, -12)))
        .groupBy("product_id")
        .agg((F.sum("_pu") / 3.0).alias("_base"))
    )
    ratio = F.when((F.col("_base") > 0) & F.col("_ly").isNotNull(), F.col("_ly") / F.col("_base")).otherwise(F.lit(1.0))
    return (
        ahead.join(last_year, ["product_id", "month"], "left")
        .join(base, "product_id", "left")
        .select("product_id", "store_id", "month", (F.col("_level") * ratio).alias("forecast_units"))
    )
