"""Structured Streaming jobs over the receipts feed.

Every job reads a stream of raw receipt rows (any source: files landing in a
folder, a message bus), applies a stateful operator from ``feed`` and hands
each micro-batch to a ``foreachBatch`` sink. Sinks write either additive
deltas partitioned by ``batch_id`` (a replayed batch overwrites exactly its
own partition, so a restart from the checkpoint never double counts) or
merge by sale month into a fact table (idempotent by construction). The
``read_*`` functions fold the sink tables into the current result.

``run`` uses an available-now trigger by default: it processes what has
arrived and stops, which suits scheduled runs; pass a processing-time
trigger for a continuously running query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, utc_date
from tillroll.operators.versions import RECEIPT_COLUMNS
from tillroll.plans import anomalies, loader
from tillroll.sources import schemas
from tillroll.sources.writers import overwrite_partitions
from tillroll.streaming import day_table
from tillroll.streaming.feed import arrival_flags, receipt_changes

SUM = "decimal(28,2)"


def read_receipts_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Receipt files landing in a folder, read as a stream with the fixed schema."""
    reader = spark.readStream.schema(schemas.RECEIPTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, processing_time: str | None = None):
    """Starts ``stream`` into a foreachBatch ``sink``; waits when available-now."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


# ------------------------------------------------------------- store-day revenue


def day_deltas(changes: DataFrame) -> DataFrame:
    """Additive changes of revenue, amount count and lines per store-day."""
    sign = F.col("sign")
    return changes.groupBy("store_id", "sale_date").agg(
        F.sum(sign * F.coalesce(F.col("total_amount"), F.lit(0))).cast(SUM).alias("revenue_delta"),
        F.sum(sign * F.col("total_amount").isNotNull().cast("int")).cast("bigint").alias("amounts_delta"),
        F.sum(sign).cast("bigint").alias("lines_delta"),
    ).withColumn("sale_month", month_start("sale_date"))


def store_day_revenue_stream(
    receipts: DataFrame, target: str, compact_every: int | None = None
) -> tuple[DataFrame, Callable]:
    """Stream and sink keeping revenue per store and day current.

    With ``compact_every``, the stored batches are folded into one snapshot before
    every so many batches, so that readers do not open a partition per batch.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        if compact_every and batch_id and batch_id % compact_every == 0:
            day_table.compact(batch.sparkSession, target)
        day_table.write_batch(day_deltas(batch), target, batch_id)

    return receipt_changes(receipts), sink


def read_store_day_totals(spark: SparkSession, target: str, months: DataFrame | None = None) -> DataFrame:
    """Current store-day totals folded from the deltas (optionally some months)."""
    deltas = day_table.read_deltas(spark, target)
    if months is not None:
        deltas = deltas.join(F.broadcast(months), "sale_month", "left_semi")
    return (
        deltas.groupBy("store_id", "sale_date")
        .agg(
            F.sum("revenue_delta").alias("_rev"),
            F.sum("amounts_delta").alias("_amounts"),
            F.sum("lines_delta").alias("lines"),
        )
        .filter(F.col("lines") > 0)
        .select(
            "store_id",
            "sale_date",
            F.when(F.col("_amounts") > 0, F.col("_rev")).cast(SUM).alias("revenue"),
            F.col("lines").cast("bigint").alias("lines"),
        )
    )


# ------------------------------------------------------------- category report


def stream_sales_by_category(receipts: DataFrame, goods: DataFrame, target: str):
    """Stream and sink keeping the category revenue report current."""
    categories = goods.select("product_id", "category")

    def sink(batch: DataFrame, batch_id: int) -> None:
        sign = F.col("sign")
        deltas = batch.join(categories, "product_id").groupBy("category").agg(
            F.sum(sign * F.coalesce(F.col("total_amount"), F.lit(0))).cast(SUM).alias("revenue_delta"),
            F.sum(sign * F.col("total_amount").isNotNull().cast("int")).cast("bigint").alias("amounts_delta"),
            F.sum(sign * F.coalesce(F.col("units_sold"), F.lit(0))).cast("bigint").alias("units_delta"),
            F.sum(sign * F.col("units_sold").isNotNull().cast("int")).cast("bigint").alias("unit_counts_delta"),
            F.sum(sign).cast("bigint").alias("lines_delta"),
        )
        overwrite_partitions(_with_batch(deltas, batch_id), target, ["batch_id"])

    return receipt_changes(receipts), sink


def read_sales_by_category(spark: SparkSession, target: str) -> DataFrame:
    agg = spark.read.parquet(target).groupBy("category").agg(
        F.sum("revenue_delta").alias("_rev"),
        F.sum("amounts_delta").alias("_amounts"),
        F.sum("units_delta").alias("_units"),
        F.sum("unit_counts_delta").alias("_unit_counts"),
        F.sum("lines_delta").alias("_lines"),
    )
    return agg.filter(F.col("_lines") > 0).select(
        "category",
        F.when(F.col("_amounts") > 0, F.col("_rev")).cast(SUM).alias("total_revenue"),
        F.when(F.col("_unit_counts") > 0, F.col("_units")).cast("bigint").alias("total_units"),
        F.col("_lines").cast("bigint").alias("num_transactions"),
    ).orderBy(F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_first())


# ------------------------------------------------------------- ingest


def stream_ingest_receipts(
    receipts: DataFrame, stores: DataFrame, products: DataFrame, customers: DataFrame,
    fact_path: str, quarantine_path: str,
):
    """Stream and sink running the receipts load continuously.

    Each batch's new current versions are validated; valid ones are merged
    into the fact by sale month (replacing the receipt's earlier version),
    invalid ones remove the receipt from the fact and are written with their
    reason to the quarantine table.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = batch.filter(F.col("sign") == 1).select(*RECEIPT_COLUMNS)
        classified = loader.classify_receipts(newest, stores, products, customers).checkpoint(eager=True)
        accepted = classified.filter(F.col("reason").isNull()).select(*RECEIPT_COLUMNS)
        rejected = classified.filter(F.col("reason").isNotNull())
        loader.apply_fact_changes(spark, fact_path, accepted, rejected.select("receipt_id"))
        overwrite_partitions(_with_batch(rejected, batch_id), quarantine_path, ["batch_id"])

    return receipt_changes(receipts), sink


# ------------------------------------------------------------- load volume


def stream_load_volume(receipts: DataFrame, target: str):
    """Stream and sink counting arrivals per hour of ``loaded_at``."""
    flagged = receipts.withColumn(
        "late", F.coalesce(F.datediff(utc_date("loaded_at"), F.col("sale_date")) >= 2, F.lit(False))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        deltas = batch.groupBy(F.window("loaded_at", "1 hour").start.alias("window_start")).agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("late").cast("bigint").alias("late"),
            F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
            F.sum("corrections").cast("bigint").alias("corrections"),
        )
        overwrite_partitions(_with_batch(deltas, batch_id), target, ["batch_id"])

    return arrival_flags(flagged), sink


def read_load_volume(spark: SparkSession, target: str) -> DataFrame:
    agg = spark.read.parquet(target).groupBy("window_start").agg(
        F.sum("rows").alias("rows"),
        F.sum("late").alias("late"),
        F.sum("distinct_rows").alias("_distinct"),
        F.sum("corrections").alias("corrections"),
    )
    return agg.filter(F.col("rows") > 0).select(
        "window_start",
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeats"),
        F.col("corrections").cast("bigint").alias("corrections"),
        F.col("late").cast("bigint").alias("late"),
    )


# ------------------------------------------------------------- anomaly alerts


def stream_anomaly_alerts(
    receipts: DataFrame, stores: DataFrame, day_path: str, findings_path: str,
    threshold: float = anomalies.THRESHOLD,
):
    """Stream and sink raising revenue-drop findings as receipts arrive.

    Each batch adds its store-day deltas, then recomputes the check dates
    those days inform (the day itself and the next four same weekdays) from
    the current store-day totals of the months involved, and writes that
    batch's findings for those dates with one marker row per date. A date's
    findings are those of the latest batch that recomputed it, so findings
    withdrawn by late rows or corrections disappear.
    """
    weeks = anomalies.WEEKS

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # What follows reads the stored changes, as the stream's state is worked out anew for each use of the batch.
        deltas = day_table.write_batch(day_deltas(batch), day_path, batch_id)
        affected = (
            deltas.select(F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("k"), "sale_date")
            .select(F.date_add("sale_date", F.col("k") * 7).alias("check_date"))
            .distinct()
            .checkpoint(eager=True)
        )
        bounds = affected.agg(F.min("check_date").alias("lo"), F.max("check_date").alias("hi")).first()
        if bounds["lo"] is None:
            return
        months = affected.select(
            F.explode(
                F.sequence(
                    month_start(F.date_sub("check_date", 7 * weeks)), month_start("check_date"),
                    F.expr("INTERVAL 1 MONTH"),
                )
            ).alias("sale_month")
        ).distinct()
        days = read_store_day_totals(spark, day_path, months).select(
            "store_id", "sale_date", F.col("revenue").alias("total_amount")
        )
        found = anomalies.anomaly_backfill(days, stores, bounds["lo"], bounds["hi"], threshold)
        found = found.join(affected, "check_date", "left_semi")
        markers = affected.select(
            "check_date",
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.FINDINGS.fields
              if f.name != "check_date"],
        )
        out = found.withColumn("is_marker", F.lit(False)).unionByName(
            markers.withColumn("is_marker", F.lit(True))
        )
        overwrite_partitions(_with_batch(out, batch_id), findings_path, ["batch_id"])

    return receipt_changes(receipts), sink


def read_anomaly_alerts(spark: SparkSession, day_path: str, findings_path: str, first_date) -> DataFrame:
    """Current findings: per check date, the latest batch's findings, limited
    to dates from ``first_date`` to the latest sale date seen."""
    log = spark.read.parquet(findings_path)
    latest = log.filter("is_marker").groupBy("check_date").agg(F.max("batch_id").alias("batch_id"))
    last_day = read_store_day_totals(spark, day_path).agg(F.max("sale_date")).scalar()
    return (
        log.filter(~F.col("is_marker"))
        .join(latest, ["check_date", "batch_id"])
        .filter(F.col("check_date").between(F.lit(first_date).cast("date"), last_day))
        .select(*schemas.FINDINGS.fieldNames())
    )
