"""Loading the raw receipts feed into the star schema.

The loader resolves versions (latest ``loaded_at`` per ``receipt_id``, exact
repeats once), validates the current version, appends accepted rows to the
sales fact partitioned by sale month and writes rejected receipts with the
first rule they break to a quarantine table. A receipt whose latest version
is invalid is quarantined even if an earlier version was valid.

Validation joins the current receipts to the three dimensions on their keys
(Spark broadcasts a dimension when its measured size allows, else shuffles).
A load is merged into the fact by ``receipt_id``: it rewrites the months it
touches, keeps what earlier loads brought, and changes nothing if repeated.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import month_start, utc_date
from tillroll.operators.versions import (
    CURRENT_RECEIPTS_SQL,
    RECEIPT_COLUMNS,
    _distinct_rows_by_receipt,
    current_receipts,
    latest_per_key,
)
from tillroll.sources import schemas
from tillroll.sources.tables import conform
from tillroll.sources.writers import (
    ensure_checkpoint_dir,
    overwrite_partitions,
    overwrite_table,
    stored,
)

FIRST_SALE_DATE = dt.date(2024, 1, 1)

REASONS = (
    "null_field",
    "bad_units",
    "bad_amount",
    "bad_date",
    "unknown_store",
    "unknown_product",
    "unknown_customer",
)


def _known(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(key).distinct().withColumn(flag, F.lit(True))


def classify_receipts(
    current: DataFrame, stores: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Adds ``reason``: the first rule the row breaks, or null when valid."""
    checked = (
        current.join(_known(stores, "store_id", "_store_ok"), "store_id", "left")
        .join(_known(products, "product_id", "_product_ok"), "product_id", "left")
        .join(_known(customers, "customer_id", "_customer_ok"), "customer_id", "left")
    )
    null_field = (
        F.col("sale_date").isNull()
        | F.col("store_id").isNull()
        | F.col("product_id").isNull()
        | F.col("units_sold").isNull()
        | F.col("total_amount").isNull()
    )
    bad_date = (F.col("sale_date") < F.lit(FIRST_SALE_DATE)) | (
        F.col("sale_date") > utc_date("loaded_at")
    )
    reason: Column = (
        F.when(null_field, F.lit("null_field"))
        .when(F.col("units_sold") < 1, F.lit("bad_units"))
        .when(F.col("total_amount") < 0, F.lit("bad_amount"))
        .when(bad_date, F.lit("bad_date"))
        .when(F.col("_store_ok").isNull(), F.lit("unknown_store"))
        .when(F.col("_product_ok").isNull(), F.lit("unknown_product"))
        .when(
            F.col("customer_id").isNotNull() & F.col("_customer_ok").isNull(),
            F.lit("unknown_customer"),
        )
    )
    return checked.select(*RECEIPT_COLUMNS, reason.alias("reason"))


def quarantine_receipts(receipts, stores, products, customers) -> DataFrame:
    """Receipts whose current version breaks a rule, with the first rule."""
    classified = classify_receipts(current_receipts(receipts), stores, products, customers)
    return classified.filter(F.col("reason").isNotNull())


def accepted_receipts(receipts, stores, products, customers) -> DataFrame:
    """Receipts whose current version is valid, values unchanged."""
    classified = classify_receipts(current_receipts(receipts), stores, products, customers)
    return classified.filter(F.col("reason").isNull()).select(*RECEIPT_COLUMNS)


VALIDATION_SQL = f"""
{CURRENT_RECEIPTS_SQL},
classified AS (
    SELECT c.*,
           CASE WHEN c.sale_date IS NULL OR c.store_id IS NULL OR c.product_id IS NULL
                     OR c.units_sold IS NULL OR c.total_amount IS NULL THEN 'null_field'
                WHEN c.units_sold < 1 THEN 'bad_units'
                WHEN c.total_amount < 0 THEN 'bad_amount'
                WHEN c.sale_date < DATE '2024-01-01'
                     OR c.sale_date > CAST(timezone('UTC', c.loaded_at) AS DATE) THEN 'bad_date'
                WHEN c.store_id NOT IN (SELECT store_id FROM outlets WHERE store_id IS NOT NULL)
                     THEN 'unknown_store'
                WHEN c.product_id NOT IN (SELECT product_id FROM goods WHERE product_id IS NOT NULL)
                     THEN 'unknown_product'
                WHEN c.customer_id IS NOT NULL AND c.customer_id NOT IN
                     (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
                     THEN 'unknown_customer'
           END AS reason
    FROM current_receipts c)"""

QUARANTINE_RECEIPTS_SQL = f"""
WITH {VALIDATION_SQL}
SELECT * FROM classified WHERE reason IS NOT NULL
"""

INGEST_RECEIPTS_SQL = f"""
WITH {VALIDATION_SQL}
SELECT receipt_id, sale_date, store_id, product_id, customer_id, units_sold, total_amount, loaded_at
FROM classified WHERE reason IS NULL
"""


def ingest_receipts(
    receipts: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sales_path: str,
    quarantine_path: str,
) -> None:
    """Merges a delivery into the fact (by sale month) and the quarantine table.

    Each receipt's latest version decides, whether it came with this delivery
    or an earlier one: valid, it stands in the fact; invalid, in quarantine.
    What earlier loads brought stays, and loading a delivery again changes
    nothing: receipts that stand where they belong are left out of the merge. The
    classified receipts are stored once (in the shared folder), so both writers
    read the same resolution.
    """
    spark = receipts.sparkSession
    receipts = conform(receipts, schemas.RECEIPTS, "receipts")
    classified = classify_receipts(current_receipts(receipts), stores, products, customers)
    fact, held = read_fact(spark, sales_path), read_quarantine(spark, quarantine_path)
    classified = stored(classified, "classified-receipts")
    places = [x.select("receipt_id", "loaded_at", reason.alias("reason")) for x, reason in
              ((fact, F.lit(None).cast("string")), (held, F.col("reason"))) if x is not None]
    if places:
        known = reduce(DataFrame.union, places)
        if classified.count() <= _SENT_IDS:
            known = known.join(F.broadcast(classified.select("receipt_id")), "receipt_id", "left_semi")
        # A load stopped between its two tables leaves a receipt in both.
        known = known.groupBy("receipt_id").agg(
            F.max("loaded_at").alias("_stored_at"), F.max("reason").alias("_reason"), F.count(F.lit(1)).alias("_places")
        )
        newer = F.col("_stored_at").isNull() | (F.col("loaded_at") > F.col("_stored_at"))
        misplaced = (F.col("_places") > 1) | ~F.col("reason").eqNullSafe(F.col("_reason"))
        classified = stored(
            classified.join(known, "receipt_id", "left")
            .filter(newer | ((F.col("loaded_at") == F.col("_stored_at")) & misplaced))
            .select(*RECEIPT_COLUMNS, "reason"),
            "changed-receipts",
        )
    if fact is not None and held is not None and classified.isEmpty():
        return
    accepted, rejected = classified.filter("reason IS NULL"), classified.filter("reason IS NOT NULL")
    if held is not None:
        kept = held.join(classified.select("receipt_id"), "receipt_id", "left_anti")
        rejected = stored(rejected.unionByName(kept), "quarantined-receipts")
    apply_fact_changes(spark, sales_path, accepted, classified.filter("reason IS NOT NULL"))
    overwrite_table(rejected, quarantine_path)


#: Receipt ids sent to every task at once, 8 bytes each; more are shuffled.
_SENT_IDS = 4_000_000


def _ids_of(rows: DataFrame) -> DataFrame:
    """Distinct receipt ids of stored rows, so that a small delivery leaves the fact where it lies."""
    ids = rows.select("receipt_id").distinct()
    return F.broadcast(ids) if rows.count() <= _SENT_IDS else ids


def withdraw_load(
    receipts: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sales_path: str,
    quarantine_path: str,
    load_from,
    load_to,
) -> None:
    """Takes the rows loaded from ``load_from`` to before ``load_to`` back out of
    the fact and the quarantine table, as if they had never arrived.

    Only receipts whose latest version in the feed ``receipts`` came with that
    load change. Each returns to its latest other version: valid, it stands in
    the fact; invalid, in quarantine; without one, the receipt is gone. What has
    to change is read from the feed, not from the stored tables, so a second
    withdrawal, also of a run that was stopped between the two tables, gives the
    same. ``ingest_receipts`` of the withdrawn rows restores both tables.
    """
    spark = receipts.sparkSession
    ensure_checkpoint_dir(spark)
    receipts = conform(receipts, schemas.RECEIPTS, "receipts")
    loaded = F.col("loaded_at")
    withdrawn = (loaded >= F.lit(load_from).cast("timestamp")) & (loaded < F.lit(load_to).cast("timestamp"))
    delivered = receipts.filter(withdrawn).select("receipt_id").distinct().checkpoint(eager=True)
    versions = receipts.join(_ids_of(delivered), "receipt_id", "left_semi").checkpoint(eager=True)
    changed = current_receipts(versions).filter(withdrawn).select("receipt_id").checkpoint(eager=True)
    left = current_receipts(versions.filter(~withdrawn)).join(_ids_of(changed), "receipt_id", "left_semi")
    left = classify_receipts(left, stores, products, customers).checkpoint(eager=True)
    held = read_quarantine(spark, quarantine_path)
    if held is not None:
        kept = held.join(_ids_of(changed), "receipt_id", "left_anti").unionByName(left.filter("reason IS NOT NULL"))
        overwrite_table(kept.checkpoint(eager=True), quarantine_path)
    if path_exists(spark, sales_path):
        apply_fact_changes(spark, sales_path, left.filter("reason IS NULL"), changed)


def read_fact(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored fact, also one that holds no row yet; None before the first load."""
    schema = T.StructType([*schemas.RECEIPTS, T.StructField("sale_month", T.DateType())])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def read_quarantine(spark: SparkSession, path: str) -> DataFrame | None:
    schema = T.StructType([*schemas.RECEIPTS, T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def load_row_count(receipts, stores, products, customers) -> DataFrame:
    """One row of load counts: read, repeats, superseded, accepted, quarantined."""
    distinct_rows = _distinct_rows_by_receipt(receipts)
    shape = distinct_rows.agg(
        F.sum("copies").cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    outcome = (
        classify_receipts(current_receipts(receipts), stores, products, customers)
        .agg(
            F.struct(
                F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
                F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined"),
            )
        )
        .scalar()
    )
    return shape.select(
        "rows_read",
        (F.col("rows_read") - F.col("_distinct_rows")).alias("exact_repeats"),
        # Every receipt id has exactly one current version, accepted or not.
        (
            F.col("_distinct_rows")
            - outcome.getField("accepted")
            - outcome.getField("quarantined")
        ).alias("superseded"),
        outcome.getField("accepted").alias("accepted"),
        outcome.getField("quarantined").alias("quarantined"),
    )


LOAD_ROW_COUNT_SQL = f"""
WITH {VALIDATION_SQL},
shape AS (SELECT (SELECT COUNT(*) FROM receipts) AS rows_read,
                 (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM receipts)) AS distinct_rows,
                 (SELECT COUNT(DISTINCT receipt_id) FROM receipts) AS ids)
SELECT rows_read, rows_read - distinct_rows AS exact_repeats, distinct_rows - ids AS superseded,
       (SELECT COUNT(*) FROM classified WHERE reason IS NULL) AS accepted,
       (SELECT COUNT(*) FROM classified WHERE reason IS NOT NULL) AS quarantined
FROM shape
"""


def orphan_fact_keys(sales: DataFrame, stores, products, customers) -> DataFrame:
    """Fact keys that match no dimension row, with receipts and revenue.

    One pass over the sales totals the keys of all three dimensions.
    """
    dims = {"store": stores, "product": products, "customer": customers}
    keys = [
        F.struct(F.lit(name).alias("dimension"), F.col(f"{name}_id").alias("key_value"))
        for name in dims
    ]
    per_key = (
        sales.select("total_amount", F.inline(F.array(*keys)))
        .filter(F.col("key_value").isNotNull())
        .groupBy("dimension", "key_value")
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("total_amount").cast("decimal(28,2)").alias("revenue"))
    )
    known = reduce(
        DataFrame.unionByName,
        [dim.select(F.lit(name).alias("dimension"), F.col(f"{name}_id").alias("key_value")) for name, dim in dims.items()],
    )
    return per_key.join(known, ["dimension", "key_value"], "left_anti")


ORPHAN_FACT_KEYS_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT 'store' AS dimension, store_id AS key_value, COUNT(*) AS receipts,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS revenue
FROM current_receipts WHERE store_id NOT IN (SELECT store_id FROM outlets) GROUP BY store_id
UNION ALL
SELECT 'product', product_id, COUNT(*), CAST(SUM(total_amount) AS DECIMAL(28,2))
FROM current_receipts WHERE product_id NOT IN (SELECT product_id FROM goods) GROUP BY product_id
UNION ALL
SELECT 'customer', customer_id, COUNT(*), CAST(SUM(total_amount) AS DECIMAL(28,2))
FROM current_receipts
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers)
GROUP BY customer_id
"""


STAR_TABLES = ("stores", "products", "customers", "sales")


def refresh_star_schema(
    spark: SparkSession,
    outlets: DataFrame,
    goods: DataFrame,
    shoppers: DataFrame,
    receipts: DataFrame,
    target_root: str,
) -> DataFrame:
    """Replaces the four star-schema tables; returns rows read back per table."""
    sales = accepted_receipts(receipts, outlets, goods, shoppers).select(
        *schemas.SALES.fieldNames(), "receipt_id", "loaded_at"
    )
    overwrite_table(outlets, f"{target_root}/stores", schemas.STORES)
    overwrite_table(goods, f"{target_root}/products", schemas.PRODUCTS)
    overwrite_table(shoppers, f"{target_root}/customers", schemas.CUSTOMERS)
    overwrite_table(
        sales.withColumn("sale_month", month_start("sale_date")),
        f"{target_root}/sales",
        partition_by=["sale_month"],
    )
    counts = None
    for name in STAR_TABLES:
        c = spark.read.parquet(f"{target_root}/{name}").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


REFRESH_STAR_SCHEMA_SQL = f"""
WITH {VALIDATION_SQL}
SELECT 'stores' AS table_name, COUNT(*) AS row_count FROM outlets
UNION ALL SELECT 'products', COUNT(*) FROM goods
UNION ALL SELECT 'customers', COUNT(*) FROM shoppers
UNION ALL SELECT 'sales', COUNT(*) FROM classified WHERE reason IS NULL
"""


def merge_receipts(fact: DataFrame, batch: DataFrame) -> DataFrame:
    """Fact rows and batch rows merged by receipt_id, latest load winning."""
    cols = list(RECEIPT_COLUMNS)
    return latest_per_key(fact.select(*cols).unionByName(batch.select(*cols)), "receipt_id")


def upsert_receipts(spark: SparkSession, fact_path: str, batch: DataFrame) -> None:
    """Merges a batch into the fact stored at ``fact_path`` (partitioned by
    ``sale_month``), rewriting only the months the batch changes.

    Batch rows no newer than the stored version of their receipt change
    nothing and are left out first, so merging the same batch twice leaves the
    fact as it is. Touched months are those of the other rows and of the fact
    rows they replace (a correction may move a receipt to another month).
    """
    fact = spark.read.parquet(fact_path)
    versions = fact.groupBy("receipt_id").agg(F.max("loaded_at").alias("_stored_at"), F.lit(True).alias("_replaces"))
    newest = latest_per_key(batch.select(*RECEIPT_COLUMNS), "receipt_id")
    changes = newest.join(versions, "receipt_id", "left").filter(
        F.col("_stored_at").isNull() | (F.col("loaded_at") > F.col("_stored_at"))
    )
    changes = stored(changes.select(*RECEIPT_COLUMNS, "_replaces"), "changed-receipts")
    if changes.isEmpty():
        return
    # Most changes are new receipts. Only the ids of replaced ones are looked up in the fact.
    replaced = _ids_of(changes.filter("_replaces"))
    changes = changes.select(*RECEIPT_COLUMNS, month_start("sale_date").alias("sale_month"))
    months = _touched_months(fact, changes, replaced)
    fact = fact.filter(_in_months(months)).select(*changes.columns)
    kept = fact.filter("receipt_id IS NOT NULL").join(replaced, "receipt_id", "left_anti")
    # Rows without an id match none by a join, but are versions of one another.
    unnamed = merge_receipts(fact.filter("receipt_id IS NULL"), changes.filter("receipt_id IS NULL"))
    merged = kept.unionByName(changes.filter("receipt_id IS NOT NULL"))
    merged = merged.unionByName(unnamed.withColumn("sale_month", month_start("sale_date")))
    _replace_months(spark, fact_path, merged, months)


def _touched_months(fact: DataFrame, upserts: DataFrame, changed_ids: DataFrame) -> list[dt.date | None]:
    """Sale months of the new rows and of the stored rows with the changed ids: at most all months."""
    replaced = fact.select("receipt_id", "sale_month").join(changed_ids.select("receipt_id"), "receipt_id", "left_semi")
    return [r[0] for r in replaced.select("sale_month").union(upserts.select("sale_month")).distinct().collect()]


def _in_months(months: list[dt.date | None]) -> Column:
    """Keeps the rows of some sale months; the other months' files are not read."""
    known = F.col("sale_month").isin([m for m in months if m is not None])
    return known | F.col("sale_month").isNull() if None in months else known


def _replace_months(spark: SparkSession, fact_path: str, merged: DataFrame, months: list[dt.date | None]) -> None:
    """Replaces the months by the merged rows, which are stored first as they come from the files replaced."""
    merged = stored(merged, "merged-months")
    filled = {r[0] for r in merged.select("sale_month").distinct().collect()}
    overwrite_partitions(merged, fact_path, ["sale_month"])
    # Months whose rows all moved away must still be rewritten (to empty).
    empty = spark.createDataFrame([], merged.drop("sale_month").schema)
    for month in set(months) - filled - {None}:
        overwrite_table(empty, f"{fact_path}/sale_month={month.isoformat()}")


UPSERT_RECEIPTS_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT * FROM current_receipts
"""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def apply_fact_changes(
    spark: SparkSession, fact_path: str, upserts: DataFrame, delete_ids: DataFrame
) -> None:
    """Replaces receipts of ``upserts`` and removes ``delete_ids`` in the fact
    stored at ``fact_path`` (partitioned by ``sale_month``).

    Only the months holding an upserted row or a replaced or removed row are
    read and rewritten. Applying the same changes twice leaves the fact unchanged.
    """
    upserts = upserts.select(*RECEIPT_COLUMNS).withColumn("sale_month", month_start("sale_date"))
    fact = read_fact(spark, fact_path)
    if fact is None:
        overwrite_partitions(upserts, fact_path, ["sale_month"])
        return
    changed_ids = upserts.select("receipt_id").unionByName(delete_ids.select("receipt_id"))
    months = _touched_months(fact, upserts, changed_ids)
    kept = fact.filter(_in_months(months)).join(changed_ids, "receipt_id", "left_anti")
    _replace_months(spark, fact_path, kept.select(*RECEIPT_COLUMNS, "sale_month").unionByName(upserts), months)
