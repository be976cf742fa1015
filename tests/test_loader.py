import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.operators import versions
from tillroll.plans import loader
from tillroll.sources import schemas, writers
from tillroll.sources.tables import SchemaMismatch, conform, read_table

T0 = dt.datetime(2024, 3, 2, 1, 0, 0)


def _receipts(spark, rows):
    return spark.createDataFrame(rows, schemas.RECEIPTS)


def _dims(spark):
    stores = spark.createDataFrame([(1, "S", "R", "C")], schemas.STORES)
    goods = spark.createDataFrame([(1, "P", "TVs", D("10.00"))], schemas.PRODUCTS)
    shoppers = spark.createDataFrame([(1, "Retail")], schemas.CUSTOMERS)
    return stores, goods, shoppers


def _feed(spark):
    d = dt.date(2024, 3, 1)
    later = T0 + dt.timedelta(days=2)
    return _receipts(spark, [
        (1, d, 1, 1, 1, 1, D("10.00"), T0),          # valid
        (1, d, 1, 1, 1, 1, D("10.00"), T0),          # exact re-send
        (2, d, 1, 1, None, 2, D("20.00"), T0),       # valid walk-in
        (2, d, 1, 1, None, 0, D("0.00"), later),     # corrected to invalid units
        (3, d, 1, 1, 1, None, D("5.00"), T0),        # null units
        (4, d, 1, 1, 1, 1, D("-1.00"), T0),          # negative amount
        (5, dt.date(1900, 1, 1), 1, 1, 1, 1, D("1.00"), T0),  # junk date
        (6, d + dt.timedelta(days=3), 1, 1, 1, 1, D("1.00"), T0),  # sold after it was loaded
        (7, d, 9, 1, 1, 1, D("1.00"), T0),           # unknown store
        (8, d, 1, 9, 1, 1, D("1.00"), T0),           # unknown product
        (9, d, 1, 1, 9, 1, D("1.00"), T0),           # unknown customer
        (10, d, 1, 1, 1, 3, D("30.00"), T0),         # valid, then corrected
        (10, d, 1, 1, 1, 2, D("20.00"), later),
    ])


def test_current_versions_resolve_repeats_and_corrections(spark):
    cur = {r.receipt_id: (r.units_sold, r.versions)
           for r in versions.receipt_current_versions(_feed(spark)).collect()}
    assert cur[1] == (1, 1) and cur[2] == (0, 2) and cur[10] == (2, 2) and len(cur) == 10


def test_quarantine_reports_the_first_broken_rule(spark):
    stores, goods, shoppers = _dims(spark)
    got = {r.receipt_id: r.reason for r in loader.quarantine_receipts(_feed(spark), stores, goods, shoppers).collect()}
    assert got == {2: "bad_units", 3: "null_field", 4: "bad_amount", 5: "bad_date", 6: "bad_date",
                   7: "unknown_store", 8: "unknown_product", 9: "unknown_customer"}


def test_load_counts_add_up(spark):
    stores, goods, shoppers = _dims(spark)
    r = loader.load_row_count(_feed(spark), stores, goods, shoppers).collect()[0]
    assert (r.rows_read, r.exact_repeats, r.superseded, r.accepted, r.quarantined) == (13, 1, 2, 2, 8)


def test_duplicates_and_history(spark):
    dup = {r.receipt_id: (r.rows, r.versions, r.exact_repeats, r.amount_changed)
           for r in versions.duplicate_receipts(_feed(spark)).collect()}
    assert dup == {1: (2, 1, 1, False), 2: (2, 2, 0, True), 10: (2, 2, 0, True)}
    hist = {r.receipt_id: r.amount_change for r in versions.receipt_version_history(_feed(spark)).collect()}
    assert hist == {2: D("-20.00"), 10: D("-10.00")}


def test_ingest_twice_equals_once(spark, tmp_path):
    stores, goods, shoppers = _dims(spark)
    for _ in range(2):
        loader.ingest_receipts(_feed(spark), stores, goods, shoppers,
                               str(tmp_path / "sales"), str(tmp_path / "quarantine"))
    fact = spark.read.parquet(str(tmp_path / "sales"))
    assert sorted(r.receipt_id for r in fact.collect()) == [1, 10]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 8


def test_upsert_is_latest_wins_and_repeatable(spark, tmp_path):
    feed = _feed(spark)
    cutoff = F.lit(T0 + dt.timedelta(days=1)).cast("timestamp")
    path = str(tmp_path / "fact")
    versions.current_receipts(feed.filter(F.col("loaded_at") < cutoff)).withColumn(
        "sale_month", F.trunc("sale_date", "month")
    ).write.partitionBy("sale_month").parquet(path)
    batch = feed.filter(F.col("loaded_at") >= cutoff)
    loader.upsert_receipts(spark, path, batch)
    loader.upsert_receipts(spark, path, batch)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select(*versions.RECEIPT_COLUMNS).collect())
    want = sorted(tuple(r) for r in versions.current_receipts(feed).collect())
    assert got == want


def test_fact_changes_move_rows_between_months(spark, tmp_path):
    path = str(tmp_path / "fact")
    first = _receipts(spark, [(1, dt.date(2024, 1, 5), 1, 1, 1, 1, D("1.00"), T0)])
    loader.apply_fact_changes(spark, path, first, first.select("receipt_id").limit(0))
    moved = _receipts(spark, [(1, dt.date(2024, 2, 5), 1, 1, 1, 1, D("1.00"), T0 + dt.timedelta(days=1))])
    loader.apply_fact_changes(spark, path, moved, moved.select("receipt_id").limit(0))
    rows = spark.read.parquet(path).collect()
    assert [(r.receipt_id, r.sale_date.month) for r in rows] == [(1, 2)]
    loader.apply_fact_changes(spark, path, moved.limit(0), moved.select("receipt_id"))
    assert spark.read.parquet(path).count() == 0


def test_refresh_tables_keeps_no_earlier_rows(spark, tmp_path):
    _, goods, _ = _dims(spark)
    path = str(tmp_path / "products")
    writers.overwrite_table(goods.withColumn("product_id", F.lit(42).cast("long")), path, schemas.PRODUCTS)
    writers.overwrite_table(goods, path, schemas.PRODUCTS)
    writers.overwrite_table(goods, path, schemas.PRODUCTS)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [tuple(r) for r in goods.collect()]


def test_append_sales_doubles_on_repeat_and_counts_rows(spark, tmp_path):
    sales = versions.current_receipts(_feed(spark))
    path = str(tmp_path / "sales")
    assert writers.append_sales(sales, path) == 10
    writers.append_sales(sales, path)
    assert spark.read.parquet(path).count() == 20
    assert "sale_month" in spark.read.parquet(path).columns


def test_fixed_schema_read(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(3, 1, "x")], "units_sold int, receipt_id int, extra string").write.parquet(
        f"{path}/narrow.parquet"
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "narrow", schemas.RECEIPTS)
    wide = conform(spark.read.parquet(f"{path}/narrow.parquet"),
                   schemas.RECEIPTS.__class__([schemas.RECEIPTS["receipt_id"], schemas.RECEIPTS["units_sold"]]))
    assert wide.dtypes == [("receipt_id", "bigint"), ("units_sold", "int")]
    bad = spark.createDataFrame([("a",)], "units_sold string")
    with pytest.raises(SchemaMismatch):
        conform(bad, schemas.RECEIPTS.__class__([schemas.RECEIPTS["units_sold"]]))


def test_orphan_keys(spark):
    stores, goods, shoppers = _dims(spark)
    sales = versions.current_receipts(_feed(spark))
    got = {(r.dimension, r.key_value): r.receipts
           for r in loader.orphan_fact_keys(sales, stores, goods, shoppers).collect()}
    assert got == {("store", 9): 1, ("product", 9): 1, ("customer", 9): 1}


def test_dated_resolution_equals_filtering_current_versions(spark, odd):
    receipts = read_table(spark, odd, "receipts")
    start, end = dt.date(2025, 3, 1), dt.date(2025, 4, 15)
    a = versions.current_receipts_dated(receipts, start, end)
    b = versions.current_receipts(receipts).filter(F.col("sale_date").between(F.lit(start), F.lit(end)))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_dated_resolution_drops_versions_moved_out_of_range(spark):
    d = dt.date(2024, 3, 1)
    feed = _receipts(spark, [
        (1, d, 1, 1, 1, 1, D("10.00"), T0),
        (1, d + dt.timedelta(days=40), 1, 1, 1, 1, D("10.00"), T0 + dt.timedelta(days=1)),
        (2, d, 1, 1, 1, 1, D("10.00"), T0),
    ])
    got = [r.receipt_id for r in versions.current_receipts_dated(feed, d, d).collect()]
    assert got == [2]
    plan = versions.current_receipts_dated(feed, d, d)._jdf.queryExecution().optimizedPlan().toString()
    assert "sale_date" in plan


def test_loads_are_merged_by_receipt(spark, tmp_path):
    stores, goods, shoppers = _dims(spark)
    day, later = dt.date(2024, 3, 1), T0 + dt.timedelta(days=2)
    paths = (str(tmp_path / "sales"), str(tmp_path / "quarantine"))

    def load(rows):
        loader.ingest_receipts(_receipts(spark, rows), stores, goods, shoppers, *paths)
        fact = spark.read.schema(schemas.RECEIPTS).parquet(paths[0]).collect()
        held = spark.read.parquet(paths[1]).collect()
        return sorted((r.receipt_id, r.units_sold) for r in fact), sorted(r.receipt_id for r in held)

    first = [(1, day, 1, 1, 1, 1, D("10.00"), T0), (2, day, 1, 1, 1, 1, D("10.00"), T0), (3, day, 1, 1, 1, 0, D("1.00"), T0)]
    assert load(first) == ([(1, 1), (2, 1)], [3])
    second = [(4, day, 1, 1, 1, 4, D("40.00"), later), (2, day, 1, 1, 1, 0, D("0.00"), later), (3, day, 1, 1, 1, 3, D("3.00"), later)]
    merged = ([(1, 1), (3, 3), (4, 4)], [2])
    assert load(second) == merged
    assert load(second) == merged
    assert load(first) == merged  # an old delivery sent again brings nothing back


def test_first_load_without_a_valid_row(spark, tmp_path):
    paths = (str(tmp_path / "sales"), str(tmp_path / "quarantine"))
    day = dt.date(2024, 3, 1)
    for units in (0, 2):
        rows = [(units, day, 1, 1, 1, units, D("10.00"), T0)]
        loader.ingest_receipts(_receipts(spark, rows), *_dims(spark), *paths)
    assert [r.receipt_id for r in spark.read.parquet(paths[0]).collect()] == [2]


def test_text_export_keeps_the_order_of_many_partitions(spark, tmp_path):
    lines = spark.range(500).selectExpr("id", "cast(id as string) as line").repartition(16)
    writers.export_text(lines, str(tmp_path / "log"), ["id"])
    assert [r.value for r in spark.read.text(str(tmp_path / "log")).collect()] == [str(x) for x in range(500)]


def test_partitioned_writes_gather_the_rows_of_a_month(spark, tmp_path):
    sales = spark.range(3000).repartition(16).selectExpr("id", "date_add(date'2024-01-01', cast(id % 360 as int)) as sale_date")
    assert writers.append_sales(sales, str(tmp_path / "sales")) == 3000
    assert len(list((tmp_path / "sales").rglob("*.parquet"))) <= 24  # not 16 tasks times 12 months


def test_a_delivery_loaded_again_rewrites_nothing(spark, tmp_path):
    dims, feed = _dims(spark), _feed(spark)
    sales, quarantine = str(tmp_path / "sales"), str(tmp_path / "quarantine")
    loader.ingest_receipts(feed, *dims, sales, quarantine)
    files = sorted(x for path in (sales, quarantine) for x in spark.read.parquet(path).inputFiles())
    loader.ingest_receipts(feed, *dims, sales, quarantine)
    assert sorted(x for path in (sales, quarantine) for x in spark.read.parquet(path).inputFiles()) == files


def test_a_batch_merged_again_rewrites_nothing(spark, tmp_path):
    feed, path = _feed(spark), str(tmp_path / "fact")
    first = versions.current_receipts(feed.filter(F.col("loaded_at") == F.lit(T0).cast("timestamp")))
    writers.overwrite_table(writers.with_sale_month(first), path, partition_by=["sale_month"])
    loader.upsert_receipts(spark, path, feed)
    files = sorted(spark.read.parquet(path).inputFiles())
    loader.upsert_receipts(spark, path, feed)
    assert sorted(spark.read.parquet(path).inputFiles()) == files


def test_a_merge_looks_up_replaced_receipts_only(spark, tmp_path, monkeypatch):
    def receipt(number, units, days):
        return (number, dt.date(2024, 1, 5), 1, 1, 1, units, D("1.00"), T0 + dt.timedelta(days=days))

    compared, merge = [], loader.merge_receipts

    def counted(fact, batch):
        compared.append((fact.count(), batch.count()))
        return merge(fact, batch)

    monkeypatch.setattr(loader, "merge_receipts", counted)
    path = str(tmp_path / "fact")
    first = _receipts(spark, [receipt(n, 1, 1) for n in (1, 2, 3, None)])
    writers.overwrite_table(writers.with_sale_month(first), path, partition_by=["sale_month"])
    loader.upsert_receipts(spark, path, _receipts(spark, [receipt(2, 5, 2), receipt(3, 5, 0), receipt(4, 5, 2), receipt(None, 5, 0)]))
    assert {(r.receipt_id, r.units_sold) for r in spark.read.parquet(path).collect()} == {(1, 1), (2, 5), (3, 1), (4, 5), (None, 1)}
    assert spark.read.parquet(path).count() == 5
    assert compared == [(1, 1)]  # the rows without an id
