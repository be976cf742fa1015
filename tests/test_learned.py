"""Queries without a fixed answer: bounds, brute force and quality laws."""

import datetime as dt
import itertools
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck_for
from tillroll.functions.calendar import weekday
from tillroll.functions.text import clean_name, fold_segment
from tillroll.jobs import models as MJ
from tillroll.operators.keys import consecutive_index, running_total
from tillroll.operators.versions import current_receipts
from tillroll.plans import mining, models, sketches
from tillroll.sources import schemas
from tillroll.sources.tables import Tables
from tillroll.sources.writers import new_run_dir


def _sales(spark, folder):
    return current_receipts(Tables(spark, folder).receipts)


def test_approx_distinct_customers_within_bounds(spark, sf001):
    sales = _sales(spark, sf001)
    est = sketches.approx_distinct_customers(sales)
    exact = sales.filter(F.col("customer_id").isNotNull()).groupBy(
        "store_id", F.trunc("sale_date", "month").alias("month")
    ).agg(F.count_distinct("customer_id").alias("exact"))
    rows = est.join(exact, ["store_id", "month"], "full").collect()
    assert all(r.customers is not None and r.exact is not None for r in rows)
    assert all(abs(r.customers - r.exact) <= max(2, 0.05 * r.exact) for r in rows)
    assert sum(abs(r.customers - r.exact) / r.exact for r in rows) / len(rows) <= 0.02


def test_approx_quantiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    sales = _sales(spark, sf001)
    q = {r.category: r for r in sketches.approx_amount_quantiles(sales, t.goods).collect()}
    lines = sales.filter(F.col("total_amount").isNotNull()).join(t.goods.select("product_id", "category"), "product_id")
    amounts = {}
    for r in lines.select("category", "total_amount").collect():
        amounts.setdefault(r.category, []).append(r.total_amount)
    for cat, values in amounts.items():
        n = len(values)
        assert q[cat].lines == n
        for p, v in ((0.5, q[cat].p50), (0.9, q[cat].p90), (0.99, q[cat].p99)):
            assert v in values
            assert sum(x < v for x in values) <= p * n + 0.01 * n
            assert sum(x <= v for x in values) >= p * n - 0.01 * n


def test_heavy_hitters_are_exact_above_share(spark, sf001):
    sales = _sales(spark, sf001)
    n = sales.count()
    share = 0.01
    got = {r.product_id: r.lines for r in sketches.heavy_hitter_products(sales, share).collect()}
    exact = {r.product_id: r["count"] for r in sales.groupBy("product_id").count().collect()}
    assert got == {p: c for p, c in exact.items() if c > share * n}


def test_itemsets_equal_brute_force_on_made_up_baskets(spark):
    day = dt.date(2024, 5, 1)
    baskets = [[1, 2, 3], [1, 2], [1, 2, 3], [2, 3], [1, 3, 4], [1, 2, 3, 4]]
    rows = []
    rid = 0
    for b, items in enumerate(baskets):
        for p in items + items[:1]:  # a repeated product counts once per basket
            rid += 1
            rows.append((rid, day, 1, p, b, 1, D("1.00"), dt.datetime(2024, 5, 2)))
    sales = spark.createDataFrame(rows, schemas.RECEIPTS)
    got = {tuple(r["items"]): r.baskets for r in mining.frequent_itemsets(sales, 3).collect()}
    count = Counter()
    for items in baskets:
        for k in range(1, len(items) + 1):
            for s in itertools.combinations(sorted(set(items)), k):
                count[s] += 1
    assert got == {s: c for s, c in count.items() if c >= 3}
    pairs = {(r.product_a, r.product_b): r.confidence_ab for r in mining.frequent_product_pairs(sales, 3).collect()}
    assert pairs[(1, 2)] == 4 / 5


def test_connected_components_on_a_chain(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "id long")
    edges = spark.createDataFrame([(5, 6), (6, 7), (1, 3), (3, 2)], "src long, dst long")
    got = {r.id: r.component for r in mining.connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 5}


def test_positions_and_running_totals_are_global(spark):
    df = spark.range(0, 1000).select(F.col("id"), (F.col("id") % 7).alias("v")).repartition(5)
    pos = consecutive_index(df, [F.col("id").desc()], "pos").collect()
    assert sorted((r.pos, r.id) for r in pos) == [(i + 1, 999 - i) for i in range(1000)]
    run = {r.id: r.running_total for r in running_total(df, [F.col("id").asc()], "v").collect()}
    acc = 0
    for i in range(1000):
        acc += i % 7
        assert run[i] == acc


def test_text_cleaning_is_idempotent(spark):
    # Made-up dirty names for the test.
    df = spark.createDataFrame([("  Café   Nord\t Store ",), (" retail ",), (None,)], "s string")
    once = df.select(clean_name("s").alias("n"), fold_segment("s").alias("g"))
    twice = once.select(clean_name("n").alias("n"), fold_segment("g").alias("g"))
    a, b = once.collect(), twice.collect()
    assert a[0].n == "Café Nord Store" and a[1].g == "Retail" and a[2].n is None
    assert [r.n for r in a] == [r.n for r in b]


def test_store_forecast_beats_weekday_mean(spark, data_root):
    for scale in ("sf0.001", "sf0.01"):
        folder = f"{data_root}/{scale}"
        t = Tables(spark, folder)
        sales = _sales(spark, folder)
        fc = MJ.store_revenue_forecast(spark, folder)
        latest = sales.agg(F.max("sale_date")).first()[0]
        cutoff = latest - dt.timedelta(days=28)
        assert fc.agg(F.min("forecast")).first()[0] >= 0
        actual = sales.filter(F.col("sale_date") > F.lit(cutoff)).groupBy("store_id", "sale_date").agg(
            F.sum("total_amount").cast("double").alias("a")
        )
        act = fc.join(actual, (fc.store_id == actual.store_id) & (fc.forecast_date == actual.sale_date), "left")
        act = act.select(fc.store_id, "forecast_date", "forecast", F.coalesce("a", F.lit(0.0)).alias("a"))
        stand = models.store_forecast_stand_in(spark, sales, t.outlets, cutoff)
        ours = act.agg(F.sum(F.abs(F.col("forecast") - F.col("a")))).first()[0]
        base = act.withColumn("wd", weekday("forecast_date")).join(stand, ["store_id", "wd"], "left").agg(
            F.sum(F.abs(F.coalesce(stand.forecast, F.lit(0.0)) - F.col("a")))
        ).first()[0]
        assert ours <= base


def test_classifier_and_clusters_cover_every_buying_customer(spark, sf001):
    t = Tables(spark, sf001)
    buyers = _sales(spark, sf001).join(t.shoppers.select("customer_id"), "customer_id", "left_semi").select(
        "customer_id").distinct().count()
    pred = MJ.customer_segment_classifier(spark, sf001)
    assert pred.count() == buyers
    assert {r.predicted_segment for r in pred.collect()} <= {"Retail", "Corporate", "Online"}
    clusters = MJ.customer_clusters(spark, sf001)
    assert clusters.count() == buyers and clusters.select("cluster").distinct().count() == 4
    demand = MJ.product_demand_forecast(spark, sf001)
    assert demand.count() > 0 and demand.agg(F.min("forecast_units")).first()[0] >= 0


def test_a_long_chain_of_stores_is_one_group(spark):
    nodes = spark.range(300)
    edges = spark.range(299).selectExpr("id as src", "id + 1 as dst")
    assert {r.component for r in mining.connected_components(nodes, edges).collect()} == {0}


def test_learned_jobs_without_sales_or_labels(spark, odd):
    t = Tables(spark, odd)
    nothing = current_receipts(t.receipts.limit(0))
    assert models.store_revenue_forecast(spark, nothing, t.outlets).count() == 0
    assert models.product_demand_forecast(nothing, t.outlets, t.goods).count() == 0
    unlabelled = t.shoppers.withColumn("customer_segment", F.lit(None).cast("string"))
    found = models.customer_segment_classifier(current_receipts(t.receipts), unlabelled, t.goods)
    assert [tuple(x) for x in found.select("predicted_segment").distinct().collect()] == [(None,)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_errors_equal_their_statement(spark, folder, request):
    folder = request.getfixturevalue(folder)
    found = MJ.store_revenue_forecast_backtest(spark, folder)
    assert_same_rows(found, duck_for(folder), models.STORE_FORECAST_ERRORS_SQL)


def test_forecast_errors_stay_below_those_of_the_weekday_mean(spark, sf001):
    total = MJ.store_revenue_forecast_backtest(spark, sf001).agg(F.sum("forecast_error"), F.sum("stand_in_error")).first()
    assert 0 < total[0] <= total[1]


def test_a_cutoff_sees_only_its_past_and_is_monitored_once(spark, sf001):
    t, path = Tables(spark, sf001), new_run_dir(spark, "forecast_errors")
    sales = _sales(spark, sf001)
    early, late = dt.date(2025, 3, 31), dt.date(2025, 4, 28)
    known = sales.filter(F.col("sale_date") <= F.lit(early))
    forecast = models.store_revenue_forecast(spark, sales, t.outlets, early)
    assert forecast.count() and forecast.exceptAll(models.store_revenue_forecast(spark, known, t.outlets, early)).count() == 0
    first = models.monitor_store_forecast(spark, sales, t.outlets, path, [early]).collect()
    both = models.monitor_store_forecast(spark, sales, t.outlets, path, [late]).collect()
    assert first and {x.cutoff for x in both} == {early, late}
    again = models.monitor_store_forecast(spark, sales, t.outlets, path, [early, late]).collect()
    assert sorted(again) == sorted(both) and set(first) <= set(again)
    assert models.store_forecast_errors(sales, t.outlets, []).count() == 0


def test_segments_are_learned_after_a_write_was_counted(spark):
    spark.range(3).observe(Observation("rows"), F.count(F.lit(1)).alias("n")).collect()
    rows = [(i % 12, i % 3, i % 5, dt.date(2025, 1, 1 + i % 4), 1, D(i)) for i in range(60)]
    schema = "customer_id bigint, store_id bigint, product_id bigint, sale_date date, units_sold int, total_amount decimal(18,2)"
    customers = spark.createDataFrame([(i, "Retail" if i % 2 else "Online") for i in range(12)], "customer_id bigint, customer_segment string")
    products = spark.createDataFrame([(i, f"c{i % 2}") for i in range(5)], "product_id bigint, category string")
    assert models.customer_segment_classifier(spark.createDataFrame(rows, schema), customers, products).count() == 12


@pytest.mark.parametrize("job", ["clusters", "segments", "pairs"])
def test_sales_are_worked_out_once(spark, job):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "customer_id bigint, store_id bigint, product_id bigint, sale_date date, units_sold int, total_amount decimal(18,2)"
    rows = [(i % 12, i % 3, i % 5, dt.date(2025, 1, 1 + i % 4), 1, D(i)) for i in range(60)]
    sales = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    customers = spark.createDataFrame([(i, "Retail" if i % 2 else "Online") for i in range(12)], "customer_id bigint, customer_segment string")
    products = spark.createDataFrame([(i, f"c{i % 2}") for i in range(5)], "product_id bigint, category string")
    if job == "clusters":
        found = models.customer_clusters(sales, customers, k=2)
    elif job == "segments":
        found = models.customer_segment_classifier(sales, customers, products)
    else:
        found = mining.frequent_product_pairs(sales, 1)
    found.collect()
    assert read.value == len(rows)


def test_customer_sketches_are_built_where_their_group_lies(spark):
    schema = "customer_id bigint, store_id bigint, sale_date date"
    sales = spark.createDataFrame([(i % 7, i % 2, dt.date(2025, 1 + i % 2, 1)) for i in range(40)], schema)
    counts = sketches.approx_distinct_customers(sales)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.index("HashAggregate") < plan.rindex("HashAggregate") < plan.index("Exchange")
    assert sorted(r.customers for r in counts.collect()) == [7, 7]
