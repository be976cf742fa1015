import datetime as dt
from decimal import Decimal as D


from tillroll.plans import transforms
from tillroll.sources import schemas

CALENDAR = [
    ("2024-01-05", "friday", True, "winter"),
    ("2024-01-06", "weekend", False, "winter"),
    ("2024-02-01", "weekday", False, "normal"),
    ("2024-03-31", "weekend", False, "normal"),
    ("2024-04-01", "weekday", False, "summer"),
    ("2024-06-30", "weekend", False, "summer"),
    ("2024-07-01", "weekday", False, "normal"),
    ("2024-09-30", "weekday", False, "normal"),
    ("2024-10-01", "weekday", True, "normal"),
    ("2024-11-30", "weekend", True, "winter"),
    ("2024-12-01", "weekend", False, "winter"),
    ("2024-12-19", "weekday", False, "winter"),
    ("2024-12-20", "friday", True, "winter"),
]


def test_calendar_boundaries(spark):
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d, *_ in CALENDAR], "sale_date date")
    got = {r.sale_date.isoformat(): (r.day_type, r.is_festival, r.season)
           for r in transforms.calendar_features(df).collect()}
    assert got == {d: (a, b, c) for d, a, b, c in CALENDAR}


def _stores(spark, n=2):
    return spark.createDataFrame([(i, f"S{i}", "R", "C") for i in range(1, n + 1)], schemas.STORES)


def test_dense_grid(spark):
    s, e = dt.date(2024, 2, 28), dt.date(2024, 3, 1)
    assert transforms.dense_grid(spark, s, e, _stores(spark)).count() == 6
    assert transforms.dense_grid(spark, e, s, _stores(spark)).count() == 0
    assert transforms.dense_grid(spark, s, s, _stores(spark)).count() == 2


def _goods(spark):
    return spark.createDataFrame(
        [(1, "Vision TV", "TVs", D("12.99")), (2, "Odd thing", None, D("5.00")),
         (3, "Charger", "Accessories", D("10.00"))],
        schemas.PRODUCTS,
    )


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.DRAFT_LINES)


def test_first_matching_band_with_wildcards_and_default(spark):
    rules = spark.createDataFrame(
        [(1, "TVs", "weekend", None, 5, 9), (2, "TVs", None, None, 3, 5), (3, "tvs", None, None, 7, 7)],
        schemas.UNIT_BANDS,
    )
    lines = _lines(spark, [
        (10, dt.date(2024, 6, 8), 1, 1, 1, 2, D("0.00")),   # Saturday
        (11, dt.date(2024, 6, 7), 1, 1, 1, 2, D("0.00")),   # Friday
        (12, dt.date(2024, 6, 7), 1, 2, 1, 2, D("0.00")),   # null category
        (13, dt.date(2024, 6, 7), 1, 77, 1, 2, D("0.00")),  # unknown product
    ])
    got = {r.line_id: (r.low, r.high) for r in transforms.attach_rule_band(lines, _goods(spark), rules).collect()}
    assert got == {10: (5, 9), 11: (3, 5), 12: (1, 2), 13: (1, 2)}


def test_seasonal_uplift_applies_once_and_truncates(spark):
    uplifts = spark.createDataFrame([("TVs", "summer", True, D("1.60"))], schemas.UPLIFT_RULES)
    lines = _lines(spark, [
        (1, dt.date(2024, 5, 1), 1, 1, 1, 3, D("0")),    # summer
        (2, dt.date(2024, 10, 2), 1, 1, 1, 3, D("0")),   # festival
        (3, dt.date(2024, 3, 2), 1, 1, 1, 3, D("0")),    # neither
        (4, dt.date(2024, 5, 1), 1, 1, 1, None, D("0")),  # null units
    ])
    got = {r.line_id: r.units_uplifted for r in transforms.apply_seasonal_uplift(lines, _goods(spark), uplifts).collect()}
    assert got == {1: 4, 2: 4, 3: 3, 4: None}


def test_product_multiplier_truncates_and_drops_empty_lines(spark):
    mult = spark.createDataFrame([("Vision TV", D("0.35"))], schemas.UNIT_MULTIPLIERS)
    lines = _lines(spark, [
        (1, dt.date(2024, 5, 1), 1, 1, 1, 5, D("0")),
        (2, dt.date(2024, 5, 1), 1, 1, 1, 2, D("0")),
        (3, dt.date(2024, 5, 1), 1, 3, 1, 4, D("0")),
        (4, dt.date(2024, 5, 1), 1, 1, 1, None, D("0")),
    ])
    got = {r.line_id: r.units_adjusted for r in transforms.apply_product_multiplier(lines, _goods(spark), mult).collect()}
    assert got == {1: 1, 3: 4}


def test_price_lines_rounds_half_up(spark):
    lines = _lines(spark, [(1, dt.date(2024, 5, 1), 1, 1, 1, 3, D("0.05")),
                           (2, dt.date(2024, 5, 1), 1, 99, 1, 3, D("0.05"))])
    got = {r.line_id: r.amount for r in transforms.price_lines(lines, _goods(spark)).collect()}
    assert got == {1: D("37.02")}


def _capped(spark, rows, cap):
    df = spark.createDataFrame(
        [(i, dt.date(2024, 1, 1), 1, u, D(a)) for i, (u, a) in enumerate(rows)],
        "line_id int, sale_date date, store_id long, units_sold int, total_amount decimal(18,2)",
    )
    out = transforms.cap_group_total(df, ["store_id", "sale_date"], cap).orderBy("line_id")
    return [(r.units_capped, r.amount_capped) for r in out.collect()]


def test_cap_group_total(spark):
    rows = [(10, "600.00"), (3, "300.00"), (1, "100.00")]
    assert _capped(spark, rows, "500") == [(5, D("300.00")), (1, D("150.00")), (1, D("50.00"))]
    assert _capped(spark, rows, "1000") == [(10, D("600.00")), (3, D("300.00")), (1, D("100.00"))]
    assert _capped(spark, [(1, "100.00")] * 3, "100") == [(1, D("33.33"))] * 3


def test_cap_keeps_rows_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), 1, None, D("900.00")), (2, dt.date(2024, 1, 1), 1, 4, None)],
        "line_id int, sale_date date, store_id long, units_sold int, total_amount decimal(18,2)",
    )
    out = {r.line_id: (r.units_capped, r.amount_capped)
           for r in transforms.cap_group_total(df, ["store_id", "sale_date"], "450").collect()}
    assert out == {1: (None, D("450.00")), 2: (2, None)}


def test_rule_table_broadcast_is_bounded(spark):
    small = spark.range(10)
    big = spark.range(10)
    assert "broadcast" in transforms.bounded_broadcast(small, 100)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in transforms.bounded_broadcast(big, 5)._jdf.queryExecution().logical().toString().lower()


def test_draft_load_uplifts_then_multiplies_then_caps(spark):
    goods = _goods(spark)
    uplifts = spark.createDataFrame([("TVs", "summer", False, D("1.60"))], schemas.UPLIFT_RULES)
    mult = spark.createDataFrame([("Vision TV", D("0.50"))], schemas.UNIT_MULTIPLIERS)
    lines = _lines(spark, [
        (1, dt.date(2024, 5, 1), 1, 1, 7, 3, D("0.00")),   # 3 -> 4 -> 2 units at 12.99
        (2, dt.date(2024, 5, 1), 1, 3, 7, 10, D("0.05")),  # 10 units of 10.00 less 5%
        (3, dt.date(2024, 5, 1), 1, 3, 7, 1, None),        # no discount: dropped
    ])
    out = {r.line_id: (r.units_sold, r.total_amount)
           for r in transforms.load_draft_lines(lines, goods, uplifts, mult, "1000.00").collect()}
    assert out == {1: (2, D("25.98")), 2: (10, D("95.00"))}
    capped = {r.line_id: (r.units_sold, r.total_amount)
              for r in transforms.load_draft_lines(lines, goods, uplifts, mult, "60.49").collect()}
    assert capped == {1: (1, D("12.99")), 2: (5, D("47.50"))}
