"""Table transforms of the loader: calendar features, date grids, rule
lookups, unit adjustments, pricing and daily capping.

The rules come from small rule tables supplied by the caller (unit bands,
seasonal uplifts, per-product multipliers). Rule tables are broadcast only
after their row count is checked against a bound; they are fixed-size
configuration, but the check keeps a mis-sized table from being shipped to
every executor. First-match band resolution runs on the *distinct* keys of
the lines (category, day type, season), never per line, and the resolved
keys are joined back by equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import day_type, is_festival, season
from tillroll.functions.money import AMOUNT

RULE_TABLE_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = RULE_TABLE_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a table proven to hold at most ``max_rows`` rows;
    a larger table is left to Spark's own join choice."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def calendar_features(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Adds day_type, is_festival and season of ``date_col``."""
    return df.withColumns(
        {
            "day_type": day_type(date_col),
            "is_festival": is_festival(date_col),
            "season": season(date_col),
        }
    )


def dense_grid(spark: SparkSession, start, end, stores: DataFrame) -> DataFrame:
    """Every date from ``start`` to ``end`` (inclusive) for every store.

    The dates come from ``sequence`` (none for a reversed range) and are
    crossed with the store keys: the output is stores x days by definition,
    with one partition per store partition.
    """
    s = F.lit(start).cast("date")
    e = F.lit(end).cast("date")
    dates = F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
    return stores.select(F.explode(dates).alias("grid_date"), "store_id")


def _line_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    return lines.join(products.select("product_id", "category"), "product_id", "left")


def resolve_rule_band(
    keys: DataFrame,
    rules: DataFrame,
    key_cols: tuple[str, ...] = ("category", "day_type", "season"),
) -> DataFrame:
    """For each distinct key combination, ``low``/``high`` of the matching rule
    with the lowest priority (null rule fields match anything; a null key
    matches only a null rule field); null when no rule matches."""
    distinct = keys.select(*key_cols).distinct()
    r = rules.select(
        "priority", "low", "high", *[F.col(k).alias(f"_rule_{k}") for k in key_cols]
    )
    cond = None
    for k in key_cols:
        c = F.col(f"_rule_{k}").isNull() | (F.col(f"_rule_{k}") == F.col(k))
        cond = c if cond is None else cond & c
    matched = distinct.join(bounded_broadcast(r), cond, "left")
    return matched.groupBy(*key_cols).agg(
        F.min_by(F.struct("low", "high"), "priority").alias("_band")
    ).select(*key_cols, F.col("_band.low").alias("low"), F.col("_band.high").alias("high"))


def attach_rule_band(
    lines: DataFrame,
    products: DataFrame,
    rules: DataFrame,
    date_col: str = "plan_date",
    default_low: int = 1,
    default_high: int = 2,
) -> DataFrame:
    """Adds ``low``/``high`` of the first matching unit band to each line."""
    keyed = _line_category(lines, products).withColumns(
        {"day_type": day_type(date_col), "season": season(date_col)}
    )
    bands = resolve_rule_band(keyed, rules).withColumnsRenamed(
        {"category": "_c", "day_type": "_d", "season": "_s"}
    )
    joined = keyed.join(
        bands,
        F.col("category").eqNullSafe(F.col("_c"))
        & F.col("day_type").eqNullSafe(F.col("_d"))
        & F.col("season").eqNullSafe(F.col("_s")),
        "left",
    )
    return joined.withColumns(
        {
            "low": F.coalesce(F.col("low"), F.lit(default_low)).cast("int"),
            "high": F.coalesce(F.col("high"), F.lit(default_high)).cast("int"),
        }
    ).drop("_c", "_d", "_s")


def _uplift_applies(rule_season: Column, on_festival: Column, date_col: str) -> Column:
    applies = (rule_season == season(date_col)) | (on_festival & is_festival(date_col))
    return F.coalesce(applies, F.lit(False))


def apply_seasonal_uplift(
    lines: DataFrame,
    products: DataFrame,
    uplifts: DataFrame,
    units_col: str = "units",
    date_col: str = "plan_date",
    out_col: str = "units_uplifted",
) -> DataFrame:
    """Multiplies units by the category's factor when its season matches or
    at festival time (applied once if both), then truncates."""
    u = uplifts.select(
        F.col("category").alias("_uplift_category"),
        F.col("season").alias("_uplift_season"),
        F.col("on_festival").alias("_uplift_festival"),
        F.col("factor").alias("_uplift_factor"),
    )
    joined = _line_category(lines, products).join(
        bounded_broadcast(u), F.col("category") == F.col("_uplift_category"), "left"
    )
    applies = _uplift_applies(F.col("_uplift_season"), F.col("_uplift_festival"), date_col)
    units = F.col(units_col)
    uplifted = F.when(applies, F.floor(units * F.col("_uplift_factor"))).otherwise(units)
    return joined.withColumn(out_col, uplifted.cast("int")).drop(
        "_uplift_category", "_uplift_season", "_uplift_festival", "_uplift_factor"
    )


def apply_product_multiplier(
    lines: DataFrame,
    products: DataFrame,
    multipliers: DataFrame,
    units_col: str = "units",
    out_col: str = "units_adjusted",
) -> DataFrame:
    """Multiplies units by the product's factor (1 without one), truncates,
    and drops lines left with no units or with null units."""
    m = multipliers.select(
        F.col("product_name").alias("_mult_name"), F.col("multiplier").alias("_mult")
    )
    named = lines.join(
        products.select("product_id", F.col("product_name").alias("_product_name")),
        "product_id",
        "left",
    )
    joined = named.join(bounded_broadcast(m), F.col("_product_name") == F.col("_mult_name"), "left")
    factor = F.coalesce(F.col("_mult"), F.lit(1).cast("decimal(6,2)"))
    adjusted = F.greatest(F.lit(0), F.floor(F.col(units_col) * factor).cast("int"))
    return (
        joined.withColumn(out_col, adjusted.cast("int"))
        .filter(F.col(out_col) > 0)
        .drop("_product_name", "_mult_name", "_mult")
    )


def line_amount(units: Column, unit_price: Column, discount: Column) -> Column:
    """units x price x (1 - discount), exact in decimals (not rounded)."""
    return units.cast("decimal(10,0)") * unit_price * (F.lit(1).cast("decimal(1,0)") - discount)


def price_lines(
    lines: DataFrame,
    products: DataFrame,
    units_col: str = "units",
    discount_col: str = "discount",
) -> DataFrame:
    """Adds ``amount`` = units x list price x (1 - discount), rounded half up
    to cents; lines of unknown products drop out (inner join)."""
    joined = lines.join(products.select("product_id", "unit_price"), "product_id")
    amount = line_amount(F.col(units_col), F.col("unit_price"), F.col(discount_col))
    return joined.withColumn("amount", F.round(amount, 2).cast(AMOUNT))


def _floor_ratio_exact(num: Column, den: Column) -> Column:
    """floor(num / den) for decimals with den > 0, corrected to be exact.

    The decimal quotient is rounded at a fixed scale, so its floor can be one
    off right at an integer; one exact comparison on each side fixes that.
    """
    q = F.floor(num / den).cast("decimal(12,0)")
    one = F.lit(1).cast("decimal(1,0)")
    return (
        F.when(q * den > num, q - one)
        .when((q + one) * den <= num, q + one)
        .otherwise(q)
    )


def cap_group_total(
    df: DataFrame,
    keys: list[str],
    cap,
    units_col: str = "units_sold",
    amount_col: str = "total_amount",
    units_out: str = "units_capped",
    amount_out: str = "amount_capped",
) -> DataFrame:
    """Scales units and amounts of groups whose total amount exceeds ``cap``.

    With ``scale = cap / total`` (only when total > cap and total > 0): units
    become max(1, floor(units x scale)) and amounts amount x scale rounded
    half up to cents, per row and last. Nulls stay null; the row count is
    kept. Group totals come from a grouped aggregate joined back on the
    keys, so a hot group is pre-aggregated on the map side and the join is
    split by adaptive skew handling rather than sent to one window task.
    Amounts are scaled as amount x cap / total in exact decimals: the
    quotient keeps 12 decimal places before the final rounding to cents.
    """
    cap_c = F.lit(str(cap)).cast("decimal(18,2)")
    renamed = {k: f"_key_{k}" for k in keys}
    totals = df.groupBy(*[F.col(k).alias(v) for k, v in renamed.items()]).agg(
        F.sum(amount_col).alias("_total")
    )
    cond = None
    for k, v in renamed.items():
        c = F.col(k).eqNullSafe(F.col(v))
        cond = c if cond is None else cond & c
    joined = df.join(totals, cond, "left").drop(*renamed.values())
    total = F.col("_total")
    capped = (total > cap_c) & (total > 0)
    units = F.col(units_col)
    amount = F.col(amount_col)
    scaled_units = F.greatest(
        F.lit(1).cast("decimal(12,0)"),
        _floor_ratio_exact(units.cast("decimal(10,0)") * cap_c, total.cast("decimal(24,4)")),
    )
    scaled_amount = F.round(
        (amount * cap_c).cast("decimal(28,6)") / total.cast("decimal(22,4)"), 2
    )
    return joined.withColumns(
        {
            units_out: F.when(capped & units.isNotNull(), scaled_units.cast("int"))
            .otherwise(units)
            .cast("int"),
            amount_out: F.when(capped & amount.isNotNull(), scaled_amount)
            .otherwise(F.round(amount, 2))
            .cast(AMOUNT),
        }
    ).drop("_total")


def band_violations(sales: DataFrame, products: DataFrame, rules: DataFrame) -> DataFrame:
    """Sold lines whose units fall outside the first matching unit band."""
    lines = sales.filter(F.col("units_sold").isNotNull()).join(
        products.select("product_id"), "product_id", "left_semi"
    )
    banded = attach_rule_band(lines, products, rules, date_col="sale_date")
    return banded.filter(
        (F.col("units_sold") < F.col("low")) | (F.col("units_sold") > F.col("high"))
    ).select("receipt_id", "store_id", "sale_date", "product_id", "units_sold", "low", "high")


def dense_store_day_revenue(spark: SparkSession, sales: DataFrame, stores: DataFrame,
                            start, end) -> DataFrame:
    """Daily revenue of every store over a date range; days without sales are 0."""
    grid = dense_grid(spark, start, end, stores)
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    daily = (
        sales.filter(F.col("sale_date").between(s, e))
        .groupBy("store_id", "sale_date")
        .agg(F.sum("total_amount").alias("_revenue"))
        .withColumn("_has", F.lit(True))
    )
    return grid.join(
        daily,
        (grid["store_id"] == daily["store_id"]) & (grid["grid_date"] == daily["sale_date"]),
        "left",
    ).select(
        grid["store_id"],
        F.col("grid_date").alias("sale_date"),
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_sales"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


def load_draft_lines(
    lines: DataFrame,
    products: DataFrame,
    uplifts: DataFrame,
    multipliers: DataFrame,
    cap,
) -> DataFrame:
    """Prices, adjusts and caps unpriced order lines into sale rows.

    Uplift then truncate, multiplier then truncate, drop unknown products,
    null units, prices or discounts and lines left with no units; price
    exactly; cap each store-day at ``cap`` in proportion; round last.
    """
    up = apply_seasonal_uplift(lines, products, uplifts, "units", "plan_date", "_u1")
    adj = apply_product_multiplier(up, products, multipliers, "_u1", "_u2")
    priced = adj.join(products.select("product_id", "unit_price"), "product_id").filter(
        F.col("unit_price").isNotNull() & F.col("discount").isNotNull()
    )
    priced = priced.withColumn(
        "_amount", line_amount(F.col("_u2"), F.col("unit_price"), F.col("discount"))
    )
    capped = cap_group_total(
        priced, ["store_id", "plan_date"], cap, "_u2", "_amount", "_units", "_amount_capped"
    )
    return capped.select(
        "line_id",
        F.col("plan_date").alias("sale_date"),
        "store_id",
        "product_id",
        "customer_id",
        F.col("_units").cast("int").alias("units_sold"),
        F.col("_amount_capped").alias("total_amount"),
    )
