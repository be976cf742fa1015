"""Feed and configuration quality: column profiles, rule-table checks, store
activity spans and dimension text cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import DAY_TYPES, SEASONS, utc_text
from tillroll.functions.text import clean_name, fold_segment
from tillroll.operators.versions import CURRENT_RECEIPTS_SQL


def _as_text(c, dtype: T.DataType):
    if isinstance(dtype, T.TimestampType):
        return F.regexp_replace(utc_text(c), r"\.?0+$", "")  # as a plain cast writes it
    return c.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls, distinct non-null values, min and max.

    All columns of a table are profiled by a single aggregation (one scan);
    min and max compare values in their own type (numbers and dates as such,
    text by code point) and are rendered as text afterwards. The rows are dealt
    to tasks of a bounded size first, as each keeps the distinct values it meets.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs += [
            F.count(c).alias(f"{f.name}__n"),
            F.count_distinct(c).alias(f"{f.name}__d"),
            F.min(c).alias(f"{f.name}__min"),
            F.max(c).alias(f"{f.name}__max"),
        ]
    wide = df.hint("rebalance").agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            (F.col("_rows") - F.col(f"{f.name}__n")).alias("nulls"),
            F.col(f"{f.name}__d").alias("distinct_values"),
            _as_text(F.col(f"{f.name}__min"), f.dataType).alias("min_value"),
            _as_text(F.col(f"{f.name}__max"), f.dataType).alias("max_value"),
        )
        for f in df.schema.fields
    ]
    return wide.select(
        F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(F.array(*entries))
    ).select("table_name", "column_name", "rows", "nulls", "distinct_values", "min_value", "max_value")


def column_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of every column of every given table, stacked."""
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])


def column_quality_profile_sql(tables: dict[str, list[tuple[str, bool]]]) -> str:
    """DuckDB statement of the profile; ``tables`` maps a table to its
    (column, is_timestamp) pairs."""
    parts = []
    for t, cols in tables.items():
        for c, is_ts in cols:
            fmt = (lambda x: f"regexp_replace(strftime(timezone('UTC', {x}), '%Y-%m-%d %H:%M:%S.%f'), '[.]?0+$', '')") if is_ts else (
                lambda x: f"CAST({x} AS VARCHAR)")
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
                f"COUNT(*) - COUNT({c}) AS nulls, COUNT(DISTINCT {c}) AS distinct_values, "
                f"{fmt(f'min({c})')} AS min_value, {fmt(f'max({c})')} AS max_value FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


def validate_rule_tables(
    unit_bands: DataFrame, uplift_rules: DataFrame, unit_multipliers: DataFrame, goods: DataFrame
) -> DataFrame:
    """Every broken rule of the rule tables, one row per rule row and problem."""
    categories = goods.select(F.col("category").alias("_known_category")).filter(
        F.col("_known_category").isNotNull()
    ).distinct()
    names = goods.select(F.col("product_name").alias("_known_name")).filter(
        F.col("_known_name").isNotNull()
    ).distinct()

    def problems(df: DataFrame, table: str, key: str, checks: list) -> DataFrame:
        flagged = df.select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("rule_key"),
            F.explode(
                F.filter(
                    F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull(),
                )
            ).alias("problem"),
        )
        return flagged

    def with_category_flag(df: DataFrame) -> DataFrame:
        return df.join(categories, F.col("category") == F.col("_known_category"), "left")

    bad_season = F.col("season").isNotNull() & ~F.col("season").isin(*SEASONS)
    bands = with_category_flag(unit_bands)
    band_rows = problems(
        bands,
        "unit_bands",
        "priority",
        [
            ("bad_band", (F.col("low") > F.col("high")) | (F.col("low") < 0)),
            ("unknown_category", F.col("category").isNotNull() & F.col("_known_category").isNull()),
            ("bad_value", (F.col("day_type").isNotNull() & ~F.col("day_type").isin(*DAY_TYPES)) | bad_season),
        ],
    )
    uplifts = with_category_flag(uplift_rules)
    uplift_rows = problems(
        uplifts,
        "uplift_rules",
        "category",
        [
            ("unknown_category", F.col("category").isNotNull() & F.col("_known_category").isNull()),
            ("bad_value", bad_season),
            ("bad_factor", F.col("factor") <= 0),
        ],
    )
    mults = unit_multipliers.join(names, F.col("product_name") == F.col("_known_name"), "left")
    mult_rows = problems(
        mults,
        "unit_multipliers",
        "product_name",
        [
            ("bad_factor", F.col("multiplier") <= 0),
            ("unknown_product", F.col("_known_name").isNull()),
        ],
    )
    return band_rows.unionByName(uplift_rows).unionByName(mult_rows).distinct()


VALIDATE_RULE_TABLES_SQL = """
SELECT DISTINCT * FROM (
SELECT 'unit_bands' AS table_name, CAST(priority AS VARCHAR) AS rule_key, 'bad_band' AS problem
FROM unit_bands WHERE low > high OR low < 0
UNION ALL
SELECT 'unit_bands', CAST(priority AS VARCHAR), 'unknown_category' FROM unit_bands
WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM goods WHERE category IS NOT NULL)
UNION ALL
SELECT 'unit_bands', CAST(priority AS VARCHAR), 'bad_value' FROM unit_bands
WHERE (day_type IS NOT NULL AND day_type NOT IN ('weekday', 'friday', 'weekend'))
   OR (season IS NOT NULL AND season NOT IN ('summer', 'winter', 'normal'))
UNION ALL
SELECT 'uplift_rules', category, 'unknown_category' FROM uplift_rules
WHERE category IS NOT NULL AND category NOT IN (SELECT category FROM goods WHERE category IS NOT NULL)
UNION ALL
SELECT 'uplift_rules', category, 'bad_value' FROM uplift_rules
WHERE season IS NOT NULL AND season NOT IN ('summer', 'winter', 'normal')
UNION ALL
SELECT 'uplift_rules', category, 'bad_factor' FROM uplift_rules WHERE factor <= 0
UNION ALL
SELECT 'unit_multipliers', product_name, 'bad_factor' FROM unit_multipliers WHERE multiplier <= 0
UNION ALL
SELECT 'unit_multipliers', product_name, 'unknown_product' FROM unit_multipliers
WHERE product_name NOT IN (SELECT product_name FROM goods WHERE product_name IS NOT NULL))
"""


def store_activity_span(sales: DataFrame, stores: DataFrame, first_date: str = "2024-01-01") -> DataFrame:
    """Per store: first and last sale day, active days, days without sales in
    between, and the longest such gap.

    Each store's window holds one row per active day, so its size is bounded
    by the calendar, not by the store's sales volume.
    """
    days = (
        sales.filter(F.col("sale_date") >= F.lit(first_date).cast("date"))
        .select("store_id", "sale_date")
        .distinct()
    )
    w = Window.partitionBy("store_id").orderBy("sale_date")
    gaps = days.withColumn("_gap", F.datediff(F.col("sale_date"), F.lag("sale_date").over(w)) - 1)
    per_store = gaps.groupBy("store_id").agg(
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )
    out = stores.select("store_id", "store_name").join(per_store, "store_id", "left")
    span = F.datediff("last_sale", "first_sale") + 1
    return out.select(
        "store_id",
        "store_name",
        "first_sale",
        "last_sale",
        F.coalesce(F.col("active_days"), F.lit(0)).cast("bigint").alias("active_days"),
        F.coalesce(span - F.col("active_days"), F.lit(0)).cast("bigint").alias("gap_days"),
        F.coalesce(F.col("longest_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )


STORE_ACTIVITY_SPAN_SQL = f"""
WITH {CURRENT_RECEIPTS_SQL},
d AS (SELECT DISTINCT store_id, sale_date FROM current_receipts WHERE sale_date >= DATE '2024-01-01'),
g AS (SELECT store_id, sale_date,
             sale_date - lag(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) - 1 AS gap
      FROM d),
s AS (SELECT store_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
             COUNT(*) AS active_days, COALESCE(max(gap), 0) AS longest_gap
      FROM g GROUP BY 1)
SELECT o.store_id, o.store_name, s.first_sale, s.last_sale,
       CAST(COALESCE(s.active_days, 0) AS BIGINT) AS active_days,
       CAST(COALESCE(s.last_sale - s.first_sale + 1 - s.active_days, 0) AS BIGINT) AS gap_days,
       CAST(COALESCE(s.longest_gap, 0) AS BIGINT) AS longest_gap
FROM outlets o LEFT JOIN s ON s.store_id = o.store_id
"""


def clean_dimensions(stores: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Normalised dimension text: one row per store, product and customer."""
    null_s = F.lit(None).cast("string")
    return (
        stores.select(F.lit("store").alias("entity"), F.col("store_id").alias("id"),
                      clean_name("store_name").alias("name"), null_s.alias("segment"))
        .unionByName(
            products.select(F.lit("product").alias("entity"), F.col("product_id").alias("id"),
                            clean_name("product_name").alias("name"), null_s.alias("segment"))
        )
        .unionByName(
            customers.select(F.lit("customer").alias("entity"), F.col("customer_id").alias("id"),
                             null_s.alias("name"), fold_segment("customer_segment").alias("segment"))
        )
    )


def cleaned_dimension_tables(stores: DataFrame, products: DataFrame, customers: DataFrame):
    """The three dimensions with their text columns cleaned, other columns unchanged."""
    return (
        stores.withColumn("store_name", clean_name("store_name")),
        products.withColumn("product_name", clean_name("product_name")),
        customers.withColumn("customer_segment", fold_segment("customer_segment")),
    )


_CLEAN_SQL = "nfc_normalize(regexp_replace(regexp_replace({c}, '\\s+', ' ', 'g'), '^ | $', '', 'g'))"
_FOLD_SQL = """CASE WHEN lower(trim({c})) = 'retail' THEN 'Retail'
                 WHEN lower(trim({c})) = 'corporate' THEN 'Corporate'
                 WHEN lower(trim({c})) = 'online' THEN 'Online' ELSE trim({c}) END"""

CLEAN_DIMENSIONS_SQL = f"""
SELECT 'store' AS entity, store_id AS id, {_CLEAN_SQL.format(c='store_name')} AS name,
       CAST(NULL AS VARCHAR) AS segment FROM outlets
UNION ALL
SELECT 'product', product_id, {_CLEAN_SQL.format(c='product_name')}, NULL FROM goods
UNION ALL
SELECT 'customer', customer_id, NULL, {_FOLD_SQL.format(c='customer_segment')} FROM shoppers
"""
