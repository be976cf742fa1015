"""Fixed schemas of the star schema, the raw feed, the rule tables and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampType()
_AMT = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STORES = _schema(("store_id", _L), ("store_name", _S), ("region", _S), ("city", _S))
PRODUCTS = _schema(
    ("product_id", _L), ("product_name", _S), ("category", _S), ("unit_price", _AMT)
)
CUSTOMERS = _schema(("customer_id", _L), ("customer_segment", _S))
SALES = _schema(
    ("sale_date", _D),
    ("store_id", _L),
    ("product_id", _L),
    ("customer_id", _L),
    ("units_sold", _I),
    ("total_amount", _AMT),
)
RECEIPTS = _schema(
    ("receipt_id", _L),
    ("sale_date", _D),
    ("store_id", _L),
    ("product_id", _L),
    ("customer_id", _L),
    ("units_sold", _I),
    ("total_amount", _AMT),
    ("loaded_at", _TS),
)
DRAFT_LINES = _schema(
    ("line_id", _L),
    ("plan_date", _D),
    ("store_id", _L),
    ("product_id", _L),
    ("customer_id", _L),
    ("units", _I),
    ("discount", T.DecimalType(4, 2)),
)
UNIT_BANDS = _schema(
    ("priority", _I),
    ("category", _S),
    ("day_type", _S),
    ("season", _S),
    ("low", _I),
    ("high", _I),
)
UPLIFT_RULES = _schema(
    ("category", _S),
    ("season", _S),
    ("on_festival", T.BooleanType()),
    ("factor", T.DecimalType(6, 2)),
)
UNIT_MULTIPLIERS = _schema(("product_name", _S), ("multiplier", T.DecimalType(6, 2)))

FINDINGS = _schema(
    ("check_date", _D),
    ("method", _I),
    ("store_id", _L),
    ("store_name", _S),
    ("revenue", T.DoubleType()),
    ("baseline", T.DoubleType()),
    ("pct_change", T.DoubleType()),
)
REPORT_LINES = _schema(
    ("run_at", _TS), ("check_date", _D), ("line_no", _I), ("line", _S)
)

# Storage names of the tables and the fixed schema each is read with.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "outlets": STORES,
    "goods": PRODUCTS,
    "shoppers": CUSTOMERS,
    "receipts": RECEIPTS,
    "draft_lines": DRAFT_LINES,
    "unit_bands": UNIT_BANDS,
    "uplift_rules": UPLIFT_RULES,
    "unit_multipliers": UNIT_MULTIPLIERS,
    "stores": STORES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "sales": SALES,
}
