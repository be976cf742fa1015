import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = (
    "outlets",
    "goods",
    "shoppers",
    "receipts",
    "draft_lines",
    "unit_bands",
    "uplift_rules",
    "unit_multipliers",
)


def duck_for(folder):
    """DuckDB connection with the folder's tables as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def norm_rows(rows, ordered=False):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same_rows(spark_df, duck_con, sql, ordered=False):
    got = norm_rows([tuple(r) for r in spark_df.collect()], ordered)
    want = norm_rows(duck_con.execute(sql).fetchall(), ordered)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)


def rows(df, ordered=True):
    return [tuple(r) for r in df.collect()] if ordered else sorted(tuple(r) for r in df.collect())
