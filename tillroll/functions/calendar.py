"""Calendar attributes of a date, as native Column expressions.

The retail calendar used by the loader and the reports:

* day type: ``friday`` on Fridays, ``weekend`` on Saturdays and Sundays,
  ``weekday`` otherwise;
* season: ``summer`` from April to June, ``winter`` from November to January,
  ``normal`` otherwise;
* festival time: October, November, and 20 December to 5 January inclusive.

All of these stay inside whole-stage codegen; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_TYPES = ("weekday", "friday", "weekend")
SEASONS = ("summer", "winter", "normal")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday(d: Column | str) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_c(d))


def day_type(d: Column | str) -> Column:
    wd = weekday(d)
    return (
        F.when(wd == 4, F.lit("friday"))
        .when(wd >= 5, F.lit("weekend"))
        .when(wd.isNotNull(), F.lit("weekday"))
    )


def season(d: Column | str) -> Column:
    m = F.month(_c(d))
    return (
        F.when(m.isin(4, 5, 6), F.lit("summer"))
        .when(m.isin(11, 12, 1), F.lit("winter"))
        .when(m.isNotNull(), F.lit("normal"))
    )


def is_festival(d: Column | str) -> Column:
    m = F.month(_c(d))
    dom = F.dayofmonth(_c(d))
    return (
        m.isin(10, 11)
        | ((m == 12) & (dom >= 20))
        | ((m == 1) & (dom <= 5))
    )


def month_start(d: Column | str) -> Column:
    """First day of the month, as a date (no time zone can shift it)."""
    return F.trunc(_c(d), "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.date_sub(_c(d), weekday(d))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int")
    )


def add_calendar_features(df, date_col: str = "sale_date"):
    """Adds ``day_type``, ``is_festival`` and ``season`` of ``date_col``."""
    return df.withColumns(
        {
            "day_type": day_type(date_col),
            "is_festival": is_festival(date_col),
            "season": season(date_col),
        }
    )


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` of an instant in UTC, whatever the
    session time zone."""
    us = F.unix_micros(_c(ts))
    day_us = F.lit(86_400_000_000)
    day = F.floor(us / day_us)
    rem = us - day * day_us

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit(" "),
        two(F.floor(rem / F.lit(3_600_000_000))),
        F.lit(":"),
        two(F.floor(rem / F.lit(60_000_000)) % 60),
        F.lit(":"),
        two(F.floor(rem / F.lit(1_000_000)) % 60),
        F.lit("."),
        F.lpad((rem % F.lit(1_000_000)).cast("string"), 6, "0"),
    )
