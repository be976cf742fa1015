"""Money and ratio expressions.

Amounts are ``decimal(18,2)``; their sums stay exact decimals
(``decimal(28,2)``). Ratios are computed in double after the exact sums, and
division goes through ``try_divide`` so that ANSI mode never raises on a
zero denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,2)"
AMOUNT_SUM = "decimal(28,2)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Exact decimal sum; null when every input is null."""
    return F.sum(_c(c))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den in double; null when den is 0 or null."""
    d = _c(den).cast("double")
    return F.when(d != 0, F.try_divide(_c(num).cast("double"), d))


def relative_change(value: Column | str, base: Column | str) -> Column:
    """(value - base) / base in double; null when base is 0 or null."""
    b = _c(base).cast("double")
    return F.when(b != 0, F.try_divide(_c(value).cast("double") - b, b))


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Decimal rounding half away from zero (Spark's ``round`` on decimals)."""
    return F.round(_c(c), scale)


def to_amount(c: Column | str) -> Column:
    """Round to cents and fit the amount type."""
    return F.round(_c(c), 2).cast(AMOUNT)
