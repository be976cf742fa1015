"""Text normalisation of dimension values."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python functions of this module run on executors; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The three customer segments, in their canonical spelling.
SEGMENTS = ("Retail", "Corporate", "Online")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_segment(c: Column | str) -> Column:
    """Segment trimmed and case-folded to Retail, Corporate or Online; other
    values are only trimmed; null stays null."""
    trimmed = F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")
    lowered = F.lower(trimmed)
    out = F.when(lowered == SEGMENTS[0].lower(), F.lit(SEGMENTS[0]))
    for s in SEGMENTS[1:]:
        out = out.when(lowered == s.lower(), F.lit(s))
    return out.otherwise(trimmed)


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def clean_name(c: Column | str) -> Column:
    """Leading and trailing white space removed, inner runs of white space made
    one blank, Unicode normalised to NFC; case kept.

    Spark has no Unicode normalisation function, so NFC is a vectorised
    (Arrow-batched) pandas UDF; the white-space rules stay native.
    """
    squeezed = F.regexp_replace(_c(c), r"(?U)\s+", " ")
    trimmed = F.regexp_replace(squeezed, r"^ | $", "")
    return _nfc(trimmed)
