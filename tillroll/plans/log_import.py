"""Bringing a text log of past revenue-drop checks into a findings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.keys import running_total
from tillroll.sources.writers import overwrite_table

_RUN = r"^(?:Anomaly check run|Run) at (\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)$"
_DATE = r"^Checking sales for (\d{4}-\d\d-\d\d)$"
_SECTION = r"^Method ([12]) - "
#: Store name (which may hold ': '), revenue, baseline and percentage.
_FINDING = r"(?s)^(.*): (-?[\d,]+\.\d\d) vs (?:avg|last week) (-?[\d,]+\.\d\d) \((-?[\d.]+)%\)$"


def import_anomaly_log(spark: SparkSession, log_path: str, target: str) -> DataFrame:
    """Reads the findings from a text log, writes them to ``target`` and returns them.

    Both layouts are understood: the present one, and the older one that begins
    with ``Run at`` and has no blank lines. A date logged twice keeps both runs.
    Lines before the first report, and lines of no known form, give no row.

    A finding's run, date and method stand in lines above it, maybe in another
    split of the file. A running count of the reports' first lines numbers the
    reports over all splits; the rest is looked up within a report, which has a
    line or two per store.

    Returns ``run_at, check_date, method, position`` (in its section, from 1),
    ``store_name, revenue, baseline, pct_change``, as printed.
    """

    def part(pattern: str, group: int = 1):
        return F.nullif(F.regexp_extract("line", pattern, group), F.lit(""))

    place = [F.col(x) for x in ("file", "block", "row")]
    lines = spark.read.text(log_path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").rlike(_RUN).cast("int").alias("begins"),
    )
    lines = running_total(lines, place, "begins", "report").filter("report > 0")

    upto = Window.partitionBy("report").orderBy(*place)
    is_finding = F.col("line").rlike(_FINDING)
    lines = lines.select(
        "report",
        *place,
        F.first(part(_RUN), ignorenulls=True).over(upto).cast("timestamp").alias("run_at"),
        F.last(part(_DATE), ignorenulls=True).over(upto).cast("date").alias("check_date"),
        F.last(F.when(~is_finding, part(_SECTION)), ignorenulls=True).over(upto).cast("int").alias("method"),
        is_finding.alias("is_finding"),
        "line",
    )
    within = Window.partitionBy("report", "method").orderBy(*place)
    revenue, baseline = (F.replace(F.regexp_extract("line", _FINDING, n), F.lit(",")).cast("decimal(28,2)") for n in (2, 3))
    found = lines.filter("is_finding").select(
        "run_at",
        "check_date",
        "method",
        F.row_number().over(within).alias("position"),
        F.regexp_extract("line", _FINDING, 1).alias("store_name"),
        revenue.alias("revenue"),
        baseline.alias("baseline"),
        (F.regexp_extract("line", _FINDING, 4).cast("double") / 100).alias("pct_change"),
    )
    overwrite_table(found, target)
    return spark.read.schema(found.schema).parquet(target)
