"""Store revenue-drop detection.

Two independent methods flag a store on a check date ``d``:

1. *Same-weekday average*: revenue on ``d`` against the mean daily revenue of
   ``d-7, d-14, ..., d-7*weeks`` over those dates that have sales. A missing
   date is skipped (never counted as 0, never replaced by an older week); at
   least ``min_days`` such dates and a positive mean are needed.
2. *Same day last week*: revenue on ``d`` against revenue on ``d-7``, which
   must be positive.

A store is flagged when ``(revenue - baseline) / baseline <= -threshold``:
inclusive, computed in double after exact decimal sums, rises never flagged.
Every store of the store table is checked; no sales on ``d`` is revenue 0.

Plans. A single check filters the fact to the few dates it needs (the date
range reaches the Parquet scan), totals each store-day, and folds the dates
into one row per store with conditional aggregates: one scan and one
exchange whatever the number of stores. The backfill of a date range does
not re-run that per date: every store-day total is fanned out to the check
dates it informs (``d``, ``d+7``, ..., ``d+7*weeks``) and regrouped per store
and check date, so a range of any length is one job with two exchanges over
store-day totals, never over sale lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import relative_change
from tillroll.operators.versions import current_receipts
from tillroll.sources.schemas import FINDINGS
from tillroll.sources.writers import append_log, ensure_checkpoint_dir, overwrite_partitions

WEEKS = 4
MIN_DAYS = 3
THRESHOLD = 0.30


def _date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d).cast("date")


def _as_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def store_day_totals(sales: DataFrame) -> DataFrame:
    """Exact revenue per store and sale date; ``revenue`` is null when every
    amount of the day is null, yet the day still has rows."""
    return sales.groupBy("store_id", "sale_date").agg(
        F.sum("total_amount").alias("revenue")
    )


def _single_day_stats(sales: DataFrame, day, weeks: int) -> DataFrame:
    """Per store with sales near ``day``: revenue on the day, on ``day-7``,
    and the same-weekday baseline (dates found, sum and count of sums)."""
    d = _as_date(day)
    offsets = [d - dt.timedelta(days=7 * k) for k in range(1, weeks + 1)]
    window = sales.filter(
        F.col("sale_date").between(_date(d - dt.timedelta(days=7 * weeks)), _date(d))
        & F.col("sale_date").isin([d, *offsets])
    )
    daily = store_day_totals(window)
    is_base = F.col("sale_date").isin(offsets)
    return daily.groupBy("store_id").agg(
        F.sum(F.when(F.col("sale_date") == _date(d), F.col("revenue"))).alias("rev_day"),
        F.sum(F.when(F.col("sale_date") == _date(offsets[0]), F.col("revenue"))).alias(
            "rev_last_week"
        ),
        F.count(F.when(is_base, F.lit(1))).alias("days_found"),
        F.sum(F.when(is_base, F.col("revenue"))).alias("base_sum"),
        F.count(F.when(is_base, F.col("revenue"))).alias("base_n"),
    )


def _with_stores(stats: DataFrame, stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_name").join(stats, "store_id", "left")


def _as_double_or_zero(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def _trailing_avg(base_sum: Column, base_n: Column) -> Column:
    return F.coalesce(F.try_divide(base_sum.cast("double"), base_n.cast("double")), F.lit(0.0))


def store_day_revenue(sales: DataFrame, stores: DataFrame, day) -> DataFrame:
    """Revenue of every store on one day, 0 when it sold nothing."""
    daily = store_day_totals(sales.filter(F.col("sale_date") == _date(day)))
    return (
        stores.select("store_id", "store_name")
        .join(daily.select("store_id", "revenue"), "store_id", "left")
        .select("store_id", "store_name", _as_double_or_zero(F.col("revenue")).alias("revenue"))
    )


def same_weekday_baseline(
    sales: DataFrame, stores: DataFrame, day, weeks: int = WEEKS
) -> DataFrame:
    """Per store: same weekdays of the previous ``weeks`` weeks with sales,
    and the mean of their daily revenue (0 when none)."""
    stats = _with_stores(_single_day_stats(sales, day, weeks), stores)
    return stats.select(
        "store_id",
        "store_name",
        F.coalesce(F.col("days_found"), F.lit(0)).cast("bigint").alias("days_found"),
        _trailing_avg(F.col("base_sum"), F.col("base_n")).alias("trailing_avg"),
    )


def _method1(revenue: Column, days_found: Column, avg: Column, threshold, min_days) -> Column:
    pct = relative_change(revenue, avg)
    flagged = (days_found >= min_days) & (avg > 0) & (pct <= -threshold)
    return F.when(flagged, F.struct(revenue.alias("revenue"), avg.alias("baseline"), pct.alias("pct_change")))


def _method2(revenue: Column, last_week: Column, threshold) -> Column:
    pct = relative_change(revenue, last_week)
    flagged = (last_week > 0) & (pct <= -threshold)
    return F.when(
        flagged, F.struct(revenue.alias("revenue"), last_week.alias("baseline"), pct.alias("pct_change"))
    )


def _findings(flags: DataFrame, with_date: bool) -> DataFrame:
    """Turns per-store columns ``m1``/``m2`` (struct or null) into finding rows."""
    methods = F.array(
        F.struct(F.lit(1).alias("method"), F.col("m1").alias("f")),
        F.struct(F.lit(2).alias("method"), F.col("m2").alias("f")),
    )
    keys = ["check_date"] if with_date else []
    return (
        flags.select(*keys, "store_id", "store_name", F.inline(methods))
        .filter(F.col("f").isNotNull())
        .select(
            *keys,
            F.col("method").cast("int").alias("method"),
            "store_id",
            "store_name",
            F.col("f.revenue").alias("revenue"),
            F.col("f.baseline").alias("baseline"),
            F.col("f.pct_change").alias("pct_change"),
        )
    )


def _flag_columns(stats: DataFrame, threshold, min_days) -> DataFrame:
    revenue = _as_double_or_zero(F.col("rev_day"))
    days_found = F.coalesce(F.col("days_found"), F.lit(0))
    avg = _trailing_avg(F.col("base_sum"), F.col("base_n"))
    last_week = _as_double_or_zero(F.col("rev_last_week"))
    return stats.withColumns(
        {
            "m1": _method1(revenue, days_found, avg, threshold, min_days),
            "m2": _method2(revenue, last_week, threshold),
        }
    )


def drop_vs_weekday_average(
    sales: DataFrame,
    stores: DataFrame,
    day,
    threshold: float = THRESHOLD,
    weeks: int = WEEKS,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Method 1 findings for one day."""
    flags = _flag_columns(_with_stores(_single_day_stats(sales, day, weeks), stores), threshold, min_days)
    return _findings(flags, False).filter(F.col("method") == 1).drop("method")


def drop_vs_last_week(
    sales: DataFrame, stores: DataFrame, day, threshold: float = THRESHOLD
) -> DataFrame:
    """Method 2 findings for one day."""
    flags = _flag_columns(_with_stores(_single_day_stats(sales, day, 1), stores), threshold, MIN_DAYS)
    return _findings(flags, False).filter(F.col("method") == 2).drop("method")


def anomaly_check(
    sales: DataFrame,
    stores: DataFrame,
    as_of=None,
    threshold: float = THRESHOLD,
    weeks: int = WEEKS,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Both methods for the day before ``as_of`` (default: today, UTC), as one findings table."""
    d = _as_date(as_of or dt.datetime.now(dt.UTC).date()) - dt.timedelta(days=1)
    stats = _with_stores(_single_day_stats(sales, d, weeks), stores)
    flags = _flag_columns(stats, threshold, min_days).withColumn("check_date", _date(d))
    return _findings(flags, True)


def anomaly_backfill(
    sales: DataFrame,
    stores: DataFrame,
    start,
    end,
    threshold: float = THRESHOLD,
    weeks: int = WEEKS,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """The check for every check date from ``start`` to ``end``, in one job.

    Equal, date by date, to ``anomaly_check(as_of = d + 1)``. A store can be
    flagged on ``d`` only if it has sales on ``d`` or on one of ``d-7k``, so
    fanning each store-day total out to the check dates it informs covers
    every candidate without building a dense store-by-date grid.
    """
    start_d, end_d = _date(start), _date(end)
    daily = store_day_totals(
        sales.filter(F.col("sale_date").between(F.date_sub(start_d, 7 * weeks), end_d))
    )
    fan = daily.select(
        "store_id",
        "revenue",
        F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("k"),
        "sale_date",
    ).withColumn("check_date", F.date_add(F.col("sale_date"), F.col("k") * 7))
    fan = fan.filter(F.col("check_date").between(start_d, end_d))
    stats = fan.groupBy("store_id", "check_date").agg(*_fan_stats())
    stats = stats.join(stores.select("store_id", "store_name"), "store_id")
    return _findings(_flag_columns(stats, threshold, min_days), True)


# ---------------------------------------------------------------- reports

RULE = "-" * 40


def _money(c: Column) -> Column:
    return F.format_number(c, 2)


def _percent(c: Column) -> Column:
    return F.regexp_replace(F.format_number(c * 100, 1), ",", "")


def check_dates(spark: SparkSession, start, end) -> DataFrame:
    """One row per date from ``start`` to ``end``; none for a reversed range."""
    s, e = _date(start), _date(end)
    return spark.range(1).select(
        F.explode(F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))).alias(
            "check_date"
        )
    )


def anomaly_report(findings: DataFrame, dates: DataFrame, run_at) -> DataFrame:
    """Numbered text lines of each check: header, method 1, method 2, rule.

    ``dates`` lists the check dates (column ``check_date``); a date without
    findings still gets its report, with ``no anomalies`` in each section.
    Lines are numbered within a date by a window over that date's lines,
    which are bounded by the number of stores.
    """
    run_ts = run_at if isinstance(run_at, Column) else F.lit(run_at).cast("timestamp")
    d = F.col("check_date")
    header = F.array(
        F.struct(F.lit(0).alias("sec"), F.lit(0).alias("seq"),
                 F.concat(F.lit("Anomaly check run at "), F.date_format(run_ts, "yyyy-MM-dd HH:mm:ss")).alias("line")),
        F.struct(F.lit(0).alias("sec"), F.lit(1).alias("seq"),
                 F.concat(F.lit("Checking sales for "), F.date_format(d, "yyyy-MM-dd")).alias("line")),
        F.struct(F.lit(0).alias("sec"), F.lit(2).alias("seq"), F.lit("").alias("line")),
        F.struct(F.lit(0).alias("sec"), F.lit(3).alias("seq"),
                 F.lit("Method 1 - same weekday, last 4 weeks average").alias("line")),
        F.struct(F.lit(2).alias("sec"), F.lit(0).alias("seq"), F.lit("").alias("line")),
        F.struct(F.lit(2).alias("sec"), F.lit(1).alias("seq"),
                 F.concat(F.lit("Method 2 - same day last week ("),
                          F.date_format(F.date_sub(d, 7), "yyyy-MM-dd"), F.lit(")")).alias("line")),
        F.struct(F.lit(4).alias("sec"), F.lit(0).alias("seq"), F.lit(RULE).alias("line")),
    )
    fixed = dates.select("check_date", F.inline(header)).withColumn("store_id", F.lit(None).cast("bigint"))

    vs = F.when(F.col("method") == 1, F.lit(" vs avg ")).otherwise(F.lit(" vs last week "))
    lines = findings.select(
        "check_date",
        (F.col("method") * 2 - 1).alias("sec"),
        F.lit(0).alias("seq"),
        F.concat(
            F.col("store_name"), F.lit(": "), _money(F.col("revenue")), vs,
            _money(F.col("baseline")), F.lit(" ("), _percent(F.col("pct_change")), F.lit("%)"),
        ).alias("line"),
        "store_id",
    )
    counts = findings.groupBy("check_date").agg(
        F.count(F.when(F.col("method") == 1, 1)).alias("n1"),
        F.count(F.when(F.col("method") == 2, 1)).alias("n2"),
    )
    empty = (
        dates.join(counts, "check_date", "left")
        .select(
            "check_date",
            F.inline(
                F.array(
                    F.struct(F.lit(1).alias("sec"), F.coalesce(F.col("n1"), F.lit(0)).alias("n")),
                    F.struct(F.lit(3).alias("sec"), F.coalesce(F.col("n2"), F.lit(0)).alias("n")),
                )
            ),
        )
        .filter(F.col("n") == 0)
        .select(
            "check_date", "sec", F.lit(0).alias("seq"), F.lit("no anomalies").alias("line"),
            F.lit(None).cast("bigint").alias("store_id"),
        )
    )
    in_range = lines.join(dates.select("check_date"), "check_date", "left_semi")
    all_lines = fixed.unionByName(in_range).unionByName(empty)
    order = Window.partitionBy("check_date").orderBy("sec", "seq", "store_id")
    return all_lines.select(
        run_ts.alias("run_at"),
        "check_date",
        F.row_number().over(order).cast("int").alias("line_no"),
        "line",
    )


def anomaly_counts_by_store(findings: DataFrame) -> DataFrame:
    """How often each store was flagged by each method over the findings."""
    return findings.groupBy("store_id", "method").agg(
        F.max("store_name").alias("store_name"),
        F.count(F.lit(1)).alias("flagged_days"),
        F.min("check_date").alias("first_flagged"),
        F.max("check_date").alias("last_flagged"),
        F.min("pct_change").alias("worst_pct_change"),
    ).select(
        "store_id", "store_name", "method", "flagged_days", "first_flagged",
        "last_flagged", "worst_pct_change",
    )


def anomaly_streaks(findings: DataFrame) -> DataFrame:
    """Maximal runs of consecutive check dates flagged for a store and method.

    Gaps and islands: within a store and method, ``date - row_number`` is
    constant along a run of consecutive dates.
    """
    w = Window.partitionBy("store_id", "method").orderBy("check_date")
    keyed = findings.select("store_id", "method", "check_date").distinct().withColumn(
        "_island", F.date_sub(F.col("check_date"), F.row_number().over(w))
    )
    return keyed.groupBy("store_id", "method", "_island").agg(
        F.min("check_date").alias("streak_start"), F.max("check_date").alias("streak_end")
    ).select(
        "store_id",
        "method",
        "streak_start",
        "streak_end",
        (F.datediff("streak_end", "streak_start") + 1).cast("int").alias("days"),
    )


def empty_findings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FINDINGS)


# ---------------------------------------------------------------- jobs


def daily_anomaly_job(
    sales: DataFrame,
    stores: DataFrame,
    log_path: str,
    as_of=None,
    run_at=None,
    threshold: float = THRESHOLD,
    show: bool = True,
) -> DataFrame:
    """The daily check: findings for the day before ``as_of``, rendered as the
    numbered report, appended to the log at ``log_path`` and printed.

    ``as_of`` defaults to today and ``run_at`` to now, both UTC. Returns the
    run's lines as read back from the log.
    """
    spark = sales.sparkSession
    run_at = run_at or dt.datetime.now(dt.UTC)
    as_of = as_of or dt.datetime.now(dt.UTC).date()
    d = _as_date(as_of) - dt.timedelta(days=1)
    findings = anomaly_check(sales, stores, as_of, threshold)
    report = anomaly_report(findings, check_dates(spark, d, d), run_at)
    append_log(report, log_path)
    run_ts = F.lit(run_at).cast("timestamp")
    lines = spark.read.parquet(log_path).filter(
        (F.col("run_at") == run_ts) & (F.col("check_date") == _date(d))
    )
    if show:
        for row in lines.orderBy("line_no").select("line").toLocalIterator():
            print(row.line)
    return lines


def anomaly_backfill_job(
    sales: DataFrame,
    stores: DataFrame,
    start,
    end,
    findings_path: str,
    done_path: str,
    chunk_days: int = 92,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The check for every date of a range, written per check date, resumable.

    Dates are processed in chunks of ``chunk_days``; each chunk's findings
    replace that chunk's ``check_date`` partitions of the findings table
    (so a chunk interrupted mid-write is simply redone), and then the chunk's
    dates are appended to the completion table at ``done_path``. A restart
    skips completed dates. Returns the findings of the range read back.

    The store-day totals the range needs are computed once and checkpointed
    to the shared folder; every chunk then works on those totals, so the fact
    is read once per run however many chunks there are.
    """
    spark = sales.sparkSession
    start_d, end_d = _as_date(start), _as_date(end)
    done: set[dt.date] = set()
    try:
        done = {r["check_date"] for r in spark.read.parquet(done_path).select("check_date").distinct().collect()}
    except Exception as exc:  # no completion table yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    todo = []
    d = start_d
    while d <= end_d:  # a date list of the range: bounded by its length
        if d not in done:
            todo.append(d)
        d += dt.timedelta(days=1)
    chunks: list[list[dt.date]] = []
    for day in todo:
        if chunks and (day - chunks[-1][-1]).days == 1 and len(chunks[-1]) < chunk_days:
            chunks[-1].append(day)
        else:
            chunks.append([day])
    if chunks:
        ensure_checkpoint_dir(spark)
        first = chunks[0][0] - dt.timedelta(days=7 * WEEKS)
        days = (
            store_day_totals(sales.filter(F.col("sale_date").between(_date(first), _date(end_d))))
            .withColumnRenamed("revenue", "total_amount")
            .checkpoint(eager=True)
        )
    for chunk in chunks:
        found = anomaly_backfill(days, stores, chunk[0], chunk[-1], threshold)
        overwrite_partitions(found, findings_path, ["check_date"])
        check_dates(spark, chunk[0], chunk[-1]).write.mode("append").parquet(done_path)
    try:
        out = spark.read.schema(FINDINGS).parquet(findings_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return empty_findings(spark)
    return out.filter(F.col("check_date").between(_date(start_d), _date(end_d))).select(
        *FINDINGS.fieldNames()
    )


def _version_validity(receipts: DataFrame) -> DataFrame:
    """Each distinct version of a receipt with the instant it was superseded.

    A version is current at time T when ``loaded_at <= T < superseded_at``.
    Exact copies share ``loaded_at`` and collapse to one version first, in a
    map-side aggregate, so the window sees a handful of rows per receipt.
    """
    versions = receipts.dropDuplicates(["receipt_id", "loaded_at"])
    w = Window.partitionBy("receipt_id").orderBy(F.unix_micros("loaded_at"))
    later = w.rangeBetween(1, Window.unboundedFollowing)
    return versions.withColumn("superseded_at", F.min("loaded_at").over(later))


def late_rows_recheck(
    receipts: DataFrame,
    stores: DataFrame,
    start,
    end,
    run_time_of_day: str = "06:00:00",
    threshold: float = THRESHOLD,
    weeks: int = WEEKS,
    min_days: int = MIN_DAYS,
) -> DataFrame:
    """Past check dates whose result may be stale because rows arrived after
    the check ran (at ``d + 1`` at ``run_time_of_day`` UTC).

    A row loaded at ``t`` is late for check date ``d`` exactly when its *run
    slot* (the first date ``D`` whose run comes at or after ``t``, minus one)
    is at least ``d``. Rows are therefore first reduced to counts and sums per
    store, sale date and slot (one pass with map-side combining), and only
    those small totals are fanned out to the check dates they inform. For
    dates with late rows, the findings as the run saw them (each receipt's
    version current at run time) are compared with those from all rows.
    """
    hh, mm, ss = (int(x) for x in run_time_of_day.split(":"))
    offset_s = 86400 + hh * 3600 + mm * 60 + ss
    start_d, end_d = _date(start), _date(end)

    def slot(ts: Column) -> Column:
        # Last check date whose run is before ``ts``: run(d) < ts <=> d < slot + 1.
        secs = F.unix_micros(ts) - F.lit(offset_s * 1_000_000)
        return F.date_from_unix_date(
            (F.ceil(secs / F.lit(86_400_000_000)) - 1).cast("int")
        )

    def fan(df: DataFrame) -> DataFrame:
        return df.select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("k")
        ).withColumn("check_date", F.date_add(F.col("sale_date"), F.col("k") * 7)).filter(
            F.col("check_date").between(start_d, end_d)
        )

    late = (
        fan(
            receipts.groupBy("sale_date", slot(F.col("loaded_at")).alias("_slot")).agg(
                F.count(F.lit(1)).alias("_n")
            )
        )
        .filter(F.col("_slot") >= F.col("check_date"))
        .groupBy("check_date")
        .agg(F.sum("_n").alias("late_rows"))
    )

    # Findings from all rows: the current version of every receipt.
    now = anomaly_backfill(current_receipts(receipts), stores, start_d, end_d, threshold, weeks, min_days)

    # Findings as each run saw them: a version counts for check date d when
    # it was loaded by the run and not yet superseded, i.e. its load slot is
    # before d and its superseding slot (if any) is not.
    versions = (
        _version_validity(receipts)
        .groupBy(
            "store_id",
            "sale_date",
            slot(F.col("loaded_at")).alias("_in"),
            slot(F.col("superseded_at")).alias("_out"),
        )
        .agg(F.sum("total_amount").alias("_amount"), F.count(F.lit(1)).alias("_rows"))
    )
    seen = fan(versions).filter(
        (F.col("_in") < F.col("check_date"))
        & (F.col("_out").isNull() | (F.col("_out") >= F.col("check_date")))
    )
    stats = (
        seen.groupBy("store_id", "check_date", "k")
        .agg(F.sum("_amount").alias("revenue"))
        .groupBy("store_id", "check_date")
        .agg(*_fan_stats())
        .join(stores.select("store_id", "store_name"), "store_id")
    )
    then = _findings(_flag_columns(stats, threshold, min_days), True)

    keys = ["check_date", "method", "store_id"]
    a = now.select(*keys, F.struct("store_name", "revenue", "baseline", "pct_change").alias("_now"))
    b = then.select(*keys, F.struct("store_name", "revenue", "baseline", "pct_change").alias("_then"))
    diff = (
        a.join(b, keys, "full")
        .filter(~F.col("_now").eqNullSafe(F.col("_then")))
        .select("check_date")
        .distinct()
        .withColumn("findings_changed", F.lit(True))
    )
    return late.join(diff, "check_date", "left").select(
        "check_date",
        F.col("late_rows").cast("bigint").alias("late_rows"),
        F.coalesce(F.col("findings_changed"), F.lit(False)).alias("findings_changed"),
    )


def _fan_stats() -> list[Column]:
    is_base = F.col("k") >= 1
    return [
        F.sum(F.when(F.col("k") == 0, F.col("revenue"))).alias("rev_day"),
        F.sum(F.when(F.col("k") == 1, F.col("revenue"))).alias("rev_last_week"),
        F.count(F.when(is_base, F.lit(1))).alias("days_found"),
        F.sum(F.when(is_base, F.col("revenue"))).alias("base_sum"),
        F.count(F.when(is_base, F.col("revenue"))).alias("base_n"),
    ]
