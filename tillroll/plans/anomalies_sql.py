"""The revenue-drop rules stated as DuckDB SQL, for checking the Spark plans.

``findings_sql(start, end)`` returns the findings of every check date from
``start`` to ``end`` by a plain store-by-date grid and date-offset joins:
an independent formulation of what ``anomaly_backfill`` computes.
"""

from __future__ import annotations

from tillroll.operators.versions import CURRENT_RECEIPTS_SQL


def _daily_and_stats(start: str, end: str, weeks: int = 4, sources: str = CURRENT_RECEIPTS_SQL,
                     sales: str = "current_receipts") -> str:
    offsets = ", ".join(f"g.d - INTERVAL {7 * k} DAY" for k in range(1, weeks + 1))
    return f"""
WITH {sources},
daily AS (
    SELECT store_id, sale_date, SUM(total_amount) AS revenue
    FROM {sales} GROUP BY store_id, sale_date),
grid AS (
    SELECT o.store_id, o.store_name, CAST(s.d AS DATE) AS d
    FROM outlets o,
         (SELECT unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)) AS d) s),
base AS (
    SELECT g.store_id, g.d, COUNT(x.sale_date) AS days_found,
           SUM(x.revenue) AS base_sum, COUNT(x.revenue) AS base_n
    FROM grid g LEFT JOIN daily x
      ON x.store_id = g.store_id AND x.sale_date IN ({offsets})
    GROUP BY g.store_id, g.d),
stats AS (
    SELECT g.d AS check_date, g.store_id, g.store_name,
           COALESCE(CAST(t.revenue AS DOUBLE), 0) AS revenue,
           b.days_found,
           CASE WHEN b.base_n > 0 THEN CAST(b.base_sum AS DOUBLE) / b.base_n ELSE 0 END AS avg_rev,
           COALESCE(CAST(l.revenue AS DOUBLE), 0) AS last_week
    FROM grid g
    JOIN base b ON b.store_id = g.store_id AND b.d = g.d
    LEFT JOIN daily t ON t.store_id = g.store_id AND t.sale_date = g.d
    LEFT JOIN daily l ON l.store_id = g.store_id AND l.sale_date = g.d - INTERVAL 7 DAY)"""


def findings_sql(start: str, end: str, threshold: float = 0.30, weeks: int = 4,
                 min_days: int = 3, sources: str = CURRENT_RECEIPTS_SQL,
                 sales: str = "current_receipts") -> str:
    """Findings of every check date; ``sources`` are CTEs defining the sale
    rows named by ``sales`` (by default the current receipts)."""
    return _daily_and_stats(start, end, weeks, sources, sales) + f"""
SELECT check_date, 1 AS method, store_id, store_name, revenue, avg_rev AS baseline,
       (revenue - avg_rev) / avg_rev AS pct_change
FROM stats
WHERE days_found >= {min_days} AND avg_rev > 0 AND (revenue - avg_rev) / avg_rev <= -{threshold}
UNION ALL
SELECT check_date, 2 AS method, store_id, store_name, revenue, last_week AS baseline,
       (revenue - last_week) / last_week AS pct_change
FROM stats
WHERE last_week > 0 AND (revenue - last_week) / last_week <= -{threshold}
"""


def explained_drops_sql(findings: str) -> str:
    """Each finding's revenue and baseline by product category."""
    return f"""
WITH {CURRENT_RECEIPTS_SQL},
found AS ({findings}),
days AS (SELECT store_id, sale_date, COUNT(total_amount) > 0 AS has_amount FROM current_receipts GROUP BY 1, 2),
compared AS (
    SELECT f.*, d.sale_date, k,
           COUNT(*) FILTER (k > 0) OVER (PARTITION BY check_date, method, f.store_id) AS n
    FROM found f CROSS JOIN range(5) w(k)
    JOIN days d ON d.store_id = f.store_id AND d.sale_date = f.check_date - CAST(7 * k AS INTEGER)
    WHERE k = 0 OR (method = 1 AND has_amount) OR (method = 2 AND k = 1)),
parts AS (
    SELECT check_date, method, c.store_id, category, ANY_VALUE(c.revenue - c.baseline) AS drop_,
           COALESCE(CAST(SUM(total_amount) FILTER (k = 0) AS DOUBLE), 0) AS revenue,
           COALESCE(CAST(SUM(total_amount) FILTER (k > 0) AS DOUBLE), 0) / ANY_VALUE(n) AS baseline
    FROM compared c JOIN current_receipts r USING (store_id, sale_date) LEFT JOIN goods USING (product_id)
    GROUP BY 1, 2, 3, 4)
SELECT check_date, method, store_id, category, revenue, baseline, (revenue - baseline) / drop_ AS share FROM parts
"""


def store_day_revenue_sql(day: str) -> str:
    return f"""
WITH {CURRENT_RECEIPTS_SQL}
SELECT o.store_id, o.store_name, COALESCE(CAST(SUM(c.total_amount) AS DOUBLE), 0) AS revenue
FROM outlets o LEFT JOIN current_receipts c
  ON c.store_id = o.store_id AND c.sale_date = DATE '{day}'
GROUP BY o.store_id, o.store_name
"""


def same_weekday_baseline_sql(day: str, weeks: int = 4) -> str:
    return _daily_and_stats(day, day, weeks) + """
SELECT store_id, store_name, CAST(days_found AS BIGINT) AS days_found, avg_rev AS trailing_avg
FROM stats
"""


def single_method_sql(day: str, method: int, threshold: float = 0.30) -> str:
    return f"""
WITH f AS ({findings_sql(day, day, threshold)})
SELECT store_id, store_name, revenue, baseline, pct_change FROM f WHERE method = {method}
"""


def report_sql(findings: str, start: str, end: str, run_at: str) -> str:
    """The numbered report lines of each check date from ``start`` to ``end``."""
    ts = f"TIMESTAMP '{run_at}'"
    return f"""
WITH f AS ({findings}),
dates AS (SELECT CAST(unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)) AS DATE)
              AS check_date),
lines AS (
    SELECT check_date, 0 AS sec, 0 AS seq,
           'Anomaly check run at ' || strftime({ts}, '%Y-%m-%d %H:%M:%S') AS line,
           CAST(NULL AS BIGINT) AS store_id FROM dates
    UNION ALL SELECT check_date, 0, 1, 'Checking sales for ' || strftime(check_date, '%Y-%m-%d'), NULL
    FROM dates
    UNION ALL SELECT check_date, 0, 2, '', NULL FROM dates
    UNION ALL SELECT check_date, 0, 3, 'Method 1 - same weekday, last 4 weeks average', NULL FROM dates
    UNION ALL SELECT check_date, 2, 0, '', NULL FROM dates
    UNION ALL SELECT check_date, 2, 1, 'Method 2 - same day last week ('
                     || strftime(check_date - INTERVAL 7 DAY, '%Y-%m-%d') || ')', NULL FROM dates
    UNION ALL SELECT check_date, 4, 0, repeat('-', 40), NULL FROM dates
    UNION ALL SELECT check_date, method * 2 - 1, 0,
                     store_name || ': ' || format('{{:,.2f}}', revenue)
                     || CASE method WHEN 1 THEN ' vs avg ' ELSE ' vs last week ' END
                     || format('{{:,.2f}}', baseline) || ' (' || format('{{:.1f}}', pct_change * 100)
                     || '%)', store_id
    FROM f WHERE check_date BETWEEN DATE '{start}' AND DATE '{end}'
    UNION ALL SELECT d.check_date, m.sec, 0, 'no anomalies', NULL
    FROM dates d, (VALUES (1), (3)) m(sec)
    WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.check_date = d.check_date AND f.method * 2 - 1 = m.sec))
SELECT {ts} AS run_at, check_date,
       CAST(row_number() OVER (PARTITION BY check_date ORDER BY sec, seq, store_id NULLS FIRST)
            AS INTEGER) AS line_no,
       line
FROM lines
"""


def _stats_sql(daily: str, key: str) -> str:
    """Per (check date, store) method inputs from a daily table with columns
    (d, store_id, sale_date, revenue)."""
    return f"""
    SELECT g.d, o.store_id, o.store_name,
           COALESCE(CAST(max(x.revenue) FILTER (WHERE x.sale_date = g.d) AS DOUBLE), 0) AS revenue,
           COUNT(x.sale_date) FILTER (WHERE x.sale_date < g.d) AS days_found,
           CASE WHEN COUNT(x.revenue) FILTER (WHERE x.sale_date < g.d) > 0
                THEN CAST(SUM(x.revenue) FILTER (WHERE x.sale_date < g.d) AS DOUBLE)
                     / COUNT(x.revenue) FILTER (WHERE x.sale_date < g.d) ELSE 0 END AS avg_rev,
           COALESCE(CAST(max(x.revenue) FILTER (WHERE x.sale_date = g.d - INTERVAL 7 DAY) AS DOUBLE), 0)
               AS last_week
    FROM {key} g CROSS JOIN outlets o
    LEFT JOIN {daily} x ON x.d = g.d AND x.store_id = o.store_id
    GROUP BY g.d, o.store_id, o.store_name"""


def _flags_sql(stats: str) -> str:
    return f"""
    SELECT d, 1 AS method, store_id, store_name, revenue, avg_rev AS baseline,
           (revenue - avg_rev) / avg_rev AS pct_change
    FROM {stats} WHERE days_found >= 3 AND avg_rev > 0 AND (revenue - avg_rev) / avg_rev <= -0.3
    UNION ALL
    SELECT d, 2, store_id, store_name, revenue, last_week, (revenue - last_week) / last_week
    FROM {stats} WHERE last_week > 0 AND (revenue - last_week) / last_week <= -0.3"""


def _offsets(c: str) -> str:
    return ", ".join([c] + [f"{c} - INTERVAL {7 * k} DAY" for k in range(1, 5)])


def late_rows_recheck_sql(start: str, run_time_of_day: str = "06:00:00") -> str:
    """Late rows per check date and whether the findings changed, by a direct
    as-of resolution: per check date, each receipt's latest version loaded by
    the run."""
    return f"""
WITH dates AS (
    SELECT CAST(s AS DATE) AS d,
           CAST(s AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL '{run_time_of_day}' AS rt
    FROM (SELECT unnest(generate_series(DATE '{start}', (SELECT max(sale_date) FROM receipts),
                                        INTERVAL 1 DAY)) AS s)),
late AS (
    SELECT x.d, x.rt, COUNT(*) AS late_rows
    FROM dates x JOIN receipts r ON r.sale_date IN ({_offsets('x.d')})
     AND timezone('UTC', r.loaded_at) > x.rt
    GROUP BY x.d, x.rt),
cand AS (
    SELECT DISTINCT l.d, l.rt, r.receipt_id
    FROM late l JOIN receipts r ON r.sale_date IN ({_offsets('l.d')})),
as_run AS (
    SELECT * FROM (
        SELECT c.d, r.store_id, r.sale_date, r.total_amount,
               row_number() OVER (PARTITION BY c.d, r.receipt_id ORDER BY r.loaded_at DESC) AS rn
        FROM cand c JOIN receipts r ON r.receipt_id = c.receipt_id
        WHERE timezone('UTC', r.loaded_at) <= c.rt)
    WHERE rn = 1),
latest AS (
    SELECT * FROM (
        SELECT c.d, r.store_id, r.sale_date, r.total_amount,
               row_number() OVER (PARTITION BY c.d, r.receipt_id ORDER BY r.loaded_at DESC) AS rn
        FROM cand c JOIN receipts r ON r.receipt_id = c.receipt_id)
    WHERE rn = 1),
then_daily AS (
    SELECT a.d, a.store_id, a.sale_date, SUM(a.total_amount) AS revenue FROM as_run a
    WHERE a.sale_date IN ({_offsets('a.d')}) GROUP BY 1, 2, 3),
now_daily AS (
    SELECT a.d, a.store_id, a.sale_date, SUM(a.total_amount) AS revenue FROM latest a
    WHERE a.sale_date IN ({_offsets('a.d')}) GROUP BY 1, 2, 3),
then_f AS ({_flags_sql('(' + _stats_sql('then_daily', 'late') + ')')}),
now_f AS ({_flags_sql('(' + _stats_sql('now_daily', 'late') + ')')}),
changed AS (
    SELECT DISTINCT COALESCE(a.d, b.d) AS d
    FROM then_f a FULL JOIN now_f b ON a.d = b.d AND a.method = b.method AND a.store_id = b.store_id
    WHERE a.d IS NULL OR b.d IS NULL OR a.revenue IS DISTINCT FROM b.revenue
       OR a.baseline IS DISTINCT FROM b.baseline OR a.pct_change IS DISTINCT FROM b.pct_change)
SELECT l.d AS check_date, l.late_rows, c.d IS NOT NULL AS findings_changed
FROM late l LEFT JOIN changed c ON c.d = l.d
"""
