"""Each query on the sf0.01 and odd tables against its DuckDB statement."""

import pytest

from helpers import assert_same_rows, duck_for
from tillroll.jobs import anomalies as A
from tillroll.jobs import breakdowns as BJ
from tillroll.jobs import customers as CJ
from tillroll.jobs import loader as LJ
from tillroll.jobs import mining as MJ
from tillroll.jobs import reports as RJ
from tillroll.jobs import sketches as SJ
from tillroll.jobs import transforms as TJ
from tillroll.operators import versions
from tillroll.plans import breakdowns, customers, loader, quality, reports

CASES = {
    "sales_by_category": (RJ, reports),
    "monthly_revenue_trend": (RJ, reports),
    "top_products": (RJ, reports),
    "regional_performance": (RJ, reports),
    "publish_dashboard_reports": (RJ, reports),
    "store_day_revenue": (A, A),
    "same_weekday_baseline": (A, A),
    "drop_vs_weekday_average": (A, A),
    "drop_vs_last_week": (A, A),
    "anomaly_check": (A, A),
    "anomaly_backfill": (A, A),
    "anomaly_report": (A, A),
    "anomaly_counts_by_store": (A, A),
    "anomaly_streaks": (A, A),
    "daily_anomaly_job": (A, A),
    "late_rows_recheck": (A, A),
    "anomaly_check_on_fact": (A, A),
    "revenue_by_day_type": (BJ, breakdowns),
    "revenue_by_season": (BJ, breakdowns),
    "festival_lift_by_category": (BJ, breakdowns),
    "monthly_revenue_by_region": (BJ, breakdowns),
    "category_share_by_region": (BJ, breakdowns),
    "revenue_by_customer_segment": (BJ, breakdowns),
    "weekly_store_revenue": (BJ, breakdowns),
    "rolling_7day_store_revenue": (BJ, breakdowns),
    "store_rank_in_region": (BJ, breakdowns),
    "top_products_per_category": (BJ, breakdowns),
    "pareto_products": (BJ, breakdowns),
    "store_weekday_profile": (BJ, breakdowns),
    "month_over_month_growth": (BJ, breakdowns),
    "year_over_year_monthly": (BJ, breakdowns),
    "cap_breach_days": (BJ, breakdowns),
    "product_returns": (BJ, breakdowns),
    "realized_discount_by_category": (BJ, breakdowns),
    "daily_sales_aggregate": (BJ, breakdowns),
    "late_arrival_profile": (BJ, breakdowns),
    "receipt_current_versions": (LJ, versions),
    "duplicate_receipts": (LJ, versions),
    "receipt_version_history": (LJ, versions),
    "quarantine_receipts": (LJ, loader),
    "ingest_receipts": (LJ, loader),
    "load_row_count": (LJ, loader),
    "orphan_fact_keys": (LJ, loader),
    "refresh_star_schema": (LJ, loader),
    "calendar_features": (TJ, TJ),
    "dense_grid": (TJ, TJ),
    "attach_rule_band": (TJ, TJ),
    "apply_seasonal_uplift": (TJ, TJ),
    "apply_product_multiplier": (TJ, TJ),
    "price_lines": (TJ, TJ),
    "cap_group_total": (TJ, TJ),
    "band_violations": (TJ, TJ),
    "dense_store_day_revenue": (TJ, TJ),
    "load_draft_lines": (TJ, TJ),
    "customer_purchase_summary": (CJ, customers),
    "customer_rfm_scores": (CJ, customers),
    "cohort_retention": (CJ, customers),
    "new_vs_returning_customers": (CJ, customers),
    "basket_size_distribution": (CJ, customers),
    "column_quality_profile": (CJ, CJ),
    "validate_rule_tables": (CJ, quality),
    "store_activity_span": (CJ, quality),
    "clean_dimensions": (CJ, quality),
    "read_table": (SJ, SJ),
    "assign_surrogate_keys": (SJ, SJ),
    "frequent_product_pairs": (MJ, MJ),
    "store_customer_groups": (MJ, MJ),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_duck(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck_for(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder_and_duck, name):
    folder, duck = folder_and_duck
    jobs, sql_home = CASES[name]
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck, getattr(sql_home, name.upper() + "_SQL"))
