from decimal import Decimal as D

from fixtures import star
from tillroll.plans import reports


def test_sales_by_category(spark):
    sales, products, _ = star(spark)
    got = [tuple(r) for r in reports.sales_by_category(sales, products).collect()]
    assert got == [
        ("Mobiles", D("1190.00"), 3, 2),
        ("TVs", D("870.01"), 3, 2),
        ("Accessories", D("110.00"), 10, 2),
    ]


def test_monthly_revenue_trend_keeps_orphans_and_skips_empty_months(spark):
    sales, _, _ = star(spark)
    got = [(r.month.isoformat(), r.monthly_revenue, r.num_transactions)
           for r in reports.monthly_revenue_trend(sales).collect()]
    assert got == [
        ("2024-01-01", D("1100.01"), 2),
        ("2024-02-01", D("110.00"), 2),
        ("2024-04-01", D("985.00"), 3),
    ]


def test_top_products_groups_by_name_and_category(spark):
    sales, products, _ = star(spark)
    got = [tuple(r) for r in reports.top_products(sales, products, 10).collect()]
    assert got == [
        ("Phone A", "Mobiles", D("1190.00"), 3),
        ("TV A", "TVs", D("870.01"), 3),
        ("Cable", "Accessories", D("110.00"), 10),
    ]
    assert reports.top_products(sales, products, 1).count() == 1


def test_regional_performance_divides_by_selling_stores_and_rounds_half_up(spark):
    sales, _, stores = star(spark)
    got = [tuple(r) for r in reports.regional_performance(sales, stores).collect()]
    assert got == [
        ("North", D("1175.01"), 9, 4, D("587.51")),
        ("South", D("630.00"), 7, 2, D("630.00")),
    ]


def test_reports_agree_on_totals_without_orphans(spark):
    sales, products, stores = star(spark)
    clean = sales.filter("store_id < 90 AND product_id < 90")
    by_cat = sum(r.total_revenue for r in reports.sales_by_category(clean, products).collect())
    by_month = sum(r.monthly_revenue for r in reports.monthly_revenue_trend(clean).collect())
    by_region = sum(r.total_revenue for r in reports.regional_performance(clean, stores).collect())
    assert by_cat == by_month == by_region


def test_repartitioning_changes_no_result(spark):
    sales, products, _ = star(spark)
    a = sorted(tuple(r) for r in reports.sales_by_category(sales, products).collect())
    b = sorted(tuple(r) for r in reports.sales_by_category(sales.repartition(7), products).collect())
    assert a == b
