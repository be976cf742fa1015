"""Small hand-built tables with the awkward cases the rules must handle."""

import datetime as dt
from decimal import Decimal as D

from tillroll.sources import schemas

STORES = [
    (1, "North 1", "North", "Aston"),
    (2, "North 2", "North", "Brook"),
    (3, "South 1", "South", "Cove"),
    (4, "South 2", "South", "Dale"),
]
PRODUCTS = [
    (1, "Phone A", "Mobiles", D("400.00")),
    (2, "TV A", "TVs", D("310.00")),
    (3, "Cable", "Accessories", D("10.00")),
    (4, "Cable", "Accessories", D("12.00")),
    (5, "Laptop A", "Laptops", D("500.00")),
]
# Product 99 and store 98 are orphans; store 4, product 5 and March have no sales.
SALES = [
    (dt.date(2024, 1, 31), 1, 1, 1, 2, D("800.00")),
    (dt.date(2024, 1, 31), 2, 2, 2, 1, D("300.01")),
    (dt.date(2024, 2, 1), 1, 3, 3, 5, D("50.00")),
    (dt.date(2024, 2, 29), 3, 4, 1, 5, D("60.00")),
    (dt.date(2024, 4, 1), 3, 2, 2, 2, D("570.00")),
    (dt.date(2024, 4, 1), 1, 99, 1, 1, D("25.00")),
    (dt.date(2024, 4, 2), 98, 1, 3, 1, D("390.00")),
]


def star(spark):
    return (
        spark.createDataFrame(SALES, schemas.SALES),
        spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
        spark.createDataFrame(STORES, schemas.STORES),
    )


# Revenue-drop cases around check day 2024-06-14: per store, revenue on
# d, d-7, d-14, d-21, d-28 (None = no rows).
CHECK_DAY = dt.date(2024, 6, 14)
DROP_CASES = {
    1: ("100", "100", "100", "100", "100"),
    2: ("70", "100", "100", "100", "100"),
    3: ("70.01", "100", "100", "100", "100"),
    4: (None, "100", "100", "100", "100"),
    5: ("60", None, "100", "100", "100"),
    6: ("60", "100", "100", None, None),
    7: ("50", None, None, None, None),
    8: ("60", "100", "100", "0", None),
    9: ("200", "100", "100", "100", "100"),
    10: ("10", "-100", "-100", "-100", "-100"),
    11: ("1.33", "1.90", "1.90", "1.90", "1.90"),
    12: (None, None, None, None, None),
    13: ("100", "200", "80", "80", "80"),
}
# (method 1 flagged, method 2 flagged) per store.
DROP_EXPECTED = {
    1: (False, False), 2: (True, True), 3: (False, False), 4: (True, True),
    5: (True, False), 6: (False, True), 7: (False, False), 8: (False, True),
    9: (False, False), 10: (False, False), 11: (False, False), 12: (False, False),
    13: (False, True),
}


def drop_sales(spark):
    """Sale rows of the drop cases; each cell is split over two rows so that a
    mean of rows cannot pass for a mean of days, plus rows on d-1 and d-35
    that no rule may use."""
    rows = []
    for store, cells in DROP_CASES.items():
        for k, cell in enumerate(cells):
            if cell is None:
                continue
            day = CHECK_DAY - dt.timedelta(days=7 * k)
            total = D(cell)
            half = (total / 2).quantize(D("0.01"))
            rows.append((day, store, 1, None, 1, half))
            rows.append((day, store, 1, None, 1, total - half))
        rows.append((CHECK_DAY - dt.timedelta(days=1), store, 1, None, 1, D("999.00")))
        rows.append((CHECK_DAY - dt.timedelta(days=35), store, 1, None, 1, D("5.00")))
    sales = spark.createDataFrame(rows, schemas.SALES)
    stores = spark.createDataFrame(
        [(s, f"Store {s}", "R", "C") for s in DROP_CASES], schemas.STORES
    )
    return sales, stores
