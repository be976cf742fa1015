"""Importing a text log of checks. The log is made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.plans.log_import import import_anomaly_log
from tillroll.sources import writers

OLDER = """Run at 2024-05-02 06:00:00
Checking sales for 2024-05-01
Method 1 - same weekday, last 4 weeks average
North: Gate 2: 1,234.50 vs avg 2,000.00 (-38.3%)
 South : 0.00 vs avg 10.25 (-100.0%)
Method 2 - same day last week (2024-04-24)
no anomalies
----------------------------------------"""
PRESENT = """Anomaly check run at 2025-05-02 06:00:00
Checking sales for 2025-05-01

Method 1 - same weekday, last 4 weeks average
no anomalies

Method 2 - same day last week (2025-04-24)
Method 1 - the shop: 5.00 vs last week 1,000,000.00 (-100.0%)
----------------------------------------"""


@pytest.fixture
def log_of(spark):
    def write(*reports):
        path = writers.new_run_dir(spark, "log")
        lines = [(n, line) for n, line in enumerate("\n".join(reports).split("\n"))]
        writers.export_text(spark.createDataFrame(lines, "n int, line string"), path, ["n"])
        return path

    return write


@pytest.mark.parametrize("split", ["128m", "150"])
def test_both_layouts_are_read_over_any_file_splits(spark, log_of, split):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        path = log_of("x: 1.00 vs avg 2.00 (-50.0%)", OLDER, PRESENT, PRESENT.replace("2025-05-02 06", "2025-05-03 09"))
        target = writers.new_run_dir(spark, "findings")
        got = sorted(map(tuple, import_anomaly_log(spark, path, target).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    shop = (dt.date(2025, 5, 1), 2, 1, "Method 1 - the shop", D("5.00"), D("1000000.00"), -1.0)
    first = dt.datetime(2024, 5, 2, 6), dt.date(2024, 5, 1), 1
    assert got == [
        (*first, 1, "North: Gate 2", D("1234.50"), D("2000.00"), pytest.approx(-0.383)),
        (*first, 2, " South ", D("0.00"), D("10.25"), -1.0),
        (dt.datetime(2025, 5, 2, 6), *shop),
        (dt.datetime(2025, 5, 3, 9), *shop),
    ]
    assert spark.read.parquet(target).count() == 4


def test_a_log_without_findings_gives_an_empty_table(spark, log_of):
    path = log_of("nothing here")
    assert import_anomaly_log(spark, path, writers.new_run_dir(spark, "findings")).count() == 0
