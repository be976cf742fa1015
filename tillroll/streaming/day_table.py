"""The stored store-day table of a stream: one delta partition per batch, folded into snapshots.

Layout under the table's folder::

    batch_id=7/sale_month=2025-03-01/...             changes that batch 7 made
    _snapshots/up_to=5/sale_month=2025-03-01/...     all changes of batches 0 to 5

A write counts once Spark has put its ``_SUCCESS`` file there, so that a batch or
snapshot stopped midway is not read. Readers take the newest snapshot and the
batches after it. Writing a snapshot thus replaces the folded partitions in one
step, and a folded batch that the stream sends again after a restart is not
counted twice. Folded partitions and older snapshots are no longer read, but stay
on disk for readers that still use them; let the storage expire them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.writers import overwrite_table

_COLUMNS = (
    "store_id bigint, sale_date date, revenue_delta decimal(28,2), amounts_delta bigint, lines_delta bigint, sale_month date"
)


def _newest(spark: SparkSession, parent: str, key: str) -> int:
    """Highest number among the finished writes ``parent/key=number``, -1 without any."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{parent}/{key}=*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return max((int(x.getPath().getParent().getName().split("=")[1]) for x in files or []), default=-1)


def write_batch(deltas: DataFrame, target: str, batch_id: int) -> DataFrame:
    """Stores the changes of one batch and reads them back; the same batch sent again replaces them."""
    path = f"{target}/batch_id={batch_id}"
    overwrite_table(deltas, path, partition_by=["sale_month"])
    return deltas.sparkSession.read.schema(_COLUMNS).parquet(path)


def read_deltas(spark: SparkSession, target: str) -> DataFrame:
    """All changes up to the last finished batch, those of folded batches from the snapshot."""
    return _deltas(spark, target, _newest(spark, target, "batch_id"))


def _deltas(spark: SparkSession, target: str, last: int) -> DataFrame:
    folded = _newest(spark, f"{target}/_snapshots", "up_to")
    batches = spark.read.schema(f"{_COLUMNS}, batch_id bigint").parquet(target)
    later = batches.filter((F.col("batch_id") > folded) & (F.col("batch_id") <= last)).drop("batch_id")
    if folded < 0:
        return later
    return later.unionByName(spark.read.schema(_COLUMNS).parquet(f"{target}/_snapshots/up_to={folded}"))


def compact(spark: SparkSession, target: str) -> None:
    """Folds the finished batches and the last snapshot into a new snapshot.

    What is read stays the same. Without a new batch nothing is done. Run it
    between batches (as the sink does) or while the stream is stopped.
    """
    last = _newest(spark, target, "batch_id")
    if last <= _newest(spark, f"{target}/_snapshots", "up_to"):
        return
    totals = (
        _deltas(spark, target, last)
        .groupBy("store_id", "sale_date", "sale_month")
        .agg(
            F.sum("revenue_delta").cast("decimal(28,2)").alias("revenue_delta"),
            F.sum("amounts_delta").alias("amounts_delta"),
            F.sum("lines_delta").alias("lines_delta"),
        )
        .filter("lines_delta != 0")  # a store-day left without receipts
    )
    overwrite_table(totals, f"{target}/_snapshots/up_to={last}", partition_by=["sale_month"])
