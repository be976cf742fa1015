"""Writers: replace, append and export tables as Parquet (or JDBC).

Targets are paths chosen by the caller. ``shared_dir`` gives the cluster's
shared scratch folder (``spark.checkpoint.dir``) for jobs that need a place
of their own; it never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import month_start
from tillroll.sources.tables import conform


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Points ``SparkContext.checkpoint`` at ``spark.checkpoint.dir`` if it is not yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the cluster's shared folder and reads it back.

    What follows reads the files: nothing is computed twice, and a lost
    executor takes nothing with it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_table(df: DataFrame, path: str, schema: T.StructType | None = None,
                    partition_by: list[str] | None = None) -> None:
    """Replaces the contents of the table at ``path``; keeps no earlier rows."""
    out = conform(df, schema, path) if schema is not None else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = gathered(out, partition_by).write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(path)


def gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Brings the rows of a partition together before they are written.

    Else every task writes a file for every partition. Spark splits a large
    partition and joins small ones by their measured sizes.
    """
    return df.hint("rebalance", *map(F.col, partition_by))


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replaces only the partitions present in ``df``; others stay as they are."""
    (
        gathered(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def with_sale_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_month", month_start("sale_date"))


def append_sales(sales: DataFrame, path: str) -> int:
    """Appends fact rows partitioned by sale month; returns the rows written.

    The count comes from an ``Observation`` on the write itself, so the rows
    are not read twice. Appending the same load again doubles its rows.
    """
    counter = Observation("append_sales")
    observed = with_sale_month(sales).observe(counter, F.count(F.lit(1)).alias("rows"))
    gathered(observed, ["sale_month"]).write.mode("append").partitionBy("sale_month").parquet(path)
    return int(counter.get["rows"])


def append_log(report: DataFrame, path: str) -> None:
    """Adds report lines to the append-only log; earlier runs are kept."""
    report.write.mode("append").parquet(path)


def export_text(lines: DataFrame, path: str, order: list[str]) -> None:
    """Writes the ``line`` column as one plain-text file in ``order``.

    A single output file means that one task sorts (spilling to disk) and
    writes, which suits a run log whose size is bounded by runs times stores.
    """
    (
        lines.repartition(1)
        .sortWithinPartitions(*order)
        .select("line")
        .write.mode("overwrite")
        .option("compression", "none")
        .text(path)
    )


def write_jdbc(df: DataFrame, url: str, name: str, mode: str,
               properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Writes to a JDBC table in batches; options come from the caller."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", name)
    writer = writer.option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
