"""Consecutive positions and surrogate keys, computed without a single task.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned by the order instead; each partition
counts its rows, the (few) partition counts give each partition its first
position, and every row adds its rank within its partition. The result is
the same as a global ``row_number`` but every step runs in parallel and only
one row per partition ever reaches a single place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.writers import ensure_checkpoint_dir


def consecutive_index(
    df: DataFrame,
    order: list[Column] | None,
    name: str = "position",
    start: int = 1,
) -> DataFrame:
    """Adds ``name``: ``start`` for the first row in ``order``, then +1 per row.

    With ``order`` None the rows keep their current order (e.g. the line order
    of a text file read back). ``order`` should be total for the numbering to
    be repeatable; rows are checkpointed once tagged so that the partition
    counts and the rows come from the same execution.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order) if order else df
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first_mid")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        "_first_mid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # One row per partition: the table is bounded by the partition count.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(
            name,
            (F.col("_offset") + F.col("_mid") - F.col("_first_mid") + F.lit(start)).cast("bigint"),
        )
        .drop("_part", "_mid", "_first_mid", "_offset")
    )


def assign_surrogate_keys(
    df: DataFrame,
    order: list[Column],
    key_name: str = "new_key",
    start: int = 1,
) -> DataFrame:
    """Gives rows consecutive integer keys from ``start`` in a stated, total order."""
    keyed = consecutive_index(df, order, key_name, start)
    return keyed.select(key_name, *df.columns)


def outlet_key_order() -> list[Column]:
    """Region ascending with nulls last, then name by code point, then id."""
    return [
        F.col("region").asc_nulls_last(),
        F.col("store_name").asc_nulls_last(),
        F.col("store_id").asc_nulls_last(),
    ]


def running_total(
    df: DataFrame,
    order: list[Column],
    value: str,
    name: str = "running_total",
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows up to this one in ``order``.

    Same partition-offset scheme as ``consecutive_index``: a running sum
    within each range partition plus the totals of the partitions before it.
    ``order`` must be total.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_part"))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.sum(value).alias("_part_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # One row per partition: the table is bounded by the partition count.
    return (
        tagged.withColumn("_within", F.sum(value).over(within))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_within"))
        .drop("_part", "_within", "_offset")
    )
