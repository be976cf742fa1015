"""Readers: tables with their fixed schema, from Parquet or JDBC.

A folder of tables holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reading always applies the table's fixed schema: columns are selected by
name (extra columns and column order in the files do not matter), safely
widened where needed, and a missing column or an incompatible type fails
before any data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """The stored table cannot be read with the fixed schema."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _widens(src: T.DataType, dst: T.DataType) -> bool:
    """True when every value of ``src`` is exactly representable in ``dst``."""
    if src == dst:
        return True
    rs, rd = _INTEGRAL_RANK.get(type(src)), _INTEGRAL_RANK.get(type(dst))
    if rs is not None and rd is not None:
        return rs <= rd
    if isinstance(dst, T.DecimalType):
        if isinstance(src, T.DecimalType):
            return (
                src.scale <= dst.scale
                and src.precision - src.scale <= dst.precision - dst.scale
            )
        if rs is not None:
            digits = {1: 3, 2: 5, 3: 10, 4: 20}[rs]
            return dst.precision - dst.scale >= digits
    if isinstance(dst, T.TimestampType) and isinstance(src, T.TimestampType):
        return True
    return False


def conform(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Projects ``df`` onto ``schema``: by name, widening only, else raises."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{what}: missing column {field.name!r}")
        src = have[field.name]
        if not _widens(src, field.dataType):
            raise SchemaMismatch(
                f"{what}: column {field.name!r} is {src.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        c = F.col(field.name)
        cols.append((c if src == field.dataType else c.cast(field.dataType)).alias(field.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Reads table ``name`` from a Parquet folder with its fixed schema.

    The Parquet footer gives the stored schema; it is checked against the
    fixed one and the scan is projected onto it, so filters and column
    pruning still reach the Parquet reader.
    """
    schema = schema or TABLE_SCHEMAS.get(name)
    df = spark.read.parquet(table_path(folder, name))
    if schema is None:
        return df
    return conform(df, schema, name)


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    *,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Reads table ``name`` over JDBC with its fixed schema.

    Connection options (user, password, driver) come from the caller; nothing
    is hard-coded. A numeric ``partition_column`` with bounds splits the read
    into ``num_partitions`` parallel range queries, which large fact tables
    need.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    df = reader.load()
    schema = schema or TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    lowered = df.select([F.col(c).alias(c.lower()) for c in df.columns])
    return conform(lowered, schema, name)


class Tables:
    """The tables of one Parquet folder, each read with its fixed schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
