"""Catalog tables: declare, create, evolve and reload.

Tables are plain Parquet datasource tables in the session catalog, stored at
an explicit location so every executor reads the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def external_table(spark: SparkSession, name: str, schema: StructType | str, location: str) -> DataFrame:
    """Declare ``name`` over existing Parquet files; a no-op when it already exists.

    The files are neither moved nor copied; the declared schema is applied on read.
    """
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({ddl}) USING parquet LOCATION '{location}'"
    )
    return spark.table(name)


def create_table_as(df: DataFrame, name: str, location: str, replace: bool = False) -> DataFrame:
    """``CREATE [OR REPLACE] TABLE name AS df`` stored at ``location``; fails if it exists unless replacing."""
    mode = "overwrite" if replace else "errorifexists"
    df.write.mode(mode).option("path", location).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def save_bucketed(df: DataFrame, name: str, location: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as a table bucketed and sorted by ``key`` (replacing it).

    Two tables bucketed by the join key into the same number of buckets join
    without shuffling either side -- the way to join the signal table to a
    cover too large to broadcast, run after run, without moving the signals.
    """
    (
        df.write.mode("overwrite")
        .option("path", location)
        .format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(name)
    )
    return df.sparkSession.table(name)


def column_names(spark: SparkSession, name: str) -> list[str]:
    return [f.name for f in spark.table(name).schema.fields]


def add_column_if_missing(spark: SparkSession, name: str, column: str, data_type: str) -> bool:
    """Add a nullable column once; existing rows read NULL.  Returns whether it was added."""
    if column.lower() in (c.lower() for c in column_names(spark, name)):
        return False
    spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS (`{column}` {data_type})")
    return True


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df``'s columns by position to ``schema`` (names and types)."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(
        *[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)]
    )


def insert_by_position(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """``INSERT [OVERWRITE] INTO name SELECT ...``: columns bind by position."""
    df.write.insertInto(name, overwrite=overwrite)


def truncate_reload(df: DataFrame, name: str) -> DataFrame:
    """Empty table ``name`` keeping its schema, then fill it with ``df`` by position."""
    spark = df.sparkSession
    target = spark.table(name).schema
    conform(df, target).write.insertInto(name, overwrite=True)
    return spark.table(name)
