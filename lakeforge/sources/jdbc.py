"""Database sources.  The connection (URL and properties, credentials
included) is always passed in by the caller; nothing here names a host or
a user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """A whole table, read in ``partitions`` parallel slices on a numeric
    column when one is given.  Column filters applied afterwards are pushed
    into the database query by Spark."""
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def read_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """Run a filter or aggregate inside the database and read only its
    result (the query becomes a derived table)."""
    return spark.read.jdbc(url, f"({sql}) q", properties=dict(properties or {}))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
