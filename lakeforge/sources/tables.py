"""Tables by catalog name or by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan(spark: SparkSession, name_or_path: str, view: str | None = None, fmt: str = "parquet") -> DataFrame:
    """A table by path (anything containing '/') or by catalog name;
    optionally exposed to SQL as a temporary view."""
    df = spark.read.format(fmt).load(name_or_path) if "/" in name_or_path else spark.table(name_or_path)
    if view:
        df.createOrReplaceTempView(view)
    return df
