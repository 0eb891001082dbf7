"""Layout jobs on the order-line and order tables: sized writes, Z-order
clustering, file statistics and the partition-key profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import layout
from lakeforge.session import new_work_path, read_table


def _table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def sized_write_job(spark: SparkSession, root: str, target_mb: int = 128) -> DataFrame:
    """Order lines written as files near a target size, read back."""
    target = new_work_path(spark, "lines_sized")
    layout.sized_write(read_table(spark, root, "order_lines"), target, target_mb)
    return spark.read.parquet(target)


def zorder_cluster_job(spark: SparkSession, root: str, n_files: int = 8) -> DataFrame:
    """Order lines clustered on product and order id so range filters skip files, read back."""
    target = new_work_path(spark, "lines_zorder")
    layout.cluster_by(read_table(spark, root, "order_lines"), ["product_id", "order_id"], n_files, target)
    return spark.read.parquet(target)


def file_stats_job(spark: SparkSession, root: str, bounds: dict | None = None) -> DataFrame:
    """Per-file statistics of the order-line table's data files."""
    bounds = bounds if bounds is not None else {"product_id": ("PRD-000000100", "PRD-000000199")}
    return layout.file_stats(spark, _table_path(root, "order_lines"), ["order_id", "product_id"], bounds)


def partition_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values, skew and bytes per value of candidate order partition keys."""
    orders = read_table(spark, root, "order_feed")
    candidates = {"order_channel": F.col("order_channel"), "shipping_tier_id": F.col("shipping_tier_id"),
                  "supplier_id": F.col("supplier_id"), "ingestion_date": F.to_date("ingested_at")}
    total = layout.input_bytes(spark, _table_path(root, "order_feed"))
    return layout.partition_profile(orders, candidates, total)


SIZED_WRITE_SQL = "SELECT * FROM order_lines"
ZORDER_CLUSTER_SQL = "SELECT * FROM order_lines"
