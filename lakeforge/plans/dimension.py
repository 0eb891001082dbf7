"""The stored type-2 customer dimension, kept up to date batch by batch.

Beside its versions, the table keeps the landed rows that they come from, so
a row may arrive in any batch, in any order and more than once: the versions
of its customer are worked out again from all rows in landing order.
Customers are dealt into buckets by id, and a batch rewrites only buckets that
get new rows.  Rows and versions of a bucket are written together, so a stop
in between leaves each bucket as it was before or after the batch, and
running the batch again completes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.scd import CURRENT, END, SK, START
from lakeforge.plans.history import ROW_ORDER, TRACKED, clean_customer_rows, customer_scd2
from lakeforge.session import new_work_path, path_exists, read_table

LANDED = ("customer_id", *TRACKED, *ROW_ORDER, "registration_date")
VERSION = (SK, "customer_id", *TRACKED, START, END, CURRENT)
SCHEMA = ("customer_id string, email string, phone_number string, ingested_at timestamp, source_file string, "
          f"registration_date string, {SK} string, {START} date, {END} date, {CURRENT} boolean, bucket int")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(path)


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all customers."""
    return _stored(spark, path).where(F.col(CURRENT).isNotNull()).select(*VERSION)


def update_dimension(spark: SparkSession, path: str, batch: DataFrame, buckets: int = 32) -> int:
    """Apply clean customer rows to the dimension at ``path``, creating it if
    need be; returns how many buckets were rewritten.

    ``buckets`` must stay the same for a table.  A batch without new rows
    writes nothing.
    """
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")
    rows = batch.select(*LANDED).distinct().withColumn("bucket", bucket)
    landed = _stored(spark, path).where(F.col(CURRENT).isNull()).select(*LANDED, "bucket")
    match = F.lit(True)
    for c in (*LANDED, "bucket"):
        match = match & rows[c].eqNullSafe(landed[c])
    new = rows.join(landed, match, "left_anti")
    fresh = f"{new_work_path(spark, 'customer_rows')}"
    new.write.parquet(fresh)
    new = spark.read.schema(new.schema).parquet(fresh)
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
    if not touched:
        return 0
    whole = landed.where(F.col("bucket").isin(touched)).unionByName(new)
    versions = customer_scd2(whole).withColumn("bucket", bucket)
    (whole.unionByName(versions, allowMissingColumns=True).repartition("bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))
    return len(touched)


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """``after`` with ``change``: ``kept`` if ``before`` holds the same
    version, ``updated`` if it holds one of the same customer and start with
    other values, else ``opened``."""
    keys = ("customer_id", START)
    rest = [c for c in VERSION if c not in keys]
    old = before.select(*keys, F.struct(*rest).alias("old"))
    change = (F.when(F.col("old").isNull(), "opened").when(F.struct(*rest).eqNullSafe(F.col("old")), "kept")
              .otherwise("updated"))
    return after.join(old, list(keys), "left").select(*VERSION, change.alias("change"))


DEFAULT_MARK = dt.datetime(2025, 1, 1)


def customer_dimension_update_job(spark: SparkSession, root: str, stored_until=DEFAULT_MARK, until=None) -> DataFrame:
    """The dimension of the rows landed by ``stored_until`` brought up to
    ``until`` (default: all) by one batch, each version with what the batch
    did to it."""
    clean = clean_customer_rows(read_table(spark, root, "customer_feed"))
    path = new_work_path(spark, "customer_dimension")
    mark = F.lit(stored_until).cast("timestamp")
    update_dimension(spark, path, clean.where(F.col("ingested_at") <= mark))
    read_dimension(spark, path).write.parquet(f"{path}-before")
    batch = clean.where(F.col("ingested_at") > mark)
    update_dimension(spark, path, batch if until is None else batch.where(F.col("ingested_at") <= F.lit(until).cast("timestamp")))
    before = spark.read.parquet(f"{path}-before")
    return compare_versions(before, read_dimension(spark, path))


# ------------------------------------------------------------ reference SQL (DuckDB)

def _reference_sql() -> str:
    from lakeforge.plans.history import CUSTOMER_SCD2_HISTORY_SQL as whole

    mark = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
    before = whole.replace("FROM customer_feed", f"FROM (SELECT * FROM customer_feed WHERE ingested_at <= {mark})")
    return f"""
WITH a AS ({whole}), b AS ({before})
SELECT a.*, CASE WHEN b.customer_id IS NULL THEN 'opened' WHEN a IS NOT DISTINCT FROM b THEN 'kept' ELSE 'updated' END AS change
FROM a LEFT JOIN b ON b.customer_id = a.customer_id AND b.effective_start_date = a.effective_start_date"""


CUSTOMER_DIMENSION_UPDATE_SQL = _reference_sql()
