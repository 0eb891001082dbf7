"""Products landed from a paged API, one request per day of updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.sources.api import Fetch, land_api_pages, landed_pages, landed_records

PRODUCT_RECORD = ("product_id: string, product_name: string, category: string, brand: string, "
                  "specs: struct<warranty_months: bigint, color_options: array<string>>, tags: array<string>, "
                  "supplier_info: struct<supplier_id: string, name: string>, list_price: decimal(12,2), updated_at: timestamp")


def land_products(days: DataFrame, fetch: Fetch, out: str, **limits) -> DataFrame:
    """Land all products updated on ``days`` (column ``day``) and return the
    landed table: each record once, with its request date, page, landing time
    and source.  ``limits`` go to ``land_api_pages``.  Days that kept failing
    are added to ``<out>/skipped``."""
    spark = days.sparkSession
    requests = days.select(F.col("day").cast("string").alias("request_id"), F.concat(F.lit("products/"), "day").alias("url"))
    skipped = land_api_pages(requests, fetch, f"{out}/pages", **limits)
    skipped.withColumn("run_at", F.current_timestamp()).write.mode("append").parquet(f"{out}/skipped")
    return (landed_records(landed_pages(spark, f"{out}/pages"), PRODUCT_RECORD)
            .withColumnsRenamed({"page": "_page", "landed_at": "_ingested_at"})
            .withColumn("_request_date", F.to_date("request_id")).withColumn("_source_system", F.lit("products_api"))
            .select("product_id", "product_name", "category", "brand", "specs", "tags", "supplier_info", "list_price", "updated_at",
                    "_request_date", "_page", "_ingested_at", "_source_system"))
