"""Bronze landing jobs: audit columns, full/append/partitioned/cutoff and
high-water-mark loads, batch replacement, multi-table loads, published
tables, schema handling and file round trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.relational import drop_duplicates
from lakeforge.operators.schema import explode_array, promote_rescued, rescue_columns
from lakeforge.plans.retail import SQL_LATEST_PRODUCTS, latest_products
from lakeforge.session import new_work_path, read_table, shared_dir
from lakeforge.sources import files, loads

DEFAULT_AT = dt.datetime(2025, 7, 1)
DEFAULT_BATCH = "batch-0001"


def add_audit_columns_job(spark: SparkSession, root: str, system: str = "payments_db",
                          batch_id: str = DEFAULT_BATCH, load_type: str = "full", at=DEFAULT_AT) -> DataFrame:
    """Payments from a database extract: no source file, so ``_source_file`` is null."""
    return loads.add_audit_columns(read_table(spark, root, "payment_feed"), system, batch_id, load_type, at)


def full_load_rerun_job(spark: SparkSession, root: str) -> DataFrame:
    """The same full load twice; the table holds exactly the source rows."""
    src = read_table(spark, root, "payment_feed")
    target = new_work_path(spark, "payments_full")
    loads.full_load(src, target)
    first = loads.read_current(spark, target).count()
    loads.full_load(src, target)
    out = loads.read_current(spark, target)
    if out.count() != first:
        raise RuntimeError("a rerun of the full load changed the row count")
    return out


def append_load_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Returns batched by month (``yyyy-MM``); every batch lands once, then
    the latest month is loaded again and replaces only itself."""
    src = read_table(spark, root, "return_feed")
    target = new_work_path(spark, "returns_bronze")
    batched = src.withColumn("_batch_id", F.date_format("return_date", "yyyy-MM"))
    loads.append_load(batched, target)
    latest = batched.agg(F.max("_batch_id")).first()[0]
    loads.append_load(batched.filter(F.col("_batch_id") == latest), target)
    return loads.read_batches(spark, target, src.schema)


def partitioned_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows landed in one folder per UTC ingestion date, read back."""
    src = read_table(spark, root, "customer_feed")
    target = new_work_path(spark, "customers_by_day")
    loads.partitioned_load(src, target, "ingested_at")
    return loads.read_partitioned(spark, target, src.schema)


def cutoff_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Payments split at 1 January of the latest year: older rows overwrite, newer rows append."""
    src = read_table(spark, root, "payment_feed")
    target = new_work_path(spark, "payments_cutoff")
    loads.cutoff_load(src, target)
    return spark.read.parquet(target)


def replace_batch_job(spark: SparkSession, root: str, batch: str | None = None) -> DataFrame:
    """Bronze customers batched by source file; one batch is replaced by its
    distinct rows (run twice to show the result does not change)."""
    src = read_table(spark, root, "customer_feed")
    target = new_work_path(spark, "customers_bronze")
    loads.append_load(src.withColumn("_batch_id", F.col("source_file")), target)
    batch = src.agg(F.min("source_file")).first()[0] if batch is None else batch
    bronze = loads.read_batches(spark, target, src.schema)
    replacement = bronze.filter(F.col("_batch_id").eqNullSafe(F.lit(batch))).drop("_batch_id").distinct()
    replacement = replacement.checkpoint()  # the replacement must not read the partition it overwrites
    for _ in range(2):
        loads.replace_batch(replacement, target, batch)
    return loads.read_batches(spark, target, src.schema)


DEFAULT_RUNS = (dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1), dt.datetime(2026, 7, 1))


def incremental_order_load_job(spark: SparkSession, root: str, runs=DEFAULT_RUNS) -> DataFrame:
    """Order loads by high-water mark on ``ingested_at``; run k sees the
    source rows landed by its run time."""
    src = read_table(spark, root, "order_feed")
    work = new_work_path(spark, "orders_incremental")
    for k, run_at in enumerate(runs, start=1):
        visible = src.filter(F.col("ingested_at") <= F.lit(run_at))
        loads.incremental_load(visible, "orders", "ingested_at", f"{work}/bronze", f"{work}/control", k)
    out = spark.read.parquet(f"{work}/bronze")
    return out.select(*src.columns, "_load_type", F.col("_batch_id").cast("int"))


BRONZE_SOURCES = ("customer_feed", "address_feed", "product_feed", "order_feed", "order_lines",
                  "payment_feed", "return_feed", "supplier_list", "pay_methods")


def bronze_all_sources_job(spark: SparkSession, root: str, batch_id: str = DEFAULT_BATCH,
                           at=DEFAULT_AT) -> DataFrame:
    """Every landing table to its own bronze copy, concurrently, with
    failures isolated; one status row per table."""
    out = new_work_path(spark, "bronze")

    def spec(name):
        def build():
            df = read_table(spark, root, name)
            source_file = "source_file" if "source_file" in df.columns else None
            return loads.add_audit_columns(df, "landing", batch_id, "full", at, source_file)
        return build

    def write(name, df):
        path = f"{out}/{name}/_batch_id={batch_id}"
        df.drop("_batch_id").write.mode("overwrite").parquet(path)
        return path

    rows = loads.load_tables({n: spec(n) for n in BRONZE_SOURCES}, write)
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint, "
                                       "status string, message string")


def publish_table(df: DataFrame, name: str, path: str | None = None, comment: str | None = None) -> dict:
    """Create the schema when absent and publish ``df`` as a managed table
    (no path) or an external one (files at ``path``).  Returns the table's
    description (type and location)."""
    spark = df.sparkSession
    schema = name.split(".")[0] if "." in name else None
    if schema and not spark.catalog.databaseExists(schema):
        spark.sql(f"CREATE SCHEMA {schema} LOCATION '{shared_dir(spark)}/warehouse/{schema}.db'")
    writer = df.write.format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    if comment:
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('comment' = '{comment}')")
    desc = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    return {"type": desc.get("Type"), "location": desc.get("Location")}


# Marks the tables that the publishing job made and may define anew.
PUBLISHED = "published_by=lakeforge"


def publish_table_job(spark: SparkSession, root: str, name: str = "bronze.suppliers") -> DataFrame:
    """Managed then external publication of the supplier list; the managed
    drop removes its files, the external drop keeps them, and a table
    defined again on the path reads the same rows."""
    from lakeforge.session import path_exists
    src = read_table(spark, root, "supplier_list")
    if spark.catalog.tableExists(name):
        kind = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if kind.get("Type") != "EXTERNAL" or PUBLISHED not in kind.get("Table Properties", ""):
            raise RuntimeError(f"{name} already exists and was not published by this job")
        spark.sql(f"DROP TABLE {name}")  # only its definition goes, files stay
    managed = publish_table(src, name, comment="supplier list, managed")
    spark.sql(f"DROP TABLE {name}")
    if managed["location"] and path_exists(spark, managed["location"]):
        raise RuntimeError("dropping the managed table left its files behind")
    ext_path = new_work_path(spark, "suppliers_external")
    publish_table(src, name, path=ext_path, comment="supplier list, external")
    spark.sql(f"DROP TABLE {name}")
    if not path_exists(spark, ext_path):
        raise RuntimeError("dropping the external table removed its files")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{ext_path}' TBLPROPERTIES ('published_by' = 'lakeforge')")
    return spark.table(name)


def overwrite_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """The line table is replaced by a version with a double price and a
    line total; the new schema replaces the old one."""
    src = read_table(spark, root, "order_lines")
    target = new_work_path(spark, "lines")
    loads.full_load(src, target)
    new = src.select("order_id", "line_no", "product_id", "quantity",
                     F.col("unit_price").cast("double").alias("unit_price"),
                     (F.col("quantity") * F.col("unit_price")).alias("line_total"))
    loads.overwrite_schema(new, target)
    return loads.read_current(spark, target)


# ------------------------------------------------------------ schema and nested data

UNEXPECTED = ("supplier_id", "order_channel")


def rescued_orders(order_feed: DataFrame) -> DataFrame:
    expected = [c for c in order_feed.columns if c not in UNEXPECTED]
    return rescue_columns(order_feed, expected, "source_file")


def rescue_unexpected_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Order rows with supplier and channel packed, with the row's file, into rescued JSON."""
    return rescued_orders(read_table(spark, root, "order_feed"))


def promote_rescued_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """Rescued supplier and channel fields pulled back out into typed columns."""
    feed = read_table(spark, root, "order_feed")
    promoted = promote_rescued(rescued_orders(feed), {c: "string" for c in UNEXPECTED})
    return promoted.select(*feed.columns)


def latest_product_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Newest row per product id from the re-sent product feed."""
    return latest_products(read_table(spark, root, "product_feed"))


def drop_duplicate_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with exact repeats removed (nulls compare equal)."""
    return drop_duplicates(read_table(spark, root, "order_lines"))


def explode_product_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per product tag with its 0-based position."""
    return explode_array(read_table(spark, root, "product_feed"), "tags", ["product_id", "updated_at"],
                         "tag_pos", "tag")


def flatten_product_specs_job(spark: SparkSession, root: str) -> DataFrame:
    """Product rows with spec and supplier struct fields as top-level columns."""
    p = read_table(spark, root, "product_feed")
    return p.select("product_id", "product_name", "category", F.col("specs.warranty_months").alias("warranty_months"),
                    F.col("specs.color_options").alias("color_options"),
                    F.col("supplier_info.supplier_id").alias("supplier_id"),
                    F.col("supplier_info.name").alias("supplier_name"), "list_price", "updated_at")


# ------------------------------------------------------------ file round trips

def land_address_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Addresses written as quoted multi-line CSV and read back exactly."""
    src = read_table(spark, root, "address_feed")
    path = new_work_path(spark, "addresses_csv")
    files.write_csv(src, path)
    return files.read_csv_multiline(spark, path, src.schema)


def land_product_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Products written as JSON array files and read back with nested values intact."""
    src = read_table(spark, root, "product_feed")
    path = new_work_path(spark, "products_json")
    files.write_json_arrays(src, path)
    return files.read_json(spark, path, src.schema, multiline=True)


def read_landing_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders landed as headered CSV (landing time as microsecond text, nulls
    as empty fields) and read back as text columns, no schema, no inference."""
    src = read_table(spark, root, "order_feed")
    path = new_work_path(spark, "orders_csv")
    files.write_csv(src.withColumn("ingested_at", F.date_format("ingested_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")), path)
    return files.read_csv(spark, path)


# ------------------------------------------------------------ reference SQL (DuckDB)

_AT = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

ADD_AUDIT_COLUMNS_SQL = f"""
SELECT *, {_AT} AS _ingested_at, NULL::VARCHAR AS _source_file, 'payments_db' AS _source_system,
       '{DEFAULT_BATCH}' AS _batch_id, 'full' AS _load_type FROM payment_feed"""

FULL_LOAD_RERUN_SQL = "SELECT * FROM payment_feed"

APPEND_LOAD_BATCHES_SQL = "SELECT *, strftime(return_date, '%Y-%m') AS _batch_id FROM return_feed"

PARTITIONED_LOAD_SQL = "SELECT *, (ingested_at AT TIME ZONE 'UTC')::DATE AS ingestion_date FROM customer_feed"

CUTOFF_LOAD_SQL = """
SELECT *, CASE WHEN paid_at < make_timestamptz((SELECT max(year(paid_at AT TIME ZONE 'UTC')) FROM payment_feed), 1, 1, 0, 0, 0, 'UTC')
               THEN 'full' ELSE 'incremental' END AS _load_type
FROM payment_feed WHERE paid_at IS NOT NULL"""

REPLACE_BATCH_SQL = """
SELECT *, source_file AS _batch_id FROM customer_feed
WHERE source_file IS DISTINCT FROM (SELECT min(source_file) FROM customer_feed)
UNION ALL
SELECT DISTINCT *, source_file FROM customer_feed WHERE source_file = (SELECT min(source_file) FROM customer_feed)"""

INCREMENTAL_ORDER_LOAD_SQL = """
SELECT *, CASE WHEN ingested_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'full' ELSE 'incremental' END AS _load_type,
       (CASE WHEN ingested_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 1
             WHEN ingested_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 2
             WHEN ingested_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 3 ELSE 4 END)::INT AS _batch_id
FROM order_feed WHERE ingested_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'"""

BRONZE_ALL_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written, 'SUCCESS' AS status, "
    f"NULL::VARCHAR AS message FROM {t}" for t in BRONZE_SOURCES)

PUBLISH_TABLE_SQL = "SELECT * FROM supplier_list"

OVERWRITE_SCHEMA_SQL = """
SELECT order_id, line_no, product_id, quantity, unit_price::DOUBLE AS unit_price,
       (quantity * unit_price)::DECIMAL(23,2) AS line_total FROM order_lines"""

RESCUE_UNEXPECTED_COLUMNS_SQL = """
SELECT order_id, customer_id, order_date, shipping_date, expected_delivery_date, actual_delivery_date,
       shipping_tier_id, source_file, ingested_at,
       CASE WHEN supplier_id IS NOT NULL OR order_channel IS NOT NULL THEN
         json_merge_patch(json_object(), json_object('_file_path', source_file),
           CASE WHEN supplier_id IS NOT NULL THEN json_object('supplier_id', supplier_id) ELSE json_object() END,
           CASE WHEN order_channel IS NOT NULL THEN json_object('order_channel', order_channel) ELSE json_object() END)::VARCHAR
       END AS _rescued_data
FROM order_feed"""

PROMOTE_RESCUED_FIELDS_SQL = "SELECT * FROM order_feed"

LATEST_PRODUCT_VERSIONS_SQL = SQL_LATEST_PRODUCTS

DROP_DUPLICATE_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

EXPLODE_PRODUCT_TAGS_SQL = """
SELECT product_id, updated_at, (generate_subscripts(tags, 1) - 1)::INT AS tag_pos, unnest(tags) AS tag
FROM product_feed WHERE tags IS NOT NULL AND len(tags) > 0"""

FLATTEN_PRODUCT_SPECS_SQL = """
SELECT product_id, product_name, category, specs.warranty_months AS warranty_months,
       specs.color_options AS color_options, supplier_info.supplier_id AS supplier_id,
       supplier_info.name AS supplier_name, list_price, updated_at FROM product_feed"""

LAND_ADDRESS_CSV_SQL = "SELECT * FROM address_feed"

LAND_PRODUCT_JSON_SQL = "SELECT * FROM product_feed"

READ_LANDING_CSV_SQL = """
SELECT * REPLACE (strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS ingested_at) FROM order_feed"""
