"""The order layers end to end: incremental bronze from landing files,
silver with expectations, and two fully recomputed gold tables.

:func:`run_retail_layers` keeps a ledger beside the tables.  Every micro-batch
writes its rows and its counts to places named by its number, so one that is
repeated after a stop replaces both, and the counts of all batches add up to
what the tables hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeforge.functions.text import normalize_label
from lakeforge.operators.quality import apply_expectations, expectation_report
from lakeforge.plans.orders import (gold_customer_activity, gold_orders_by_channel, silver_order_expectations,
                                    silver_orders)
from lakeforge.session import path_exists
from lakeforge.sources.loads import full_load, read_current
from lakeforge.streaming.ingest import ingest_files, stored_schema, stream_files


def run_order_layers(spark: SparkSession, landing: str, out: str, fmt: str = "parquet", batch_id: str = "batch",
                    options: dict | None = None, min_orders: int = 1) -> list[tuple]:
    """Bronze (each landing file once), silver (drop rules applied, warn
    rules counted in the same pass), then both gold tables rewritten from
    silver.  Returns the expectation report rows."""
    ingest_files(spark, landing, f"{out}/bronze", f"{out}/_checkpoints/bronze", fmt, batch_id, options=options)
    bronze = spark.read.parquet(f"{out}/bronze").drop("_ingested_at", "_source_system", "_batch_id", "_load_type")
    silver, obs = silver_orders(bronze)
    silver.write.mode("overwrite").parquet(f"{out}/silver")
    report = expectation_report(obs, silver_order_expectations())
    written = spark.read.parquet(f"{out}/silver")
    gold_orders_by_channel(written).write.mode("overwrite").parquet(f"{out}/gold_orders_by_channel")
    gold_customer_activity(written, min_orders).write.mode("overwrite").parquet(f"{out}/gold_customer_activity")
    return report


NESTED = {"recursiveFileLookup": "true"}
LEDGER = "table_name string, batch long, rule_name string, mode string, processed long, failed long"
REPORT = "table_name string, rows_in long, rows_written long, rows_dropped long, rows_warned long"


def _land(stream: DataFrame, out: str, table: str, expectations=()) -> None:
    """Append all new rows of ``stream`` to ``out/table``, less those that
    break a ``drop`` expectation, and each batch's counts to the ledger."""
    def failing(mode: str):
        broken = F.lit(False)
        for _, passing, own in expectations:
            if own == mode:
                broken = broken | ~F.coalesce(passing, F.lit(False))
        return F.count_if(broken).alias(mode)

    def write(rows: DataFrame, batch: int) -> None:
        counts = Observation(f"{table}-{batch}")
        counted = rows.observe(counts, F.count("*").alias("n"), failing("drop"), failing("warn"))
        kept, rules = apply_expectations(counted, expectations)
        kept.write.mode("overwrite").parquet(f"{out}/{table}/batch={batch}")
        seen = counts.get
        entries = [(table, batch, None, mode, seen["n"], seen[mode]) for mode in ("drop", "warn")]
        entries += [(table, batch, *entry) for entry in expectation_report(rules, expectations)]
        rows.sparkSession.createDataFrame(entries, LEDGER).coalesce(1).write.mode("overwrite").parquet(f"{out}/ledger/{table}-{batch}")

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/checkpoints/{table}")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _read(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**NESTED).parquet(path)


def run_retail_layers(spark: SparkSession, orders: str, customers: str, out: str, min_orders: int = 1,
                      files_per_batch: int = 1000) -> DataFrame:
    """Bring five tables under ``out`` up to date with the Parquet files landed
    in the folders ``orders`` and ``customers``, and report on each.

    ``bronze_orders`` and ``bronze_customers`` hold every landed row with its
    landing time.  ``silver_orders`` gets the new bronze rows that have an
    order and a customer id.  ``gold_orders_by_channel`` and
    ``gold_customer_activity`` are worked out anew from all silver rows.

    Each file is read once, whenever it lands and however often this runs or
    stops.  One run at a time may use ``out``.
    """
    landing_time = F.current_timestamp().alias("_ingested_at")
    schemas = {}
    for table, source in (("bronze_orders", orders), ("bronze_customers", customers)):
        schemas[table] = stored_schema(spark, source, "parquet", f"{out}/schemas/{table}.json", NESTED)
        stream = stream_files(spark, source, "parquet", schemas[table], NESTED, files_per_batch)
        _land(stream.select("*", landing_time), out, table)
    silver_schema = StructType(schemas["bronze_orders"].fields).add("channel_clean", "string")
    if path_exists(spark, f"{out}/bronze_orders"):
        new = stream_files(spark, f"{out}/bronze_orders", "parquet", schemas["bronze_orders"], NESTED, files_per_batch)
        rules = [e for e in silver_order_expectations() if e[0] != "known_tier"]
        _land(new.withColumn("channel_clean", normalize_label("order_channel")), out, "silver_orders", rules)
    silver = _read(spark, f"{out}/silver_orders", silver_schema)
    full_load(gold_orders_by_channel(silver), f"{out}/gold_orders_by_channel")
    full_load(gold_customer_activity(silver, min_orders), f"{out}/gold_customer_activity")
    return layer_report(spark, out)


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """Rows processed and failed per table, batch and expectation; entries
    without a rule count rows that break any rule of the mode."""
    return _read(spark, f"{out}/ledger", LEDGER)


def layer_report(spark: SparkSession, out: str) -> DataFrame:
    """Per table: rows read over all runs, rows it holds, and rows dropped and
    warned about."""
    whole = read_ledger(spark, out).where(F.col("rule_name").isNull())
    counted = {r["table_name"]: r for r in whole.groupBy("table_name").agg(
        F.sum(F.when(F.col("mode") == "drop", F.col("processed"))).alias("rows_in"),
        F.sum(F.when(F.col("mode") == "drop", F.col("failed"))).alias("dropped"),
        F.sum(F.when(F.col("mode") == "warn", F.col("failed"))).alias("warned")).collect()}
    rows, held = [], {}
    for table in ("bronze_orders", "bronze_customers", "silver_orders"):
        held[table] = _read(spark, f"{out}/{table}", "order_id string").count()
        seen = counted.get(table)
        rows.append((table, seen["rows_in"], held[table], seen["dropped"], seen["warned"]) if seen else (table, 0, 0, 0, 0))
    for table in ("gold_orders_by_channel", "gold_customer_activity"):
        rows.append((table, held["silver_orders"], read_current(spark, f"{out}/{table}").count(), 0, 0))
    return spark.createDataFrame(rows, REPORT)
