"""Order jobs: date parsing, silver orders with expectations, gold reports,
audits, paging and the customer joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.dates import ORDER_TIME_FORMATS, parse_timestamp, within_last
from lakeforge.functions.text import normalize_label
from lakeforge.operators import quality
from lakeforge.operators.relational import latest_per_key, sort_limit, spread
from lakeforge.plans.retail import (ORDER_TIES, SQL_CURRENT_ORDERS, SQL_LATEST_CUSTOMERS, SQL_ORDER_TS,
                                    current_orders, latest_customers)
from lakeforge.session import new_work_path, path_exists, read_table, shared_dir, write_text_file

ORDER_DATE_COLUMNS = ("order_date", "shipping_date", "expected_delivery_date", "actual_delivery_date")

# Known shipping tiers, exact text.
SHIPPING_TIERS = ("ST-01", "ST-02", "ST-03", "ST-04", "ST-05")


REPORT_SCHEMA = "rule_name string, mode string, processed bigint, failed bigint"


def _orders(spark, root):
    return read_table(spark, root, "order_feed")


def silver_order_expectations():
    """(name, passing condition, mode) of the silver order table."""
    return [
        ("valid_order_id", F.col("order_id").isNotNull(), "drop"),
        ("valid_customer", F.col("customer_id").isNotNull(), "drop"),
        ("has_channel", F.col("order_channel").isNotNull(), "warn"),
        ("known_tier", F.col("shipping_tier_id").isin(*SHIPPING_TIERS), "warn"),
    ]


def silver_order_rows(order_feed: DataFrame) -> DataFrame:
    """The silver rules without counting: rows lacking an order or customer
    id dropped, channel normalized.  Usable on a stream as well."""
    kept = order_feed.filter(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    return kept.withColumn("channel_clean", normalize_label("order_channel"))


def silver_orders(order_feed: DataFrame):
    """Silver orders (rows failing a drop rule removed, channel normalized)
    and the Observation holding every rule's processed and failed counts."""
    guarded, obs = quality.apply_expectations(order_feed, silver_order_expectations())
    return guarded.withColumn("channel_clean", normalize_label("order_channel")), obs


def silver_orders_expectations_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes silver orders and, beside them, each expectation's processed and
    failed rows, counted in the same pass; returns the orders."""
    out = new_work_path(spark, "silver_orders")
    silver, obs = silver_orders(_orders(spark, root))
    silver.write.mode("overwrite").parquet(f"{out}/orders")
    rows = quality.expectation_report(obs, silver_order_expectations())
    spark.createDataFrame(rows, REPORT_SCHEMA).write.mode("overwrite").parquet(f"{out}/expectations")
    return spark.read.parquet(f"{out}/orders")


def expectation_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the guarded table and reports processed and failed rows per
    rule, counted by an Observation during that write."""
    out = new_work_path(spark, "silver_orders")
    rules = silver_order_expectations()
    silver, obs = silver_orders(_orders(spark, root))
    silver.write.mode("overwrite").parquet(out)
    rows = quality.expectation_report(obs, rules)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def expect_fail_orders(order_feed: DataFrame, target: str, min_rows: int = 1) -> DataFrame:
    """Check every order has an id and there are at least ``min_rows`` rows,
    then write; a failed check raises before the target is touched."""
    rules = [("valid_order_id", F.col("order_id").isNotNull(), "fail")]
    checked = quality.expect_fail(order_feed, rules, min_rows)
    checked.write.mode("overwrite").parquet(target)
    return checked.sparkSession.read.parquet(target)


def try_orders_update(update: DataFrame, target: str, min_rows: int = 1) -> str | None:
    """Replace the target by ``update`` if that passes its checks.  Else the
    target stays as it is, and the error, which names each broken rule and its
    count, is kept beside it and returned."""
    try:
        expect_fail_orders(update, target, min_rows)
    except quality.ExpectationFailed as exc:
        write_text_file(update.sparkSession, f"{target}.rejected.txt", str(exc))
        return str(exc)
    return None


def expect_fail_orders_job(spark: SparkSession, root: str, min_rows: int = 1) -> DataFrame:
    """The checked order table after two updates: first with the orders that
    have an id, then with all, which a single row without an id aborts."""
    feed = _orders(spark, root)
    target = new_work_path(spark, "orders_checked")
    for update in (feed.where(F.col("order_id").isNotNull()), feed):
        try_orders_update(update, target, min_rows)
    return spark.read.parquet(target) if path_exists(spark, target) else spark.createDataFrame([], feed.schema)


def gold_orders_by_channel(silver: DataFrame) -> DataFrame:
    return silver.groupBy("channel_clean").agg(F.count(F.lit(1)).alias("order_count"),
                                              F.max(parse_timestamp("order_date")).alias("latest_order_date"))


def gold_customer_activity(silver: DataFrame, min_orders: int = 1) -> DataFrame:
    return (silver.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
            .filter(F.col("order_count") >= min_orders))


def _gold(spark, root, build, name):
    silver, _ = silver_orders(_orders(spark, root))
    out = new_work_path(spark, name)
    build(silver).write.mode("overwrite").parquet(out)  # recomputed in full each run
    return spark.read.parquet(out)


def gold_orders_by_channel_job(spark: SparkSession, root: str) -> DataFrame:
    """Gold: silver order rows and latest order time per normalized channel."""
    return _gold(spark, root, gold_orders_by_channel, "gold_orders_by_channel")


def gold_customer_activity_job(spark: SparkSession, root: str, min_orders: int = 1) -> DataFrame:
    """Gold: silver order rows per customer, at or above a minimum."""
    return _gold(spark, root, lambda s: gold_customer_activity(s, min_orders), "gold_customer_activity")


def reconcile_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw order count, silver order count and their difference."""
    feed = _orders(spark, root)
    silver, _ = silver_orders(feed)
    return quality.reconcile_counts(feed, silver)


def duplicate_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row and order-id duplicate counts, null keys apart."""
    return quality.duplicate_audit(_orders(spark, root), "order_id")


def orders_per_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Order rows per UTC year of order time."""
    ts = parse_timestamp("order_date")
    return _orders(spark, root).groupBy(F.year(ts).alias("order_year")).agg(F.count(F.lit(1)).alias("rows"))


def parse_order_dates_job(spark: SparkSession, root: str) -> DataFrame:
    """The four order date texts parsed to instants across drifting formats."""
    names = ("order_ts", "shipping_ts", "expected_delivery_ts", "actual_delivery_ts")
    return spread(_orders(spark, root)).select("order_id", "source_file", "ingested_at",
                                       *[parse_timestamp(c).alias(n) for c, n in zip(ORDER_DATE_COLUMNS, names)])


DEFAULT_NOW = dt.datetime(2025, 7, 1)
DEFAULT_WINDOW = "30 days"


def recent_orders_job(spark: SparkSession, root: str, now=DEFAULT_NOW, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Orders placed within a trailing interval before a given time."""
    ts = parse_timestamp("order_date")
    return (_orders(spark, root).select("order_id", "customer_id", ts.alias("order_ts"), "ingested_at")
            .filter(within_last("order_ts", window, now)))


def orders_page_job(spark: SparkSession, root: str, offset: int = 0, limit: int = 20) -> DataFrame:
    """One page of orders, newest first."""
    rows = _orders(spark, root).select("order_id", "customer_id", parse_timestamp("order_date").alias("order_ts"),
                                       "ingested_at", "source_file")
    order = [F.col("order_ts").desc_nulls_last(), F.col("order_id").asc_nulls_last(),
             F.col("ingested_at").desc(), F.col("source_file").asc()]
    return sort_limit(rows, order, limit, offset)


def top_customers(order_feed: DataFrame, customer_feed: DataFrame, k: int = 10) -> DataFrame:
    """Top k customers by order-id count with their newest names.

    Counting is a partial aggregate (a hot customer costs one row per
    partition); the top k is a bounded heap; names are joined to k rows
    after a semi-join prunes the customer scan to those ids.
    """
    counts = order_feed.groupBy("customer_id").agg(F.count("order_id").alias("order_count"))
    top = sort_limit(counts, [F.col("order_count").desc(), F.col("customer_id").asc_nulls_first()], k)
    shared_dir(order_feed.sparkSession)
    top = top.checkpoint()  # k rows, computed once and used twice below
    names = latest_customers(customer_feed.join(F.broadcast(top.select("customer_id")), "customer_id", "left_semi"))
    out = top.join(names.select("customer_id", "first_name", "last_name"), "customer_id", "left")
    return out.select("customer_id", "first_name", "last_name", "order_count").orderBy(
        F.col("order_count").desc(), F.col("customer_id").asc_nulls_first())


def top_customers_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top k customers by order count with their newest names."""
    return top_customers(_orders(spark, root), read_table(spark, root, "customer_feed"), k)


def enrich_orders_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with its customer's newest name and email (left join).

    The customer side is one row per id; adaptive execution splits the
    partition of a hot customer id on the order side.
    """
    cust = latest_customers(read_table(spark, root, "customer_feed")).select(
        "customer_id", "first_name", "last_name", "email")
    return (_orders(spark, root).select("order_id", "customer_id", "order_date", "ingested_at")
            .join(cust, "customer_id", "left")
            .select("order_id", "customer_id", "order_date", "ingested_at", "first_name", "last_name", "email"))


def landing_schema_drift(order_feed: DataFrame, expected_format: str = ORDER_TIME_FORMATS[0]) -> DataFrame:
    """Per file and date column: non-null values and values failing the
    expected timestamp pattern.  One unpivot, one aggregate."""
    long = order_feed.select("source_file", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ORDER_DATE_COLUMNS])))
    bad = F.col("value").isNotNull() & F.try_to_timestamp("value", F.lit(expected_format)).isNull()
    return long.groupBy("source_file", "column_name").agg(
        F.count("value").alias("non_null_values"), F.count_if(bad).alias("failed_casts"))


def landing_schema_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file and date column: values failing the expected timestamp format."""
    return landing_schema_drift(_orders(spark, root))


def insert_if_absent(incoming: DataFrame, target: DataFrame, keys) -> DataFrame:
    """Target plus incoming rows whose keys are absent from it; existing
    rows never change and a rerun inserts nothing more."""
    new_rows = incoming.join(target.select(*([keys] if isinstance(keys, str) else keys)), keys, "left_anti")
    return target.unionByName(new_rows)


def insert_if_absent_job(spark: SparkSession, root: str, cutoff=dt.datetime(2025, 1, 1)) -> DataFrame:
    """Orders landed before the cutoff form the target; later landings are
    inserted when their id is new.  The result is written, then the same
    insert is applied again to show that a rerun adds nothing."""
    feed = _orders(spark, root)
    c = F.lit(cutoff).cast("timestamp")
    cols = feed.columns
    target = current_orders(feed.filter(F.col("ingested_at") < c)).select(*cols)
    incoming = current_orders(feed.filter(F.col("ingested_at") >= c)).select(*cols)
    out = new_work_path(spark, "orders_insert")
    insert_if_absent(incoming, target, "order_id").write.mode("overwrite").parquet(f"{out}/v1")
    first = spark.read.parquet(f"{out}/v1")
    insert_if_absent(incoming, first, "order_id").write.mode("overwrite").parquet(f"{out}/v2")
    return spark.read.parquet(f"{out}/v2")


# ------------------------------------------------------------ reference SQL (DuckDB)

_TS = SQL_ORDER_TS.format(c="order_date")

SILVER_ORDERS_EXPECTATIONS_SQL = """
SELECT *, upper(trim(order_channel)) AS channel_clean FROM order_feed
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL"""

EXPECT_FAIL_ORDERS_SQL = "SELECT * FROM order_feed WHERE order_id IS NOT NULL"

GOLD_ORDERS_BY_CHANNEL_SQL = f"""
SELECT upper(trim(order_channel)) AS channel_clean, count(*) AS order_count, max({_TS}) AS latest_order_date
FROM order_feed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"""

GOLD_CUSTOMER_ACTIVITY_SQL = """
SELECT customer_id, count(*) AS order_count FROM order_feed
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 1"""

EXPECTATION_REPORT_SQL = """
SELECT 'valid_order_id' AS rule_name, 'drop' AS mode, count(*) AS processed, count(*) FILTER (WHERE order_id IS NULL) AS failed FROM order_feed
UNION ALL SELECT 'valid_customer', 'drop', count(*), count(*) FILTER (WHERE customer_id IS NULL) FROM order_feed
UNION ALL SELECT 'has_channel', 'warn', count(*), count(*) FILTER (WHERE order_channel IS NULL) FROM order_feed
UNION ALL SELECT 'known_tier', 'warn', count(*), count(*) FILTER (WHERE shipping_tier_id IS NULL OR
  shipping_tier_id NOT IN ('ST-01', 'ST-02', 'ST-03', 'ST-04', 'ST-05')) FROM order_feed"""

RECONCILE_COUNTS_SQL = """
SELECT count(*) AS source_count,
       count(*) FILTER (WHERE order_id IS NOT NULL AND customer_id IS NOT NULL) AS target_count,
       count(*) - count(*) FILTER (WHERE order_id IS NOT NULL AND customer_id IS NOT NULL) AS difference
FROM order_feed"""

DUPLICATE_AUDIT_SQL = """
SELECT 'row' AS scope, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feed)) AS distinct_values,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feed)) AS duplicate_rows, 0::BIGINT AS null_keys
FROM order_feed
UNION ALL
SELECT 'order_id', count(*), (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_feed)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_feed)),
       count(*) FILTER (WHERE order_id IS NULL) FROM order_feed"""

ORDERS_PER_YEAR_SQL = f"""
SELECT year({_TS} AT TIME ZONE 'UTC')::INT AS order_year, count(*) AS rows FROM order_feed GROUP BY 1"""

PARSE_ORDER_DATES_SQL = "SELECT order_id, source_file, ingested_at, " + ", ".join(
    f"{SQL_ORDER_TS.format(c=c)} AS {n}" for c, n in zip(
        ORDER_DATE_COLUMNS, ("order_ts", "shipping_ts", "expected_delivery_ts", "actual_delivery_ts"))
) + " FROM order_feed"

RECENT_ORDERS_SQL = f"""
SELECT * FROM (SELECT order_id, customer_id, {_TS} AS order_ts, ingested_at FROM order_feed)
WHERE order_ts > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 30 DAY
  AND order_ts <= TIMESTAMPTZ '2025-07-01 00:00:00+00'"""

ORDERS_PAGE_SQL = f"""
SELECT order_id, customer_id, {_TS} AS order_ts, ingested_at, source_file FROM order_feed
ORDER BY order_ts DESC NULLS LAST, order_id ASC NULLS LAST, ingested_at DESC, source_file ASC LIMIT 20"""

TOP_CUSTOMERS_SQL = f"""
WITH c AS (SELECT customer_id, count(order_id) AS order_count FROM order_feed GROUP BY 1
           ORDER BY order_count DESC, customer_id ASC NULLS FIRST LIMIT 10)
SELECT c.customer_id, l.first_name, l.last_name, c.order_count
FROM c LEFT JOIN ({SQL_LATEST_CUSTOMERS}) l ON l.customer_id = c.customer_id"""

ENRICH_ORDERS_CUSTOMERS_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date, o.ingested_at, l.first_name, l.last_name, l.email
FROM order_feed o LEFT JOIN ({SQL_LATEST_CUSTOMERS}) l ON l.customer_id = o.customer_id"""

LANDING_SCHEMA_DRIFT_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, count({c}) AS non_null_values, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND try_strptime({c}, '%Y-%m-%d %H:%M:%S%z') IS NULL) AS failed_casts "
    f"FROM order_feed GROUP BY source_file" for c in ORDER_DATE_COLUMNS)

INSERT_IF_ABSENT_SQL = f"""
WITH t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
             ORDER BY ingested_at DESC, source_file DESC NULLS LAST{ORDER_TIES}) rn FROM order_feed
             WHERE order_id IS NOT NULL AND ingested_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') WHERE rn = 1),
i AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
             ORDER BY ingested_at DESC, source_file DESC NULLS LAST{ORDER_TIES}) rn FROM order_feed
             WHERE order_id IS NOT NULL AND ingested_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00') WHERE rn = 1)
SELECT * FROM t UNION ALL SELECT * FROM i WHERE order_id NOT IN (SELECT order_id FROM t)"""
