"""Shared views of the retail landing tables: current orders, sold lines,
order revenue, newest product and customer rows, newest address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.dates import parse_timestamp
from lakeforge.operators.relational import latest_per_key, split_by_key

MONEY = "decimal(28,2)"


def order_time(col: str = "order_date"):
    """Order instant from drifting order date text."""
    return parse_timestamp(col)


def current_orders(order_feed: DataFrame, *columns: str) -> DataFrame:
    """One row per non-null order id: the newest landing (greatest
    ``ingested_at``, then greatest ``source_file``), with ``order_ts``.  With
    ``columns``, only these are read beside the id; they hold ``order_date``
    if ``order_ts`` is wanted."""
    if columns:
        order_feed = order_feed.select("order_id", *columns, "ingested_at", "source_file")
    cur = latest_per_key(order_feed.filter(F.col("order_id").isNotNull()), "order_id",
                         ["ingested_at", "source_file"])
    return cur.withColumn("order_ts", order_time()) if "order_date" in cur.columns else cur


def sold_lines(order_lines: DataFrame, need_product: bool = False, by_order: bool = False) -> DataFrame:
    """Distinct order lines with a positive quantity and a price.  With
    ``by_order`` they are shuffled once, by order id, so that joining or
    grouping them by order needs no further shuffle."""
    lines = split_by_key(order_lines, "order_id") if by_order else order_lines
    lines = lines.distinct().filter((F.col("quantity") > 0) & F.col("unit_price").isNotNull())
    if need_product:
        lines = lines.filter(F.col("product_id").isNotNull())
    return lines


def line_value():
    return F.col("quantity") * F.col("unit_price")


def order_revenue(order_lines: DataFrame) -> DataFrame:
    """Number and revenue of the sold lines of each order id."""
    return (sold_lines(order_lines, by_order=True).groupBy("order_id")
            .agg(F.count("*").alias("lines"), F.sum(line_value()).cast(MONEY).alias("revenue")))


def latest_products(product_feed: DataFrame) -> DataFrame:
    """Newest row per product id (null ids are one group): greatest
    ``updated_at``, then greatest price (nulls lowest), then name."""
    return latest_per_key(product_feed, "product_id",
                          ["updated_at", F.col("list_price").desc_nulls_last(),
                           F.col("product_name").desc_nulls_last()])


def latest_customers(customer_feed: DataFrame) -> DataFrame:
    """Newest row per non-null customer id (``ingested_at``, ``source_file``)."""
    return latest_per_key(customer_feed.filter(F.col("customer_id").isNotNull()), "customer_id",
                          ["ingested_at", "source_file"])


def latest_addresses(address_feed: DataFrame) -> DataFrame:
    """Newest address per non-null customer id (``updated_at``, ``address_id``)."""
    return latest_per_key(address_feed.filter(F.col("customer_id").isNotNull()), "customer_id",
                          ["updated_at", "address_id"])


# DuckDB text shared by the reference SQL of the retail jobs.


def sql_ties(*cols: str) -> str:
    """Tie-break ORDER BY items matching :func:`latest_per_key`."""
    return "".join(f", {c} DESC NULLS LAST" for c in cols)


ORDER_TIES = sql_ties("customer_id", "order_date", "shipping_date", "expected_delivery_date", "actual_delivery_date",
                      "shipping_tier_id", "supplier_id", "order_channel")
CUSTOMER_TIES = sql_ties("first_name", "last_name", "email", "phone_number", "date_of_birth", "registration_date",
                         "preferred_payment_method_id")
PRODUCT_TIES = sql_ties("product_name", "category", "brand", "specs", "tags", "supplier_info", "list_price")
ADDRESS_TIES = sql_ties("address_line1", "city", "state", "country")
SQL_ORDER_TS = ("coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S%z'), "
                "timezone('UTC', try_strptime({c}, '%d-%m-%Y %H:%M')), "
                "timezone('UTC', try_strptime({c}, '%d-%m-%Y')))")

SQL_CURRENT_ORDERS = f"""
SELECT * EXCLUDE (rn), {SQL_ORDER_TS.format(c='order_date')} AS order_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC NULLS LAST,
                                source_file DESC NULLS LAST{ORDER_TIES}) AS rn
  FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1"""

SQL_SOLD_LINES = """
SELECT DISTINCT * FROM order_lines WHERE quantity > 0 AND unit_price IS NOT NULL"""

SQL_LATEST_PRODUCTS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST,
         list_price DESC NULLS LAST, product_name DESC NULLS LAST{PRODUCT_TIES}) AS rn FROM product_feed) WHERE rn = 1"""

SQL_LATEST_CUSTOMERS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC NULLS LAST,
         source_file DESC NULLS LAST{CUSTOMER_TIES}) AS rn FROM customer_feed WHERE customer_id IS NOT NULL) WHERE rn = 1"""
