"""Gold fact tables of orders and shipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.dates import parse_timestamp, utc_month
from lakeforge.functions.text import normalize_label
from lakeforge.operators.relational import latest_per_key, split_by_key
from lakeforge.operators.scd import point_in_time_join
from lakeforge.plans.history import POINT_IN_TIME_CUSTOMER_SQL, clean_customer_rows, customer_scd2
from lakeforge.plans.retail import (MONEY, SQL_CURRENT_ORDERS, SQL_ORDER_TS, SQL_SOLD_LINES, current_orders, line_value,
                                    order_revenue, sold_lines)
from lakeforge.session import new_work_path, read_table


def by_order(rows: DataFrame, *sums) -> DataFrame:
    """Aggregates per order over the different rows of a table, which is
    shuffled once, by order."""
    return rows.repartition("order_id").distinct().groupBy("order_id").agg(*sums)


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Successfully paid amount of each order and the method of its latest
    successful payment."""
    paid = payments.where(normalize_label("status") == "SUCCESS")
    latest = F.max(F.struct("paid_at", "payment_id", "method_id"))
    return by_order(paid, F.sum("amount").alias("paid_amount"), latest.getField("method_id").alias("method_id"))


def order_facts(order_feed: DataFrame, dimension: DataFrame, order_lines: DataFrame, payments: DataFrame,
                returns: DataFrame) -> DataFrame:
    """One row per order with the keys of its dimensions and its sales,
    payment and refund amounts.

    Lines, payments and returns are each summed per order before they meet,
    so none multiplies another.  Those of unknown orders are left out.
    """
    orders = current_orders(order_feed, "customer_id", "order_date", "supplier_id", "shipping_tier_id", "order_channel").select(
        "order_id", "customer_id", F.to_date("order_ts").alias("order_day"), "supplier_id",
        normalize_label("shipping_tier_id").alias("shipping_tier_id"), normalize_label("order_channel").alias("order_channel"))
    keyed = point_in_time_join(orders, dimension, "customer_id", "order_day", ["customer_sk"])
    refunds = by_order(returns, F.sum("refund_amount").alias("refund_amount"))
    joined = (keyed.join(order_revenue(order_lines), "order_id", "left").join(paid_per_order(payments), "order_id", "left")
              .join(refunds, "order_id", "left"))

    def money(name: str, kind: str):
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    return joined.select("order_id", "order_day", "customer_sk", "supplier_id", "shipping_tier_id", "order_channel", "method_id",
                         F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), money("revenue", MONEY),
                         money("paid_amount", "decimal(24,2)"), money("refund_amount", "decimal(24,2)"))


def order_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """The gold fact table of orders, written and read back."""
    tables = {t: read_table(spark, root, t) for t in ("order_feed", "order_lines", "payment_feed", "return_feed", "customer_feed")}
    dimension = customer_scd2(clean_customer_rows(tables["customer_feed"]))
    out = new_work_path(spark, "order_facts")
    order_facts(tables["order_feed"], dimension, tables["order_lines"], tables["payment_feed"], tables["return_feed"]).write.parquet(out)
    return spark.read.parquet(out)


def product_versions(product_feed: DataFrame) -> DataFrame:
    """The versions of each product with the time span (``since``, ``until``)
    in which they are the newest.  Of rows with one time, the greatest by
    price, category and supplier counts."""
    version = F.struct("list_price", "category", F.col("supplier_info.supplier_id").alias("supplier_id"))
    after = Window.partitionBy("product_id").orderBy("since")
    return (product_feed.groupBy("product_id", F.col("updated_at").alias("since")).agg(F.max(version).alias("v"))
            .select("product_id", "since", F.lead("since").over(after).alias("until"), "v.*"))


def order_line_facts(order_lines: DataFrame, order_feed: DataFrame, dimension: DataFrame, product_feed: DataFrame) -> DataFrame:
    """One row per sold line of a known order, with the customer and product
    versions valid when it was ordered, its revenue and its discount from the
    list price.

    Lines without a product version keep nulls.  Each line meets only its own
    product's few versions; adaptive execution splits a frequent product.
    """
    orders = current_orders(order_feed, "customer_id", "order_date").select(
        "order_id", "customer_id", "order_ts", F.to_date("order_ts").alias("order_day"))
    keyed = point_in_time_join(orders, dimension, "customer_id", "order_day", ["customer_sk"]).drop("customer_id")
    lines = sold_lines(order_lines, by_order=True).join(keyed, "order_id").alias("l")
    valid = ((F.col("l.product_id") == F.col("p.product_id")) & (F.col("since") <= F.col("order_ts"))
             & (F.col("until").isNull() | (F.col("order_ts") < F.col("until"))))
    discount = F.col("quantity") * (F.col("list_price") - F.col("unit_price"))
    return lines.join(product_versions(product_feed).alias("p"), valid, "left").select(
        "order_id", "line_no", "l.product_id", "order_day", "customer_sk", normalize_label("category").alias("category"),
        "supplier_id", "quantity", "unit_price", "list_price", line_value().cast("decimal(24,2)").alias("revenue"),
        discount.cast("decimal(24,2)").alias("discount"))


def order_line_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """The gold fact table of sold lines, written and read back."""
    dimension = customer_scd2(clean_customer_rows(read_table(spark, root, "customer_feed")))
    out = new_work_path(spark, "order_line_facts")
    order_line_facts(read_table(spark, root, "order_lines"), read_table(spark, root, "order_feed"), dimension,
                     read_table(spark, root, "product_feed")).write.parquet(out)
    return spark.read.parquet(out)


def refund_tracking(returns: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Refunds of each returned product of an order against what it was sold
    for.  Returns and lines are summed before they meet, so neither
    multiplies the other."""
    keys = ["order_id", "product_id"]
    refunds = split_by_key(returns, *keys).distinct().groupBy(*keys).agg(
        F.count("*").alias("returns"), F.max("return_date").alias("last_return"),
        F.coalesce(F.sum("refund_amount"), F.lit(0)).cast("decimal(24,2)").alias("refund_amount"))
    sold = sold_lines(split_by_key(order_lines, *keys)).groupBy(*keys).agg(F.sum(line_value()).cast(MONEY).alias("sold_amount"))
    refund, sale = F.col("refund_amount"), F.col("sold_amount")
    status = (F.when(sale.isNull(), "not_sold").when(refund <= 0, "unrefunded").when(refund < sale, "partial")
              .when(refund == sale, "full").otherwise("excess"))
    return refunds.join(sold, keys, "left").select(*keys, "returns", "last_return", "sold_amount", "refund_amount", status.alias("status"))


def refund_tracking_job(spark: SparkSession, root: str) -> DataFrame:
    """Refunded against sold amount per order and product."""
    return refund_tracking(read_table(spark, root, "return_feed"), read_table(spark, root, "order_lines"))


def shipping_cost_by_tier(order_feed: DataFrame, tiers: DataFrame) -> DataFrame:
    """Orders, shipping cost and delivery performance per month and tier.

    Orders without a month or tier are groups of their own; tiers missing in
    ``tiers`` have neither name nor cost."""
    orders = current_orders(order_feed, "order_date", "expected_delivery_date", "actual_delivery_date", "shipping_tier_id").select(
        utc_month("order_ts").alias("month"), normalize_label("shipping_tier_id").alias("tier_id"), "order_ts",
        parse_timestamp("expected_delivery_date").alias("due"), parse_timestamp("actual_delivery_date").alias("actual"))
    days = (F.unix_micros("actual") - F.unix_micros("order_ts")) / F.lit(86_400_000_000)
    sums = orders.groupBy("month", "tier_id").agg(
        F.count("*").alias("orders"), F.count("actual").alias("delivered"), F.count_if(F.col("actual") <= F.col("due")).alias("on_time"),
        F.count_if(F.col("actual") > F.col("due")).alias("late"), F.avg(days).alias("mean_delivery_days"))
    named = tiers.select(F.col("shipping_tier_id").alias("tier_id"), "tier_name", "cost_per_order")
    return sums.join(named, "tier_id", "left").select(
        "month", "tier_id", "tier_name", "orders", (F.col("orders") * F.col("cost_per_order")).cast("decimal(24,2)").alias("shipping_cost"),
        "delivered", "on_time", "late", "mean_delivery_days")


def shipping_cost_by_tier_job(spark: SparkSession, root: str) -> DataFrame:
    """Shipping cost and delivery performance per tier and month."""
    return shipping_cost_by_tier(read_table(spark, root, "order_feed"), read_table(spark, root, "shipping_tiers"))


# ------------------------------------------------------------ reference SQL (DuckDB)

_DUE, _ACTUAL = (SQL_ORDER_TS.format(c=c) for c in ("expected_delivery_date", "actual_delivery_date"))

SHIPPING_COST_BY_TIER_SQL = f"""
WITH o AS (SELECT date_trunc('month', order_ts AT TIME ZONE 'UTC')::DATE AS month, upper(trim(shipping_tier_id)) AS tier_id, order_ts,
           {_DUE} AS due, {_ACTUAL} AS actual FROM ({SQL_CURRENT_ORDERS})),
s AS (SELECT month, tier_id, count(*) AS orders, count(actual) AS delivered, count(*) FILTER (WHERE actual <= due) AS on_time,
      count(*) FILTER (WHERE actual > due) AS late, avg((epoch_us(actual) - epoch_us(order_ts)) / 86400000000.0) AS mean_delivery_days
      FROM o GROUP BY 1, 2)
SELECT month, tier_id, tier_name, orders, (orders * cost_per_order)::DECIMAL(24,2) AS shipping_cost, delivered, on_time, late,
       mean_delivery_days FROM s LEFT JOIN shipping_tiers t ON t.shipping_tier_id = s.tier_id"""

ORDER_FACTS_SQL = f"""
WITH o AS (SELECT * FROM ({SQL_CURRENT_ORDERS})), k AS ({POINT_IN_TIME_CUSTOMER_SQL}),
l AS (SELECT order_id, count(*) AS lines, sum(quantity * unit_price) AS revenue FROM ({SQL_SOLD_LINES}) GROUP BY 1),
p AS (SELECT order_id, sum(amount) AS paid, arg_max(coalesce(method_id, ''), (paid_at, payment_id, coalesce(method_id, ''))) AS method_id
      FROM (SELECT DISTINCT * FROM payment_feed WHERE upper(trim(status)) = 'SUCCESS') GROUP BY 1),
r AS (SELECT order_id, sum(refund_amount) AS refund FROM (SELECT DISTINCT * FROM return_feed) GROUP BY 1)
SELECT o.order_id, k.order_day, k.customer_sk, o.supplier_id, upper(trim(o.shipping_tier_id)) AS shipping_tier_id,
       upper(trim(o.order_channel)) AS order_channel, nullif(p.method_id, '') AS method_id, coalesce(l.lines, 0) AS lines,
       coalesce(l.revenue, 0)::DECIMAL(28,2) AS revenue, coalesce(p.paid, 0)::DECIMAL(24,2) AS paid_amount,
       coalesce(r.refund, 0)::DECIMAL(24,2) AS refund_amount
FROM o JOIN k ON k.order_id = o.order_id LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id
LEFT JOIN r ON r.order_id = o.order_id"""

ORDER_LINE_FACTS_SQL = f"""
WITH o AS (SELECT order_id, order_ts FROM ({SQL_CURRENT_ORDERS})), k AS ({POINT_IN_TIME_CUSTOMER_SQL}),
l AS (SELECT l.*, k.order_day, k.customer_sk, o.order_ts, row_number() OVER () AS line
      FROM ({SQL_SOLD_LINES}) l JOIN k ON k.order_id = l.order_id JOIN o ON o.order_id = l.order_id),
v AS (SELECT l.*, p.category, p.list_price, p.supplier_info.supplier_id AS supplier_id,
      row_number() OVER (PARTITION BY line ORDER BY p.updated_at DESC NULLS LAST, p.list_price DESC NULLS LAST,
                         p.category DESC NULLS LAST, p.supplier_info.supplier_id DESC NULLS LAST) AS newest
      FROM l LEFT JOIN product_feed p ON p.product_id = l.product_id AND p.updated_at <= l.order_ts)
SELECT order_id, line_no, product_id, order_day, customer_sk, upper(trim(category)) AS category, supplier_id, quantity, unit_price,
       list_price, (quantity * unit_price)::DECIMAL(24,2) AS revenue, (quantity * (list_price - unit_price))::DECIMAL(24,2) AS discount
FROM v WHERE newest = 1"""

REFUND_TRACKING_SQL = f"""
WITH r AS (SELECT order_id, product_id, count(*) AS returns, max(return_date) AS last_return,
           coalesce(sum(refund_amount), 0)::DECIMAL(24,2) AS refund_amount FROM (SELECT DISTINCT * FROM return_feed) GROUP BY 1, 2),
s AS (SELECT order_id, product_id, sum(quantity * unit_price)::DECIMAL(28,2) AS sold_amount FROM ({SQL_SOLD_LINES}) GROUP BY 1, 2)
SELECT r.order_id, r.product_id, returns, last_return, sold_amount, refund_amount,
       CASE WHEN sold_amount IS NULL THEN 'not_sold' WHEN refund_amount <= 0 THEN 'unrefunded' WHEN refund_amount < sold_amount THEN 'partial'
            WHEN refund_amount = sold_amount THEN 'full' ELSE 'excess' END AS status
FROM r LEFT JOIN s ON s.order_id = r.order_id AND s.product_id = r.product_id"""
