"""Gold business marts over the retail landing tables.

Each mart aggregates the large side before any join, so hot keys (a product
on a tenth of all lines, a customer with a twentieth of all orders) are
reduced by partial aggregation before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.functions.text import normalize_label
from lakeforge.operators.relational import lookup_join
from lakeforge.plans.retail import (ADDRESS_TIES, MONEY, SQL_CURRENT_ORDERS, SQL_LATEST_PRODUCTS, SQL_SOLD_LINES,
                                    current_orders, latest_addresses, latest_products, line_value,
                                    order_revenue, sold_lines)
from lakeforge.session import read_table, shared_dir


def _t(spark, root, name):
    return read_table(spark, root, name)


# ------------------------------------------------------------ monthly sales

def monthly_sales(order_feed: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders and revenue per UTC month of order time."""
    orders = current_orders(order_feed, "order_date").filter(F.col("order_ts").isNotNull()).select("order_id", "order_ts")
    rev = order_revenue(order_lines)
    per_order = orders.join(rev, "order_id", "left")
    return (per_order.groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")))


def monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per UTC month."""
    return monthly_sales(_t(spark, root, "order_feed"), _t(spark, root, "order_lines"))


# ------------------------------------------------------------ category revenue

def category_revenue(order_feed, order_lines, product_feed, month=None) -> DataFrame:
    """Monthly revenue by normalized product category.

    Lines meet their order (shuffle on order id, not skewed), are summed per
    (month, product) with a map-side partial aggregate, and only that small
    result meets the newest product rows.
    """
    orders = (current_orders(order_feed, "order_date").filter(F.col("order_ts").isNotNull())
              .select("order_id", F.trunc(F.to_date("order_ts"), "month").alias("month")))
    if month is not None:
        orders = orders.filter(F.col("month") == F.trunc(F.lit(month).cast("date"), "month"))
    per_product = (sold_lines(order_lines, by_order=True).join(orders, "order_id")
                   .groupBy("month", "product_id")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_value()).alias("revenue")))
    cats = latest_products(product_feed).select("product_id", normalize_label("category").alias("category"))
    return (per_product.join(cats, "product_id").groupBy("month", "category")
            .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").cast(MONEY).alias("revenue")))


def category_revenue_job(spark: SparkSession, root: str, month=None) -> DataFrame:
    """Revenue and counted lines per month and product category."""
    return category_revenue(_t(spark, root, "order_feed"), _t(spark, root, "order_lines"),
                            _t(spark, root, "product_feed"), month)


# ------------------------------------------------------------ returns

def product_return_rate(order_lines: DataFrame, return_feed: DataFrame) -> DataFrame:
    """Sold and returned lines per product, return rate and refunds."""
    sold = (sold_lines(order_lines, need_product=True).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("sold_lines")))
    returned = (return_feed.distinct().filter(F.col("product_id").isNotNull()).groupBy("product_id")
                .agg(F.count(F.lit(1)).alias("returned_lines"), F.sum("refund_amount").alias("refund_total")))
    both = sold.join(returned, "product_id", "full")
    sold_n = F.coalesce("sold_lines", F.lit(0)).cast("bigint")
    ret_n = F.coalesce("returned_lines", F.lit(0)).cast("bigint")
    return both.select(
        "product_id", sold_n.alias("sold_lines"), ret_n.alias("returned_lines"),
        F.when(sold_n > 0, ret_n.cast("double") / sold_n.cast("double")).alias("return_rate"),
        F.coalesce(F.col("refund_total"), F.lit(0)).cast("decimal(24,2)").alias("refund_total"))


def product_return_rate_job(spark: SparkSession, root: str) -> DataFrame:
    """Sold and returned lines, return rate and refunds per product."""
    return product_return_rate(_t(spark, root, "order_lines"), _t(spark, root, "return_feed"))


def high_return_suppliers(order_lines, return_feed, product_feed, supplier_list, min_rate: float = 0.1):
    """Suppliers of products whose return rate reaches ``min_rate``."""
    flagged = product_return_rate(order_lines, return_feed).filter(F.col("return_rate") >= min_rate)
    suppliers = (latest_products(product_feed)
                 .select("product_id", F.col("supplier_info.supplier_id").alias("supplier_id"))
                 .filter(F.col("supplier_id").isNotNull()))
    per_supplier = (flagged.join(suppliers, "product_id").groupBy("supplier_id")
                    .agg(F.count(F.lit(1)).alias("flagged_products"),
                         F.max("return_rate").alias("max_return_rate")))
    names = supplier_list.select("supplier_id", "supplier_name")
    return (lookup_join(per_supplier, names, "supplier_id")
            .select("supplier_id", "supplier_name", "flagged_products", "max_return_rate"))


def high_return_suppliers_job(spark: SparkSession, root: str, min_rate: float = 0.1) -> DataFrame:
    """Suppliers of products whose return rate reaches a threshold."""
    return high_return_suppliers(_t(spark, root, "order_lines"), _t(spark, root, "return_feed"),
                                 _t(spark, root, "product_feed"), _t(spark, root, "supplier_list"), min_rate)


# ------------------------------------------------------------ best sellers

def best_sellers(order_lines: DataFrame, product_feed: DataFrame, k: int = 10) -> DataFrame:
    """Top k products by units, then revenue, then id; names joined to the
    k winners only (a semi-join prunes the product scan first)."""
    per_product = (sold_lines(order_lines, need_product=True).groupBy("product_id")
                   .agg(F.sum("quantity").cast("bigint").alias("units"),
                        F.sum(line_value()).cast(MONEY).alias("revenue")))
    # distributed top-k (per-partition heaps, then one merge), then ranks on k rows
    top = per_product.orderBy(F.col("units").desc(), F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    top = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("units").desc(), F.col("revenue").desc(), F.col("product_id").asc())))
    shared_dir(order_lines.sparkSession)
    top = top.checkpoint()  # k rows, computed once and used twice below
    names = latest_products(product_feed.join(F.broadcast(top.select("product_id")), "product_id", "left_semi"))
    return (top.join(names.select("product_id", "product_name"), "product_id", "left")
            .select(F.col("rank").cast("int"), "product_id", "product_name", "units", "revenue"))


def best_sellers_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top k products by units and revenue."""
    return best_sellers(_t(spark, root, "order_lines"), _t(spark, root, "product_feed"), k)


# ------------------------------------------------------------ location

def location_revenue(order_feed, order_lines, address_feed) -> DataFrame:
    """Orders and revenue by the customer's newest address (state, city).

    Orders are first summed per customer, so the customer-to-address join
    sees one row per customer however many orders a customer placed.
    """
    orders = current_orders(order_feed, "customer_id").select("order_id", "customer_id")
    per_order = orders.join(order_revenue(order_lines).drop("lines"), "order_id", "left")
    per_customer = (per_order.groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")))
    addr = latest_addresses(address_feed).select("customer_id", "state",
                                                 normalize_label("city").alias("city"))
    return (per_customer.join(addr, "customer_id", "left").groupBy("state", "city")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")))


def location_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue by the customer's newest state and city."""
    return location_revenue(_t(spark, root, "order_feed"), _t(spark, root, "order_lines"),
                            _t(spark, root, "address_feed"))


# ------------------------------------------------------------ suppliers

def supplier_contribution(order_lines, product_feed, supplier_list) -> DataFrame:
    """Revenue per supplier and its share of the total.

    Lines are summed per product before meeting the product rows; the share
    divides by a total of one row.
    """
    per_product = (sold_lines(order_lines, need_product=True).groupBy("product_id")
                   .agg(F.sum(line_value()).alias("revenue")))
    suppliers = (latest_products(product_feed)
                 .select("product_id", F.col("supplier_info.supplier_id").alias("supplier_id"))
                 .filter(F.col("supplier_id").isNotNull()))
    per_supplier = (per_product.join(suppliers, "product_id").groupBy("supplier_id")
                    .agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    total = per_supplier.agg(F.sum(F.col("revenue").cast("double")).alias("total"))
    share = F.col("revenue").cast("double") / F.col("total")
    named = lookup_join(per_supplier.crossJoin(F.broadcast(total)), supplier_list.select("supplier_id", "supplier_name"), "supplier_id")
    return named.select("supplier_id", "supplier_name", "revenue", share.alias("share"))


def supplier_contribution_job(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per supplier and its share of the total."""
    return supplier_contribution(_t(spark, root, "order_lines"), _t(spark, root, "product_feed"),
                                 _t(spark, root, "supplier_list"))


# ------------------------------------------------------------ payments

def payment_summary(payment_feed: DataFrame, pay_methods: DataFrame) -> DataFrame:
    """Successful, failed and other payments and collected amount per method."""
    status = normalize_label("status")
    per_method = (payment_feed.distinct().groupBy("method_id").agg(
        F.count_if(status == "SUCCESS").alias("successful"),
        F.count_if(status == "FAILED").alias("failed"),
        F.count_if(F.coalesce(~status.isin("SUCCESS", "FAILED"), F.lit(True))).alias("other"),
        F.coalesce(F.sum(F.when(status == "SUCCESS", F.col("amount"))), F.lit(0))
        .cast("decimal(24,2)").alias("success_amount")))
    named = lookup_join(per_method, pay_methods.select("method_id", "method_name"), "method_id")
    return named.select("method_id", "method_name", "successful", "failed", "other", "success_amount")


def payment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Successful, failed and other payments and collected amount per method."""
    return payment_summary(_t(spark, root, "payment_feed"), _t(spark, root, "pay_methods"))


def payment_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows per status exactly as stored."""
    return _t(spark, root, "payment_feed").groupBy("status").agg(F.count(F.lit(1)).alias("rows"))


def payment_column_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment count, amount range and mean, and payment time range."""
    p = _t(spark, root, "payment_feed")
    return p.agg(F.count(F.lit(1)).alias("rows"), F.min("amount").alias("min_amount"),
                 F.max("amount").alias("max_amount"), F.avg(F.col("amount").cast("double")).alias("avg_amount"),
                 F.min("paid_at").alias("first_paid_at"), F.max("paid_at").alias("last_paid_at"))


# ------------------------------------------------------------ payment reconciliation

def payment_order_reconciliation(order_feed, order_lines, payment_feed) -> DataFrame:
    """Per current order: value of its sold lines, successfully paid amount,
    their difference and a status (match, underpaid, overpaid, unpaid).

    Both sides are summed per order before the join, so a customer or
    product hot spot never reaches the join.
    """
    orders = order_feed.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    status = normalize_label("status")
    paid = (payment_feed.distinct().filter((status == "SUCCESS") & F.col("amount").isNotNull())
            .groupBy("order_id").agg(F.sum("amount").alias("paid")))
    joined = orders.join(order_revenue(order_lines).drop("lines"), "order_id", "left").join(paid, "order_id", "left")
    total = F.coalesce("revenue", F.lit(0)).cast(MONEY)
    paid_total = F.coalesce("paid", F.lit(0)).cast(MONEY)
    out = joined.select("order_id", total.alias("order_total"), paid_total.alias("paid_total"))
    diff = (F.col("paid_total") - F.col("order_total")).cast(MONEY)
    state = (F.when((F.col("paid_total") == 0) & (F.col("order_total") > 0), "unpaid")
             .when(diff == 0, "match").when(diff < 0, "underpaid").otherwise("overpaid"))
    return out.withColumn("difference", diff).withColumn("status", state)


def payment_order_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Per order: line value against paid amount, with difference and status."""
    return payment_order_reconciliation(_t(spark, root, "order_feed"), _t(spark, root, "order_lines"),
                                        _t(spark, root, "payment_feed"))


# ------------------------------------------------------------ delivery performance

def delivery_performance(order_feed: DataFrame) -> DataFrame:
    """Per normalized shipping tier: orders, delivered, on time (delivered
    no later than expected), late, undelivered, mean days to delivery."""
    from lakeforge.functions.dates import parse_timestamp
    o = current_orders(order_feed, "order_date", "expected_delivery_date", "actual_delivery_date", "shipping_tier_id").select(
        normalize_label("shipping_tier_id").alias("shipping_tier"), "order_ts",
        parse_timestamp("expected_delivery_date").alias("expected"),
        parse_timestamp("actual_delivery_date").alias("actual"))
    days = (F.unix_seconds("actual") - F.unix_seconds("order_ts")) / F.lit(86400.0)
    return o.groupBy("shipping_tier").agg(
        F.count(F.lit(1)).alias("orders"), F.count("actual").alias("delivered"),
        F.count_if(F.col("actual") <= F.col("expected")).alias("on_time"),
        F.count_if(F.col("actual") > F.col("expected")).alias("late"),
        F.count_if(F.col("actual").isNull()).alias("undelivered"),
        F.avg(days).alias("avg_delivery_days"))


def delivery_performance_job(spark: SparkSession, root: str) -> DataFrame:
    """Per shipping tier: delivered, on-time, late and undelivered orders and days to deliver."""
    return delivery_performance(_t(spark, root, "order_feed"))


# ------------------------------------------------------------ table counts

LANDING_TABLES = ("customer_feed", "address_feed", "product_feed", "order_feed", "order_lines",
                  "payment_feed", "return_feed", "order_wal", "customer_cdf", "fx_rates",
                  "supplier_list", "pay_methods")


def table_counts(tables: dict) -> DataFrame:
    """Row count per table: one global count each, unioned."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every landing table."""
    return table_counts({name: _t(spark, root, name) for name in LANDING_TABLES})


# ------------------------------------------------------------ reference SQL (DuckDB)

MONTHLY_SALES_SQL = """
WITH o AS ({cur}), l AS ({sold}),
rev AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM l GROUP BY order_id)
SELECT date_trunc('month', o.order_ts AT TIME ZONE 'UTC')::DATE AS month, count(*) AS orders,
       coalesce(sum(rev.revenue), 0)::DECIMAL(28,2) AS revenue
FROM o LEFT JOIN rev USING (order_id) WHERE o.order_ts IS NOT NULL GROUP BY 1
""".format(cur=SQL_CURRENT_ORDERS, sold=SQL_SOLD_LINES)

CATEGORY_REVENUE_SQL = """
WITH o AS ({cur}), l AS ({sold}), p AS ({prod})
SELECT date_trunc('month', o.order_ts AT TIME ZONE 'UTC')::DATE AS month, upper(trim(p.category)) AS category,
       count(*) AS lines, sum(l.quantity * l.unit_price)::DECIMAL(28,2) AS revenue
FROM l JOIN o ON l.order_id = o.order_id JOIN p ON l.product_id = p.product_id
WHERE o.order_ts IS NOT NULL GROUP BY 1, 2
""".format(cur=SQL_CURRENT_ORDERS, sold=SQL_SOLD_LINES, prod=SQL_LATEST_PRODUCTS)

PRODUCT_RETURN_RATE_SQL = """
WITH s AS (SELECT product_id, count(*) AS sold_lines FROM ({sold}) WHERE product_id IS NOT NULL GROUP BY 1),
r AS (SELECT product_id, count(*) AS returned_lines, sum(refund_amount) AS refund_total
      FROM (SELECT DISTINCT * FROM return_feed) WHERE product_id IS NOT NULL GROUP BY 1)
SELECT coalesce(s.product_id, r.product_id) AS product_id, coalesce(sold_lines, 0) AS sold_lines,
       coalesce(returned_lines, 0) AS returned_lines,
       CASE WHEN coalesce(sold_lines, 0) > 0 THEN coalesce(returned_lines, 0)::DOUBLE / sold_lines END AS return_rate,
       coalesce(refund_total, 0)::DECIMAL(24,2) AS refund_total
FROM s FULL JOIN r ON s.product_id = r.product_id
""".format(sold=SQL_SOLD_LINES)

HIGH_RETURN_SUPPLIERS_SQL = """
WITH rr AS ({rate}), p AS ({prod})
SELECT p.supplier_info.supplier_id AS supplier_id, any_value(sl.supplier_name) AS supplier_name,
       count(*) AS flagged_products, max(rr.return_rate) AS max_return_rate
FROM rr JOIN p ON rr.product_id = p.product_id
LEFT JOIN supplier_list sl ON sl.supplier_id = p.supplier_info.supplier_id
WHERE rr.return_rate >= 0.1 AND p.supplier_info.supplier_id IS NOT NULL GROUP BY 1
""".format(rate=PRODUCT_RETURN_RATE_SQL, prod=SQL_LATEST_PRODUCTS)

BEST_SELLERS_SQL = """
WITH a AS (SELECT product_id, sum(quantity)::BIGINT AS units, sum(quantity * unit_price)::DECIMAL(28,2) AS revenue
           FROM ({sold}) WHERE product_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY units DESC, revenue DESC, product_id) AS rank FROM a)
SELECT r.rank::INT AS rank, r.product_id, p.product_name, r.units, r.revenue
FROM r LEFT JOIN ({prod}) p ON p.product_id = r.product_id WHERE r.rank <= 10
""".format(sold=SQL_SOLD_LINES, prod=SQL_LATEST_PRODUCTS)

LOCATION_REVENUE_SQL = """
WITH o AS ({cur}), rev AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM ({sold}) GROUP BY 1),
a AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
       ORDER BY updated_at DESC NULLS LAST, address_id DESC NULLS LAST{ties}) AS rn
       FROM address_feed WHERE customer_id IS NOT NULL) WHERE rn = 1)
SELECT a.state, upper(trim(a.city)) AS city, count(*) AS orders, coalesce(sum(rev.revenue), 0)::DECIMAL(28,2) AS revenue
FROM o LEFT JOIN rev ON rev.order_id = o.order_id LEFT JOIN a ON a.customer_id = o.customer_id GROUP BY 1, 2
""".format(cur=SQL_CURRENT_ORDERS, sold=SQL_SOLD_LINES, ties=ADDRESS_TIES)

SUPPLIER_CONTRIBUTION_SQL = """
WITH p AS ({prod}),
x AS (SELECT p.supplier_info.supplier_id AS supplier_id, sum(l.quantity * l.unit_price) AS revenue
      FROM ({sold}) l JOIN p ON l.product_id = p.product_id
      WHERE p.supplier_info.supplier_id IS NOT NULL GROUP BY 1)
SELECT x.supplier_id, sl.supplier_name, x.revenue::DECIMAL(28,2) AS revenue,
       x.revenue::DOUBLE / sum(x.revenue::DOUBLE) OVER () AS share
FROM x LEFT JOIN supplier_list sl ON sl.supplier_id = x.supplier_id
""".format(sold=SQL_SOLD_LINES, prod=SQL_LATEST_PRODUCTS)

PAYMENT_SUMMARY_SQL = """
SELECT p.method_id, m.method_name,
  count(*) FILTER (WHERE upper(trim(status)) = 'SUCCESS') AS successful,
  count(*) FILTER (WHERE upper(trim(status)) = 'FAILED') AS failed,
  count(*) FILTER (WHERE status IS NULL OR upper(trim(status)) NOT IN ('SUCCESS', 'FAILED')) AS other,
  coalesce(sum(amount) FILTER (WHERE upper(trim(status)) = 'SUCCESS'), 0)::DECIMAL(24,2) AS success_amount
FROM (SELECT DISTINCT * FROM payment_feed) p LEFT JOIN pay_methods m ON m.method_id = p.method_id
GROUP BY p.method_id, m.method_name
"""

PAYMENT_STATUS_COUNTS_SQL = "SELECT status, count(*) AS rows FROM payment_feed GROUP BY status"

PAYMENT_COLUMN_SUMMARY_SQL = """
SELECT count(*) AS rows, min(amount) AS min_amount, max(amount) AS max_amount,
       avg(amount::DOUBLE) AS avg_amount, min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at
FROM payment_feed
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in LANDING_TABLES)

PAYMENT_ORDER_RECONCILIATION_SQL = """
WITH o AS (SELECT order_id FROM ({cur})),
r AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM ({sold}) GROUP BY 1),
p AS (SELECT order_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment_feed)
      WHERE upper(trim(status)) = 'SUCCESS' AND amount IS NOT NULL GROUP BY 1),
j AS (SELECT o.order_id, coalesce(r.revenue, 0)::DECIMAL(28,2) AS order_total,
             coalesce(p.paid, 0)::DECIMAL(28,2) AS paid_total
      FROM o LEFT JOIN r ON r.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id)
SELECT *, (paid_total - order_total)::DECIMAL(28,2) AS difference,
       CASE WHEN paid_total = 0 AND order_total > 0 THEN 'unpaid' WHEN paid_total = order_total THEN 'match'
            WHEN paid_total < order_total THEN 'underpaid' ELSE 'overpaid' END AS status
FROM j""".format(cur=SQL_CURRENT_ORDERS, sold=SQL_SOLD_LINES)


def _delivery_sql():
    from lakeforge.plans.retail import SQL_ORDER_TS
    exp, act = SQL_ORDER_TS.format(c="expected_delivery_date"), SQL_ORDER_TS.format(c="actual_delivery_date")
    return f"""
WITH o AS (SELECT upper(trim(shipping_tier_id)) AS shipping_tier, order_ts, {exp} AS expected, {act} AS actual
           FROM ({SQL_CURRENT_ORDERS}))
SELECT shipping_tier, count(*) AS orders, count(actual) AS delivered,
       count(*) FILTER (WHERE actual <= expected) AS on_time, count(*) FILTER (WHERE actual > expected) AS late,
       count(*) FILTER (WHERE actual IS NULL) AS undelivered,
       avg((epoch(actual) - epoch(order_ts)) / 86400.0) AS avg_delivery_days
FROM o GROUP BY 1"""


DELIVERY_PERFORMANCE_SQL = _delivery_sql()
