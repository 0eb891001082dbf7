"""Active customers of any period, answered from stored daily summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.plans.retail import SQL_ORDER_TS, order_time
from lakeforge.session import new_work_path, read_table
from lakeforge.sources.loads import current_path, full_load, read_current

# Base-2 logarithm of a sketch's registers: a standard error of about 0.6 %
# for at most 32 KB a day.
PRECISION = 15
WINDOWS = (1, 7, 30)


def customer_days(order_feed: DataFrame) -> DataFrame:
    """The UTC day and customer of every order that has both."""
    return (order_feed.where("customer_id is not null").select(F.to_date(order_time()).alias("day"), "customer_id")
            .where("day is not null"))


def add_activity(order_feed: DataFrame, store: str) -> DataFrame:
    """Merge orders into the stored summaries, one sketch of customers per
    day, and return them.  Orders may be late or repeated: adding one again
    changes nothing."""
    spark = order_feed.sparkSession
    # hashed, as a sketch leaves out empty texts
    daily = customer_days(order_feed).groupBy("day").agg(F.hll_sketch_agg(F.xxhash64("customer_id"), PRECISION).alias("customers"))
    if current_path(spark, store):
        daily = daily.unionByName(read_current(spark, store)).groupBy("day").agg(F.hll_union_agg("customers").alias("customers"))
    full_load(daily, store)
    return read_current(spark, store)


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row: about how many different customers ordered from ``first`` to ``last``."""
    union = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return summaries.where(F.col("day").between(first, last)).agg(F.coalesce(union, F.lit(0)).alias("customers"))


def active_customers(summaries: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Per day with orders and window length: about how many different
    customers ordered in the window that ends with the day.  Work grows with
    the calendar, not with the orders."""
    lengths = F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days")
    reached = F.explode(F.sequence("day", F.date_add("day", F.col("window_days") - 1))).alias("day")
    return (summaries.select("day", "customers", lengths).select(reached, "window_days", "customers")
            .join(summaries.select("day"), "day", "left_semi").groupBy("day", "window_days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("active_customers")))


def exact_active_customers(order_feed: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """The same counts, exact, from the orders.

    A customer is active from each order day until the window has passed or
    the next order day comes, so these spans never overlap; a running sum of
    their starts and ends over the calendar counts each customer once.
    """
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    spans = (customer_days(order_feed).distinct().select("day", following.alias("next"))
             .select("day", "next", F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days")))
    end = F.least(F.date_add("day", F.col("window_days")), "next")
    steps = F.explode(F.array(F.struct("day", F.lit(1).alias("change"), F.lit(1).alias("start")),
                              F.struct(end.alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("start"))))
    daily = (spans.select("window_days", steps.alias("s")).groupBy("window_days", "s.day")
             .agg(F.sum("s.change").alias("change"), F.max("s.start").alias("start")))
    total = F.sum("change").over(Window.partitionBy("window_days").orderBy("day"))
    return daily.withColumn("customers", total).where("start = 1").select("day", "window_days", "customers")


def active_customers_job(spark: SparkSession, root: str, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Daily summaries stored, active customers answered from them, and the
    largest error against exact counts written beside the table."""
    orders, out = read_table(spark, root, "order_feed"), new_work_path(spark, "active_customers")
    active_customers(add_activity(orders, f"{out}/daily_summaries"), windows).write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    error = F.max(F.abs(F.col("active_customers") / F.col("customers") - 1)).alias("largest_error")
    (table.join(exact_active_customers(orders, windows), ["day", "window_days"]).groupBy("window_days").agg(error)
     .write.parquet(f"{out}/largest_error"))
    return table


# Exact counts, which the estimates are compared with (DuckDB).
ACTIVE_CUSTOMERS_SQL = f"""
WITH a AS (SELECT DISTINCT ({SQL_ORDER_TS.format(c='order_date')} AT TIME ZONE 'UTC')::DATE AS day, customer_id
           FROM order_feed WHERE customer_id IS NOT NULL),
d AS (SELECT DISTINCT day, w.window_days FROM a, (VALUES {', '.join(f'({w})' for w in WINDOWS)}) w(window_days) WHERE day IS NOT NULL)
SELECT d.day, d.window_days, count(DISTINCT a.customer_id) AS customers
FROM d JOIN a ON a.day <= d.day AND a.day > d.day - d.window_days::INTEGER GROUP BY 1, 2"""
