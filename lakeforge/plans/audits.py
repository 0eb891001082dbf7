"""Audit of the links between the retail tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import read_table

# Child column and the parent column that its keys must be in.
RETAIL_LINKS = (
    ("order_feed.customer_id", "customer_feed.customer_id"),
    ("address_feed.customer_id", "customer_feed.customer_id"),
    ("order_lines.order_id", "order_feed.order_id"),
    ("payment_feed.order_id", "order_feed.order_id"),
    ("return_feed.order_id", "order_feed.order_id"),
    ("order_lines.product_id", "product_feed.product_id"),
    ("return_feed.product_id", "product_feed.product_id"),
    ("order_feed.supplier_id", "supplier_list.supplier_id"),
    ("product_feed.supplier_info.supplier_id", "supplier_list.supplier_id"),
    ("payment_feed.method_id", "pay_methods.method_id"),
    ("customer_feed.preferred_payment_method_id", "pay_methods.method_id"),
    ("order_feed.shipping_tier_id", "shipping_tiers.shipping_tier_id"),
)


def audit_links(tables: Mapping[str, DataFrame], links: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per link: the child's rows, those without a key, those whose
    key has no parent, and how many different keys these have.

    Keys are text and compare exactly.  Each table is read once: a row gives
    one key for every link that it is a child or parent in.  Keys of all
    links are then counted together, so a frequent key costs one row a task.
    """
    ends: dict[str, list] = {name: [] for name in tables}
    for number, pair in enumerate(links):
        for child, column in zip((True, False), pair):
            table, _, path = column.partition(".")
            ends[table].append(F.struct(F.lit(number).alias("link"), F.col(path).cast("string").alias("key"), F.lit(child).alias("child")))
    keys = reduce(DataFrame.union, [tables[t].select(F.inline(F.array(*e))) for t, e in ends.items() if e])
    counted = keys.groupBy("link", "key").agg(F.count_if("child").alias("rows"), F.count_if(~F.col("child")).alias("parents"))
    orphan = F.col("key").isNotNull() & (F.col("parents") == 0)
    found = counted.groupBy("link").agg(
        F.sum("rows").alias("child_rows"), F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_keys"),
        F.sum(F.when(orphan, F.col("rows"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"))
    spark = keys.sparkSession
    listed = spark.createDataFrame([(n, *pair) for n, pair in enumerate(links)], "link int, child string, parent string")
    return listed.join(found, "link", "left").select(
        "child", "parent", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("child_rows", "null_keys", "orphan_rows", "orphan_keys")])


def referential_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unknown keys of every link between the retail tables."""
    names = {column.partition(".")[0] for pair in RETAIL_LINKS for column in pair}
    return audit_links({name: read_table(spark, root, name) for name in sorted(names)}, RETAIL_LINKS)


# ------------------------------------------------------------ reference SQL (DuckDB)

def _link_sql(child: str, parent: str) -> str:
    (table, _, key), (above, _, its) = child.partition("."), parent.partition(".")
    missing = f"c.{key} IS NOT NULL AND c.{key} NOT IN (SELECT {its} FROM {above} WHERE {its} IS NOT NULL)"
    return (f"SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS child_rows, count(*) FILTER (WHERE c.{key} IS NULL) AS null_keys, "
            f"count(*) FILTER (WHERE {missing}) AS orphan_rows, count(DISTINCT CASE WHEN {missing} THEN c.{key} END) AS orphan_keys FROM {table} c")


REFERENTIAL_AUDIT_SQL = "\nUNION ALL ".join(_link_sql(*pair) for pair in RETAIL_LINKS)
