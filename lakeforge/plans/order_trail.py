"""Audit trail of orders: every change ever made to one of their fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.plans.cdc import (_SQL_EVENTS, _SQL_SNAPSHOT, ORDER_COLUMNS, ORDER_TIME_COLUMNS, order_events,
                                 order_snapshot)
from lakeforge.session import read_table

FIELDS = ORDER_COLUMNS[1:]


def _text(state: str, field: str) -> Column:
    value = F.col(state)[field]
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss") if field in ORDER_TIME_COLUMNS else value


def order_audit_trail(order_feed: DataFrame, wal_rows: DataFrame) -> DataFrame:
    """One row per event and field whose value the event changed, with the old
    and new value as text.

    An order's first event changes its snapshot row, each later one what the
    event before it left; a missing or deleted order has null in every field.
    Snapshot and events are each shuffled once, by order, and joined there.
    """
    image = F.struct(*FIELDS)
    before = order_snapshot(order_feed).select("order_id", image.alias("snapshot"))
    events = order_events(wal_rows, by_order=True).where("lsn is not null").select(
        "order_id", "lsn", "xid", F.col("_cdc_op").alias("operation"), "__hi", "__lo",
        F.when(F.col("_cdc_op") != "DELETE", image).alias("new"))
    in_order = Window.partitionBy("order_id").orderBy(F.col("__hi").asc_nulls_first(), F.col("__lo").asc_nulls_first())
    states = (events.withColumns({"place": F.row_number().over(in_order), "old": F.lag("new").over(in_order)})
              .join(before, "order_id", "left")
              .withColumn("old", F.when(F.col("place") == 1, F.col("snapshot")).otherwise(F.col("old"))))
    changes = F.array(*[
        F.when(~F.col("old")[f].eqNullSafe(F.col("new")[f]),
               F.struct(F.lit(f).alias("field"), _text("old", f).alias("old_value"), _text("new", f).alias("new_value")))
        for f in FIELDS])
    # not a filter, which Spark would move below the shuffle, where it decodes every row once more
    changes = F.when(F.col("order_id").isNotNull(), F.array_compact(changes))
    return (states.select("order_id", "lsn", "xid", "operation", F.explode(changes).alias("c"))
            .select("order_id", "lsn", "xid", "operation", "c.*"))


def order_audit_trail_job(spark: SparkSession, root: str) -> DataFrame:
    """Every change to a field of an order, from the snapshot and the log."""
    return order_audit_trail(read_table(spark, root, "order_feed"), read_table(spark, root, "order_wal"))


# ------------------------------------------------------------ reference SQL (DuckDB)

def _sql_changes(field: str) -> str:
    text = f"strftime({{}} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')" if field in ORDER_TIME_COLUMNS else "{}"
    return (f"SELECT order_id, lsn, xid, operation, '{field}' AS field, {text.format(f'old_{field}')} AS old_value, "
            f"{text.format(f'new_{field}')} AS new_value FROM s WHERE old_{field} IS DISTINCT FROM new_{field}")


ORDER_AUDIT_TRAIL_SQL = f"""
WITH u AS (SELECT *, NULL AS lsn, NULL AS xid, NULL AS operation, NULL::UBIGINT AS hi, NULL::UBIGINT AS lo FROM ({_SQL_SNAPSHOT})
           UNION ALL SELECT {', '.join(ORDER_COLUMNS)}, lsn, xid, _cdc_op, hi, lo FROM ({_SQL_EVENTS}) WHERE order_id IS NOT NULL),
n AS (SELECT order_id, lsn, xid, operation, hi, lo,
      {', '.join(f"CASE WHEN operation IS DISTINCT FROM 'DELETE' THEN {f} END AS new_{f}" for f in FIELDS)} FROM u),
a AS (SELECT *, {', '.join(f'lag(new_{f}) OVER w AS old_{f}' for f in FIELDS)} FROM n
      WINDOW w AS (PARTITION BY order_id ORDER BY hi NULLS FIRST, lo NULLS FIRST)),
s AS (SELECT * FROM a WHERE lsn IS NOT NULL)
{' UNION ALL '.join(map(_sql_changes, FIELDS))}"""
