"""Delivery counts per sales channel, kept current while orders change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.text import normalize_label
from lakeforge.plans.cdc import ORDERS_WAL_TO_SILVER_SQL, order_changes
from lakeforge.streaming.counts import latest_state, write_complete

BOARD = "channel string, orders long, open long, delivered long, late long"


def _placed(changes: DataFrame, hi: Column, lo: Column, exists: Column) -> DataFrame:
    """Where an order counts after a change, behind the change's log position."""
    due, actual = F.col("expected_delivery_date"), F.col("actual_delivery_date")
    place = F.struct(hi.alias("hi"), lo.alias("lo"), exists.alias("exists"), normalize_label("order_channel").alias("channel"),
                     actual.isNotNull().alias("delivered"), F.coalesce(actual > due, F.lit(False)).alias("late"))
    return changes.where("order_id is not null").select("order_id", place.alias("place"))


def _board(orders: DataFrame) -> DataFrame:
    return orders.where("last.exists").groupBy("last.channel").agg(
        F.count("*").alias("orders"), F.count_if(~F.col("last.delivered")).alias("open"),
        F.count_if("last.delivered").alias("delivered"), F.count_if("last.late").alias("late"))


def run_order_board(spark: SparkSession, snapshot: str, log: str, out: str, max_files: int = 1000) -> DataFrame:
    """Bring the board up to date with all log files not yet read, and return
    it: per channel with a current order its orders, the open, delivered and
    late ones.

    ``snapshot`` holds order rows as of before the log (``order_snapshot``),
    ``log`` the write-ahead log's rows; both are folders of Parquet files.
    The checkpoint's state keeps the last change of every order by log
    position, so late, repeated and unordered log rows change nothing, and a
    restart reads new files only.  Each batch counts the board from that state.
    """
    def files(folder: str) -> DataFrame:
        schema = spark.read.parquet(folder).schema
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(folder)

    before = F.lit(-1).cast("long")
    changes = _placed(files(snapshot), before, before, F.lit(True)).unionByName(
        _placed(order_changes(files(log)), F.col("__hi"), F.col("__lo"), F.col("_cdc_op") != "DELETE"))
    write = write_complete(f"{out}/board")
    query = (changes.groupBy("order_id").agg(F.max("place").alias("last")).writeStream.outputMode("complete")
             .foreachBatch(lambda orders, batch: write(_board(orders), batch))
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_state(spark, f"{out}/board", BOARD)


# The board computed at once from all current orders (DuckDB).
ORDER_BOARD_SQL = f"""
SELECT upper(trim(order_channel)) AS channel, count(*) AS orders, count(*) - count(actual_delivery_date) AS open,
       count(actual_delivery_date) AS delivered, count(*) FILTER (WHERE actual_delivery_date > expected_delivery_date) AS late
FROM ({ORDERS_WAL_TO_SILVER_SQL}) GROUP BY 1"""
