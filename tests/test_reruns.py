"""Repeated, retried and empty runs of loads, streams and layout jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lakeforge.functions import wal
from lakeforge.operators.layout import compact
from lakeforge.plans import cdc, history, order_trail
from lakeforge.streaming import counts


def _rows(spark, *numbers):
    return spark.createDataFrame([(n, dt.datetime(2024, 1, n)) for n in numbers], "n int, at timestamp")


def test_long_values_decode_and_keys_agree(spark):
    text = "table public.orders: INSERT: note[text]:'it''s order_id[text]:''X'' {}' order_id[text]:'O1'".format("v" * 300_000)
    row = spark.createDataFrame([("0/1", 1, text)], "lsn string, xid long, data string")
    assert cdc.parse_wal_events(row).first()["order_id"] == "O1" == cdc.decode_wal_rows(row).first()["order_id"]
    assert row.select(F.length(wal.field_text("data", "note"))).first()[0] > 300_000


def test_latest_state_ignores_a_half_written_batch(spark, tmp_path):
    frame = spark.createDataFrame([("a", 1)], "k string, n bigint")
    counts.write_complete(f"{tmp_path}/t")(frame, 0)
    os.makedirs(f"{tmp_path}/t/batch=1")
    assert counts.latest_state(spark, f"{tmp_path}/t", "k string, n bigint").collect() == frame.collect()


def test_compact_keeps_partitions_in_few_files(spark, tmp_path):
    data = spark.range(2000).withColumn("p", (F.col("id") % 10).cast("int"))
    data.repartition(5).write.partitionBy("p").parquet(f"{tmp_path}/s")
    out = compact(spark, f"{tmp_path}/s", f"{tmp_path}/d", partition_cols=["p"])
    assert out.count() == 2000 and len(out.inputFiles()) <= 20


def test_feed_propagation_resumes_and_rests(spark, root, tmp_path):
    first = cdc.customer_feed_propagation_job(spark, root, target=f"{tmp_path}/t")
    listed = sorted(os.listdir(f"{tmp_path}/t"))
    again = cdc.customer_feed_propagation_job(spark, root, target=f"{tmp_path}/t")
    assert sorted(os.listdir(f"{tmp_path}/t")) == listed and first.exceptAll(again).isEmpty()


def test_revenue_at_latest_rates(spark):
    day = dt.date(2024, 5, 1)
    orders = spark.createDataFrame([("O1",), ("O1",), ("O2",)], "order_id string")
    lines = spark.createDataFrame([("O1", 1, "P", 2, 10.0), ("O1", 1, "P", 2, 10.0), ("O2", 1, "P", 0, 5.0), ("O9", 1, "P", 1, 9.0)],
                                  "order_id string, line_no int, product_id string, quantity int, unit_price double")
    lines = lines.withColumn("unit_price", F.col("unit_price").cast("decimal(12,2)"))
    rates = spark.createDataFrame([(day, "USD", 0.5), (dt.date(2024, 4, 1), "USD", 0.1)],
                                  "rate_date date, target_currency string, exchange_rate double")
    found = {r["currency"]: (float(r["revenue_inr"]), r["rate_date"], r["revenue"])
             for r in history.revenue_at_latest_rates(orders, lines, rates).collect()}
    assert found == {"INR": (20.0, None, 20.0), "USD": (20.0, day, 10.0), "EUR": (20.0, None, None)}


def test_audit_trail_of_repeated_and_odd_log_rows_shuffles_each_side_once(spark):
    # made-up orders and log rows
    texts = ", ".join(f"{c} string" for c in (*cdc.ORDER_COLUMNS, "source_file"))
    feed = spark.createDataFrame([("O1", "C1", *[None] * 6, "Web", "f1", 1), ("O1", "C0", *[None] * 6, "Web", "f0", 0),
                                  (None, "C9", *[None] * 6, "Web", "f1", 1)], f"{texts}, ingested_at int")
    change = "table public.orders: {}: order_id[text]:{} customer_id[text]:'{}' order_channel[text]:'Web'"
    log = [("0/2", 2, change.format("UPDATE", "'O1'", "C2")), ("0/10", 3, "table public.orders: DELETE: order_id[text]:'O1'"),
           ("0/3", 2, change.format("UPDATE", "'O1'", "C2")), ("0/4", 2, change.format("INSERT", "'O2'", "C3")),
           ("0/5", 2, change.format("UPDATE", "null", "C4")), ("0/6", 2, "table public.orders: DELETE: (no-tuple-data)"),
           (None, 2, change.format("UPDATE", "'O1'", "C5")), ("0/7", 2, None)]
    trail = order_trail.order_audit_trail(feed, spark.createDataFrame(log * 2, "lsn string, xid long, data string"))
    assert {tuple(r) for r in trail.collect()} == {
        ("O1", "0/2", 2, "UPDATE", "customer_id", "C1", "C2"), ("O1", "0/10", 3, "DELETE", "customer_id", "C2", None),
        ("O1", "0/10", 3, "DELETE", "order_channel", "Web", None), ("O2", "0/4", 2, "INSERT", "customer_id", None, "C3"),
        ("O2", "0/4", 2, "INSERT", "order_channel", None, "Web")}
    assert trail.count() == 5
    plan = trail.select("*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
