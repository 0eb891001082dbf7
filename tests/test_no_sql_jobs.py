"""Jobs without reference SQL, checked against brute-force computations
over the same files."""

from __future__ import annotations

import glob
import os

import duckdb
import pyarrow.parquet as pq

from lakeforge.plans import layout, orders
from lakeforge.session import local_path, read_table, shared_dir


def test_file_stats_match_parquet_metadata(spark, root):
    got = {os.path.basename(local_path(r["file_path"])): (r["rows"], r["bytes"], r["min_product_id"], r["max_product_id"])
           for r in layout.file_stats_job(spark, root).collect()}
    path = os.path.join(root, "order_lines.parquet")
    table = pq.read_table(path, columns=["product_id"]).column("product_id").to_pylist()
    values = [v for v in table if v is not None]
    assert got == {"order_lines.parquet": (len(table), os.path.getsize(path), min(values), max(values))}


def test_partition_profile_matches_brute_force(spark, root):
    got = {r["candidate"]: (r["distinct_values"], r["max_rows"], r["min_rows"], round(r["avg_rows"], 9),
                            round(r["skew"], 9), r["below_floor"]) for r in layout.partition_profile_job(spark, root).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(root, "order_feed.parquet")
    want = {}
    for name, expr in (("order_channel", "order_channel"), ("shipping_tier_id", "shipping_tier_id"),
                       ("supplier_id", "supplier_id"), ("ingestion_date", "(ingested_at AT TIME ZONE 'UTC')::DATE")):
        n, mx, mn, total = con.execute(
            f"SELECT count(*), max(c), min(c), sum(c) FROM (SELECT {expr} AS v, count(*) AS c "
            f"FROM read_parquet('{path}') GROUP BY 1)").fetchone()
        avg = total / n
        want[name] = (n, mx, mn, round(avg, 9), round(mx / avg, 9), True)
    assert got == want


def test_failed_update_keeps_the_checked_orders(spark, root):
    feed = read_table(spark, root, "order_feed")
    broken = feed.where("order_id IS NULL").count()
    out = orders.expect_fail_orders_job(spark, root)
    assert broken and out.exceptAll(feed.where("order_id IS NOT NULL")).count() == 0
    assert out.columns == feed.columns and out.count() == feed.count() - broken
    notes = glob.glob(os.path.join(local_path(shared_dir(spark)), "work", "orders_checked-*.rejected.txt"))
    assert f"valid_order_id: {broken} violating rows" in open(sorted(notes, key=os.path.getmtime)[-1]).read()
    assert orders.expect_fail_orders_job(spark, root, min_rows=10**9).count() == 0
