"""Active customers from stored daily summaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import activity
from lakeforge.session import read_table
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_are_within_five_percent(spark, scale):
    root = data_root(scale)
    con = duck(root)
    exact = activity.exact_active_customers(read_table(spark, root, "order_feed"))
    assert_same_rows(exact, con, activity.ACTIVE_CUSTOMERS_SQL)
    want = {(day, n): count for day, n, count in con.execute(activity.ACTIVE_CUSTOMERS_SQL).fetchall()}
    found = {(r["day"], r["window_days"]): r["active_customers"] for r in activity.active_customers_job(spark, root).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_late_and_repeated_orders_in_several_loads(spark, tmp_path):
    rows = [("a", "01-01-2024"), ("b", "01-01-2024"), ("", "03-01-2024"), ("a", "03-01-2024"), (None, "03-01-2024"), ("c", "bad"),
            ("a", "20-01-2024"), ("c", "02-01-2024"), ("b", "01-01-2024")]
    orders = spark.createDataFrame(rows, "customer_id string, order_date string")
    whole = activity.active_customers(activity.add_activity(orders, str(tmp_path / "whole")))
    for part in (rows[5:], rows[:5], rows[3:7]):
        stored = activity.add_activity(spark.createDataFrame(part, orders.schema), str(tmp_path / "parts"))
    assert sorted(activity.active_customers(stored).collect()) == sorted(whole.collect())
    days = {(r["day"].day, r["window_days"]): r["active_customers"] for r in whole.collect()}
    assert days == {(1, 1): 2, (1, 7): 2, (1, 30): 2, (2, 1): 1, (2, 7): 3, (2, 30): 3, (3, 1): 2, (3, 7): 4, (3, 30): 4,
                    (20, 1): 1, (20, 7): 1, (20, 30): 4}
    assert activity.customers_between(stored, dt.date(2024, 1, 2), dt.date(2024, 1, 3)).first()[0] == 3
    assert activity.active_customers(stored.where(F.lit(False))).count() == 0
