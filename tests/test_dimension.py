"""The stored customer dimension equals a full rebuild, whatever the batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lakeforge.plans.dimension import LANDED, compare_versions, read_dimension, update_dimension
from lakeforge.plans.history import customer_scd2
from lakeforge.session import new_work_path

SCHEMA = "customer_id string, email string, phone_number string, ingested_at timestamp, source_file string, registration_date string"


def rows_of(seed):
    """Rows with changes on the same day, changes back and forth, ties, nulls and copies."""
    pick = random.Random(seed)
    rows = [(f"c{pick.randrange(6)}", pick.choice(["a@x.test", "b@x.test", None]), pick.choice([None, "1"]),
             dt.datetime(2024, 3, pick.randrange(1, 9), pick.randrange(3)), pick.choice(["f1", "f2"]),
             pick.choice(["2024-01-01", "2024-03-04", "unknown"])) for _ in range(60)]
    return rows + rows[:10]


def state(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_order_and_replay_equals_a_rebuild(spark, seed):
    rows = rows_of(seed)
    whole = state(customer_scd2(spark.createDataFrame(rows, SCHEMA)))
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    path = new_work_path(spark, "dimension")
    batches = [shuffled[:15], shuffled[15:40], shuffled[40:]]
    for batch in batches:
        assert update_dimension(spark, path, spark.createDataFrame(batch, SCHEMA), buckets=4) > 0
    assert state(read_dimension(spark, path)) == whole
    for batch in batches:
        assert update_dimension(spark, path, spark.createDataFrame(batch, SCHEMA), buckets=4) == 0
    assert state(read_dimension(spark, path)) == whole


def test_only_touched_buckets_are_rewritten(spark):
    path = new_work_path(spark, "dimension")
    rows = [(f"c{i}", "a@x.test", None, dt.datetime(2024, 1, 1), "f", "2024-01-01") for i in range(50)]
    assert update_dimension(spark, path, spark.createDataFrame(rows, SCHEMA), buckets=8) == 8
    stored = read_dimension(spark, path)
    before = spark.createDataFrame(stored.collect(), stored.schema)
    late = spark.createDataFrame([("c7", "b@x.test", None, dt.datetime(2024, 2, 1), "f", "2024-01-01")], SCHEMA)
    assert update_dimension(spark, path, late.select(*LANDED), buckets=8) == 1
    changes = compare_versions(before, read_dimension(spark, path)).groupBy("change").count().collect()
    assert {r["change"]: r["count"] for r in changes} == {"kept": 49, "updated": 1, "opened": 1}
