"""Operators on small hand-made tables: laws, odd rows and brute-force
comparisons."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from lakeforge.operators import changes as ch
from lakeforge.operators import quality, relational
from lakeforge.operators.scd import point_in_time_join
from lakeforge.plans.history import customer_scd2, scd2_apply

CDF = "customer_id string, email string, phone_number string, city string, loyalty_tier string, " \
      "_change_type string, _commit_version bigint, _commit_timestamp timestamp"
VALUES = ("email", "phone_number", "city", "loyalty_tier")


def t(day):
    return dt.datetime(2024, 1, day)


def test_latest_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, None), ("a", 2, "y"), (None, 5, "n1"), (None, 7, "n2")],
                               "k string, ts int, f string")
    out = {r["k"]: (r["ts"], r["f"]) for r in relational.latest_per_key(df, "k", ["ts", "f"]).collect()}
    assert out == {"a": (2, "y"), None: (7, "n2")}


def test_snapshot_diff_bags(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "b")], "id int, v string")
    new = spark.createDataFrame([(1, None), (3, "c")], "id int, v string")
    got = sorted((r["id"], r["v"], r["diff"]) for r in relational.snapshot_diff(old, new).collect())
    assert got == [(1, None, "removed"), (1, None, "unchanged"), (2, "b", "removed"), (3, "c", "added")]


def test_lookup_join_broadcasts_small_side(spark):
    fact = spark.range(1000).withColumn("k", F.col("id") % 3)
    dim = spark.createDataFrame([(0, "zero"), (1, "one")], "k long, name string")
    joined = relational.lookup_join(fact, dim, "k")
    joined.collect()  # the sizes measured on the way decide the final plan
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert joined.filter("name IS NULL").count() == 333 + 1 - 1


def test_first_failure_order(spark):
    df = spark.createDataFrame([(None, 1), (5, None), (5, 1)], "a int, b int")
    rules = [("A_NULL", F.col("a").isNull()), ("B_NULL", F.col("b").isNull()), ("A_BIG", F.col("a") > 3)]
    tagged = quality.tag_first_failure(df, rules)
    assert [r["_dq_issue"] for r in tagged.collect()] == ["A_NULL", "B_NULL", "A_BIG"]
    clean, rejected = quality.split_quarantine(tagged, dt.datetime(2025, 1, 1))
    assert clean.count() + rejected.count() == df.count()


def test_expect_fail_raises_before_write(spark, tmp_path):
    df = spark.createDataFrame([(1,), (None,)], "id int")
    rules = [("valid_id", F.col("id").isNotNull(), "fail")]
    with pytest.raises(quality.ExpectationFailed, match="valid_id: 1"):
        quality.expect_fail(df, rules)
    with pytest.raises(quality.ExpectationFailed, match="min_rows"):
        quality.expect_fail(df.limit(0), rules)
    assert quality.expect_fail(df.filter("id IS NOT NULL"), rules).count() == 1


def test_expectations_observed_in_one_pass(spark, tmp_path):
    df = spark.createDataFrame([(1, "x"), (None, "y"), (3, None)], "id int, ch string")
    rules = [("valid_id", F.col("id").isNotNull(), "drop"), ("has_ch", F.col("ch").isNotNull(), "warn")]
    guarded, obs = quality.apply_expectations(df, rules)
    guarded.write.parquet(str(tmp_path / "g"))
    assert quality.expectation_report(obs, rules) == [("valid_id", "drop", 3, 1), ("has_ch", "warn", 3, 1)]
    assert spark.read.parquet(str(tmp_path / "g")).count() == 2


def test_duplicate_audit_counts_null_key_once(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), (None, 3)], "id string, v int")
    rows = {r["scope"]: tuple(r)[1:] for r in quality.duplicate_audit(df, "id").collect()}
    assert rows["row"] == (4, 3, 1, 0)
    assert rows["id"] == (4, 2, 2, 2)


def test_upsert_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    src = spark.createDataFrame([("b", 2), ("b", 3)], "k string, v int")
    with pytest.raises(ch.DuplicateKeyError):
        ch.upsert(target, src, "k")


def test_upsert_null_key_never_matches(spark):
    target = spark.createDataFrame([(None, 1), ("a", 1)], "k string, v int")
    src = spark.createDataFrame([(None, 2), ("a", 2)], "k string, v int")
    got = sorted((r["k"] or "", r["v"]) for r in ch.upsert(target, src, "k").collect())
    assert got == [("", 1), ("", 2), ("a", 2)]
    again = sorted((r["k"] or "", r["v"]) for r in ch.upsert(target, src, "k", null_safe=True).collect())
    assert again == [("", 2), ("a", 2)]


def _random_cdf(spark, seed=3, keys=12, versions=15):
    rng = random.Random(seed)
    state, rows = {}, []
    for v in range(1, versions + 1):
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(days=v)
        for k in rng.sample(range(keys), 4):
            cid = f"C{k}"
            img = (f"{cid}@x.test", f"+91-{rng.randint(0, 9)}", rng.choice(["Pune", None]), rng.choice(["Gold", "Blue"]))
            if cid not in state:
                rows.append((cid, *img, "insert", v, ts))
                state[cid] = img
            elif rng.random() < 0.2:
                rows.append((cid, *state.pop(cid), "delete", v, ts))
            else:
                rows.append((cid, *state[cid], "update_preimage", v, ts))
                rows.append((cid, *img, "update_postimage", v, ts))
                state[cid] = img
    return spark.createDataFrame(rows, CDF)


def _state(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_change_feed_laws(spark):
    cdf = _random_cdf(spark)
    old = ch.as_of_version(cdf, "customer_id", VALUES, 6)
    new = ch.as_of_version(cdf, "customer_id", VALUES, 15)
    feed = ch.derive_change_feed(old, new, "customer_id", VALUES, 16, dt.datetime(2025, 1, 1))
    rebuilt, mark = ch.propagate_changes(old, feed, "customer_id", VALUES, 15)
    assert mark == 16 and _state(rebuilt) == _state(new)
    # propagation from any mark equals time travel to the new mark
    for last in (-1, 3, 9):
        start = ch.as_of_version(cdf, "customer_id", VALUES, last)
        got, m = ch.propagate_changes(start, cdf, "customer_id", VALUES, last)
        assert _state(got) == _state(ch.as_of_version(cdf, "customer_id", VALUES, m))
    # restore brings version 4 back as version 16
    restored = cdf.unionByName(ch.restore_version(cdf, "customer_id", VALUES, 4, dt.datetime(2025, 1, 1)))
    assert _state(ch.as_of_version(restored, "customer_id", VALUES, 16)) == _state(
        ch.as_of_version(cdf, "customer_id", VALUES, 4))
    # pruning keeps every version at or after the baseline readable
    pruned = ch.prune_history(cdf, "customer_id", VALUES, dt.datetime(2024, 1, 9))
    for v in (8, 11, 15):
        assert _state(ch.as_of_version(pruned, "customer_id", VALUES, v)) == _state(
            ch.as_of_version(cdf, "customer_id", VALUES, v))


def test_apply_changes_independent_of_batches(spark):
    base = spark.createDataFrame([("a", "x", None, None, None)], "id string, v string, op string, hi long, lo long")
    ev = spark.createDataFrame([("a", "y", "UPDATE", 1, 5), ("b", "z", "INSERT", 1, 6), ("a", None, "DELETE", 2, 0),
                                ("c", "w", "UPDATE", 0, 9)], "id string, v string, op string, hi long, lo long")
    once = _state(ch.apply_changes(base, ev, "id", ["hi", "lo"], "op").select("id", "v", "op"))
    step = ch.apply_changes(base, ev.filter("hi < 2"), "id", ["hi", "lo"], "op")
    twice = _state(ch.apply_changes(step.withColumn("hi", F.lit(None).cast("long")).withColumn(
        "lo", F.lit(None).cast("long")), ev.filter("hi >= 2"), "id", ["hi", "lo"], "op").select("id", "v", "op"))
    assert once == twice == [("b", "z", "INSERT"), ("c", "w", "UPDATE")]


def _rows(spark, data):
    return spark.createDataFrame(data, "customer_id string, email string, phone_number string, "
                                       "ingested_at timestamp, source_file string, registration_date string")


def test_scd2_laws_and_incremental(spark):
    # made-up customer rows for the test
    rows = [("c1", "a@x.test", "1", t(2), "f1", "2023-05-01"), ("c1", "a@x.test", "1", t(3), "f2", "2023-05-01"),
            ("c1", "b@x.test", "1", t(5), "f3", "2023-05-01"), ("c1", "c@x.test", "1", dt.datetime(2024, 1, 5, 9), "f4",
                                                                 "2023-05-01"),
            ("c1", "c@x.test", None, t(9), "f5", "2023-05-01"), ("c2", "z@x.test", "2", t(4), "f1", "bad-date")]
    full = customer_scd2(_rows(spark, rows))
    versions = sorted(((r["customer_id"], r["email"], r["phone_number"], r["effective_start_date"],
                        r["effective_end_date"], r["is_current"]) for r in full.collect()),
                      key=lambda r: (r[0], r[3]))
    assert versions == [
        ("c1", "a@x.test", "1", dt.date(2023, 5, 1), dt.date(2024, 1, 5), False),
        ("c1", "c@x.test", "1", dt.date(2024, 1, 5), dt.date(2024, 1, 9), False),
        ("c1", "c@x.test", None, dt.date(2024, 1, 9), None, True),
        ("c2", "z@x.test", "2", dt.date(2024, 1, 4), None, True)]
    first = customer_scd2(_rows(spark, rows[:3]))
    incremental = scd2_apply(first, _rows(spark, rows[3:]))
    assert _state(incremental.select(*full.columns)) == _state(full)
    replayed = scd2_apply(incremental, _rows(spark, rows[3:]))
    assert _state(replayed.select(*full.columns)) == _state(full)


def test_point_in_time_join_half_open(spark):
    dim = spark.createDataFrame([("c1", "sk1", dt.date(2024, 1, 1), dt.date(2024, 2, 1)),
                                 ("c1", "sk2", dt.date(2024, 2, 1), None)],
                                "customer_id string, customer_sk string, effective_start_date date, "
                                "effective_end_date date")
    facts = spark.createDataFrame([("o1", "c1", dt.date(2023, 12, 31)), ("o2", "c1", dt.date(2024, 1, 31)),
                                   ("o3", "c1", dt.date(2024, 2, 1)), ("o4", None, dt.date(2024, 2, 1))],
                                  "order_id string, customer_id string, order_day date")
    got = sorted((r["order_id"], r["customer_sk"]) for r in
                 point_in_time_join(facts, dim, "customer_id", "order_day", ["customer_sk"]).collect())
    assert got == [("o1", None), ("o2", "sk1"), ("o3", "sk2"), ("o4", None)]


def test_split_by_key_adds_partitions_with_rows(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.range(1000).select((F.col("id") % 300).alias("k"), "id")
    assert relational.split_by_key(rows, "k").rdd.getNumPartitions() == least
    split = relational.split_by_key(rows, "k", rows=30)
    assert split.rdd.getNumPartitions() == 34 and split.count() == 1000
    assert split.select("k", F.spark_partition_id()).distinct().count() == 300
