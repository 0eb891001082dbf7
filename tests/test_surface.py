"""Smaller building blocks: projections, filters, scans, paths, masking,
re-validation and the end-to-end order layers."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeforge.functions.text import is_valid_email, repair_email
from lakeforge.operators import quality, relational
from lakeforge.plans.customers import mask_pii
from lakeforge.plans.medallion import run_order_layers
from lakeforge.sources.tables import scan


def test_project_and_filters(spark):
    df = spark.createDataFrame([("Online", 1), (" online ", 2), (None, 3)], "ch string, n int")
    out = relational.project(df, ["n", ("ch2", F.upper("ch")), ("none", F.lit(None).cast("string"))])
    assert out.columns == ["n", "ch2", "none"]
    assert relational.filter_rows(df, "n IN (1, 3) AND ch IS NOT NULL").count() == 1
    assert relational.filter_text(df, "ch", "prefix", "On").count() == 1
    assert relational.filter_text(df, "ch", "regex", "(?i)online", negate=True).count() == 0
    assert relational.filter_text(df, "ch", "like", "%line%").count() == 2


def test_scan_by_path_and_view(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    scan(spark, str(tmp_path / "t"), view="three")
    assert spark.sql("SELECT count(*) FROM three").first()[0] == 3


def test_mask_policy_and_revalidate(spark):
    # made-up personal data for the test
    df = spark.createDataFrame([("A@X.test ", 919876543210, "1990-02-03", "Ann")], "email string, phone bigint, "
                                                                                 "dob string, name string")
    masked = mask_pii(df, {"email": "hash", "phone": "last4", "dob": "year", "name": "drop"}, "s")
    row = masked.first()
    assert masked.columns == ["email", "phone", "dob"]
    assert row["phone"] == "XXXXXXXX3210" and row["dob"] == 1990 and len(row["email"]) == 64
    emails = spark.createDataFrame([("Ann Lee@x.test",), ("ok@x.test",), (None,)], "email string")
    counts = quality.revalidate(emails, "email", is_valid_email, repair_email).first()
    assert (counts["invalid_before"], counts["invalid_after"]) == (1, 0)


def test_order_layers_end_to_end(spark, tmp_path):
    rows = [("o1", "c1", "2024-01-01 10:00:00+05:30", " online ", "ST-01"),
            ("o2", None, "02-01-2024", "Retail", "ST-09"),
            (None, "c2", "03-01-2024 10:00", None, None),
            ("o3", "c1", "04-01-2024", None, "st-02")]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_date string, order_channel string, "
                                     "shipping_tier_id string")
    df.write.parquet(str(tmp_path / "landing"))
    report = run_order_layers(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert report == [("valid_order_id", "drop", 4, 1), ("valid_customer", "drop", 4, 1),
                      ("has_channel", "warn", 4, 2), ("known_tier", "warn", 4, 3)]
    gold = {r["channel_clean"]: r["order_count"] for r in
            spark.read.parquet(str(tmp_path / "out" / "gold_orders_by_channel")).collect()}
    assert gold == {"ONLINE": 1, None: 1}


def test_segment_boundaries(spark):
    import datetime as dt
    from lakeforge.plans.customers import customer_segments
    d = dt.date(2025, 7, 1)
    regs = [d - dt.timedelta(days=n) for n in (89, 90, 365, 366)]
    silver = spark.createDataFrame([(r,) for r in regs], "registration_date date")
    got = {r["segment"]: r["customers"] for r in customer_segments(silver, d).groupBy("segment").agg(
        F.sum("customers").alias("customers")).collect()}
    assert got == {"New": 1, "Regular": 2, "Loyal": 1}


def test_api_pages_with_file_backed_fetch(spark):
    import json
    from lakeforge.sources.api import read_api_pages

    # made-up API answers for the test: two pages, then an empty one; one endpoint fails
    answers = {("u1", 1): (200, json.dumps({"results": [1, 2]})), ("u1", 2): (200, json.dumps({"results": [3]})),
               ("u1", 3): (200, json.dumps({"results": []})), ("u2", 1): (503, None)}

    def fetch(url, params):
        return answers.get((url, params["page"]), (404, None))

    requests = spark.createDataFrame([("r1", "u1"), ("r2", "u2")], "request_id string, url string")
    pages = sorted((r["request_id"], r["page"], r["http_status"]) for r in
                   read_api_pages(requests, fetch, retries=2).collect())
    assert pages == [("r1", 1, 200), ("r1", 2, 200), ("r1", 3, 200), ("r2", 1, 503)]
