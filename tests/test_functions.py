"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeforge.functions import dates, text, wal


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_repair_email(spark):
    # made-up addresses for the test
    assert one(spark, text.repair_email("v"), "Ann Lee 7@Example.com") == "annlee7@example.com"
    assert one(spark, text.repair_email("v"), "sam.d'cruz@example.com") == "sam.cruz@example.com"
    assert one(spark, text.repair_email("v"), "  Raj.D’Souza@Mail.Example ") == "raj.souza@mail.example"
    assert one(spark, text.repair_email("v"), "pat.o'neil@example.com") == "pat.o'neil@example.com"
    assert one(spark, text.repair_email("v"), None) is None


def test_email_validity(spark):
    assert one(spark, text.is_valid_email("v"), "a.b+c@x-y.co") is True
    assert one(spark, text.is_valid_email("v"), "renée@example.org") is False
    assert one(spark, text.is_valid_email("v"), "a@@b.com") is False
    assert one(spark, text.is_valid_email("v"), "a@b.c") is False
    assert one(spark, text.is_valid_email("v"), None) is None


def test_format_phone(spark):
    s = "v bigint"
    assert one(spark, text.format_phone("v"), 910000000001, s) == "+91-0000000001"
    assert one(spark, text.format_phone("v"), 5550000001, s) == "5550000001"
    assert one(spark, text.format_phone("v"), 81234567890, s) == "81234567890"
    assert one(spark, text.format_phone("v"), None, s) is None


def test_full_name_and_blank(spark):
    df = spark.createDataFrame([(" Ann ", None), (None, None), ("", "Lee")], "f string, l string")
    assert [r[0] for r in df.select(text.full_name("f", "l")).collect()] == ["Ann", "", " Lee"]
    assert [r[0] for r in df.select(text.is_blank("f")).collect()] == [False, True, True]


def test_mask(spark):
    assert one(spark, text.mask_all_but_last("v"), "919876543210") == "XXXXXXXX3210"
    assert one(spark, text.mask_all_but_last("v"), "123") == "123"
    assert one(spark, text.mask_all_but_last("v"), None) is None


def test_order_time_formats(spark):
    got = [r[0] for r in spark.createDataFrame(
        [("2024-03-05 10:00:00+05:30",), ("05-03-2024 04:30",), ("05-03-2024",), ("2024/03/05",), (None,),
         ("05-03-2024 04:30 extra",)], "v string").select(dates.parse_timestamp("v")).collect()]
    assert got[0] == dt.datetime(2024, 3, 5, 4, 30)
    assert got[1] == dt.datetime(2024, 3, 5, 4, 30)
    assert got[2] == dt.datetime(2024, 3, 5, 0, 0)
    assert got[3:] == [None, None, None]


def test_strict_date_and_age(spark):
    df = spark.createDataFrame([("2001-01-01", "2019-01-01"), ("01/01/2001", "2019-01-01"), ("2001-1-1", None)],
                               "b string, r string")
    out = df.select(dates.strict_date("b").alias("b"), dates.age_years(dates.strict_date("b"),
                                                                       dates.strict_date("r")).alias("a")).collect()
    assert out[0]["b"] == dt.date(2001, 1, 1) and out[0]["a"] == 17  # not calendar age
    assert out[1]["b"] is None and out[1]["a"] is None
    assert out[2]["b"] is None


def test_within_last(spark):
    now = dt.datetime(2025, 7, 1)
    df = spark.createDataFrame([(dt.datetime(2025, 6, 24),), (dt.datetime(2025, 6, 24, 0, 0, 1),),
                                (dt.datetime(2025, 7, 1),), (dt.datetime(2025, 7, 1, 0, 0, 1),)], "t timestamp")
    assert [r[0] for r in df.select(dates.within_last("t", "7 days", now)).collect()] == [False, True, True, False]


def test_wal_fields(spark):
    # made-up change rows for the test: doubled quotes, spaces in type names, null, bare numbers
    rows = [("table public.orders: UPDATE: order_id[character varying]:'OR-''7' "
             "order_date[timestamp with time zone]:'2024-03-05 14:22:10+00' qty[integer]:5 note[text]:null",),
            ("table public.orders: DELETE: order_id[character varying]:'OR-8'",),
            ("BEGIN 42",)]
    df = spark.createDataFrame(rows, "data string")
    names, values = wal.field_arrays("data")
    out = df.select(wal.operation().alias("op"), names.alias("n"), values.alias("v")).select(
        "op", wal.unquote(wal.raw_from_arrays(F.col("n"), F.col("v"), "order_id")).alias("id"),
        wal.to_wal_timestamp(wal.unquote(wal.raw_from_arrays(F.col("n"), F.col("v"), "order_date"))).alias("ts"),
        wal.unquote(wal.raw_from_arrays(F.col("n"), F.col("v"), "qty")).alias("qty"),
        wal.unquote(wal.raw_from_arrays(F.col("n"), F.col("v"), "note")).alias("note")).collect()
    assert (out[0]["op"], out[0]["id"], out[0]["qty"], out[0]["note"]) == ("UPDATE", "OR-'7", "5", None)
    assert out[0]["ts"] == dt.datetime(2024, 3, 5, 14, 22, 10)
    assert (out[1]["op"], out[1]["id"], out[1]["ts"]) == ("DELETE", "OR-8", None)
    assert (out[2]["op"], out[2]["id"]) == (None, None)


def test_lsn_order(spark):
    df = spark.createDataFrame([("A/FF",), ("9/FFFFFFFF",), ("10/0",)], "lsn string")
    ordered = [r[0] for r in df.orderBy(wal.lsn_number("lsn")).collect()]
    assert ordered == ["9/FFFFFFFF", "A/FF", "10/0"]
