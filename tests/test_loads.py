"""Load patterns, file round trips and streaming on small hand-made rows:
reruns, failures between steps, and what the plans push down."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeforge.operators.layout import cluster_by, compact, file_stats
from lakeforge.streaming import counts

ROWS = "id string, note string, ts timestamp, amount double"


def sample(spark):
    # made-up rows for the test: empty text, quotes, commas, newlines, Unicode, nulls
    return spark.createDataFrame([
        ("1", "", dt.datetime(2024, 1, 1, 0, 0, 0, 123456), 1.5),
        ("2", 'say "hi", then\nleave', dt.datetime(2024, 6, 1, 12, 0, 0, 1), None),
        ("3", None, None, 0.0),
        ("4", "  padded  ", dt.datetime(2025, 2, 3), 10.0),
        ("4", "  padded  ", dt.datetime(2025, 2, 3), 10.0),
        ("5", "naïve café – ok", dt.datetime(2025, 3, 3), 2.0)], ROWS).withColumn(
        "amount", F.col("amount").cast("decimal(12,2)"))


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_compact_and_cluster_keep_rows(spark, tmp_path):
    df = spark.range(2000).select(F.col("id").cast("string").alias("a"), (F.col("id") % 97).alias("b"))
    df.repartition(50).write.parquet(str(tmp_path / "small"))
    out = compact(spark, str(tmp_path / "small"), str(tmp_path / "big"), target_mb=1)
    assert bag(out) == bag(df)
    assert len([f for f in os.listdir(tmp_path / "big") if f.endswith(".parquet")]) == 1
    cluster_by(df, ["a", "b"], 4, str(tmp_path / "z"))
    assert bag(spark.read.parquet(str(tmp_path / "z"))) == bag(df)
    stats = file_stats(spark, str(tmp_path / "z"), ["b"], {"b": (0, 10)})
    assert stats.agg(F.sum("rows")).first()[0] == 2000


def _evolving_landing(spark, landing):
    spark.createDataFrame([("1", "a")], "id string, v string").write.mode("append").parquet(landing)


def test_compact_one_partition_keeps_others(spark, tmp_path):
    df = spark.range(600).select(F.col("id"), (F.col("id") % 3).alias("p"))
    df.repartition(30).write.partitionBy("p").parquet(str(tmp_path / "src"))
    out = compact(spark, str(tmp_path / "src"), str(tmp_path / "dst"), target_mb=1, where="p = 1",
                  partition_cols=["p"])
    assert bag(out.select("id", "p")) == bag(df)
    written = [d for d in os.listdir(tmp_path / "dst") if d.startswith("p=")]
    assert written == ["p=1"]
    assert len([f for f in os.listdir(tmp_path / "dst" / "p=1") if f.endswith(".parquet")]) == 1


def test_sized_write_caps_rows_per_file(spark, tmp_path):
    from lakeforge.operators.layout import sized_write
    import pyarrow.parquet as pq
    sized_write(spark.range(1000), str(tmp_path / "s"), target_mb=1, max_records_per_file=100)
    counts = [pq.ParquetFile(os.path.join(tmp_path / "s", f)).metadata.num_rows
              for f in os.listdir(tmp_path / "s") if f.endswith(".parquet")]
    assert sum(counts) == 1000 and max(counts) <= 100


def test_zorder_narrows_file_ranges_and_appends_batches(spark, tmp_path):
    df = spark.range(20000).select((F.rand(1) * 1000).cast("int").alias("a"), (F.rand(2) * 1000).cast("int").alias("b"))
    df.repartition(8).write.parquet(str(tmp_path / "plain"))
    cluster_by(df, ["a", "b"], 8, str(tmp_path / "z"))

    def mean_span(path, col):
        st = file_stats(spark, path, [col])
        return st.agg(F.avg(F.col(f"max_{col}") - F.col(f"min_{col}"))).first()[0]

    for col in ("a", "b"):
        assert mean_span(str(tmp_path / "z"), col) < 0.8 * mean_span(str(tmp_path / "plain"), col)
    batch = df.limit(100).withColumn("c", F.lit("new"))
    cluster_by(batch, ["a", "b"], 2, str(tmp_path / "z"), mode="append")
    merged = spark.read.option("mergeSchema", "true").parquet(str(tmp_path / "z"))
    assert merged.count() == 20100 and merged.filter("c = 'new'").count() == 100
