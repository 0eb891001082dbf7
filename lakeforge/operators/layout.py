"""File-layout jobs: compaction, size-aware writes, two-column interleaved
(Z-order) clustering, per-file statistics and partition-key profiling.

Every job writes to a new location; the source is never modified.  File
sizes come from file listings (metadata only), never from reading data on
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import list_files

MB = 1024 * 1024


def input_bytes(spark: SparkSession, path: str) -> int:
    return sum(size for _, size in list_files(spark, path))


def files_for(total_bytes: int, target_mb: int) -> int:
    """Files needed so that each lands near ``target_mb``."""
    return max(1, math.ceil(total_bytes / (target_mb * MB)))


def compact(spark: SparkSession, src: str, dst: str, target_mb: int = 128, where: str | None = None,
            partition_cols: Sequence[str] = ()) -> DataFrame:
    """Rewrite small files into files near ``target_mb``.

    Whole dataset: ``ceil(input bytes / target)`` files, an even split so
    no file is far above the target.  With ``where`` (a partition filter)
    only the matching partitions are rewritten into ``dst``; the rest stay
    in their original files and the returned DataFrame reads both.
    """
    data = spark.read.parquet(src)
    chosen = data.filter(where) if where else data
    if where:
        # bytes of the files holding the chosen partitions (file metadata only)
        files = chosen.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
        part_bytes = files.distinct().agg(F.sum("s")).first()[0] or 0
    else:
        part_bytes = input_bytes(spark, src)
    n = files_for(part_bytes, target_mb)
    if partition_cols:
        # each partition gets its share of the files, at least one
        sizes = chosen.groupBy(*partition_cols).agg(F.count("*").alias("_rows"))
        total, folders = sizes.agg(F.sum("_rows"), F.count("*")).first()
        share = sizes.select(F.struct(*partition_cols).alias("_folder"), F.ceil(F.col("_rows") * n / (total or 1)).alias("_files"))
        dealt = (chosen.join(share, F.struct(*partition_cols).eqNullSafe(F.col("_folder")))
                 .withColumn("_part", F.pmod(F.xxhash64(*chosen.columns), F.col("_files"))))
        writer = (dealt.repartition(n + folders, *partition_cols, "_part").select(*chosen.columns)
                  .write.mode("errorifexists").partitionBy(*partition_cols))
    else:
        writer = chosen.repartition(n).write.mode("errorifexists")
    writer.parquet(dst)
    out = spark.read.parquet(dst)
    if where:
        out = out.unionByName(data.filter(f"NOT ({where})"))
    return out


def sized_write(df: DataFrame, target: str, target_mb: int = 128, max_records_per_file: int = 5_000_000,
                partition_cols: Sequence[str] = ()) -> None:
    """Write with a rebalance so adaptive execution sizes each output
    partition near ``target_mb`` of shuffle data (files land smaller after
    compression), and cap rows per file explicitly."""
    spark = df.sparkSession
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(target_mb * MB))
    try:
        writer = df.hint("rebalance").write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.parquet(target)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _range_bounds(df: DataFrame, col: str, buckets: int, total: int, sample_rows: int = 100_000) -> list:
    """Approximate bucket boundaries of any orderable column from a bounded
    random sample, the way a range partitioner samples: at most
    ``sample_rows`` values reach the driver, ``buckets - 1`` are kept."""
    frac = min(1.0, sample_rows / max(total, 1))
    values = sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull())
                    .sample(False, frac, seed=17).limit(sample_rows).collect())
    if not values:
        return []
    return sorted(set(values[min(len(values) - 1, (i * len(values)) // buckets)] for i in range(1, buckets)))


def _bucket(col: str, bounds: list) -> Column:
    """Number of boundaries below the value, as a balanced tree of
    comparisons: log2(len(bounds)) comparisons per row, all in codegen."""
    c = F.col(col)

    def node(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.lit(bounds[mid]) < c, node(mid + 1, hi)).otherwise(node(lo, mid))

    return node(0, len(bounds)).cast("int")


def z_value(a: Column, b: Column, bits: int) -> Column:
    """Interleave the low ``bits`` bits of two bucket numbers (a's bits in
    the odd positions)."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(a.bitwiseAND(F.lit(1 << i)).cast("long"), i + 1))
        z = z.bitwiseOR(F.shiftleft(b.bitwiseAND(F.lit(1 << i)).cast("long"), i))
    return z


def cluster_by(df: DataFrame, cols: Sequence[str], n_files: int, target: str, mode: str = "errorifexists",
               bits: int | None = None) -> None:
    """Z-order layout on two columns: each column is cut into 2^bits range
    buckets from sampled boundaries, bucket numbers are bit-interleaved, and
    rows are range-partitioned on that value into about ``n_files`` files,
    sorted within each.  Files then cover narrow ranges of both columns.
    With ``mode='append'`` a new batch is clustered on its own and added
    (new columns merge on read)."""
    a, b = cols
    # resolution well above the file count: 2 extra bits per column beyond sqrt(n_files)
    bits = bits or max(2, math.ceil(math.log2(max(n_files, 2)) / 2) + 2)
    buckets = 1 << bits
    total = df.count()  # one count sizes both samples
    ba, bb = _range_bounds(df, a, buckets, total), _range_bounds(df, b, buckets, total)
    keyed = df.withColumns({"__ba": _bucket(a, ba), "__bb": _bucket(b, bb)})
    keyed = keyed.withColumn("__z", z_value(F.col("__ba"), F.col("__bb"), bits))
    out = keyed.repartitionByRange(n_files, "__z").sortWithinPartitions("__z", a, b).drop("__ba", "__bb", "__z")
    out.write.mode(mode).parquet(target)


def file_stats(spark: SparkSession, path: str, cols: Sequence[str], bounds: dict | None = None,
               target_mb: int = 128) -> DataFrame:
    """Per data file: rows, bytes, min and max of ``cols``, a size class
    relative to ``target_mb``, and for ``bounds={col: (lo, hi)}`` whether a
    filter on that range could skip the file."""
    data = spark.read.parquet(path)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    per_file = data.groupBy(F.col("_metadata.file_path").alias("file_path"),
                            F.col("_metadata.file_size").alias("bytes")).agg(*aggs)
    size_class = (F.when(F.col("bytes") < F.lit(target_mb * MB // 16), "small")
                  .when(F.col("bytes") > F.lit(target_mb * MB * 2), "large").otherwise("ok"))
    per_file = per_file.withColumn("size_class", size_class)
    for c, (lo, hi) in (bounds or {}).items():
        per_file = per_file.withColumn(f"skip_{c}", (F.col(f"max_{c}") < F.lit(lo)) | (F.col(f"min_{c}") > F.lit(hi)))
    return per_file


GB = 1024 * MB


def partition_profile(df: DataFrame, candidates: dict[str, Column], total_bytes: int,
                      floor_bytes: int = GB) -> DataFrame:
    """Per candidate key: distinct values (null as one), largest and
    smallest rows per value, mean, skew (max / mean) and estimated stored
    bytes per value against a floor.  One unpivot, then a two-level
    aggregate: per (candidate, value), then per candidate."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(name).alias("candidate"), expr.cast("string").alias("value"))
                                        for name, expr in candidates.items()])))
    per_value = long.groupBy("candidate", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("candidate").agg(F.count(F.lit(1)).alias("distinct_values"),
                                              F.max("n").alias("max_rows"), F.min("n").alias("min_rows"),
                                              F.sum("n").alias("__rows"))
    avg = F.col("__rows").cast("double") / F.col("distinct_values")
    est = F.lit(float(total_bytes)) / F.col("distinct_values")
    return prof.select("candidate", "distinct_values", "max_rows", "min_rows", avg.alias("avg_rows"),
                       (F.col("max_rows") / avg).alias("skew"), est.alias("est_bytes_per_value"),
                       (est < F.lit(float(floor_bytes))).alias("below_floor"))
