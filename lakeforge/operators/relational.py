"""Relational building blocks: newest row per key, deduplication, joins,
sorting with limits, unions and snapshot comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _cols(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _order(order_by: Sequence) -> list[Column]:
    out = []
    for o in order_by:
        out.append(F.col(o).desc_nulls_last() if isinstance(o, str) else o)
    return out


def _orderable(dtype) -> bool:
    if isinstance(dtype, MapType):
        return False
    if isinstance(dtype, ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def tie_breakers(df: DataFrame, used: Sequence[str]) -> list[Column]:
    """The remaining orderable columns, descending with nulls last, so that
    picking one row per key is a total order."""
    return [F.col(f.name).desc_nulls_last() for f in df.schema.fields
            if f.name not in used and _orderable(f.dataType)]


def latest_per_key(df: DataFrame, keys, order_by: Sequence, tie_break: bool = True) -> DataFrame:
    """Keep one row per key: the first in ``order_by`` (strings mean
    descending, nulls last; pass Columns for other orders).  With
    ``tie_break`` the other columns decide remaining ties, so the pick is
    deterministic.

    Written as ``row_number() == 1`` so Catalyst plans a partial group limit
    before the shuffle: a hot key is cut to one row per input partition
    before it is exchanged.
    """
    order = _order(order_by)
    if tie_break:
        # columns already in order_by may repeat here; that cannot change the pick
        order += tie_breakers(df, _cols(keys) + [o for o in order_by if isinstance(o, str)])
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def drop_duplicates(df: DataFrame, keys=None, order_by: Sequence | None = None) -> DataFrame:
    """Exact duplicates removed (nulls equal), or one row per key.

    With keys and an order the survivor is deterministic (via
    :func:`latest_per_key`); with keys alone any row of the key is kept.
    """
    if keys is None:
        return df.dropDuplicates()
    if order_by:
        return latest_per_key(df, keys, order_by)
    return df.dropDuplicates(_cols(keys))


def sort_limit(df: DataFrame, order_by: Sequence, n: int | None = None, offset: int = 0) -> DataFrame:
    """Sorted rows ``offset+1 .. offset+n``; Spark plans a bounded top-k
    (``TakeOrderedAndProject``) instead of a full sort when ``n`` is given."""
    out = df.orderBy(*order_by)
    if n is not None:
        out = out.limit(offset + n)
    if offset:
        out = out.offset(offset)
    return out


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over at least ``min_partitions`` tasks (default:
    the cluster's parallelism) when the input arrives in fewer partitions,
    as a small or unsplittable file does.  Used before CPU-heavy per-row
    work such as text decoding; a large input and a stream are left as they
    are."""
    if df.isStreaming:
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def split_by_key(df: DataFrame, *keys: str, rows: int = 500_000) -> DataFrame:
    """Shuffle by ``keys`` into at least the session's number of partitions,
    and into more where these would hold over ``rows`` rows on average, so that
    a task's memory doesn't grow with the table.  The rows are counted first,
    which is cheap for stored tables."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-df.count() // rows)), *keys)


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a fact table to a lookup.  Spark broadcasts the lookup if its
    bytes, as known or as measured at run time, stay under the session's
    threshold, and shuffles both sides otherwise."""
    return fact.join(dim, on, how)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a batch become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def snapshot_diff(old: DataFrame, new: DataFrame, label: str = "diff") -> DataFrame:
    """Rows of ``new`` absent from ``old`` ('added'), of ``old`` absent from
    ``new`` ('removed') and in both ('unchanged'), as bags with nulls equal."""
    added = new.exceptAll(old).withColumn(label, F.lit("added"))
    removed = old.exceptAll(new).withColumn(label, F.lit("removed"))
    same = new.intersectAll(old).withColumn(label, F.lit("unchanged"))
    return added.unionByName(removed).unionByName(same)


def value_counts(df: DataFrame, *cols: str, name: str = "rows") -> DataFrame:
    """Rows per value combination, null values as their own group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, cols) -> DataFrame:
    return df.select(*_cols(cols)).distinct()


def dense_ids(values: DataFrame, col: str, name: str = "id") -> DataFrame:
    """Distinct values of ``col`` numbered 0.. in ascending order, in
    parallel: range-partition and sort, count rows per partition (one small
    row per partition), turn the counts into offsets, add the position in
    the partition.  Ordering by the number is ordering by the value."""
    from lakeforge.session import shared_dir
    shared_dir(values.sparkSession)
    distinct = values.select(col).filter(F.col(col).isNotNull()).distinct()
    ranged = distinct.repartitionByRange(col).sortWithinPartitions(col)
    tagged = ranged.select(col, F.spark_partition_id().alias("__pid"),
                           F.monotonically_increasing_id().alias("__mono")).checkpoint()
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(
        Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    local = F.col("__mono") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "__pid").select(col, (F.col("__off") + local).alias(name))


def project(df: DataFrame, columns) -> DataFrame:
    """Select, rename and derive in one projection.  ``columns`` holds
    column names, Columns, or ``(name, Column or literal)`` pairs; a
    ``None`` literal needs a typed Column such as ``F.lit(None).cast(t)``."""
    out = []
    for c in columns:
        if isinstance(c, tuple):
            name, expr = c
            out.append((expr if isinstance(expr, Column) else F.lit(expr)).alias(name))
        else:
            out.append(c)
    return df.select(*out)


def filter_rows(df: DataFrame, condition) -> DataFrame:
    """Filter by a Column or by SQL predicate text (comparisons, IN, null
    tests, AND/OR/NOT); either form is pushed to the scan when it can be."""
    return df.filter(condition if isinstance(condition, Column) else F.expr(condition))


TEXT_MODES = ("contains", "prefix", "like", "regex")


def filter_text(df: DataFrame, col: str, mode: str, pattern: str, negate: bool = False) -> DataFrame:
    """Text match by substring, prefix, SQL LIKE or regular expression;
    ``negate`` keeps the non-matching rows (null text never matches)."""
    c = F.col(col)
    match = {"contains": lambda: c.contains(pattern), "prefix": lambda: c.startswith(pattern),
             "like": lambda: c.like(pattern), "regex": lambda: c.rlike(pattern)}[mode]()
    return df.filter(~match if negate else match)
