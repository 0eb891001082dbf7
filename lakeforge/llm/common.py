"""Helpers shared by the corpus operators: stored tables and link groups."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.session import new_work_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps do not
    repeat its work, and a lost executor loses none of it."""
    path = new_work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 1000, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, and of at most ``size``
    bytes unless one row is larger, so that what Python makes of a batch stays
    small; memory that Arrow no longer uses is given back."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            parts = [batch.slice(start, rows)]
            while parts:
                part = parts.pop()
                if part.num_rows > 1 and part.nbytes > size:
                    half = part.num_rows // 2
                    parts += [part.slice(half), part.slice(0, half)]
                else:
                    yield part
        pa.default_memory_pool().release_unused()


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until ``df`` has no such column."""
    used, free = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in used:
            name += "_"
        free.append(name)
    return free


def hash128(column) -> list:
    """Two independent 64-bit hashes that together stand for a long text."""
    return [F.xxhash64(column), F.xxhash64(F.lit("second"), column)]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by links to the batch's smallest member."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            top = x
            while parent.get(top, top) != top:
                top = parent[top]
            while x != top:
                parent[x], x = top, parent.get(x, x)
            return top

        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = root(a), root(b)
            low, high = min(a, b), max(a, b)
            parent[high] = low
            parent.setdefault(low, low)
        nodes = [x for x in parent if root(x) != x]
        yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array([root(x) for x in nodes], pa.int64())],
                              names=["a", "b"])


def _relink(links: DataFrame, centres: DataFrame) -> DataFrame:
    """Link every neighbour ``v`` of a centre ``u`` to the smallest one."""
    least = centres.groupBy("u").agg(F.min("v").alias("m"))
    return (links.join(least, "u")
            .select(F.greatest("v", "m").alias("a"), F.least("v", "m").alias("b")).where("a != b"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links.

    ``links`` has two long columns ``a`` and ``b``; the result has one row
    (``id``, ``component``) per linked id, ``component`` being the smallest id
    reachable.  Ids without a link to another id are absent, and an empty
    input gives an empty result.  Links are contracted inside each task, then
    alternately re-linked to the smallest neighbour from both ends until
    nothing changes, which takes a logarithmic number of passes.  Every pass
    is a table in the shared folder.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(ordered.mapInArrow(_contract, "a long, b long").distinct(), "links")
    mark = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == mark:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component"))
        mark = seen
        ends = F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                 F.struct(F.col("b").alias("u"), F.col("a").alias("v"))))
        both = current.select(ends.alias("e")).select("e.u", "e.v")
        wide = _relink(both.where("v > u"), both.select("u", F.least("u", "v").alias("v"))).distinct()
        down = wide.select(F.col("a").alias("u"), F.col("b").alias("v"))
        own = F.explode(F.array("u", "v"))
        current = stored(_relink(down.select("u", own.alias("v")).distinct(), down).distinct(), "links")
