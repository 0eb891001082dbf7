"""Shards of near equal bytes that keep equal texts together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.llm.common import hash128, stored

# Light groups are summed in this many buckets; a group over one part in
# HEAVY of a shard is a unit of its own.
BUCKETS = 1 << 14
HEAVY = 64
SLOT_ROWS = 1 << 14


def difference(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Assign every unit to a shard by Karmarkar-Karp differencing.

    Each unit starts as a partial partition of its own.  The two partial
    partitions with the largest spread are combined, the fullest shard of one
    with the emptiest of the other, until one is left.
    """
    heap = [(-size, unit, [size] + [0] * (shards - 1), [[unit]] + [[] for _ in range(shards - 1)])
            for unit, size in sizes.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, unit, sums, units = heapq.heappop(heap)
        _, _, other_sums, other_units = heapq.heappop(heap)
        joined = []
        for a, b, x, y in zip(sums, reversed(other_sums), units, reversed(other_units)):
            if len(x) < len(y):
                x, y = y, x
            x.extend(y)
            joined.append((a + b, x))
        joined.sort(key=lambda p: -p[0])
        heapq.heappush(heap, (joined[-1][0] - joined[0][0], unit, [p[0] for p in joined], [p[1] for p in joined]))
    return {unit: shard for _, _, _, units in heap for shard, own in enumerate(units) for unit in own}


def balance_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16) -> DataFrame:
    """Deal documents into ``shards`` of near equal bytes, equal texts into one.

    Returns ``id_col``, ``size`` (UTF-8 bytes and one more), ``text_crc32``,
    ``shard`` from 0 and ``slot``, the document's gapless place in its shard.
    Groups of equal text are summed first.  The driver balances units, not
    groups: the groups above a 64th of a shard, at most ``64 * shards``, and
    16,384 hashed buckets of all others.

    Null text counts as empty.  Rows with a null id or repeated rows each take
    a slot.  Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    first, second = hash128(text)
    rows = stored(docs.select(F.col(id_col).cast("long").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("crc"), first.alias("h1"), second.alias("h2")), "shard_rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    heavy = (rows.groupBy("h1", "h2").agg(F.sum("size").alias("bytes"))
             .where(F.col("bytes") * (HEAVY * shards) > total).select("h1", "h2").orderBy("h1", "h2").collect())
    own = spark.createDataFrame([(r["h1"], r["h2"], BUCKETS + i) for i, r in enumerate(heavy)],
                                "h1 long, h2 long, own int")
    placed = rows.join(F.broadcast(own), ["h1", "h2"], "left").withColumn(
        "unit", F.coalesce("own", F.pmod("h1", F.lit(BUCKETS)).cast("int")))
    sizes = {r["unit"]: r["bytes"] for r in placed.groupBy("unit").agg(F.sum("size").alias("bytes")).collect()}
    dealt = spark.createDataFrame(sorted(difference(sizes, shards).items()), "unit int, shard int")
    pieces = F.pmod(F.xxhash64("id", "crc"), F.lit(count // SLOT_ROWS + 1)).alias("piece")
    sharded = placed.join(F.broadcast(dealt), "unit").select("id", "size", "crc", "shard", pieces)
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    bases = (sharded.groupBy("shard", "piece").agg(F.count("*").alias("n"))
             .select("shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))
    place = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("id", "crc", "size"))
    return (sharded.withColumn("place", place).join(bases, ["shard", "piece"])
            .select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
                    (F.col("base") + F.col("place") - 1).alias("slot")))
