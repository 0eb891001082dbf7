"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import components, free_names, hash128, sliced, stored

BITS = 64
# Shingles hashed at a time: bounds the memory that a very long text takes.
HASH_BLOCK = 1 << 17
# Fingerprints that meet in one comparison are at most twice as many.
CELL = 128


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if set in over half of the hashes
    of its shingles, repeats included.  ASCII letters are lower-cased and
    words are what ASCII white space separates.  A text with fewer words than
    a shingle is one shingle; one without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    hashed = partial(xxhash.xxh64_intdigest, seed=42)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, HASH_BLOCK):
        part = words[start:start + HASH_BLOCK + size - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(hashed, grams), np.dtype("<u8"), len(part) - size + 1)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int32)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """One row (``id``, ``h1``, ``h2``, ``print``) per document, read as whole
    texts; the hashes tell texts of one id apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            prints = [fingerprint(t.as_py(), shingle) for t in batch["text"]]
            yield pa.record_batch([*batch.columns[:3], pa.array(prints, pa.int64())], names=["id", "h1", "h2", "print"])

    h1, h2 = hash128(F.col(text_col))
    return (docs.select(F.col(id_col).cast("long").alias("id"), h1.alias("h1"), h2.alias("h2"),
                        F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, "id long, h1 long, h2 long, print long"))


def block_masks(max_bits: int) -> list[int]:
    """Masks of two blocks each.  The fingerprint is cut into ``max_bits + 2``
    blocks, so fingerprints that differ in ``max_bits`` bits or fewer agree
    in at least two whole blocks, and so under at least one mask."""
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _close(max_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verify distances inside each cell and link every close group of it to
    one member, so that a cell gives fewer links than it has fingerprints."""
    for batch in batches:
        cells = batch["prints"]
        sizes = np.diff(np.asarray(cells.offsets))
        flat = np.asarray(cells.flatten()).view(np.uint64)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        left, right = [], []
        for size in np.unique(sizes[sizes > 1]):
            of = starts[sizes == size]
            step = max(1, (1 << 21) // int(size) ** 2)
            for k in range(0, len(of), step):
                x = flat[of[k:k + step, None] + np.arange(size)]
                near = np.bitwise_count(x[:, :, None] ^ x[:, None, :]) <= max_bits
                label = np.broadcast_to(np.arange(size), x.shape)
                while True:
                    lower = np.where(near, label[:, None, :], size).min(2)
                    if (lower == label).all():
                        break
                    label = lower
                cell, i = np.nonzero(label != np.arange(size))
                left.append(x[cell, i])
                right.append(x[cell, label[cell, i]])
        a = np.concatenate(left) if left else np.empty(0, np.uint64)
        b = np.concatenate(right) if right else np.empty(0, np.uint64)
        yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within
    ``max_bits`` differing bits of each other.

    Fingerprints that share two blocks form a bucket.  Every bucket is cut
    into parts of about ``CELL`` and each two parts meet in one cell, so no
    task gets a large bucket whole and no close pair is lost.
    """
    masks = F.explode(F.array(*[F.struct(F.lit(i).alias("k"), F.col("print").bitwiseAND(F.lit(m)).alias("block"))
                                for i, m in enumerate(block_masks(max_bits))]))
    keyed = prints.select("print", masks.alias("m")).select("print", "m.k", "m.block")
    sizes = keyed.groupBy("k", "block").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / F.lit(CELL)).cast("int")
    cells = (keyed.join(sizes, ["k", "block"])
             .select("print", "k", "block", parts.alias("parts"), F.expr("pmod(xxhash64(print), n)").alias("h"))
             .withColumn("part", (F.col("h") % F.col("parts")).cast("int"))
             .select("print", "k", "block", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .groupBy("k", "block", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
             .agg(F.collect_list("print").alias("prints")).select("prints"))
    return cells.mapInArrow(partial(_close, max_bits), "a long, b long")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """Fingerprints with ``root``, which names a group, and ``component_id``,
    the smallest document id in it."""
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    first = prints.groupBy("print").agg(F.min("id").alias("first"))
    groups = components(close_links(first.select("print"), max_bits)).select(
        F.col("id").alias("print"), F.col("component").alias("root"))
    classes = stored(first.join(groups, "print", "left")
                     .select("print", "first", F.coalesce("root", "print").alias("root")), "print_groups")
    least = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(classes.join(least, "root").select("print", "root", "component_id"), "print")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in few bits.

    Returns (``id_col``, ``fingerprint`` as 16 hexadecimal digits,
    ``component_id``), one row per document; ``component_id`` is the smallest
    document id reachable over links, the document's own included.

    Null and empty texts have fingerprint zero and link like any other.
    Repeated rows come out as often as they came in.  A row with a null id is
    kept; its component is null only if no document with an id is in it.
    Other columns are ignored; an empty table gives an empty result.
    """
    return (_grouped(docs, id_col, text_col, shingle, max_bits)
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """One row per group of near duplicates: that of the smallest id, or one
    without an id if no row of the group has one.  Different texts that share
    an id are judged each for itself."""
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "h1", "h2")
    a, b, first_id, first_a, first_b = free_names(docs, "h1", "h2", "first_id", "first_h1", "first_h2")
    first = (_grouped(docs, id_col, text_col, shingle, max_bits).groupBy("root").agg(F.min(row).alias("r"))
             .select(F.col("r.id").alias(first_id), F.col("r.h1").alias(first_a), F.col("r.h2").alias(first_b)))
    h1, h2 = hash128(F.col(text_col))
    same = F.col(id_col).cast("long").eqNullSafe(F.col(first_id)) & (F.col(a) == F.col(first_a)) & (F.col(b) == F.col(first_b))
    return docs.withColumns({a: h1, b: h2}).join(first, same, "left_semi").dropDuplicates([id_col, a, b]).drop(a, b)
