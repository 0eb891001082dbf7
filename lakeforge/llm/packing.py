"""Packing of tokenized documents into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import sliced
from lakeforge.llm.tokens import IDS, text_encoder


class OpenSequences:
    """A bounded number of open sequences, found by their free space.

    Bit ``f`` of ``spaces`` is set while some open sequence has ``f`` free
    tokens, so the best fit is the lowest set bit from the wanted length on.
    """

    def __init__(self, length: int, most: int):
        self.length, self.most, self.opened, self.count, self.spaces = length, most, 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """Put a piece into the fullest sequence that holds it, or into a new
        one; returns the sequence and the offset in it."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.length, self.opened
            self.opened += 1
        left = space - size
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
            if self.count > self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.length - space


SCHEMA = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                    ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int32())])


def _pack(path: str, end_id: int, length: int, most_open: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, sequences = text_encoder(path), OpenSequences(length, most_open)
    base = TaskContext.get().partitionId() << 33
    end, width = np.array([end_id], IDS).tobytes(), IDS.itemsize
    for batch in sliced(batches):
        pieces = []
        for doc, ids in zip(batch["id"].to_pylist(), encoder.encode_all(batch["text"])):
            ids += end
            total = len(ids) // width
            cuts = [0, *range(total % length or length, total + 1, length)]
            pieces += [(doc, k, a, b - a, ids[a * width:b * width]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        pieces.sort(key=lambda p: -p[3])
        rows = [(*p, base + sequence, offset) for p in pieces for sequence, offset in [sequences.place(p[3])]]
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), SCHEMA)] if rows else
                              [pa.array([], f.type) for f in SCHEMA], schema=SCHEMA)
    encoder.forget()


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = 2, length: int = 1024, most_open: int = 4096) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens.

    Every document is its token ids and ``end_id``.  Only longer ones are cut,
    into full pieces behind a first one that takes the remainder.  Each task
    places the pieces of a batch, long ones first, each into the fullest open
    sequence with room for it; beyond ``most_open`` open sequences, the
    fullest closes.

    Returns one row per piece: ``id_col``, ``piece`` from 0, ``start`` (ids of
    the document before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``sequence_id``, and ``offset``, its place in the sequence.

    Null and empty texts are one piece that holds the end id.  Repeated rows
    and rows with a null id are packed like others; further columns are
    ignored; an empty table gives an empty result.
    """
    pack = partial(_pack, tokenizer_path, end_id, length, most_open)
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(pack, "id long, piece int, start long, length int, ids binary, sequence_id long, offset int")
            .withColumnRenamed("id", id_col))
