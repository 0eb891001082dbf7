"""Flat token-id files with 64-bit document offsets, made to be memory-mapped.

A folder holds, for each part ``k``, ``ids-k.bin`` (unsigned integers),
``docs-k.bin`` (document ids, 64-bit) and ``offsets-k.bin`` (64-bit; where
each document starts in the whole corpus, and where the last one ends), all
little-endian.  ``parts.json`` lists the parts, the type of the ids, and how
many documents at the start of each part have no id; ``docs-k.bin`` holds the
lowest 64-bit number for these.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.common import sliced
from lakeforge.llm.tokens import IDS, text_encoder
from lakeforge.session import local_path, read_text_file, write_text_file

OFFSETS = np.dtype("<i8")
NO_ID = -(1 << 63)


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return pafs.LocalFileSystem(), local_path(path)
    return pafs.FileSystem.from_uri(path)


def _publish(folder: str, name: str, attempt: int, write) -> None:
    """Write a file under the attempt's own name, then give it its final one,
    so that a repeated task replaces the file as a whole."""
    fs, base = _open(folder)
    fs.create_dir(base)
    draft = f"{base}/.{name}-{attempt}"
    with fs.open_output_stream(draft) as out:
        write(out)
    fs.move(draft, f"{base}/{name}")


def map_file(folder: str, name: str, dtype: np.dtype) -> np.ndarray:
    """A file's numbers: mapped if the folder is local, else read."""
    fs, base = _open(folder)
    if not fs.get_file_info(f"{base}/{name}").size:
        return np.empty(0, dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(f"{base}/{name}", dtype, "r")
    with fs.open_input_file(f"{base}/{name}") as source:
        return np.frombuffer(source.read(), dtype)


def _write_ids(folder: str, path: str, end_id: int, dtype: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder, task = text_encoder(path), TaskContext.get()
    part, attempt = task.partitionId(), task.taskAttemptId()
    docs: list[np.ndarray] = []
    sizes: list[int] = []
    unnamed = 0

    def write(out) -> None:
        nonlocal unnamed
        for batch in sliced(batches):
            unnamed += batch["id"].null_count
            docs.append(batch["id"].fill_null(NO_ID).to_numpy(zero_copy_only=False).astype(OFFSETS))
            for text_ids in encoder.encode_all(batch["text"]):
                ids = np.append(np.frombuffer(text_ids, IDS), end_id).astype(dtype)
                sizes.append(len(ids))
                out.write(ids.tobytes())

    _publish(folder, f"ids-{part}.bin", attempt, write)
    encoder.forget()
    if sizes:
        own = np.concatenate(docs)
        _publish(folder, f"docs-{part}.bin", attempt, lambda out: out.write(own.tobytes()))
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(OFFSETS)
        _publish(folder, f"ends-{part}.bin", attempt, lambda out: out.write(ends.tobytes()))
        yield pa.record_batch([[part], [unnamed], [int(ends[-1])]], names=["part", "unnamed", "tokens"])


def _write_offsets(folder: str, bases: dict[int, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    attempt = TaskContext.get().taskAttemptId()
    for batch in batches:
        for part in batch["part"].to_pylist():
            offsets = map_file(folder, f"ends-{part}.bin", OFFSETS) + bases[part]
            _publish(folder, f"offsets-{part}.bin", attempt, lambda out: out.write(offsets.astype(OFFSETS).tobytes()))
        yield batch


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0, dtype: str = "<u2") -> None:
    """Write the ids of all documents, each with ``end_id``, in ascending
    document order into a new ``folder`` that all executors share.

    ``dtype`` must hold every id.  Tasks write one part each; the offset at
    which a part begins is the sum of the tokens of the parts before it.
    Null and empty texts are the end id alone.  Repeated rows are written as
    often as they come, in order of their text's checksum; rows without an id
    come first.  Further columns are ignored; an empty table gives an empty
    list of parts.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id", F.crc32("text")).sortWithinPartitions("id", F.crc32("text"))
    parts = sorted(ordered.mapInArrow(partial(_write_ids, folder, tokenizer_path, end_id, dtype),
                                      "part long, unnamed long, tokens long").collect(), key=lambda r: r["part"])
    bases = dict(zip([r["part"] for r in parts], np.cumsum([0] + [r["tokens"] for r in parts]).tolist()))
    if parts:
        frame = spark.createDataFrame([(p,) for p in bases], "part long").repartition(len(bases), "part")
        frame.mapInArrow(partial(_write_offsets, folder, bases), "part long").write.format("noop").mode("overwrite").save()
    write_text_file(spark, f"{folder}/parts.json", json.dumps(
        {"dtype": dtype, "parts": list(bases), "unnamed": [r["unnamed"] for r in parts]}))


def _read(folder: str, dtype: str, unnamed: dict[int, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch["part"].to_pylist():
            ids, docs = map_file(folder, f"ids-{part}.bin", np.dtype(dtype)), map_file(folder, f"docs-{part}.bin", OFFSETS)
            offsets = map_file(folder, f"offsets-{part}.bin", OFFSETS)
            step = 1000
            for k in range(0, len(docs), step):
                own = offsets[k:k + step + 1]
                texts = [ids[a:b].astype(IDS).tobytes() for a, b in zip(own - offsets[0], own[1:] - offsets[0])]
                yield pa.record_batch([pa.array(docs[k:k + step], mask=np.arange(k, k + len(texts)) < unnamed.get(part, 0)), pa.array(own[:-1]), pa.array(texts, pa.binary())],
                                      names=["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files: ``doc_id``, ``start`` (ids of
    all documents before it) and ``ids`` (little-endian unsigned 32-bit)."""
    listed = json.loads(read_text_file(spark, f"{folder}/parts.json"))
    frame = spark.createDataFrame([(p,) for p in listed["parts"]], "part long")
    return frame.repartition(max(1, len(listed["parts"])), "part").mapInArrow(
        partial(_read, folder, listed["dtype"], dict(zip(listed["parts"], listed.get("unnamed", [])))), "doc_id long, start long, ids binary")
