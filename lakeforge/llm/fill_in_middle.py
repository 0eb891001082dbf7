"""Fill-in-middle examples: texts cut in three and put in another order."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import sliced

# What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
UNITS = ("lines", "characters")


class CharacterIndex:
    """Converts between characters and bytes of a UTF-8 text.

    Only characters of several bytes are recorded, by their places and how
    many bytes more than characters lie before and behind them; in between,
    both places grow by one a step.
    """

    def __init__(self, data: np.ndarray):
        self.places = np.flatnonzero(data >= 0xC0)
        lead = data[self.places]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.characters = self.places - self.excess[:-1]
        self.length = len(data) - int(self.excess[-1])

    def to_character(self, byte: int) -> int:
        """How many characters end at or before a byte where one ends."""
        return byte - int(self.excess[np.searchsorted(self.places, byte)])

    def to_byte(self, character: int) -> int:
        """How many bytes the first characters take."""
        return character + int(self.excess[np.searchsorted(self.characters, character)])


def draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k:k + 4]) for k in range(0, 16, 4))


def transform(text: bytes, drawn: tuple[int, ...], unit: str, percent: int, suffix_first: int,
              marks: tuple[bytes, ...]) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, characters of prefix and middle, and output of a text."""
    data = np.frombuffer(text, np.uint8)
    index = CharacterIndex(data)
    if unit == "lines":
        ends = np.flatnonzero(data == 0x0A) + 1
        if len(data) and (not len(ends) or ends[-1] < len(data)):
            ends = np.append(ends, len(data))
        n = len(ends)
    else:
        n = index.length
    if not text or any(m in text for m in marks) or drawn[2] % 100 >= percent:
        return n, "plain", None, None, text
    cuts = sorted((drawn[0] % (n + 1), drawn[1] % (n + 1)))
    if unit == "lines":
        a, b = (int(ends[c - 1]) if c else 0 for c in cuts)
        first, second = index.to_character(a), index.to_character(b)
    else:
        first, second = cuts
        a, b = index.to_byte(first), index.to_byte(second)
    before, after, middle = marks[0] + text[:a], marks[1] + text[b:], marks[2] + text[a:b]
    spm = drawn[3] % 100 < suffix_first
    return n, "spm" if spm else "psm", first, second - first, (after + before if spm else before + after) + middle


SCHEMA = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                    ("middle_chars", pa.int64()), ("output", pa.binary())])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "lines",
                   percent: int = 100, suffix_first: int = 50, seed: int = 7, marks: tuple[str, ...] = MARKS) -> DataFrame:
    """Cut whole texts into prefix, middle and suffix and put the middle last.

    Cuts lie between lines or between characters, as ``unit`` says, at places
    drawn from ``seed`` and the document's id.  ``percent`` of the documents
    are changed; of these, ``suffix_first`` in a hundred have the suffix
    before the prefix.  Returns ``id_col``; ``n``, the text's units; ``form``:
    ``psm``, ``spm`` (suffix first) or ``plain``; ``prefix_chars`` and
    ``middle_chars``, null if plain; and ``output``.

    Null and empty texts, and those that hold one of ``marks``, are plain and
    come out as they are, null as empty text.  Rows with the same id are cut
    at places drawn alike, and so are all rows without an id.  Further columns
    are ignored; an empty table gives an empty result.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    if len(marks) != 3 or len(set(marks)) != 3 or any(m[k:] and n.startswith(m[k:]) for m in marks for n in marks for k in range(1, len(m))):
        raise ValueError("three different marks are needed, none of which starts with the end of another")
    signs = tuple(m.encode() for m in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            ids = batch["id"].to_pylist()
            rows = [transform(t.as_py() or b"", draws(seed, i), unit, percent, suffix_first, signs) for i, t in zip(ids, batch["text"])]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip([ids, *zip(*rows)], SCHEMA)] if rows else
                                  [pa.array([], f.type) for f in SCHEMA], schema=SCHEMA)

    changed = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
               .mapInArrow(run, "id long, n long, form string, prefix_chars long, middle_chars long, output binary"))
    return changed.select(F.col("id").alias(id_col), "n", "form", "prefix_chars", "middle_chars", F.col("output").cast("string").alias("output"))


def restore(output: Column, form: Column, marks: tuple[str, ...] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` was given."""
    parts = F.split(output, "|".join(re.escape(m) for m in marks))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
