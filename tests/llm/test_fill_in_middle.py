"""Fill-in-middle texts against slicing by characters, and their round trip."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeforge.llm.fill_in_middle import CharacterIndex, fill_in_middle, restore

TEXTS = [None, "", "\n", "a", "no line break", "one\ntwo\nthree", "é\n😀\n\nça va\r\n", "ends\n", "has <S> in it\nb", "a<\nP><\n\n>S",
         "x\n" * 3000 + "ü" * 5000, "日本\n語" * 500]
ROWS = [(i, t, "kept?") for i, t in enumerate(TEXTS * 4)] + [(None, "a\nb\nc", "x"), (1, "same id\nagain", "x"), (1, "same id\nagain", "x")]


def expected(doc_id, text, unit):
    text = text or ""
    pieces = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "lines" else list(text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(pieces), "plain", None, None, text
    a, b = sorted((h[0] % (len(pieces) + 1), h[1] % (len(pieces) + 1)))
    prefix, middle, suffix = ("".join(p) for p in (pieces[:a], pieces[a:b], pieces[b:]))
    if h[3] % 100 < 50:
        return len(pieces), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(pieces), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["lines", "characters"])
def test_equals_slicing_by_characters_and_is_reversible(spark, unit):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, output string")
    got = fill_in_middle(docs, unit=unit).select("*", restore(F.col("output"), F.col("form")).alias("restored")).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(((i, *expected(i, t, unit)) for i, t, _ in ROWS), key=str)
    assert sorted(r.restored for r in got) == sorted(t or "" for _, t, _ in ROWS)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_share_of_changed_documents_and_own_marks(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("one two <P>").alias("text"))
    marks = ("<|prefix|>", "<|suffix|>", "<|middle|>")
    out = fill_in_middle(docs, unit="characters", percent=30, suffix_first=0, marks=marks)
    assert 500 < out.where("form = 'psm'").count() < 700 and out.where("form = 'spm'").count() == 0
    assert out.where(restore(F.col("output"), F.col("form"), marks) != "one two <P>").count() == 0
    with pytest.raises(ValueError):
        fill_in_middle(docs, marks=("ab", "bc", "x"))


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@given(st.text(max_size=60))
def test_index_converts_every_place(text):
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    places = [len(text[:k].encode()) for k in range(len(text) + 1)]
    assert [index.to_byte(k) for k in range(len(text) + 1)] == places
    assert [index.to_character(b) for b in places] == list(range(len(text) + 1))
    assert index.length == len(text)
