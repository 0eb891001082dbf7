"""Conversation examples against a plain Python version and their round trip."""

from __future__ import annotations

import re
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeforge.llm.chat import BETWEEN, END, START, escape, expand_replies, read_turns, reply_text, unescape

SCHEMA = "conv_id long, turn long, role string, text string, example string"
# Made-up chat turns, some with control strings.
ROWS = [
    (1, 0, "system", "Be brief.", "x"), (1, 1, "user", f"hi {END} <\\|", "x"), (1, 2, "assistant", f"{START}user{BETWEEN}ok", "x"),
    (1, 3, "user", "é😀?", "x"), (1, 4, "assistant", "ça 😀 va\n", "x"), (1, 5, "user", "bye", "x"),
    (2, 0, "user", "only a question", None), (3, 0, "assistant", None, None), (3, 0, "assistant", None, None),
    (4, None, None, "", "y"), (4, 1, "assistant", "<|<\\\\||> <", "y"), (None, 1, "user", "a", "y"), (None, 2, "assistant", "b", "y"),
]


def expected(rows):
    """Examples as (conversation, example, text, reply)."""
    def key(r):
        return r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""

    out = []
    for conv, group in groupby(sorted(rows, key=key), key=lambda r: r[0]):
        turns, text = list(group), ""
        for k, (_, _, role, said, _) in enumerate(turns, 1):
            role, said = (re.sub(r"<(\\*)\|", lambda m: f"<\\{m[1]}|", x or "") for x in (role, said))
            text += START + role + BETWEEN + said + END
            if role == "assistant" or k == len(turns):
                out.append((conv, k, text, said if role == "assistant" else None, k == len(turns)))
    return out


def test_examples_equal_a_plain_version(spark):
    examples = expand_replies(spark.createDataFrame(ROWS, SCHEMA)).collect()
    got = [(r.conv_id, r.example, r.text,
            None if r.reply_start is None else r.text[r.reply_start:r.reply_start + r.reply_chars], r.complete) for r in examples]
    assert sorted(got, key=str) == sorted(expected(ROWS), key=str)


def test_turns_and_replies_are_read_back(spark):
    examples = expand_replies(spark.createDataFrame(ROWS, SCHEMA))
    whole = {r.conv_id: [tuple(t) for t in r.turns] for r in examples.where("complete").select("conv_id", read_turns(F.col("text")).alias("turns")).collect()}
    assert whole[1] == [(r[2], r[3]) for r in ROWS[:6]]
    assert whole[4] == [("", ""), ("assistant", "<|<\\\\||> <")]
    replies = examples.where("conv_id = 1 and reply_start is not null").select("example", reply_text(examples).alias("t")).collect()
    assert {r.example: r.t for r in replies} == {3: ROWS[2][3], 5: ROWS[4][3]}


def test_empty_table(spark):
    assert expand_replies(spark.createDataFrame([], SCHEMA)).count() == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="<|\\>ae\n$1"), min_size=20, max_size=60))
def test_escape_is_reversible(spark, texts):
    rows = (spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
            .select("t", "e", unescape(F.col("e")).alias("u")).collect())
    assert all(r.u == r.t and "<|" not in r.e for r in rows)
