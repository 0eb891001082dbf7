"""Training examples from conversations: one for every reply.

An example is the conversation up to a reply, and only the text of that reply
is learned from.  Every turn reads::

    <|start_header_id|>role<|end_header_id|>

    text<|eot_id|>

Control strings begin with ``<|``.  Where a role or text holds ``<|``, or the
same with backslashes between the two signs, one more backslash is put in, so
nothing that a user writes can end a turn, and reading back restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"


def escape(text: Column) -> Column:
    """``text`` without control strings; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def expand_replies(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text", reply_role: str = "assistant") -> DataFrame:
    """One training example per reply, with all turns before it as context.

    Returns ``conv_col``; ``example``, the reply's place in the conversation,
    from 1; ``text``; ``reply_start`` and ``reply_chars``, the span of ``text``
    to learn from, in characters from 0; and ``complete``, whether the example
    holds the whole conversation.  Turns after the last reply come in a
    further example with the whole conversation and a null ``reply_start``,
    so that no turn is lost.

    Turns are put in order of ``turn_col``, nulls first, and equal ones in
    order of role and text; repeated rows are repeated turns.  Null roles and
    texts are empty.  Rows without a conversation id form one conversation.
    Further columns are ignored; an empty table gives an empty result.

    A conversation is one value of one row, as its examples are.  The text of
    all examples grows with the square of the number of turns in a
    conversation, but only one example of a task is held at a time.
    """
    start = F.concat(F.lit(START), escape(F.col(role_col)), F.lit(BETWEEN))
    body = escape(F.col(text_col))
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.concat(start, body, F.lit(END)).alias("piece"), F.length(body).alias("chars"))
    whole = (turns.select(F.col(conv_col).alias("conv"), turn.alias("t"))
             .groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("t")))
    is_reply = F.col("t.role")[F.col("k") - 1] == reply_role
    examples = (whole.select("conv", "t", F.explode(F.sequence(F.lit(1), F.size("t"))).alias("k"))
                .where(is_reply | (F.col("k") == F.size("t")))
                .select("conv", "k", is_reply.alias("reply"), F.col("t.chars")[F.col("k") - 1].alias("chars"),
                        (F.col("k") == F.size("t")).alias("complete"),
                        F.array_join(F.slice("t.piece", F.lit(1), F.col("k")), "").alias("text")))
    return examples.select(
        F.col("conv").alias(conv_col), F.col("k").alias("example"), "text",
        F.when(F.col("reply"), F.length("text") - len(END) - F.col("chars")).alias("reply_start"),
        F.when(F.col("reply"), F.col("chars")).otherwise(0).alias("reply_chars"), "complete")


def reply_text(examples: DataFrame) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return unescape(F.substring(examples["text"], examples["reply_start"] + 1, examples["reply_chars"]))


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    split = F.split(text, START.replace("|", r"\|"))
    pieces = F.slice(split, F.lit(2), F.size(split))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, BETWEEN, 1)
        said = F.substring_index(F.substring(piece, F.length(role) + len(BETWEEN) + 1, F.length(piece)), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(said).alias("text"))

    return F.transform(pieces, turn)
