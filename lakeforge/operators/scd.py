"""Type-2 slowly changing dimensions and point-in-time joins.

Versions carry half-open validity ranges ``[effective_start_date,
effective_end_date)``; the open version has a null end and is current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions.text import sha256_hex

START, END, CURRENT, SK = "effective_start_date", "effective_end_date", "is_current", "customer_sk"


def scd2_history(rows: DataFrame, key: str, tracked: Sequence[str], order_by: Sequence[str],
                 first_start: Column, change_start: Column, sk_name: str = SK) -> DataFrame:
    """Versions from an ordered stream of rows per key.

    The first row opens a version at ``first_start``; a later row opens a
    new one at ``change_start`` when any tracked column differs (null-safe)
    from the open version.  Of several versions starting the same day the
    last wins; each version ends where the next starts.  One window pass per
    step, partitioned by key.
    """
    w = Window.partitionBy(key).orderBy(*order_by, *tracked)  # tracked columns break ties
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    rn = F.row_number().over(w)
    marked = rows.select(key, *tracked, rn.alias("__rn"),
                         F.when(rn == 1, F.lit(True)).otherwise(~same).alias("__opens"),
                         F.when(rn == 1, first_start).otherwise(change_start).alias(START))
    opened = marked.filter("__opens")
    last_of_day = Window.partitionBy(key, START).orderBy(F.col("__rn").desc())
    versions = opened.withColumn("__day_rank", F.row_number().over(last_of_day)).filter("__day_rank = 1")
    by_start = Window.partitionBy(key).orderBy(START, "__rn")
    end = F.lead(START).over(by_start)
    return versions.select(
        sha256_hex(key, F.lit("|"), F.col(START).cast("string")).alias(sk_name),
        key, *tracked, START, end.alias(END), end.isNull().alias(CURRENT))


def point_in_time_join(facts: DataFrame, dim: DataFrame, key: str, day_col: str,
                       take: Sequence[str]) -> DataFrame:
    """Each fact gets the columns ``take`` of the version of its key valid
    on ``day_col`` (start <= day < end, null end open), null when none.

    An equi-join on the key with the range as a join condition: each fact
    meets only its own key's few versions; adaptive execution splits a hot
    key's partition.
    """
    d = dim.select(F.col(key).alias("__k"), F.col(START).alias("__s"), F.col(END).alias("__e"), *take)
    cond = ((F.col(key) == F.col("__k")) & (F.col("__s") <= F.col(day_col))
            & (F.col("__e").isNull() | (F.col(day_col) < F.col("__e"))))
    return facts.join(d, cond, "left").drop("__k", "__s", "__e")


def daily_as_of(ranges: DataFrame, key: str, day_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Expand dated values to one row per (key, calendar day) from each
    key's first to last dated row: each day gets the values of the greatest
    ``day_col`` on or before it.  Also returns ``__last`` (the key's last
    dated day), so days after it can be clipped to it.  Its size is keys x
    days of the calendar, independent of how many facts are later joined
    to it, which turns an as-of join into an equi-join."""
    w = Window.partitionBy(key).orderBy(day_col)
    nxt = F.lead(day_col).over(w)
    last = F.max(day_col).over(Window.partitionBy(key))
    spans = ranges.select(key, day_col, *value_cols, F.coalesce(F.date_sub(nxt, 1), F.col(day_col)).alias("__end"),
                          last.alias("__last"))
    return spans.select(key, F.col(day_col).alias("__valid_from"), *value_cols, "__last",
                        F.explode(F.sequence(F.col(day_col), F.col("__end"))).alias("__day"))
