"""Data-quality rules, quarantine and expectations.

A *rule* is ``(name, failing_condition)``: the condition is true when a row
breaks the rule.  An *expectation* is ``(name, passing_condition, mode)``
with mode ``warn``, ``drop`` or ``fail``; a condition that evaluates to null
counts as a violation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ExpectationFailed(RuntimeError):
    """Raised by a ``fail`` expectation before anything is written."""


def tag_first_failure(df: DataFrame, rules: Sequence[tuple[str, Column]],
                      issue_col: str = "_dq_issue") -> DataFrame:
    """``issue_col`` is the name of the first rule whose failing condition is
    true, else null.  A null condition does not fire (``when`` semantics)."""
    expr = None
    for name, failing in reversed(list(rules)):
        expr = F.when(failing, F.lit(name)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return df.withColumn(issue_col, expr if expr is not None else F.lit(None).cast("string"))


def issue_summary(tagged: DataFrame, issue_col: str = "_dq_issue") -> DataFrame:
    """Rows per issue, the clean (null) group included, largest first."""
    return (tagged.groupBy(issue_col).agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col(issue_col).asc_nulls_first()))


def split_quarantine(tagged: DataFrame, at, issue_col: str = "_dq_issue"):
    """(clean, rejected): rejected rows carry their issue and ``_quarantine_ts``.

    Both are lazy filters over one tagged input; a caller writing both should
    write the tagged input once (or persist it) so the source is read once.
    """
    at_col = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    clean = tagged.filter(F.col(issue_col).isNull()).drop(issue_col)
    rejected = tagged.filter(F.col(issue_col).isNotNull()).withColumn("_quarantine_ts", at_col)
    return clean, rejected


def _violated(passing: Column) -> Column:
    # null counts as a violation
    return ~F.coalesce(passing, F.lit(False))


def expectation_counts(df: DataFrame, expectations, name: str = "expectations"):
    """Attach an ``Observation`` that counts rows and violations per rule in
    the same pass as whatever action consumes the returned DataFrame."""
    obs = Observation(name)
    aggs = [F.count(F.lit(1)).alias("__processed")]
    aggs += [F.count_if(_violated(cond)).alias(rule) for rule, cond, _ in expectations]
    return df.observe(obs, *aggs), obs


def expect_warn(df: DataFrame, expectations):
    """Keep every row; violations are counted (see :func:`expectation_counts`)."""
    return expectation_counts(df, expectations)


def expect_drop(df: DataFrame, expectations) -> DataFrame:
    """Remove rows that violate any of the given expectations."""
    out = df
    for _, cond, _ in expectations:
        out = out.filter(F.coalesce(cond, F.lit(False)))
    return out


def apply_expectations(df: DataFrame, expectations):
    """Mixed modes on one table: the guarded rows (``drop`` rules applied,
    ``warn`` rules only counted) and an Observation of every rule's
    processed and failed counts, gathered in the pass that consumes it."""
    observed, obs = expectation_counts(df, expectations)
    drops = [e for e in expectations if e[2] == "drop"]
    return expect_drop(observed, drops), obs


def expectation_report(obs: Observation, expectations) -> list[tuple[str, str, int, int]]:
    """(rule, mode, processed, failed) rows from a completed Observation."""
    got = obs.get
    return [(rule, mode, int(got["__processed"]), int(got[rule])) for rule, _, mode in expectations]


def expect_fail(df: DataFrame, expectations, min_rows: int = 1) -> DataFrame:
    """Check every rule and the row count in one aggregate pass; raise
    :class:`ExpectationFailed` naming the broken rules before anything is
    written, else return ``df`` unchanged."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_violated(cond)).alias(rule) for rule, cond, _ in expectations]
    row = df.agg(*aggs).first()
    problems = []
    if row["__rows"] < min_rows:
        problems.append(f"min_rows: {row['__rows']} rows, at least {min_rows} required")
    for rule, _, _ in expectations:
        if row[rule]:
            problems.append(f"{rule}: {row[rule]} violating rows")
    if problems:
        raise ExpectationFailed("expectation failed: " + "; ".join(problems))
    return df


def duplicate_audit(df: DataFrame, key: str) -> DataFrame:
    """Two rows: whole-row and by-key total, distinct and duplicate counts.

    Whole-row distinct compares nulls as equal (a struct of all columns is
    never null); the key's distinct count counts null as one value and
    ``null_keys`` reports null keys apart.  One aggregate pass.
    """
    k = F.col(key)
    stats = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
        (F.count_distinct(k) + F.max(F.when(k.isNull(), 1).otherwise(0))).alias("distinct_keys"),
        F.count(F.when(k.isNull(), 1)).alias("null_keys"),
    )
    scopes = F.array(
        F.struct(F.lit("row").alias("scope"), F.col("distinct_rows").alias("distinct_values"),
                 F.lit(0).cast("bigint").alias("null_keys")),
        F.struct(F.lit(key).alias("scope"), F.col("distinct_keys").cast("bigint").alias("distinct_values"),
                 F.col("null_keys").cast("bigint").alias("null_keys")),
    )
    return (stats.select("total_rows", F.inline(scopes))
            .select("scope", "total_rows", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
                    (F.col("total_rows") - F.coalesce("distinct_values", F.lit(0))).alias("duplicate_rows"),
                    "null_keys"))


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: source count, target count and their difference, from one
    aggregate over both inputs tagged by side."""
    both = (source.select(F.lit(True).alias("__src"))
            .unionByName(target.select(F.lit(False).alias("__src"))))
    return (both.agg(F.count_if("__src").alias("source_count"), F.count_if(~F.col("__src")).alias("target_count"))
            .withColumn("difference", F.col("source_count") - F.col("target_count")))


def length_profile(df: DataFrame, col: Column, name: str = "length") -> DataFrame:
    """Histogram of value lengths; null values form one group."""
    return df.groupBy(F.length(col).alias(name)).agg(F.count(F.lit(1)).alias("rows"))


def column_summary(df: DataFrame, value: str, time: str) -> DataFrame:
    """Row count, min/max/mean of ``value`` and the range of ``time``."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}"),
                  F.avg(F.col(value).cast("double")).alias(f"avg_{value}"),
                  F.min(time).alias(f"first_{time}"), F.max(time).alias(f"last_{time}"))


def revalidate(df: DataFrame, value: str, is_valid, repair) -> DataFrame:
    """One row: values failing ``is_valid`` before ``repair`` and those
    still failing after it (null values are not counted)."""
    before, after = is_valid(F.col(value)), is_valid(repair(F.col(value)))
    return df.agg(F.count_if(~before).alias("invalid_before"), F.count_if(~after).alias("invalid_after"))
