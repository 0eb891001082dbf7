"""Joins of dated facts with periods of validity that may overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_valid(facts: DataFrame, periods: DataFrame, keys: Sequence[str], day: str, first_day: str, last_day: str,
               prefer: Sequence[str], take: Sequence[str], bucket_days: int = 92) -> DataFrame:
    """Every different fact with the columns ``take`` of the period that holds
    on its ``day``: of those with equal ``keys`` and ``first_day <= day <=
    last_day`` (null: open-ended), the greatest by ``prefer`` wins.  Facts
    without one keep nulls, repeated facts become one row, and null keys match
    nothing.

    Periods are cut into buckets of ``bucket_days``, clipped to the days that
    facts have, so facts of one frequent key spread over as many tasks as
    there are buckets, and each meets only periods near its day.
    """
    span = facts.agg(F.min(day).alias("a"), F.max(day).alias("b")).first()

    def number(c: Column) -> Column:
        return F.floor(F.unix_date(c) / bucket_days)

    start = F.greatest(F.col(first_day), F.lit(span["a"]).cast("date"))
    end = F.least(F.coalesce(F.col(last_day), F.lit(span["b"]).cast("date")), F.lit(span["b"]).cast("date"))
    order = F.struct(*prefer, *[c for c in take if c not in prefer])
    cut = (periods.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col(first_day).alias("__from"),
                          F.coalesce(F.col(last_day), F.lit(span["b"]).cast("date")).alias("__to"), order.alias("__period"), start.alias("__a"), end.alias("__b"))
           .where("__a <= __b").distinct().withColumn("__bucket", F.explode(F.sequence(number(F.col("__a")), number(F.col("__b"))))))
    match = (number(F.col(day)) == F.col("__bucket")) & F.col(day).between(F.col("__from"), F.col("__to"))
    for k in keys:
        match = match & (F.col(k) == F.col(f"__{k}"))
    best = facts.join(cut, match, "left").groupBy(*facts.columns).agg(F.max("__period").alias("__period"))
    return best.select(*facts.columns, *[F.col(f"__period.{c}").alias(c) for c in take])
