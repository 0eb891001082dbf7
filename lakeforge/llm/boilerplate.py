"""Removal of lines that a host repeats over many of its pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import stored

# Smallest shingle hashes that stand for what a page has of its own.
SKETCH = 8
# Line hashes of all hosts, 8 bytes each, that may be sent to every task, and
# the keys over which a host's pages are spread if there are more.
MOST_SENT, SPREAD = 2_000_000, 64


def _host(host: Column) -> Column:
    """A number that stands for a host; null is a host too."""
    return F.xxhash64(host, host.isNull())


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """A 64-bit hash that stands for a line without its outer blanks."""
    return F.xxhash64(F.trim(line))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shingles(line: Column) -> Column:
    """Hashes of all runs of three words, or of the whole line if it is shorter."""
    return _once(F.split(F.lower(F.trim(line)), r"\s+"), lambda words: F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))


def _hits(lines: Column) -> Column:
    """The keys of those lines that are among the host's ``repeated`` ones."""
    return F.array_intersect(F.transform(lines, _key), F.coalesce("repeated", F.array().cast("array<long>")))


def _with_repeated(pages: DataFrame, repeated: DataFrame, how: str) -> DataFrame:
    """``pages`` (``host``, ``t``) with the ``repeated`` lines of their host,
    without gathering a host's pages in one place."""
    if repeated.agg(F.coalesce(F.sum(F.size("repeated")), F.lit(0))).first()[0] <= MOST_SENT:
        return pages.join(F.broadcast(repeated), "host", how)
    spread = repeated.select("host", "repeated", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    part = F.pmod(F.xxhash64("t"), F.lit(SPREAD)).cast("int")
    return pages.withColumn("_part", part).join(spread, ["host", "_part"], how).drop("_part")


def _weights(held: DataFrame, counts: DataFrame) -> DataFrame:
    """One row (``page``, ``weight``) per page that has repeated lines: near
    copies of one page weigh as much as one together.

    What tells a page from others is the text outside its repeated lines.  In
    a near copy, most of that occurs in its sister pages too, either in other
    edited lines or in the repeated line that was edited.  So a page counts as
    one of ``n`` copies if half of its sketch is found on ``n`` pages.  Pages
    without any text of their own count as one.
    """
    line_texts = held.select("host", F.explode("lines").alias("line")).distinct()
    in_repeated = (line_texts.select("host", _key(F.col("line")).alias("key"), F.explode(_shingles(F.col("line"))).alias("mark"))
                   .join(counts, ["host", "key"]).select("host", "mark", "n"))
    marks = held.select("host", "page", F.explode_outer("sketch").alias("mark")).fillna(0, "mark")
    seen = (marks.groupBy("host", "mark").agg(F.count("*").alias("n")).union(in_repeated)
            .groupBy("host", "mark").agg(F.max("n").alias("n")).where("n > 1"))
    found = (marks.join(seen, ["host", "mark"], "left").groupBy("page")
             .agg(F.sort_array(F.collect_list(F.coalesce("n", F.lit(1))), False).alias("n")))
    return found.select("page", (1 / F.get("n", F.ceil(F.size("n") / 2).cast("int") - 1)).alias("weight"))


def boilerplate_lines(pages: DataFrame, host_col: str, text_col: str, max_ratio: float,
                      min_pages: int) -> DataFrame:
    """One row (``host``, ``repeated``) per host with boilerplate, ``repeated``
    being the hashes of its lines found on more than ``max_ratio`` of its pages
    and on ``min_pages`` at least.  Pages of equal text count once, and so do
    near copies of a page, as copies don't make its content boilerplate.  A
    host's list is at most as long as its mean number of lines per page over
    ``max_ratio``.
    """
    host = _host(F.col(host_col))
    page = pages.select(host.alias("host"), F.xxhash64(host, text_col).alias("page"), F.col(text_col).alias("t"))
    lines = F.filter(_lines(F.col("t")), lambda x: F.trim(x) != "")
    totals = page.groupBy("host").agg(F.countDistinct("page").alias("total"))
    counts = (page.select("host", "page", F.explode(F.array_distinct(F.transform(lines, _key))).alias("key"))
              .groupBy("host", "key").agg(F.countDistinct("page").alias("n")).where(F.col("n") >= min_pages)
              .join(totals, "host").where(F.col("n") > F.lit(max_ratio) * F.col("total")))
    counts = stored(counts, "repeated_lines")
    often = counts.groupBy("host").agg(F.collect_list("key").alias("repeated"))

    def parts(hits: Column) -> Column:
        own = F.filter(lines, lambda x: ~F.array_contains(hits, _key(x)))
        held = F.filter(lines, lambda x: F.array_contains(hits, _key(x)))
        return F.when(F.size(hits) > 0, F.struct(
            F.array_distinct(F.transform(held, lambda x: F.trim(x))).alias("lines"),
            F.slice(F.sort_array(F.array_distinct(F.flatten(F.transform(own, _shingles)))), 1, SKETCH).alias("sketch")))

    held = stored(_with_repeated(page, often, "inner").select("host", "page", _once(_hits(lines), parts).alias("parts")), "pages_with_repeats")
    held = held.where("parts is not null").select("host", "page", "parts.lines", "parts.sketch").dropDuplicates(["page"])
    weighed = stored(held.join(_weights(held, counts), "page").select("host", "weight", F.transform("lines", _key).alias("keys")), "page_weights")
    fewer = weighed.groupBy("host").agg(F.sum(1 - F.col("weight")).alias("fewer"))
    enough = (F.col("n") >= min_pages) & (F.col("n") > F.lit(max_ratio) * (F.col("total") - F.col("fewer")))
    return (weighed.select("host", "weight", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.sum("weight").alias("n"))
            .join(totals, "host").join(fewer, "host").where(enough).groupBy("host").agg(F.collect_list("key").alias("repeated")))


def drop_boilerplate(pages: DataFrame, host_col: str = "source", text_col: str = "text", max_ratio: float = 0.02,
                     min_pages: int = 5) -> DataFrame:
    """Take boilerplate lines out of every page.

    Returns all columns of ``pages`` with ``text_col`` cleaned and, added,
    ``dropped_lines``, how many lines went.  Other lines keep their order and
    form.

    Rows are never dropped; a page of boilerplate alone becomes empty text.
    Null text stays null.  Pages without a host count as one host.  Blank
    lines are never boilerplate.  Repeated rows and further columns come out
    as they came in, except that a ``dropped_lines`` column is replaced; an
    empty table gives an empty result.
    """
    repeated = stored(boilerplate_lines(pages, host_col, text_col, max_ratio, min_pages), "boilerplate")
    rows = pages.select(F.struct("*").alias("row"), _host(F.col(host_col)).alias("host"), F.col(text_col).alias("t"))
    lines = _lines(F.col("t"))

    def clean(hits: Column) -> Column:
        kept = F.filter(lines, lambda x: ~F.array_contains(hits, _key(x)))
        return F.when(F.size(hits) > 0, _once(kept, lambda k: F.struct(
            F.array_join(k, "\n").alias("t"), (F.size(lines) - F.size(k)).alias("dropped"))))

    cleaned = _with_repeated(rows, repeated, "left").select("row", "t", _once(_hits(lines), clean).alias("clean"))
    cleaned = cleaned.select("row", F.coalesce("clean.t", "t").alias("t"), F.coalesce("clean.dropped", F.lit(0)).alias("dropped_lines"))
    return cleaned.select(*[(F.col("t") if c == text_col else F.col("row")[c]).alias(c) for c in pages.columns if c != "dropped_lines"],
                          "dropped_lines")
