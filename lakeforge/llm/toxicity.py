"""Toxicity scores from a weighted lexicon learned on labelled documents."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import free_names, sliced, stored

# Letters that are drawn like Latin ones (Cyrillic, Greek), the digits and
# signs that replace letters, and ``l``, which ``1`` and ``|`` also stand for.
LOOKALIKES = "авекмнорстухіјѕԁɡαβεικνορτυχ0134578@$|l"
LATIN = "abekmhopctyxijsdgabeiknoptuxoieastbasii"
# Harmless phrases that hold an insult.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish")
SHORTEST, LONGEST = 4, 8


def folded(text: Column) -> Column:
    """Lower case with lookalike letters, digits and signs read as letters."""
    return F.translate(F.lower(text), LOOKALIKES, LATIN)


@dataclass
class Lexicon:
    """Weighted word beginnings, phrases that excuse them, and the logistic
    curve from a text's weighted density to a score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    middle: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        excused = set(self.exceptions)
        for text in excused | self.weights.keys():
            machine.add_word(text, (len(text), self.weights.get(text), text in excused))
        machine.make_automaton()
        return machine


def density(machine: ahocorasick.Automaton, text: str) -> float:
    """Summed weight of the terms that begin a word of a folded text, outside
    exception phrases, over the logarithm of its length."""
    if not len(machine):
        return 0.0
    hits, excused = {}, []
    for end, (size, weight, excuses) in machine.iter(text):
        start = end - size + 1
        if start and text[start - 1].isalnum():
            continue
        if excuses and not text[end + 1:end + 2].isalnum():
            excused.append((start, end))
        if weight is not None:
            hits[start] = max(weight, hits.get(start, 0.0))
    total, excused_to, excused = 0.0, -1, sorted(excused, reverse=True)
    for at in sorted(hits):
        while excused and excused[-1][0] <= at:
            excused_to = max(excused_to, excused.pop()[1])
        total += hits[at] if at > excused_to else 0.0
    return total / (1 + math.log10(1 + len(text) / 1000))


def _densities(lexicon: Lexicon, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    machine = lexicon.automaton()
    for batch in sliced(batches):
        values = [density(machine, t.as_py() or "") for t in batch["text"]]
        yield pa.record_batch([batch["id"], pa.array(values, pa.float64())], names=["id", "density"])


def _with_density(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    return texts.select("id", folded(F.col("text")).alias("text")).mapInArrow(
        partial(_densities, lexicon), "id long, density double")


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled texts of each class, picked by a hash of
    the id.  Only that many ids are broadcast, so the texts are not shuffled."""
    order = F.xxhash64("id")
    picked = [labels.where(F.col("label") == c).select("id", "label").distinct().orderBy(order, "id").limit(per_class)
              for c in (0, 1)]
    return docs.join(F.broadcast(picked[0].unionByName(picked[1])), "id").select("id", "text", "label")


def _cut(densities: list[tuple[float, int]]) -> float:
    """The density that separates both classes with the smallest sum of error
    rates: the middle of the widest gap that does."""
    values = np.array([d for d, _ in densities])
    toxic = np.array([x for _, x in densities], bool)
    edges = np.unique(np.append(values, 0.0))
    missed = np.searchsorted(np.sort(values[toxic]), edges, "right") / max(toxic.sum(), 1)
    blamed = 1 - np.searchsorted(np.sort(values[~toxic]), edges, "right") / max((~toxic).sum(), 1)
    errors = missed + blamed
    best = np.flatnonzero(errors[:-1] <= errors.min() + 1e-12)
    if not len(best):
        return float(edges[-1]) + 1
    gap = best[np.argmax(edges[best + 1] - edges[best])]
    return float(edges[gap] + edges[gap + 1]) / 2


def learn_lexicon(docs: DataFrame, labels: DataFrame, per_class: int = 4000, min_share: float = 0.03,
                  min_precision: float = 0.85, size: int = 500, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn the words and word beginnings that mark toxic documents.

    ``docs`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label`` (0
    or 1).  The sample holds at most ``per_class`` documents of each class.
    A term needs ``min_share`` of the toxic documents and ``min_precision``
    as the toxic part of its two class rates; its weight is the log of their
    ratio.  Of terms that begin alike, the one in most toxic documents stays,
    the longest among equals.  Whole words that begin like a term but are no
    commoner in toxic texts join the exceptions.  The curve's middle is where
    the sample's densities separate best.  Without toxic labels the lexicon
    is empty.
    """
    sample = stored(labelled_sample(docs, labels, per_class), "toxicity_sample")
    seen = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = seen.get(1, 0), seen.get(0, 0)
    if not toxic:
        return Lexicon({}, [])
    words = F.array_distinct(F.split(folded(F.col("text")), r"[^\p{L}\p{N}]+"))
    starts = F.array_distinct(F.concat(F.transform(words, lambda w: F.concat(w, F.lit(" "))), F.flatten(F.transform(
        words, lambda w: F.transform(F.sequence(F.lit(SHORTEST), F.lit(LONGEST)), lambda n: w.substr(F.lit(1), n))))))
    share_toxic, share_clean = (F.col("toxic") + 0.5) / (toxic + 1), (F.col("clean") + 0.5) / (clean + 1)
    terms = stored(sample.select("label", F.explode(starts).alias("term")).where(F.length("term") >= SHORTEST)
                   .groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
                   .withColumn("precision", share_toxic / (share_toxic + share_clean)), "toxicity_terms")
    found = (terms.where(~F.col("term").endswith(" ") & (F.col("toxic") >= max(2, min_share * toxic))
                         & (F.col("precision") >= min_precision))
             .select("term", F.log(share_toxic / share_clean).alias("weight"))
             .orderBy(F.desc("toxic"), F.desc(F.length("term")), "term").limit(size * (LONGEST - SHORTEST + 1)).collect())
    weights: dict[str, float] = {}
    for row in found:
        if len(weights) < size and not any(row["term"].startswith(t) or t.startswith(row["term"]) for t in weights):
            weights[row["term"]] = row["weight"]
    fold = str.maketrans(LOOKALIKES, LATIN)
    excused = [x.lower().translate(fold) for x in exceptions]
    if weights:
        begins = F.substring_index("term", " ", 1).rlike("^(" + "|".join(map(re.escape, weights)) + ")")
        excused += [r["term"].strip() for r in terms.where(
            F.col("term").endswith(" ") & begins & (F.col("clean") >= 3) & (F.col("precision") <= 0.5))
            .orderBy(F.desc("clean"), "term").limit(size).collect()]
    lexicon = Lexicon(weights, excused)
    densities = _with_density(sample, lexicon).join(sample.select("id", "label"), "id").select("density", "label")
    lexicon.middle = max(_cut([tuple(r) for r in densities.collect()]), 1e-6)
    lexicon.slope = 4 / lexicon.middle
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: (``id_col``, ``density``, ``score`` 0 to 1,
    ``predicted`` 1 from a score of 0.5 on).

    Null and empty texts, and all texts under an empty lexicon, have density
    0 and are predicted 0.  Repeated rows and null ids come out as they came
    in; other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    score = 1 / (1 + F.exp(F.lit(lexicon.slope) * (F.lit(lexicon.middle) - F.col("density"))))
    return (_with_density(texts, lexicon).select(F.col("id").alias(id_col), "density", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def _keep_clean(lexicon: Lexicon, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the rows below a score of 0.5, without the folded text."""
    machine = lexicon.automaton()
    for batch in sliced(batches):
        clean = [density(machine, t.as_py() or "") < lexicon.middle for t in batch.columns[-1]]
        rows = pa.RecordBatch.from_arrays(batch.columns[:-1], schema=pa.schema(list(batch.schema)[:-1]))
        yield rows.filter(pa.array(clean, pa.bool_()))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``score_toxicity``
    would predict 0 for.  Null and empty texts stay."""
    extended = docs.select("*", folded(F.col(text_col)).alias(*free_names(docs, "folded")))
    return extended.mapInArrow(partial(_keep_clean, lexicon), docs.schema)
