"""Quality rules: document histograms against language references."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import free_names, sliced, stored

# The most frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to a in is that for as was with be by on from this are it not or at which have".split(),
    "fr": "le la de des les et un une est en que qui dans pour pas sur par au avec du ce il ne se".split(),
    "de": "der die und das in den von zu mit ist des ein nicht sich auf eine dem im auch es an als für er".split(),
    "es": "el la de que y en un una los las se del por con para su no es al lo como más o pero".split(),
}
SYMBOLS = b"#*$%&|<>"
# One class for each ASCII character; bytes of other characters share the last.
CHARACTER_CLASSES = ("lower", "upper", "digit", "space", "line", "stop", "shout", "quote", "bracket", "symbol", "other",
                     "beyond_ascii")
WINDOW = 5
# Base rules: least words, and most words in repeated windows in percent.
MIN_WORDS, MAX_REPEATED = 10, 20


def _byte_classes() -> np.ndarray:
    groups = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r\v\f", b".,;:",
              b"!?", b"'\"", b"()[]{}", SYMBOLS]
    table = np.full(256, len(groups), np.uint8)
    for k, group in enumerate(groups):
        table[list(group)] = k
    table[128:] = len(groups) + 1
    return table


BYTE_CLASS = _byte_classes()
VOCABULARY = {w.encode(): k for k, w in enumerate(dict.fromkeys(w for ws in COMMON_WORDS.values() for w in ws))}
NOT_LETTER = re.compile(rb"^[\x00-\x40\x5b-\x60\x7b-\x7f]+|[\x00-\x40\x5b-\x60\x7b-\x7f]+$")


def repeated_words(words: list[bytes]) -> int:
    """Words inside any window of five words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered = last = 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + WINDOW - max(i, last)
            last = i + WINDOW
    return covered


def measure(text: bytes | None) -> tuple:
    """Counts and histograms of one UTF-8 text."""
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    continuation = np.count_nonzero((np.frombuffer(joined, np.uint8) & 0xC0) == 0x80) if joined else 0
    lines = [x for x in text.split(b"\n") if x.split()]
    raw = np.frombuffer(text, np.uint8)
    counts = np.bincount(raw, minlength=256)
    classes = np.bincount(BYTE_CLASS, counts[:256], len(CHARACTER_CLASSES))
    common = np.zeros(len(VOCABULARY) + 1, np.int64)
    for word, n in Counter(words).items():
        common[VOCABULARY.get(word, VOCABULARY.get(NOT_LETTER.sub(b"", word), -1))] += n
    return (len(words), len(joined) - int(continuation), int(counts[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
            repeated_words(words), classes.astype(int).tolist(), common.tolist())


SCHEMA = pa.schema([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("classes", pa.list_(pa.int64())),
                    ("common", pa.list_(pa.int64()))])


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        rows = list(zip(*(measure(t.as_py()) for t in batch["text"]))) or [()] * len(SCHEMA)
        columns = [pa.array(r, f.type) for r, f in zip(rows, SCHEMA)]
        kept = [n for n in batch.schema.names if n != "text"]
        yield pa.record_batch([batch[n] for n in kept] + columns, names=kept + SCHEMA.names)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) between rows of shares."""
    m = (p + q) / 2

    def part(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(m > 0, m, 1)), 0).sum(-1)

    return np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(-1, keepdims=True), 1)


def references(measured: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Mean character-class and common-word shares per language, over all its
    documents that pass the base rules.  The driver gets one row per language
    and bin."""
    bins = F.posexplode(F.concat("classes", "common")).alias("bin", "n")
    total = F.when(F.col("bin") < len(CHARACTER_CLASSES), F.col("chars")).otherwise(F.col("n_words"))
    chars = F.aggregate("classes", F.lit(0).cast("long"), lambda a, x: a + x).alias("chars")
    rows = (measured.where("lang in ({})".format(", ".join(f"'{x}'" for x in COMMON_WORDS))).where("not base_failed")
            .select("lang", "n_words", chars, bins)
            .groupBy("lang", "bin").agg(F.avg(F.col("n") / total).alias("share")).collect())
    found: dict[str, np.ndarray] = {}
    for r in rows:
        found.setdefault(r["lang"], np.zeros(len(CHARACTER_CLASSES) + len(VOCABULARY) + 1))[r["bin"]] = r["share"]
    return {k: (v[:len(CHARACTER_CLASSES)], v[len(CHARACTER_CLASSES):]) for k, v in found.items()}


def _verdicts(refs: dict, limits: dict, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character and word distance and verdict of each measured document."""
    n, words = batch.num_rows, batch["n_words"].to_numpy()
    classes = _shares(np.array(batch["classes"].to_pylist(), float).reshape(n, -1))
    common = _shares(np.array(batch["common"].to_pylist(), float).reshape(n, -1))
    char_by = {k: divergence(classes, r[0]) for k, r in refs.items()}
    word_by = {k: divergence(common, r[1]) for k, r in refs.items()}
    char, word = np.zeros(n), np.zeros(n)
    for i, lang in enumerate(batch["lang"].to_pylist() if refs else []):
        own = lang if lang in refs else min(refs, key=lambda k: (word_by[k][i], k))
        char[i], word[i] = char_by[own][i], word_by[own][i]
    allowed = limits["max_distance"] + limits["allowance"] / np.sqrt(np.maximum(words, 1))
    far = (words >= limits["min_words"]) & ((char + word) / 2 > allowed)
    repeated = batch["n_repeat_words"].to_numpy()
    return char, word, ~far & (words >= MIN_WORDS) & (100 * repeated <= MAX_REPEATED * words)


def _judge(refs: dict, limits: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        names = [x for x in batch.schema.names if x not in ("classes", "common", "lang")]
        yield pa.record_batch([*[batch[x] for x in names], *map(pa.array, _verdicts(refs, limits, batch))],
                              names=[*names, "char_distance", "word_distance", "kept"])


def _keep_good(refs: dict, limits: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the kept rows, without the two helper columns at the end."""
    for batch in sliced(batches):
        text, lang = batch.columns[-2:]
        own = next(_measure_batches([pa.record_batch([text, lang], names=["text", "lang"])]))
        rows = pa.RecordBatch.from_arrays(batch.columns[:-2], schema=pa.schema(list(batch.schema)[:-2]))
        yield rows.filter(pa.array(_verdicts(refs, limits, own)[2]))


MEASURED = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, classes array<long>, common array<long>")


def _measured(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    failed = F.col("n_words") < MIN_WORDS
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")
    return stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).cast("string").alias("lang"),
                              F.col(text_col).cast("binary").alias("text"))
                  .mapInArrow(_measure_batches, MEASURED).withColumn("base_failed", failed | repeats), "measured")


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     max_distance: float = 0.2, allowance: float = 0.25, min_words: int = 20) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge_quality``
    keeps.  Texts are measured again rather than joined, so they are not
    shuffled, and repeated rows and null ids need no rule of their own."""
    refs = references(_measured(docs, id_col, text_col, lang_col))
    limits = {"max_distance": max_distance, "allowance": allowance, "min_words": min_words}
    text, lang = free_names(docs, "text", "lang")
    extended = docs.select("*", F.col(text_col).cast("binary").alias(text), F.col(lang_col).cast("string").alias(lang))
    return extended.mapInArrow(partial(_keep_good, refs, limits), docs.schema)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  max_distance: float = 0.2, allowance: float = 0.25, min_words: int = 20) -> DataFrame:
    """Judge every document by its counts and by how far its character-class
    and common-word histograms lie from those of its language.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, the two distances
    ``char_distance`` and ``word_distance`` (Jensen-Shannon, 0 to 1) and
    ``kept``.  A document fails the base rules with under ten words, or with
    over a fifth of them in repeated windows of five.  From ``min_words`` on it
    also fails if the mean of the two distances exceeds ``max_distance`` plus
    ``allowance`` over the root of its word count, since short texts have
    rough histograms.

    Null and empty texts have no words and fail.  A null or unknown language
    is replaced by the one whose common words fit best.  Repeated rows and
    null ids come out as they came in; other columns are ignored; an empty
    table gives an empty result.
    """
    measured = _measured(docs, id_col, text_col, lang_col)
    limits = {"max_distance": max_distance, "allowance": allowance, "min_words": min_words}
    judged = measured.mapInArrow(
        partial(_judge, references(measured), limits),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, char_distance double, word_distance double, kept boolean")
    return judged.withColumnRenamed("doc_id", id_col)
