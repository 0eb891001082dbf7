"""A hidden Markov language model over whole texts, trained by Baum-Welch.

A word is emitted in two steps: the hidden state picks a symbol, and the
symbol the word.  The commonest words and the end of a text are symbols of
their own; all other words share symbols by their last letters, and a word's
part in its symbol follows its count.  An absolute discount on these counts
pays for unknown words, which are spelled byte by byte, so that all texts
together have probability 1 at most.  The tables that states need stay small,
while word counts may grow with the corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import sliced, stored

OWN_SYMBOLS = 2000
ENDINGS = 1024
SYMBOLS = 1 + OWN_SYMBOLS + ENDINGS
END, UNKNOWN = 0, SYMBOLS
# Most words whose counts every task holds; the others are joined.
FREQUENT = 100_000
FLUSH = 500_000
# Bytes of a window in the spelling of unknown words.
SPELLED = 4
SEGMENT, SEGMENTS = 256, 1024


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text between ASCII white space, A-Z lower-cased."""
    return (text or b"").lower().split()


def ending(word: bytes) -> int:
    """The shared symbol of a word."""
    return 1 + OWN_SYMBOLS + zlib.crc32(word[-3:]) % ENDINGS


def _key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush() -> pa.RecordBatch:
        words = list(counts)
        return pa.record_batch([pa.array(words, pa.binary()), pa.array(map(ending, words), pa.int32()),
                                pa.array(counts.values(), pa.int64())], names=["word", "symbol", "n"])

    counts: Counter[bytes] = Counter()
    for batch in sliced(batches):
        for text in batch["text"]:
            counts.update(words_of(text.as_py()))
            if len(counts) > FLUSH:
                yield flush()
                counts.clear()
    yield flush()


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [_key(w) for w in batch["word"].to_pylist()]
        yield pa.record_batch([pa.array(keys, pa.int64()), batch["n"]], names=["key", "n"])


def _byte_windows(words: list[bytes]) -> np.ndarray:
    """Codes of the ``SPELLED`` bytes that end at each byte of ``words``, where
    blanks lead every word and end the last one."""
    lead = b" " * (SPELLED - 1)
    raw = np.frombuffer(b"".join(lead + w for w in words) + lead, np.uint8).astype(np.int64)
    return sum(raw[i:len(raw) - SPELLED + 1 + i] << 8 * (SPELLED - 1 - i) for i in range(SPELLED))


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, n = np.unique(_byte_windows(batch["word"].to_pylist()), return_counts=True)
        yield pa.record_batch([pa.array(codes), pa.array(n)], names=["code", "n"])


class Speller:
    """Probability of a word's bytes, each given the ones before it; each
    order of context is smoothed by the next shorter one."""

    def __init__(self, counts: dict[int, int]):
        codes, n = np.array(list(counts), np.int64), np.array(list(counts.values()), float)
        self.orders = []
        for order in range(1, SPELLED + 1):
            own = codes & ((1 << 8 * order) - 1)
            self.orders.append((self._summed(own, n), self._summed(own >> 8, n)))

    @staticmethod
    def _summed(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, at = np.unique(codes, return_inverse=True)
        return np.append(found, 1 << 40), np.append(np.bincount(at, n, len(found)), 0)

    @staticmethod
    def _look_up(table: tuple[np.ndarray, np.ndarray], codes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(table[0], codes)
        return np.where(table[0][at] == codes, table[1][at], 0)

    def log_chances(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of every word with its end."""
        if not words:
            return np.empty(0)
        codes, chance = _byte_windows(words), 1 / 256
        for order, (whole, context) in enumerate(self.orders, 1):
            own = codes & ((1 << 8 * order) - 1)
            chance = (self._look_up(whole, own) + 2 * chance) / (self._look_up(context, own >> 8) + 2)
        sizes = np.array([len(w) + SPELLED - 1 for w in words])
        begins = np.cumsum(sizes) - sizes
        logs = np.concatenate([[0], np.cumsum(np.log10(chance))])
        return logs[begins + sizes - SPELLED + 2] - logs[begins]  # further blanks are certain


@dataclass
class Vocabulary:
    """Counts of the training texts: totals, frequent words, and per symbol
    the log of its total and its share for unknown words."""

    tokens: int
    distinct: int
    texts: int
    discount: float
    frequent: list[tuple[bytes, int]]
    log_total: np.ndarray
    unknown: np.ndarray


def read_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Sum up a table of word counts (``word``, ``symbol``, ``n``)."""
    least, held = 1, 0
    for n, kinds in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        held += kinds
        if held > FREQUENT:
            least = n + 1
            break
    frequent = sorted(((bytes(r["word"]), r["n"]) for r in counts.where(F.col("n") >= least).select("word", "n").collect()),
                      key=lambda w: (-w[1], w[0]))
    rows = counts.groupBy("symbol").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"), F.expr("count_if(n = 1)"),
                                        F.expr("count_if(n = 2)")).collect()
    total, kinds = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
    once, twice = sum(r[3] for r in rows), sum(r[4] for r in rows)
    for r in rows:
        total[r["symbol"]], kinds[r["symbol"]] = r["n"], r["kinds"]
    tokens, distinct = int(total.sum()) + texts, int(kinds.sum()) + (texts > 0)
    for word, n in frequent[:OWN_SYMBOLS]:
        total[ending(word)] -= n
        kinds[ending(word)] -= 1
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    unknown = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
    unknown[:1 + OWN_SYMBOLS] = 0
    return Vocabulary(tokens, distinct, texts, discount, frequent, np.log10(np.maximum(total, 1)), unknown)


SEQUENCES = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("train", pa.bool_()), ("n_tokens", pa.int64()),
                       ("known", pa.int64()), ("base", pa.float64()), ("inside", pa.float64()),
                       ("symbols", pa.binary()), ("keys", pa.list_(pa.int64())), ("places", pa.list_(pa.int32())),
                       ("spelled", pa.list_(pa.float32()))])


def _sequence(vocabulary: Vocabulary, speller: Speller, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn texts into symbols, sum the logs of frequent words, and name the
    other words by hash and place, and in new texts also by spelling."""
    index = {word: i for i, (word, _) in enumerate(vocabulary.frequent)}
    n = np.array([n for _, n in vocabulary.frequent] + [0], float)
    symbol = np.array([i + 1 if i < OWN_SYMBOLS else ending(w) for i, (w, _) in enumerate(vocabulary.frequent)] + [0])
    inside = np.log10(np.maximum(n - vocabulary.discount, 1e-9)) - vocabulary.log_total[symbol]
    inside[:OWN_SYMBOLS] = 0
    base, inside[-1] = np.log10(n + 1), 0
    row = TaskContext.get().partitionId() << 33
    for batch in sliced(batches):
        rows = []
        for doc, train, text in zip(batch["id"].to_pylist(), batch["train"].to_pylist(), batch["text"]):
            words = words_of(text.as_py())
            found = np.fromiter((index.get(w, -1) for w in words), np.int64, len(words))
            symbols, places = np.append(symbol[found], END).astype("<u2"), np.flatnonzero(found < 0)
            rare = [words[i] for i in places]
            symbols[places] = [ending(w) for w in rare]
            rows.append((row, doc, train, len(words) + 1, len(words) - len(rare) + (vocabulary.texts > 0),
                         base[found].sum() + np.log10(vocabulary.texts + 1), inside[found].sum()
                         - vocabulary.log_total[symbols[places]].sum(), symbols.tobytes(), [_key(w) for w in rare], places,
                         [] if train else speller.log_chances(rare)))
            row += 1
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), SEQUENCES)], schema=SEQUENCES)


@dataclass
class Model:
    """Start, transition and emission probabilities of the hidden states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def untrained(cls, shares: np.ndarray, states: int, seed: int = 7) -> Model:
        emit = shares * np.random.default_rng(seed).lognormal(0, 0.5, (states, len(shares)))
        move = np.full((states, states), 0.05 / max(states - 1, 1)) + np.eye(states) * 0.95
        return cls(np.full(states, 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def expected_counts(model: Model, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions (one forward-backward pass) of
    texts that follow each other in ``symbols``.  The stream is cut into
    segments that run side by side; a symbol after an end starts anew."""
    states, size = len(model.start), min(SEGMENT, len(symbols))
    rows = -(-len(symbols) // size)
    grid = np.full(rows * size, END, np.int64)
    grid[:len(symbols)] = symbols
    real = np.ascontiguousarray((np.arange(rows * size) < len(symbols)).reshape(rows, size).T)
    grid = np.ascontiguousarray(grid.reshape(rows, size).T)
    fresh = np.ones((size, rows), bool)
    fresh[1:] = grid[:-1] == END
    emit, move, start = (x.astype(np.float32) for x in (model.emit, model.move, model.start[:, None]))
    seen = np.take(emit, grid, axis=1)
    ahead = np.empty_like(seen)
    for t in range(size):
        joint = ahead[:, t]
        np.multiply(np.where(fresh[t], start, move.T @ ahead[:, t - 1]) if t else start, seen[:, t], out=joint)
        scale = joint.sum(0)
        joint /= scale
        seen[:, t] /= scale
    back, pull = np.ones_like(seen), seen
    for t in range(size - 1, 0, -1):
        pull[:, t] *= back[:, t]
        back[:, t - 1] = np.where(fresh[t], 1, move @ pull[:, t])
    back *= ahead
    back *= real
    pull[:, 1:] *= ~fresh[1:] & real[1:]
    moves = ahead[:, :-1].reshape(states, -1) @ pull[:, 1:].reshape(states, -1).T * model.move
    flat = grid.ravel()
    emissions = np.stack([np.bincount(flat, own.ravel(), SYMBOLS) for own in back])
    return (back * fresh).sum((1, 2)), moves, emissions


def _gather(model: Model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expected counts of a task as rows: one per symbol, then the moves from
    each state, then the starts."""
    states = len(model.start)
    total = np.zeros((SYMBOLS + states + 1, states))
    for batch in sliced(batches):
        joined = np.concatenate([np.frombuffer(x.as_py(), "<u2") for x in batch["symbols"]] or [np.empty(0, "<u2")])
        for k in range(0, len(joined), SEGMENT * SEGMENTS):
            starts, moves, emissions = expected_counts(model, joined[k:k + SEGMENT * SEGMENTS])
            total += np.vstack([emissions.T, moves, starts])
    used = np.flatnonzero(total.any(1))
    yield pa.record_batch([pa.array(used), *[pa.array(total[used, k]) for k in range(states)]],
                          names=["row", *[f"s{k}" for k in range(states)]])


def train(sequences: DataFrame, shares: np.ndarray, states: int, rounds: int) -> Model:
    """Baum-Welch: tasks gather expected counts, Spark sums them per row, and
    the driver gets one row per symbol and state."""
    model, names = Model.untrained(shares, states), [f"s{k}" for k in range(states)]
    schema = "row long, " + ", ".join(f"{n} double" for n in names)
    for _ in range(rounds):
        summed = (sequences.select("symbols").mapInArrow(partial(_gather, model), schema)
                  .groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).collect())
        total = np.zeros((SYMBOLS + states + 1, states))
        for r in summed:
            total[r["row"]] = r[1:]
        emit = total[:SYMBOLS].T + 10 * shares
        move, start = total[SYMBOLS:-1] + 0.01, total[-1] + 0.01
        model = Model(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))
    return model


def log_likelihoods(model: Model, unknown: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 likelihood of every symbol sequence, by the scaled forward
    recursion over its whole length.  All texts advance together, long ones
    first, so that each step works on those not yet ended."""
    emit = np.column_stack([model.emit, model.emit @ unknown])
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order])
    flat = np.concatenate([texts[i] for i in order]).astype(np.int64)
    begins = np.cumsum(sizes) - sizes
    left = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    found, ahead, start = np.zeros(len(texts)), None, model.start[:, None]
    for t, n in enumerate(left.tolist()):
        joint = (start if ahead is None else model.move.T @ ahead[:, :n]) * np.take(emit, flat[begins[:n] + t], axis=1)
        scale = joint.sum(0)
        found[:n] += np.log10(scale)
        ahead = joint / scale
    result = np.empty(len(texts))
    result[order] = found
    return result


def _score(model: Model, vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, returned = [], []
        for symbols, places in zip(batch["symbols"], batch["unknown"].to_pylist()):
            text, places = np.frombuffer(symbols.as_py(), "<u2").copy(), np.array(places or [], np.int64)
            returned.append(vocabulary.log_total[text[places]].sum())  # unknown words have no part in a symbol
            text[places] = UNKNOWN
            texts.append(text)
        if texts:
            likelihood = log_likelihoods(model, vocabulary.unknown, texts) + returned
            yield pa.record_batch([batch["row"], pa.array(likelihood)], names=["row", "likelihood"])


def score_texts(docs: DataFrame, train_col: str, id_col: str = "doc_id", text_col: str = "text", states: int = 8,
                rounds: int = 6) -> DataFrame:
    """Train on the rows where ``train_col`` is true, and score all whole texts.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (add-one unigram
    model) and ``score``, both log10 probabilities of the text.

    Null and empty texts are one end.  Rows with a null id or null
    ``train_col`` are scored but not learned from; repeated rows count and
    come out as often as they came in.  Other columns are ignored; an empty
    table gives an empty result.  Without training rows every word is unknown.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(train_col, F.lit(False)).alias("train"),
                        F.col(text_col).cast("binary").alias("text"))
    learned = texts.where("train")
    counts = stored(learned.select("text").mapInArrow(_count, "word binary, symbol int, n long")
                    .groupBy("word", "symbol").agg(F.sum("n").alias("n")), "word_counts")
    vocabulary = read_vocabulary(counts, learned.count())
    once = counts.where("n = 1").select("word").mapInArrow(_count_windows, "code long, n long")
    speller = Speller(dict(once.groupBy("code").agg(F.sum("n")).collect()))
    sequences = stored(texts.mapInArrow(
        partial(_sequence, vocabulary, speller), "row long, id long, train boolean, n_tokens long, known long, base double, "
        "inside double, symbols binary, keys array<long>, places array<int>, spelled array<float>"), "sequences")

    shares = 10 ** vocabulary.log_total
    shares[1:1 + OWN_SYMBOLS] = 1
    shares[1:1 + min(OWN_SYMBOLS, len(vocabulary.frequent))] = [n for _, n in vocabulary.frequent[:OWN_SYMBOLS]]
    shares[END] = vocabulary.texts + 1
    model = train(sequences.where("train"), shares / shares.sum(), states, rounds)

    hashed = counts.mapInArrow(_hash_words, "key long, n long").groupBy("key").agg(F.max("n").alias("n"))
    rare = (sequences.select("row", F.explode(F.arrays_zip("keys", "places", "spelled")).alias("w"))
            .select("row", F.col("w.keys").alias("key"), F.col("w.places").alias("place"), "w.spelled"))
    new = F.col("n").isNull()
    looked_up = (rare.join(hashed, "key", "left")
                 .select("row", "n", F.when(new, F.col("place")).alias("place"), F.when(new, F.col("spelled")).alias("spelled"))
                 .repartition("row").groupBy("row")
                 .agg(F.count("n").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"),
                      F.sum(F.log10(F.col("n") - vocabulary.discount)).alias("more_inside"),
                      F.sum("spelled").alias("spelled"), F.collect_list("place").alias("unknown")))
    rest = stored(looked_up, "rare_words")
    known = sequences.where("train").select("row", "symbols", F.lit(None).cast("array<int>").alias("unknown"))
    heard = sequences.where("not train").select("row", "symbols").join(rest.select("row", "unknown"), "row", "left")
    scored = known.unionByName(heard).mapInArrow(partial(_score, model, vocabulary), "row long, likelihood double")
    none = F.lit(0.0)
    size = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return (sequences.select("row", "id", "n_tokens", "known", "base", "inside").join(rest.drop("unknown"), "row", "left")
            .join(scored, "row")
            .select(F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + F.coalesce("more_base", none) - F.col("n_tokens") * size).alias("base_score"),
                    (F.col("likelihood") + F.col("inside") + F.coalesce("more_inside", none)
                     + F.coalesce("spelled", none)).alias("score")))
