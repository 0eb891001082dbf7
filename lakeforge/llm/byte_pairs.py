"""Byte-pair encoding by the last token of every prefix, and decoding."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.common import sliced
from lakeforge.llm.tokens import IDS, PartCache

# The split pattern published with the rank files: contractions, words,
# numbers, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Neighbours(dict):
    """Whether two tokens stay apart when their bytes are encoded together,
    by ``left << 32 | right``; up to ``keep`` answers are kept.

    Merges happen in order of rank.  A token's edge therefore grows through
    known pieces at known ranks, and the two tokens join if at some time the
    pieces at their border merge before either of them grows.
    """

    def __init__(self, ranks: dict[bytes, int], tokens: dict[int, bytes], keep: int):
        super().__init__()
        self.ranks, self.tokens, self.keep = ranks, tokens, keep
        self.edges: dict[tuple[int, bool], list[tuple[int, bytes]]] = {}

    def parts(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two pieces whose merge makes a token."""
        pieces = [token[i:i + 1] for i in range(len(token))]
        while len(pieces) > 2:
            _, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])))
            pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
        return (pieces[0], pieces[1]) if len(pieces) == 2 else None

    def growth(self, rank: int, at_end: bool) -> list[tuple[int, bytes]]:
        """A token's pieces at one edge, smallest first, each with the rank at
        which it grows into the next."""
        known = self.edges.get((rank, at_end))
        if known is None:
            token, known = self.tokens[rank], [(len(self.ranks), self.tokens[rank])]
            while halves := self.parts(token):
                grows, token = self.ranks[token], halves[at_end]
                known.append((grows, token))
            self.edges[rank, at_end] = known = known[::-1]
        return known

    def __missing__(self, pair: int) -> bool:
        left, right = self.growth(pair >> 32, True), self.growth(pair & 0xFFFFFFFF, False)
        i = j = 0
        while True:
            (grows_left, x), (grows_right, y) = left[i], right[j]
            joins = self.ranks.get(x + y)
            apart = joins is None or joins >= grows_left or joins > grows_right
            if not apart or (i + 1 == len(left) and j + 1 == len(right)):
                break
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1
        if len(self) > self.keep:
            self.clear()
        self[pair] = apart
        return apart


class PrefixEncoder:
    """Exact byte-pair encoding that can grow and be cut at any byte.

    An encoding is valid exactly if each two neighbouring tokens stay apart
    when their bytes are encoded together, and every prefix has one valid
    encoding.  So a table with the last token of each prefix holds the
    encodings of all prefixes.  Appending fills the table further; after an
    edit only the bytes from there on are encoded again.
    """

    def __init__(self, ranks: dict[bytes, int], keep: int = 600_000):
        self.ranks, self.longest = ranks, max(map(len, ranks))
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.apart = Neighbours(ranks, self.tokens, keep)
        # the length of the longest token that begins with the same four bytes
        self.reach = {token[:4]: len(token) for token in sorted(ranks, key=len) if len(token) > 3}

    def extend(self, data: bytes, last: list[int], start: int = 0) -> list[int]:
        """Fill ``last``, the last token of each prefix of ``data``, from byte
        ``start`` on."""
        del last[start:]
        ranks, apart = self.ranks, self.apart
        for end in range(start + 1, len(data) + 1):
            for begin in range(max(0, end - self.longest), end):
                rank = ranks.get(data[begin:end])
                if rank is not None and (not begin or apart[last[begin - 1] << 32 | rank]):
                    last.append(rank)
                    break
            else:
                raise ValueError("the vocabulary lacks a byte")
        return last

    def read(self, last: list[int], end: int | None = None) -> list[int]:
        """The ids of the prefix that ends at ``end``, read from its table."""
        found, at = [], len(last) if end is None else end
        while at:
            found.append(last[at - 1])
            at -= len(self.tokens[last[at - 1]])
        return found[::-1]

    def encode(self, data: bytes) -> list[int]:
        """The ids of ``data``, without a table: the longest token that stays
        apart from the one before comes next.  Where none does, the last token
        was too long.  As each prefix has one valid encoding, its end is a dead
        end however it is reached."""
        ranks, apart, size, reach = self.ranks, self.apart, len(data), self.reach
        found, starts, dead, at = [], [], set(), 0
        while at < size:
            for end in range(min(size, at + reach.get(data[at:at + 4], 3)), at, -1):
                rank = ranks.get(data[at:end])
                if rank is not None and end not in dead and (not at or apart[found[-1] << 32 | rank]):
                    found.append(rank)
                    starts.append(at)
                    at = end
                    break
            else:
                if not at:
                    raise ValueError("the vocabulary lacks a byte")
                dead.add(at)
                found.pop()
                at = starts.pop()
        return found

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PatternEncoder(PartCache):
    """Encodes each match of the split pattern apart."""

    def __init__(self, path: str, pattern: str, keep: int = 400_000):
        super().__init__(keep)
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.prefixes, self.split = PrefixEncoder(ranks), regex.compile(pattern)

    def direct(self, part: str) -> bytes:
        ids = [i for match in self.split.findall(part) for i in self.prefixes.encode(match.encode())]
        return np.array(ids, IDS).tobytes()


@lru_cache(maxsize=1)
def pattern_encoder(path: str, pattern: str) -> PatternEncoder:
    """The encoder that the tasks of one Python worker share."""
    return PatternEncoder(path, pattern)


def _encode(path: str, pattern: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = pattern_encoder(path, pattern)
    for batch in sliced(batches):
        ids = [encoder.encode(t.as_py()) for t in batch["text"]]
        yield pa.record_batch([batch["id"], pa.array(ids, pa.binary())], names=["id", "ids"])


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = PATTERN) -> DataFrame:
    """Encode every whole text: ``id_col`` and ``ids``, little-endian unsigned
    32-bit integers.

    Null and empty texts have no ids.  Repeated rows and null ids come out as
    they came in; other columns are ignored; an empty table gives an empty
    result.
    """
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(partial(_encode, ranks_path, pattern), "id long, ids binary").withColumnRenamed("id", id_col))


def _decode(path: str, pattern: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens = pattern_encoder(path, pattern).prefixes.tokens
    for batch in sliced(batches):
        texts = [b"".join(map(tokens.__getitem__, np.frombuffer(x.as_py() or b"", IDS).tolist())) for x in batch["ids"]]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])


def decode_ids(encoded: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids decode to
    no bytes.  Every other column is kept."""
    names = [c for c in encoded.columns if c != "decoded"]
    rows = encoded.select(*[F.col(f"`{c}`") for c in names])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(partial(_decode, ranks_path, pattern), f"{schema}, decoded binary")
