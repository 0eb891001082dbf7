"""Token ids of whole texts by the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

IDS = np.dtype("<u4")
# Byte-level pre-tokenization always starts a new piece at a blank before a
# character that isn't white space.
BLANK = re.compile(r"(?= \S)")
ODD_BLANK = re.compile(r" \s")
# Signs that never join the letters before them in one piece.
SIGNS = ".,;:!?%$*&|#"
LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+"
LATIN = re.compile(LETTERS)
SIGNED = re.compile(f"( ?{LETTERS})([{SIGNS}]+)")
# A line break that is a piece of its own.
BREAK = re.compile(r"(?<=\S)\n(?=\S)")
# How byte-level vocabularies write the blank and other bytes without a sign.
BLANK_SIGN = "\u0120"
BYTE_SIGNS = {byte: 0x100 + 33 + k for k, byte in enumerate([*range(0x7f, 0xa1), 0xad])}


class PartCache(dict):
    """Encodes texts part by part, a part beginning at a blank.

    Texts repeat words, so the ids of parts are kept without their blank, as
    little-endian unsigned 32-bit integers.  Once more than ``keep`` are held,
    only those met again go on; very long parts are never kept.  Signs at the
    end of a word are encoded apart from it.
    """

    longest = 100

    def __init__(self, keep: int):
        super().__init__()
        self.keep, self.older, self.signs = keep, {}, {}

    def direct(self, part: str) -> bytes:
        """The ids of a part that begins where a new piece does."""
        raise NotImplementedError

    def sign(self, part: str) -> bytes:
        """The ids of signs or a line break that are a piece of their own."""
        ids = self.signs.get(part)
        if ids is None:
            ids = self.direct(part)
            if len(part) < self.longest and len(self.signs) < self.keep:
                self.signs[part] = ids
        return ids

    def fresh(self, part: str) -> bytes:
        """The ids of a part that isn't kept."""
        word = part.rstrip(SIGNS)
        if word != part and word[-1:].isalpha():
            return self[word] + self.sign(part[len(word):])
        return self.direct(" " + part)

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            ids = self.fresh(part)
        if len(part) < self.longest:
            self[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null is empty."""
        if len(self) > self.keep:
            self.older = dict(self)
            self.clear()
        text = text or ""
        first, *rest = [x[i > 0:] for i, x in enumerate(BLANK.split(text))] if ODD_BLANK.search(text) else text.split(" ")
        return (self.direct(first) if first else b"") + b"".join(map(self.__getitem__, rest))


def joined(values: pa.BinaryArray, counts: list[int]) -> pa.BinaryArray:
    """Consecutive values joined, ``counts`` of them at a time."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int32)[np.cumsum([0, *counts])]
    return pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), data])


def cut(part: str) -> list[str]:
    """The word, the signs after it, and line breaks between words, as pieces
    that are encoded apart."""
    if part.isalpha():
        return [part]
    found = SIGNED.fullmatch(part)
    if found:
        return [found[1], " " + found[2]]
    first, *lines = BREAK.split(part)
    return [*cut(first), *chain.from_iterable((" \n", *cut(" " + line)) for line in lines)] if lines else [part]


class KnownIds:
    """The ids of parts met before, in two Arrow arrays, which take a fraction
    of a dictionary's memory.  Once they exceed ``keep`` bytes, only the parts
    of the last batch stay."""

    def __init__(self, keep: int):
        self.keep, self.parts, self.ids = keep, pa.array([], pa.string()), pa.array([], pa.binary())

    def look_up(self, parts: pa.StringArray, fresh: Callable[[list[str]], pa.BinaryArray]) -> pa.BinaryArray:
        """The ids of each part; ``fresh`` gives those of parts not held."""
        coded = parts.dictionary_encode()
        own, at = coded.dictionary, pc.index_in(coded.dictionary, self.parts)
        if at.null_count:
            new, held = own.filter(at.is_null()), len(self.parts)
            self.ids = pa.concat_arrays([self.ids, fresh(new.to_numpy(zero_copy_only=False).tolist())])
            self.parts = pa.concat_arrays([self.parts, new])
            places, missing = at.fill_null(0).to_numpy().copy(), at.is_null().to_numpy(zero_copy_only=False)
            places[missing] = np.arange(held, held + len(new))
            at = pa.array(places)
        ids = self.ids.take(at)
        if self.parts.nbytes + self.ids.nbytes > self.keep:
            small = own.nbytes + ids.nbytes <= self.keep // 2
            self.parts, self.ids = (own, ids) if small else (pa.array([], pa.string()), pa.array([], pa.binary()))
        return ids.take(coded.indices)


class TextEncoder:
    """Encodes with a byte-level vocabulary file of the tokenizers library.

    Texts are cut at blanks and repeat most of their parts, so each different
    part of a batch is looked up once, and only new ones are encoded.  Of
    these, words, the signs after them and line breaks are looked up apart.

    A part stands for itself after a blank.  One that follows no blank is
    marked by a blank in front, as no other part begins with white space.
    """

    def __init__(self, path: str, keep: int = 12 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenize, self.keep = self.tokenizer.model.tokenize, keep
        self.forget()

    def forget(self) -> None:
        """Give back the memory of all parts held, as a Python worker lives on
        after its task."""
        self.parts, self.pieces = KnownIds(self.keep), KnownIds(self.keep)
        pa.default_memory_pool().release_unused()

    def direct(self, piece: str) -> bytes:
        """The ids of a piece that isn't cut further.  Latin letters are always
        one piece, which the vocabulary's model takes as it is."""
        blank, bare = ("", piece[1:]) if piece[:1] == " " else (" ", piece)
        if not LATIN.fullmatch(bare):
            return array("I", self.tokenizer.encode(blank + bare, add_special_tokens=False).ids).tobytes()
        if not bare.isascii():
            bare = bare.encode().decode("latin-1").translate(BYTE_SIGNS)
        return array("I", [t.id for t in self.tokenize(BLANK_SIGN + bare if blank else bare)]).tobytes()

    def by_pieces(self, parts: list[str]) -> pa.BinaryArray:
        """The ids of parts, from those of their pieces."""
        cuts = list(map(cut, parts))
        pieces = pa.array(chain.from_iterable(cuts), pa.string())
        ids = self.pieces.look_up(pieces, lambda new: pa.array(map(self.direct, new), pa.binary()))
        return joined(ids, list(map(len, cuts)))

    def encode_all(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of whole texts, as little-endian unsigned 32-bit integers;
        null is empty."""
        split = []
        for text in texts:
            text = text.as_py() or ""
            parts = [x[i > 0:] for i, x in enumerate(BLANK.split(text))] if ODD_BLANK.search(text) else text.split(" ")
            parts[0] = " " + parts[0]
            split.append(pa.array(parts, pa.string()))
        if not split:
            return []
        return joined(self.parts.look_up(pa.concat_arrays(split), self.by_pieces), list(map(len, split))).to_pylist()

    def encode(self, text: str | None) -> bytes:
        """The ids of one whole text."""
        return self.encode_all(pa.array([text], pa.string()))[0]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder that the tasks of one Python worker share."""
    return TextEncoder(path)
