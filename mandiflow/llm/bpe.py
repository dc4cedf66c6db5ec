"""Byte-pair encoding by backtracking, for vocabularies whose words end in a suffix.

Merging pairs one by one takes more steps the longer a word is.  Here an
Aho-Corasick automaton finds every token in the word at once, and the encoder
takes the longest one at each place.  Two neighbouring tokens can stand in an
encoding only if no merge would have crossed the line between them; where the
longest token does not fit its left neighbour, a shorter one is tried, and at
last the neighbour is taken back.  A place found to lead nowhere is not entered
again, so the time is linear, and the tokens are those that merging gives.
"""

from __future__ import annotations

import json
import math
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_END = " "  # stands for the word-end suffix in the automaton
_CACHED_WORDS, _CACHED_LENGTH = 400_000, 64


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in printable else next(rest)) for b in range(256)}


class _Fits(dict):
    """Whether two tokens can stand side by side, worked out when first asked for."""

    def __init__(self, crossed: Callable[[int, int], bool]):
        super().__init__()
        self._crossed = crossed

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= 2 * _CACHED_WORDS:
            self.clear()
        fits = self[pair] = not self._crossed(*pair)
        return fits


class WordBpe(dict):
    """A vocabulary file of the ``tokenizers`` library: lower-cased words, byte-level letters, an end suffix.

    As a dictionary it maps each run of text without white space to its token ids,
    four little-endian bytes each; a run is encoded when first asked for.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._letters = _byte_letters()
        # rank of the merge that makes a token, its halves, and the merge of two tokens
        self._rank: dict[int, int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        self._fits = _Fits(self._crossed)
        self._older: dict[str, bytes] = {}
        self._edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            whole, pair = ids[a + b], (ids[a], ids[b])
            self._merged[pair] = rank
            self._rank[whole], self._halves[whole] = rank, pair
        sound: dict[int, bool] = {}
        self._tokens = ahocorasick.Automaton()
        for text, i in sorted(ids.items(), key=lambda item: self._rank.get(item[1], -1)):
            # A token that merging never leaves whole, even where its text stands alone, takes no part.
            a, b = self._halves.get(i, (i, i))
            sound[i] = a == b == i or sound[a] and sound[b] and not self._crossed(a, b, self._rank[i])
            if sound[i]:
                key = text.removesuffix(suffix) + _END if text.endswith(suffix) else text
                self._tokens.add_word(key, (len(key), i))
        self._tokens.make_automaton()
        self._shorter: dict[int, tuple[int, int] | None] = {}  # the longest other token that a token starts with
        for key, (size, i) in self._tokens.items():
            starts = (self._tokens.get(key[:n], None) for n in range(size - 1, 0, -1))
            self._shorter[i] = next(filter(None, starts), None)
        names = {i: t for t, i in (ids | self.special).items()}
        spelled = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self._text = np.frombuffer(b"".join(spelled), np.uint8)
        self._offsets = np.cumsum([0, *map(len, spelled)])

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one side of a token while it is made, each with the rank that ends it."""
        found = self._edges.get((token, side))
        if found is None:
            found = self._edges[token, side] = [(token, math.inf)]
            while token in self._halves:
                until, token = self._rank[token], self._halves[token][side]
                found.append((token, until))
        return found

    def _crossed(self, a: int, b: int, before: float = math.inf) -> bool:
        """Would a merge of rank below ``before`` join the end of ``a`` to the start of ``b``?"""
        merged = self._merged
        left = self._edge(b, 0)
        for x, x_until in self._edge(a, 1):
            for y, y_until in left:
                rank = merged.get((x, y))
                # Of two equal merges the left one comes first.
                if rank is not None and rank < before and rank < x_until and rank <= y_until:
                    return True
        return False

    def __missing__(self, chunk: str) -> bytes:
        ids = self._older.get(chunk)
        if ids is None:
            words = _WORD.findall(chunk)
            ids = self._word(chunk) if words == [chunk] else b"".join(map(self.__getitem__, words))
        if len(chunk) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_WORDS:  # words in use come back from the older half, the others are forgotten
                self._older = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def _word(self, word: str) -> bytes:
        text = word.encode("utf-8", "replace").decode("latin-1").translate(self._letters) + _END
        # Mostly the longest tokens fit one another as they stand.
        longest = [found for _, found in self._tokens.iter_long(text)]
        ids = [token for _, token in longest]
        if all(map(self._fits.__getitem__, zip(ids, ids[1:]))) and sum(size for size, _ in longest) == len(text):
            return pack(f"<{len(ids)}I", *ids)
        fits, taken, dead, at = self._fits, [], set(), 0
        found = longest[0]
        while at < len(text):
            while found and (at + found[0] in dead or taken and not fits[taken[-1][1], found[1]]):
                found = self._shorter[found[1]]
            if found:
                taken.append(found)
                at += found[0]
                found = next(self._tokens.iter_long(text, at), (at, None))[1] if at < len(text) else None
            else:
                # What stands to the left is the one encoding of the text up to here, so no other way leads here either.
                dead.add(at)
                found = taken.pop()
                at -= found[0]
        return pack(f"<{len(taken)}I", *[token for _, token in taken])

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text, four little-endian bytes each; none for null."""
        parts = self._special.split(text or "") if self._special else [text or ""]
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(self.special[part].to_bytes(4, "little"))
            elif part:
                # Letter by letter: Python alone would write a last sigma in its final form.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                # Python, unlike the vocabulary's patterns, also splits at these four control characters.
                chunks = _WORD.findall(plain) if any(c in plain for c in "\x1c\x1d\x1e\x1f") else plain.split()
                out.extend(map(self.__getitem__, chunks))
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 of the tokens as the vocabulary spells them, with one space between two."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return b""
        start, size = self._offsets[tokens], self._offsets[tokens + 1] - self._offsets[tokens]
        ends = np.cumsum(size)
        return self._text[np.repeat(start - ends + size, size) + np.arange(ends[-1])][:-1].tobytes()


@lru_cache(maxsize=2)
def load_bpe(path: str) -> WordBpe:
    """The vocabulary at ``path``, read once in each Python process."""
    return WordBpe(path)


def _in_parts(convert: Callable[[list], pa.Array], batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Convert few values at a time, so that a batch of long texts is never held twice."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            yield convert(batch.slice(at, 200).to_pylist())


def encode_texts(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as binary, four little-endian bytes an id.

    Null and empty texts give no ids.  An existing column named like ``ids`` is
    replaced; all other columns stay.
    """
    @F.arrow_udf("binary")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_parts(lambda part: pa.array(map(load_bpe(path).encode, part), pa.binary()), texts)

    return docs.withColumn(ids, encoded(text))


def decode_ids(tokens: DataFrame, path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for, tokens spelled as in the vocabulary with spaces between them."""
    @F.arrow_udf("string")
    def decoded(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_parts(lambda part: pa.array([load_bpe(path).decode(v or b"").decode() for v in part], pa.string()), values)

    return tokens.withColumn(text, decoded(ids))
