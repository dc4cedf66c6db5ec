"""Toxicity by compression distance.

Two Zstandard dictionaries are made from labelled texts.  Both start with the
same ordinary prose; the toxic one ends in the words that tell toxic texts
from ordinary ones, the other in as much further prose.  A window of text that
compresses better with the toxic dictionary resembles toxic writing.  The
gains of a document's windows are summed up in a few numbers, and a logistic
threshold calibrated on labelled texts turns them into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.samples import apply_logistic, calibrate, labelled_texts

WINDOW_BYTES = 48
PROSE_BYTES = 110_000
_REPEATS = (0, 6, 3, 2, 2, 2)  # by the length of a word
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
# The shortest match is seven bytes: pieces of words are no evidence.
# Each window ends in a run that compresses well: a block that gains too little would be stored as it
# is, which hides small differences, and matches starting in its last eight bytes would not be found.
_TAIL = b"\n" * 24
_WINDOWS_A_CALL = 5000
_PARAMETERS = dict(min_match=7, strategy=zstd.STRATEGY_FAST, chain_log=17, search_log=5,
                   write_content_size=0, write_dict_id=0)


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def plain_words(text: str | None) -> bytes:
    """Lower-case words in UTF-8, each with one space on either side.

    Words under six bytes are repeated up to that length.  With the space behind
    them they are then long enough to match, even where the match before has
    taken the space in front; more spaces would be taken with it.
    """
    words = (text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()
    return b" " + b" ".join([w if len(w) > 5 else w * _REPEATS[len(w)] for w in words]) + b" "


def _telling_words(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """Words of the toxic texts whose share of texts there is far above chance, the most telling last."""
    a, b = (Counter(w for t in texts for w in set(t.split())) for texts in (toxic, ordinary))
    na, nb = len(toxic), len(ordinary)
    least = 2 * math.log(len(a.keys() | b.keys()) + 1) + 10
    found = []
    for word, k in a.items():
        share = (k + b[word]) / (na + nb)
        if k >= 3 and k / na > share:
            rest = b[word] * math.log(b[word] / (nb * share)) if b[word] else 0
            ratio = 2 * (k * math.log(k / (na * share)) + rest)
            if ratio > least:
                found.append((ratio, word))
    return b" ".join(word for _, word in sorted(found))


def _prose(texts: list[bytes], size: int) -> bytes:
    """``size`` bytes taken in equal parts from many texts."""
    each = max(200, size // max(1, len(texts)))
    return b" ".join(t[:each] for t in texts)[:size]


@lru_cache(maxsize=4)
def _compressors(toxic: bytes, ordinary: bytes) -> tuple:
    reach = max(18, (2 * max(len(toxic), len(ordinary))).bit_length())  # matches must find the whole dictionary
    parameters = zstd.ZstdCompressionParameters(window_log=reach, hash_log=reach, **_PARAMETERS)
    out = []
    for content in (toxic, ordinary):
        d = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(compression_params=parameters)
        out.append(zstd.ZstdCompressor(dict_data=d, compression_params=parameters))
    return tuple(out)


def _windows(text: str | None) -> list[bytes]:
    """The whole text as windows of whole words; the space between two belongs to both."""
    words = plain_words(text)
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    cuts = np.searchsorted(spaces, np.arange(0, len(words) + WINDOW_BYTES, WINDOW_BYTES))
    cuts = np.unique(spaces[np.minimum(cuts, len(spaces) - 1)]).tolist()
    return [words[a:b + 1] + _TAIL for a, b in zip(cuts, cuts[1:])] or [_TAIL]


def window_gains(texts: list[str | None], toxic: bytes, ordinary: bytes) -> Iterator[np.ndarray]:
    """For each text, the bytes that the toxic dictionary saves over the ordinary one in each window."""
    pending: list[bytes] = []
    counts: list[int] = []
    for i, text in enumerate(texts, 1):
        windows = _windows(text)
        pending += windows
        counts.append(len(windows))
        if len(pending) >= _WINDOWS_A_CALL or i == len(texts):
            sizes = []
            for compressor in _compressors(toxic, ordinary):
                packed = compressor.multi_compress_to_buffer(pending, threads=1)
                sizes.append(np.fromiter(map(len, packed), np.int64, len(packed)))
            yield from np.split((sizes[1] - sizes[0]).astype(float), np.cumsum(counts)[:-1])
            pending, counts = [], []


def _evidence(texts: list[str | None], toxic: bytes, ordinary: bytes) -> np.ndarray:
    """What the windows of each text say, as a row of six numbers."""
    rows = []
    for gains in window_gains(texts, toxic, ordinary):
        gains = np.sort(gains)[::-1]
        strong = float((gains >= 4).sum())
        rows.append([gains[0], gains[:3].mean(), gains.mean(), (gains >= 3).mean(), strong / math.sqrt(len(gains)),
                     math.log1p(strong)])
    return np.array(rows).reshape(-1, 6)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000, max_chars: int = 40_000) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled texts of either class (``labels.toxic``).

    Every third text calibrates the threshold, the others make the dictionaries.
    Without labelled texts of both classes there is no evidence against any text:
    every score is then the same, below one half.
    """
    rows = labelled_texts(docs.select("doc_id", "text"), labels, "toxic", per_class, max_chars).collect()
    rows = sorted({r.text: r for r in rows}.values(), key=lambda r: (r._label, r.doc_id))
    parts: dict = {(c, held): [] for c in (0, 1) for held in (False, True)}
    for i, r in enumerate(rows):
        parts[r._label, i % 3 == 0].append(r.text)
    toxic, ordinary = ([plain_words(t) for t in parts[c, False]] for c in (1, 0))
    telling = _telling_words(toxic, ordinary) if toxic and ordinary else b""
    prose = _prose(ordinary, PROSE_BYTES)
    # Zstandard's fast search indexes every third byte of a dictionary for certain: three copies, each a byte further.
    telling = b" ".join([telling.ljust(-(-len(telling) // 3) * 3)] * 3)
    filler = _prose([t[-400:] for t in ordinary], len(telling)).ljust(len(telling))
    pair = (b" %s %s " % (prose, telling), b" %s %s " % (prose, filler))
    known = parts[0, True] + parts[1, True]
    y = np.repeat([0.0, 1.0], [len(parts[0, True]), len(parts[1, True])])
    weights = calibrate(_evidence(known, *pair), y, {r._label: r._total for r in rows}) if known else np.zeros(7)
    if not weights.any():
        weights[-1] = -1.0
    return ToxicityModel(*pair, tuple(map(float, weights)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """Add the score (0 to 1) of each whole text; null and empty texts score as texts without evidence.

    An existing column named like ``score`` is replaced; all other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        m = shared.value
        return pa.array(apply_logistic(_evidence(texts.to_pylist(), m.toxic, m.ordinary), np.array(m.weights)))

    return docs.withColumn(score, scored.asNondeterministic()(F.col(text)))
