"""Phrases whose words go together more often than their parts would suggest.

Only one kind of window is ever counted: each word with the three that follow it
in its piece of text, padded where the piece ends.  A rollup over the four words
then sums these counts to those of all shorter phrases, so no text is read again
for each phrase length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.session import materialize

WORDS = ["w1", "w2", "w3", "w4"]
CELLS = 1 << 24
# A-Z become a-z, tabs spaces, and whatever ends a piece of text a full stop.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"." * 9)


def words_and_breaks(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, with a full stop wherever a piece ends."""
    return (text or "").encode().translate(_PLAIN).replace(b".", b" . ").split()


class _Numbers(dict):
    """Numbers words in order of appearance; the break has number 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


@dataclass(frozen=True)
class _Vocabulary:
    """Names under which words travel: letters for common words, none for rare ones."""
    letters: dict[bytes, str]
    frequent: np.ndarray  # a bit for each value of a word's hash

    def name(self, word: bytes) -> str | None:
        if word in self.letters:
            return self.letters[word]
        cell = crc32(word) % CELLS
        return "\t" + word.decode() if self.frequent[cell >> 3] >> (cell & 7) & 1 else None


def _vocabulary(docs: DataFrame, min_count: int, common: int, batch_words: int) -> _Vocabulary:
    """Count all words, whatever their language.

    The hashes of the frequent ones fill a bitmap of fixed size.  A rare word that
    shares a hash with a frequent one passes for frequent here, and is sorted out
    later by its exact count.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(1):
                seen.update(words_and_breaks(text.as_py()))
                if len(seen) >= batch_words:
                    yield rows()
                    seen.clear()
        yield rows()

    words = docs.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = materialize(docs.sparkSession, words.where((F.col("n") >= min_count) & (F.col("word") != F.lit(b"."))), "vocabulary")
    top = words.where("length(word) <= 40").orderBy(F.desc(F.col("n") * F.length("word")), "word").limit(common).collect()
    letters = (c for c in map(chr, range(0x21, 0xD800)) if not c.isspace())
    cell = F.crc32("word") % CELLS + 1
    bits = words.groupBy(F.bitmap_bucket_number(cell).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    frequent = np.zeros((CELLS >> 15, 1 << 12), np.uint8)
    for at, part in bits.collect():
        frequent[at - 1] = np.frombuffer(part, np.uint8)
    return _Vocabulary({bytes(r.word): c for r, c in zip(top, letters)}, frequent.ravel())


def _windows(tokens: list[np.ndarray], names: pa.Array, lang: str, min_count: int) -> pa.RecordBatch:
    """Count the padded windows of one language; ``names`` are the words by number, null for rare ones.

    A window is one text: language and four words with blanks between them.  A
    rare word ends it like the end of a piece, and counts as a window without words.
    """
    a = np.concatenate([*tokens, np.zeros(3, np.int64)])
    rare = np.asarray(names.is_null())[a]
    a = np.where(rare, 0, a)
    w1, w2, w3, w4 = a[:-3], a[1:-2], a[2:-1], a[3:]
    w3 = w3 * (w2 > 0)
    w4 = w4 * (w3 > 0)
    size, real = len(names), w1 > 0
    heads, head = np.unique((w1 * size + w2)[real], return_inverse=True)
    tails, tail = np.unique((w3 * size + w4)[real], return_inverse=True)
    codes, n = np.unique(head * len(tails) + tail, return_counts=True)
    head_count = np.bincount(head, minlength=len(heads))
    head, tail = codes // max(1, len(tails)), codes % max(1, len(tails))
    # A pair that is frequent here is so everywhere: its windows need no check (negative), only its sum joins one.
    n = np.where((head_count[head] >= min_count) | (heads[head] % size == 0), -n, n)
    sums = np.flatnonzero((head_count >= min_count) & (heads % size > 0))
    join = lambda *columns: pc.binary_join_element_wise(*columns, " ")
    pair = lambda p: join(names.take(pa.array(p // size)), names.take(pa.array(p % size)))
    left = join(pa.scalar(quote(lang, safe="")), pair(heads))
    windows = join(left.take(pa.array(head)), pair(tails).take(pa.array(tail)))
    others = pa.array([quote(lang, safe="") + "    "])
    return pa.RecordBatch.from_arrays([pa.concat_arrays([windows, left.take(pa.array(sums)), others]),
                                       pa.array(np.concatenate([n, head_count[sums], [-rare.sum()]]))], ["window", "n"])


def _count_windows(docs: DataFrame, vocabulary: _Vocabulary, min_count: int, batch_words: int) -> DataFrame:
    """Counted windows of all texts.

    A negative count belongs to a pair that is known to be frequent; the whole
    count of that pair follows in a row of its own, without the last two words.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = _Numbers({b".": 0}), {}, 0

        def flush() -> Iterator[pa.RecordBatch]:
            names = pa.array([""] + [vocabulary.name(w) for w in list(numbers)[1:]], pa.string())
            for lang, tokens in held.items():
                yield _windows(tokens, names, lang, min_count)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_and_breaks(text.as_py())
                held.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, [*words, b"."]), np.int64, len(words) + 1))
                size += len(words) + 1
                if size >= batch_words:
                    yield from flush()
                    numbers, held, size = _Numbers({b".": 0}), {}, 0
        yield from flush()

    return docs.mapInArrow(counted, "window string, n long")


def phrase_counts(docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = 30,
                  common_words: int = 50_000, batch_words: int = 1_000_000) -> DataFrame:
    """Occurrences ``f`` of every phrase of one to four words that occurs ``min_count`` times or more in its language.

    Returns ``lang``, ``words`` (an array) and ``f``; the row without words holds
    the language's total of words, however small.  Texts are lower-cased (A-Z only) and cut into pieces
    at ``. , ; : ! ?`` and line breaks; no phrase crosses a piece.  A null text
    has no words, a null language is ``und``, repeated rows count again.

    The most common words travel under one-letter names, at most 55,000.  This only
    saves room: every other word is spelled out, and all counts are exact.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    vocabulary = _vocabulary(docs, min_count, common_words, batch_words)
    windows = _count_windows(docs, vocabulary, min_count, batch_words)

    # Windows that start with a rare pair count for their first word only. Those of known pairs are spread.
    pair = F.when(F.col("n") < 0, F.col("window")).otherwise(F.substring_index("window", " ", 3))
    windows = windows.repartition(pair).withColumn("pair", pair)
    windows = windows.withColumn("pair_count", F.sum("n").over(Window.partitionBy("pair"))).where("n < 0 or window <> pair")
    first = F.concat(F.substring_index("window", " ", 2), F.lit("   "))
    frequent = (F.col("n") < 0) | (F.col("pair_count") >= min_count)
    windows = windows.groupBy(F.when(frequent, F.col("window")).otherwise(first).alias("window")).agg(F.sum(F.abs("n")).alias("n"))
    # The same for the first three words. Windows are distinct by now, so few start alike.
    three = F.substring_index("window", " ", 4)
    windows = windows.repartition(three).withColumn("three", three).withColumn("three_count", F.sum("n").over(Window.partitionBy("three")))
    shorter = F.concat(F.substring_index("window", " ", 3), F.lit("  "))
    windows = windows.groupBy(F.when(F.col("three_count") >= min_count, F.col("window")).otherwise(shorter).alias("window")).agg(F.sum("n").alias("n"))
    windows = materialize(docs.sparkSession, windows, "windows")

    word = F.split("window", " ")
    windows = windows.select(F.url_decode(word[0]).alias("lang"), *[word[i].alias(w) for i, w in enumerate(WORDS, 1)], "n")
    sums = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("_level"))
    # Padding is an empty word; a word that was summed away is null.
    sums = sums.where("lang is not null and not array_contains(array_compact(array(w1, w2, w3, w4)), '')")
    sums = sums.where((F.col("f") >= min_count) | (F.col("_level") == 15))
    names = docs.sparkSession.createDataFrame([(c, w.decode()) for w, c in vocabulary.letters.items()], "letter string, word string")
    for w in WORDS:
        named = names.select(F.col("letter").alias(w), F.col("word").alias("_word"))
        sums = sums.join(F.broadcast(named), w, "left").withColumn(w, F.coalesce("_word", F.substring(w, 2, 1 << 30))).drop("_word")
    return sums.select("lang", F.array_compact(F.array(*WORDS)).alias("words"), "f")


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def mine_collocations(docs: DataFrame, lang: str = "lang", text: str = "text", min_count: int = 30, inside: int = 80,
                      top: int = 2000, **counting: int) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, strongest first.

    A phrase that occurs ``a`` times is cut where its parts, with ``l`` and ``r``
    occurrences, explain it best: its ``score`` is the least of
    ``2,000,000 a / (l + r)`` over all cuts, rounded down, at most one million.
    Equal cuts go to the shorter first part.  Phrases that occur at least
    ``inside`` percent of their time within one longer phrase are left out.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``.  Ties go to the larger ``a``, then to the
    phrase that comes first in byte order.  See :func:`phrase_counts` for words,
    nulls and repeated rows.  A table without frequent phrases gives no rows.
    """
    counts = materialize(docs.sparkSession, phrase_counts(docs, lang, text, min_count, **counting), "phrases")
    totals = counts.where("size(words) = 0").select("lang", F.col("f").alias("n"))
    phrases = counts.where("size(words) > 1").select("lang", "words", _part(1, F.size("words")).alias("phrase"), F.col("f").alias("a"))

    length = F.size("words")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), length - 1), lambda k: F.transform(
        F.sequence(F.lit(1), length - k + 1), lambda i: F.array_join(F.slice("words", i, k), " "))))
    longer = (phrases.where("size(words) > 2").select("lang", F.explode(parts).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.col("_longer").isNull() | (wide("_longer") * 100 < wide("a") * inside))

    known = counts.where("size(words) > 0").select("lang", _part(1, F.size("words")).alias("_phrase"), "f")
    side = lambda name: known.withColumnsRenamed({"_phrase": f"_{name}", "f": name})
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), length - 1)).alias("_k"))
    cuts = cuts.withColumns({"_l": _part(1, F.col("_k")), "_r": _part(F.col("_k") + 1, length)})
    cuts = cuts.join(side("l"), ["lang", "_l"]).join(side("r"), ["lang", "_r"])
    cuts = cuts.withColumn("score", F.expr("cast((cast(a as decimal(20,0)) * 2000000) div (l + r) as long)"))
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "_k", "a", "l", "r")).alias("best")).select("lang", "phrase", "best.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
