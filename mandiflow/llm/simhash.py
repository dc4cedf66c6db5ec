"""Near-duplicate documents by fingerprints that differ in few bits.

To find fingerprints at most two bits apart without comparing all of them, each
one is written out together with every variant that differs in half as many
bits.  Two fingerprints within the distance meet in some variant, and any two
that meet in one are within it.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.llm.components import connected_components
from mandiflow.session import materialize

_BLOCK = 50_000


def fingerprint(text: str | None, words: int = 3) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles; 0 without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space count
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        part = tokens[at:min(n, at + _BLOCK) + words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(words)))) if len(tokens) >= words else [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _variants(value: str, flips: int) -> Column:
    """The value with every choice of up to ``flips`` bits flipped."""
    masks = [sum(1 << b for b in bits) for k in range(flips + 1) for bits in combinations(range(64), k)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.transform(F.lit(signed), lambda m: F.col(value).bitwiseXOR(m))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2, id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns for each row the id, its ``fingerprint`` (long) and ``component_id``,
    the smallest id of its group.  Null and empty texts have fingerprint 0 and
    are linked like any other; null ids are never a group's smallest unless it
    has no other.  ``distance`` is an even number of bits.

    Equal fingerprints are merged before anything else, so copies cost nothing
    further, and a variant is shared by no more fingerprints than it has variants
    itself: no group is ever hot.
    """
    if distance % 2 or distance < 0:
        raise ValueError("distance must be an even number of bits")

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())

    spark = docs.sparkSession
    marked = materialize(spark, docs.select(F.col(id).alias("id"), fingerprints(text).alias("fingerprint")), "fingerprints")
    known = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    met = known.select("fingerprint", F.explode(_variants("fingerprint", distance // 2)).alias("variant"))
    pairs = (met.withColumn("a", F.min("fingerprint").over(Window.partitionBy("variant"))).where("a <> fingerprint")
             .select("a", F.col("fingerprint").alias("b")).distinct()
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
    roots = connected_components(pairs).withColumnRenamed("node", "fingerprint")
    known = known.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = known.groupBy("root").agg(F.min("first").alias("component_id"))
    found = materialize(spark, known.join(least, "root").select("fingerprint", "component_id"), "components")
    return marked.join(found, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")
