"""Seeded, partitioning-independent hashing for reproducible sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def seeded_hash(key: Column | str, seed: int = 42) -> Column:
    """Unsigned 32-bit value from the first 8 hex digits of md5('<seed>:<key>').

    The value depends only on the seed and the key, so a sample drawn with it
    is the same whatever the partitioning or the order of the rows.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
