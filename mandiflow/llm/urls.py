"""Allow and block rules for URLs by a sort-merge range join.

Written from the last label to the first, a host starts with the key of every
domain above it, so a rule covers one interval of the sorted keys.  URLs and
rules are sorted together; a sweep keeps the rules whose interval is open on a
stack, the widest at the bottom.
"""

from __future__ import annotations

import bisect
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.samples import hashed_sample

_SAMPLE = 10_000


def _host_and_path(url: str) -> tuple[Column, Column]:
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(text, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, parts, 2)


def _key(host: Column) -> Column:
    """Labels from the last to the first, each with a dot behind it; nothing for no host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by range and key, rules first: the longest rule that fits each URL, and its verdict."""
    at, active = None, []
    for batch in batches:
        rules, verdicts, kept = [], [], []
        for i, row in enumerate(zip(*(batch.column(k).to_pylist() for k in range(6)))):
            part, key, is_url, host, path, verdict = row
            if part != at:
                at, active = part, []
            while active and not key.startswith(active[-1][0]):
                active.pop()
            if not is_url:
                active.append((key, path, host + path, verdict))
                continue
            fits = [r for r in active if path.startswith(r[1])] if key else []
            best = max(fits, key=lambda r: len(r[2]), default=(None,) * 4)
            kept.append(i)
            rules.append(best[2])
            verdicts.append(best[3])
        own = batch.take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays([own.column("id"), own.column("host"), own.column("path"), pa.array(rules, pa.string()),
                                          pa.array(verdicts, pa.string())], ["id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id: str = "page_id", url: str = "url") -> DataFrame:
    """Judge each URL by the longest rule (``host``, ``path``, ``verdict``) that fits it.

    A rule fits its host and all subdomains where the URL's path starts with the
    rule's.  Returns the id, ``host`` (lower case), ``path``, ``rule`` (host and
    path; null if none fits) and ``verdict``.  Null URLs and those without ``://``
    have an empty host and path and get the ``default``.

    Keys are cut into ranges at the quantiles of a sample, with a hash of the id
    behind the host, so that a host with many pages spans several ranges.  A rule
    goes to every range that its interval touches; neither side is broadcast.
    """
    host, path = _host_and_path(url)
    kind = pages.schema[id].dataType.simpleString()
    urls = pages.select(F.col(id).alias("id"), host.alias("host"), path.alias("path"), F.lit(True).alias("is_url"))
    urls = urls.withColumn("key", _key(F.col("host"))).withColumn("salt", F.xxhash64("id", "path"))
    ranges = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted((r.key, r.salt) for r in hashed_sample(urls, "salt", _SAMPLE).select("key", "salt").collect())
    cuts = sorted({sample[k * len(sample) // ranges] for k in range(1, ranges)}) if sample else []

    @F.arrow_udf("int")
    def range_of(keys: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array([bisect.bisect_right(cuts, pair) for pair in zip(keys.to_pylist(), salts.to_pylist())], pa.int32())

    @F.arrow_udf("array<int>")
    def ranges_of(keys: pa.Array) -> pa.Array:
        last = chr(0x10FFFF)
        return pa.array([range(bisect.bisect_left(cuts, (k,)), bisect.bisect_right(cuts, (k + last,)) + 1) for k in keys.to_pylist()],
                        pa.list_(pa.int32()))

    columns = ["part", "key", "is_url", "host", "path", "verdict", "id"]
    urls = urls.withColumn("part", range_of("key", "salt")).withColumn("verdict", F.lit(None).cast("string"))
    named = rules.select("host", "path", "verdict", F.lit(False).alias("is_url"), F.lit(None).cast(kind).alias("id"))
    named = named.withColumn("key", _key(F.col("host"))).withColumn("part", F.explode(ranges_of("key")))
    found = (urls.select(columns).unionByName(named.select(columns)).repartition(ranges, "part")
             .sortWithinPartitions("part", "key", "is_url")
             .mapInArrow(_swept, f"id {kind}, host string, path string, rule string, verdict string"))
    return found.select(F.col("id").alias(id), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
