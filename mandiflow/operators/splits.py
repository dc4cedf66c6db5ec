"""Time splits and seeded, partitioning-independent sampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.functions.hashing import TWO_POW_32, seeded_hash
from mandiflow.operators.common import attach_totals

SPLITS = ("train", "validation", "test")
# Fractions and caps of the final model's sample, per split.
CAPPED_FRACTIONS = {"train": 0.15, "validation": 0.15, "test": 0.25}
CAPPED_SIZES = {"train": 1_500_000, "validation": 400_000, "test": 150_000}
# Fixed sample sizes of the first two model generations, per split.
SAMPLE_SIZES = {"train": 1_000_000, "validation": 300_000, "test": 100_000}
# Hash buckets used to find a cap's cut-off without sorting a whole split.
_BUCKET_BITS = 16


def split_label(year: str = "year", train_end: int = 2024, validation: int = 2025,
                test_end: int | None = None):
    y = F.col(year)
    test = (y >= validation + 1) if test_end is None else y.between(validation + 1, test_end)
    return (F.when(y <= train_end, F.lit("train"))
            .when(y == validation, F.lit("validation"))
            .when(test, F.lit("test")))


def time_split(df: DataFrame, train_end: int = 2024, validation: int = 2025,
               test_end: int | None = None, date: str = "arrival_date",
               target: str = "modal_price") -> DataFrame:
    """Label rows train / validation / test by year; unusable rows drop."""
    usable = df.filter(F.col(date).isNotNull() & F.col(target).isNotNull())
    if "year" not in df.columns:
        usable = usable.withColumn("year", F.year(date))
    labelled = usable.withColumn("split", split_label("year", train_end, validation, test_end))
    return labelled.filter(F.col("split").isNotNull())


def split_summary(df: DataFrame, train_end: int = 2024, validation: int = 2025,
                  date: str = "arrival_date", target: str = "modal_price") -> DataFrame:
    """Rows and share per split, plus unusable rows; one scan, no shuffle."""
    usable = F.col(date).isNotNull() & F.col(target).isNotNull()
    y = F.col("year") if "year" in df.columns else F.year(date)
    lab = (F.when(y <= train_end, "train").when(y == validation, "validation").otherwise("test"))
    counts = df.agg(
        *[F.count_if(usable & (lab == s)).alias(s) for s in SPLITS],
        F.count_if(~usable).alias("invalid"))
    long = counts.unpivot([], list(SPLITS) + ["invalid"], "split", "rows")
    total = counts.select(sum(F.col(s) for s in SPLITS).alias("total"))
    return attach_totals(long, total).select(
        "split", F.col("rows").cast("bigint"),
        F.when(F.col("split") != "invalid",
               F.try_divide(100.0 * F.col("rows"), F.col("total"))).alias("pct"))


def smallest_by_hash(df: DataFrame, caps: Mapping[str, int] | int, key: str = "record_id",
                     by: str = "split", seed: int = 42, hash_col: str = "h") -> DataFrame:
    """Per group, keep the ``cap`` rows with the smallest (seeded hash, key).

    Exact, without sorting a whole group in one task: rows are counted per
    hash bucket (a partial aggregate), a small window over the bucket counts
    finds the bucket holding each group's cut-off, rows in lower buckets are
    all kept, and only the cut-off bucket is ranked.  Groups below their cap
    keep every row.  A group missing from ``caps`` keeps nothing; an integer
    ``caps`` applies to every group.
    """
    spark = df.sparkSession
    if isinstance(caps, int):
        cap_df = df.select(by).distinct().withColumn("cap", F.lit(caps).cast("bigint"))
    else:
        cap_df = spark.createDataFrame([(k, int(v)) for k, v in caps.items()], f"{by} string, cap bigint")
    hashed = (df.withColumn(hash_col, seeded_hash(key, seed))
              .withColumn("_bucket", F.shiftright(F.col(hash_col), 32 - _BUCKET_BITS)))
    counts = hashed.groupBy(by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wc = Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cum = (counts.withColumn("_cum", F.sum("_n").over(wc))
           .join(F.broadcast(cap_df), by, "inner")
           .withColumn("_before", F.col("_cum") - F.col("_n")))
    # The cut-off bucket: the first whose running count reaches the cap.
    cut = (cum.filter((F.col("_cum") >= F.col("cap")) & (F.col("_before") < F.col("cap")))
           .select(by, F.col("_bucket").alias("_cut"), (F.col("cap") - F.col("_before")).alias("_room")))
    tagged = hashed.join(F.broadcast(cap_df), by, "inner").join(F.broadcast(cut), by, "left")
    below = tagged.filter(F.col("_cut").isNull() | (F.col("_bucket") < F.col("_cut")))
    edge = tagged.filter(F.col("_bucket") == F.col("_cut"))
    wr = Window.partitionBy(by, "_bucket").orderBy(hash_col, key)
    edge_kept = edge.withColumn("_r", F.row_number().over(wr)).filter(F.col("_r") <= F.col("_room")).drop("_r")
    cols = [*df.columns, hash_col]
    return below.select(*cols).unionByName(edge_kept.select(*cols))


def sample_capped_fraction(split_rows: DataFrame, fractions: Mapping[str, float] = CAPPED_FRACTIONS,
                           caps: Mapping[str, int] = CAPPED_SIZES, key: str = "record_id",
                           seed: int = 42) -> DataFrame:
    """Draw rows with ``h < fraction * 2^32`` per split, then cap each split."""
    # h < fraction * 2^32 for a whole h is h < ceil(fraction * 2^32).
    frac = F.create_map(*[x for s, f in fractions.items()
                          for x in (F.lit(s), F.lit(math.ceil(f * TWO_POW_32)))])
    drawn = split_rows.filter(seeded_hash(key, seed) < frac[F.col("split")])
    return smallest_by_hash(drawn, caps, key=key, seed=seed).drop("h")


def sample_to_size(split_rows: DataFrame, sizes: Mapping[str, int] = SAMPLE_SIZES,
                   key: str = "record_id", seed: int = 42) -> DataFrame:
    """Per split, the ``size`` rows with the smallest (seeded hash, key)."""
    return smallest_by_hash(split_rows, sizes, key=key, seed=seed).drop("h")
