"""Category encoders fitted on training rows and applied by lookup joins.

Fitted encoders are long tables ``(feature, value, ...)``.  Fitting unpivots
the categorical columns and aggregates once; applying joins one column at a
time against the map of that feature, broadcast after a size check, so the
scored rows are never shuffled for small maps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.functions.text import blank_to_null, or_unknown, strip_ws
from mandiflow.operators.common import attach_totals, broadcast_if, feature_sizes, sized_broadcast

CATEGORICALS = ("state", "district", "market", "commodity", "variety", "grade", "season")
CROSS_FEATURES = ("commodity_market", "commodity_state", "commodity_season",
                  "commodity_month", "market_season")
FREQUENCY_FEATURES = CATEGORICALS + ("commodity_code",)
SMOOTHING = 20.0


def _long(df: DataFrame, features: Sequence[str], unknown: bool, extra: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``features`` into (feature, value) text pairs."""
    value = or_unknown if unknown else (lambda c: F.col(c).cast("string"))
    cols = [value(c).alias(c) for c in features]
    wide = df.select(*extra, *cols)
    return wide.unpivot(list(extra), list(features), "feature", "value")


# -- ordinal ids ---------------------------------------------------------

def fit_ordinal(train: DataFrame, features: Sequence[str] = CATEGORICALS,
                order_by: str = "record_id") -> DataFrame:
    """Ids 0, 1, 2, ... per feature in first-seen order; NULL reads Unknown."""
    first = (_long(train, features, unknown=True, extra=[order_by])
             .groupBy("feature", "value").agg(F.min(order_by).alias("_first")))
    w = Window.partitionBy("feature").orderBy("_first", "value")
    return first.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("id"))


def apply_ordinal(df: DataFrame, maps: DataFrame, features: Sequence[str] = CATEGORICALS,
                  keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Each feature's id as ``<feature>_id``; -1 when unseen in training."""
    out = df.select(*keep, *[or_unknown(c).alias(f"_v_{c}") for c in features])
    sizes = feature_sizes(maps)
    for c in features:
        m = maps.filter(F.col("feature") == c).select(F.col("value").alias(f"_v_{c}"),
                                                      F.col("id").alias(f"{c}_id"))
        out = out.join(broadcast_if(m, sizes.get(c, 0)), f"_v_{c}", "left") \
            .withColumn(f"{c}_id", F.coalesce(F.col(f"{c}_id"), F.lit(-1)))
    return out.select(*keep, *[f"{c}_id" for c in features])


# -- smoothed target means ----------------------------------------------

def fit_target_encoding(train: DataFrame, features: Sequence[str] = CATEGORICALS + CROSS_FEATURES,
                        target: str = "modal_price", smoothing: float = SMOOTHING) -> DataFrame:
    """``(n*mean + m*g) / (n + m)`` per value, with a NULL-value row holding g."""
    long = _long(train, features, unknown=True, extra=[target])
    stats = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(target).alias("_s"))
    g = train.agg(F.avg(target).alias("_g"))
    enc = attach_totals(stats, g).select(
        "feature", "value", F.col("n").cast("bigint"),
        ((F.col("_s") + smoothing * F.col("_g")) / (F.col("n") + smoothing)).alias("encoded"))
    feats = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    unseen = attach_totals(feats, g).select(
        "feature", F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n"),
        F.col("_g").alias("encoded"))
    return enc.unionByName(unseen)


def apply_target_encoding(df: DataFrame, maps: DataFrame,
                          features: Sequence[str] = CATEGORICALS + CROSS_FEATURES,
                          keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Each feature's encoding as ``<feature>_te``; unseen gets the global mean."""
    out = df.select(*keep, *[or_unknown(c).alias(f"_v_{c}") for c in features])
    defaults = maps.filter(F.col("value").isNull()).groupBy().pivot("feature", list(features)) \
        .agg(F.first("encoded"))
    defaults = defaults.select(*[F.col(f).alias(f"_g_{f}") for f in features])
    sizes = feature_sizes(maps)
    for c in features:
        m = maps.filter((F.col("feature") == c) & F.col("value").isNotNull()) \
            .select(F.col("value").alias(f"_v_{c}"), F.col("encoded").alias(f"{c}_te"))
        out = out.join(broadcast_if(m, sizes.get(c, 0)), f"_v_{c}", "left")
    out = attach_totals(out, defaults)
    return out.select(*keep, *[F.coalesce(F.col(f"{c}_te"), F.col(f"_g_{c}")).alias(f"{c}_te")
                               for c in features])


# -- frequencies ---------------------------------------------------------

def fit_frequency(train: DataFrame, features: Sequence[str] = FREQUENCY_FEATURES) -> DataFrame:
    """Share of training rows per non-NULL value; NULL stays in the denominator."""
    long = _long(train, features, unknown=False).filter(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    total = train.agg(F.count(F.lit(1)).alias("_total"))
    return attach_totals(counts, total).select(
        "feature", "value", (F.col("_n") / F.col("_total")).alias("frequency"))


def apply_frequency(df: DataFrame, maps: DataFrame, features: Sequence[str] = FREQUENCY_FEATURES,
                    keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Each feature's frequency as ``<feature>_freq`` by exact match; else 0."""
    out = df.select(*keep, *[F.col(c).cast("string").alias(f"_v_{c}") for c in features])
    sizes = feature_sizes(maps)
    for c in features:
        m = maps.filter(F.col("feature") == c).select(F.col("value").alias(f"_v_{c}"),
                                                      F.col("frequency").alias(f"{c}_freq"))
        out = out.join(broadcast_if(m, sizes.get(c, 0)), f"_v_{c}", "left")
    return out.select(*keep, *[F.coalesce(F.col(f"{c}_freq"), F.lit(0.0)).alias(f"{c}_freq")
                               for c in features])


def lenient_frequency(requests: DataFrame, maps: DataFrame,
                      features: Sequence[str] = ("state", "district", "market", "commodity",
                                                 "variety", "grade"),
                      keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """Frequencies for free text: trimmed exact match, else case-insensitive, else 0.

    The case-insensitive map keeps one entry per lower-cased value: the most
    frequent, then the smallest value, so the lookup never multiplies rows.
    """
    out = requests.select(*keep, *[blank_to_null(c).alias(f"_v_{c}") for c in features])
    wl = Window.partitionBy("feature", "_lower").orderBy(F.desc("frequency"), F.asc("value"))
    lowered = (maps.withColumn("_lower", F.lower("value"))
               .withColumn("_r", F.row_number().over(wl)).filter(F.col("_r") == 1))
    sizes = feature_sizes(maps)
    for c in features:
        exact = maps.filter(F.col("feature") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("frequency").alias(f"_e_{c}"))
        loose = lowered.filter(F.col("feature") == c).select(
            F.col("_lower").alias(f"_l_{c}"), F.col("frequency").alias(f"_c_{c}"))
        # The lower-cased map is never larger than the exact one.
        out = (out.join(broadcast_if(exact, sizes.get(c, 0)), f"_v_{c}", "left")
               .withColumn(f"_l_{c}", F.lower(F.col(f"_v_{c}")))
               .join(broadcast_if(loose, sizes.get(c, 0)), f"_l_{c}", "left"))
    return out.select(*keep, *[
        F.when(F.col(f"_v_{c}").isNull(), F.lit(0.0))
        .otherwise(F.coalesce(F.col(f"_e_{c}"), F.col(f"_c_{c}"), F.lit(0.0))).alias(f"{c}_freq")
        for c in features])


def resolve_commodity_code(requests: DataFrame, code_map: DataFrame,
                           column: str = "commodity", keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """Request commodity to code: exact, else trimmed and case-insensitive.

    ``code_map`` has (commodity, commodity_code, first_record_id).  Among
    names equal ignoring case, the one seen first wins.  ``resolved`` is true
    when an entry matched, even when its code is NULL.
    """
    req = requests.select(*keep, F.col(column).alias("_raw"),
                          F.lower(blank_to_null(column)).alias("_lower"))
    exact = code_map.select(F.col("commodity").alias("_raw"), F.col("commodity_code").alias("_ec"),
                            F.lit(True).alias("_eh"))
    wl = Window.partitionBy("_lower").orderBy("first_record_id", "commodity")
    loose = (code_map.withColumn("_lower", F.lower(strip_ws("commodity")))
             .withColumn("_r", F.row_number().over(wl)).filter(F.col("_r") == 1)
             .select("_lower", F.col("commodity_code").alias("_lc"), F.lit(True).alias("_lh")))
    blank = F.col("_lower").isNull()
    j = (req.join(sized_broadcast(exact), "_raw", "left")
         .join(sized_broadcast(loose), "_lower", "left"))
    hit_exact = F.col("_eh").isNotNull() & ~blank
    hit_loose = F.col("_lh").isNotNull() & ~blank
    return j.select(*keep,
                    F.when(hit_exact, F.col("_ec")).when(hit_loose, F.col("_lc"))
                    .cast("int").alias("commodity_code"),
                    (hit_exact | hit_loose).alias("resolved"))
