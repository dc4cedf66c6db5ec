"""Feature matrices of the three model generations.

Each returns ``(record_id, split, features array<double>, label)`` with the
label ``ln(1 + modal_price)``.  Arrays keep NULLs; each learner has its own way
with missing values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandiflow.operators import encoding, features
from mandiflow.operators.history import HISTORY_COLUMNS

CALENDAR = features.CALENDAR_COLUMNS
CYCLICAL = features.CYCLICAL_COLUMNS
V1_ORDER = tuple(f"{c}_te" for c in encoding.CATEGORICALS) + ("commodity_code",) + CALENDAR
V2_ORDER = (tuple(f"{c}_te" for c in encoding.CATEGORICALS + encoding.CROSS_FEATURES)
            + ("commodity_code",) + CALENDAR + CYCLICAL)
FINAL_ORDER = (tuple(f"{c}_freq" for c in encoding.CATEGORICALS) + CALENDAR + CYCLICAL
               + ("commodity_code_freq",))
HISTORY_ORDER = FINAL_ORDER + HISTORY_COLUMNS


def _array(cols) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def _matrix(encoded: DataFrame, order, keep) -> DataFrame:
    """Matrix columns plus ``actual`` (the modal price) for scoring, and ``keep``."""
    return encoded.select("record_id", "split", _array(order).alias("features"), features.log_target("modal_price").alias("label"),
                          F.col("modal_price").alias("actual"), *keep)


def _carried(order, keep) -> list[str]:
    """Columns that pass through an encoder: those of the matrix that it does not make, and ``keep``."""
    own = [c for c in order if c in ("commodity_code", *CALENDAR, *CYCLICAL)]
    return list(dict.fromkeys(["record_id", "split", "modal_price", *own, *keep]))


def features_v1(rows: DataFrame, target_maps: DataFrame, keep=()) -> DataFrame:
    """``rows``: featured rows with ``split``; target maps of the categoricals."""
    te = encoding.apply_target_encoding(rows, target_maps, encoding.CATEGORICALS, keep=_carried(V1_ORDER, keep))
    return _matrix(te, V1_ORDER, keep)


def features_v2(rows: DataFrame, target_maps: DataFrame, keep=()) -> DataFrame:
    if "month_sin" not in rows.columns:
        rows = features.cyclical_features(rows)
    if "commodity_market" not in rows.columns:
        rows = features.interaction_features(rows)
    te = encoding.apply_target_encoding(rows, target_maps, keep=_carried(V2_ORDER, keep))
    return _matrix(te, V2_ORDER, keep)


def features_final(rows: DataFrame, frequency_maps: DataFrame, keep=()) -> DataFrame:
    if "month_sin" not in rows.columns:
        rows = features.cyclical_features(rows)
    fr = encoding.apply_frequency(rows, frequency_maps, keep=_carried(FINAL_ORDER, keep))
    return _matrix(fr, FINAL_ORDER, keep)


def features_with_history(rows: DataFrame, frequency_maps: DataFrame, keep=()) -> DataFrame:
    """The final features, then the six history features that ``rows`` carry; unknown prices stay null."""
    matrix = features_final(rows, frequency_maps, keep=(*keep, *HISTORY_COLUMNS))
    return matrix.withColumn("features", F.concat("features", _array(HISTORY_COLUMNS))).drop(*HISTORY_COLUMNS)


def has_null_feature() -> Column:
    return F.exists("features", lambda x: x.isNull())
