"""Simple forecasts and the model that learns from past prices."""

from __future__ import annotations

import os
import time

import pytest
from mandiflow.operators.history import HISTORY_COLUMNS, with_history


def test_history_is_found_for_null_codes_and_stays_missing(spark):
    key = "state string, market string, commodity_code int, year int, month int"
    past = spark.createDataFrame([("S", "M", None, 2024, 5, None, None, None, 7.0, None, None),
                                  ("S", "M", 3, 2024, 5, 1.0, 2.0, 3.0, 7.0, 5.0, 6.0)],
                                 f"{key}, " + ", ".join(f"{c} double" for c in HISTORY_COLUMNS))
    rows = spark.createDataFrame([(1, "S", "M", None, 2024, 5), (2, "S", "M", 3, 2024, 5), (3, "S", "N", 3, 2024, 5)],
                                 f"record_id long, {key}")
    joined = {r["record_id"]: tuple(r[c] for c in HISTORY_COLUMNS) for r in with_history(rows, past).collect()}
    assert joined == {1: (None, None, None, 7.0, None, None), 2: (1.0, 2.0, 3.0, 7.0, 5.0, 6.0), 3: (None,) * 6}
