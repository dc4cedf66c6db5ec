"""Exact percentiles against sorting all values."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mandiflow.operators.outliers import iqr_fences
from mandiflow.operators.percentiles import exact_percentiles

FRACTIONS = [0.0, 0.001, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("accuracy", [10_000, 3])
def test_percentiles_equal_sorting(spark, accuracy):
    draw = np.random.default_rng(0)
    groups = {"distinct": draw.standard_normal(3001), "ties": draw.integers(0, 4, 500).astype(float), "one": np.array([7.0]), None: np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("ties", None), ("empty", None)]
    table = spark.createDataFrame(rows, "g string, v double").repartition(7)
    found = {r.g: r.percentiles for r in exact_percentiles(table, "v", FRACTIONS, "g", accuracy).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert np.allclose(found[g], np.quantile(values, FRACTIONS))
    everything = exact_percentiles(table, "v", [0.5], accuracy=accuracy).collect()
    assert np.allclose(everything[0].percentiles, np.median(np.concatenate(list(groups.values()))))
    assert [r.percentiles for r in exact_percentiles(table.limit(0), "v", FRACTIONS).collect()] == [None]


def test_fences_are_spark_percentiles_without_a_buffer_of_all_values(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "b", None]), draw.choice([None, 0.1, 7.3, *map(float, range(40))])) for _ in range(700)]
    table = spark.createDataFrame([*rows, ("one", 5.5), ("none", None)], "commodity string, modal_price double")
    fences = iqr_fences(table).select("commodity", "q1", "q3")
    assert "percentile" not in fences._jdf.queryExecution().toString()
    known = table.groupBy("commodity").agg(F.percentile("modal_price", 0.25).alias("q1"), F.percentile("modal_price", 0.75).alias("q3"))
    assert fences.count() == 5 and known.exceptAll(fences).isEmpty()
