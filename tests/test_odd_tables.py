"""Every job runs on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from mandiflow.operators import cleaning, splits
from mandiflow.plans import evaluation, marketplace, models, prices, reports
from mandiflow.sources.raw_prices import read_raw_reports

# Model comparisons fit forests of a hundred deep trees; they are left out here.
HEAVY = {"compare_models", "final_bundle", "train_random_forest", "train_randomized_trees", "train_boosted_trees", "train_and_compare_v1",
         "train_and_compare_v2", "select_best_model"}


def _jobs():
    for module in (prices, reports, evaluation, marketplace, models):
        for name in sorted(dir(module)):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_")
                    and name not in HEAVY and hasattr(fn, "__code__")
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")):
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


JOBS = dict(_jobs())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_tables(spark, data_root, name):
    df = JOBS[name](spark, os.path.join(data_root, "odd"))
    df.collect()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = read_raw_reports(spark, os.path.join(data_root, "sf0.001"))
    a = sorted(tuple(r) for r in cleaning.clean_prices(raw.repartition(3)).collect())
    b = sorted(tuple(r) for r in cleaning.clean_prices(raw.repartition(11)).collect())
    assert a == b
    rows = cleaning.clean_prices(raw).selectExpr("record_id", "'train' AS split")
    s1 = {r["record_id"] for r in splits.sample_to_size(rows.repartition(2), {"train": 500}).collect()}
    s2 = {r["record_id"] for r in splits.sample_to_size(rows.repartition(9), {"train": 500}).collect()}
    assert s1 == s2 and len(s1) == 500


def test_cleaning_is_idempotent(spark, data_root):
    raw = read_raw_reports(spark, os.path.join(data_root, "sf0.001"))
    clean = cleaning.clean_prices(raw)
    # Clean rows written back as text clean to themselves.
    as_text = clean.selectExpr(
        "record_id", "'f' AS source_file", "current_timestamp() AS ingested_at", "state AS State",
        "district AS District", "market AS Market", "commodity AS Commodity", "variety AS Variety",
        "grade AS Grade", "date_format(arrival_date, 'yyyy-MM-dd') AS Arrival_Date",
        "cast(min_price AS string) AS Min_Price", "cast(max_price AS string) AS Max_Price",
        "cast(modal_price AS string) AS Modal_Price", "cast(commodity_code AS string) AS Commodity_Code")
    again = cleaning.clean_prices(as_text)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in clean.collect())
