"""Streams over tables that grow between runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from mandiflow.operators import cleaning
from mandiflow.plans import prices
from mandiflow.sources.raw_prices import unify_raw_reports
from mandiflow.streaming import jobs


def test_later_uploads_are_added_once(spark, data_root, tmp_path):
    reports = spark.read.parquet(os.path.join(data_root, "sf0.001", "price_reports.parquet"))
    middle = reports.approxQuantile("record_id", [0.5], 0.01)[0]
    folder = str(tmp_path / "price_reports.parquet")
    for upload in (reports.where(F.col("record_id") <= middle), reports.where(F.col("record_id") >= middle - 200)):
        upload.repartition(2).write.mode("append").parquet(folder)
        clean = prices.incremental_price_ingest_stream(spark, str(tmp_path))
        monthly = prices.streaming_monthly_averages(spark, str(tmp_path))
        # What was uploaded so far, each record once: the second upload repeats 200 of the first.
        want = cleaning.clean_prices(unify_raw_reports([("price_reports", spark.read.parquet(folder))]))
        assert sorted(map(tuple, clean.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
        rows = sorted(monthly.collect())
        assert sum(r.records + r.late_rows for r in rows) <= want.count()
    assert sorted(prices.streaming_monthly_averages(spark, str(tmp_path)).collect()) == rows


def test_a_batch_handled_twice_leaves_one_copy(spark, data_root, tmp_path):
    reports = spark.read.parquet(os.path.join(data_root, "sf0.001", "price_reports.parquet"))
    output = str(tmp_path / "out")
    first = jobs._accept_new(reports, output, 0).count()
    assert jobs._accept_new(reports, output, 0).count() == first > 0
    assert jobs._accept_new(reports, output, 1).count() == 0
    assert spark.read.schema(jobs.ACCEPTED).parquet(output).count() == first
