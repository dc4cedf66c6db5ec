"""Laws of whole jobs on the small real tables (sf0.001)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mandiflow.functions.text import WHITE_SPACE, strip_padded, strip_ws
from mandiflow.operators import cleaning
from mandiflow.plans import evaluation, marketplace, models, prices
from mandiflow.sources.raw_prices import read_raw_reports


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_rejected_plus_clean_is_raw(spark, small):
    clean = {r[0] for r in prices.clean_price_records(spark, small).select("record_id").collect()}
    rejected = prices.price_rejection_reasons(spark, small)
    rej = {r[0] for r in rejected.select("record_id").collect()}
    raw = {r[0] for r in prices.ingest_raw_price_files(spark, small).select("record_id").collect()}
    assert not clean & rej and clean | rej == raw
    report = prices.cleaning_report(spark, small).first()
    per_reason = {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}
    assert per_reason.get("duplicate", 0) == report["duplicate_rows"]
    assert per_reason.get("missing", 0) == report["missing_rows"]
    assert report["clean_rows"] == len(clean)


def test_stream_ingest_equals_batch_and_survives_rerun(spark, small):
    batch = cleaning.clean_prices(read_raw_reports(spark, small, ("price_reports",)))
    first = prices.incremental_price_ingest_stream(spark, small)
    again = prices.incremental_price_ingest_stream(spark, small)
    want = sorted(tuple(r) for r in batch.collect())
    assert sorted(tuple(r) for r in first.collect()) == want
    assert sorted(tuple(r) for r in again.collect()) == want


def test_streaming_monthly_counts_match_clean_rows(spark, small):
    monthly = prices.streaming_monthly_averages(spark, small)
    total = monthly.agg(F.sum("records") + F.sum("late_rows")).first()[0]
    clean = cleaning.clean_prices(read_raw_reports(spark, small, ("price_reports",))).count()
    late_only = prices.streaming_monthly_averages(spark, small).filter("records = 0").count()
    assert late_only == 0
    assert total <= clean


def test_samples_and_splits(spark, small):
    summary = {r["split"]: r for r in prices.split_summary(spark, small).collect()}
    assert abs(sum(summary[s]["pct"] for s in ("train", "validation", "test")) - 100) < 1e-9
    capped = prices.sample_capped_fraction(spark, small)
    assert capped.groupBy("record_id").count().filter("count > 1").count() == 0
    assert set(r[0] for r in capped.select("split").distinct().collect()) <= {"train", "validation", "test"}


def test_historical_features_keys_unique(spark, small):
    hist = prices.historical_features(spark, small)
    keys = hist.groupBy("state", "market", "commodity_code", "month_index").count().filter("count > 1")
    assert keys.count() == 0


def test_final_model_bundle_roundtrip_and_prediction(spark, small):
    results = {r["metric"]: r["value"] for r in models.train_final_price_model(spark, small).collect()}
    assert len(results) == 9
    preds = models.predict_prices_batch(spark, small)
    statuses = {r["status"] for r in preds.select("status").distinct().collect()}
    assert statuses <= {"OK", "INVALID_DATE", "UNKNOWN_COMMODITY"}
    assert preds.filter("status = 'OK' AND (predicted_price IS NULL OR predicted_price < 0)").count() == 0
    assert preds.filter("status <> 'OK' AND predicted_price IS NOT NULL").count() == 0
    rt = models.model_bundle_roundtrip(spark, small)
    assert rt.filter("NOT same_prediction").count() == 0


def test_text_is_trimmed_at_either_end(spark):
    texts = [None, "", "a", "a b", *WHITE_SPACE, *(f"{w}a{w}b" for w in WHITE_SPACE), *(f"é{w}{w}" for w in WHITE_SPACE)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_padded("t").alias("found"), strip_ws("t").alias("known"))
    assert all(r.found == r.known == (r.t and r.t.strip(WHITE_SPACE)) for r in rows.collect())


def test_commodity_performance_law(spark, small):
    perf = evaluation.commodity_performance(spark, small)
    weighted = perf.groupBy("split").agg((F.sum(F.col("mae") * F.col("records")) / F.sum("records")).alias("w"))
    overall = evaluation.regression_metrics(spark, small).select("split", "mae")
    for r in weighted.join(overall, "split").collect():
        assert abs(r["w"] - r["mae"]) <= 1e-6 * max(1.0, r["mae"])


def test_marketplace_outcomes(spark, small):
    reg = marketplace.register_farmers(spark, small)
    ok = reg.filter("outcome = 'OK'").orderBy("seq").select("farmer_id").collect()
    ids = [r[0] for r in ok]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)
    if ids:
        assert ids == list(range(ids[0], ids[0] + len(ids)))
    deletes = marketplace.delete_produce_listings(spark, small)
    assert deletes.filter("outcome = 'OK'").groupBy("produce_id").count().filter("count > 1").count() == 0


def test_replay_gives_one_outcome_per_request(spark, small):
    out = marketplace.replay_api_requests(spark, small)
    log_rows = spark.read.parquet(os.path.join(small, "api_requests.parquet")).count()
    assert out.count() == log_rows == out.select("seq").distinct().count()
    assert out.filter("outcome IS NULL").count() == 0


def test_search_buyers_matches_brute_force(spark, small):
    from urllib.parse import parse_qsl
    got = {r["seq"]: r for r in marketplace.search_buyers(spark, small).collect()}
    api = spark.read.parquet(os.path.join(small, "api_requests.parquet")).toPandas()
    buyers = spark.read.parquet(os.path.join(small, "buyers.parquet")).toPandas()
    reqs = spark.read.parquet(os.path.join(small, "buyer_requirements.parquet")).toPandas()
    wants = set(zip(reqs["buyer_id"], reqs["commodity"]))
    searches = api[(api["method"] == "GET") & (api["path"] == "/api/buyers")]
    assert len(searches) == len(got)
    for _, req in searches.iterrows():
        params = {}
        for k, v in parse_qsl(req["query"] or "", keep_blank_values=True):
            params.setdefault(k, v)
        out = got[req["seq"]]
        if "verified" in params and params["verified"].lower() not in ("true", "false"):
            assert out["outcome"] == "VALIDATION_ERROR" and out["buyer_ids"] is None
            continue
        ids = []
        for _, b in buyers.iterrows():
            if params.get("district") and b["district"] != params["district"]:
                continue
            if params.get("state") and b["state"] != params["state"]:
                continue
            if params.get("verified") and bool(b["verified"]) != (params["verified"].lower() == "true"):
                continue
            if params.get("commodity") and (b["buyer_id"], params["commodity"]) not in wants:
                continue
            ids.append(int(b["buyer_id"]))
        assert out["buyer_ids"] == sorted(ids, reverse=True), req["seq"]
        assert out["matches"] == len(ids)
