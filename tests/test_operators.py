"""Hand-computed edge cases and brute-force checks of single operators.

Inputs are small rows built here, with the odd cases (padding, NULLs,
repeated rows) the real tables carry.  Names, phones and requests below are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mandiflow.functions.hashing import seeded_hash
from mandiflow.functions.json_fields import valid_api_date, valid_phone_text
from mandiflow.models import assemble
from mandiflow.operators import (api_log, changes, cleaning, encoding, evaluation, features, history,
                                 outliers, splits)
from mandiflow.operators.common import global_rank
from mandiflow.plans.models import splits_best
from mandiflow.sources.raw_prices import RAW_COLUMNS, MissingColumnsError, unify_raw_reports


def _raw(spark, rows):
    cols = ["record_id", "source_file", "ingested_at"] + list(RAW_COLUMNS)
    full = [(i, "f.csv", dt.datetime(2024, 1, 1)) + tuple(r) for i, r in rows]
    return spark.createDataFrame(full, "record_id long, source_file string, ingested_at timestamp, "
                                 + ", ".join(f"{c} string" for c in RAW_COLUMNS)).select(*cols)


def test_clean_prices_trims_parses_and_deduplicates(spark):
    nbsp = " "
    rows = [
        (1, ("S", "D", " M\t", "C", "V", "G", "05/01/2024", "10", "20", "15", "7")),
        (2, ("S", "D", "M", "C", "V", "G", "2024-1-5", "10.0", "20", "15", " 7 ")),    # same after cleaning
        (3, ("S", "D", "M", " ", "V", "G", "05/01/2024", "10", "20", "15", "7")),      # blank commodity
        (4, ("S", "D", "M", "C", "V", "G", "31/02/2024", "10", "20", "15", "7")),      # impossible date
        (5, ("S", "D", "M", "C", "V", "G", "05/01/2024", "10", "20", "abc", "7")),     # bad price
        (6, ("S", "D", "M", "C", "V", "G", "05/01/2024", "0", "20", "15", "7")),       # non-positive
        (7, ("S", "D", "M", "C", "V", "G", "05/01/2024", "10", "20", "21", "7")),      # bad range
        (8, ("S" + nbsp, "D", "M", "C", None, "G", "5-1-2024", "10", "20", "15", "x")),  # null variety, bad code
        (9, ("S", "D", "M", "C", "V", "G", "05/01/2024", "NaN", "20", "15", "7")),     # NaN is missing
    ]
    raw = _raw(spark, rows)
    clean = {r["record_id"]: r for r in cleaning.clean_prices(raw).collect()}
    assert sorted(clean) == [1, 8]
    assert clean[1]["market"] == "M" and clean[1]["arrival_date"] == dt.date(2024, 1, 5)
    assert clean[8]["state"] == "S" and clean[8]["variety"] is None and clean[8]["commodity_code"] is None
    report = cleaning.cleaning_report(raw).first().asDict()
    assert report == {"input_rows": 9, "missing_rows": 4, "invalid_date_rows": 1, "non_positive_rows": 1,
                      "bad_range_rows": 1, "duplicate_rows": 1, "clean_rows": 2}
    rejected = {r["record_id"]: (r["reason"], r["kept_record_id"]) for r in cleaning.rejected_rows(raw).collect()}
    assert rejected[2] == ("duplicate", 1) and rejected[3] == ("missing", None)
    assert set(rejected) | set(clean) == set(range(1, 10)) and not set(rejected) & set(clean)


def test_strict_cleaner_keeps_padding_variants(spark):
    rows = [(1, ("S", "D", "M", "C", "V", "G", "2024-01-05", "10", "20", "15", "7")),
            (2, (" S", "D", "M", "C", "V", "G", "2024-01-05", "10", "20", "15", "7")),
            (3, ("S", "D", "M", "C", "V", "G", "2024-01-05", "10", "20", "15", "7")),   # exact repeat
            (4, ("S", "D", "M", "C", None, "G", "01/05/2024", "10", "20", "15", "7"))]  # null variety
    out = cleaning.clean_prices_strict(_raw(spark, rows)).orderBy("record_id").collect()
    assert [r["record_id"] for r in out] == [1, 2]
    assert out[1]["state"] == "S" and out[0]["month"] == 1


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([(1, "f", dt.datetime(2024, 1, 1), "S")],
                               "record_id long, source_file string, ingested_at timestamp, State string")
    with pytest.raises(MissingColumnsError) as err:
        unify_raw_reports([("t", df)])
    assert "District" in str(err.value) and "Commodity_Code" in str(err.value)


def test_iqr_fences_and_removal(spark):
    df = spark.createDataFrame(
        [(i, "A", float(p), dt.date(2024, 1, 1)) for i, p in enumerate([1, 2, 3, 10])]
        + [(9, "B", 7.0, dt.date(2024, 1, 1))],
        "record_id long, commodity string, modal_price double, arrival_date date") \
        .withColumn("min_price", F.col("modal_price")).withColumn("max_price", F.col("modal_price"))
    fences = {r["commodity"]: r for r in outliers.iqr_fences(df).collect()}
    assert (fences["A"]["q1"], fences["A"]["q3"], fences["A"]["lower"], fences["A"]["upper"]) == (1.75, 4.75, 0.0, 9.25)
    assert fences["B"]["lower"] == fences["B"]["upper"] == 7.0
    kept = sorted(r["record_id"] for r in outliers.remove_iqr_outliers(df, outliers.iqr_fences(df)).collect())
    assert kept == [0, 1, 2, 9]


def test_calendar_season_and_cyclical(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 12, 31)), (3, None)],
                               "record_id long, arrival_date date")
    out = {r["record_id"]: r for r in features.cyclical_features(features.period_keys(
        features.calendar_features(df))).collect()}
    assert 3 not in out
    a = out[1]
    assert (a["day_of_week"], a["season"], a["year_month"], a["month_index"]) == (0, "Winter", "2024-01", 24289)
    b = out[2]
    assert b["day_of_year"] == 366
    assert math.isclose(b["day_sin"], math.sin(2 * math.pi * 366 / 365), abs_tol=1e-12)


def test_crosses_escape_separators(spark):
    df = spark.createDataFrame([("a_b", "c", "S", "Winter", 1), ("a", "b_c", "S", "Winter", 1),
                                (None, "m", None, "Winter", 12)],
                               "commodity string, market string, state string, season string, month int")
    out = [r["commodity_market"] for r in df.select(*features.interaction_columns()).collect()]
    assert out[0] != out[1] and out[0] == "a\\_b_c" and out[2] == "Unknown_m"


def test_history_gaps(spark):
    monthly = spark.createDataFrame(
        [("M", 1, 1, 10.0), ("M", 1, 2, 20.0), ("M", 1, 13, 30.0)],
        "market string, commodity_code int, month_index int, avg_price double")
    hist = {r["month_index"]: r for r in history.market_commodity_history(
        monthly.withColumn("grain", F.lit("market_commodity")).withColumn("year", F.lit(0))
        .withColumn("month", F.lit(0))).collect()}
    assert [hist[m]["prev_month_avg"] for m in (1, 2, 13)] == [None, 10.0, None]
    assert [hist[m]["prev_year_avg"] for m in (1, 2, 13)] == [None, None, 10.0]
    assert [hist[m]["prev_3_avg"] for m in (1, 2, 13)] == [None, 10.0, 15.0]


def test_target_and_frequency_encoders(spark):
    train = spark.createDataFrame([("A", 10.0), ("A", 20.0), ("B", 60.0), ("B", 70.0), ("B", 80.0)],
                                  "commodity string, modal_price double")
    enc = {r["value"]: r["encoded"] for r in encoding.fit_target_encoding(train, ["commodity"]).collect()}
    assert math.isclose(enc["A"], 45.0) and math.isclose(enc["B"], 50.869565, rel_tol=1e-6)
    assert math.isclose(enc[None], 48.0)
    freq_train = spark.createDataFrame([("A",), ("A",), ("B",), (None,)], "commodity string")
    freq = encoding.fit_frequency(freq_train, ["commodity"])
    got = {r["value"]: r["frequency"] for r in freq.collect()}
    assert got == {"A": 0.5, "B": 0.25}
    applied = encoding.apply_frequency(
        spark.createDataFrame([(1, "A"), (2, None), (3, "Z")], "record_id long, commodity string"),
        freq, ["commodity"]).orderBy("record_id").collect()
    assert [r["commodity_freq"] for r in applied] == [0.5, 0.0, 0.0]


def test_lenient_frequency_lookup(spark):
    maps = spark.createDataFrame([("commodity", "Onion", 0.6), ("commodity", "ONION", 0.1)],
                                 "feature string, value string, frequency double")
    req = spark.createDataFrame([(1, "ONION"), (2, " onion "), (3, " "), (4, None)],
                                "request_id long, commodity string")
    out = encoding.lenient_frequency(req, maps, ["commodity"]).orderBy("request_id").collect()
    assert [r["commodity_freq"] for r in out] == [0.1, 0.6, 0.0, 0.0]


def test_regression_metrics_edge_cases(spark):
    df = spark.createDataFrame([("s", 1.0, 11.0), ("s", 2.0, 12.0), ("s", 3.0, 13.0), ("t", 5.0, 6.0),
                                ("s", 4.0, None)], "split string, actual double, predicted double")
    out = {r["split"]: r for r in evaluation.regression_metrics(df).collect()}
    assert (out["s"]["mae"], out["s"]["rmse"], out["s"]["r2"]) == (10.0, 10.0, -149.0)
    assert out["t"]["r2"] is None and out["s"]["n"] == 3


def test_tolerance_and_band_edges(spark):
    df = spark.createDataFrame([("test", 1000.0, 1500.0)], "split string, actual double, predicted double")
    tol = {r["limit"]: r["within"] for r in evaluation.tolerance_accuracy(df).collect()}
    assert tol[500] == 1
    assert evaluation.metrics_by_price_band(df).first()["band"] == "0-1000"


def test_histogram_counts_and_constant_errors(spark):
    df = spark.createDataFrame([("v", 10.0, float(i)) for i in range(100)] + [("c", 5.0, 4.0)] * 3,
                               "split string, actual double, predicted double")
    hist = evaluation.error_histogram(df).collect()
    v_all = [r for r in hist if r["split"] == "v" and r["subset"] == "all"]
    assert len(v_all) == 50 and sum(r["count"] for r in v_all) == 100
    c_all = sorted((r for r in hist if r["split"] == "c" and r["subset"] == "all"), key=lambda r: r["bin"])
    assert c_all[0]["lower"] == 0.5 and sum(r["count"] for r in c_all) == 3


def test_smallest_by_hash_matches_brute_force(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("record_id"),
                                     F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("split"))
    got = {r["record_id"] for r in splits.smallest_by_hash(df, {"a": 100, "b": 2000}).collect()}
    w = Window.partitionBy("split").orderBy(seeded_hash("record_id"), "record_id")
    ranked = df.withColumn("r", F.row_number().over(w))
    want = {r["record_id"] for r in ranked.filter(
        ((F.col("split") == "a") & (F.col("r") <= 100)) | ((F.col("split") == "b") & (F.col("r") <= 2000))).collect()}
    assert got == want
    assert len(got) == 2100


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3001).alias("seq"))
    ranked = global_rank(df, "seq", "rank").orderBy("seq").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 3001))


def test_global_rank_does_not_depend_on_shared_shuffles(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = global_rank(spark.range(0, 1_000_000, 1, 16).select((F.col("id") * 7 % 1_000_003).alias("seq")), "seq", "rank")
        found = ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
        assert tuple(found) == (1_000_000, 1, 1_000_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_validators(spark):
    df = spark.createDataFrame([("9876543210",), ("5876543210",), ("98765",), (" 9876543210 ",),
                                ("+91 9876543210",), (None,)], "p string")
    assert [r[0] for r in df.select(valid_phone_text(F.col("p"))).collect()] == [True, False, False, True, False, False]
    d = spark.createDataFrame([("2024-1-5",), ("2023-02-29",), ("12/05/2024",), ("",), (" 2024-1-5",)], "d string")
    assert [r[0] for r in d.select(valid_api_date(F.col("d"))).collect()] == [True, False, False, False, False]


def _log(spark, rows):
    df = spark.createDataFrame(rows, "seq long, method string, path string, query string, body string") \
        .withColumn("received_at", F.current_timestamp())
    return api_log.decode_log(df)


def test_log_decoding(spark):
    log = _log(spark, [(1, "GET", "/api/buyers/-3", None, None),
                       (2, "GET", "/api/markets/8/prices", "commodity=A+%28B%29&commodity=x&date_from=", None),
                       (3, "POST", "/api/farmers", None, "{not json"),
                       (4, "PUT", "/api/farmers/12", None, '{"name": "x"}'),
                       (5, "GET", "/api/farmers/12\n", None, None)]).orderBy("seq").collect()
    assert log[0]["route"] is None
    assert log[1]["route"] == "price_history" and log[1]["path_id"] == 8
    assert log[1]["params"] == {"commodity": "A (B)", "date_from": ""}
    assert log[2]["body_ok"] is False and log[3]["body_ok"] is True
    assert log[4]["route"] is None and log[4]["path_id"] is None


def test_registration_duplicates_and_ids(spark):
    farmers = spark.createDataFrame([(5, "Old", "9000000001", "L", "D", "S")],
                                    "farmer_id long, name string, phone string, location string, district string, state string")
    body = '{{"name": "N", "phone": "{p}", "location": "L", "district": "D", "state": "S"}}'
    log = _log(spark, [(10, "POST", "/api/farmers", None, body.format(p="9000000002")),
                       (11, "POST", "/api/farmers", None, body.format(p=" 9000000002")),
                       (12, "POST", "/api/farmers", None, body.format(p="9000000001")),
                       (13, "POST", "/api/farmers", None, '{"name": "N", "phone": 0, "location": "", "district": "D", "state": "S"}'),
                       (14, "POST", "/api/farmers", None, body.format(p="9000000003"))])
    out, snap = changes.register_people(log, farmers, "register_farmer", "farmer_id", changes.FARMER_FIELDS)
    got = {r["seq"]: (r["outcome"], r["field"], r["farmer_id"]) for r in out.collect()}
    assert got[10] == ("OK", None, 6) and got[11] == ("DUPLICATE_RESOURCE", "phone", None)
    assert got[12][0] == "DUPLICATE_RESOURCE" and got[13][1] == "missing_fields" and got[14] == ("OK", None, 7)
    assert snap.count() == 3


def test_update_phone_state_is_sequential(spark):
    farmers = spark.createDataFrame([(1, "A", "9000000001", "L", "D", "S"), (2, "B", "9000000002", "L", "D", "S")],
                                    "farmer_id long, name string, phone string, location string, district string, state string")
    body = '{{"name": "X", "phone": "{p}", "location": "L", "district": "D", "state": "S"}}'
    log = _log(spark, [(1, "PUT", "/api/farmers/1", None, body.format(p="9000000002")),   # B holds it
                       (2, "PUT", "/api/farmers/2", None, body.format(p="9000000003")),   # B moves away
                       (3, "PUT", "/api/farmers/1", None, body.format(p="9000000002")),   # now free
                       (4, "PUT", "/api/farmers/9", None, body.format(p="9000000004"))])  # unknown farmer
    out, snap = changes.update_people(log, farmers)
    got = {r["seq"]: r["outcome"] for r in out.collect()}
    assert got == {1: "DUPLICATE_RESOURCE", 2: "OK", 3: "OK", 4: "NOT_FOUND"}
    phones = {r["farmer_id"]: r["phone"] for r in snap.collect()}
    assert phones == {1: "9000000002", 2: "9000000003"}


def test_listing_owner_registered_earlier_in_the_log(spark):
    farmers = changes.with_created(spark.createDataFrame(
        [(1, "A", "9000000001", "L", "D", "S")],
        "farmer_id long, name string, phone string, location string, district string, state string"))
    produce = changes.with_created(spark.createDataFrame(
        [(1, 1, "Onion", 1.0, "Kg", 1.0, dt.date(2024, 1, 1), "A")],
        "produce_id long, farmer_id long, crop string, quantity double, unit string, "
        "expected_price double, harvest_date date, quality string"))
    reg = '{"name": "N", "phone": "9000000009", "location": "L", "district": "D", "state": "S"}'
    listing = ('{"farmer_id": 2, "crop": "Onion", "quantity": 5, "unit": "Kg", '
               '"expected_price": "10.5", "harvest_date": "2024-2-1", "quality": "A"}')
    log = _log(spark, [(1, "POST", "/api/produce", None, listing),      # farmer 2 not yet there
                       (2, "POST", "/api/farmers", None, reg),          # becomes farmer 2
                       (3, "POST", "/api/produce", None, listing),      # now fine
                       (4, "DELETE", "/api/produce/2", None, None),     # listing 2 made at seq 3
                       (5, "DELETE", "/api/produce/2", None, None)])
    _, farmers1 = changes.register_people(log, farmers, "register_farmer", "farmer_id", changes.FARMER_FIELDS)
    adds, produce1 = changes.add_listings(log, produce, farmers1, "add_produce", "produce_id", "farmer_id",
                                          changes.PRODUCE_FIELDS, "quantity", "expected_price", "harvest_date")
    got = {r["seq"]: (r["outcome"], r["produce_id"]) for r in adds.collect()}
    assert got == {1: ("NOT_FOUND", None), 3: ("OK", 2)}
    dels, produce2 = changes.delete_listings(log, produce1)
    assert {r["seq"]: r["outcome"] for r in dels.collect()} == {4: "OK", 5: "NOT_FOUND"}
    assert sorted(r["produce_id"] for r in produce2.collect()) == [1]


def test_csv_files_with_different_headers_union_by_name(spark, tmp_path):
    from mandiflow.sources.csv_reports import read_price_csv
    # Made-up uploads: one with the encoded header spelling and reordered columns.
    a = tmp_path / "a.csv"
    a.write_text("State,District,Market,Commodity,Variety,Grade,Arrival_Date,Min_Price,Max_Price,Modal_Price,"
                 "Commodity_Code\nS,D,M,\"Onion, Red\",V,G,01/01/2024,10,20,15,7\n")
    b = tmp_path / "b.csv"
    b.write_text("Commodity,State,District,Market,Variety,Grade,Arrival_Date,Min_x0020_Price,Max_x0020_Price,"
                 "Modal_x0020_Price,Commodity_Code\nTomato,S2,D2,M2,,G,2024-01-02,1,3,2,8\n")
    df = read_price_csv(spark, [str(a), str(b)], null_tokens=("", "NA"))
    rows = {r["Commodity"]: r for r in df.collect()}
    assert set(rows) == {"Onion, Red", "Tomato"}
    assert rows["Tomato"]["State"] == "S2" and rows["Tomato"]["Modal_Price"] == "2"
    assert rows["Tomato"]["Variety"] is None


def test_stream_batches_drop_earlier_rows_and_replay_idempotently(spark, tmp_path):
    from mandiflow.streaming.jobs import _accept_new
    out = str(tmp_path / "clean")
    cols = ["record_id", "source_file", "ingested_at"] + list(RAW_COLUMNS)
    one = ("S", "D", "M", "C", "V", "G", "05/01/2024", "10", "20", "15", "7")
    two = ("S", "D", "M", "C2", "V", "G", "06/01/2024", "10", "20", "15", "7")
    batch0 = _raw(spark, [(1, one)]).select(*cols)
    batch1 = _raw(spark, [(2, one), (3, two)]).select(*cols)   # 2 repeats 1 in cleaned values

    def run(batch, batch_id):
        _accept_new(batch, out, batch_id)

    run(batch0, 0)
    run(batch1, 1)
    first = sorted(r["record_id"] for r in spark.read.parquet(out).collect())
    run(batch1, 1)   # the batch is replayed after a restart
    again = sorted(r["record_id"] for r in spark.read.parquet(out).collect())
    assert first == again == [1, 3]


def test_the_best_model_has_the_lowest_error_and_comes_first_on_ties(spark):
    rows = [("v1", 1, "a", None), ("v1", 2, "b", 5.0), ("v1", 3, "c", 5.0), ("v2", 1, "d", 9.0), ("v2", 2, "e", 8.0), ("v3", 1, "f", None)]
    table = spark.createDataFrame(rows, "generation string, position int, model string, mae double")
    best = splits_best(table.selectExpr("*", "mae as rmse", "mae as r2"))
    assert {(r.generation, r.model) for r in best.collect()} == {("v1", "b"), ("v2", "e")}


def test_feature_sets_of_one_record(spark):
    row = spark.sql("""SELECT 1L record_id, 'train' split, 99.0D modal_price, 'S' state, 'D' district, 'M' market, 'C' commodity,
                       CAST(NULL AS string) variety, 'A' grade, 'Winter' season, 7 commodity_code, 2024 year, 1 month, 2 day,
                       1 day_of_week, 2 day_of_year, 1 quarter""")
    maps = [(f, None, 50.0) for f in encoding.CATEGORICALS + encoding.CROSS_FEATURES] + [("state", "S", 60.0), ("variety", "Unknown", 70.0)]
    maps = spark.createDataFrame(maps, "feature string, value string, encoded double")
    v1 = assemble.features_v1(row, maps, keep=("market",)).first()
    calendar = [7.0, 2024.0, 1.0, 2.0, 1.0, 2.0, 1.0]
    assert v1.features == [60.0, 50.0, 50.0, 50.0, 70.0, 50.0, 50.0, *calendar] and v1.market == "M"
    assert math.isclose(v1.label, math.log(100)) and v1.actual == 99
    v2 = assemble.features_v2(row, maps).first().features
    assert v2[:7] == v1.features[:7] and v2[7:12] == [50.0] * 5 and v2[12:19] == calendar and math.isclose(v2[19], 0.5)
    shares = spark.createDataFrame([("state", "S", 0.5), ("commodity_code", "7", 0.25)], "feature string, value string, frequency double")
    final = assemble.features_final(row, shares).first().features
    assert final[:7] == [0.5] + [0.0] * 6 and final[7:13] == calendar[1:] and final[-1] == 0.25 and len(final) == 18


def test_records_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    rows = [(i, ("S", "D", f"M{i % 30}", "C", "V", "G", "2024-01-05", "10", "20", "15", "7")) for i in range(60)]
    raw = _raw(spark, rows)
    cleaners = (cleaning.clean_prices, cleaning.clean_prices_strict)
    usual = [sorted(clean(raw).collect()) for clean in cleaners]
    monkeypatch.setattr(cleaning, "RECORDS_PER_TASK", 5)
    for clean, expected in zip(cleaners, usual):
        assert clean(raw).rdd.getNumPartitions() == 12  # the session has 8
        assert sorted(clean(raw).collect()) == expected and len(expected) == 30
