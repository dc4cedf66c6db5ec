"""Trading jobs against plain SQL joins, and their rules on small made-up tables."""

from __future__ import annotations

import csv
import io
import os

import pytest

from conftest import assert_same_rows, duck_views
from mandiflow.operators import trading as rules
from mandiflow.plans import trading, trading_sql
from mandiflow.sources import csv_reports
from mandiflow.sources.raw_prices import RAW_COLUMNS

PAIRS = {
    "best_markets": (trading.best_markets_for_produce, trading_sql.BEST_MARKETS_FOR_PRODUCE_SQL),
    "matching_produce": (trading.match_requirements_to_produce, trading_sql.MATCH_REQUIREMENTS_TO_PRODUCE_SQL),
    "publish_prices": (trading.publish_market_prices, trading_sql.PUBLISH_MARKET_PRICES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, data_root, name, folder):
    job, sql = PAIRS[name]
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), duck_views(data_dir).sql(sql))


def test_loading_prices_again_adds_nothing(spark):
    placed = spark.createDataFrame(
        [(7, 1, "Onion", "2024-01-02", 1.0, 3.0, 2.0), (5, 1, "Onion ", "2024-01-02", 1.0, 3.0, 2.5), (6, None, "Onion", "2024-01-02", 1.0, 3.0, 2.0)],
        "record_id long, market_id long, commodity string, arrival_date string, min_price double, max_price double, modal_price double")
    prices = spark.createDataFrame([(40, 1, "onion", "2024-01-01")], "price_id long, market_id long, commodity string, price_date string")
    loaded = rules.new_market_prices(placed, prices)
    assert sorted((r.record_id, r.price_id) for r in loaded.collect()) == [(5, 41), (7, 42)]
    assert rules.new_market_prices(placed, prices.unionByName(loaded.select(prices.columns))).count() == 0


def test_audit_lists_each_broken_rule(spark):
    # Names, phone numbers and prices are made up for the test.
    people = "name string, phone string"
    tables = {
        "farmers": spark.createDataFrame([(1, "A", "9000000001"), (2, " ", "9000000001 "), (3, "C", "12"), (4, "D", None)], f"farmer_id long, {people}"),
        "buyers": spark.createDataFrame([(1, "B", "9000000001", None)], f"buyer_id long, {people}, verified boolean"),
        "produce": spark.createDataFrame([(1, 1, 0.0, 0.0), (2, 9, 1.0, -1.0), (3, None, float("nan"), None)],
                                         "produce_id long, farmer_id long, quantity double, expected_price double"),
        "buyer_requirements": spark.createDataFrame([(1, 1, float("inf"), 5.0)],
                                                    "requirement_id long, buyer_id long, required_quantity double, offered_price double"),
        "markets": spark.createDataFrame([(1,)], "market_id long"),
        "market_prices": spark.createDataFrame([(1, 1), (2, 3)], "price_id long, market_id long"),
    }
    assert sorted(map(tuple, rules.audit_tables(tables).collect())) == [
        ("buyer_requirements", 1, "required_quantity", "invalid"),
        ("farmers", 1, "phone", "duplicate"), ("farmers", 2, "name", "missing"), ("farmers", 2, "phone", "duplicate"),
        ("farmers", 3, "phone", "invalid"), ("farmers", 4, "phone", "missing"),
        ("market_prices", 2, "market_id", "orphan"),
        ("produce", 1, "quantity", "invalid"), ("produce", 2, "expected_price", "invalid"), ("produce", 2, "farmer_id", "orphan"),
        ("produce", 3, "expected_price", "missing"), ("produce", 3, "farmer_id", "missing"), ("produce", 3, "quantity", "invalid")]


def test_uploaded_files_equal_the_csv_module(spark, data_root):
    uploads = spark.read.parquet(os.path.join(data_root, "sf0.01", "price_uploads.parquet"))
    # Made-up file: a quoted header, commas, quotes and line breaks inside fields, a short record, an empty line.
    odd = ('"' + '","'.join(reversed(RAW_COLUMNS)) + '",Extra\r\n1,2,3,4,"a ""b"", c","x\ny", NA ,,"",q,"A, B",z\r\n\r\n9,8\r\n')
    uploads = uploads.select("upload_id", "file_name", "content").union(spark.createDataFrame(
        [(-1, "odd.csv", odd), (-2, "empty.csv", ""), (-3, "null.csv", None)], "upload_id long, file_name string, content string"))
    want, rejected = [], set()
    for up in uploads.collect():
        rows = [r for r in csv.reader(io.StringIO(up.content or "", newline="")) if r]
        header = [h.replace("_x0020_", "_") for h in rows[0]] if rows else []
        if not set(RAW_COLUMNS) <= set(header):
            rejected.add(up.upload_id)
            continue
        for r in rows[1:]:
            values = dict(zip(header, r))
            want.append((up.upload_id, up.file_name, *[values.get(c) or None for c in RAW_COLUMNS]))
    files = csv_reports.split_uploads(uploads)
    assert sorted(map(tuple, csv_reports.upload_rows(files).collect()), key=repr) == sorted(want, key=repr)
    assert {r.upload_id for r in csv_reports.rejected_uploads(files).collect()} == rejected >= {-2, -3}
