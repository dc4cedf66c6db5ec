"""Jobs that bring listings, requirements, markets and prices together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import trading
from mandiflow.plans.stages import PriceStages
from mandiflow.session import materialize
from mandiflow.sources import csv_reports
from mandiflow.sources.tables import publish, read_table


def best_markets_for_produce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each listing would have sold best around its harvest."""
    return trading.best_markets(*[read_table(spark, data_dir, t) for t in ("produce", "farmers", "markets", "market_prices")])


def match_requirements_to_produce(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the farmers offer for each buyer requirement, and the cheapest listing."""
    return trading.matching_produce(read_table(spark, data_dir, "buyer_requirements"), read_table(spark, data_dir, "produce"))


def audit_marketplace_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored marketplace values that today's rules for writes would refuse."""
    names = ("farmers", "buyers", "produce", "buyer_requirements", "markets", "market_prices")
    return trading.audit_tables({t: read_table(spark, data_dir, t) for t in names})


def publish_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean price records into the market prices; writes the new snapshot and the records left out."""
    prices = read_table(spark, data_dir, "market_prices")
    placed = materialize(spark, trading.place_records(PriceStages(spark, data_dir).clean_lazy,
                                                      read_table(spark, data_dir, "markets")), "placed_prices")
    publish(spark, placed.where("market_id is null").drop("market_id"), data_dir, "prices_without_market")
    loaded = publish(spark, trading.new_market_prices(placed, prices), data_dir, "loaded_market_prices")
    added = loaded.drop("record_id").withColumn("unit", F.lit("Rs/Quintal"))
    publish(spark, prices.unionByName(added, allowMissingColumns=True), data_dir, "market_prices")
    return loaded


def ingest_price_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """All uploaded CSV files as one raw price table; files without the required columns are reported apart."""
    uploads = csv_reports.split_uploads(read_table(spark, data_dir, "price_uploads"))
    publish(spark, csv_reports.rejected_uploads(uploads), data_dir, "rejected_price_uploads")
    return publish(spark, csv_reports.upload_rows(uploads), data_dir, "uploaded_price_rows")
