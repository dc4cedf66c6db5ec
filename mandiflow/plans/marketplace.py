"""Jobs over the marketplace tables and the API request log."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import api_log, changes, marketplace, validation
from mandiflow.session import materialize
from mandiflow.sources.tables import publish, read_table


class Marketplace:
    """The marketplace tables of one data folder and the decoded log."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def log(self) -> DataFrame:
        return api_log.decode_log(read_table(self.spark, self.data_dir, "api_requests", spread=True))


def parse_api_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Marketplace(spark, data_dir).log.select("seq", "route", "path_id", "params", "body_ok")


def lookup_entities_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return marketplace.lookup_by_id(m.log, m.table("farmers"), m.table("buyers"), m.table("produce"))


def search_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return marketplace.search_buyers(m.log, m.table("buyers"), m.table("buyer_requirements"))


def list_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return marketplace.list_markets(m.log, m.table("markets"))


def validate_price_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketplace.validate_price_requests(Marketplace(spark, data_dir).log).select("seq", "outcome", "field")


def market_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return marketplace.market_price_history(m.log, m.table("markets"), m.table("market_prices"))


def buyers_wanting_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return marketplace.buyers_wanting(m.table("buyers"), m.table("buyer_requirements"))


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.missing_required(Marketplace(spark, data_dir).log)


def validate_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    return validation.validate_phones(m.table("farmers"), m.table("buyers"))


def validate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_dates(Marketplace(spark, data_dir).log)


def validate_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_numbers(Marketplace(spark, data_dir).log)


def _apply(spark, data_dir, outcomes, snapshot, name, columns):
    publish(spark, snapshot, data_dir, name)
    return outcomes.select(*columns)


def register_farmers(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    out, snap = changes.register_people(m.log, m.table("farmers"), "register_farmer", "farmer_id",
                                        changes.FARMER_FIELDS)
    return _apply(spark, data_dir, out, snap, "farmers_after_registrations",
                  ["seq", "outcome", "field", "missing_fields", "farmer_id"])


def register_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    out, snap = changes.register_people(m.log, m.table("buyers"), "register_buyer", "buyer_id",
                                        changes.BUYER_FIELDS)
    return _apply(spark, data_dir, out, snap, "buyers_after_registrations",
                  ["seq", "outcome", "field", "missing_fields", "buyer_id"])


def add_produce_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    out, snap = changes.add_listings(m.log, m.table("produce"), m.table("farmers"), "add_produce",
                                     "produce_id", "farmer_id", changes.PRODUCE_FIELDS,
                                     "quantity", "expected_price", "harvest_date")
    return _apply(spark, data_dir, out, snap, "produce_after_listings",
                  ["seq", "outcome", "field", "missing_fields", "produce_id"])


def add_buyer_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    out, snap = changes.add_listings(m.log, m.table("buyer_requirements"), m.table("buyers"),
                                     "add_requirement", "requirement_id", "buyer_id",
                                     changes.REQUIREMENT_FIELDS, "required_quantity", "offered_price", None)
    return _apply(spark, data_dir, out, snap, "requirements_after_additions",
                  ["seq", "outcome", "field", "missing_fields", "requirement_id"])


def update_farmers(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    out, snap = changes.update_people(m.log, m.table("farmers"))
    return _apply(spark, data_dir, out, snap, "farmers_after_updates",
                  ["seq", "outcome", "field", "missing_fields", "farmer_id"])


def delete_produce_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Marketplace(spark, data_dir)
    out, snap = changes.delete_listings(m.log, m.table("produce"))
    return _apply(spark, data_dir, out, snap, "produce_after_deletions",
                  ["seq", "produce_id", "outcome", "field"])


def replay_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole log in seq order against all marketplace tables.

    Every request sees the writes before it: a farmer registered at seq s can
    be looked up, updated or own listings from then on, a phone that a farmer
    left can be registered again, and a deleted listing is not found any more.
    Requests whose method and path match no route are NOT_FOUND.  Writes the
    new farmers, buyers, produce and requirements snapshots and one outcome
    per request: its field at fault and the id it reads, changes or creates.
    """
    m = Marketplace(spark, data_dir)
    # The decoded log and the snapshots feed several steps; they are written
    # once so that no step decodes or computes them again.
    log = materialize(spark, m.log, "decoded_log")
    people_f, farmers = changes.apply_people(log, changes.with_created(m.table("farmers")), "farmer_id",
                                             changes.FARMER_FIELDS, register="register_farmer",
                                             update="update_farmer")
    farmers = materialize(spark, farmers, "farmers_replayed")
    people_b, buyers = changes.apply_people(log, changes.with_created(m.table("buyers")), "buyer_id",
                                            changes.BUYER_FIELDS, register="register_buyer")
    buyers = materialize(spark, buyers, "buyers_replayed")
    add_p, listed = changes.add_listings(log, changes.with_created(m.table("produce")), farmers, "add_produce",
                                         "produce_id", "farmer_id", changes.PRODUCE_FIELDS,
                                         "quantity", "expected_price", "harvest_date")
    listed = materialize(spark, listed, "produce_listed")
    del_p, produce = changes.delete_listings(log, listed)
    del_p = materialize(spark, del_p, "produce_deletions")
    add_r, requirements = changes.add_listings(log, changes.with_created(m.table("buyer_requirements")), buyers,
                                               "add_requirement", "requirement_id", "buyer_id",
                                               changes.REQUIREMENT_FIELDS, "required_quantity", "offered_price", None)
    deleted = del_p.filter(F.col("outcome") == marketplace.OK).select("produce_id", F.col("seq").alias("_deleted"))
    lifetimes = (farmers.select(F.lit("farmer").alias("entity"), F.col("farmer_id").alias("entity_id"),
                                F.col(changes.CREATED).alias("since"), F.lit(None).cast("bigint").alias("until"))
                 .unionByName(buyers.select(F.lit("buyer").alias("entity"), F.col("buyer_id").alias("entity_id"),
                                            F.col(changes.CREATED).alias("since"),
                                            F.lit(None).cast("bigint").alias("until")))
                 .unionByName(listed.join(deleted, "produce_id", "left").select(
                     F.lit("produce").alias("entity"), F.col("produce_id").alias("entity_id"),
                     F.col(changes.CREATED).alias("since"), F.col("_deleted").alias("until"))))
    lookups = marketplace.lookup_outcomes(log, lifetimes)
    searches = marketplace.checked_buyer_searches(log)
    listings = log.filter(F.col("route") == "list_markets").select("seq", F.lit(marketplace.OK).alias("outcome"))
    history = marketplace.checked_price_requests(log, m.table("markets"))

    def part(df, id_col=None):
        entity = F.col(id_col).cast("bigint") if id_col else F.lit(None).cast("bigint")
        field = F.col("field") if "field" in df.columns else F.lit(None).cast("string")
        return df.select("seq", "outcome", field.alias("field"), entity.alias("entity_id"))

    parts = [part(people_f, "farmer_id"), part(people_b, "buyer_id"), part(add_p, "produce_id"),
             part(del_p, "produce_id"), part(add_r, "requirement_id"), part(lookups, "entity_id"),
             part(searches), part(listings), part(history)]
    outcomes = reduce(DataFrame.unionByName, parts)
    result = log.select("seq", "route", "path_id").join(outcomes, "seq", "left").select(
        "seq", "route",
        F.coalesce("outcome", F.lit(marketplace.NOT_FOUND)).alias("outcome"),
        F.when(F.col("route").isNull(), F.lit("route")).otherwise(F.col("field")).alias("field"),
        F.coalesce("entity_id", "path_id").alias("entity_id"))
    for name, snap in (("farmers", farmers), ("buyers", buyers), ("produce", produce),
                       ("buyer_requirements", requirements)):
        publish(spark, snap.drop(changes.CREATED), data_dir, f"replay/{name}")
    return publish(spark, result, data_dir, "replay/outcomes")
