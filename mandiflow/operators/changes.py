"""Batch changes from the API log: registrations, new listings, updates, deletions.

Each function takes the decoded log (see :mod:`mandiflow.operators.api_log`)
and the tables as given, applies the requests of one route in ``seq`` order
and returns ``(outcomes, new_snapshot)``.  The first failing rule of a
request wins.  Order-dependent rules are running sums over the requests for
one phone or one id, taken in blocks of ``seq`` so that no task holds all
requests of a busy phone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.functions.json_fields import (
    field_text, is_empty_object, is_object, missing_fields, number_field, valid_api_date,
    valid_id_field, valid_phone_text)
from mandiflow.functions.text import strip_ws
from mandiflow.operators.common import global_rank, last_before, sum_before
from mandiflow.session import materialize
from mandiflow.operators.marketplace import DUPLICATE_RESOURCE, NOT_FOUND, OK, VALIDATION_ERROR

FARMER_FIELDS = ("name", "phone", "location", "district", "state")
BUYER_FIELDS = FARMER_FIELDS + ("buyer_type",)
PRODUCE_FIELDS = ("farmer_id", "crop", "quantity", "unit", "expected_price", "harvest_date", "quality")
REQUIREMENT_FIELDS = ("buyer_id", "commodity", "required_quantity", "unit", "offered_price",
                      "quality_requirement")
WRITE_ROUTES = {
    "register_farmer": FARMER_FIELDS, "update_farmer": FARMER_FIELDS,
    "register_buyer": BUYER_FIELDS, "add_produce": PRODUCE_FIELDS,
    "add_requirement": REQUIREMENT_FIELDS,
}


# Optional column of a table snapshot: the seq of the request that created
# the row, NULL for rows of the table as given.  Existence checks of later
# requests only see rows created before them.
CREATED = "_created"


def _existence(table: DataFrame, id_col: str, alias: str) -> DataFrame:
    """(id, _known, _since): which ids exist, and from which seq on."""
    since = F.col(CREATED) if CREATED in table.columns else F.lit(None).cast("bigint")
    return (table.select(F.col(id_col).alias(alias), since.cast("bigint").alias("_since"))
            .groupBy(alias).agg(F.min("_since").alias("_since"))
            .withColumn("_known", F.lit(True)))


def with_created(table: DataFrame) -> DataFrame:
    """Mark every row of a given table as existing from the start."""
    return table if CREATED in table.columns else table.withColumn(CREATED, F.lit(None).cast("bigint"))


def _body_bad() -> Column:
    v = F.col("v")
    return v.isNull() | ~F.coalesce(is_object(v), F.lit(False)) | F.coalesce(is_empty_object(v), F.lit(False))


def missing_required(log: DataFrame) -> DataFrame:
    """Per write request, the required fields absent, null or blank; NULL for non-objects."""
    out = None
    for route, fields in WRITE_ROUTES.items():
        part = log.filter(F.col("route") == route).select(
            "seq", "route",
            F.when(F.coalesce(is_object(F.col("v")), F.lit(False)), missing_fields(F.col("v"), fields))
            .alias("missing_fields"))
        out = part if out is None else out.unionByName(part)
    return out


def _checks(rules: Sequence[tuple[Column, str]], fields: Sequence[str]) -> tuple[Column, Column, Column]:
    """Outcome, field and missing list from the body rule, the missing rule and ``rules``."""
    miss = missing_fields(F.col("v"), fields)
    outcome = F.when(_body_bad(), F.lit(VALIDATION_ERROR)).when(F.size(miss) > 0, F.lit(VALIDATION_ERROR))
    field = F.when(_body_bad(), F.lit("body")).when(F.size(miss) > 0, F.lit("missing_fields"))
    for cond, name in rules:
        outcome = outcome.when(cond, F.lit(VALIDATION_ERROR))
        field = field.when(cond, F.lit(name))
    missing_out = F.when(~_body_bad() & (F.size(miss) > 0), miss)
    return outcome, field, missing_out


def _new_ids(ok: DataFrame, table: DataFrame, id_col: str) -> DataFrame:
    """Largest existing id plus the rank of each OK request by seq.

    The ids are written once: both the outcomes and the new rows read them,
    and a recomputation after a lost executor must not renumber anything.
    """
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_max"))
    ranked = global_rank(ok.select("seq"), "seq", "_rank")
    ids = ranked.withColumn("_one", F.lit(1)).join(
        F.broadcast(top.withColumn("_one", F.lit(1))), "_one").select(
        "seq", (F.col("_max") + F.col("_rank")).cast("bigint").alias(id_col))
    return materialize(ok.sparkSession, ids, f"new_{id_col}")


def _latest_phone(claims: DataFrame, id_col: str) -> DataFrame:
    """Add ``_before``: the phone each request's person held just before it."""
    moves = claims.withColumn("_moved", F.when(F.col("_ok"), F.col("_phone")))
    return last_before(moves, id_col, "seq", "_moved", "_since_move") \
        .withColumn("_before", F.coalesce("_since_move", "_given_phone")).drop("_moved", "_since_move")


def _decide(claims: DataFrame, id_col: str, top: int) -> DataFrame:
    """Decide every request again, taking the ``_ok`` flags of all others as given.

    Accepted registrations are numbered in order, each person's phone is
    carried forward to their next request, and every phone becomes a list of
    events: plus one where somebody takes it, minus one where they leave it.
    The number of holders just before a request is a running sum of those
    events, so requests for one phone are never compared with each other.
    """
    new = claims.filter(F.col("_registers")).withColumn("_one", F.when(F.col("_ok"), 1).otherwise(0))
    new = sum_before(new, "_registers", "seq", "_one", "_earlier").withColumn(
        id_col, F.when(F.col("_ok"), F.col("_earlier") + top + 1)).drop("_one", "_earlier")
    issued = new.filter("_ok").select(id_col, F.col("seq").alias("_since"))
    moves = claims.filter(~F.col("_registers")).join(issued, id_col, "left") \
        .withColumn("_exists", F.col("_given") | F.coalesce(F.col("_since") < F.col("seq"), F.lit(False))) \
        .drop("_since")
    # Registrations that were turned down have no id and hold nothing.
    people = _latest_phone(new.filter("_ok").withColumn("_exists", F.lit(True))
                           .unionByName(moves.filter("_exists")), id_col)
    others = new.filter(~F.col("_ok")).withColumn("_exists", F.lit(True)).unionByName(
        moves.filter(~F.col("_exists"))).withColumn("_before", F.lit(None).cast("string"))
    state = people.unionByName(others)
    stays = F.coalesce(F.col("_before") == F.col("_phone"), F.lit(False))
    takes = F.col("_ok") & F.col("_exists") & ~stays
    asked = state.withColumn("_stays", stays).withColumn("_holders", F.when(takes, 1).otherwise(0))
    left = state.filter(takes & F.col("_before").isNotNull()).select(
        "seq", F.col("_before").alias("_phone"), F.lit(-1).alias("_holders"))
    events = asked.unionByName(left, allowMissingColumns=True)
    counted = sum_before(events, "_phone", "seq", "_holders", "_change").filter(F.col("_exists").isNotNull())
    free = F.col("_given_holders") + F.col("_change") - F.col("_stays").cast("int") <= 0
    return counted.select("seq", "_registers", id_col, "_phone", "_given", "_given_phone", "_given_holders",
                          "_exists", F.col("_ok").alias("_was_ok"), (F.col("_exists") & free).alias("_ok"))


def apply_people(log: DataFrame, table: DataFrame, id_col: str, fields: Sequence[str],
                 register: str | None = None, update: str | None = None
                 ) -> tuple[DataFrame, DataFrame]:
    """Registrations and updates of people in ``seq`` order, over one history of phones.

    ``register`` and ``update`` name the routes to apply; None leaves one out.
    A registration needs a phone that nobody holds at that moment; an update
    needs an existing person and a phone that nobody else holds.  A phone
    that was left is free again, and people registered in the log can be
    updated by later requests.  Phones are compared trimmed; rows of the table
    with a null phone hold none.

    Each request depends on earlier ones alone, so all of them are decided at
    once from assumed outcomes, and again until no outcome changes.  Every
    pass settles at least the first wrong outcome; phones that change hands
    under contention many times take as many passes.  ``seq`` and the table's
    ids must be unique.
    """
    v = F.col("v")
    phone = field_text(v, "phone")
    outcome, field, miss = _checks([(~valid_phone_text(phone), "phone")], fields)
    registers = F.col("route") == register if register else F.lit(False)
    spark = log.sparkSession
    checked = log.filter(F.col("route").isin([r for r in (register, update) if r])).select(
        "seq", "route", "v", registers.alias("_registers"), F.when(~registers, F.col("path_id")).alias("_target"),
        outcome.alias("outcome"), field.alias("field"), miss.alias("missing_fields"),
        strip_ws(phone).alias("_phone"))
    given = table.select(F.col(id_col), strip_ws("phone").alias("_given_phone"), F.lit(True).alias("_given"))
    holders = given.filter(F.col("_given_phone").isNotNull()).groupBy(
        F.col("_given_phone").alias("_phone")).agg(F.count(F.lit(1)).alias("_given_holders"))
    valid = checked.filter(F.col("outcome").isNull()).select(
        "seq", "_registers", F.col("_target").alias(id_col), "_phone")
    first = valid.groupBy("_phone").agg(F.min("seq").alias("_first"))
    # The first guess: free phones go to whoever asks first.
    claims = (valid.join(given, id_col, "left").join(holders, "_phone", "left").join(first, "_phone")
              .withColumn("_given", F.coalesce("_given", F.lit(False)))
              .withColumn("_given_holders", F.coalesce("_given_holders", F.lit(0)))
              .withColumn("_ok", ((F.col("_given_holders") == 0) & (F.col("seq") == F.col("_first")))
                          | F.coalesce(F.col("_given_phone") == F.col("_phone"), F.lit(False)))
              .drop("_first"))
    claims = materialize(spark, claims, "claims")
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    while True:
        claims = materialize(spark, _decide(claims, id_col, top), "decided_claims")
        if claims.filter(F.col("_ok") != F.col("_was_ok")).isEmpty():
            break
    settled = claims.select("seq", F.col(id_col).alias("_id"), "_exists", "_ok")
    final = F.when(F.col("_ok"), OK).when(F.col("_exists"), DUPLICATE_RESOURCE).otherwise(NOT_FOUND)
    decided = checked.join(settled, "seq", "left").withColumn("outcome", F.coalesce("outcome", final)).withColumn(
        "field", F.when(F.col("outcome") == DUPLICATE_RESOURCE, F.lit("phone"))
        .when(F.col("outcome") == NOT_FOUND, F.lit(id_col)).otherwise(F.col("field"))) \
        .withColumn(id_col, F.coalesce("_target", "_id"))
    outcomes = decided.select("seq", "route", "outcome", "field", "missing_fields", id_col)
    values = F.struct(*[(F.col("_phone") if f == "phone" else field_text(v, f)).alias(f) for f in fields])
    latest = decided.filter(F.col("outcome") == OK).select(id_col, "seq", "_registers", values.alias("_new")) \
        .groupBy(id_col).agg(F.max_by("_new", "seq").alias("_new"),
                             F.min(F.when(F.col("_registers"), F.col("seq"))).alias("_registered"))
    kept = table.join(latest.filter(F.col("_registered").isNull()), id_col, "left").select(
        *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
          if c in fields else F.col(c) for c in table.columns])
    defaults = {id_col: F.col(id_col), "verified": F.lit(False), CREATED: F.col("_registered")}
    added = latest.filter(F.col("_registered").isNotNull()).select(
        *[(F.col(f"_new.{c}") if c in fields else defaults.get(c, F.lit(None))).cast(t).alias(c)
          for c, t in table.dtypes])
    return outcomes, kept.unionByName(added)


def register_people(log: DataFrame, table: DataFrame, route: str, id_col: str,
                    fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Registrations alone: required fields, valid phone, phone not taken; append with new ids."""
    return apply_people(log, table, id_col, fields, register=route)


def add_listings(log: DataFrame, table: DataFrame, owners: DataFrame, route: str, id_col: str,
                 owner_col: str, fields: Sequence[str], quantity: str, price: str,
                 date_field: str | None) -> tuple[DataFrame, DataFrame]:
    """New listings or requirements: field rules, owner exists; append with new ids."""
    v = F.col("v")
    rules = [(~valid_id_field(v, owner_col), owner_col),
             (~F.coalesce(number_field(v, quantity) > 0, F.lit(False)), quantity),
             (~F.coalesce(number_field(v, price) >= 0, F.lit(False)), price)]
    if date_field:
        rules.append((~(field_is_string(v, date_field) & valid_api_date(field_text(v, date_field))), date_field))
    outcome, field, miss = _checks(rules, fields)
    checked = log.filter(F.col("route") == route).select(
        "seq", "v", outcome.alias("outcome"), field.alias("field"), miss.alias("missing_fields"),
        strip_ws(field_text(v, owner_col)).try_cast("bigint").alias("_owner"))
    known = _existence(owners, owner_col, "_owner")
    valid = checked.filter(F.col("outcome").isNull()).join(known, "_owner", "left")
    exists = F.col("_known") & (F.col("_since").isNull() | (F.col("_since") < F.col("seq")))
    valid = valid.withColumn("outcome", F.when(exists, F.lit(OK)).otherwise(F.lit(NOT_FOUND))) \
        .withColumn("field", F.when(F.col("outcome") == NOT_FOUND, F.lit(owner_col))).drop("_known", "_since")
    decided = checked.filter(F.col("outcome").isNotNull()).unionByName(valid)
    ok = decided.filter(F.col("outcome") == OK)
    ids = _new_ids(ok, table, id_col)
    outcomes = decided.join(ids, "seq", "left").select("seq", "outcome", "field", "missing_fields", id_col)
    types = dict(table.dtypes)
    values = []
    for c in [c for c in table.columns if c != CREATED]:
        if c == id_col:
            values.append(F.col(id_col))
        elif c == owner_col:
            values.append(F.col("_owner").alias(c))
        elif c in (quantity, price):
            values.append(number_field(v, c).alias(c))
        elif c == date_field:
            values.append(F.try_to_date(field_text(v, c), "yyyy-M-d").alias(c))
        else:
            values.append(field_text(v, c).cast(types[c]).alias(c))
    new_rows = ok.join(ids, "seq").select(*values, F.col("seq").alias(CREATED))
    if CREATED in table.columns:
        return outcomes, table.unionByName(new_rows)
    return outcomes, table.unionByName(new_rows.drop(CREATED))


def field_is_string(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant")) == F.lit("STRING")


def delete_listings(log: DataFrame, table: DataFrame, id_col: str = "produce_id",
                    route: str = "delete_produce") -> tuple[DataFrame, DataFrame]:
    """Deletions: id 0 invalid; the first request for an existing id wins."""
    reqs = log.filter(F.col("route") == route).select("seq", F.col("path_id").alias(id_col))
    known = _existence(table, id_col, id_col)
    j = reqs.join(known, id_col, "left")
    exists = F.coalesce(F.col("_known") & (F.col("_since").isNull() | (F.col("_since") < F.col("seq"))),
                        F.lit(False))
    first = F.row_number().over(Window.partitionBy(id_col, exists).orderBy("seq")) == 1
    outcome = (F.when(F.col(id_col) == 0, F.lit(VALIDATION_ERROR))
               .when(exists & first, F.lit(OK)).otherwise(F.lit(NOT_FOUND)))
    outcomes = j.select("seq", id_col, outcome.alias("outcome")).withColumn(
        "field", F.when(F.col("outcome") != OK, F.lit(id_col)))
    deleted = outcomes.filter(F.col("outcome") == OK).select(id_col)
    return outcomes, table.join(deleted, id_col, "left_anti")


def update_people(log: DataFrame, table: DataFrame, route: str = "update_farmer",
                  id_col: str = "farmer_id", fields: Sequence[str] = FARMER_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Updates alone: replace all fields of existing rows, never insert."""
    return apply_people(log, table, id_col, fields, update=route)
