"""Matching of supply, demand and prices across the marketplace tables.

Popular crops carry a large share of all rows, so no operator here pairs every
listing with every requirement or price of its crop: equal questions are asked
once, and prices are summed up before they meet a question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.functions.json_fields import valid_phone_text
from mandiflow.functions.text import blank_to_null
from mandiflow.operators.common import attach_totals, global_rank

DAYS_BEFORE_HARVEST = 30
# Rupees per quintal of one unit of a quoted price.
PER_QUINTAL = {"rs/quintal": 1.0, "rs/kg": 100.0}


def folded(col: Column | str) -> Column:
    """Text for comparing without letter case and surrounding white space; blank is NULL."""
    return F.lower(blank_to_null(col))


def best_markets(produce: DataFrame, farmers: DataFrame, markets: DataFrame, prices: DataFrame) -> DataFrame:
    """Per listing, the best price paid for its crop in the farmer's state in the 30 days up to harvest.

    Listings of one crop, state and harvest date ask the same question.  A
    question is spread over its days and meets one row per market and day, so a
    price is read once for each harvest date near it, however many listings share it.
    """
    rate = F.coalesce(*[F.when(folded("unit") == unit, F.lit(r)) for unit, r in PER_QUINTAL.items()])
    quoted = (prices.select("market_id", "price_id", "price_date", folded("commodity").alias("crop"),
                            (F.col("modal_price") * rate).alias("price"))
              .join(markets.select("market_id", folded("state").alias("state")), "market_id")
              .where("price is not null"))
    daily = quoted.groupBy("state", "crop", "price_date", "market_id").agg(
        F.max(F.struct("price", "price_date", (-F.col("price_id")).alias("order"), "market_id")).alias("best"))
    listings = (produce.select("produce_id", "farmer_id", folded("crop").alias("crop"), "harvest_date")
                .join(farmers.select("farmer_id", folded("state").alias("state")), "farmer_id", "left"))
    key = ["state", "crop", "harvest_date"]
    days = F.sequence(F.date_sub("harvest_date", DAYS_BEFORE_HARVEST), F.col("harvest_date"))
    answers = (listings.select(*key).distinct().withColumn("price_date", F.explode(days))
               .join(daily, ["state", "crop", "price_date"])
               .groupBy(*key).agg(F.count_distinct("market_id").alias("markets"), F.max("best").alias("best")))
    return listings.join(answers, key, "left").select(
        "produce_id", F.coalesce("markets", F.lit(0)).alias("markets"), "best.market_id",
        (-F.col("best.order")).alias("price_id"), "best.price_date", "best.price")


def matching_produce(requirements: DataFrame, produce: DataFrame) -> DataFrame:
    """Per requirement, the listings it accepts at its price: their number, quantity and the cheapest.

    Listings are summed up per price.  The sums below an offered price come from
    running totals in two steps, inside a price range and over the ranges, so a
    popular crop is spread over many tasks.
    """
    key = ["crop", "unit", "quality"]
    offers = (produce.select(folded("crop").alias("crop"), folded("unit").alias("unit"),
                             F.explode(F.array_distinct(F.array(folded("quality"), F.lit("any")))).alias("quality"),
                             F.col("expected_price").alias("price"), "produce_id", "farmer_id", "quantity")
              .dropna(subset=[*key, "price"]))
    wanted = requirements.select(
        "requirement_id", "buyer_id", folded("commodity").alias("crop"), folded("unit").alias("unit"),
        F.coalesce(folded("quality_requirement"), F.lit("any")).alias("quality"), F.col("offered_price").alias("price"))
    by_price = offers.groupBy(*key, "price").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("quantity", F.lit(0.0))).alias("q"))
    asked = wanted.select(*key, "price").dropna().distinct().select("*", F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("q"))
    span = F.floor(F.col("price") / 100).alias("span")
    points = by_price.unionByName(asked).groupBy(*key, "price", span).agg(F.sum("n").alias("n"), F.sum("q").alias("q"))
    inside = Window.partitionBy(*key, "span").orderBy("price")
    before = Window.partitionBy(*key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = points.groupBy(*key, "span").agg(F.sum("n").alias("n"), F.sum("q").alias("q")).select(
        *key, "span", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"),
        F.coalesce(F.sum("q").over(before), F.lit(0.0)).alias("q0"))
    totals = (points.select(*key, "span", "price", F.sum("n").over(inside).alias("n"), F.sum("q").over(inside).alias("q"))
              .join(spans, [*key, "span"])
              .select(*key, "price", (F.col("n") + F.col("n0")).alias("listings"), (F.col("q") + F.col("q0")).alias("quantity")))
    cheapest = offers.groupBy(*key).agg(F.min(F.struct("price", "produce_id", "farmer_id")).alias("best"))
    found = F.coalesce("listings", F.lit(0)).alias("listings")
    best = F.when(F.col("listings") > 0, F.col("best"))
    return (wanted.join(totals, [*key, "price"], "left").join(cheapest, key, "left")
            .select("requirement_id", "buyer_id", found,
                    F.when(F.col("listings") > 0, F.col("quantity")).otherwise(0.0).alias("available_quantity"),
                    best["produce_id"].alias("best_produce_id"), best["farmer_id"].alias("best_farmer_id"),
                    best["price"].alias("best_price")))


# Table -> own id, referenced table's id column, number fields and whether zero is allowed.
STORED_RULES = {
    "farmers": ("farmer_id", None, {}),
    "buyers": ("buyer_id", None, {}),
    "produce": ("produce_id", "farmer_id", {"quantity": False, "expected_price": True}),
    "buyer_requirements": ("requirement_id", "buyer_id", {"required_quantity": False, "offered_price": True}),
}


def _sound_number(name: str, zero: bool) -> Column:
    c = F.col(name)
    return ~F.isnan(c) & (c < float("inf")) & ((c >= 0) if zero else (c > 0))


def audit_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored value that the rules for writes would refuse: (table_name, row_id, field, rule)."""
    found = []

    def report(rows: DataFrame, table: str, row_id: str, field: str, rule: str) -> None:
        found.append(rows.select(F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"),
                                 F.lit(field).alias("field"), F.lit(rule).alias("rule")))

    owners = {"farmer_id": "farmers", "buyer_id": "buyers", "market_id": "markets"}
    for name, (row_id, owner, numbers) in STORED_RULES.items():
        rows = tables[name]
        required = [c for c in rows.columns if c not in (row_id, "verified")]
        broken = [F.when(blank_to_null(F.col(c).cast("string")).isNull(), F.struct(F.lit(c).alias("field"), F.lit("missing").alias("rule")))
                  for c in required]
        broken += [F.when(~_sound_number(c, zero), F.struct(F.lit(c).alias("field"), F.lit("invalid").alias("rule")))
                   for c, zero in numbers.items()]
        if "phone" in rows.columns:
            phone = blank_to_null("phone")
            broken.append(F.when(phone.isNotNull() & ~valid_phone_text(F.col("phone")),
                                 F.struct(F.lit("phone").alias("field"), F.lit("invalid").alias("rule"))))
            held = rows.select(row_id, phone.alias("phone"))
            shared = held.groupBy("phone").count().where("count > 1 and phone is not null")
            report(held.join(shared, "phone", "left_semi"), name, row_id, "phone", "duplicate")
        found.append(rows.select(F.lit(name).alias("table_name"), F.col(row_id).alias("row_id"),
                                 F.inline(F.array_compact(F.array(*broken)))))
        if owner:
            orphans = rows.where(F.col(owner).isNotNull()).join(tables[owners[owner]], owner, "left_anti")
            report(orphans, name, row_id, owner, "orphan")
    quoted = tables["market_prices"].where("market_id is not null")
    report(quoted.join(tables["markets"], "market_id", "left_anti"), "market_prices", "price_id", "market_id", "orphan")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def place_records(clean: DataFrame, markets: DataFrame) -> DataFrame:
    """Clean price records with the ``market_id`` of their market, NULL where there is none."""
    place = ["_market", "_district", "_state"]
    known = (markets.select(folded("market_name").alias("_market"), folded("district").alias("_district"),
                            folded("state").alias("_state"), "market_id")
             .groupBy(*place).agg(F.min("market_id").alias("market_id")))
    return (clean.withColumns({f"_{c}": folded(c) for c in ("market", "district", "state")})
            .join(known, place, "left").drop(*place))


def new_market_prices(placed: DataFrame, prices: DataFrame) -> DataFrame:
    """Placed records whose market, commodity and day have no price yet, numbered after the given prices."""
    day = ["market_id", "_commodity", "price_date"]
    given = prices.select("market_id", folded("commodity").alias("_commodity"), "price_date")
    fresh = (placed.where("market_id is not null")
             .select("record_id", "market_id", "commodity", F.col("arrival_date").alias("price_date"),
                     "min_price", "max_price", "modal_price", folded("commodity").alias("_commodity"))
             .join(given, day, "left_anti").drop("_commodity"))
    last = prices.agg(F.coalesce(F.max("price_id"), F.lit(0)).alias("_last"))
    return attach_totals(global_rank(fresh, "record_id"), last).select(
        "record_id", (F.col("_last") + F.col("rank")).alias("price_id"), "market_id", "commodity", "price_date",
        "min_price", "max_price", "modal_price")
