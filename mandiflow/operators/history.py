"""Monthly price history: averages at four grains and lagged features.

Windows run on monthly aggregates, never on raw rows: a series has at most
one row per month, so each window partition stays small however many daily
rows feed it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Grain name -> key columns.  Markets are keyed by name.
GRAINS = (
    ("market_commodity", ("market", "commodity_code")),
    ("state_commodity", ("state", "commodity_code")),
    ("commodity", ("commodity_code",)),
    ("market", ("market",)),
)
SERIES_KEYS = ("grain", "state", "market", "commodity_code")
RECORD_KEYS = ("state", "market", "commodity_code", "year", "month")
HISTORY_COLUMNS = ("prev_month_market_commodity", "prev_month_state_commodity", "prev_month_commodity",
                   "prev_month_market", "prev_year_market_commodity", "prev_3_avg_market_commodity")


def monthly_averages(featured: DataFrame) -> DataFrame:
    """Monthly ``sum/count`` of modal price at the four grains.

    One ``GROUPING SETS`` aggregation: Spark expands each row once per grain
    and combines partial sums before the single shuffle.  Rows missing one of
    a grain's keys are dropped from that grain after the roll-up.
    """
    sets = [list(keys) + ["year", "month"] for _, keys in GRAINS]
    agg = (featured.groupingSets(sets, "state", "market", "commodity_code", "year", "month")
           .agg(F.sum("modal_price").alias("s"), F.count(F.lit(1)).alias("records"),
                F.grouping_id().alias("gid")))
    grains = []
    for name, keys in GRAINS:
        # grouping_id() sets one bit per grouping column left out, first column
        # highest: state, market, commodity_code, year, month.
        mask = sum(1 << (4 - i) for i, k in enumerate(("state", "market", "commodity_code"))
                   if k not in keys)
        complete = F.col("gid") == mask
        for k in keys:
            complete = complete & F.col(k).isNotNull()
        grains.append(F.when(complete, F.lit(name)))
    return agg.withColumn("grain", F.coalesce(*grains)).where("grain is not null").select(
        "grain", "state", "market", "commodity_code", "year", "month",
        (F.col("year") * 12 + F.col("month")).alias("month_index"), "records",
        (F.col("s") / F.col("records")).alias("avg_price"))


def _series_window(keys=SERIES_KEYS):
    return Window.partitionBy(*keys).orderBy("month_index")


def previous_month(monthly: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Average at ``month_index - 1`` of the same series, NULL across a gap."""
    w = _series_window(keys)
    lag_idx = F.lag("month_index").over(w)
    return monthly.withColumn(
        "prev_month_avg",
        F.when(F.col("month_index") - lag_idx == 1, F.lag("avg_price").over(w)))


def previous_year(monthly: DataFrame, keys=("market", "commodity_code")) -> DataFrame:
    """Average at ``month_index - 12``: a range frame of exactly that month."""
    w = Window.partitionBy(*keys).orderBy("month_index").rangeBetween(-12, -12)
    return monthly.withColumn("prev_year_avg", F.first("avg_price").over(w))


def trailing_three(monthly: DataFrame, keys=("market", "commodity_code")) -> DataFrame:
    """Unweighted mean over the up to three latest earlier months with data."""
    w = Window.partitionBy(*keys).orderBy("month_index").rowsBetween(-3, -1)
    return monthly.withColumn("prev_3_avg", F.avg("avg_price").over(w))


def market_commodity_history(monthly: DataFrame) -> DataFrame:
    """Previous month, same month last year and trailing mean in one window pass."""
    mc = monthly.filter(F.col("grain") == "market_commodity")
    keys = ("market", "commodity_code")
    w = Window.partitionBy(*keys).orderBy("month_index")
    return mc.select(
        "market", "commodity_code", "year", "month", "month_index",
        F.when(F.col("month_index") - F.lag("month_index").over(w) == 1,
               F.lag("avg_price").over(w)).alias("prev_month_avg"),
        F.first("avg_price").over(w.rangeBetween(-12, -12)).alias("prev_year_avg"),
        F.avg("avg_price").over(w.rowsBetween(-3, -1)).alias("prev_3_avg"))


def historical_features(featured: DataFrame, monthly: DataFrame) -> DataFrame:
    """The six history features on every (state, market, code, year, month).

    ``monthly`` holds the :func:`monthly_averages`; it is read four times, so write it first.  The spine is the distinct keys of the featured rows.  Each grain joins on
    its own keys, so a NULL key gives a NULL feature.
    """
    prev = previous_month(monthly).select(*SERIES_KEYS, "month_index", "prev_month_avg")
    mc = market_commodity_history(monthly)
    spine = (featured.select("state", "market", "commodity_code", "year", "month").distinct()
             .withColumn("month_index", F.col("year") * 12 + F.col("month")))

    def grain(name, keys, alias):
        return (prev.filter(F.col("grain") == name)
                .select(*keys, "month_index", F.col("prev_month_avg").alias(alias)))

    out = spine.join(
        mc.select("market", "commodity_code", "month_index",
                  F.col("prev_month_avg").alias("prev_month_market_commodity"),
                  F.col("prev_year_avg").alias("prev_year_market_commodity"),
                  F.col("prev_3_avg").alias("prev_3_avg_market_commodity")),
        ["market", "commodity_code", "month_index"], "left")
    out = out.join(grain("state_commodity", ["state", "commodity_code"], "prev_month_state_commodity"),
                   ["state", "commodity_code", "month_index"], "left")
    out = out.join(grain("commodity", ["commodity_code"], "prev_month_commodity"),
                   ["commodity_code", "month_index"], "left")
    out = out.join(grain("market", ["market"], "prev_month_market"), ["market", "month_index"], "left")
    return out.select(*RECORD_KEYS, "month_index", *HISTORY_COLUMNS)


def with_history(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Add the six history features to each row; ``features`` has one row per key.

    A null key matches null, so rows without a code still get what is known
    about their market.
    """
    own = features.select(*[F.col(k).alias(f"_{k}") for k in RECORD_KEYS], *HISTORY_COLUMNS)
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in RECORD_KEYS])
    return rows.join(own, same, "left").drop(*[f"_{k}" for k in RECORD_KEYS])


def commodity_monthly_trend(prices: DataFrame) -> DataFrame:
    """Per commodity and month: records, average price and last month's average."""
    monthly = (prices.groupBy("commodity", F.year("arrival_date").alias("year"),
                              F.month("arrival_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("records"), F.avg("modal_price").alias("avg_price"))
               .withColumn("month_index", F.col("year") * 12 + F.col("month")))
    w = Window.partitionBy("commodity").orderBy("month_index")
    return (monthly.withColumn(
        "prev_month_avg",
        F.when(F.col("month_index") - F.lag("month_index").over(w) == 1, F.lag("avg_price").over(w)))
        .select("commodity", "year", "month", "month_index", "records", "avg_price", "prev_month_avg")
        .orderBy("commodity", "month_index"))
