"""Row-level features: calendar fields, season, cyclical angles, crosses, log target."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ("year", "month", "day", "day_of_week", "day_of_year", "quarter")
CYCLICAL_COLUMNS = ("month_sin", "month_cos", "day_sin", "day_cos")
# The five categorical crosses: output name -> (left part, right part).
CROSSES = (
    ("commodity_market", "commodity", "market"),
    ("commodity_state", "commodity", "state"),
    ("commodity_season", "commodity", "season"),
    ("commodity_month", "commodity", "month"),
    ("market_season", "market", "season"),
)


def season(month: Column | str) -> Column:
    """Dec-Feb Winter, Mar-May Summer, Jun-Sep Monsoon, Oct-Nov Post-Monsoon."""
    m = F.col(month) if isinstance(month, str) else month
    return (F.when(m.isin(12, 1, 2), F.lit("Winter"))
            .when(m.between(3, 5), F.lit("Summer"))
            .when(m.between(6, 9), F.lit("Monsoon"))
            .when(m.isin(10, 11), F.lit("Post-Monsoon")))


def calendar_columns(date: Column | str) -> list[Column]:
    """Year, month, day, weekday (Monday 0), day of year and quarter."""
    d = F.col(date) if isinstance(date, str) else date
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
            F.weekday(d).alias("day_of_week"), F.dayofyear(d).alias("day_of_year"),
            F.quarter(d).alias("quarter")]


def calendar_features(df: DataFrame, date: str = "arrival_date") -> DataFrame:
    """Calendar fields, season and ``YYYY-MM`` of each dated row; undated rows drop."""
    return (df.filter(F.col(date).isNotNull())
            .select("*", *calendar_columns(date))
            .withColumn("season", season("month"))
            .withColumn("year_month", F.date_format(date, "yyyy-MM")))


def period_keys(df: DataFrame) -> DataFrame:
    """``month_index = year*12 + month``, the ordering key of monthly series."""
    return df.withColumn("month_index", F.col("year") * 12 + F.col("month"))


def cyclical_columns(month: Column | str = "month", day_of_year: Column | str = "day_of_year") -> list[Column]:
    """Sine and cosine of the month (period 12) and day of year (period 365)."""
    m = F.col(month) if isinstance(month, str) else month
    d = F.col(day_of_year) if isinstance(day_of_year, str) else day_of_year
    two_pi = 2 * math.pi
    return [F.sin(two_pi * m / 12).alias("month_sin"), F.cos(two_pi * m / 12).alias("month_cos"),
            F.sin(two_pi * d / 365).alias("day_sin"), F.cos(two_pi * d / 365).alias("day_cos")]


def cyclical_features(df: DataFrame) -> DataFrame:
    return df.select("*", *cyclical_columns())


def cross_part(col: Column | str) -> Column:
    """One part of a cross: NULL reads Unknown; ``\\`` and ``_`` are escaped."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.coalesce(c.cast("string"), F.lit("Unknown"))
    escaped_backslash = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(escaped_backslash, F.lit("_"), F.lit("\\_"))


def interaction_columns() -> list[Column]:
    """The five crosses joined by ``_``; escaping keeps distinct pairs distinct."""
    return [F.concat_ws("_", cross_part(a), cross_part(b)).alias(name) for name, a, b in CROSSES]


def interaction_features(df: DataFrame) -> DataFrame:
    return df.select("*", *interaction_columns())


def log_target(price: Column | str) -> Column:
    """Model target ``ln(1 + price)``."""
    p = F.col(price) if isinstance(price, str) else price
    return F.log1p(p)


def price_from_log(pred: Column | str) -> Column:
    """``max(exp(p) - 1, 0)``; a NULL prediction stays NULL."""
    p = F.col(pred) if isinstance(pred, str) else pred
    return F.when(p.isNotNull(), F.greatest(F.expm1(p), F.lit(0.0)))
