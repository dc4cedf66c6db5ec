"""Cleaning of raw price reports.

Two cleaners exist.  :func:`clean_prices` is the main one: trim and type the
values, drop incomplete, non-positive and mis-ordered rows, then keep one row
per distinct cleaned record.  :func:`clean_prices_strict` de-duplicates the
raw text first and requires every column.  :func:`classify_rows` gives each
raw row the first rule it fails, which backs the rejection report and the
quarantine table, so the three always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandiflow.functions.parse import (
    CLEAN_DATE_FORMATS, STRICT_DATE_FORMATS, parse_date, parse_decimal, parse_whole)
from mandiflow.functions.text import strip_padded, strip_ws
from mandiflow.sources.raw_prices import RAW_COLUMNS

TEXT_COLUMNS = ("state", "district", "market", "commodity", "variety", "grade")
PRICE_COLUMNS = ("min_price", "max_price", "modal_price")
CLEAN_COLUMNS = TEXT_COLUMNS + ("arrival_date",) + PRICE_COLUMNS + ("commodity_code",)
# Columns a clean row must have.
ESSENTIAL_COLUMNS = ("state", "district", "market", "commodity", "arrival_date") + PRICE_COLUMNS
# Cleaning rules in the order they are applied; a row fails the first one.
REASONS = ("missing", "non_positive", "bad_range", "duplicate")

# Records that one task groups at most, on average.
RECORDS_PER_TASK = 1_000_000

_RAW_FOR = dict(zip(CLEAN_COLUMNS, RAW_COLUMNS))
_RAW_PREFIX = "raw__"


def parse_raw(date_formats=CLEAN_DATE_FORMATS, trimmed: bool = True) -> list[Column]:
    """Typed expressions for the eleven cleaned columns of a raw row.

    Blank text is NULL in rows that are ``trimmed``; in others text stays as it is.
    """
    text = [(F.nullif(F.col(_RAW_FOR[c]), F.lit("")) if trimmed else F.col(_RAW_FOR[c])).alias(c)
            for c in TEXT_COLUMNS]
    return text + [
        parse_date(_RAW_FOR["arrival_date"], date_formats, trim=not trimmed).alias("arrival_date"),
        *[parse_decimal(_RAW_FOR[c], trim=not trimmed).alias(c) for c in PRICE_COLUMNS],
        parse_whole(_RAW_FOR["commodity_code"], "int", trim=not trimmed).alias("commodity_code"),
    ]


def missing_rule(cols=ESSENTIAL_COLUMNS) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull()


def non_positive_rule() -> Column:
    return (F.col("min_price") <= 0) | (F.col("max_price") <= 0) | (F.col("modal_price") <= 0)


def bad_range_rule() -> Column:
    return ~((F.col("min_price") <= F.col("modal_price")) & (F.col("modal_price") <= F.col("max_price")))


def first_failed_rule(essential=ESSENTIAL_COLUMNS) -> Column:
    """Name of the first row-level rule failed, NULL when all pass."""
    return (F.when(missing_rule(essential), F.lit("missing"))
            .when(non_positive_rule(), F.lit("non_positive"))
            .when(bad_range_rule(), F.lit("bad_range")))


def parsed_prices(raw: DataFrame, keep_raw: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows with their cleaned columns and the first row-level rule failed.

    With ``keep_raw`` the raw text columns are carried with a prefix, since
    Spark resolves names case-insensitively and ``State`` would clash with
    ``state``.  Columns named in ``keep`` are carried as they are.

    Values are trimmed in a step of their own, since parsing refers to each several times.
    """
    extra = [F.col(c).alias(_RAW_PREFIX + c) for c in RAW_COLUMNS] if keep_raw else []
    trimmed = raw.select("record_id", *[strip_padded(c).alias(c) for c in RAW_COLUMNS], *keep, *extra)
    return (trimmed.select("record_id", *parse_raw(), *keep, *[_RAW_PREFIX + c for c in RAW_COLUMNS if keep_raw])
            .withColumn("reason", first_failed_rule()))


def _dealt_by(rows: DataFrame, keys: list[str] | tuple[str, ...], raw: DataFrame) -> DataFrame:
    """Parsed ``rows`` of ``raw``, dealt by ``keys`` to so many partitions that each holds a bounded share.

    Nearly every record is distinct, so a task that groups records holds all it
    gets.  Small inputs are left to the session's number of shuffle partitions.
    """
    shares = -(-raw.count() // RECORDS_PER_TASK)
    usual = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(shares, *keys) if shares > usual else rows


def clean_prices(raw: DataFrame) -> DataFrame:
    """Typed, trimmed, valid and de-duplicated price records.

    Rows equal in all eleven cleaned columns (NULL equal to NULL) collapse to
    the one with the lowest ``record_id``.  The grouping aggregates partially
    before the shuffle, so only distinct records per partition move.

    Validity is filtered on the aggregate's output (``max(reason)``; the
    reason is a function of the grouped values).  A filter placed before the
    grouping would be pushed below the parsing projection with every parse
    expression copied into its predicate, which bloats the generated code
    several-fold; rejected rows are a few percent, so carrying them through
    the partial aggregate costs little.
    """
    groups = _dealt_by(parsed_prices(raw), CLEAN_COLUMNS, raw).groupBy(*CLEAN_COLUMNS).agg(
        F.min("record_id").alias("record_id"), F.max("reason").alias("reason"))
    return groups.filter(F.col("reason").isNull()).select("record_id", *CLEAN_COLUMNS)


def clean_prices_strict(raw: DataFrame) -> DataFrame:
    """Second cleaner: raw de-duplication first, every column required.

    Rows differing only in padding are distinct here and both survive.
    Dates are ISO or month first.  Text is trimmed last, keeping empty text.
    The parsed values and the failed rule are functions of the raw text, so
    they ride through the de-duplication as aggregates and the rules filter
    the aggregate's output (see :func:`clean_prices`).
    """
    typed = raw.select("record_id", *[F.col(c).alias(_RAW_PREFIX + c) for c in RAW_COLUMNS],
                       *parse_raw(STRICT_DATE_FORMATS, trimmed=False))
    typed = typed.withColumn("reason", F.when(missing_rule(CLEAN_COLUMNS), F.lit("missing"))
                             .when(non_positive_rule(), F.lit("non_positive"))
                             .when(bad_range_rule(), F.lit("bad_range")))
    keys = [_RAW_PREFIX + c for c in RAW_COLUMNS]
    deduped = _dealt_by(typed, keys, raw).groupBy(*keys).agg(
        F.min("record_id").alias("record_id"), F.max("reason").alias("reason"),
        *[F.max(c).alias(c) for c in CLEAN_COLUMNS])
    kept = deduped.filter(F.col("reason").isNull())
    return kept.select(
        "record_id", *[strip_ws(c).alias(c) for c in TEXT_COLUMNS],
        "arrival_date", *PRICE_COLUMNS, "commodity_code",
        F.year("arrival_date").alias("year"), F.month("arrival_date").alias("month"),
        F.dayofmonth("arrival_date").alias("day"))


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Raw rows counted by the first rule they fail, plus clean rows.

    One shuffle: rows group by (rule, cleaned columns) with partial counts;
    each passing group is one clean row and the rest of it are duplicates.
    """
    groups = (parsed_prices(raw)
              .groupBy("reason", *CLEAN_COLUMNS)
              .agg(F.count(F.lit(1)).alias("n")))
    passing = F.col("reason").isNull()
    return groups.agg(
        F.sum("n").cast("bigint").alias("input_rows"),
        F.sum(F.when(F.col("reason") == "missing", F.col("n")).otherwise(0)).cast("bigint").alias("missing_rows"),
        F.sum(F.when(F.col("arrival_date").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("invalid_date_rows"),
        F.sum(F.when(F.col("reason") == "non_positive", F.col("n")).otherwise(0)).cast("bigint").alias("non_positive_rows"),
        F.sum(F.when(F.col("reason") == "bad_range", F.col("n")).otherwise(0)).cast("bigint").alias("bad_range_rows"),
        F.sum(F.when(passing, F.col("n") - 1).otherwise(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(passing).cast("bigint").alias("clean_rows"),
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Quarantine: every raw row cleaning rejects, with its first failed rule.

    For duplicates, ``kept_record_id`` is the surviving row's id.  Rows that fail
    a rule take no part in that search: they get a key of their own, so thousands
    of blank rows never meet in one task.
    """
    rows = parsed_prices(raw, keep_raw=True)
    own = F.when(F.col("reason").isNotNull(), F.col("record_id"))
    w = Window.partitionBy(own, *CLEAN_COLUMNS)
    kept = F.when(F.col("reason").isNull(), F.min("record_id").over(w))
    flagged = rows.withColumn("kept_record_id", kept)
    reason = F.coalesce(F.col("reason"), F.when(
        F.col("kept_record_id") != F.col("record_id"), F.lit("duplicate")))
    return (flagged.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("record_id", "reason",
                    F.when(F.col("reason") == "duplicate", F.col("kept_record_id"))
                    .cast("bigint").alias("kept_record_id"),
                    *[F.col(_RAW_PREFIX + c).alias(c) for c in RAW_COLUMNS]))
