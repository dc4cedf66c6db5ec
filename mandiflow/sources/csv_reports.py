"""Raw price uploads as headered CSV files.

A multi-file CSV read with one schema matches columns by position, which
silently mixes files whose headers differ (the two price header spellings,
or reordered columns).  Files are therefore grouped by their header line,
each group is read with its own header, and the groups are unioned by
column name.  Every value stays text; listed tokens become NULL.

Uploads may also arrive as a table with one file's text per row; those files are
split into records and fields by column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.sources.raw_prices import LEGACY_HEADER_RENAMES, RAW_COLUMNS, normalize_headers

# Tokens read as missing besides the empty field.
DEFAULT_NULL_TOKENS = ("",)


def file_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(file_path, header) for every file: the first line of its first split."""
    lines = (spark.read.text(list(paths))
             .select("value", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block_start"))
             .filter(F.col("block_start") == 0)
             .withColumn("_pos", F.monotonically_increasing_id()))
    return lines.groupBy("file_path").agg(F.min_by("value", "_pos").alias("header"))


def read_price_csv(spark: SparkSession, paths: Sequence[str],
                   null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """All files as one text table, columns matched by name, headers normalised."""
    groups: dict[str, list[str]] = {}
    for row in file_headers(spark, paths).collect():
        groups.setdefault(row["header"], []).append(row["file_path"])
    parts = []
    for header, files in sorted(groups.items()):
        df = (spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
              .csv(sorted(files)))
        df = normalize_headers(df)
        tokens = [t for t in null_tokens]
        df = df.select(*[F.when(F.col(c).isin(tokens), F.lit(None).cast("string"))
                         .otherwise(F.col(c)).alias(c) for c in df.columns])
        parts.append(df.withColumn("source_file", F.col("_metadata.file_path")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


# One CSV field: quoted, with commas, line breaks and doubled quotes inside, or plain.
_FIELD = r'(?:(?:"[^"]*+")++[^,\n]*+|[^,\n]*+)'


def _fields(record: Column) -> Column:
    """The fields of one CSV record as written, without their quotes; empty ones are NULL."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1))
    plain = lambda f: F.when(f.startswith('"'), F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.transform(found, lambda f: F.nullif(plain(f), F.lit("")))


def split_uploads(uploads: DataFrame) -> DataFrame:
    """Each uploaded file (``content`` is its text) as its ``header`` and the text of its ``records``.

    Empty lines are no records.  Older spellings of the price columns are renamed.
    """
    lines = F.regexp_extract_all("content", F.lit(f"{_FIELD}(?:,{_FIELD})*+"), F.lit(0))
    lines = F.filter(F.transform(lines, lambda r: F.regexp_replace(r, r"\r$", "")), lambda r: r != "")
    renames = F.create_map(*[F.lit(name) for pair in LEGACY_HEADER_RENAMES.items() for name in pair])
    header = F.transform(_fields(F.get("lines", F.lit(0))), lambda name: F.coalesce(renames[name], name))
    return (uploads.select("upload_id", "file_name", lines.alias("lines"))
            .select("upload_id", "file_name", F.coalesce(header, F.array().cast("array<string>")).alias("header"),
                    F.expr("slice(lines, 2, size(lines))").alias("records"))
            .withColumn("missing", F.array_except(F.array(*map(F.lit, RAW_COLUMNS)), "header")))


def rejected_uploads(files: DataFrame) -> DataFrame:
    """Files that lack required columns, with the names of those columns."""
    return files.where(F.size("missing") > 0).select("upload_id", "file_name", "missing")


def upload_rows(files: DataFrame) -> DataFrame:
    """The records of all complete files as one raw price table, columns found by name."""
    rows = (files.where(F.size("missing") == 0)
            .select("upload_id", "file_name", "header", F.explode("records").alias("record"))
            .withColumn("fields", _fields(F.col("record"))))
    return rows.select("upload_id", "file_name", *[
        F.get("fields", (F.array_position("header", name) - 1).cast("int")).alias(name) for name in RAW_COLUMNS])
