"""Raw price report sources: unify the two header spellings into one table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mandiflow.sources.tables import read_table

# The eleven raw data columns of a price report, in header order.
RAW_COLUMNS = (
    "State", "District", "Market", "Commodity", "Variety", "Grade",
    "Arrival_Date", "Min_Price", "Max_Price", "Modal_Price", "Commodity_Code",
)
# Columns that describe where a raw row came from.
LINEAGE_COLUMNS = ("record_id", "source_file", "ingested_at")
# Older uploads spell the price headers with an encoded space.
LEGACY_HEADER_RENAMES = {
    "Min_x0020_Price": "Min_Price",
    "Max_x0020_Price": "Max_Price",
    "Modal_x0020_Price": "Modal_Price",
}
PRICE_TABLES = ("price_reports", "legacy_price_reports")


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; lists every one absent."""

    def __init__(self, source: str, missing: Sequence[str]):
        self.source = source
        self.missing = list(missing)
        super().__init__(f"{source} lacks required columns: {', '.join(self.missing)}")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename the encoded-space price headers to the plain spelling."""
    renames = {old: new for old, new in LEGACY_HEADER_RENAMES.items() if old in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def require_columns(df: DataFrame, columns: Sequence[str], source: str = "input") -> DataFrame:
    """Fail naming every absent column; else keep exactly ``columns`` in order."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(source, missing)
    return df.select(*columns)


def unify_raw_reports(frames: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """One raw table from several report tables, matching columns by name.

    Every data column is kept as text exactly as read; rows are not dropped
    or changed.
    """
    parts = []
    for source, df in frames:
        df = require_columns(normalize_headers(df), LINEAGE_COLUMNS + RAW_COLUMNS, source)
        parts.append(df.select(
            F.col("record_id").cast("bigint"), F.col("source_file").cast("string"),
            F.col("ingested_at").cast("timestamp"),
            *[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_raw_reports(spark: SparkSession, data_dir: str,
                     tables: Sequence[str] = PRICE_TABLES) -> DataFrame:
    """Read and unify the raw price report tables of a data folder."""
    return unify_raw_reports((t, read_table(spark, data_dir, t, spread=True)) for t in tables)


def inspect_sources(frames: Iterable[tuple[str, DataFrame]], n: int = 5) -> DataFrame:
    """Per uploaded file: its table, header, row count, first ids and upload time.

    The header is the table's data columns as read (encoded spellings kept).
    The first ids come from a ``row_number() <= n`` window, which Spark limits
    per partition before the shuffle, so a very large file never has all of
    its ids gathered in one task.
    """
    parts = []
    for source, df in frames:
        header = [c for c in df.columns if c not in LINEAGE_COLUMNS]
        totals = df.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("ingested_at").alias("first_ingested_at"))
        w = Window.partitionBy("source_file").orderBy("record_id")
        firsts = (df.select("source_file", "record_id")
                  .withColumn("rn", F.row_number().over(w))
                  .filter(F.col("rn") <= n)
                  .groupBy("source_file")
                  .agg(F.sort_array(F.collect_list("record_id")).alias("first_record_ids")))
        parts.append(totals.join(firsts, "source_file", "left").select(
            "source_file", F.lit(source).alias("source_table"),
            F.array(*[F.lit(h) for h in header]).alias("header"),
            "row_count", "first_record_ids", "first_ingested_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
