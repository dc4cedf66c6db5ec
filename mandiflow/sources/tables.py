"""Reading the input tables of a data folder and writing result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mandiflow.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; optionally :func:`spread` it."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread_input(df) if spread else df


def spread_input(df: DataFrame) -> DataFrame:
    """Spread an input that scans as fewer splits than there are cores.

    A large table scans as many splits and is returned unchanged; a file
    with a single row group scans as one task, and the row-level parsing that
    follows would run on one core.  Such an input is round-robin
    repartitioned to the default parallelism first.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write a stage or report; CSV gets a header and ISO dates."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("dateFormat", "yyyy-MM-dd") \
            .option("escape", '"').csv(path)
    else:
        writer.format(fmt).save(path)


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    if fmt == "csv":
        return spark.read.option("header", True).option("escape", '"').csv(path)
    return spark.read.format(fmt).load(path)


def publish(spark: SparkSession, df: DataFrame, data_dir: str, name: str,
            partition_by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Write a named result table for ``data_dir`` and return it as read back."""
    path = table_path(spark, data_dir, name)
    write_table(df, path, partition_by=partition_by)
    out = read_written(spark, path)
    return out.select(*columns) if columns else out
