"""Structured Streaming jobs over arriving price reports and price requests.

Input tables are read as file streams: a table is one Parquet file or a folder
that new part files are added to.  Each micro-batch is handled by
``foreachBatch`` and written to a folder named by its batch id with
``overwrite``: if the job stops after writing a batch but before committing it,
the restart replays the same batch id and replaces that folder, so no row is
lost or written twice.  Progress is checkpointed under the shared output root.

The clean ingest keeps, per micro-batch, only rows whose eleven cleaned values
were not accepted by an earlier batch.  Equal rows share their arrival date and
accepted rows are partitioned by its month, so only the months that occur in a
batch are read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.operators import cleaning
from mandiflow.session import dataset_tag, materialize, output_root
from mandiflow.sources.raw_prices import unify_raw_reports
from mandiflow.sources.tables import publish

# Reports count toward a month while they arrive before this many days after
# the first day of the following month.
LATE_AFTER_DAYS = 30
# New files are taken up in batches of about this size.
BATCH_BYTES = 64 << 30
ACCEPTED = ("record_id bigint, state string, district string, market string, commodity string, variety string, "
            "grade string, arrival_date date, min_price double, max_price double, modal_price double, "
            "commodity_code int, ingested_at timestamp, batch_id bigint, month_index int")
MONTHLY = "commodity string, year int, month int, records bigint, total double, late_rows bigint, batch_id bigint"


def stream_paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = f"{output_root(spark)}/streams/{dataset_tag(data_dir)}/{name}"
    return f"{base}/output", f"{base}/checkpoint"


def table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One input table of a data folder as a file stream."""
    folder = data_dir.rstrip("/")
    schema = spark.read.parquet(f"{folder}/{table}.parquet").schema
    # As a pattern, the path may name a single file as well as a folder.
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(f"{folder}/{{{table}}}.parquet"))


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from the checkpoint."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _earlier(spark: SparkSession, output: str, batch_id: int) -> DataFrame | None:
    """Rows that earlier batches accepted; None before the first one is written."""
    try:
        return spark.read.schema(ACCEPTED).parquet(output).where(F.col("batch_id") < batch_id)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _accept_new(batch: DataFrame, output: str, batch_id: int) -> DataFrame:
    """Write and return the clean rows of a batch that equal no row accepted by an earlier batch."""
    spark = batch.sparkSession
    parsed = cleaning.parsed_prices(unify_raw_reports([("price_reports", batch)]), keep=("ingested_at",))
    groups = parsed.groupBy(*cleaning.CLEAN_COLUMNS).agg(
        F.min("record_id").alias("record_id"), F.min_by("ingested_at", "record_id").alias("ingested_at"),
        F.max("reason").alias("reason"))
    month = (F.year("arrival_date") * 12 + F.month("arrival_date")).alias("month_index")
    new = materialize(spark, groups.where("reason is null").select(
        "record_id", *cleaning.CLEAN_COLUMNS, "ingested_at", month), "arrived_prices")
    earlier = _earlier(spark, output, batch_id)
    if earlier is not None:
        months = [r.month_index for r in new.select("month_index").distinct().collect()]
        prior = earlier.where(F.col("month_index").isin(months))
        new = new.join(prior, [new[c].eqNullSafe(prior[c]) for c in cleaning.CLEAN_COLUMNS], "left_anti")
    path = f"{output}/batch_id={batch_id}"
    new.hint("rebalance", "month_index").write.mode("overwrite").partitionBy("month_index").parquet(path)
    return spark.read.schema(ACCEPTED).option("basePath", output).parquet(path)


def incremental_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean arriving price reports into an append-only clean table; returns it."""
    output, checkpoint = stream_paths(spark, data_dir, "clean_ingest")
    run_batches(table_stream(spark, data_dir, "price_reports"),
                lambda batch, batch_id: _accept_new(batch, output, batch_id), checkpoint)
    return spark.read.schema(ACCEPTED).parquet(output).select("record_id", *cleaning.CLEAN_COLUMNS)


def monthly_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commodity and arrival month: on-time clean rows, their mean price, late rows.

    Each batch adds its own counts and sums; the monthly table is made from
    those, without reading accepted rows again.
    """
    output, checkpoint = stream_paths(spark, data_dir, "monthly_averages")
    sums = f"{output}_sums"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _accept_new(batch, output, batch_id)
        next_month = F.add_months(F.trunc("arrival_date", "month"), 1)
        cutoff = F.unix_date(F.date_add(next_month, LATE_AFTER_DAYS)).cast("bigint") * 86400
        late = F.unix_seconds(F.col("ingested_at")) >= cutoff
        (new.groupBy("commodity", F.year("arrival_date").alias("year"), F.month("arrival_date").alias("month"))
         .agg(F.count_if(~late).alias("records"), F.sum(F.when(~late, F.col("modal_price"))).alias("total"),
              F.count_if(late).alias("late_rows"))
         .write.mode("overwrite").parquet(f"{sums}/batch_id={batch_id}"))

    run_batches(table_stream(spark, data_dir, "price_reports"), handle, checkpoint)
    monthly = (spark.read.schema(MONTHLY).parquet(sums).groupBy("commodity", "year", "month")
               .agg(F.sum("records").alias("records"), (F.sum("total") / F.sum("records")).alias("avg_price"),
                    F.sum("late_rows").alias("late_rows"))
               .where("records > 0"))
    return publish(spark, monthly, data_dir, "streamed_monthly_averages")


def price_prediction_stream(spark: SparkSession, data_dir: str, bundle) -> DataFrame:
    """Score arriving price requests with a fixed bundle; returns all scored requests."""
    from mandiflow.models.predict import predict_requests
    output, checkpoint = stream_paths(spark, data_dir, "price_predictions")

    def handle(batch: DataFrame, batch_id: int) -> None:
        predict_requests(batch, bundle).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    run_batches(table_stream(spark, data_dir, "prediction_requests"), handle, checkpoint)
    return spark.read.parquet(output).select("request_id", "status", "predicted_price")
