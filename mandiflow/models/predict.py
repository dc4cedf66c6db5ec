"""Pricing free-text requests with the serving model bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.functions.json_fields import valid_api_date
from mandiflow.functions.text import strip_ws
from mandiflow.models.assemble import FINAL_ORDER
from mandiflow.models.bundle import Bundle
from mandiflow.models.train import predict
from mandiflow.operators import encoding
from mandiflow.operators.common import sized_broadcast
from mandiflow.operators.features import calendar_columns, cyclical_columns, season

OK = "OK"
INVALID_DATE = "INVALID_DATE"
UNKNOWN_COMMODITY = "UNKNOWN_COMMODITY"


def request_features(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Status and the final model's feature array for each request."""
    freq = bundle.tables["frequency_maps"]
    code_map = bundle.tables["code_map"]
    text_date = strip_ws("date")
    dated = requests.withColumns({"_date_ok": valid_api_date(text_date), "_d": F.try_to_date(text_date, "yyyy-M-d")})
    dated = dated.withColumn("_d", F.when(F.col("_date_ok"), F.col("_d")))
    carried = ("request_id", "_date_ok", "_d")
    names = ("state", "district", "market", "commodity", "variety", "grade")
    coded = encoding.resolve_commodity_code(dated, code_map, keep=(*carried, *names))
    rows = encoding.lenient_frequency(coded, freq, names, keep=(*carried, "commodity_code", "resolved"))
    rows = rows.select("*", *calendar_columns("_d")).withColumn("season", season("month"))
    rows = rows.select("*", *cyclical_columns())
    season_map = freq.filter(F.col("feature") == "season").select(
        F.col("value").alias("season"), F.col("frequency").alias("season_freq"))
    code_freq = freq.filter(F.col("feature") == "commodity_code").select(
        F.col("value").alias("_code_text"), F.col("frequency").alias("commodity_code_freq"))
    rows = (rows.join(sized_broadcast(season_map), "season", "left")
            .withColumn("_code_text", F.col("commodity_code").cast("string"))
            .join(sized_broadcast(code_freq), "_code_text", "left")
            .withColumn("season_freq", F.coalesce("season_freq", F.lit(0.0)))
            .withColumn("commodity_code_freq", F.coalesce("commodity_code_freq", F.lit(0.0))))
    status = (F.when(~F.col("_date_ok"), F.lit(INVALID_DATE))
              .when(~F.col("resolved"), F.lit(UNKNOWN_COMMODITY)).otherwise(F.lit(OK)))
    return rows.select("request_id", status.alias("status"),
                       F.array(*[F.col(c).cast("double") for c in FINAL_ORDER]).alias("features"))


def predict_requests(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """``(request_id, status, predicted_price)``; the price is NULL unless OK."""
    feats = request_features(requests, bundle)
    scored = predict(bundle.model, feats, keep=("request_id", "status"))
    return scored.select("request_id", "status", F.when(F.col("status") == OK, F.col("predicted")).alias("predicted_price"))
