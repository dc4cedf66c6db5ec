"""Decoding of the marketplace API request log.

Each request becomes a route name, the numeric id in its path, its decoded
query parameters and its parsed body.  Everything is column expressions, so
the log is decoded in one narrow pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandiflow.functions.json_fields import is_object, parse_body

# (route, HTTP method, path pattern); N in a path is one or more ASCII digits.
ROUTES = (
    ("register_farmer", "POST", r"^/api/farmers\z"),
    ("get_farmer", "GET", r"^/api/farmers/([0-9]+)\z"),
    ("update_farmer", "PUT", r"^/api/farmers/([0-9]+)\z"),
    ("register_buyer", "POST", r"^/api/buyers\z"),
    ("search_buyers", "GET", r"^/api/buyers\z"),
    ("get_buyer", "GET", r"^/api/buyers/([0-9]+)\z"),
    ("add_produce", "POST", r"^/api/produce\z"),
    ("get_produce", "GET", r"^/api/produce/([0-9]+)\z"),
    ("delete_produce", "DELETE", r"^/api/produce/([0-9]+)\z"),
    ("add_requirement", "POST", r"^/api/buyer-requirements\z"),
    ("list_markets", "GET", r"^/api/markets\z"),
    ("price_history", "GET", r"^/api/markets/([0-9]+)/prices\z"),
)


def route_of(method: Column, path: Column) -> Column:
    expr = None
    for name, verb, pattern in ROUTES:
        cond = (F.upper(method) == verb) & path.rlike(pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def path_id_of(path: Column) -> Column:
    digits = F.regexp_extract(path, r"^/api/[a-z-]+/([0-9]+)(/prices)?\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def _decode(text: Column) -> Column:
    """URL decoding (``+`` is a space, ``%XX`` UTF-8); malformed escapes kept as is."""
    return F.coalesce(F.try_url_decode(text), F.replace(text, F.lit("+"), F.lit(" ")))


def query_params(query: Column) -> Column:
    """Query text to a map; the first occurrence of a repeated name wins."""
    pieces = F.filter(F.split(F.coalesce(query, F.lit("")), "&"), lambda p: p != "")
    entries = F.transform(pieces, lambda p: F.struct(
        _decode(F.substring_index(p, "=", 1)).alias("k"),
        F.when(F.instr(p, "=") > 0, _decode(F.substr(p, F.instr(p, "=") + 1)))
        .otherwise(F.lit("")).alias("v")))
    keys = F.transform(entries, lambda e: e["k"])
    firsts = F.filter(entries, lambda e, i: F.array_position(keys, e["k"]) == i + 1)
    return F.map_from_entries(firsts)


def decode_log(api: DataFrame) -> DataFrame:
    """Route, path id, params, body validity, plus the parsed body ``v``."""
    v = parse_body("body")
    return api.select(
        "seq", "received_at", "method", "path", "query", "body",
        route_of(F.col("method"), F.col("path")).alias("route"),
        path_id_of(F.col("path")).alias("path_id"),
        query_params(F.col("query")).alias("params"),
        F.when(F.col("body").isNotNull(), F.coalesce(is_object(v), F.lit(False))).alias("body_ok"),
        v.alias("v"))


def parse_api_request_log(api: DataFrame) -> DataFrame:
    return decode_log(api).select("seq", "route", "path_id", "params", "body_ok")
