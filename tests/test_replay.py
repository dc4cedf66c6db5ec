"""The replay of the request log against a plain one-request-at-a-time replay."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from mandiflow.operators import api_log, changes, common
from mandiflow.plans import marketplace
from mandiflow.session import table_path

PEOPLE = "farmer_id long, name string, phone string, location string, district string, state string"
BODY = '{{"name": "N", "phone": "{}", "location": "L", "district": "D", "state": "S"}}'


def _text(value):
    if isinstance(value, bool):
        return str(value).lower()
    return None if value is None else str(value)


def _id(value):
    text = str(value).strip()
    whole = isinstance(value, (int, str)) and not isinstance(value, bool) and re.fullmatch(r"[+-]?[0-9]+", text)
    return int(text) if whole and int(text) > 0 else None


def _number(value):
    if isinstance(value, bool) or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
                                                   str(value).strip()):
        return math.nan
    return float(value) if math.isfinite(float(value)) else math.nan


def _date(value):
    if not isinstance(value, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", value):
        return None
    try:
        return dt.date(*map(int, value.split("-")))
    except ValueError:
        return None


class Sequential:
    """The marketplace as dictionaries; one write after the other."""

    def __init__(self, tables):
        self.rows = {name: {r[key]: dict(r) for r in rows} for name, (key, rows) in tables.items()}
        self.top = {name: max(rows, default=0) for name, rows in self.rows.items()}

    def add(self, name, key, row):
        self.top[name] += 1
        self.rows[name][self.top[name]] = {**row, key: self.top[name]}
        return "OK", None, self.top[name]

    def person(self, name, key, body, fields, target=None):
        phone = _text(body["phone"]).strip()
        if not re.fullmatch("[6-9][0-9]{9}", phone):
            return "VALIDATION_ERROR", "phone", target
        if target is not None and target not in self.rows[name]:
            return "NOT_FOUND", key, target
        if any((r["phone"] or "").strip() == phone for i, r in self.rows[name].items() if i != target):
            return "DUPLICATE_RESOURCE", "phone", target
        row = {f: _text(body[f]) for f in fields} | {"phone": phone}
        if target is None:
            return self.add(name, key, row)
        self.rows[name][target].update(row)
        return "OK", None, target

    def listing(self, name, key, owners, owner, body, fields, quantity, price, date=None):
        if _id(body[owner]) is None:
            return "VALIDATION_ERROR", owner, None
        if not _number(body[quantity]) > 0:
            return "VALIDATION_ERROR", quantity, None
        if not _number(body[price]) >= 0:
            return "VALIDATION_ERROR", price, None
        if date and _date(body[date]) is None:
            return "VALIDATION_ERROR", date, None
        if _id(body[owner]) not in self.rows[owners]:
            return "NOT_FOUND", owner, None
        return self.add(name, key, {f: body[f] for f in fields} | {owner: _id(body[owner])})

    def apply(self, route, path_id, body):
        fields = changes.WRITE_ROUTES.get(route)
        if fields:
            try:
                body = json.loads(body or "", parse_constant=lambda _: 1 / 0)
            except (ValueError, ZeroDivisionError):
                body = None
            if not isinstance(body, dict) or not body:
                return "VALIDATION_ERROR", "body", path_id
            if any(not (_text(body.get(f)) or "").strip() for f in fields):
                return "VALIDATION_ERROR", "missing_fields", path_id
        if route in ("register_farmer", "update_farmer"):
            return self.person("farmers", "farmer_id", body, fields, path_id)
        if route == "register_buyer":
            return self.person("buyers", "buyer_id", body, fields)
        if route == "add_produce":
            return self.listing("produce", "produce_id", "farmers", "farmer_id", body, fields,
                                "quantity", "expected_price", "harvest_date")
        if route == "add_requirement":
            return self.listing("buyer_requirements", "requirement_id", "buyers", "buyer_id", body, fields,
                                "required_quantity", "offered_price")
        verb, entity = route.split("_")
        name = {"farmer": "farmers", "buyer": "buyers"}.get(entity, entity)
        if entity != "farmer" and path_id == 0:
            return "VALIDATION_ERROR", "produce_id" if verb == "delete" else None, path_id
        if path_id not in self.rows[name]:
            return "NOT_FOUND", "produce_id" if verb == "delete" else None, path_id
        if verb == "delete":
            del self.rows[name][path_id]
        return "OK", None, path_id


KEYS = {"farmers": "farmer_id", "buyers": "buyer_id", "produce": "produce_id", "buyer_requirements": "requirement_id"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_sequential_replay(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    read = lambda name: spark.read.parquet(f"{data}/{name}.parquet")
    market = Sequential({name: (key, [r.asDict() for r in read(name).collect()]) for name, key in KEYS.items()})
    out = {r["seq"]: r for r in marketplace.replay_api_requests(spark, data).collect()}
    log = api_log.decode_log(read("api_requests")).select("seq", "route", "path_id", "body").orderBy("seq").collect()
    assert len(log) == len(out)
    for r in log:
        if r["route"] is None:
            assert (out[r["seq"]]["outcome"], out[r["seq"]]["field"]) == ("NOT_FOUND", "route")
        elif r["route"] not in ("search_buyers", "list_markets", "price_history"):
            want = market.apply(r["route"], r["path_id"], r["body"])
            got = out[r["seq"]]
            assert (got["outcome"], got["field"], got["entity_id"]) == want, (r, want)
    for name, key in KEYS.items():
        snapshot = {r[key]: r for r in spark.read.parquet(table_path(spark, data, f"replay/{name}")).collect()}
        assert set(snapshot) == set(market.rows[name])
        for i, row in market.rows[name].items():
            for field in ("phone", "name", "location"):
                assert field not in row or snapshot[i][field] == row[field]


def _replay_people(spark, farmers, requests):
    """Requests as (seq, farmer or None to register, phone); outcomes by seq and phones by farmer."""
    log = api_log.decode_log(spark.createDataFrame(
        [(s, "PUT" if f else "POST", f"/api/farmers/{f}" if f else "/api/farmers", None, BODY.format(p))
         for s, f, p in requests], "seq long, method string, path string, query string, body string")
        .withColumn("received_at", F.current_timestamp()))
    table = spark.createDataFrame([(i, "A", p, "L", "D", "S") for i, p in farmers], PEOPLE)
    out, snap = changes.apply_people(log, table, "farmer_id", changes.FARMER_FIELDS,
                                     register="register_farmer", update="update_farmer")
    return ({r["seq"]: (r["outcome"], r["farmer_id"]) for r in out.collect()},
            {r["farmer_id"]: r["phone"] for r in snap.collect()})


def test_phones_change_hands_between_registrations_and_updates(spark, monkeypatch):
    a, b, c = "9000000001", "9000000002", "9000000003"
    requests = [(1, 1, b), (2, None, b), (3, None, a), (4, 2, c), (5, None, a), (6, 2, a), (7, 3, a), (8, 1, b)]
    want = ({1: ("OK", 1), 2: ("DUPLICATE_RESOURCE", None), 3: ("OK", 2), 4: ("OK", 2), 5: ("OK", 3),
             6: ("DUPLICATE_RESOURCE", 2), 7: ("OK", 3), 8: ("OK", 1)}, {1: b, 2: c, 3: a})
    assert _replay_people(spark, [(1, a)], requests) == want
    monkeypatch.setattr(common, "BLOCK", 2)  # the same with every phone's requests spread over blocks
    assert _replay_people(spark, [(1, a)], requests) == want


def test_thousands_of_updates_to_one_phone(spark):
    hot = "9000000000"
    farmers = [(i, None) for i in range(1, 10_001)]
    out, phones = _replay_people(spark, farmers, [(i, i, hot) for i in range(1, 10_001)])
    assert [s for s, (outcome, _) in out.items() if outcome == "OK"] == [1]
    assert [i for i, p in phones.items() if p == hot] == [1]
