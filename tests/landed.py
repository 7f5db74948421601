"""Builders of small landed tables for tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pricebook.schemas import LANDED

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def price_row(rid, body, *, run=1, seq=1, attempt=1, drug_id=1, name="A", qty=30, t=None,
              status=200, error=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (rid, run, seq, attempt, drug_id, name, qty, t or at(rid), status, text, error)


def adj_row(rid, body, *, run=1, seq=1, attempt=1, drug_id=1, name="A", qty=30, pharmacy=5,
            type_="COUPON", t=None, status=200, error=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (rid, run, seq, attempt, drug_id, name, qty, pharmacy, type_, t or at(rid), status,
            text, error)


def info_row(rid, body, *, name="A", run=1, seq=1, attempt=1, t=None, status=200, error=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (rid, run, seq, attempt, name, t or at(rid), status, text, error)


def combo_row(rid, body, *, drug_id=1, name="A", run=1, seq=1, attempt=1, t=None, status=200,
              error=None):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (rid, run, seq, attempt, drug_id, name, 30, 3, t or at(rid), status, text, error)


def table(spark, name, rows):
    return spark.createDataFrame(rows, LANDED[name])


def prices_body(results):
    return {"data": {"apiV4Prices": {"results": results}}}


def result(pharmacy_id, offers, name="P"):
    pharmacy = None if pharmacy_id is None else {"id": pharmacy_id, "name": name}
    return {"pharmacy": pharmacy, "prices": [{"type": t, "price": p} for t, p in offers]}
