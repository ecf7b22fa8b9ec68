"""Small marketplaces built from Python rows for boundary-case tests.

All ids, dates and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.sources.tables import TABLE_SPECS, Marketplace


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(x) -> Decimal:
    return Decimal(str(x))


def make_market(spark, **rows) -> Marketplace:
    """A Marketplace whose tables hold the given row tuples (declared column order);
    tables not given are empty."""
    frames = {}
    for spec in TABLE_SPECS:
        frames[spec.name] = spark.createDataFrame(rows.get(spec.name, []), spec.schema)
    return Marketplace(**frames)


def customer(cid, person=None, zip_="01234", city="city", state="SP"):
    return (cid, person or f"p-{cid}", zip_, city, state)


def order(oid, cid, status="delivered", purchase="2018-01-10 10:00:00", approved=None, carrier=None,
          delivered=None, estimated=None):
    return (oid, cid, status, ts(purchase) if purchase else None, ts(approved) if approved else None,
            ts(carrier) if carrier else None, ts(delivered) if delivered else None,
            ts(estimated) if estimated else None)


def item(oid, n, product="prod-1", seller="sel-1", price=10, freight=1):
    return (oid, n, product, seller, None, d(price), d(freight))


def payment(oid, seq, value, kind="credit_card", installments=1):
    return (oid, seq, kind, installments, d(value))


def review(rid, oid, score):
    return (rid, oid, score, None, None, "2018-02-01 00:00:00", "2018-02-02 00:00:00")


def product(pid, category="cat_a"):
    return (pid, category, 10, 100, 1, d(1), d(1), d(1), d(1))


def seller(sid, state="SP"):
    return (sid, "01000", "city", state)
