"""Tiny hand-made marketplace tables for semantic tests.

All ids, names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from emporium import Marketplace
from emporium.sources.schemas import RAW_SCHEMAS

T0 = dt.datetime(2023, 1, 1)


def ts(days: float = 0, hours: float = 0, minutes: float = 0, seconds: float = 0):
    return T0 + dt.timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def order(order_id, status="delivered", purchase=None, delivered=None, estimated=None,
          customer_id=None):
    purchase = purchase or T0
    estimated = estimated or ts(days=10)
    return (order_id, customer_id or f"c{order_id}", status, purchase, purchase, purchase,
            delivered, estimated)


def marketplace(spark, **rows) -> Marketplace:
    """A Marketplace whose tables hold the given rows (other tables empty)."""
    tables = {name: spark.createDataFrame(rows.get(name, []), schema)
              for name, schema in RAW_SCHEMAS.items()}
    return Marketplace(tables)


def review(order_id, score, review_id=None, created=None, answered=None):
    return (review_id or f"r{order_id}{score}", order_id, score, None, None,
            created or ts(days=11), answered or ts(days=12))


def payment(order_id, seq, value, ptype="credit_card", installments=1):
    return (order_id, seq, ptype, installments, money(value))


def line(order_id, item, product, seller="s1", price=10, freight=1):
    return (order_id, item, product, seller, T0, money(price), money(freight))


def product(product_id, category):
    return (product_id, category, None, None, None, 100.0, 10.0, 10.0, 10.0)
