"""Small DataFrames built inside tests."""

from __future__ import annotations

import datetime as dt

from cartwheel.schemas import STAGED_EVENTS

T = dt.datetime


def item(pid, name, category, price, quantity):
    return {"product": {"id": pid, "name": name, "category": category, "price": price}, "quantity": quantity}


def event(event_id, session_id, at, event_type, customer_id, *, email=None, first="F", last="L",
          country="US", order_id=None, total=None, tax=None, shipping=None, currency="USD",
          channel=None, device="Mobile", items=None, processed=None):
    """One staged event row, made up for the tests."""
    return (event_id, session_id, at, event_type, customer_id,
            email if email is not None else (f"{customer_id}@example.com" if customer_id else None),
            first, last, country, order_id, event_type.split("_", 1)[1] if order_id else None,
            currency if order_id else None, total, tax, shipping, channel, device, items,
            processed or dt.datetime(2026, 2, 7, tzinfo=dt.timezone.utc))


def staged(spark, rows):
    return spark.createDataFrame(rows, STAGED_EVENTS)
