"""Order steps, profiles of persons, drift of the customer dimension, and the demand forecast."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import customers, demand, orders, people
from cartwheel.plans import analysis
from tests.helpers import T, event, item, staged

CUT = dt.date(2025, 12, 29)


def test_every_order_with_its_steps(spark):
    rows = [event("1", "s", T(2026, 1, 1, 9), "order_create", "c1", order_id="a", total=5.0),
            event("2", "s", T(2026, 1, 1, 8), "order_paid", "c1", order_id="a", total=6.0),
            event("3", "s", T(2026, 1, 1, 10), "order_create", "c2", order_id="a"),
            event("3", "s", T(2026, 1, 1, 10), "order_create", "c0", order_id="a", device="Desktop"),
            event("4", "s", T(2026, 1, 2), "order_fulfilled", "c1", order_id="b", total=1.0),
            event("5", "s", T(2026, 1, 4), "order_fulfilled", "c1", order_id="b", total=2.0),
            event("6", "s", T(2026, 1, 3), "order_cancelled", "c1", order_id="b", total=3.0),
            event("7", "s", T(2026, 1, 3), "order_create", "c1", order_id="A"),
            event("8", "s", T(2026, 1, 3), "order_fulfilled", "c1")]
    got = {r.order_id: tuple(r)[1:] for r in orders.order_tracking(staged(spark, rows + rows[:4])).collect()}
    assert got == {
        "a": ("c0", "paid", T(2026, 1, 1, 9), T(2026, 1, 1, 8), None, None, 5.0),
        "b": ("c1", "cancelled", None, None, T(2026, 1, 2), T(2026, 1, 3), 2.0),
        "A": ("c1", "pending", T(2026, 1, 3), None, None, None, None)}


def test_one_profile_for_each_person(spark):
    # made-up people
    rows = [event("1", "s", T(2026, 1, 1), "order_fulfilled", "b", email=" X@y.example", first="Old", order_id="o1", total=10.0),
            event("2", "s", T(2026, 1, 2), "order_fulfilled", "a", email="x@Y.example ", first=" New ", last=" ", order_id="o1", total=99.0),
            event("3", "s", T(2026, 1, 3), "order_fulfilled", "a", email="", first=None, last=None, country=None, order_id="o2"),
            event("4", "s", T(2026, 1, 4), "order_fulfilled", "a", email=" ", first="", last=None, country="FR", total=7.0),
            event("5", "s", T(2026, 1, 5), "product_view", "c", email="", first=None, last=None, country=None)]
    events = staged(spark, rows + rows[:2])
    got = sorted(map(tuple, people.golden_customers(events, people.resolve_customers(events)).collect()))
    assert got == [("a", 2, "x@y.example", "New", "L", "FR", 2, 10.0, T(2026, 1, 4)),
                   ("c", 1, None, None, None, None, 0, 0.0, None)]


def test_drift_of_the_dimension(spark):
    schema = ("customer_id string, customer_email string, customer_first_name string, customer_last_name string, "
              "customer_country string, total_orders bigint, total_spent double, last_order_date timestamp_ntz, "
              "customer_activity_status string")
    day = T(2026, 1, 1)

    def dimension(*rows):
        return spark.createDataFrame([(c, None, "F", "L", "US", *rest) for c, *rest in rows], schema)

    kept = dimension(("same", 1, 2.0, day, "Active"), ("cent", 1, 2.004, day, "Active"), ("null", 1, None, day, "Active"),
                     ("gone", 1, 2.0, day, "Active"), ("old", 1, 2.0, day, "Active"), ("more", 1, 2.0, day, "Active"))
    rebuilt = dimension(("same", 1, 2.0, day, "Active"), ("cent", 1, 2.0, day, "Active"), ("null", 1, 0.0, day, "Active"),
                        ("new", 3, 4.0, day, "Active"), ("old", 1, 2.0, day, "Inactive"), ("more", 2, 2.0, day, "Inactive"))
    got = {r.customer_id: r for r in customers.dimension_drift(kept, rebuilt).collect()}
    assert {c: r.drift for c, r in got.items()} == {
        "null": "figures", "gone": "extra", "new": "missing", "old": "status", "more": "figures"}
    assert (got["new"].kept_orders, got["new"].rebuilt_orders, got["gone"].kept_spent, got["gone"].rebuilt_spent) == (None, 3, 2.0, None)
    assert customers.dimension_drift(kept, kept).collect() == []


def test_forecast_beats_repeating_the_last_weeks(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = analysis.demand_forecast(spark, folder).collect()
    past = {}
    for r in spark.read.parquet(f"{folder}/staged_events.parquet").where("event_type = 'order_fulfilled'").select(
            "event_at", F.explode("order_items").alias("i")).select("event_at", "i.product.id", "i.quantity").collect():
        age = (CUT - r.event_at.date()).days
        if 0 < age <= 28:
            past.setdefault(r.id, [0, 0, 0, 0])[(age - 1) // 7] += int((r.quantity or 0) + 0.5)
    actual, missed = sum(r.units for r in rows), sum(abs(r.forecast - r.units) for r in rows)
    assert actual >= 1000 and len({(r.product_id, r.week_start) for r in rows}) == len(rows)
    assert missed <= 0.9 * sum(abs(past.get(r.product_id, [0])[0] - r.units) for r in rows)
    assert missed < sum(abs(sum(past.get(r.product_id, [0])) / 4 - r.units) for r in rows)


def test_later_orders_change_no_forecast(spark):
    def sold(product, at, n):
        return event(f"{product}{at}", "s", at, "order_fulfilled", "c", order_id="o", items=[item(product, "P", "C", 1.0, n)])

    past = [sold(p, T(2025, 12, 28, 23) - dt.timedelta(weeks=k), float(k % 3 + n)) for n, p in enumerate("xyz") for k in range(20)]
    later = [sold("x", T(2025, 12, 29), 50.0), sold("x", T(2026, 1, 25, 23), 2.5), sold("x", T(2026, 1, 26), 9.0), sold("new", T(2026, 1, 1), 5.0)]

    def forecasts(rows):
        weekly = demand.weekly_units(analysis.staging.flatten_order_items(staged(spark, rows)))
        return {(r.product_id, r.week_start): (r.forecast, r.units) for r in demand.demand_forecast(
            weekly, CUT, demand.fit_demand(weekly, CUT)).collect()}

    before, after = forecasts(past), forecasts(past + later)
    assert {k: f for k, (f, _) in before.items()} == {k: f for k, (f, _) in after.items()} and len(before) == 12
    assert [after["x", CUT + dt.timedelta(weeks=k)][1] for k in range(4)] == [50, 0, 0, 3]
    assert after["z", CUT][0] == pytest.approx(3, abs=0.5) and forecasts([]) == {}
