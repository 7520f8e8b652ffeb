"""The hand-worked golden case: three customers, four sessions, five events."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.operators import customers, insights, orders, reporting, sessions, staging
from tests.helpers import T, event, item, staged

AS_OF = "2026-02-07 00:00:00"


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        event("e1", "s1", T(2026, 2, 1, 10, 0, 0, 900000), "product_view", "c1", channel="Google"),
        event("e2", "s1", T(2026, 2, 1, 10, 5, 0, 100000), "order_fulfilled", "c1", channel="Google",
              order_id="o1", total=100.0, tax=8.0, shipping=5.0,
              items=[item("p1", "Phone", "Electronics", 30.0, 2.0), item("p2", "Lamp", "Home", 40.0, 1.0)]),
        event("e3", "s2", T(2026, 2, 6, 23, 59), "order_fulfilled", "c1", channel="Email",
              order_id="o2", total=50.0, tax=4.0, shipping=0.0, items=[item("p2", "Lamp", "Home", 25.0, 2.0)]),
        event("e4", "s3", T(2025, 11, 9, 12, 0), "order_fulfilled", "c2", channel="Direct",
              order_id="o3", total=500.0, tax=40.0, shipping=10.0, items=[]),
        event("e5", "s4", T(2026, 2, 6, 9, 0), "cart_abandon", "c3", channel="Social"),
    ]
    return staged(spark, rows)


def by(rows, key):
    return {r[key]: r for r in rows}


def test_session_rollup(events):
    s = by(sessions.session_rollup(events).collect(), "session_id")
    assert s["s1"].session_duration_seconds == 300
    assert s["s1"].total_events == 2
    assert s["s1"]._is_order_fulfilled == 1
    assert s["s1"].order_id == "o1"
    assert s["s4"]._is_order_fulfilled == 0


def test_customer_dimension(events):
    d = by(customers.customer_dimension(events, AS_OF).collect(), "customer_id")
    assert set(d) == {"c1", "c2"}
    assert (d["c1"].total_orders, d["c1"].total_spent) == (2, 150.0)
    assert (d["c1"].customer_segment, d["c1"].customer_activity_status) == ("New", "Active")
    assert (d["c2"].total_orders, d["c2"].total_spent) == (1, 500.0)
    assert d["c2"].customer_activity_status == "Inactive"


def test_wide_orders(events):
    dim = customers.customer_dimension(events, AS_OF)
    w = by(reporting.orders_wide(orders.order_facts(events), dim).collect(), "order_id")
    assert w["o1"].total_order_value == 113.0
    assert w["o1"].is_first_order is False
    assert w["o1"].days_since_previous_order == -5
    assert w["o1"].order_day_of_week == 0
    assert [k for k, r in w.items() if r.is_first_order] == ["o3"]


def test_item_shares(events):
    items = orders.order_item_facts(staging.flatten_order_items(events))
    shares = sorted(r.pct_of_order_revenue for r in orders.revenue_share(items, orders.order_facts(events)).collect())
    assert shares == [40.0, 60.0, 100.0]


def test_customer_summary(events):
    facts = orders.order_facts(events)
    items = orders.order_item_facts(staging.flatten_order_items(events))
    summary = reporting.customer_summary(
        customers.customer_dimension(events, AS_OF), reporting.customer_order_stats(facts, AS_OF),
        reporting.favorite_category(reporting.category_affinity(facts, items)))
    s = by(summary.collect(), "customer_id")
    c1, c2 = s["c1"], s["c2"]
    assert (c1.avg_order_value, c1.days_since_last_order, c1.customer_lifetime_days) == (75.0, 1, 5)
    assert (c1.favorite_category, c1.total_products_purchased, c1.unique_products_purchased) == ("Home", 3, 1)
    assert (c1.recency_score, c1.frequency_score, c1.monetary_score) == ("High", "Low", "Low")
    assert (c2.days_since_last_order, c2.favorite_category) == (90, None)
    assert (c2.total_products_purchased, c2.unique_products_purchased) == (0, 0)
    assert (c2.recency_score, c2.frequency_score, c2.monetary_score) == ("Medium", "Low", "Medium")


def test_daily_sales(events):
    dim = customers.customer_dimension(events, AS_OF)
    wide = reporting.orders_wide(orders.order_facts(events), dim)
    d = by(reporting.daily_sales(wide).collect(), "order_date")[dt.date(2026, 2, 6)]
    assert (d.total_revenue, d.total_orders, d.avg_order_value, d.top_channel) == (54.0, 1, 54.0, "Email")


def test_true_first_order(events):
    flags = {r.order_id: r.is_true_first_order
             for r in insights.true_first_order(orders.order_facts(events)).collect()}
    assert flags == {"o1": True, "o2": False, "o3": True}
