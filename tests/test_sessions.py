"""Session rollup and the revenue credited to sessions: values, and what their joins move."""

from __future__ import annotations

import re

from cartwheel.operators.attribution import channel_attribution
from cartwheel.operators.sessions import session_rollup
from tests.helpers import T, event, staged


def inputs(df, capsys, step):
    """(input columns, arguments) of every ``step`` in the plan of ``df``."""
    capsys.readouterr()
    df.explain("formatted")
    return re.findall(rf"\) {step}\s*\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", capsys.readouterr().out)


def test_distinct_events_are_counted_on_ids_alone(spark, capsys):
    at = T(2026, 1, 1)
    rows = [("a", "s"), ("a", "s"), ("b", "s"), (None, "s"), ("a", ""), ("a", None), ("c", None), (None, "t")]
    rollup = session_rollup(staged(spark, [event(e, s, at, "product_view", "c") for e, s in rows]))
    assert {r.session_id: r.total_events for r in rollup.collect()} == {"s": 2, "": 1, None: 2, "t": 0}
    by_event = [columns.split(", ") for columns, keys in inputs(rollup, capsys, "Exchange") if "event_id" in keys]
    assert by_event and all(len(columns) <= 3 for columns in by_event)


def test_orders_look_into_the_period_before(spark, capsys):
    before, within, order = T(2025, 12, 20), T(2026, 1, 8), T(2026, 1, 10)  # a period of 30 days begins on 2026-01-07
    events = staged(spark, [
        event("1", "a1", before, "product_view", "a", channel="Google"),
        event("2", "a2", order, "order_fulfilled", "a", order_id="oa", total=100.0),
        event("3", "b1", before, "product_view", "b", channel="Google"),
        event("4", "b2", within, "product_view", "b", channel="Email"),
        event("5", "b3", order, "order_fulfilled", "b", order_id="ob", total=60.0),
        event("6", "c1", T(2025, 12, 1), "product_view", "c", channel="Email"),
        event("7", "c2", order, "order_fulfilled", "c", order_id="oc", total=7.0)])
    credit = channel_attribution(events, session_rollup(events))
    assert {r.acquisition_channel: tuple(r)[2:] for r in credit.collect()} == {
        "Google": (160.0, 100.0, 130.0), "Email": (0.0, 60.0, 30.0), None: (7.0, 7.0, 7.0)}
    repeated = inputs(credit, capsys, "Generate")
    assert repeated and not any("session_start" in columns for columns, _ in repeated)
