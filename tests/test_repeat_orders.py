"""Scores of repeat purchases: their quality on a time split, and that the future has no say in them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cartwheel.operators import repeat_orders
from cartwheel.plans import analysis
from tests.helpers import T, event, staged

CUT = dt.datetime(2026, 1, 1)


def _ranked_right(rows, value):
    """Share of pairs of a returning and another customer in which the first has the higher value; ties count half."""
    yes, no = ([value(r) for r in rows if r.reordered == kind] for kind in (True, False))
    return sum((a > b) + 0.5 * (a == b) for a in yes for b in no) / (len(yes) * len(no))


def test_scores_beat_the_share_and_rank_like_the_order_count(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    events = spark.read.parquet(f"{folder}/staged_events.parquet")
    counts = {r.customer_id: r.n for r in events.where("event_type = 'order_fulfilled' AND event_at < '2026-01-01'").groupBy(
        "customer_id").agg(F.count_distinct("order_id").alias("n")).collect()}
    rows = analysis.repeat_purchase_scores(spark, folder).collect()
    assert {r.customer_id for r in rows} == set(counts) - {"guest"} and len(rows) == len({r.customer_id for r in rows})
    assert sum(r.reordered for r in rows) >= 100 and all(0 <= r.score <= 1 for r in rows)
    assert _ranked_right(rows, lambda r: r.score) >= _ranked_right(rows, lambda r: counts[r.customer_id]) - 0.02
    share = sum(r.reordered for r in rows) / len(rows)
    assert sum((r.score - r.reordered) ** 2 for r in rows) < sum((share - r.reordered) ** 2 for r in rows)


def test_later_events_change_no_score(spark):
    past = [event(f"e{c}-{k}", "s", T(2025, 3 + k, 1 + c), "order_fulfilled", f"c{c}", order_id=f"o{c}-{k}")
            for c in range(12) for k in range(c % 9)]
    later = [event("x", "s", T(2026, 1, 30, 23), "order_fulfilled", "c3", order_id="x"),
             event("y", "s", T(2026, 1, 31), "order_fulfilled", "c4", order_id="y"),
             event("z", "s", T(2026, 1, 5), "order_fulfilled", "new", order_id="z")]

    def scores(rows):
        events = staged(spark, rows)
        return {r.customer_id: (r.score, r.reordered) for r in repeat_orders.reorder_scores(
            events, CUT, repeat_orders.fit_reorders(events, CUT)).collect()}

    before, after = scores(past), scores(past + later)
    assert {c: s for c, (s, _) in before.items()} == {c: s for c, (s, _) in after.items()} and len(before) == 10
    assert [c for c, (_, reordered) in after.items() if reordered] == ["c3"]
    assert scores([]) == {}
