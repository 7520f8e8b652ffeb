"""The log of a catch-up over several landing days, worked out by hand for made-up files."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import tempfile
import uuid

from cartwheel.operators import customers, incremental, orders
from cartwheel.plans import catch_up as job
from cartwheel.plans.catch_up import catch_up
from cartwheel.sources import dated
from tests.helpers import T, event, staged


def _land(root, day, name, *events):
    os.makedirs(f"{root}/raw-events/{day}", exist_ok=True)
    with gzip.open(f"{root}/raw-events/{day}/{name}.json.gz", "wt") as f:
        for event_id, at, customer, order in events:
            kind = "order_fulfilled" if order else "product_view"
            f.write(json.dumps({"event_id": event_id, "session_id": event_id, "event_timestamp": at, "event_type": kind,
                                "customer": {"customer_id": customer},
                                "order": {"order_id": order, "total_amount": 5} if order else None}) + "\n")


def test_log_of_two_days(spark):
    root, out = tempfile.mkdtemp(prefix="catch-up-"), tempfile.mkdtemp(prefix="catch-up-out-")
    _land(root, "2026/02/04/10", "a", ("e1", "2026-02-04T10:00:00", "c1", "o1"), ("v1", "2026-02-04T10:01:00", "c1", None))
    _land(root, "2026/02/06/09", "b", ("e1", "2026-02-06T09:00:00", "c1", "o1"), ("e2", "2026-02-06T09:30:00", "c2", "o2"))
    old = staged(spark, [event("e0", "s0", T(2026, 2, 3, 9), "order_fulfilled", "c1", order_id="o0", total=1.0)])
    name = f"stg_{uuid.uuid4().hex}"
    dated.create_dated(old, name)
    dim = customers.customer_dimension(old, "2026-02-04 00:00:00", "2026-02-04 00:00:00")
    history = spark.createDataFrame([], "order_id string, customer_id string, ordered_at timestamp_ntz, revenue double, "
                                        "tax_amount double, shipping_amount double, session_id string, acquisition_channel "
                                        "string, device_type string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    rows = catch_up(spark, root, name, dim, history, f"{out}/1").collect()
    first, second = dt.date(2026, 2, 4), dt.date(2026, 2, 6)
    # each line: rows after the run, new keys, changed keys; c1 has two profiles from the first day on
    assert {(r.landing_date, r.table_name): tuple(r)[2:] for r in rows} == {
        (first, "raw_events"): (2, 2, 0), (first, "stg_events"): (3, 2, 0), (first, "dim_customers"): (2, 0, 1),
        (first, "order_snapshot"): (2, 2, 0),
        (second, "raw_events"): (4, 2, 0), (second, "stg_events"): (4, 1, 1), (second, "dim_customers"): (3, 1, 1),
        (second, "order_snapshot"): (4, 1, 1)}
    # offered again, the loaded files change nothing
    raw = spark.read.parquet(f"{out}/1/raw")
    again = catch_up(spark, root, name, spark.read.parquet(f"{out}/1/{second}/dim_customers"),
                     spark.read.parquet(f"{out}/1/{second}/order_history"), f"{out}/2", raw, f"{out}/1/raw").collect()
    assert [tuple(r)[3:] for r in again] == [(0, 0)] * 8 and {r.total_rows for r in again} == {3, 4}
    assert len(spark.read.parquet(f"{out}/1/quality_report").collect()) == 12
    spark.sql(f"DROP TABLE {name}")


def test_order_facts_are_carried_on(spark):
    before = staged(spark, [event("e1", "s1", T(2026, 2, 3, 9), "order_fulfilled", "c1", order_id="o1", total=1.0, channel="Ads"),
                            event("e2", "s2", T(2026, 2, 3, 9), "order_fulfilled", "c2", order_id="o2", total=2.0, channel="Ads"),
                            event("e3", None, T(2026, 2, 3, 9), "order_fulfilled", "c3", order_id="o3", total=3.0),
                            event("e4", "s4", T(2026, 2, 3, 9), "order_fulfilled", "c4", order_id="o4", total=4.0)])
    # e4 moves to session s2, and s1 gets an earlier event with another channel
    changes = staged(spark, [event("e4", "s2", T(2026, 2, 3, 8), "order_fulfilled", "c4", order_id="o4", total=4.5, channel="Mail"),
                             event("e5", "s1", T(2026, 2, 3, 7), "product_view", "c1", channel="Social")])
    after = incremental.merge_events(before, changes)
    for sessions in (["s1", "s2", "s4"], ["s1", "s2", "s4", None]):
        changed = spark.createDataFrame([(s,) for s in sessions], "session_id string")
        got = incremental.refresh_order_facts(after, orders.order_facts(before), changed)
        assert sorted(map(str, got.collect())) == sorted(map(str, orders.order_facts(after).collect()))


def test_only_the_first_day_computes_all_order_facts(spark, monkeypatch):
    root, out = tempfile.mkdtemp(prefix="catch-up-"), tempfile.mkdtemp(prefix="catch-up-out-")
    for day in (4, 5, 6):
        _land(root, f"2026/02/0{day}/10", "a", (f"e{day}", f"2026-02-0{day}T10:00:00", "c1", f"o{day}"))
    old = staged(spark, [event(f"v{k}", f"s{k}", T(2026, 2, 3, 9), "order_fulfilled", "c1", order_id=f"p{k}") for k in range(20)])
    name = f"stg_{uuid.uuid4().hex}"
    dated.create_dated(old, name)
    sizes, facts = [], orders.order_facts
    monkeypatch.setattr(orders, "order_facts", lambda events, *rest: sizes.append(events.count()) or facts(events, *rest))
    monkeypatch.setattr(job.quality, "quality_report", lambda *_: old)
    monkeypatch.setattr(job.pipeline, "build_models", lambda events, *_, **__: job.pipeline.Models(*[events] * 9))
    history = spark.createDataFrame([], "order_id string, customer_id string, ordered_at timestamp_ntz, revenue double, "
                                        "tax_amount double, shipping_amount double, session_id string, acquisition_channel "
                                        "string, device_type string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    catch_up(spark, root, name, customers.customer_dimension(old, "2026-02-04 00:00:00", "2026-02-04 00:00:00"), history, f"{out}/1")
    assert sizes == [21, 1, 1]
    assert spark.read.parquet(f"{out}/1/2026-02-06/fct_orders").count() == 23
    spark.sql(f"DROP TABLE {name}")
