"""Incremental staging and customers: lookback edges, merges, replay against a loop."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cartwheel.operators import customers, incremental
from tests.helpers import T, event, staged

BASE = T(2026, 2, 5, 12, 0)


def with_lineage(df, loaded="2026-02-07 00:00:00", hour=None):
    out = (df.withColumn("loaded_at", F.lit(loaded).cast("timestamp_ntz"))
           .withColumn("source_file", F.lit("f"))
           .withColumn("file_row_number", F.monotonically_increasing_id()))
    return out if hour is None else out.withColumn("_hour", F.lit(hour).cast("timestamp_ntz"))


def test_lookback_cutoff_is_strict(spark):
    state = staged(spark, [event("a", "s", BASE, "product_view", "c")])
    cutoff = BASE - dt.timedelta(days=3)
    batch = staged(spark, [event("b", "s", cutoff, "product_view", "c"),
                           event("c", "s", cutoff + dt.timedelta(microseconds=1), "product_view", "c"),
                           event("d", "s", None, "product_view", "c")])
    kept = [r.event_id for r in incremental.lookback_filter(batch, state, 3).collect()]
    assert kept == ["c"]
    assert incremental.lookback_filter(batch, None, 3).count() == 3
    empty = state.limit(0)
    assert incremental.lookback_filter(batch, empty, 3).count() == 2


def test_upsert_replaces_all_copies_and_is_idempotent(spark):
    state = staged(spark, [event("a", "s", BASE, "product_view", "c", device="Old"),
                           event("a", "s", BASE, "product_view", "c", device="Old"),
                           event("b", "s", BASE, "product_view", "c")])
    batch = staged(spark, [event("a", "s", BASE, "product_view", "c", device="New"),
                           event("n", "s", BASE, "product_view", "c")])
    once = incremental.upsert(state, batch, ["event_id"])
    twice = incremental.upsert(once, batch, ["event_id"])
    got = sorted((r.event_id, r.device_type) for r in once.collect())
    assert got == [("a", "New"), ("b", "Mobile"), ("n", "Mobile")]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_append_new_columns(spark):
    target = spark.createDataFrame([("a", 1, "keep"), ("a", 1, "keep2"), ("b", 2, "x")], "k string, v int, old string")
    source = spark.createDataFrame([("a", 10, "p"), ("z", 5, "q")], "k string, v int, promo string")
    out = sorted(tuple(r) for r in incremental.append_new_columns(target, source, ["k"]).collect())
    assert out == [("a", 10, "keep", "p"), ("a", 10, "keep2", "p"), ("b", 2, "x", None), ("z", 5, None, "q")]


def test_refresh_quarantines_and_dedupes(spark):
    state = staged(spark, [event("a", "s", BASE, "product_view", "c")])
    batch = with_lineage(staged(spark, [
        event("x", "s", BASE, "product_view", "c", device="first"),
        event("x", "s", BASE, "product_view", "c", device="second"),
        event("y", None, BASE, "product_view", "c")]))
    step = incremental.refresh_events(batch, state, 3)
    got = sorted((r.event_id, r.device_type) for r in step.events.collect())
    assert got == [("a", "Mobile"), ("x", "second")]
    assert [r.event_id for r in step.quarantined.collect()] == ["y"]


def test_refresh_customers_misses_late_fulfilments(spark):
    old = staged(spark, [event("f1", "s1", T(2026, 1, 20), "order_fulfilled", "c1", order_id="o1", total=10.0),
                         event("f2", "s2", T(2026, 1, 25), "order_fulfilled", "c2", order_id="o2", total=10.0)])
    dim = customers.customer_dimension(old, "2026-01-31 00:00:00")
    late = staged(spark, [event("f3", "s3", T(2026, 1, 22), "order_fulfilled", "c1", order_id="o3", total=5.0),
                          event("f4", "s4", T(2026, 2, 2), "order_fulfilled", "c2", order_id="o4", total=7.0)])
    events = old.unionByName(late)
    nxt = {r.customer_id: r for r in incremental.refresh_customers(events, dim, "2026-02-07 00:00:00").collect()}
    assert nxt["c1"].total_orders == 1
    assert (nxt["c2"].total_orders, nxt["c2"].total_spent) == (2, 17.0)
    full = {r.customer_id: r for r in customers.customer_dimension(events, "2026-02-07 00:00:00").collect()}
    assert full["c1"].total_orders == 2


def test_load_since_and_dedupe_day(spark):
    target = staged(spark, [event("a", "s", T(2026, 1, 31, 23), "product_view", "c"),
                            event("b", "s", T(2026, 2, 1, 1), "product_view", "c", device="old")])
    source = staged(spark, [event("b", "s", T(2026, 2, 1, 1), "product_view", "c", device="new"),
                            event("z", "s", T(2026, 1, 30), "product_view", "c")])
    got = sorted((r.event_id, r.device_type) for r in incremental.load_since(target, source, "2026-02-01").collect())
    assert got == [("a", "Mobile"), ("b", "new")]
    t = dt.timezone.utc
    rows = staged(spark, [event("a", "s", T(2026, 1, 15, 1), "product_view", "c", device="old",
                                processed=dt.datetime(2026, 1, 15, 2, tzinfo=t)),
                          event("a", "s", T(2026, 1, 15, 1), "product_view", "c", device="new",
                                processed=dt.datetime(2026, 1, 15, 3, tzinfo=t)),
                          event("b", "s", T(2026, 1, 16, 1), "product_view", "c")])
    assert [(r.event_id, r.device_type) for r in incremental.dedupe_day(rows, "2026-01-15").collect()] == [("a", "new")]


def _random_batches(spark, seed):
    """Made-up arrivals: late copies, re-sent copies with earlier times and a future-dated event."""
    rnd = random.Random(seed)
    start = T(2026, 2, 1)
    state_rows = [event(f"e{i}", "s", start + dt.timedelta(hours=rnd.randint(0, 48)), "product_view", "c")
                  for i in range(30)]
    batch_rows = []
    for h in range(12):
        hour = start + dt.timedelta(days=2, hours=h)
        for _ in range(8):
            eid = f"e{rnd.randint(0, 45)}"
            at = hour - dt.timedelta(hours=rnd.choice([0, 1, 20, 70, 80, 100]), seconds=rnd.randint(0, 59))
            if rnd.random() < 0.03:
                at = hour + dt.timedelta(days=365)
            batch_rows.append((hour, event(eid, "s", at, "product_view", "c", device=f"d{rnd.randint(0, 9)}")))
    state = staged(spark, state_rows)
    parts = []
    for i, (hour, row) in enumerate(batch_rows):
        parts.append(row[:-1] + (row[-1], hour + dt.timedelta(hours=1), f"f{i % 3}", i, hour))
    schema = (staged(spark, []).schema.simpleString()[7:-1]
              + ",loaded_at:timestamp_ntz,source_file:string,file_row_number:bigint,_hour:timestamp_ntz")
    batch = spark.createDataFrame(parts, schema.replace(":", " "))
    return state, batch


def test_replay_equals_batch_by_batch(spark):
    exact_runs = 0
    for seed in range(3):
        state, batch = _random_batches(spark, seed)
        fast = incremental.replay_batches(state, batch, 3)
        slow = state
        for (h,) in batch.select("_hour").distinct().orderBy("_hour").collect():
            slow = incremental.refresh_events(batch.filter(F.col("_hour") == F.lit(h)), slow, 3).events
            slow = slow.checkpoint()
        if fast.exact:
            exact_runs += 1
            assert sorted(map(tuple, fast.events.collect())) == sorted(map(tuple, slow.collect()))
    assert exact_runs > 0


def test_late_arrivals_are_the_rows_the_lookback_drops(spark):
    state = staged(spark, [event("a", "s", BASE, "product_view", "c")])
    cutoff = BASE - dt.timedelta(days=3)
    batch = staged(spark, [event("b", "s", cutoff, "product_view", "c"),
                           event("c", "s", cutoff + dt.timedelta(seconds=1), "product_view", "c"),
                           event("d", "s", cutoff - dt.timedelta(hours=2), "product_view", "c")])
    late = {r.event_id: r.seconds_behind for r in incremental.late_arrivals(batch, state, 3).collect()}
    assert late == {"b": 0, "d": 7200}
    kept = {r.event_id for r in incremental.lookback_filter(batch, state, 3).collect()}
    assert kept.isdisjoint(late) and kept | set(late) == {"b", "c", "d"}


def test_replay_leaves_stored_rows_in_place(spark, capsys):
    state = staged(spark, [event("a", "s", BASE, "product_view", "c"), event("b", "s", BASE, "product_view", "c")])
    batch = with_lineage(staged(spark, [event("b", "s", BASE, "add_to_cart", "c")]), hour="2026-02-05 13:00:00")
    replay = incremental.replay_batches(state, batch, 3)
    assert replay.exact and {r.event_id: r.event_type for r in replay.events.collect()} == {
        "a": "product_view", "b": "add_to_cart"}
    capsys.readouterr()
    replay.events.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
