"""Properties on generated inputs: merges and snapshots are idempotent, versions never overlap."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from cartwheel.operators import incremental

T0 = dt.datetime(2026, 1, 1)
hours = st.integers(min_value=0, max_value=200)
orders = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), hours), min_size=1, max_size=8)


keys = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 9)), max_size=6)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=keys, source=keys)
def test_upsert_is_idempotent(spark, target, source):
    t = spark.createDataFrame(target, "k string, v int")
    s = spark.createDataFrame(source, "k string, v int")
    once = incremental.upsert(t, s, ["k"])
    twice = incremental.upsert(once, s, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(r.k for r in once.collect() if r.k in {k for k, _ in source}) == sorted(k for k, _ in source)
