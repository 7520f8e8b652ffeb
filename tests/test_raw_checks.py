"""Checks of the raw table, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import quality

T = dt.datetime


@pytest.mark.parametrize("loads, expected", [
    ([T(2026, 2, 5), T(2026, 2, 6, 23)], (T(2026, 2, 6, 23), 3600, "pass")),
    ([T(2026, 2, 6, 22, 59, 59, 500_000)], (T(2026, 2, 6, 22, 59, 59, 500_000), 3600, "warn")),
    ([T(2026, 2, 6)], (T(2026, 2, 6), 86400, "warn")),
    ([None, T(2026, 2, 5, 23, 59, 59, 500_000)], (T(2026, 2, 5, 23, 59, 59, 500_000), 86400, "error")),
    ([], (None, None, "error")),
])
def test_source_freshness(spark, loads, expected):
    raw = spark.createDataFrame([(t,) for t in loads], "loaded_at timestamp_ntz")
    assert [tuple(r) for r in quality.source_freshness(raw, "2026-02-07 00:00:00").collect()] == [expected]


def test_distinct_event_types(spark):
    docs = ['{"event_type": "cart_add"}', '{"event_type": "cart_add", "x": 1}', '{"event_type": 5}', '{"event_type": null}',
            "{}", '{"EVENT_TYPE": "other"}', "[1]"]
    raw = spark.createDataFrame([(d,) for d in docs], "doc string").select(F.parse_json("doc").alias("event_data"))
    found = [r.event_type for r in quality.distinct_event_types(raw).collect()]
    assert sorted(found, key=str) == ["5", None, "cart_add"]
