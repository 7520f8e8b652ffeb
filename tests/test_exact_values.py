"""Results that rounding, the session's time zone or sloppy parsing would change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.orders import revenue_share
from cartwheel.operators.sessions import session_rollup
from cartwheel.sources.landing import parse_line


@pytest.mark.parametrize("part, whole, pct", [
    (0.01, 200.01, 0.0), (66.68, 200.03, 33.33), (1.0, 8.0, 12.5), (-0.01, 200.0, -0.01), (5.0, 0.0, None), (None, 2.0, None)])
def test_revenue_share_rounds_once(spark, part, whole, pct):
    items = spark.createDataFrame([("o", "p", part)], "order_id string, product_id string, line_item_revenue double")
    orders = spark.createDataFrame([("o", whole)], "order_id string, revenue double")
    assert revenue_share(items, orders).first()["pct_of_order_revenue"] == pct


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_session_seconds_over_a_clock_change(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = [dt.datetime(2025, 3, 9, 1, 50, 0, 900000), dt.datetime(2025, 3, 9, 3, 10, 0, 100000)]
        events = spark.createDataFrame(
            [("s", f"e{k}", t, "product_view", "c", "US", "ads", "phone", None, None) for k, t in enumerate(times)],
            "session_id string, event_id string, event_at timestamp_ntz, event_type string, customer_id string, "
            "customer_country string, acquisition_channel string, device_type string, order_id string, total_amount double")
        assert session_rollup(events).first()["session_duration_seconds"] == 4800
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_after_the_value_makes_a_line_invalid(spark):
    # made-up lines; the second to fourth are broken on purpose
    lines = ['{"a":1}', '{"a":1},0] trailing text', '{"a":1},0', '{"a":1}{"a":2}', "null"]
    got = spark.createDataFrame(list(enumerate(lines)), "k int, line string").select(
        "k", parse_line(F.col("line")).isNotNull().alias("valid")).orderBy("k").collect()
    assert [r.valid for r in got] == [True, False, False, False, True]
