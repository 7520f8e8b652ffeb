"""Analyses against brute-force versions and the stated error bounds."""

from __future__ import annotations

import collections
import itertools

from pyspark.sql import functions as F

from cartwheel.operators import insights
from cartwheel.plans import analysis, warehouse


def test_approx_distinct_within_bounds(spark, tables_dir):
    approx = {r.event_date: r for r in analysis.approx_daily_unique_customers(spark, tables_dir).collect()}
    events = warehouse.staged(spark, tables_dir)
    exact = (events.groupBy(F.to_date("event_at").alias("d"))
             .agg(F.count_distinct("customer_id").alias("c"), F.count_distinct("session_id").alias("s")).collect())
    assert set(approx) == {r.d for r in exact}
    close = sum(1 for r in exact if abs(approx[r.d].customers - r.c) <= 0.05 * r.c
                and abs(approx[r.d].sessions - r.s) <= 0.05 * r.s)
    assert close >= 0.95 * len(exact)


def test_quantiles_within_rank_bound(spark, tables_dir):
    q = {(r.order_month, r.acquisition_channel): r for r in analysis.approx_order_value_quantiles(spark, tables_dir).collect()}
    wide = warehouse.orders_wide(spark, tables_dir).filter(F.col("total_order_value").isNotNull())
    groups = collections.defaultdict(list)
    for r in wide.select(F.trunc("order_date", "month").alias("m"), "acquisition_channel", "total_order_value").collect():
        groups[(r.m, r.acquisition_channel)].append(r.total_order_value)
    assert set(q) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert q[key].orders == n
        for p, got in ((0.5, q[key].p50), (0.9, q[key].p90)):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_days_since_prior_order_matches_plain_lag(spark, tables_dir):
    got = {(r.customer_id, r.order_id): r.days_since_prior_order
           for r in analysis.days_since_prior_order(spark, tables_dir).collect()}
    facts = warehouse.order_facts(spark, tables_dir).filter("customer_id is not null and order_id is not null")
    first = collections.defaultdict(dict)
    for r in facts.collect():
        cur = first[r.customer_id].get(r.order_id)
        first[r.customer_id][r.order_id] = r.ordered_at if cur is None else min(cur, r.ordered_at)
    want = {}
    for cid, orders in first.items():
        seq = sorted(orders.items(), key=lambda kv: (kv[1], kv[0]))
        prev = None
        for oid, at in seq:
            want[(cid, oid)] = None if prev is None else (at.date() - prev.date()).days
            prev = at
    assert got == want


def test_basket_pairs_brute_force(spark, tables_dir):
    got = {(r.product_a, r.product_b): r.orders for r in analysis.basket_pairs(spark, tables_dir).collect()}
    items = warehouse.order_item_facts(spark, tables_dir).collect()
    baskets = collections.defaultdict(set)
    for r in items:
        if r.order_id is not None and r.product_id is not None:
            baskets[r.order_id].add(r.product_id)
    want = collections.Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    assert got == dict(want)


def test_top_products_per_week(spark, tables_dir):
    rows = analysis.approx_top_products(spark, tables_dir).collect()
    per_week = collections.defaultdict(list)
    for r in rows:
        per_week[r.week_start].append(r)
    for week, ranked in per_week.items():
        assert week.weekday() == 0
        ranked.sort(key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 10
        assert all(a.mentions >= b.mentions for a, b in zip(ranked, ranked[1:]))


def test_nearly_equal_scores_are_ties(spark):
    # the first two lie on either side of a rounding border, yet only 2e-10 apart
    scores = spark.createDataFrame([("c", "b", "0.1234567896"), ("c", "a", "0.1234567894"), ("c", "z", "0.5"),
                                    ("c", "0", "0.1234567880"), ("d", "x", "0.1")], "customer_id string, product_id string, s string")
    got = insights.best_products(scores.select("customer_id", "product_id", F.col("s").cast("decimal(28,18)").alias("score")), 3)
    assert sorted((r.customer_id, r["rank"], r.product_id) for r in got.collect()) == [
        ("c", 1, "z"), ("c", 2, "a"), ("c", 3, "b"), ("d", 1, "x")]
