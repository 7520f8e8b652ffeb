"""Erasing customers from all layers, and accounting for landing lines, on a small folder made up for the tests."""

from __future__ import annotations

import gzip
import json
import os
import tempfile
import uuid

import pytest

from cartwheel.operators import erasure
from cartwheel.plans import pipeline
from cartwheel.sources import dated
from tests.helpers import T, event, staged

RUN = "2026-02-07 00:00:00"


def line(event_id, at="2026-02-06T10:00:00Z", customer="c1", session="s1"):
    """One made-up landing document."""
    return json.dumps({"event_id": event_id, "event_timestamp": at, "event_type": "product_view", "session_id": session,
                       "customer": {"customer_id": customer}})


FILES = {
    "raw-events/2026/02/06/10/a.json.gz": [line("n1"), "", line("n1", customer="c2"), "  ", line("old"), line("n2", session=None)],
    "raw-events/2026/02/06/11/b.json.gz": [line("n1", customer="c3"), line("late", at="2026-02-01T00:00:00Z"), line("n3", customer=7)],
    "raw-events/2026/02/06/12/broken.json.gz": [line("n4"), '{"event_id": "cut', ""],
    "raw-events/2026/02/06/13/only.json.gz": [line("n5", customer="c1")],
    "raw-events/2026/02/06/14/blank.json.gz": ["", " "],
}


@pytest.fixture(scope="module")
def root():
    root = tempfile.mkdtemp(prefix="erasure-landing-")
    for name, lines in FILES.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with gzip.open(f"{root}/{name}", "wt") as f:
            f.write("\n".join(lines) + "\n")
    return root


def old_events(spark):
    return staged(spark, [event("old", "s1", T(2026, 2, 5, 9), "product_view", "c9"),
                          event("e1", "s1", T(2026, 2, 4, 9), "product_view", "c1"),
                          event("e2", "s1", T(2026, 2, 3, 9), "product_view", "C1"),
                          event("e2", "s1", T(2026, 2, 3, 9), "product_view", "C1")])


def test_every_line_has_one_outcome(spark, root):
    rows = pipeline.landing_reconciliation(spark, root, old_events(spark), RUN).collect()
    got = {os.path.basename(r.source_file): tuple(r)[1:] for r in rows}
    # lines, blank, rejected, invalid, late, superseded, updated, inserted
    assert got == {"a.json.gz": (6, 2, 0, 1, 0, 2, 1, 0), "b.json.gz": (3, 0, 0, 0, 1, 0, 0, 2),
                   "broken.json.gz": (3, 1, 2, 0, 0, 0, 0, 0), "only.json.gz": (1, 0, 0, 0, 0, 0, 0, 1),
                   "blank.json.gz": (2, 2, 0, 0, 0, 0, 0, 0)}
    assert all(r.lines == sum(tuple(r)[2:]) for r in rows)


def test_erased_customers_stay_away(spark, root):
    requests = spark.createDataFrame(
        [("delete_customer", c) for c in ("c1", "c1", "7", "nobody", "guest", None)] + [("get_customer", "c3")],
        "route string, customer_id string")
    requested = erasure.deletion_requests(requests)
    raw = pipeline.load_raw_events(spark, root, None, RUN).raw
    history = spark.createDataFrame([("o1", "c1"), ("o2", None), ("o3", "c9")], "order_id string, customer_id string")
    name, work = f"stg_{uuid.uuid4().hex}", tempfile.mkdtemp(prefix="erasure-")
    before = set(dated.create_dated(old_events(spark), name).inputFiles())
    done = pipeline.erase_customers(spark, requested, raw, name, history, f"{work}/1")
    receipt = {(r.customer_id, r.table_name): r.rows_removed for r in done.receipt.collect()}
    assert receipt == {
        ("c1", "raw_events"): 5, ("c1", "stg_events"): 1, ("c1", "order_snapshot"): 1,
        ("7", "raw_events"): 1, ("7", "stg_events"): 0, ("7", "order_snapshot"): 0,
        ("nobody", "raw_events"): 0, ("nobody", "stg_events"): 0, ("nobody", "order_snapshot"): 0}
    assert done.raw.count() == raw.count() - 6 and done.raw.columns == raw.columns
    assert sorted(r.event_id for r in done.events.collect()) == ["e2", "e2", "old"]
    assert set(spark.table(name).inputFiles()) < before
    assert sorted(r.order_id for r in done.order_history.collect()) == ["o2", "o3"]
    again = pipeline.erase_customers(spark, requested, done.raw, name, done.order_history, f"{work}/2")
    assert sum(r.rows_removed for r in again.receipt.collect()) == 0 and again.receipt.count() == 9
    emptied = spark.read.parquet(f"{work}/1/emptied_files")
    assert [os.path.basename(r[0]) for r in emptied.collect()] == ["only.json.gz"]
    names = [os.path.basename(p) for p in pipeline.new_landing_files(spark, root, done.raw, emptied)]
    assert sorted(names) == ["blank.json.gz", "broken.json.gz"]
    spark.sql(f"DROP TABLE {name}")
