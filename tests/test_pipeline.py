"""The batch pipeline end to end on a small landing folder built by the test."""

from __future__ import annotations

import gzip
import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import pipeline
from cartwheel.sources import dated
from tests.helpers import T, event, staged


def _doc(eid, sid, at, etype, cid, order=None):
    # Made-up events for the tests.
    d = {"event_id": eid, "session_id": sid, "event_timestamp": at, "event_type": etype,
         "customer": {"customer_id": cid, "email": f"{cid}@example.com", "first_name": "F", "last_name": "L",
                      "country": "US"},
         "session": {"channel": "Email", "device": "Mobile"}}
    if order:
        d["order"] = {"order_id": order, "status": "fulfilled", "currency": "USD", "total_amount": 20.0,
                      "tax": 2.0, "shipping": 1.0,
                      "items": [{"product": {"id": "p1", "name": "Mug", "category": "Home", "price": 10.0},
                                 "quantity": 2}]}
    return json.dumps(d).encode()


@pytest.fixture(scope="module")
def landing_root():
    root = tempfile.mkdtemp(prefix="pipeline-landing-")
    files = {
        "raw-events/2026/02/06/10/a.json.gz": [_doc("n1", "s9", "2026-02-06T10:01:00Z", "product_view", "c1"),
                                               _doc("n2", "s9", "2026-02-06T10:05:00Z", "order_fulfilled", "c1", "o9")],
        "raw-events/2026/02/06/11/b.json.gz": [_doc("n3", "s8", "2026-02-06T11:00:00Z", "order_fulfilled", "c2", "o8"),
                                               b'{"event_id": "broken"'],
    }
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wb") as f:
            f.write(b"\n".join(lines) + b"\n")
    return root


def test_hourly_run(spark, landing_root):
    work = tempfile.mkdtemp(prefix="pipeline-run-")
    old = staged(spark, [event("e1", "s1", T(2026, 2, 5, 9), "order_fulfilled", "c1", order_id="o1", total=5.0,
                               tax=0.5, shipping=0.0)])
    old.write.parquet(f"{work}/staged")
    state = {"raw": None, "staged": f"{work}/staged", "customers": None}
    report = pipeline.hourly_run(spark, landing_root, "2026-02-06", "2026-02-07 00:00:00", state, f"{work}/run")
    rows = {(r.table_name, r.check_name): r for r in report.collect()}
    assert len(rows) == 12
    events = spark.read.parquet(f"{work}/run/stg_events")
    assert sorted(r.event_id for r in events.collect()) == ["e1", "n1", "n2"]
    rejected = spark.read.parquet(f"{work}/run/rejected").collect()
    assert [(r.source_file, r.bad_lines) for r in rejected] == [("raw-events/2026/02/06/11/b.json.gz", 1)]
    dim = {r.customer_id: r.total_orders for r in spark.read.parquet(f"{work}/run/models/dim_customers").collect()}
    assert dim == {"c1": 2}
    versions = spark.read.parquet(f"{work}/run/order_history").collect()
    assert sorted((r.order_id, r.valid_from, r.valid_to) for r in versions) == [
        ("o1", T(2026, 2, 5, 9), None), ("o9", T(2026, 2, 6, 10, 5), None)]
    empty = pipeline.hourly_run(spark, landing_root, "2026-03-01", "2026-03-02 00:00:00", state, f"{work}/none")
    assert [r.status for r in empty.collect()] == ["no_files"]


def _raw_files(path):
    return {name: os.stat(os.path.join(path, name)).st_mtime_ns for name in os.listdir(path) if name.startswith("part-")}


def test_later_loads_append_only_new_files(spark):
    root, work = tempfile.mkdtemp(prefix="pipeline-append-"), tempfile.mkdtemp(prefix="pipeline-raw-")

    def land(hour, event_id):
        folder = f"{root}/raw-events/2026/02/06/{hour}"
        os.makedirs(folder)
        with gzip.open(f"{folder}/{event_id}.json.gz", "wb") as f:
            f.write(_doc(event_id, "s1", f"2026-02-06T{hour}:00:00Z", "product_view", "c1"))

    def load(raw, run_time):
        return pipeline.load_raw_events(spark, root, raw, run_time, out=f"{work}/raw", append=raw is not None).raw

    land("10", "n1")
    raw = load(None, "2026-02-06 11:00:00")
    before = _raw_files(f"{work}/raw")
    land("11", "n2")
    raw = load(raw, "2026-02-06 12:00:00")
    after = _raw_files(f"{work}/raw")
    assert before.items() < after.items()
    rows = sorted((r.source_file[-10:], str(r.loaded_at)) for r in raw.collect())
    assert rows == [("n1.json.gz", "2026-02-06 11:00:00"), ("n2.json.gz", "2026-02-06 12:00:00")]
    assert load(raw, "2026-02-06 13:00:00").count() == 2 and _raw_files(f"{work}/raw") == after


def test_contract_breach_stops_the_staging_write(spark, landing_root, monkeypatch):
    work = tempfile.mkdtemp(prefix="pipeline-breach-")
    raw = pipeline.load_raw_events(spark, landing_root, None, "2026-02-07 00:00:00", out=f"{work}/raw").raw
    parse = pipeline.parse_raw
    monkeypatch.setattr(pipeline, "parse_raw", lambda *a: parse(*a).withColumn("session_id", F.lit(None).cast("string")))
    monkeypatch.setattr(pipeline.incremental, "contract_ok", lambda: F.lit(True))  # nothing is quarantined
    with pytest.raises(ValueError, match=r"not_null:session_id \(2\)"):
        pipeline.refresh_staging(raw, None, "2026-02-07 00:00:00", out=f"{work}/stg", quarantine_out=f"{work}/held")
    assert os.listdir(work) == ["raw"]


def test_new_column_survives_a_refresh(spark, landing_root, monkeypatch):
    raw = pipeline.load_raw_events(spark, landing_root, None, "2026-02-07 00:00:00").raw
    old = staged(spark, [event("e1", "s1", T(2026, 2, 5, 9), "product_view", "c1"),
                         event("n1", "s1", T(2026, 2, 5, 9), "product_view", "c1")])
    parse = pipeline.parse_raw
    monkeypatch.setattr(pipeline, "parse_raw", lambda *a: parse(*a).withColumn("promo_code", F.lit("P1")))
    first = pipeline.refresh_staging(raw, old, "2026-02-07 00:00:00").events
    assert {r.event_id: r.promo_code for r in first.collect()} == {"e1": None, "n1": "P1", "n2": "P1"}
    monkeypatch.setattr(pipeline, "parse_raw", parse)
    again = pipeline.refresh_staging(raw, first, "2026-02-07 00:00:00").events
    assert {r.event_id: r.promo_code for r in again.collect()} == {"e1": None, "n1": "P1", "n2": "P1"}


def test_full_rebuild_and_reload(spark, landing_root):
    work = tempfile.mkdtemp(prefix="pipeline-rebuild-")
    raw = pipeline.load_raw_events(spark, landing_root, None, "2026-02-07 00:00:00", out=f"{work}/raw").raw
    report = {r.model: r.row_count for r in pipeline.full_rebuild(spark, raw, None, "2026-02-07 00:00:00",
                                                                  f"{work}/out").collect()}
    assert report["events"] == 2 and report["order_facts"] == 1 and report["daily_sales"] == 1
    old = staged(spark, [event("e1", "s1", T(2026, 1, 31, 9), "product_view", "c1"),
                         event("e2", "s1", T(2026, 2, 6, 9), "product_view", "c1")])
    batch = pipeline.parse_raw(raw, "2026-02-07 00:00:00").drop("source_file", "file_row_number", "loaded_at")
    name = f"stg_{uuid.uuid4().hex}"
    table = dated.create_dated(old, name)
    kept = [f for f in table.inputFiles() if "2026-01-31" in f]
    for _ in range(2):
        out = pipeline.reload_since(spark, name, batch, "2026-02-01")
        assert sorted(r.event_id for r in out.collect()) == ["e1", "n1", "n2"]
    assert [f for f in spark.table(name).inputFiles() if "2026-01-31" in f] == kept
    assert sorted(r.event_id for r in pipeline.reload_since(spark, name, batch.limit(0), "2026-02-01").collect()) == ["e1"]
    spark.sql(f"DROP TABLE {name}")


def test_refresh_writes_only_the_dates_it_touches(spark, landing_root):
    raw = pipeline.load_raw_events(spark, landing_root, None, "2026-02-07 00:00:00").raw
    old = staged(spark, [event("e1", "s1", T(2026, 2, 3, 9), "product_view", "c1"),
                         event("n1", "s1", T(2026, 2, 4, 9), "product_view", "c1"),  # sent again, two days later
                         event("e2", "s1", T(2026, 2, 5, 9), "product_view", "c1")])
    whole = pipeline.refresh_staging(raw, old, "2026-02-07 00:00:00").events
    name = f"stg_{uuid.uuid4().hex}"
    before = set(dated.create_dated(old, name).inputFiles())
    for _ in range(2):
        step = pipeline.refresh_staged_table(raw, name, "2026-02-07 00:00:00")
        assert sorted(map(str, step.events.collect())) == sorted(map(str, whole.collect()))
        assert step.quarantined.count() == 0
    after = set(spark.table(name).inputFiles())
    assert sorted(f.split("event_date=")[1][:10] for f in before & after) == ["2026-02-03", "2026-02-05"]
    assert sorted(f.split("event_date=")[1][:10] for f in after - before) == ["2026-02-06"]
    spark.sql(f"DROP TABLE {name}")
