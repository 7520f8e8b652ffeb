"""Landing files: parsing, lineage numbering, bad-file rejection, load-once, listings."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import incremental, staging
from cartwheel.sources import landing

# Made-up event documents for the tests.
GOOD = {"event_id": "e1", "session_id": "s1", "event_timestamp": "2026-02-06T23:59:00Z",
        "event_type": "order_fulfilled",
        "customer": {"customer_id": 12345, "email": "c1@example.com", "first_name": "Ada",
                     "last_name": "Moss", "country": "US"},
        "order": {"order_id": "o2", "status": "fulfilled", "currency": "USD", "total_amount": 50.0,
                  "tax": "n/a", "shipping": 0, "items": [{"product": {"id": "p2", "name": "Lamp",
                                                                       "category": "Home", "price": 25.0},
                                                           "quantity": 2.5}]},
        "session": {"channel": "Email", "device": "Mobile"}}


def write(root, rel, lines: list[bytes]):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wb") as f:
        f.write(b"\n".join(lines) + b"\n")


@pytest.fixture(scope="module")
def root():
    r = tempfile.mkdtemp(prefix="landing-")
    doc = json.dumps(GOOD).encode()
    write(r, "raw-events/2026/02/06/23/good.json.gz", [
        doc, b"", b"   ", json.dumps({"EVENT_ID": "x9", "event_id": None, "event_timestamp": 1738000000}).encode(),
        json.dumps({"event_id": "e3", "event_timestamp": "2026-02-06T10:00:00+05:00", "gift_note": "caf\xe9"}).encode()
        .replace(b"caf\\u00e9", b"caf\xff"), b"null"])
    write(r, "raw-events/2026/02/06/22/truncated.json.gz", [doc, doc[:40]])
    write(r, "raw-events/2026/02/06/22/two-on-a-line.json.gz", [doc + doc])
    write(r, "raw-events/2026/02/05/01/duplicate-keys.json.gz", [b'{"event_id": "a", "event_id": "b"}'])
    return r


def test_read_raw_events(spark, root):
    rows = landing.read_raw_events(spark, root).collect()
    assert len(rows) == 8
    bad = [r.source_file for r in rows if r.event_data is None]
    assert sorted(bad) == ["raw-events/2026/02/05/01/duplicate-keys.json.gz",
                           "raw-events/2026/02/06/22/truncated.json.gz",
                           "raw-events/2026/02/06/22/two-on-a-line.json.gz"]


def test_lineage_numbers_non_blank_lines(spark, root):
    lin = landing.with_lineage(landing.scan_landing(spark, root), "2026-02-07 00:00:00")
    good = lin.filter(F.col("source_file").endswith("good.json.gz"))
    numbers = sorted(r.file_row_number for r in good.collect())
    assert numbers == [1, 2, 3, 4]
    assert {r.loaded_at for r in lin.collect()} == {dt.datetime(2026, 2, 7)}
    assert lin.select("source_file", "file_row_number").distinct().count() == lin.count()


def test_skip_bad_files_and_report(spark, root):
    lin = landing.with_lineage(landing.scan_landing(spark, root), "2026-02-07 00:00:00")
    kept = landing.skip_bad_files(lin)
    assert {r.source_file for r in kept.collect()} == {"raw-events/2026/02/06/23/good.json.gz"}
    rejected = {r.source_file: r.bad_lines for r in landing.rejected_files(lin).collect()}
    assert rejected == {"raw-events/2026/02/06/22/truncated.json.gz": 1,
                        "raw-events/2026/02/06/22/two-on-a-line.json.gz": 1,
                        "raw-events/2026/02/05/01/duplicate-keys.json.gz": 1}


def test_parse_events_paths_and_casts(spark, root):
    lin = landing.skip_bad_files(landing.with_lineage(landing.scan_landing(spark, root), "2026-02-07 00:00:00"))
    parsed = staging.parse_events_with_lineage(lin, "2026-02-07 00:00:00")
    rows = {r.file_row_number: r for r in parsed.collect()}
    first = rows[1]
    assert first.customer_id == "12345"
    assert first.event_at == dt.datetime(2026, 2, 6, 23, 59)
    assert first.tax_amount is None and first.shipping_amount == 0.0
    assert first.processed_at == dt.datetime(2026, 2, 7)
    assert rows[2].event_id is None and rows[2].event_at is None
    assert rows[3].event_at == dt.datetime(2026, 2, 6, 10, 0)
    assert rows[4].event_id is None and rows[4].order_items_array is None
    items = staging.flatten_order_items(staging.typed_items(parsed)).collect()
    assert [(i.product_id, i.quantity) for i in items] == [("p2", 3)]


def test_invalid_utf8_is_replaced(spark, root):
    lin = landing.read_raw_events(spark, root)
    notes = [r[0] for r in lin.select(F.try_variant_get("event_data", "$.gift_note", "string")).collect() if r[0]]
    assert notes == ["caf�"]


def test_match_by_name(spark, root):
    lin = landing.skip_bad_files(landing.with_lineage(landing.scan_landing(spark, root), "2026-02-07 00:00:00"))
    m = {r.file_row_number: r for r in landing.match_by_name(lin, ["event_id", "event_timestamp"]).collect()}
    assert m[1].event_id == "e1"
    assert m[2].event_id is None
    assert m[2].event_timestamp == "1738000000"
    assert m[4].event_id is None


def test_load_new_files_once(spark, root):
    scan = landing.with_lineage(landing.scan_landing(spark, root), "2026-02-07 00:00:00")
    first = landing.load_new_files(None, scan)
    again = landing.load_new_files(first, scan)
    assert again.count() == first.count()
    with_null = first.unionByName(first.limit(1).withColumn("source_file", F.lit(None).cast("string")))
    assert landing.load_new_files(with_null.filter(F.col("source_file").isNull()), scan).count() == scan.count() + 1


def test_listing_and_arrivals(spark, root):
    files = {r.path: r.size_bytes for r in landing.list_landing_files(spark, root).collect()}
    assert len(files) == 4 and all(v > 0 for v in files.values())
    hours = {r.hour: (r.files, r.bytes) for r in landing.landing_arrivals(spark, root, "2026-02-06").collect()}
    assert set(hours) == {22, 23} and hours[22][0] == 2
    assert landing.landing_arrivals(spark, root, "2026-03-01").count() == 0


def test_lineage_numbers_across_splits_of_one_file(spark):
    """An uncompressed file read as several splits is still numbered 1..n in file order."""
    r = tempfile.mkdtemp(prefix="landing-split-")
    path = os.path.join(r, "raw-events/2026/02/06/10/plain.json")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as f:
        for i in range(1, 3001):
            f.write(json.dumps({"event_id": f"e{i}", "n": i}) + "\n")
            if i % 7 == 0:
                f.write("\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        scan = landing.scan_landing(spark, r)
        assert scan.rdd.getNumPartitions() > 3
        lin = landing.with_lineage(scan, "2026-02-07 00:00:00")
        got = [(row.file_row_number, row.n) for row in
               lin.select("file_row_number", F.try_variant_get("event_data", "$.n", "int").alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert sorted(got) == [(i, i) for i in range(1, 3001)]


def test_lines_stay_in_place_when_few_files_are_rejected(spark):
    lines = spark.createDataFrame([("a", 1, "{}"), ("a", 2, None), ("b", 1, "{}"), ("c", 1, "{}"), ("c", 2, "{}")],
                                  "source_file string, file_row_number long, event_data string").localCheckpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rejected = landing.rejected_files(lines).localCheckpoint()
        kept = landing.skip_bad_files(lines, incremental.few_keys(rejected, ["source_file"]))
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, kept.collect())) == [("b", 1, "{}"), ("c", 1, "{}"), ("c", 2, "{}")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
