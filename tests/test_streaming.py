"""Streaming jobs give the batch results across triggers, restarts and replays."""

from __future__ import annotations

import gzip
import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from cartwheel.operators import customers, incremental, orders, reporting
from cartwheel.plans.pipeline import hourly_batches
from cartwheel.schemas import RAW_EVENTS
from cartwheel.sources import landing
from cartwheel.sources.tables import read_table
from cartwheel.streaming import customers as customer_stream
from cartwheel.streaming import ingest, sales
from tests.helpers import T, event, staged


def _doc(i):
    # Made-up events for the tests.
    return json.dumps({"event_id": f"e{i}", "session_id": f"s{i % 3}", "event_timestamp": "2026-02-06T10:00:00Z",
                       "event_type": "product_view", "customer": {"customer_id": f"c{i % 2}"}}).encode()


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wb") as f:
        f.write(b"\n".join(lines) + b"\n")


def test_stream_ingest_loads_each_file_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    root, out, ck = f"{work}/landing", f"{work}/raw", f"{work}/ck"
    _write(f"{root}/raw-events/2026/02/06/10/a.json.gz", [_doc(1), b"", _doc(2)])
    _write(f"{root}/raw-events/2026/02/06/10/bad.json.gz", [_doc(3), b"{broken"])
    ingest.stream_ingest(spark, root, out, ck).awaitTermination()
    _write(f"{root}/raw-events/2026/02/06/11/b.json.gz", [_doc(4)])
    ingest.stream_ingest(spark, root, out, ck).awaitTermination()
    # The same file offered again under the same name, later.
    shutil.copy(f"{root}/raw-events/2026/02/06/10/a.json.gz", f"{root}/raw-events/2026/02/06/11/a-copy.json.gz")
    os.utime(f"{root}/raw-events/2026/02/06/10/a.json.gz")
    ingest.stream_ingest(spark, root, out, ck).awaitTermination()
    got = sorted((r.source_file, r.file_row_number) for r in ingest.raw_table(spark, out).collect())
    assert got == [("raw-events/2026/02/06/10/a.json.gz", 1), ("raw-events/2026/02/06/10/a.json.gz", 2),
                   ("raw-events/2026/02/06/11/a-copy.json.gz", 1), ("raw-events/2026/02/06/11/a-copy.json.gz", 2),
                   ("raw-events/2026/02/06/11/b.json.gz", 1)]
    batch = landing.skip_bad_files(landing.with_lineage(landing.scan_landing(spark, root), "2026-02-07"))
    assert sorted((r.source_file, r.file_row_number) for r in batch.collect()) == got


def test_stream_daily_sales_equals_batch(spark, tables_dir):
    events = read_table(spark, tables_dir, "staged_events")
    work = tempfile.mkdtemp(prefix="stream-sales-")
    src, watched = f"{work}/src", f"{work}/watched"
    events.withColumn("_part", F.date_format("processed_at", "yyyy-MM")).write.partitionBy("_part").parquet(src)
    os.makedirs(watched)
    stream = spark.readStream.schema(events.schema).option("maxFileAge", "3650d").parquet(watched)
    months = sorted(os.listdir(src))
    months = [m for m in months if m.startswith("_part=")]
    for i in range(0, len(months), max(1, len(months) // 3)):
        for m in months[i:i + max(1, len(months) // 3)]:
            for f in os.listdir(f"{src}/{m}"):
                if f.endswith(".parquet"):
                    shutil.copy(f"{src}/{m}/{f}", f"{watched}/{m[6:]}-{f}")
        sales.stream_daily_sales(spark, stream, f"{work}/out", f"{work}/ck").awaitTermination()
    live = sorted(tuple(r) for r in sales.daily_sales_table(spark, f"{work}/out").collect())
    dim = customers.customer_dimension(events, "2026-02-07 00:00:00")
    batch = sorted(tuple(r) for r in reporting.daily_sales(reporting.orders_wide(orders.order_facts(events), dim)).collect())
    assert len(live) == len(batch)
    for a, b in zip(live, batch):
        assert a[0] == b[0] and a[2] == b[2] and a[4] == b[4]
        assert (a[1] is None and b[1] is None) or abs(a[1] - b[1]) < 1e-6



def test_customer_stream_equals_an_hourly_loop(spark, monkeypatch):
    """Changed, late and repeated orders over five hours, with a restart and a fold of the log in between."""
    monkeypatch.setattr(customer_stream, "FOLD_EVERY", 2)
    work = tempfile.mkdtemp(prefix="stream-customers-")
    start = "2026-02-05 00:00:00"
    staged(spark, [event("e1", "s", T(2026, 2, 4, 9), "order_fulfilled", "c1", order_id="o1", total=5.0),
            event("e2", "s", T(2026, 2, 4, 8), "order_fulfilled", "c2", order_id="o2", total=7.0)]
           ).write.parquet(f"{work}/staged")
    events = spark.read.parquet(f"{work}/staged")
    customers.customer_dimension(events, start, start).write.parquet(f"{work}/dim")
    hours = [[("e3", "06T00:10", "c1", "o3"), ("e4", "04T07:00", "c3", "o4")],   # c3 is late, so it stays unknown
             [("e3", "06T01:10", "c2", "o3"), ("e0", "01T00:00", "c2", "o9")],   # e3 moves to c2; e0 is too old
             [("e5", "06T00:30", "c4", "o5")],                                   # before the latest order
             [("e6", "06T03:10", "c3", "o6"), ("e6", "06T03:20", "c3", "o7")],   # one event twice
             [("e1", "06T04:10", "c4", "o1"), ("e7", "06T04:20", None, "o8")]]   # no customer: not merged
    rows = [(_order(*e), f"raw-events/2026/02/06/{h:02}/a.json.gz", i) for h, hour in enumerate(hours)
            for i, e in enumerate(hour, 1)]
    raw = spark.createDataFrame(rows, "body string, source_file string, file_row_number bigint").select(
        F.parse_json("body").alias("event_data"), "source_file", "file_row_number",
        F.lit("2026-02-07 00:00:00").cast("timestamp_ntz").alias("loaded_at"))
    os.makedirs(f"{work}/watched")
    stream = spark.readStream.schema(RAW_EVENTS).option("maxFilesPerTrigger", 1).option(
        "maxFileAge", "3650d").parquet(f"{work}/watched")
    dim = spark.read.parquet(f"{work}/dim")
    for h in range(len(hours)):
        hour = raw.where(F.col("source_file").contains(f"/{h:02}/a"))
        hour.coalesce(1).write.parquet(f"{work}/hour-{h}")
        part = next(f for f in os.listdir(f"{work}/hour-{h}") if f.endswith(".parquet"))
        shutil.copy(f"{work}/hour-{h}/{part}", f"{work}/watched/{h}.parquet")
        os.utime(f"{work}/watched/{h}.parquet", (1_700_000_000 + h,) * 2)
        if h in (2, 4):
            customer_stream.stream_customers(spark, stream, f"{work}/staged", f"{work}/dim", f"{work}/out",
                                             f"{work}/ck").awaitTermination()
        run = f"2026-02-06 {h + 1:02}:00:00"
        events = incremental.refresh_events(hourly_batches(hour), events).events.checkpoint()
        dim = incremental.refresh_customers(events, dim, run, run).checkpoint()
        if h in (2, 4):
            got = customer_stream.current_customers(spark, f"{work}/dim", f"{work}/out")
            assert _rows(got) == _rows(dim)
    orders_of = {}
    for r in dim.collect():
        orders_of[r.customer_id] = orders_of.get(r.customer_id, 0) + r.total_orders
    assert orders_of == {"c1": 2, "c2": 2, "c3": 2, "c4": 2}
    customer_stream.update_customers(hour, 4, f"{work}/staged", f"{work}/dim", f"{work}/out")
    again = customer_stream.current_customers(spark, f"{work}/dim", f"{work}/out")
    assert _rows(again) == _rows(dim)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _order(event_id, at, customer, order):
    # Made-up orders for the tests.
    return json.dumps({"event_id": event_id, "session_id": "s", "event_timestamp": f"2026-02-{at}:00Z",
                       "event_type": "order_fulfilled", "customer": {"customer_id": customer},
                       "order": {"order_id": order, "total_amount": 20.0}})
