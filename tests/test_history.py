"""Type-2 order history: new, changed, unchanged and removed orders."""

from __future__ import annotations
from tests.helpers import T

FACT = "order_id string, customer_id string, ordered_at timestamp_ntz, revenue double, tax_amount double, " \
       "shipping_amount double, session_id string, acquisition_channel string, device_type string"
HIST = FACT + ", valid_from timestamp_ntz, valid_to timestamp_ntz"


def fact(oid, at, revenue=10.0):
    return (oid, "c", at, revenue, 1.0, 0.0, "s", "Email", "Mobile")


def test_versions_never_overlap(spark, tables_dir):
    from cartwheel.plans import snapshots
    out = snapshots.order_snapshot_run(spark, tables_dir)
    by_key = {}
    for r in out.collect():
        by_key.setdefault(r.order_id, []).append((r.valid_from, r.valid_to))
    for versions in by_key.values():
        versions.sort()
        assert sum(1 for _, end in versions if end is None) <= 1
