"""Bulk lookups and edits, and the in-order request server."""

from __future__ import annotations

import datetime as dt
import json

from cartwheel.operators import serving
from cartwheel.schemas import SUMMARY_COLUMNS

REQ = ("request_id bigint, route string, requested_at timestamp, order_id string, customer_id string, "
       "sale_date string, customer_name string, customer_email string, customer_country string")
UTC = dt.timezone.utc


def at(minute):
    return dt.datetime(2026, 2, 6, 0, minute, tzinfo=UTC)


def summary(spark):
    schema = ", ".join(f"{c} {'bigint' if c in ('total_orders', 'total_products_purchased', 'unique_products_purchased') else 'double' if c in ('total_spent', 'avg_order_value') else 'timestamp_ntz' if c.endswith('_date') else 'int' if c.startswith('days') or c.endswith('days') else 'string'}" for c in SUMMARY_COLUMNS)
    base = {c: None for c in SUMMARY_COLUMNS}
    rows = []
    for cid, email, country in [("c1", "a@example.com", "US"), ("c1", "b@example.com", "US"), ("c2", "c@example.com", "DE")]:
        r = dict(base, customer_id=cid, customer_email=email, customer_name="Ann Lee", customer_first_name="Ann",
                 customer_last_name="Lee", customer_country=country, total_orders=2, total_spent=20.0)
        rows.append(tuple(r[c] for c in SUMMARY_COLUMNS))
    return spark.createDataFrame(rows, schema)


def requests(spark, rows):
    return spark.createDataFrame(rows, REQ)


def test_edits(spark):
    s = summary(spark)
    reqs = requests(spark, [
        (1, "create_customer", at(1), None, "c1", None, " New Name ", "n@example.com", "FR"),
        (2, "update_customer", at(2), None, "c1", None, "First", "f@example.com", "GB"),
        (3, "update_customer", at(3), None, "c1", None, "Second", "s@example.com", "IE"),
        (4, "update_customer", at(4), None, "zz", None, "Nobody", "z@example.com", "US"),
        (5, "delete_customer", at(5), None, "c2", None, None, None, None),
    ])
    inserted = serving.insert_customers(s, serving.requests_for(reqs, "create_customer"))
    assert inserted.count() == 4
    new = [r for r in inserted.collect() if r.customer_name == " New Name "]
    assert len(new) == 1 and new[0].total_orders is None
    updated = serving.update_customers(s, serving.requests_for(reqs, "update_customer")).collect()
    c1 = [r for r in updated if r.customer_id == "c1"]
    assert {(r.customer_name, r.customer_email, r.customer_country, r.customer_first_name) for r in c1} == \
        {("Second", "s@example.com", "IE", "Ann")}
    assert len(updated) == 3
    left = serving.delete_customers(s, serving.requests_for(reqs, "delete_customer"))
    assert sorted(r.customer_id for r in left.collect()) == ["c1", "c1"]


def test_lookups(spark):
    s = summary(spark)
    reqs = requests(spark, [(1, "get_customer", at(1), None, "c1", None, None, None, None),
                            (2, "get_customer", at(2), None, "c1", None, None, None, None),
                            (3, "get_customer", at(3), None, "123", None, None, None, None)])
    got = serving.lookup_customers(s, serving.requests_for(reqs, "get_customer")).collect()
    assert sorted(r.customer_email for r in got) == ["a@example.com", "b@example.com"]


def test_requests_are_answered_in_order(spark):
    s = summary(spark)
    reqs = requests(spark, [
        (1, "get_customer", at(1), None, "c2", None, None, None, None),
        (2, "update_customer", at(2), None, "c2", None, "Up Dated", "u@example.com", "NL"),
        (3, "get_customer", at(3), None, "c2", None, None, None, None),
        (4, "delete_customer", at(4), None, "c2", None, None, None, None),
        (5, "get_customer", at(5), None, "c2", None, None, None, None),
        (6, "create_customer", at(6), None, "c2", None, "Re Born", "r@example.com", "SE"),
        (7, "get_customer", at(7), None, "c2", None, None, None, None),
        (8, "get_sales", at(8), None, None, "2026-02-30", None, None, None),
        (9, "get_order", at(9), "nope", None, None, None, None, None),
    ])
    wide = spark.createDataFrame([], "order_id string, customer_id string, order_date date, "
                                     "total_order_value double, acquisition_channel string, ordered_at timestamp_ntz, "
                                     "customer_email string")
    daily = spark.createDataFrame([], "order_date date, total_revenue double, total_orders bigint, "
                                      "avg_order_value double, top_channel string")
    out = {r.request_id: r for r in serving.serve_requests(reqs, wide, s, daily).collect()}
    assert len(out) == 9
    assert json.loads(out[1].body)["customer_email"] == "c@example.com"
    assert json.loads(out[3].body)["customer_email"] == "u@example.com"
    assert json.loads(out[3].body)["total_orders"] == 2
    assert out[5].status == 404
    body7 = json.loads(out[7].body)
    assert out[7].status == 200 and body7["customer_name"] == "Re Born" and body7.get("total_orders") is None
    assert out[8].status == 400 and out[9].status == 404


def test_edit_replay_matches_a_sequential_replay(spark):
    """A busy id spread over many hours, checked against a plain in-order replay."""
    import random
    rnd = random.Random(11)
    routes = ["get_customer"] * 3 + ["create_customer", "update_customer", "delete_customer"]
    rows = []
    for i in range(600):
        cid = "busy" if rnd.random() < 0.6 else rnd.choice(["a", "b"])
        rows.append((i, rnd.choice(routes), dt.datetime(2026, 2, 6, tzinfo=UTC) + dt.timedelta(minutes=rnd.randint(0, 1800)),
                     None, cid, None, f"name{i}", f"mail{i}@example.com", "US"))
    empty = summary(spark).limit(0)
    out = {r.request_id: r for r in serving.serve_requests(
        requests(spark, rows), spark.createDataFrame([], "order_id string, customer_id string, order_date date, "
                                                         "total_order_value double, acquisition_channel string, "
                                                         "ordered_at timestamp_ntz, customer_email string"),
        empty).collect()}
    state: dict[str, list[dict]] = {}
    for rid, route, _, _, cid, _, name, mail, country in sorted(rows, key=lambda r: (r[2], r[0])):
        live = state.setdefault(cid, [])
        if route == "create_customer":
            live.append({"customer_name": name, "customer_email": mail, "customer_country": country})
        elif route == "update_customer":
            for row in live:
                row.update(customer_name=name, customer_email=mail, customer_country=country)
        elif route == "delete_customer":
            live.clear()
        else:
            got = out[rid]
            if live:
                body = json.loads(got.body)
                assert got.status == 200 and body["customer_name"] == live[0]["customer_name"]
                assert body["customer_email"] == live[0]["customer_email"]
            else:
                assert got.status == 404
