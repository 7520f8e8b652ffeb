"""Customer ids of one person, order versions that overlap, and the inventory of raw documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.operators import people
from cartwheel.sources import landing

T = dt.datetime


def test_people_are_linked_through_chains_of_emails(spark):
    # made-up ids and addresses
    rows = [("e", " A@x.example"), ("d", "a@X.example\t"), ("d", "b@x.example"), ("c", "b@x.example"),
            ("c", "b@x.example"), ("a", "  "), ("b", ""), ("f", None), (None, "b@x.example")]
    got = people.resolve_customers(spark.createDataFrame(rows, "customer_id string, customer_email string")).collect()
    assert sorted(map(tuple, got)) == [("a", "a", 1), ("b", "b", 1), ("c", "c", 3), ("d", "c", 3), ("e", "c", 3),
                                       ("f", "f", 1)]


def test_no_people_without_events(spark):
    empty = spark.createDataFrame([], "customer_id string, customer_email string")
    assert people.resolve_customers(empty).collect() == []


def test_fields_of_raw_documents(spark):
    docs = [("f1", 1, '{"a": {"b": [1, "x", 2]}, "A": null, "e": []}'), ("f1", 2, '{"a": {"b": [3.5]}}'),
            ("f2", 1, '{"a": true, "c d": {}}'), ("f2", 2, "null"), ("f2", 3, "[[1]]")]
    raw = spark.createDataFrame(docs, "source_file string, file_row_number bigint, text string").withColumn(
        "event_data", F.parse_json("text"))
    landed = spark.createDataFrame([("f1", 2), ("f2", 1)], "source_file string, s long").select(
        "source_file", F.timestamp_seconds("s").alias("landed_at"))
    got = {(r.path, r.value_type): (r.documents, r.s) for r in landing.payload_fields(raw, landed).withColumn(
        "s", F.unix_seconds("first_landed_at")).collect()}
    assert got == {("a", "object"): (2, 2), ("a.b", "array"): (2, 2), ("a.b[]", "number"): (2, 2),
                   ("a.b[]", "string"): (1, 2), ("A", "null"): (1, 2), ("e", "array"): (1, 2),
                   ("a", "boolean"): (1, 1), ("c d", "object"): (1, 1), ("[]", "array"): (1, 1),
                   ("[][]", "number"): (1, 1)}


def test_report_of_rejected_files(spark):
    rows = [("good", 1, "{}"), ("bad", 1, "1"), ("bad", 2, None), ("bad", 3, "null"), ("bad", 4, None)]
    lineage = spark.createDataFrame(rows, "source_file string, file_row_number bigint, text string").withColumn(
        "event_data", F.parse_json("text"))
    assert [tuple(r) for r in landing.rejected_files(lineage).collect()] == [("bad", 4, 2, 2)]
