"""Replacing dates of a catalogue table."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from cartwheel.sources import dated

D, T = dt.date, dt.datetime


def files(table):
    """The table's data files by date, with the time each was written."""
    out = {}
    for path in table.inputFiles():
        path = unquote(path.removeprefix("file://").removeprefix("file:"))
        out.setdefault(path.split("event_date=")[1].split("/")[0], set()).add((path, os.stat(path).st_mtime_ns))
    return out


@pytest.fixture
def name(spark):
    name = f"dated_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "id string, event_at timestamp_ntz")


def test_only_the_given_dates_change(spark, name):
    table = dated.create_dated(rows(spark, ("a", T(2026, 1, 1, 5)), ("b", T(2026, 1, 2, 5)), ("c", T(2026, 1, 3, 5)),
                                    ("d", None)), name)
    before = files(table)
    new = table.where(dated.on_dates([D(2026, 1, 2)])).select(F.lit("b2").alias("id"), "event_at")
    after = dated.replace_dates(spark, name, new, [D(2026, 1, 2), D(2026, 1, 3), None])
    assert sorted((r.id, r.event_date) for r in after.collect()) == [("a", D(2026, 1, 1)), ("b2", D(2026, 1, 2))]
    now = files(after)
    assert set(now) == {"2026-01-01", "2026-01-02"}
    assert now["2026-01-01"] == before["2026-01-01"] and not now["2026-01-02"] & before["2026-01-02"]


def test_new_columns_and_wrong_dates(spark, name):
    dated.create_dated(rows(spark, ("a", T(2026, 1, 1)), ("b", T(2026, 1, 2))), name)
    new = rows(spark, ("c", T(2026, 1, 2))).withColumn("promo", F.lit("P"))
    got = dated.replace_dates(spark, name, new, [D(2026, 1, 2)])
    assert {r.id: r.promo for r in got.collect()} == {"a": None, "c": "P"}
    with pytest.raises(ValueError, match="2026, 1, 1"):
        dated.replace_dates(spark, name, rows(spark, ("x", T(2026, 1, 1))), [D(2026, 1, 2)])
    got = dated.replace_dates(spark, name, rows(spark, ("y", T(2026, 1, 1))), [D(2026, 1, 1)])
    assert {r.id: r.promo for r in got.collect()} == {"y": None, "c": "P"}
