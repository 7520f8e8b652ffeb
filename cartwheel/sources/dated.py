"""Catalogue tables laid out by date, in which a job replaces only the dates it touches.

A table's partitions are known to the catalogue. Replacing some dates leaves the
files of all others as they are, and a date that ends up without rows is dropped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cartwheel.sources.tables import _check_ident, stored

DATE = "event_date"


def create_dated(rows: DataFrame, name: str, time: str = "event_at") -> DataFrame:
    """Write ``rows`` as a new table ``name`` with a partition for each date of ``time``; an existing one is an error.

    Rows without a time share a partition of their own.
    """
    _laid_out(rows, time).write.partitionBy(DATE).format("parquet").saveAsTable(_check_ident(name))
    return rows.sparkSession.table(name)


def dates_of(rows: DataFrame, time: str = "event_at") -> list[dt.date | None]:
    """The distinct dates of ``rows``, in order; None stands for rows without a time."""
    return [r[0] for r in rows.select(F.to_date(time).alias("d")).distinct().orderBy("d").collect()]


def held_dates(spark: SparkSession, name: str) -> set[dt.date | None]:
    """The dates that table ``name`` has partitions for, from the catalogue alone."""
    days = (row[0].partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {_check_ident(name)}").collect())
    return {None if day in ("null", "__HIVE_DEFAULT_PARTITION__") else dt.date.fromisoformat(day) for day in days}


def on_dates(dates: Iterable[dt.date | None], col: Column | str = DATE) -> Column:
    """Whether ``col`` is one of ``dates``; on a partition column, Spark reads these partitions only."""
    chosen, col = list(dates), F.col(col) if isinstance(col, str) else col
    known = col.isin([d for d in chosen if d is not None])
    return known | col.isNull() if None in chosen else known


def replace_dates(spark: SparkSession, name: str, rows: DataFrame, dates: Iterable[dt.date | None],
                  time: str = "event_at") -> DataFrame:
    """Let ``rows`` be all that table ``name`` holds on ``dates``; returns the table.

    Rows of other dates are an error. New columns are added to the table, NULL on
    its old rows; columns that only the table has are NULL on the new rows. ``rows`` may be read from the
    table itself: they are stored before anything is replaced. The latest date is written last, so that
    a refresh that fails half-way still finds the old latest time and can be run again.
    """
    table, dates = spark.table(_check_ident(name)), set(dates)
    rows = stored(rows.drop(DATE), "replaced-dates")
    filled = dates_of(rows, time)
    if not dates.issuperset(filled):
        raise ValueError(f"rows of dates that are not replaced: {sorted(set(filled) - dates, key=str)}")
    added = [f for f in rows.schema.fields if f.name not in table.columns]
    if added:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in added)})")
    for part in (filled[:-1], filled[-1:]):
        if part:
            new = _laid_out(rows.where(on_dates(part, F.to_date(time))), time)
            absent = {f.name: F.lit(None).cast(f.dataType) for f in spark.table(name).schema.fields if f.name not in new.columns}
            with _only_written_partitions(spark):
                new.withColumns(absent).select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    for day in held_dates(spark, name) & dates.difference(filled):
        spark.sql(f"ALTER TABLE {name} DROP PARTITION ({DATE} = {f'DATE {day.isoformat()!r}' if day else 'NULL'})")
    return spark.table(name)


@contextmanager
def _only_written_partitions(spark: SparkSession) -> Iterator[None]:
    """An overwrite inside replaces the partitions that receive rows, not the whole table."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _laid_out(rows: DataFrame, time: str) -> DataFrame:
    """``rows`` with their date, last, and dealt out so that a date has few files and a large one several.

    The rows of a session repeat its customer, so they take far less room when they are moved side by side.
    The random number splits large dates; with a plain column, Spark would leave the first sort out.
    """
    beside = [c for c in ("session_id",) if c in rows.columns]
    return rows.drop(DATE).withColumn(DATE, F.to_date(time)).sortWithinPartitions(DATE, *beside).repartitionByRange(
        DATE, F.rand(0))
