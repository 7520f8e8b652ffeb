"""Table maintenance over the stored staging table of a table folder: publishing
and day-level deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import incremental
from cartwheel.plans.warehouse import staged
from cartwheel.session import new_work_dir
from cartwheel.sources.tables import publish


def publish_tables(spark: SparkSession, folder: str, schema: str = "staging",
                   name: str = "stg_events", location: str | None = None) -> DataFrame:
    """Publish the staging table as ``schema.name`` (full refresh, files under
    ``location`` or a new folder in the shared checkpoint folder) and as a view;
    return the published table read back."""
    events = staged(spark, folder)
    target = location or f"{new_work_dir(spark, 'published')}/{name}"
    publish(events, name, schema=schema, mode="table", path=target)
    publish(spark.table(f"{schema}.{name}"), name, mode="view")
    return spark.table(f"{schema}.{name}")


def dedupe_day(spark: SparkSession, folder: str, day: str = "2026-01-15") -> DataFrame:
    return incremental.dedupe_day(staged(spark, folder), day)
