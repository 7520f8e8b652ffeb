"""Order history maintenance over the stored history of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import history as hist
from cartwheel.plans import warehouse
from cartwheel.plans.warehouse import AS_OF
from cartwheel.sources.tables import read_table


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_history")


def snapshot_orders(spark: SparkSession, folder: str) -> DataFrame:
    source = hist.latest_per_key(warehouse.order_facts(spark, folder))
    return hist.snapshot_scd2(order_history(spark, folder), source)


def invalidate_deleted_orders(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    source = hist.latest_per_key(warehouse.order_facts(spark, folder))
    return hist.invalidate_deleted(order_history(spark, folder), source, as_of)


def order_snapshot_run(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return hist.snapshot_orders(order_history(spark, folder), warehouse.order_facts(spark, folder), as_of)
