"""Jobs that build a model from a table folder and publish it.

Each writes its table (to ``out``, or to a new folder under the shared
checkpoint folder) and returns it read back, so readers see files rather than
a plan to recompute; the session rollup is registered as a view instead, as
it is cheap to derive and read by few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans import snapshots, warehouse
from cartwheel.plans.warehouse import AS_OF
from cartwheel.session import new_work_dir
from cartwheel.sources.tables import publish


def _write(spark: SparkSession, df: DataFrame, name: str, out: str | None,
           partition_by: list[str] | None = None, cluster_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet. With ``partition_by`` the rows are first range-
    partitioned on the partition columns plus ``cluster_by``: each task then writes
    a few neighbouring partitions (few files per partition), while a large
    partition still spreads over several tasks."""
    path = out or f"{new_work_dir(spark, name)}/{name}"
    if partition_by:
        df = df.repartitionByRange(*partition_by, *(cluster_by or []))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def session_view(spark: SparkSession, folder: str, name: str = "int_session_events") -> DataFrame:
    """The session rollup, registered as the view ``name``."""
    publish(warehouse.session_rollup(spark, folder), name, mode="view")
    return spark.table(name)


def order_facts_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _write(spark, warehouse.order_facts(spark, folder), "fct_orders", out)


def customer_dimension_table(spark: SparkSession, folder: str, out: str | None = None,
                             as_of: str = AS_OF) -> DataFrame:
    return _write(spark, warehouse.customer_dimension(spark, folder, as_of), "dim_customers", out)


def orders_wide_table(spark: SparkSession, folder: str, out: str | None = None,
                      as_of: str = AS_OF, by_date: bool = False) -> DataFrame:
    """Wide orders; with ``by_date`` laid out by order date so day-level reads prune files."""
    return _write(spark, warehouse.orders_wide(spark, folder, as_of), "analytics_orders", out,
                  partition_by=["order_date"] if by_date else None, cluster_by=["order_id"])


def order_items_wide_table(spark: SparkSession, folder: str, out: str | None = None,
                           as_of: str = AS_OF, by_date: bool = False) -> DataFrame:
    """Wide order lines; with ``by_date`` laid out by order date."""
    return _write(spark, warehouse.order_items_wide(spark, folder, as_of), "analytics_order_items", out,
                  partition_by=["order_date"] if by_date else None, cluster_by=["order_id", "product_id"])


def customer_summary_table(spark: SparkSession, folder: str, out: str | None = None,
                           as_of: str = AS_OF) -> DataFrame:
    return _write(spark, warehouse.customer_summary(spark, folder, as_of), "analytics_customer_summary", out)


def order_history_table(spark: SparkSession, folder: str, out: str | None = None,
                        as_of: str = AS_OF) -> DataFrame:
    """The next order history after one snapshot run."""
    return _write(spark, snapshots.order_snapshot_run(spark, folder, as_of), "order_history", out)
