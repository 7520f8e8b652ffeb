"""Data-quality checks and audits over the stored tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.operators import customers, quality
from cartwheel.plans import warehouse
from cartwheel.plans.warehouse import AS_OF, staged
from cartwheel.schemas import REQUIRED_EVENT_COLUMNS


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Required staging columns, plus the purchase-history metrics on fulfilment rows."""
    events = staged(spark, folder)
    fulfilled = F.col("event_type") == "order_fulfilled"
    failed = quality.check_not_null(events, REQUIRED_EVENT_COLUMNS, ["event_id", "event_at"],
                                    conditional={"customer_id": fulfilled, "total_amount": fulfilled})
    return failed.select("event_id", "column_name", "event_at")


def check_unique(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Duplicate keys of the staging table, the customer dimension and wide orders."""
    events = staged(spark, folder)
    parts = [
        ("stg_events", events, "event_id"),
        ("dim_customers", customers.customer_dimension(events, as_of, run_time=as_of), "customer_id"),
        ("analytics_orders", warehouse.orders_wide(spark, folder, as_of), "order_id"),
    ]
    out = None
    for name, df, key in parts:
        dup = quality.check_unique(df.select(key), key).select(
            F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "occurrences")
        out = dup if out is None else out.unionByName(dup)
    return out


def check_event_time(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return quality.check_event_time(staged(spark, folder), as_of)


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_non_negative(staged(spark, folder))


def quality_report(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    events = staged(spark, folder)
    return quality.quality_report(
        events, customers.purchase_history(events), warehouse.orders_wide(spark, folder, as_of),
        warehouse.customer_summary(spark, folder, as_of), as_of)


def audit_row_count(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return quality.audit_row_count(warehouse.customer_dimension(spark, folder, as_of))


def sample_rows(spark: SparkSession, folder: str, as_of: str = AS_OF, n: int = 1) -> DataFrame:
    return quality.sample_rows(warehouse.customer_dimension(spark, folder, as_of), n=n,
                               columns=["customer_id", "customer_email", "total_orders",
                                        "customer_segment"])
