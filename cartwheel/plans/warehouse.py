"""Warehouse models built from the stored staging table of a table folder.

Each function takes a session and the folder holding the shop tables
(``staged_events.parquet`` and friends) and returns the model as a DataFrame.
``as_of`` replaces the wall clock: it is the reporting date the stored tables
were built for, the midnight after their last events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import customers, orders, reporting, sessions, staging
from cartwheel.sources.tables import read_table

AS_OF = "2026-02-07 00:00:00"


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "staged_events")


def session_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_rollup(staged(spark, folder))


def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    return customers.purchase_history(staged(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_segments(purchase_history(spark, folder))


def activity_status(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return customers.activity_status(purchase_history(spark, folder), as_of)


def customer_dimension(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return customers.customer_dimension(staged(spark, folder), as_of, run_time=as_of)


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_facts(staged(spark, folder))


def flatten_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return staging.flatten_order_items(staged(spark, folder))


def order_item_facts(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_item_facts(flatten_order_items(spark, folder))


def calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    return orders.calendar_columns(order_facts(spark, folder))


def revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return orders.revenue_share(order_item_facts(spark, folder), order_facts(spark, folder))


def customer_order_stats(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return reporting.customer_order_stats(order_facts(spark, folder), as_of)


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.category_affinity(order_facts(spark, folder), order_item_facts(spark, folder))


def favorite_category(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.favorite_category(category_affinity(spark, folder))


def rfm_scores(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return reporting.rfm_scores(customer_order_stats(spark, folder, as_of))


def orders_wide(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    events = staged(spark, folder)
    return reporting.orders_wide(orders.order_facts(events),
                                 customers.customer_dimension(events, as_of, run_time=as_of))


def order_items_wide(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    events = staged(spark, folder)
    items = orders.order_item_facts(staging.flatten_order_items(events))
    return reporting.order_items_wide(items, orders.order_facts(events),
                                      customers.customer_dimension(events, as_of, run_time=as_of))


def customer_summary(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    events = staged(spark, folder)
    facts = orders.order_facts(events)
    items = orders.order_item_facts(staging.flatten_order_items(events))
    return reporting.customer_summary(
        customers.customer_dimension(events, as_of, run_time=as_of),
        reporting.customer_order_stats(facts, as_of),
        reporting.favorite_category(reporting.category_affinity(facts, items)))


def daily_sales(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return reporting.daily_sales(orders_wide(spark, folder, as_of))


def top_channel(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return reporting.top_channel(orders_wide(spark, folder, as_of))
