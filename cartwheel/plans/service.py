"""Bulk answers to the stored API requests of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import serving
from cartwheel.plans import warehouse
from cartwheel.plans.warehouse import AS_OF
from cartwheel.sources.tables import read_table


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_requests")


def lookup_orders(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return serving.lookup_orders(warehouse.orders_wide(spark, folder, as_of),
                                 serving.requests_for(requests(spark, folder), "get_order"))


def lookup_customers(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return serving.lookup_customers(warehouse.customer_summary(spark, folder, as_of),
                                    serving.requests_for(requests(spark, folder), "get_customer"))


def insert_customers(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return serving.insert_customers(warehouse.customer_summary(spark, folder, as_of),
                                    serving.requests_for(requests(spark, folder), "create_customer"))


def update_customers(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return serving.update_customers(warehouse.customer_summary(spark, folder, as_of),
                                    serving.requests_for(requests(spark, folder), "update_customer"))


def delete_customers(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return serving.delete_customers(warehouse.customer_summary(spark, folder, as_of),
                                    serving.requests_for(requests(spark, folder), "delete_customer"))


def serve_api_requests(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return serving.serve_requests(requests(spark, folder), warehouse.orders_wide(spark, folder, as_of),
                                  warehouse.customer_summary(spark, folder, as_of))
