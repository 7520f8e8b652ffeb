"""Erasing customers from stored tables."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from cartwheel.operators.incremental import few_keys


class Stored(NamedTuple):
    """A table, and how to tell whose row it is."""
    rows: DataFrame
    customer: Column


def deletion_requests(requests: DataFrame, shared: tuple[str, ...] = ("guest",)) -> DataFrame:
    """The distinct customer ids that ask for deletion, but for accounts that many people share."""
    return requests.where((F.col("route") == "delete_customer") & ~F.col("customer_id").isin(*shared)).select(
        "customer_id").distinct()


def raw_customer(document: str = "event_data") -> Column:
    """The customer id inside a raw document; a number counts as its text."""
    return F.try_variant_get(document, "$.customer.customer_id", "string")


def without_customers(table: Stored, customers: DataFrame) -> DataFrame:
    """All rows that belong to none of ``customers``, repeats included; rows of no customer stay."""
    marked = table.rows.withColumn("_customer", table.customer)
    gone = few_keys(customers.select(F.col("customer_id").alias("_customer")), ["_customer"])
    return marked.join(gone, "_customer", "left_anti").select(*table.rows.columns)


def rows_of_customers(tables: dict[str, Stored], customers: DataFrame) -> DataFrame:
    """The receipt of an erasure: for each customer and table, the rows to remove, 0 where there are none.

    Ids are compared exactly. Rows are counted before they are joined, so a
    customer with very many rows is one row by then.
    """
    names = customers.sparkSession.createDataFrame([(name,) for name in tables], "table_name string")
    counts = [t.rows.select(F.lit(name).alias("table_name"), t.customer.alias("customer_id"))
              .groupBy("table_name", "customer_id").agg(F.count(F.lit(1)).alias("n")) for name, t in tables.items()]
    return (customers.join(F.broadcast(names)).join(reduce(DataFrame.unionAll, counts), ["customer_id", "table_name"], "left")
            .select("customer_id", "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_removed")))
