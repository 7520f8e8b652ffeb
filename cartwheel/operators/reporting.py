"""Reporting tables: wide orders and lines, customer summary, daily sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from cartwheel.functions import (
    as_timestamp_ntz, calendar_parts, day_diff, exact_avg, exact_sum, full_name, money,
)
from cartwheel.operators.orders import pct_of
from cartwheel.schemas import SUMMARY_COLUMNS


def customer_order_stats(orders: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Per customer id (NULL included): first and last order, order rows, revenue,
    mean revenue, days since the last order and days from first to last."""
    return (orders.groupBy("customer_id")
            .agg(F.min("ordered_at").alias("first_order_date"),
                 F.max("ordered_at").alias("last_order_date"),
                 F.count(F.lit(1)).alias("total_orders"),
                 exact_sum("revenue").alias("total_revenue"),
                 exact_avg("revenue").alias("avg_order_value"))
            .select("customer_id", "first_order_date", "last_order_date", "total_orders",
                    "total_revenue", "avg_order_value",
                    day_diff(as_timestamp_ntz(as_of), "last_order_date").alias("days_since_last_order"),
                    day_diff("last_order_date", "first_order_date").alias("customer_lifetime_days")))


def category_affinity(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer and category over every (order row, item row) pair of an order:
    units, distinct products and revenue."""
    return (orders.select("order_id", "customer_id")
            .join(items.select("order_id", "category", "product_id", "quantity", "line_item_revenue"),
                  "order_id", "inner")
            .groupBy("customer_id", "category")
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.count_distinct("product_id").alias("unique_products"),
                 exact_sum("line_item_revenue").alias("revenue")))


def favorite_category(affinity: DataFrame) -> DataFrame:
    """Each customer's highest-revenue category (NULL revenue last, ties by category
    ascending, NULL category last) with that category's units and products.

    A per-customer aggregate over an ordering key, so hot customers combine map-side.
    """
    rev = F.col("revenue")
    rank_key = F.struct(rev.isNull(), -rev, F.col("category").isNull(), F.col("category"))
    best = F.min_by(F.struct("category", "units", "unique_products"), rank_key)
    return (affinity.groupBy("customer_id").agg(best.alias("best"))
            .select("customer_id",
                    F.col("best.category").alias("favorite_category"),
                    F.col("best.units").alias("total_products_purchased"),
                    F.col("best.unique_products").alias("unique_products_purchased")))


def band(value, high, medium, higher_is_better: bool = True):
    """'High' / 'Medium' / 'Low' from fixed thresholds; NULL scores Low."""
    if higher_is_better:
        return F.when(value >= high, "High").when(value >= medium, "Medium").otherwise("Low")
    return F.when(value <= high, "High").when(value <= medium, "Medium").otherwise("Low")


def rfm_columns(days: str, orders: str, spent: str,
                recency_days=(30, 90), frequency=(10, 5), monetary=(1000, 500)):
    return [
        band(F.col(days), *recency_days, higher_is_better=False).alias("recency_score"),
        band(F.col(orders), *frequency).alias("frequency_score"),
        band(money(spent), *monetary).alias("monetary_score"),
    ]


def rfm_scores(stats: DataFrame, recency_days=(30, 90), frequency=(10, 5),
               monetary=(1000, 500)) -> DataFrame:
    """Recency, frequency and monetary bands per customer from fixed thresholds."""
    return stats.select("customer_id", *rfm_columns("days_since_last_order", "total_orders",
                                                    "total_revenue", recency_days, frequency,
                                                    monetary))


def _dimension_for_join(dim: DataFrame) -> DataFrame:
    return dim.select(
        "customer_id", "customer_email",
        full_name("customer_first_name", "customer_last_name").alias("customer_name"),
        "customer_first_name", "customer_last_name", "customer_country", "customer_segment",
        "customer_activity_status", F.col("total_orders").alias("customer_lifetime_orders"),
        F.col("total_spent").alias("customer_lifetime_value"),
        F.col("last_order_date").alias("_dim_last_order"))


def orders_wide(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Orders with customer profile, lifetime figures, total value, first-order flag
    and calendar parts. Every dimension row of the customer id joins, so a customer
    with several profile rows repeats the order.

    ``is_first_order`` is true only when the customer has exactly one order, and
    ``days_since_previous_order`` is measured from the customer's latest order.
    """
    d = _dimension_for_join(dim)
    j = orders.join(d, "customer_id", "left")
    return j.select(
        "order_id", "ordered_at", "revenue", "tax_amount", "shipping_amount",
        (F.col("revenue") + F.col("tax_amount") + F.col("shipping_amount")).alias("total_order_value"),
        "customer_id", "customer_email", "customer_name", "customer_first_name",
        "customer_last_name", "customer_country", "customer_segment", "customer_activity_status",
        "customer_lifetime_orders", "customer_lifetime_value", "session_id",
        "acquisition_channel", "device_type",
        F.coalesce(F.col("customer_lifetime_orders") == 1, F.lit(False)).alias("is_first_order"),
        day_diff("ordered_at", "_dim_last_order").alias("days_since_previous_order"),
        *calendar_parts("ordered_at", "order"))


def order_items_wide(items: DataFrame, orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Order lines with order, customer and session context, revenue share and
    calendar parts. Items pair with every order row of their id, then with every
    dimension row of the customer id."""
    o = orders.select("order_id", "ordered_at", F.col("revenue").alias("total_order_revenue"),
                      F.col("tax_amount").alias("order_tax"),
                      F.col("shipping_amount").alias("order_shipping"),
                      "customer_id", "session_id", "acquisition_channel", "device_type")
    d = _dimension_for_join(dim)
    j = items.join(o, "order_id", "inner").join(d, "customer_id", "left")
    return j.select(
        "product_id", "product_name", "category", "unit_price", "quantity", "line_item_revenue",
        "order_id", "ordered_at", "total_order_revenue", "order_tax", "order_shipping",
        "customer_id", "customer_email", "customer_name", "customer_country", "customer_segment",
        "customer_activity_status", "session_id", "acquisition_channel", "device_type",
        pct_of("line_item_revenue", "total_order_revenue").alias("pct_of_order_revenue"),
        F.coalesce(F.col("customer_lifetime_orders") == 1, F.lit(False)).alias("is_first_order"),
        *calendar_parts("ordered_at", "order", with_hour=False))


def customer_summary(dim: DataFrame, stats: DataFrame, favorite: DataFrame) -> DataFrame:
    """One row per dimension row with the customer's order statistics, favourite
    category and RFM bands. Missing counts and amounts are 0; missing dates, days
    and category stay NULL."""
    s = stats.select("customer_id", F.col("total_orders").alias("_orders"),
                     F.col("total_revenue").alias("_spent"), F.col("avg_order_value").alias("_avg"),
                     "first_order_date", F.col("last_order_date").alias("_last"),
                     "days_since_last_order", "customer_lifetime_days")
    j = (dim.drop("total_orders", "total_spent", "processed_at")
         .join(s, "customer_id", "left")
         .join(favorite, "customer_id", "left"))
    out = j.select(
        "customer_id", "customer_email",
        full_name("customer_first_name", "customer_last_name").alias("customer_name"),
        "customer_first_name", "customer_last_name", "customer_country",
        F.coalesce("_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce("_spent", F.lit(0.0)).alias("total_spent"),
        F.coalesce("_avg", F.lit(0.0)).alias("avg_order_value"),
        "first_order_date", F.col("_last").alias("last_order_date"), "days_since_last_order",
        "customer_lifetime_days", "customer_segment", "customer_activity_status",
        "favorite_category",
        F.coalesce("total_products_purchased", F.lit(0).cast("bigint")).alias("total_products_purchased"),
        F.coalesce("unique_products_purchased", F.lit(0).cast("bigint")).alias("unique_products_purchased"),
    )
    return out.select(*SUMMARY_COLUMNS[:-3],
                      *rfm_columns("days_since_last_order", "total_orders", "total_spent"))


def _channel_counts(wide_orders: DataFrame, day: dt.date | str | None) -> DataFrame:
    src = wide_orders
    if day is not None:
        src = src.filter(F.col("order_date") == F.lit(str(day)).cast("date"))
    return (src.groupBy("order_date", "acquisition_channel")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(money("total_order_value")).alias("s"),
                 F.count("total_order_value").alias("c")))


def _top_key():
    ch = F.col("acquisition_channel")
    # Most orders first, then names ascending, NULL after every name.
    return F.struct(-F.col("n"), ch.isNull(), ch)


def daily_sales(wide_orders: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Per order day: revenue, order rows, mean non-NULL order value and the channel
    with most orders (NULL is a channel; ties to the first name, NULL last).

    Counts are taken per (day, channel) and rolled up to the day, so the top
    channel needs no second pass over the orders.
    """
    return daily_from_channel_counts(_channel_counts(wide_orders, day))


def daily_from_channel_counts(per_channel: DataFrame) -> DataFrame:
    """Roll (order_date, acquisition_channel, n rows, s = exact value sum, c = non-NULL
    values) up to one daily sales row per day."""
    return (per_channel.groupBy("order_date")
            .agg(F.sum("s").alias("_s"), F.sum("n").cast("bigint").alias("total_orders"),
                 F.sum("c").alias("_c"),
                 F.min_by("acquisition_channel", _top_key()).alias("top_channel"))
            .select("order_date", F.col("_s").cast("double").alias("total_revenue"),
                    "total_orders",
                    F.try_divide(F.col("_s").cast("double"), F.col("_c").cast("double"))
                    .alias("avg_order_value"),
                    "top_channel"))


def top_channel(wide_orders: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """The channel with the most order rows per day, and that count."""
    per_channel = _channel_counts(wide_orders, day)
    best = F.min_by(F.struct("acquisition_channel", "n"), _top_key())
    return (per_channel.groupBy("order_date").agg(best.alias("b"))
            .select("order_date", F.col("b.acquisition_channel").alias("top_channel"),
                    F.col("b.n").alias("orders")))
