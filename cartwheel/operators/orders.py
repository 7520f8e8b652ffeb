"""Order facts, item facts, calendar parts, line revenue shares and the steps of every order."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cartwheel.functions.columns import calendar_parts, latest_known, money, rounded_pct
from cartwheel.operators.customers import fulfilled_events
from cartwheel.operators.sessions import session_rollup


def order_facts(events: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
    """One row per fulfilment event (repeats and second fulfilments kept).

    Channel and device come from the session's first known values, not from the
    event. ``sessions`` defaults to the rollup of ``events``; only the three
    columns needed are computed.
    """
    if sessions is None:
        sessions = session_rollup(events)
    sess = sessions.select("session_id", "acquisition_channel", "device_type")
    facts = fulfilled_events(events).select(
        "order_id", "customer_id", F.col("event_at").alias("ordered_at"),
        F.col("total_amount").alias("revenue"), "tax_amount", "shipping_amount", "session_id")
    return (facts.join(sess, "session_id", "left")
            .select("order_id", "customer_id", "ordered_at", "revenue", "tax_amount",
                    "shipping_amount", "session_id", "acquisition_channel", "device_type"))


def order_item_facts(items: DataFrame) -> DataFrame:
    """Item rows of fulfilment events with line revenue = unit price x quantity."""
    return (items.filter(F.col("event_type") == "order_fulfilled")
            .select("order_id", "product_id", "product_name", "category", "unit_price", "quantity",
                    (F.col("unit_price") * F.col("quantity")).alias("line_item_revenue")))


def calendar_columns(orders: DataFrame) -> DataFrame:
    """Calendar parts of each order time, Sunday = 0, no time-zone shift."""
    return orders.select("order_id", "ordered_at", *calendar_parts("ordered_at", "order"))


def pct_of(part: str, whole: str):
    """``part / whole * 100`` rounded half-up to 2 decimals on exact decimals;
    NULL when the whole is 0 or NULL."""
    return rounded_pct(money(part), money(whole))


def revenue_share(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item row paired with every order row of the same id, with the line's
    share of the order's revenue (not its total value)."""
    return (items.join(orders.select("order_id", "revenue"), "order_id", "inner")
            .select("order_id", "product_id", "line_item_revenue", "revenue",
                    pct_of("line_item_revenue", "revenue").alias("pct_of_order_revenue")))


#: The step of an order that each event type records, later steps first.
ORDER_STEPS = {"order_cancelled": "cancelled", "order_fulfilled": "fulfilled", "order_paid": "paid", "order_create": "created"}


def order_tracking(events: DataFrame) -> DataFrame:
    """Where every order stands: one row per order id, with the first time of each step it took.

    The status is the furthest step taken, whatever the times say, since some event
    times carry a local offset; an order that is only created, or known from other
    events alone, is pending. Customer and amount are the latest known ones.
    """
    of_event = events.where("order_id IS NOT NULL").groupBy("order_id", "event_at", "event_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("total_amount").alias("total_amount"),
        *[F.bool_or(F.col("event_type") == kind).alias(step) for kind, step in ORDER_STEPS.items()])
    status = F.coalesce(*[F.when(F.col(f"{step}_at").isNotNull(), step) for step in ORDER_STEPS.values() if step != "created"],
                        F.lit("pending"))
    return of_event.groupBy("order_id").agg(
        latest_known("customer_id"), latest_known("total_amount"),
        *[F.min(F.when(F.col(step), F.col("event_at"))).alias(f"{step}_at") for step in ORDER_STEPS.values()]).select(
        "order_id", "customer_id", status.alias("status"), "created_at", "paid_at", "fulfilled_at", "cancelled_at", "total_amount")
