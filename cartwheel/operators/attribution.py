"""Revenue credited to the marketing channels of the sessions before an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cartwheel.functions import exact_sum

#: One account that many people share: its sessions say nothing about its other orders.
SHARED_ACCOUNT = "guest"


def channel_attribution(events: DataFrame, sessions: DataFrame, days: int = 30) -> DataFrame:
    """Revenue per order month and channel by first touch, last touch and equal shares.

    A touch is a session of the order's customer with a known channel that began at
    most ``days`` days before the order. The shared account's orders are only
    touched by their own session. Orders without a touch go to channel NULL.

    Sessions are matched within periods of ``days`` days, so a customer with a very
    long history is split over time and never compared as a whole. An order looks
    into its own period and the one before; there are fewer orders than sessions to repeat.
    """
    orders = (events.filter((F.col("event_type") == "order_fulfilled") & F.col("order_id").isNotNull())
              .groupBy("order_id").agg(F.min_by(
                  F.struct("customer_id", "session_id", "event_at", "total_amount"),
                  F.struct("event_at", "event_id", "processed_at")).alias("o"))
              .select("order_id", "o.*"))

    def who(customer: str, session: str) -> F.Column:
        return F.when(F.col(customer) == SHARED_ACCOUNT, F.concat(F.lit("session "), session)).otherwise(
            F.concat(F.lit("customer "), customer))

    def period(at: str) -> F.Column:
        return F.floor(F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")) / days)

    orders = orders.select("order_id", "event_at", F.coalesce("total_amount", F.lit(0.0)).alias("amount"),
                           who("customer_id", "session_id").alias("who"),
                           F.explode(F.array(period("event_at"), period("event_at") - 1)).alias("period"))
    touches = sessions.filter(F.col("acquisition_channel").isNotNull()).select(
        who("customer_id", "session_id").alias("_who"), "acquisition_channel", "session_start", "session_id",
        period("session_start").alias("_period"))
    touched = orders.join(touches, (
        (F.col("who") == F.col("_who")) & (F.col("period") == F.col("_period"))
        & (F.col("session_start") <= F.col("event_at"))
        & (F.col("session_start") >= F.col("event_at") - F.expr(f"INTERVAL {days} DAYS"))), "left")

    # One row per order and channel from here on, so a window holds no more rows than there are channels.
    # A period without a touch leaves a row without a channel, which counts only if the other has none either.
    touch = F.when(F.col("acquisition_channel").isNotNull(), F.struct("session_start", "session_id"))
    of_order = Window.partitionBy("order_id")
    credit = (touched.groupBy("order_id", "event_at", "amount", "acquisition_channel")
              .agg(F.count("acquisition_channel").alias("touches"), F.min(touch).alias("first"), F.max(touch).alias("last"))
              .withColumn("is_first", F.col("first").eqNullSafe(F.min("first").over(of_order)))
              .withColumn("is_last", F.col("last").eqNullSafe(F.max("last").over(of_order)))
              .withColumn("all_touches", F.sum("touches").over(of_order))
              .where("touches > 0 OR all_touches = 0")
              .withColumn("share", F.when(F.col("all_touches") == 0, 1.0).otherwise(F.col("touches") / F.col("all_touches"))))
    return (credit.groupBy(F.trunc("event_at", "month").alias("order_month"), "acquisition_channel")
            .agg(exact_sum(F.when(F.col("is_first"), F.col("amount")).otherwise(0.0)).alias("first_touch_revenue"),
                 exact_sum(F.when(F.col("is_last"), F.col("amount")).otherwise(0.0)).alias("last_touch_revenue"),
                 F.sum((F.col("amount") * F.col("share")).cast("decimal(38,14)")).cast("double")
                 .alias("linear_revenue")))
