"""Analyses over the shop model: first orders, gaps, cohorts, funnels, baskets,
rankings and approximate counts.

Per-customer sequences are split by day before any window runs, so one very
large customer (the shared guest account) never lands in a single window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from cartwheel.functions import exact_sum

FUNNEL_STEPS = ["product_view", "cart_add", "checkout_start", "order_create", "order_paid",
                "order_fulfilled"]


def first_orders(orders: DataFrame) -> DataFrame:
    """Per non-NULL customer: the order with the earliest time, ties by order id."""
    return (orders.filter(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min_by("order_id", F.struct("ordered_at", "order_id")).alias("_first_order")))


def true_first_order(orders: DataFrame) -> DataFrame:
    """Each order row flagged when its order is the customer's earliest order; all
    rows of that order are flagged, NULL customers never."""
    firsts = first_orders(orders)
    return (orders.join(firsts, "customer_id", "left")
            .select("order_id", "customer_id", "ordered_at", "revenue",
                    F.coalesce(F.col("order_id") == F.col("_first_order"), F.lit(False))
                    .alias("is_true_first_order")))


def days_since_prior_order(orders: DataFrame) -> DataFrame:
    """Days from the customer's previous distinct order to this one (NULL for the first).

    Orders are reduced to their earliest time per customer; the gap only needs
    the previous order's date, so it is found per (customer, day) bucket: within
    a day every order but the first has gap 0, and the first takes the previous
    bucket's day. The window then runs over day buckets, not over orders.
    """
    o = (orders.filter(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
         .groupBy("customer_id", "order_id").agg(F.min("ordered_at").alias("ordered_at"))
         .withColumn("_day", F.to_date("ordered_at")))
    buckets = (o.groupBy("customer_id", "_day")
               .agg(F.min(F.struct("ordered_at", "order_id")).alias("_first")))
    w = Window.partitionBy("customer_id").orderBy("_day")
    buckets = buckets.withColumn("_prev_day", F.lag("_day").over(w))
    j = o.join(buckets, ["customer_id", "_day"], "inner")
    is_first = (F.col("_first.ordered_at") == F.col("ordered_at")) & (F.col("_first.order_id") == F.col("order_id"))
    gap = F.when(is_first, F.datediff("_day", "_prev_day")).otherwise(F.lit(0)).cast("int")
    return j.select("customer_id", "order_id", "ordered_at", gap.alias("days_since_prior_order"))


def product_sales_ranking(items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products per category by revenue (NULL revenue last, ties by id),
    with units and distinct orders. The rank filter lets Spark keep only the
    leading rows per partition before the window shuffle."""
    per_product = (items.groupBy("category", "product_id")
                   .agg(exact_sum("line_item_revenue").alias("revenue"),
                        F.sum("quantity").cast("bigint").alias("units"),
                        F.count_distinct("order_id").alias("orders")))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(),
                                               F.col("product_id").asc_nulls_last())
    return (per_product.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select("category", "rank", "product_id", "revenue", "units", "orders"))


def basket_pairs(items: DataFrame) -> DataFrame:
    """Unordered product pairs (a < b) bought together, with the number of orders
    holding both and that number over all orders with a product.

    Products are made distinct per order before the self-join, so repeated lines
    and repeated fulfilments add no pairs.
    """
    baskets = (items.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
               .select("order_id", "product_id").distinct())
    total = baskets.agg(F.count_distinct("order_id").alias("_orders_with_product"))
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    # The total is a single row, so the broadcast has a fixed size.
    return (pairs.crossJoin(F.broadcast(total))
            .select("product_a", "product_b", "orders",
                    (F.col("orders") / F.col("_orders_with_product")).alias("support")))


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """For each first-order month and each later month offset with activity: the
    cohort customers ordering in that month, the cohort size and their ratio."""
    o = orders.filter(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
    active = o.select("customer_id", F.trunc(F.to_date("ordered_at"), "month").alias("_month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("_month").alias("cohort_month"))
    per = (active.join(cohort, "customer_id")
           .select("cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("month_offset"),
                   "customer_id")
           .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("customers")))
    size = per.filter(F.col("month_offset") == 0).select("cohort_month", F.col("customers").alias("cohort_size"))
    return (per.join(size, "cohort_month")
            .select("cohort_month", "month_offset", "customers", "cohort_size",
                    (F.col("customers") / F.col("cohort_size")).alias("retention")))


def conversion_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Sessions with at least one event of each step's type, and the share of the
    previous step's sessions (NULL for the first step or a zero denominator)."""
    spark = events.sparkSession
    step_table = spark.createDataFrame([(i + 1, s) for i, s in enumerate(steps)],
                                       "step_order int, event_type string")
    counts = (events.filter(F.col("event_type").isin(list(steps)))
              .groupBy("event_type").agg(F.count_distinct("session_id").alias("sessions")))
    per_step = (F.broadcast(step_table).join(counts, "event_type", "left")
                .select("step_order", "event_type", F.coalesce("sessions", F.lit(0)).alias("sessions")))
    previous = per_step.select((F.col("step_order") + 1).alias("step_order"),
                               F.col("sessions").alias("_prev"))
    return (per_step.join(previous, "step_order", "left")
            .select("step_order", "event_type", "sessions",
                    F.try_divide(F.col("sessions").cast("double"),
                                 F.nullif(F.col("_prev"), F.lit(0)).cast("double")).alias("rate")))


def funnel_by_channel_device(sessions: DataFrame) -> DataFrame:
    """Sessions, fulfilled sessions and their ratio per channel and device."""
    return (sessions.groupBy("acquisition_channel", "device_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("_is_order_fulfilled") == 1).alias("fulfilled_sessions"))
            .select("acquisition_channel", "device_type", "sessions", "fulfilled_sessions",
                    (F.col("fulfilled_sessions") / F.col("sessions")).alias("conversion_rate")))


def cart_abandonment_daily(events: DataFrame) -> DataFrame:
    """Per session start day: sessions that added to cart, those of them with an
    abandonment event, and the ratio."""
    per_session = (events.groupBy("session_id")
                   .agg(F.min("event_at").alias("_start"),
                        F.max(F.col("event_type") == "cart_add").alias("_cart"),
                        F.max(F.col("event_type") == "cart_abandon").alias("_abandon"))
                   .filter(F.col("_cart")))
    return (per_session.groupBy(F.to_date("_start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("cart_sessions"),
                 F.count_if(F.col("_abandon")).alias("abandoned_sessions"))
            .select("session_date", "cart_sessions", "abandoned_sessions",
                    (F.col("abandoned_sessions") / F.col("cart_sessions")).alias("abandonment_rate")))


def cancelled_after_fulfilment(events: DataFrame) -> DataFrame:
    """Orders with a cancellation strictly after their earliest fulfilment: that
    fulfilment's time and amount, and the earliest later cancellation."""
    keyed = events.filter(F.col("order_id").isNotNull())
    fulfilled = (keyed.filter(F.col("event_type") == "order_fulfilled")
                 .groupBy("order_id")
                 .agg(F.min_by(F.struct(F.col("event_at").alias("fulfilled_at"),
                                        F.col("total_amount").alias("revenue")),
                               F.struct("event_at", "event_id", "total_amount")).alias("f"))
                 .select("order_id", "f.fulfilled_at", "f.revenue"))
    cancels = keyed.filter(F.col("event_type") == "order_cancelled").select(
        "order_id", F.col("event_at").alias("_cancel_at"))
    return (fulfilled.join(cancels, "order_id")
            .filter(F.col("_cancel_at") > F.col("fulfilled_at"))
            .groupBy("order_id", "fulfilled_at", "revenue")
            .agg(F.min("_cancel_at").alias("cancelled_at"))
            .select("order_id", "fulfilled_at", "cancelled_at", "revenue"))


def country_revenue(events: DataFrame) -> DataFrame:
    """Fulfilment events per country and currency as stored: distinct orders,
    distinct buyers and unconverted revenue."""
    return (events.filter(F.col("event_type") == "order_fulfilled")
            .groupBy("customer_country", "currency")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_id").alias("buyers"),
                 exact_sum("total_amount").alias("revenue")))


def hourly_order_heatmap(wide_orders: DataFrame) -> DataFrame:
    """Order rows and revenue per day of week (0 = Sunday) and hour."""
    return (wide_orders.groupBy("order_day_of_week", "order_hour")
            .agg(F.count(F.lit(1)).alias("orders"), exact_sum("revenue").alias("revenue")))


def approx_daily_unique_customers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers and sessions per event day (HyperLogLog++
    sketches merged across partitions; ``rsd`` is the relative standard error)."""
    return (events.groupBy(F.to_date("event_at").alias("event_date"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"),
                 F.approx_count_distinct("session_id", rsd).alias("sessions")))


def approx_order_value_quantiles(wide_orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of order value per month and channel;
    the rank error is at most 1/``accuracy`` of the group size."""
    q = F.percentile_approx("total_order_value", [0.5, 0.9], accuracy)
    return (wide_orders.filter(F.col("total_order_value").isNotNull())
            .groupBy(F.trunc("order_date", "month").alias("order_month"), "acquisition_channel")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("order_month", "acquisition_channel", "orders",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def top_products_per_week(item_rows: DataFrame, top: int = 10) -> DataFrame:
    """Most listed products per week (weeks start on Monday) from the item lists of
    all events: item rows and units per product, best ``top`` per week.

    Counts are exact per (week, product) — a product catalogue is small next to
    the events, so the aggregate is cheap — and the rank filter keeps only the
    leading rows per partition before the window shuffle.
    """
    per = (item_rows.filter(F.col("product_id").isNotNull())
           .groupBy(F.to_date(F.date_trunc("week", "event_at")).alias("week_start"), "product_id")
           .agg(F.count(F.lit(1)).alias("mentions"), F.sum("quantity").cast("bigint").alias("units")))
    w = Window.partitionBy("week_start").orderBy(F.col("mentions").desc(), F.col("product_id"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
            .select("week_start", "rank", "product_id", "mentions", "units"))


def revenue_by_segment_channel_month(wide_orders: DataFrame) -> DataFrame:
    """Order rows, revenue and total value per segment, channel and month."""
    return (wide_orders.groupBy("customer_segment", "acquisition_channel",
                                F.trunc("order_date", "month").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"), exact_sum("revenue").alias("revenue"),
                 exact_sum("total_order_value").alias("total_value")))


def first_vs_repeat_buyers(flagged: DataFrame) -> DataFrame:
    """Per month: distinct orders and revenue of true first orders against repeats."""
    return (flagged.groupBy(F.trunc(F.to_date("ordered_at"), "month").alias("order_month"),
                            F.when(F.col("is_true_first_order"), "first").otherwise("repeat")
                            .alias("buyer_type"))
            .agg(F.count_distinct("order_id").alias("orders"), exact_sum("revenue").alias("revenue")))


def product_recommendations(items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products per customer that buyers of the customer's products also bought.

    Two products are as similar as the number of customers with both, over the square
    root of the product of their buyer counts. A product's score is its summed
    similarity to all that the customer has bought.
    """
    bought = items.select("customer_id", "product_id").dropna().distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    both = (bought.join(bought.withColumnRenamed("product_id", "other"), "customer_id")
            .filter(F.col("product_id") < F.col("other"))
            .groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("customers")))
    one_way = (both.join(buyers, "product_id")
               .join(buyers.select(F.col("product_id").alias("other"), F.col("buyers").alias("others")), "other")
               .select("product_id", "other", (F.col("customers") / F.sqrt(F.col("buyers") * F.col("others")))
                       .cast("decimal(28,18)").alias("similarity")))
    similar = one_way.union(one_way.select("other", "product_id", "similarity"))
    scores = (bought.join(similar, "product_id")
              .groupBy("customer_id", F.col("other").alias("product_id")).agg(F.sum("similarity").alias("score"))
              .join(bought, ["customer_id", "product_id"], "left_anti"))
    return best_products(scores, top)


def best_products(scores: DataFrame, top: int) -> DataFrame:
    """The ``top`` products per customer by score, numbered from 1.

    A score within 1e-9 of the next higher one ties with it; ties go to the smaller product id.
    """
    customer = Window.partitionBy("customer_id")
    falling = customer.orderBy(F.desc("score"), "product_id")
    lower = F.coalesce(F.lag("score").over(falling) - F.col("score") > F.lit("0.000000001").cast("decimal(10,9)"), F.lit(True))
    levels = scores.withColumn("lower", lower).withColumn("level", F.sum(F.col("lower").cast("int")).over(falling))
    return (levels.withColumn("rank", F.row_number().over(customer.orderBy("level", "product_id"))).filter(F.col("rank") <= top)
            .select("customer_id", "rank", "product_id", F.col("score").cast("double").alias("score")))
