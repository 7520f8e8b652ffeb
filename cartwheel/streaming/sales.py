"""Daily sales kept current as staged events stream in.

A day's sales depend on three things besides its fulfilment rows: how many
profile rows each buyer has in the customer dimension (a buyer with two
profiles counts each order twice in the wide orders table), and each session's
first known channel. All three are kept as small append-only logs, one folder
per micro-batch. A batch recomputes only the days it can change: the days of
its own fulfilments, and the days of earlier fulfilments whose buyer gained a
profile or whose session's first channel changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions import money
from cartwheel.operators.reporting import daily_from_channel_counts
from cartwheel.schemas import PROFILE_COLUMNS
from cartwheel.streaming.batches import read_batches, write_batch


def _null_safe(left: DataFrame, right: DataFrame, cols):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def sales_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    spark = batch.sparkSession
    ful_dir, prof_dir, chan_dir, daily_dir = (f"{out}/{n}" for n in ("fulfilments", "profiles", "channels", "daily"))
    fulfilled = batch.filter(F.col("event_type") == "order_fulfilled")
    write_batch(fulfilled.select(
        "session_id", "customer_id", F.to_date("event_at").alias("order_date"),
        (F.col("total_amount") + F.col("tax_amount") + F.col("shipping_amount")).alias("total_order_value")),
        ful_dir, batch_id)
    write_batch(fulfilled.select(*PROFILE_COLUMNS).distinct(), prof_dir, batch_id)
    write_batch(batch.filter(F.col("acquisition_channel").isNotNull()).groupBy("session_id")
                .agg(F.min(F.struct("event_at", "event_id", "acquisition_channel")).alias("best")),
                chan_dir, batch_id)

    ful = read_batches(spark, ful_dir, before=batch_id + 1)
    prof = read_batches(spark, prof_dir, before=batch_id + 1)
    chan = read_batches(spark, chan_dir, before=batch_id + 1)
    ful_now = ful.filter(F.col("batch_id") == batch_id)
    prof_now = prof.filter(F.col("batch_id") == batch_id)
    chan_now = chan.filter(F.col("batch_id") == batch_id)
    prof_old = prof.filter(F.col("batch_id") < batch_id)
    chan_old = chan.filter(F.col("batch_id") < batch_id)

    new_profiles = prof_now.join(prof_old, _null_safe(prof_now, prof_old, PROFILE_COLUMNS), "left_anti")
    changed_customers = new_profiles.select("customer_id").distinct()
    old_best = chan_old.groupBy("session_id").agg(F.min("best").alias("old"))
    changed_sessions = (chan_now.join(old_best, "session_id", "left")
                        .filter(F.col("old").isNull() | (F.col("best") < F.col("old")))
                        .select("session_id").distinct())
    days = (ful_now.select("order_date")
            .unionByName(ful.join(changed_customers, "customer_id", "left_semi").select("order_date"))
            .unionByName(ful.join(changed_sessions, "session_id", "left_semi").select("order_date"))
            .distinct())

    rows = ful.join(days, "order_date", "left_semi")
    weights = (prof.join(rows.select("customer_id").distinct(), "customer_id", "left_semi")
               .select(*PROFILE_COLUMNS).distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("w")))
    channels = (chan.join(rows.select("session_id").distinct(), "session_id", "left_semi")
                .groupBy("session_id").agg(F.min("best").alias("b"))
                .select("session_id", F.col("b.acquisition_channel").alias("acquisition_channel")))
    weighted = (rows.join(weights, "customer_id", "left").join(channels, "session_id", "left")
                .withColumn("w", F.coalesce("w", F.lit(1))))
    per_channel = (weighted.groupBy("order_date", "acquisition_channel")
                   .agg(F.sum("w").alias("n"),
                        F.sum(money("total_order_value") * F.col("w")).alias("s"),
                        F.sum(F.when(F.col("total_order_value").isNotNull(), F.col("w")).otherwise(0)).alias("c")))
    write_batch(daily_from_channel_counts(per_channel), daily_dir, batch_id)


def stream_daily_sales(spark: SparkSession, events_stream: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the live daily sales stream over staged event rows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        sales_batch(batch, batch_id, out)

    writer = events_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_sales_table(spark: SparkSession, out: str) -> DataFrame:
    """Current daily sales: per day, the row of the newest batch that recomputed it."""
    daily = read_batches(spark, f"{out}/daily")
    if daily is None:
        return spark.createDataFrame([], "order_date date, total_revenue double, total_orders bigint, "
                                         "avg_order_value double, top_channel string")
    newest = Window.partitionBy("order_date").orderBy(F.col("batch_id").desc())
    return (daily.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") == 1)
            .select("order_date", "total_revenue", "total_orders", "avg_order_value", "top_channel"))
