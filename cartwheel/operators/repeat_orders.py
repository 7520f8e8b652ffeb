"""How likely a customer is to order again soon, learnt from how customers behaved earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from cartwheel.operators.customers import fulfilled_events

#: Days that a prediction looks ahead, and that each earlier period to learn from has.
AHEAD = 30
#: Periods before the cut to learn from.
PERIODS = 6
#: Customer id that many people share.
SHARED = "guest"

#: Orders a month, orders in the last 90 days and days since the last order, on scales that level off.
_FEATURES = """SELECT *, ln(1 + 30 * orders / greatest(history_days, 30)) AS monthly, ln(1 + recent_orders) AS recent,
               ln(1 + quiet_days) AS quiet FROM __THIS__"""


def order_habits(events: DataFrame, cuts: list[dt.datetime]) -> DataFrame:
    """One row per customer and cut with a fulfilled order before it: what was known then, and whether an order followed.

    Columns: customer_id, cut, orders (distinct ones before the cut), recent_orders
    (of the last 90 days), quiet_days since the last fulfilment, history_days since
    the shop's first one, and reordered (a fulfilment in the AHEAD days from the cut on).
    """
    orders = fulfilled_events(events).where(F.col("customer_id") != SHARED).select("customer_id", "order_id", "event_at")
    first = orders.agg(F.min("event_at")).first()[0]
    cut, at = F.col("cut"), F.col("event_at")
    before = at < cut
    known = orders.withColumn("cut", F.explode(F.array(*[F.lit(c.isoformat(sep=" ")).cast("timestamp_ntz") for c in cuts])))
    return (known.where(at < cut + F.expr(f"INTERVAL {AHEAD} DAY")).groupBy("customer_id", "cut")
            .agg(F.count_distinct(F.when(before, F.col("order_id"))).alias("orders"),
                 F.count_distinct(F.when(before & (at >= cut - F.expr("INTERVAL 90 DAY")), F.col("order_id"))).alias("recent_orders"),
                 F.max(F.when(before, at)).alias("last"), F.bool_or(~before).alias("reordered"))
            .where("last IS NOT NULL")
            .select("customer_id", "cut", "orders", "recent_orders", F.datediff("cut", "last").alias("quiet_days"),
                    F.datediff("cut", F.lit(first)).alias("history_days"), "reordered"))


def fit_reorders(events: DataFrame, cut: dt.datetime) -> PipelineModel:
    """A logistic regression on the periods before ``cut``; events from the cut on are not looked at.

    Customers with equal habits are counted together, so the model is fitted to
    a table whose size does not follow the number of customers, in a fixed
    order: the same past gives the same model. One imagined customer of each
    outcome keeps the fit defined when there is little or no past.
    """
    past = events.where(F.col("event_at") < F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))
    habits = ["orders", "recent_orders", "quiet_days", "history_days"]
    seen = order_habits(past, [cut - dt.timedelta(days=AHEAD * k) for k in range(1, PERIODS + 1)]).select(
        *habits, F.col("reordered").cast("double").alias("label"))
    imagined = events.sparkSession.createDataFrame([(1, 1, 30, 90, float(k)) for k in (0, 1)], seen.schema)
    counted = seen.union(imagined).groupBy(*habits, "label").agg(F.count(F.lit(1)).cast("double").alias("customers"))
    return Pipeline(stages=[
        SQLTransformer(statement=_FEATURES), VectorAssembler(inputCols=["monthly", "recent", "quiet"], outputCol="habits"),
        LogisticRegression(featuresCol="habits", weightCol="customers", regParam=1e-3)
    ]).fit(counted.orderBy(*habits, "label").coalesce(1))


def reorder_scores(events: DataFrame, cut: dt.datetime, model: PipelineModel) -> DataFrame:
    """customer_id, score (the probability of an order in the AHEAD days from ``cut``) and reordered (whether one came)."""
    return model.transform(order_habits(events, [cut])).select(
        "customer_id", vector_to_array("probability")[1].alias("score"), "reordered")
