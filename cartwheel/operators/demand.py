"""Forecast of the units of each product that the next weeks' orders will ask for."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

#: Weeks that a forecast looks ahead.
AHEAD = 4
#: Earlier dates to learn from, each AHEAD weeks before the next.
PERIODS = 8
#: Weeks over which a product's level is averaged.
SPANS = (4, 13, 26)


def weekly_units(items: DataFrame) -> DataFrame:
    """product_id, week_start (a Monday) and the units fulfilled in that week; ``items`` are flattened order items."""
    return (items.where("event_type = 'order_fulfilled' AND product_id IS NOT NULL")
            .groupBy("product_id", F.trunc(F.to_date("event_at"), "week").alias("week_start"))
            .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units")))


def demand_levels(weekly: DataFrame, cuts: list[dt.date]) -> DataFrame:
    """One row per product and cut (a Monday) with sales before it: the product's weekly level over each
    of SPANS until then, and ``ahead``, its weekly units over the AHEAD weeks from the cut on."""
    age = F.datediff("cut", "week_start") / 7
    mean = {f"level_{n}": F.sum(F.when(age.between(1, n), F.col("units")).otherwise(0)) / n for n in SPANS}
    return (weekly.withColumn("cut", F.explode(F.array(*[F.lit(c) for c in cuts])))
            .groupBy("product_id", "cut")
            .agg(*[level.alias(name) for name, level in mean.items()], F.bool_or(age >= 1).alias("sold"),
                 (F.sum(F.when(age.between(1 - AHEAD, 0), F.col("units")).otherwise(0)) / AHEAD).alias("ahead"))
            .where("sold").drop("sold"))


def fit_demand(weekly: DataFrame, cut: dt.date) -> PipelineModel:
    """A ridge regression of coming weekly units on past levels, learnt before ``cut``; later weeks are not looked at.

    Two imagined products, one that sells nothing and one that sells steadily, keep
    the fit defined when there is little or no past.
    """
    levels = [f"level_{n}" for n in SPANS]
    past = demand_levels(weekly.where(F.col("week_start") < F.lit(cut)),
                         [cut - dt.timedelta(weeks=AHEAD * k) for k in range(1, PERIODS + 1)]).select(*levels, "ahead")
    imagined = weekly.sparkSession.createDataFrame([(float(k),) * (len(SPANS) + 1) for k in (0, 1)], past.schema)
    return Pipeline(stages=[
        VectorAssembler(inputCols=levels, outputCol="levels"),
        LinearRegression(featuresCol="levels", labelCol="ahead", regParam=0.1, solver="normal"),
    ]).fit(past.union(imagined))


def demand_forecast(weekly: DataFrame, cut: dt.date, model: PipelineModel) -> DataFrame:
    """product_id, week_start, forecast and units (what was then ordered) for the AHEAD weeks from ``cut`` on.

    Forecasts are rounded to thousandths, so that they do not depend on the order in which rows were added up.
    """
    weeks = F.explode(F.array(*[F.lit(cut + dt.timedelta(weeks=k)) for k in range(AHEAD)]))
    forecast = F.round(F.greatest("prediction", F.lit(0.0)), 3)
    return (model.transform(demand_levels(weekly, [cut]))
            .select("product_id", weeks.alias("week_start"), forecast.alias("forecast"))
            .join(weekly, ["product_id", "week_start"], "left")
            .select("product_id", "week_start", "forecast", F.coalesce("units", F.lit(0)).alias("units")))
