"""Analyses built from the stored staging table of a table folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import attribution, demand, insights, orders, repeat_orders, sessions, staging
from cartwheel.plans import warehouse
from cartwheel.plans.warehouse import AS_OF, staged
from cartwheel.session import shared_dir
from cartwheel.sources import landing
from cartwheel.sources.tables import read_table, stored


def true_first_order(spark: SparkSession, folder: str) -> DataFrame:
    return insights.true_first_order(warehouse.order_facts(spark, folder))


def days_since_prior_order(spark: SparkSession, folder: str) -> DataFrame:
    return insights.days_since_prior_order(warehouse.order_facts(spark, folder))


def product_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return insights.product_sales_ranking(warehouse.order_item_facts(spark, folder))


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return insights.basket_pairs(warehouse.order_item_facts(spark, folder))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return insights.monthly_cohort_retention(warehouse.order_facts(spark, folder))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return insights.conversion_funnel(staged(spark, folder))


def funnel_by_channel_device(spark: SparkSession, folder: str) -> DataFrame:
    return insights.funnel_by_channel_device(sessions.session_rollup(staged(spark, folder)))


def cart_abandonment_daily(spark: SparkSession, folder: str) -> DataFrame:
    return insights.cart_abandonment_daily(staged(spark, folder))


def cancelled_after_fulfilment(spark: SparkSession, folder: str) -> DataFrame:
    return insights.cancelled_after_fulfilment(staged(spark, folder))


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return insights.country_revenue(staged(spark, folder))


def hourly_order_heatmap(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return insights.hourly_order_heatmap(warehouse.orders_wide(spark, folder, as_of))


def approx_daily_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_daily_unique_customers(staged(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return insights.approx_order_value_quantiles(warehouse.orders_wide(spark, folder, as_of))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_products_per_week(staging.flatten_order_items(staged(spark, folder)))


def revenue_by_segment_channel_month(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return insights.revenue_by_segment_channel_month(warehouse.orders_wide(spark, folder, as_of))


def first_vs_repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return insights.first_vs_repeat_buyers(
        insights.true_first_order(orders.order_facts(staged(spark, folder))))


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    events = staged(spark, folder)
    return attribution.channel_attribution(events, sessions.session_rollup(events))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    items = staging.flatten_order_items(staged(spark, folder))
    return insights.product_recommendations(items.filter("event_type = 'order_fulfilled'"))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.redelivered_files(read_table(spark, folder, "event_lines"))


def repeat_purchase_scores(spark: SparkSession, folder: str, cut: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Who is likely to order again within 30 days of the cut, beside who did. The fitted model is saved in the shared folder."""
    events = read_table(spark, folder, "staged_events")
    return repeat_orders.reorder_scores(events, cut, _saved(spark, repeat_orders.fit_reorders(events, cut), "reorder-model"))


def demand_forecast(spark: SparkSession, folder: str, cut: dt.date = dt.date(2025, 12, 29)) -> DataFrame:
    """The units of each product forecast for the four weeks from the cut on, beside those ordered. The model is saved as above."""
    weekly = stored(demand.weekly_units(staging.flatten_order_items(staged(spark, folder))), "weekly-units")
    return demand.demand_forecast(weekly, cut, _saved(spark, demand.fit_demand(weekly, cut), "demand-model"))


def _saved(spark: SparkSession, model: PipelineModel, label: str) -> PipelineModel:
    """``model`` read back from where it was saved."""
    path = f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    model.save(path)
    return PipelineModel.load(path)
