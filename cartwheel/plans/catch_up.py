"""Catching the scheduled job up over all days whose landing files were not loaded yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.operators import customers, history, incremental, quality
from cartwheel.plans import pipeline
from cartwheel.schemas import ORDER_FACT_COLUMNS
from cartwheel.sources import landing

LOG = "landing_date date, table_name string, total_rows bigint, new_keys bigint, changed_keys bigint"


def landing_days(spark: SparkSession, root: str) -> list[dt.date]:
    """The days that have landing files, by the date in their path; one value per day reaches the driver."""
    day = F.to_date(F.nullif(F.regexp_extract("path", r"raw-events/(\d{4}/\d{2}/\d{2})/", 1), F.lit("")), "yyyy/MM/dd")
    return [r[0] for r in landing.list_landing_files(spark, root).select(day.alias("day")).where(
        "day IS NOT NULL").distinct().orderBy("day").collect()]


def catch_up(spark: SparkSession, root: str, staged_table: str, dim: DataFrame, order_history: DataFrame, out: str,
             raw: DataFrame | None = None, raw_path: str | None = None) -> DataFrame:
    """Run the job once for every landing day, in order, each with the next midnight as its run time.

    A run appends the day's new files to the raw table (``raw`` at ``raw_path``; by
    default a new one under ``out``), merges them into the catalogue table
    ``staged_table`` and quarantines rows that breach its contract, and writes the next
    customer dimension and order history. Facts, reports and data tests depend on the
    last state only, so they are made once, at the end. The order facts behind the history
    are carried on from day to day: only sessions with new or changed events are computed anew.

    Returns the log, which is also written: per day and table the rows after the run,
    the keys that the table lacked before, and the earlier keys whose rows the run
    replaced, closed or added to. A day whose files were all loaded earlier changes nothing.
    """
    raw_path, log, events, facts = raw_path or f"{out}/raw", [], None, None
    for day in landing_days(spark, root):
        run_time, work = dt.datetime.combine(day + dt.timedelta(days=1), dt.time()), f"{out}/{day}"
        before = raw.count() if raw is not None else 0
        raw = pipeline.load_raw_events(spark, root, raw, run_time, out=raw_path, rejected_out=f"{work}/rejected",
                                       append=raw is not None, day=day).raw
        total = raw.count()
        log.append((day, "raw_events", total, total - before, 0))

        new_rows = raw.filter(F.col("loaded_at") == F.lit(str(run_time)).cast("timestamp_ntz"))
        if total == before:
            new_rows = new_rows.limit(0)
        stage = pipeline.refresh_staged_table(new_rows, staged_table, run_time, quarantine_out=f"{work}/quarantine")
        events = stage.events
        log.append((day, "stg_events", events.count(), stage.new_keys, stage.changed_keys))

        changed = incremental.changed_customers(events, dim).checkpoint()
        known = changed.join(dim.select("customer_id").distinct(), "customer_id", "left_semi").count()
        new = changed.count() - known
        dim = pipeline._read_back(spark, incremental.refresh_customers(events, dim, run_time, run_time),
                                  f"{work}/dim_customers")
        log.append((day, "dim_customers", dim.count(), new, known))

        facts = pipeline._read_back(spark, incremental.refresh_order_facts(events, facts, stage.sessions), f"{work}/fct_orders")
        orders = facts.where("order_id IS NOT NULL").select(*ORDER_FACT_COLUMNS)
        versions = pipeline._read_back(spark, history.snapshot_orders(order_history, orders, run_time),
                                       f"{work}/order_history")
        log.append((day, "order_snapshot", versions.count(), *history.key_changes(order_history, versions, ["order_id"])))
        order_history = versions
    if events is not None:
        models = pipeline.build_models(events, run_time, dim=dim, out=f"{out}/models")
        report = quality.quality_report(events, customers.purchase_history(events), models.orders_wide,
                                        models.customer_summary, run_time)
        report.write.parquet(f"{out}/quality_report")
    return pipeline._read_back(spark, spark.createDataFrame(log, LOG), f"{out}/log")
