"""Data-quality checks and audits.

A check returns the violating rows (or offending keys), so an empty result is
a pass. Row checks run as one filter or one aggregate over their table, never
as one job per column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from cartwheel.functions import as_timestamp_ntz


def check_not_null(df: DataFrame, columns: Sequence[str], keys: Sequence[str],
                   conditional: dict[str, Column] | None = None) -> DataFrame:
    """One row per input row and failing column: the row's ``keys`` and ``column_name``.

    ``conditional`` maps further columns to the rows they apply to (a boolean
    column); a column listed twice is reported once per row.
    """
    checks: dict[str, Column | None] = {c: None for c in columns}
    for c, cond in (conditional or {}).items():
        if c not in checks:
            checks[c] = cond
    failed = [F.when(F.col(c).isNull() & (F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))),
                     F.lit(c)) for c, cond in checks.items()]
    return (df.select(*keys, F.filter(F.array(*failed), lambda x: x.isNotNull()).alias("_failed"))
            .select(*keys, F.explode("_failed").alias("column_name")))


def check_unique(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Non-NULL key values seen more than once, with ``occurrences``."""
    keys = [key] if isinstance(key, str) else list(key)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (df.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def event_time_reason(col: str, as_of, lower_bound) -> Column:
    t = F.col(col)
    return (F.when(t.isNull(), "null")
            .when(t > as_timestamp_ntz(as_of), "future")
            .when(t < as_timestamp_ntz(lower_bound), "too_old"))


def check_event_time(df: DataFrame, as_of: dt.datetime | str | None = None,
                     lower_bound: dt.datetime | str = "2025-01-01 00:00:00",
                     col: str = "event_at", key: str = "event_id") -> DataFrame:
    """Rows whose time is NULL, after ``as_of`` or before ``lower_bound`` (both bounds
    pass), with the reason. A warning-level check."""
    reason = event_time_reason(col, as_of, lower_bound)
    return (df.select(key, col, reason.alias("reason")).filter(F.col("reason").isNotNull()))


AMOUNT_COLUMNS = ["total_amount", "tax_amount", "shipping_amount"]


def negative_any(columns: Sequence[str] = AMOUNT_COLUMNS) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.col(c) < 0, F.lit(False))
    return cond


def check_non_negative(df: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS,
                       keys: Sequence[str] = ("event_id", "order_id")) -> DataFrame:
    """Rows where any amount is below zero; zero and NULL pass."""
    return df.filter(negative_any(columns)).select(*keys, *columns)


def check_contract(df: DataFrame, contract: T.StructType, required: Sequence[str],
                   unique: str | None) -> DataFrame:
    """Breaches of a table contract, one row per breached rule with its failures.

    Rules: ``schema`` (failures = columns whose name, position or type differ,
    plus missing or extra columns), ``not_null:<column>`` (rows) and
    ``unique:<column>`` (values seen more than once). Rules without failures
    give no row. The row rules run as one aggregate over the table.
    """
    spark = df.sparkSession
    want = [(f.name, f.dataType.simpleString()) for f in contract.fields]
    have = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    schema_failures = sum(1 for i in range(max(len(want), len(have)))
                          if i >= len(want) or i >= len(have) or want[i] != have[i])
    rows = spark.createDataFrame([("schema", schema_failures)], "rule string, failures bigint")
    present = [c for c in required if c in df.columns]
    aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in present]
    if aggs:
        counts = df.agg(*aggs)
        rows = rows.unionByName(counts.select(F.explode(F.array(*[
            F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(f"`not_null:{c}`").alias("failures"))
            for c in present])).alias("r")).select("r.rule", "r.failures"))
    if unique and unique in df.columns:
        dup = check_unique(df, unique).agg(F.count(F.lit(1)).alias("failures"))
        rows = rows.unionByName(dup.select(F.lit(f"unique:{unique}").alias("rule"), "failures"))
    return rows.filter(F.col("failures") > 0)


def source_freshness(raw: DataFrame, as_of: dt.datetime | str | None = None,
                     warn_after_seconds: int = 3600, error_after_seconds: int = 86400,
                     col: str = "loaded_at") -> DataFrame:
    """Age of the latest load: 'error' over a day, 'warn' over an hour, else 'pass'; a
    fraction of a second over counts. An empty table gives NULLs and 'error'."""
    latest = F.max(F.col(col).cast("timestamp_ntz"))
    age = F.timestamp_diff("MICROSECOND", F.col("latest_loaded_at"), as_timestamp_ntz(as_of))
    return (raw.agg(latest.alias("latest_loaded_at"))
            .withColumn("age_micros", age)
            .select("latest_loaded_at", F.expr("age_micros div 1000000").cast("bigint").alias("age_seconds"),
                    F.when(F.col("age_micros").isNull() | (F.col("age_micros") > error_after_seconds * 1_000_000), "error")
                    .when(F.col("age_micros") > warn_after_seconds * 1_000_000, "warn")
                    .otherwise("pass").alias("status")))


def distinct_event_types(raw: DataFrame, col: str = "event_data") -> DataFrame:
    """Distinct text values at ``$.event_type`` of raw documents (NULL included)."""
    return raw.select(F.try_variant_get(F.col(col), "$.event_type", "string").alias("event_type")).distinct()


def audit_row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def sample_rows(df: DataFrame, key: str = "customer_id", n: int = 1,
                tie_breakers: Sequence[str] = ("customer_email",),
                columns: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` rows with the smallest key (byte order), ties by ``tie_breakers``;
    repeatable because the order is total on distinct rows."""
    order = [F.col(key).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    out = df.orderBy(*order).limit(n)
    return out.select(*columns) if columns else out


def report_row(table: str, check: str, failures: Column, severity: str) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                    failures.cast("bigint").alias("failures"), F.lit(severity).alias("severity"))


def _report(df: DataFrame, checks: list[Column]) -> DataFrame:
    return df.select(F.explode(F.array(*checks)).alias("r")).select("r.*")


def quality_report(events: DataFrame, history: DataFrame, wide_orders: DataFrame,
                   summary: DataFrame, as_of: dt.datetime | str | None = None,
                   lower_bound: dt.datetime | str = "2025-01-01 00:00:00") -> DataFrame:
    """The twelve data tests of the model in one table: table, check, failures,
    severity ('error' or 'warn') and status ('pass', 'warn' or 'fail').

    Row checks are counted in one aggregate per table; uniqueness counts keys
    seen twice or more.
    """
    def n_dup(df: DataFrame, key: str) -> DataFrame:
        return check_unique(df, key).agg(F.count(F.lit(1)).alias("n"))

    stg = events.agg(
        F.count_if(F.col("event_at").isNull()).alias("a"),
        F.count_if(event_time_reason("event_at", as_of, lower_bound).isNotNull()).alias("b"),
        F.count_if(negative_any()).alias("c"))
    stg = _report(stg, [report_row("stg_events", "not_null:event_at", F.col("a"), "error"),
                        report_row("stg_events", "event_at_is_valid", F.col("b"), "warn"),
                        report_row("stg_events", "non_negative_amounts", F.col("c"), "error")])
    hist = history.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in
                         ("customer_id", "total_orders", "total_spent", "last_order_date")])
    hist = _report(hist, [report_row("int_customer_purchase_history", f"not_null:{c}", F.col(c), "error")
                          for c in ("customer_id", "total_orders", "total_spent", "last_order_date")])
    parts = [
        stg,
        _report(n_dup(history, "customer_id"),
                [report_row("int_customer_purchase_history", "unique:customer_id", F.col("n"), "error")]),
        hist,
        _report(n_dup(wide_orders, "order_id"),
                [report_row("analytics_orders", "unique:order_id", F.col("n"), "error")]),
        _report(wide_orders.agg(F.count_if(F.col("order_id").isNull()).alias("n")),
                [report_row("analytics_orders", "not_null:order_id", F.col("n"), "error")]),
        _report(n_dup(summary, "customer_id"),
                [report_row("analytics_customer_summary", "unique:customer_id", F.col("n"), "error")]),
        _report(summary.agg(F.count_if(F.col("customer_id").isNull()).alias("n")),
                [report_row("analytics_customer_summary", "not_null:customer_id", F.col("n"), "error")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", "failures", "severity",
                      F.when(F.col("failures") == 0, "pass")
                      .when(F.col("severity") == "warn", "warn").otherwise("fail").alias("status"))
