"""Customer dimension: purchase history per profile, segment and activity status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from cartwheel.functions import as_timestamp, as_timestamp_ntz, exact_sum
from cartwheel.schemas import PROFILE_COLUMNS

FULFILLED = "order_fulfilled"


def fulfilled_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type") == FULFILLED)


def purchase_history(events: DataFrame) -> DataFrame:
    """Per distinct profile (id, email, names, country as stored) over fulfilment
    events: distinct non-NULL orders, total spent over all rows, latest order time.

    A changed email or country splits a customer into several rows.
    """
    return (fulfilled_events(events)
            .groupBy(*PROFILE_COLUMNS)
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 exact_sum("total_amount").alias("total_spent"),
                 F.max("event_at").alias("last_order_date")))


def segment_of(total_orders: str = "total_orders", vip_above: int = 10,
               loyal_from: int = 5):
    n = F.col(total_orders)
    return (F.when(n > vip_above, "VIP")
            .when(n.between(loyal_from, vip_above), "Loyal")
            .otherwise("New"))


def customer_segments(history: DataFrame, vip_above: int = 10, loyal_from: int = 5) -> DataFrame:
    """VIP above ``vip_above`` orders, Loyal from ``loyal_from`` up to it inclusive, else New."""
    return history.select(*PROFILE_COLUMNS, "total_orders",
                          segment_of("total_orders", vip_above, loyal_from).alias("customer_segment"))


def activity_cutoff(as_of: dt.datetime | str | None, days: int = 30):
    """Midnight at the start of the day ``days`` before the as-of date."""
    return F.date_sub(F.to_date(as_timestamp_ntz(as_of)), days).cast("timestamp_ntz")


def status_of(as_of, days: int = 30, col: str = "last_order_date"):
    return F.when(F.col(col) >= activity_cutoff(as_of, days), "Active").otherwise("Inactive")


def activity_status(history: DataFrame, as_of: dt.datetime | str | None = None,
                    days: int = 30) -> DataFrame:
    """Active when the last order is at or after the cutoff, else Inactive."""
    return history.select(*PROFILE_COLUMNS, "last_order_date",
                          status_of(as_of, days).alias("customer_activity_status"))


def customer_dimension(events: DataFrame, as_of: dt.datetime | str | None = None,
                       run_time: dt.datetime | str | None = None) -> DataFrame:
    """Full build of the customer dimension: purchase history, segment, activity
    status and the run's audit stamp. Customers without a fulfilment are absent."""
    return (purchase_history(events)
            .select(*PROFILE_COLUMNS, "total_orders", "total_spent", "last_order_date",
                    segment_of().alias("customer_segment"),
                    status_of(as_of).alias("customer_activity_status"),
                    as_timestamp(run_time if run_time is not None else as_of).alias("processed_at")))


def dimension_drift(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Profiles on which an incrementally kept customer dimension differs from a full rebuild.

    drift is ``missing`` or ``extra`` for profiles that only the rebuilt or only the
    kept dimension has, ``figures`` when orders, spend or the last order differ, and
    ``status`` when only the activity status does. Amounts less than half a cent
    apart are equal. Both dimensions hold a profile once.
    """
    figures = {"total_orders": "orders", "total_spent": "spent", "last_order_date": "last_order_date",
               "customer_activity_status": "status"}
    row = F.struct(*[F.col(c).alias(name) for c, name in figures.items()])
    sides = kept.select(*PROFILE_COLUMNS, row.alias("kept")).unionByName(
        rebuilt.select(*PROFILE_COLUMNS, row.alias("rebuilt")), allowMissingColumns=True)
    k, r = (lambda name, side=side: F.col(f"{side}.{name}") for side in ("kept", "rebuilt"))
    same_spent = F.coalesce(F.abs(k("spent") - r("spent")) < 0.005, k("spent").isNull() & r("spent").isNull())
    same_figures = k("orders").eqNullSafe(r("orders")) & same_spent & k("last_order_date").eqNullSafe(r("last_order_date"))
    drift = (F.when(F.col("kept").isNull(), "missing").when(F.col("rebuilt").isNull(), "extra")
             .when(~same_figures, "figures").when(~k("status").eqNullSafe(r("status")), "status"))
    return (sides.groupBy(*PROFILE_COLUMNS).agg(F.max("kept").alias("kept"), F.max("rebuilt").alias("rebuilt"))
            .select(*PROFILE_COLUMNS, drift.alias("drift"),
                    *[side(name).alias(f"{label}_{name}") for name in figures.values()
                      for label, side in (("kept", k), ("rebuilt", r))])
            .where("drift IS NOT NULL"))
