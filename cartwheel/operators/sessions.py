"""Session rollup: one row per producer-assigned session id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cartwheel.functions.columns import seconds_between

# Columns taken from the first row of the session where they are known.
FIRST_KNOWN = ["customer_id", "customer_country", "acquisition_channel", "device_type",
               "order_id", "total_amount"]


def first_known(col: str) -> Column:
    """Value of ``col`` on the earliest row (by event time, then event id) where it is
    not NULL. Equal-ranked copies are resolved by the smallest value, so the
    result does not depend on row order."""
    v = F.col(col)
    return F.min(F.when(v.isNotNull(), F.struct("event_at", "event_id", v.alias("value")))).getField("value").alias(col)


def _whole_second(col: str) -> Column:
    """A wall-clock time without its fraction, never read in the session's time zone."""
    return F.timestamp_add("MICROSECOND", -(F.date_format(col, "SSSSSS").cast("int")), F.col(col))


def session_rollup(events: DataFrame) -> DataFrame:
    """Per session: time span, distinct events, fulfilment flag (0/1) and first
    known customer, country, channel, device, order and amount.

    Duration counts whole-second boundaries crossed: both ends are truncated to
    the second before subtracting, so 00.9 to 01.1 is one second.

    Distinct events are counted beside the other columns, on the ids alone, and
    joined to them by session. So the wide rows are combined per session before
    they are shuffled, once, and even a very large session is spread by event id
    while its events are counted.
    """
    # NULL is a session of its own; as plain values, both sides keep their layout in the join
    session = ["_session", "_unnamed"]
    events = events.withColumns({"_session": F.coalesce("session_id", F.lit("")), "_unnamed": F.col("session_id").isNull()})
    counted = (events.select(*session, "event_id").distinct()
               .groupBy(*session).agg(F.count("event_id").alias("total_events")))
    return (events
            .groupBy(*session)
            .agg(F.min("event_at").alias("session_start"),
                 F.max("event_at").alias("session_end"),
                 F.max(F.when(F.col("event_type") == "order_fulfilled", 1).otherwise(0))
                 .cast("int").alias("_is_order_fulfilled"),
                 *[first_known(c) for c in FIRST_KNOWN])
            .join(counted, session, "left")
            .select(F.when(~F.col("_unnamed"), F.col("_session")).alias("session_id"), "session_start", "session_end",
                    seconds_between(_whole_second("session_start"), _whole_second("session_end"))
                    .alias("session_duration_seconds"),
                    "total_events", "_is_order_fulfilled", *FIRST_KNOWN))
