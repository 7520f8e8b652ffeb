"""Staging: raw event documents to typed event rows, and item lists to rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from cartwheel.functions import as_timestamp
from cartwheel.schemas import ITEMS_DDL, STAGED_COLUMNS

# JSON paths of the staging contract, case-sensitive, in output order.
EVENT_PATHS = [
    ("event_id", "$.event_id", "string"),
    ("session_id", "$.session_id", "string"),
    ("event_at", "$.event_timestamp", "timestamp_ntz"),
    ("event_type", "$.event_type", "string"),
    ("customer_id", "$.customer.customer_id", "string"),
    ("customer_email", "$.customer.email", "string"),
    ("customer_first_name", "$.customer.first_name", "string"),
    ("customer_last_name", "$.customer.last_name", "string"),
    ("customer_country", "$.customer.country", "string"),
    ("order_id", "$.order.order_id", "string"),
    ("order_status", "$.order.status", "string"),
    ("currency", "$.order.currency", "string"),
    ("total_amount", "$.order.total_amount", "double"),
    ("tax_amount", "$.order.tax", "double"),
    ("shipping_amount", "$.order.shipping", "double"),
    ("acquisition_channel", "$.session.channel", "string"),
    ("device_type", "$.session.device", "string"),
]
ITEMS_PATH = "$.order.items"


def parse_events(raw: DataFrame, run_time: dt.datetime | str | None = None,
                 column: str = "event_data", strict: bool = False) -> DataFrame:
    """Type raw documents into the 19-column staging form.

    Missing paths, JSON null and values that do not cast give NULL: strings take
    JSON numbers as their text, event times keep the written wall clock and drop
    any zone suffix, epoch numbers and unreadable times give NULL. With
    ``strict`` a value that does not cast fails the job instead. The item list
    stays semi-structured. ``processed_at`` is the run time. Extra raw columns
    (lineage) are not carried; use :func:`parse_events_with_lineage` for that.
    """
    return raw.select(*_parsed_columns(F.col(column), run_time, strict))


def parse_events_with_lineage(raw: DataFrame, run_time: dt.datetime | str | None = None,
                              strict: bool = False) -> DataFrame:
    """:func:`parse_events` plus the raw table's lineage columns."""
    return raw.select(*_parsed_columns(F.col("event_data"), run_time, strict),
                      "source_file", "file_row_number", "loaded_at")


def _parsed_columns(doc: Column, run_time, strict: bool = False) -> list[Column]:
    get = F.variant_get if strict else F.try_variant_get
    cols = [get(doc, path, typ).alias(name) for name, path, typ in EVENT_PATHS]
    items = F.try_variant_get(doc, ITEMS_PATH, "variant")
    cols.append(F.when(~F.is_variant_null(items), items).alias("order_items_array"))
    cols.append(as_timestamp(run_time).alias("processed_at"))
    return cols


def typed_items(parsed: DataFrame) -> DataFrame:
    """Parsed events with the item list in the typed staging form (``order_items``).

    Items that are not an array of objects give NULL; item fields that are
    missing or do not cast give NULL fields.
    """
    items = F.try_variant_get(F.col("order_items_array"), "$", ITEMS_DDL).alias("order_items")
    rest = [c for c in parsed.columns if c not in ("order_items_array",) and c not in STAGED_COLUMNS]
    return parsed.select(*[items if c == "order_items" else F.col(c) for c in STAGED_COLUMNS], *rest)


def flatten_order_items(events: DataFrame) -> DataFrame:
    """One row per element of each event's typed item list, for every event type.

    NULL or empty lists give no row; repeated events give repeated item rows.
    Quantity is rounded half away from zero to a whole number.
    """
    item = F.col("item")
    return (events
            .select("event_id", "order_id", "customer_id", "event_at", "event_type",
                    F.explode("order_items").alias("item"))
            .select("event_id", "order_id", "customer_id", "event_at", "event_type",
                    item["product"]["id"].alias("product_id"),
                    item["product"]["name"].alias("product_name"),
                    item["product"]["category"].alias("category"),
                    item["product"]["price"].alias("unit_price"),
                    F.round(item["quantity"].cast("decimal(38,6)"), 0).cast("bigint").alias("quantity")))
