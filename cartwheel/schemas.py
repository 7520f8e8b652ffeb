"""Table schemas of the shop model.

The staging contract is fixed: 19 columns in this order with these types. Raw
documents stay semi-structured (VARIANT) until parsing; downstream tables keep
order items in the typed array form below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Typed order item list: one struct per item with its product and quantity.
ITEM_TYPE = T.StructType([
    T.StructField("product", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ])),
    T.StructField("quantity", T.DoubleType()),
])
ITEMS_TYPE = T.ArrayType(ITEM_TYPE)
ITEMS_DDL = ("array<struct<product:struct<id:string,name:string,category:string,"
             "price:double>,quantity:double>>")

# Columns shared by the parsed and the staged event forms, in contract order.
EVENT_FIELDS = [
    ("event_id", T.StringType()),
    ("session_id", T.StringType()),
    ("event_at", T.TimestampNTZType()),
    ("event_type", T.StringType()),
    ("customer_id", T.StringType()),
    ("customer_email", T.StringType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_country", T.StringType()),
    ("order_id", T.StringType()),
    ("order_status", T.StringType()),
    ("currency", T.StringType()),
    ("total_amount", T.DoubleType()),
    ("tax_amount", T.DoubleType()),
    ("shipping_amount", T.DoubleType()),
    ("acquisition_channel", T.StringType()),
    ("device_type", T.StringType()),
]

# The staging contract of parsed events: items still semi-structured.
PARSED_EVENTS = T.StructType(
    [T.StructField(n, t) for n, t in EVENT_FIELDS]
    + [T.StructField("order_items_array", T.VariantType()),
       T.StructField("processed_at", T.TimestampType())])

# The staged events table: items typed.
STAGED_EVENTS = T.StructType(
    [T.StructField(n, t) for n, t in EVENT_FIELDS]
    + [T.StructField("order_items", ITEMS_TYPE),
       T.StructField("processed_at", T.TimestampType())])

STAGED_COLUMNS = [f.name for f in STAGED_EVENTS.fields]

# Required (NOT NULL) columns of the staging contract.
REQUIRED_EVENT_COLUMNS = ["event_id", "session_id", "event_at", "customer_id"]

# Raw table: one parsed landing line with its lineage.
RAW_EVENTS = T.StructType([
    T.StructField("event_data", T.VariantType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("file_row_number", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

PROFILE_COLUMNS = ["customer_id", "customer_email", "customer_first_name",
                   "customer_last_name", "customer_country"]

ORDER_FACT_COLUMNS = ["order_id", "customer_id", "ordered_at", "revenue", "tax_amount",
                      "shipping_amount", "session_id", "acquisition_channel", "device_type"]

HISTORY_COLUMNS = ORDER_FACT_COLUMNS + ["valid_from", "valid_to"]

SUMMARY_COLUMNS = [
    "customer_id", "customer_email", "customer_name", "customer_first_name",
    "customer_last_name", "customer_country", "total_orders", "total_spent",
    "avg_order_value", "first_order_date", "last_order_date", "days_since_last_order",
    "customer_lifetime_days", "customer_segment", "customer_activity_status",
    "favorite_category", "total_products_purchased", "unique_products_purchased",
    "recency_score", "frequency_score", "monetary_score",
]
