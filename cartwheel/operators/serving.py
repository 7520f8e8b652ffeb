"""Bulk lookups and edits against the reporting tables.

Requests arrive as a DataFrame (one row per HTTP request), so thousands of
lookups become one semi-join instead of one query each. "Not found" is an
absent row. Edits return the next table state; the caller writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cartwheel.operators import reporting


ORDER_LOOKUP_COLUMNS = ["order_id", "customer_id", "order_date", "total_order_value",
                        "acquisition_channel"]
CUSTOMER_LOOKUP_COLUMNS = ["customer_id", "customer_name", "customer_email", "customer_country",
                           "total_orders", "total_spent", "last_order_date", "avg_order_value"]
EDIT_COLUMNS = ["customer_name", "customer_email", "customer_country"]


def requests_for(requests: DataFrame, route: str) -> DataFrame:
    return requests.filter(F.col("route") == route)


def lookup_orders(wide_orders: DataFrame, ids: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows of the wide orders table whose id is requested; each row once however
    often its id is requested."""
    wanted = ids.select(F.col(key).alias("order_id")).filter(F.col("order_id").isNotNull())
    return wide_orders.join(wanted, "order_id", "left_semi").select(*ORDER_LOOKUP_COLUMNS)


def lookup_customers(summary: DataFrame, ids: DataFrame, key: str = "customer_id") -> DataFrame:
    """Summary rows whose customer id is requested, compared exactly."""
    wanted = ids.select(F.col(key).alias("customer_id")).filter(F.col("customer_id").isNotNull())
    return summary.join(wanted, "customer_id", "left_semi").select(*CUSTOMER_LOOKUP_COLUMNS)


def insert_customers(summary: DataFrame, rows: DataFrame) -> DataFrame:
    """Append one row per new customer with id, name, email and country as sent and
    every other column NULL. No duplicate check: an existing id gets another row."""
    new = rows.select("customer_id", *EDIT_COLUMNS)
    return summary.unionByName(new, allowMissingColumns=True).select(*summary.columns)


def latest_change_per_id(changes: DataFrame) -> DataFrame:
    """One change per customer id: the latest requested, then the highest request id."""
    best = F.max_by(F.struct(*EDIT_COLUMNS), F.struct("requested_at", "request_id"))
    return (changes.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(best.alias("c"))
            .select("customer_id", *[F.col(f"c.{c}").alias(f"_new_{c}") for c in EDIT_COLUMNS]))


def update_customers(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite name, email and country of every row of a changed id; first and last
    names and all other columns stay. Unknown ids change nothing."""
    latest = latest_change_per_id(changes).withColumn("_hit", F.lit(True))
    j = summary.join(latest, "customer_id", "left")
    out = [F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
           if c in EDIT_COLUMNS else F.col(c) for c in summary.columns]
    return j.select(*out)


def delete_customers(summary: DataFrame, ids: DataFrame, key: str = "customer_id") -> DataFrame:
    """The summary without every row of a requested id; nothing cascades."""
    gone = ids.select(F.col(key).alias("customer_id")).filter(F.col("customer_id").isNotNull())
    return summary.join(gone, "customer_id", "left_anti")


def _json(cols) -> F.Column:
    return F.to_json(F.struct(*cols))


def serve_requests(requests: DataFrame, wide_orders: DataFrame, summary: DataFrame,
                   daily: DataFrame | None = None) -> DataFrame:
    """Answer a batch of mixed requests in request order: one response per request.

    Columns: request_id, route, requested_at, status (HTTP code) and body (JSON).
    Lookups return one row like a single fetch: an order's first wide row by
    time, a day's sales row, or a customer row as it stands after every earlier
    edit of the batch. Customer edits are replayed per id in (requested_at,
    request_id) order with window functions: a delete hides everything created
    before it, an update rewrites name, email and country of the rows present,
    a create adds a row. Unknown ids and days answer 404, malformed dates 400.

    Tables are narrowed to the requested keys (semi-joins) before any per-key
    aggregate, so the work follows the requests, not the table sizes. Without
    ``daily`` the sales of the requested days are computed from ``wide_orders``.
    """
    req = requests.select("request_id", "route", "requested_at", "order_id", "customer_id",
                          "sale_date", *EDIT_COLUMNS)

    # Orders: the first wide row per requested id.
    asked_orders = req.filter(F.col("route") == "get_order").select("order_id").distinct()
    order_pick = (wide_orders.join(asked_orders, "order_id", "left_semi").groupBy("order_id")
                  .agg(F.min_by(F.struct(*ORDER_LOOKUP_COLUMNS),
                                F.struct("ordered_at", F.col("customer_email").isNull(),
                                         "customer_email", "customer_id")).alias("o")))
    orders = (req.filter(F.col("route") == "get_order")
              .join(order_pick, "order_id", "left")
              .select("request_id", "route", "requested_at",
                      F.when(F.col("o").isNull(), 404).otherwise(200).alias("status"),
                      F.when(F.col("o").isNull(), _json([F.lit("Order not found").alias("detail")]))
                      .otherwise(F.to_json("o")).alias("body")))

    # Sales: parse the day; unparseable text is a client error.
    sales_req = (req.filter(F.col("route") == "get_sales")
                 .withColumn("_day", F.try_to_date("sale_date", "yyyy-MM-dd")))
    if daily is None:
        asked_days = sales_req.select(F.col("_day").alias("order_date")).filter(F.col("order_date").isNotNull())
        daily = reporting.daily_sales(wide_orders.join(asked_days.distinct(), "order_date", "left_semi"))
    sales = (sales_req.join(daily.withColumnRenamed("order_date", "_day"), "_day", "left")
             .select("request_id", "route", "requested_at",
                     F.when(F.col("_day").isNull(), 400)
                     .when(F.col("total_orders").isNull(), 404).otherwise(200).alias("status"),
                     F.when(F.col("_day").isNull(), _json([F.lit("Invalid date").alias("detail")]))
                     .when(F.col("total_orders").isNull(), _json([F.lit("Sales data not found").alias("detail")]))
                     .otherwise(_json([F.col("_day").alias("order_date"), "total_revenue", "total_orders",
                                       "avg_order_value", "top_channel"])).alias("body")))

    customers = _serve_customer_routes(req, summary)
    customer_routes = ["get_customer", "create_customer", "update_customer", "delete_customer"]
    route = F.col("route")
    unanswered = (req.filter(~route.isin(["get_order", "get_sales", *customer_routes]) | route.isNull()
                             | (route.isin(customer_routes) & F.col("customer_id").isNull()))
                  .select("request_id", "route", "requested_at",
                          F.when(route.isin(customer_routes), 422).otherwise(404).alias("status"),
                          F.when(route.isin(customer_routes), _json([F.lit("Customer id required").alias("detail")]))
                          .otherwise(_json([F.lit("Not Found").alias("detail")])).alias("body")))
    return orders.unionByName(sales).unionByName(customers).unionByName(unanswered)


def _serve_customer_routes(req: DataFrame, summary: DataFrame) -> DataFrame:
    routes = ["get_customer", "create_customer", "update_customer", "delete_customer"]
    timeline = req.filter(F.col("route").isin(routes) & F.col("customer_id").isNotNull())
    # The row a plain fetch would return for an id before any edit.
    base = (summary.join(timeline.select("customer_id").distinct(), "customer_id", "left_semi")
            .groupBy("customer_id")
            .agg(F.min_by(F.struct(*CUSTOMER_LOOKUP_COLUMNS),
                          F.struct(F.col("customer_email").isNull(), "customer_email",
                                   F.col("customer_country").isNull(), "customer_country",
                                   F.col("customer_name").isNull(), "customer_name")).alias("base")))
    t = _edit_state(timeline.join(base, "customer_id", "left"))
    is_del = F.col("route") == "delete_customer"
    base_seen = F.col("base").isNotNull() & F.col("_last_del").isNull()
    new_seen = F.col("_first_new").isNotNull()
    # Values of the visible row: base row if it survives, else the epoch's first create;
    # the latest earlier update overrides name, email and country when it came after it.
    upd_applies = F.col("_upd").isNotNull() & (base_seen | (F.col("_upd.seq") > F.col("_first_new.seq")))

    def edited(c):
        own = F.when(base_seen, F.col(f"base.{c}")).otherwise(F.col(f"_first_new.{c}"))
        return F.when(upd_applies, F.col(f"_upd.{c}")).otherwise(own).alias(c)

    def stat(c):
        return F.when(base_seen, F.col(f"base.{c}")).alias(c)

    found = base_seen | new_seen
    row = F.to_json(F.struct(F.col("customer_id"), edited("customer_name"), edited("customer_email"),
                             edited("customer_country"), stat("total_orders"), stat("total_spent"),
                             stat("last_order_date"), stat("avg_order_value")))
    echo = F.to_json(F.struct("customer_id", *EDIT_COLUMNS))
    deleted = F.to_json(F.struct("customer_id", F.lit("").alias("customer_name"),
                                 F.lit("").alias("customer_email"), F.lit("").alias("customer_country")))
    status = (F.when(F.col("route") == "get_customer", F.when(found, 200).otherwise(404))
              .otherwise(200))
    body = (F.when(F.col("route") == "get_customer",
                   F.when(found, row).otherwise(_json([F.lit("Customer not found").alias("detail")])))
            .when(is_del, deleted).otherwise(echo))
    return t.select("request_id", "route", "requested_at", status.alias("status"), body.alias("body"))


def _edit_state(t: DataFrame) -> DataFrame:
    """For each request, the edits of its customer id made before it: ``_last_del``
    (the last delete), ``_upd`` (the last update with its values) and
    ``_first_new`` (the first create since the last delete, with its values).

    Prefix state is found in two levels so that one busy id is not ordered in a
    single task: windows run per (id, request hour), and a window over one summary
    row per hour carries in what earlier hours left behind.
    """
    seq = F.struct("requested_at", "request_id")
    is_del = F.col("route") == "delete_customer"
    is_upd = F.col("route") == "update_customer"
    is_new = F.col("route") == "create_customer"
    edit = F.struct(seq.alias("seq"), *EDIT_COLUMNS)
    t = t.withColumn("_seq", seq).withColumn("_bucket", F.date_trunc("hour", "requested_at"))

    local = Window.partitionBy("customer_id", "_bucket").orderBy("requested_at", "request_id")
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    t = (t.withColumn("_l_del", F.max(F.when(is_del, F.col("_seq"))).over(before))
         .withColumn("_l_upd", F.max(F.when(is_upd, edit)).over(before))
         .withColumn("_l_new_any", F.min(F.when(is_new, edit)).over(before))
         .withColumn("_l_epoch", F.sum(F.when(is_del, 1).otherwise(0)).over(
             local.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_l_epochs", F.max("_l_epoch").over(Window.partitionBy("customer_id", "_bucket"))))
    epoch = Window.partitionBy("customer_id", "_bucket", "_l_epoch").orderBy("requested_at", "request_id")
    t = t.withColumn("_l_new_epoch", F.min(F.when(is_new, edit)).over(
        epoch.rowsBetween(Window.unboundedPreceding, -1)))

    hours = (t.groupBy("customer_id", "_bucket")
             .agg(F.max(F.when(is_del, F.col("_seq"))).alias("_b_del"),
                  F.max(F.when(is_upd, edit)).alias("_b_upd"),
                  F.min(F.when(is_new & (F.col("_l_epoch") == F.col("_l_epochs")), edit)).alias("_b_new"),
                  (F.max("_l_epochs") > 0).alias("_b_has_del")))
    across = Window.partitionBy("customer_id").orderBy("_bucket")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    hours = (hours.withColumn("_c_del", F.max("_b_del").over(earlier))
             .withColumn("_c_upd", F.max("_b_upd").over(earlier))
             .withColumn("_epoch", F.sum(F.when(F.col("_b_has_del"), 1).otherwise(0)).over(
                 across.rowsBetween(Window.unboundedPreceding, 0))))
    hours = hours.withColumn("_first_in_epoch", F.min("_b_new").over(
        Window.partitionBy("customer_id", "_epoch").orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, 0)))
    hours = hours.withColumn("_c_new", F.lag("_first_in_epoch").over(across))

    t = t.join(hours.select("customer_id", "_bucket", "_c_del", "_c_upd", "_c_new"),
               ["customer_id", "_bucket"], "left")
    return (t.withColumn("_last_del", F.coalesce("_l_del", "_c_del"))
            .withColumn("_upd", F.coalesce("_l_upd", "_c_upd"))
            .withColumn("_first_new", F.when(F.col("_l_del").isNotNull(), F.col("_l_new_epoch"))
                        .otherwise(F.coalesce("_c_new", "_l_new_any"))))
