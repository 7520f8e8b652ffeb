"""Customer ids that belong to one person, and one profile for each person."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cartwheel.functions import exact_sum, latest_known, trimmed
from cartwheel.functions.graph import components
from cartwheel.operators.customers import fulfilled_events
from cartwheel.schemas import PROFILE_COLUMNS


def resolve_customers(events: DataFrame) -> DataFrame:
    """Every customer id with its person: the smallest id reachable through shared emails.

    Emails are compared in lower case without surrounding white space; NULL and
    empty ones link nothing. Each id is linked with the smallest id of its email,
    not with every other one, so a much used email adds no more links than ids.
    """
    known = (events.select("customer_id", trimmed(F.lower("customer_email")).alias("email"))
             .filter(F.col("customer_id").isNotNull()).distinct())
    first = known.filter(F.col("email").isNotNull()).groupBy("email").agg(F.min("customer_id").alias("a"))
    roots = components(known.join(first, "email").select("a", F.col("customer_id").alias("b")))
    people = (known.select("customer_id").distinct()
              .join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left")
              .select("customer_id", F.coalesce("root", "customer_id").alias("person_id")))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "ids")


def golden_customers(events: DataFrame, people: DataFrame) -> DataFrame:
    """One profile per person with lifetime orders and spend, buyers or not.

    ``people`` is what ``resolve_customers`` finds in the same events. Email, names
    and country are the latest ones that are not blank, each on its own. An order
    counts once, with the amount of its earliest fulfilment; a missing amount is 0.
    Events are first reduced to one row per event or order, so an account that very
    many people share is spread over many tasks.
    """
    owned = events.join(people, "customer_id")
    details = [c for c in PROFILE_COLUMNS if c != "customer_id"]
    clean = {c: trimmed(F.lower(c) if c == "customer_email" else c) for c in details}
    profiles = (owned.groupBy("person_id", "ids", "event_at", "event_id")
                .agg(*[F.min(value).alias(c) for c, value in clean.items()])
                .groupBy("person_id", "ids").agg(*[latest_known(c) for c in details]))
    first = F.min(F.struct("event_at", "event_id", F.coalesce("total_amount", F.lit(0.0)).alias("amount")))
    spent = F.when(F.col("order_id").isNotNull(), F.col("first.amount"))
    orders = (fulfilled_events(owned).groupBy("person_id", "order_id").agg(first.alias("first"), F.max("event_at").alias("last"))
              .groupBy("person_id").agg(F.count("order_id").alias("total_orders"), exact_sum(spent).alias("total_spent"),
                                        F.max("last").alias("last_order_date")))
    return profiles.join(orders, "person_id", "left").select(
        "person_id", "ids", *details, F.coalesce("total_orders", F.lit(0)).alias("total_orders"),
        F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"), "last_order_date")
