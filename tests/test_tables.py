"""Publishing tables: full refresh, views, bucketed layouts."""

from __future__ import annotations

import tempfile

from cartwheel.plans import warehouse
from cartwheel.sources.tables import publish


def test_bucketed_tables_join_without_a_shuffle(spark, tables_dir):
    work = tempfile.mkdtemp(prefix="bucketed-")
    facts = warehouse.order_facts(spark, tables_dir)
    items = warehouse.order_item_facts(spark, tables_dir)
    publish(facts, "fct_orders_b", schema="bucket_test", path=f"{work}/f", bucket_by=(8, ["order_id"]))
    publish(items, "fct_items_b", schema="bucket_test", path=f"{work}/i", bucket_by=(8, ["order_id"]))
    joined = spark.table("bucket_test.fct_orders_b").join(spark.table("bucket_test.fct_items_b"), "order_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    assert joined.count() == facts.join(items, "order_id").count()


def test_publish_replaces_content_and_registers_view(spark, tables_dir):
    work = tempfile.mkdtemp(prefix="publish-")
    events = warehouse.staged(spark, tables_dir)
    for _ in range(2):
        publish(events, "stg_events_p", schema="publish_test", path=f"{work}/t")
    publish(spark.table("publish_test.stg_events_p"), "stg_events_view", mode="view")
    assert spark.table("publish_test.stg_events_p").count() == events.count()
    assert spark.table("stg_events_view").schema == events.schema
