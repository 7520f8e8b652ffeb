"""Plan shape: no Python evaluation, and no cartesian product beyond one-row sides."""

from __future__ import annotations

import pytest

from cartwheel.plans import analysis, checks, service, snapshots, warehouse

PLANS = [(m, n) for m in (warehouse, analysis, checks, service, snapshots)
         for n in dir(m) if not n.startswith("_") and callable(getattr(m, n))
         and getattr(getattr(m, n), "__module__", "") == m.__name__ and n not in ("staged", "requests", "order_history")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", PLANS, ids=[f"{m.__name__.rsplit('.', 1)[1]}.{n}" for m, n in PLANS])
def test_plan_stays_in_the_jvm(spark, tables_dir, module, name):
    text = plan_text(getattr(module, name)(spark, tables_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text
    assert "CartesianProduct" not in text


def test_staged_scan_prunes_columns(spark, tables_dir):
    text = warehouse.purchase_history(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "order_items" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,order_fulfilled)]" in text
