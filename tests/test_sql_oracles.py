"""Each query that has an SQL oracle beside it gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from cartwheel.plans import analysis, checks, maintenance, service, snapshots, warehouse
from tests.oracle import PLANS_DIR, compare_with_sql, data_dir, oracle_sql_text

MODULES = [warehouse, analysis, checks, service, snapshots, maintenance]
NAMES = sorted(p.stem for p in PLANS_DIR.glob("*.sql"))


def plan_for(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def test_every_sql_oracle_has_a_plan():
    for name in NAMES:
        assert callable(plan_for(name))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_oracle(spark, name, scale):
    folder = data_dir(scale)
    df = plan_for(name)(spark, folder)
    problems = compare_with_sql(df, folder, oracle_sql_text(name))
    assert not problems, "\n".join(problems)
