"""Run the SQL oracles in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb

PLANS_DIR = Path(__file__).resolve().parent.parent / "cartwheel" / "plans"


def data_dir(sf: str) -> str:
    """Folder of one scale of the shop tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def oracle_sql_text(name: str) -> str:
    return (PLANS_DIR / f"{name}.sql").read_text()


def run_duckdb(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4) if isinstance(v, float) else v))
                 for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare_rows(got_cols, got_rows, want_cols, want_rows, rel=1e-9, abs_tol=1e-6,
                 max_report=5) -> list[str]:
    """Differences between two results compared as multisets of rows."""
    problems = []
    if list(got_cols) != list(want_cols):
        problems.append(f"columns differ: {list(got_cols)} vs {list(want_cols)}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want_rows), key=_sort_key)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    for g, w in zip(got, want):
        if not all(_close(a, b, rel, abs_tol) for a, b in zip(g, w)):
            problems.append(f"row differs:\n  got  {g}\n  want {w}")
            if len(problems) >= max_report:
                break
    return problems


def compare_with_sql(df, folder: str, sql: str, **tol) -> list[str]:
    want_cols, want_rows = run_duckdb(folder, sql)
    got = df.collect()
    return compare_rows(df.columns, [tuple(r) for r in got], want_cols, want_rows, **tol)
