"""Incremental maintenance of the staged events and the customer dimension.

Each function takes the previous state and returns the next one; ``None`` as
state means a first run. Nothing is updated in place: the caller writes the
returned DataFrame to a new location (or date partitions), which keeps every
step idempotent and safe to retry after a lost executor.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, functions as F

from cartwheel.functions import as_timestamp_ntz
from cartwheel.operators import customers, orders, staging
from cartwheel.schemas import REQUIRED_EVENT_COLUMNS, STAGED_COLUMNS

EPOCH = dt.datetime(1970, 1, 1)
LINEAGE_ORDER = ["loaded_at", "source_file", "file_row_number"]
# Key sets up to this many rows (tens of MB of ids) are broadcast to anti-joins against a
# large state.
MAX_BROADCAST_KEYS = 1_000_000


def _ntz(value: dt.datetime) -> F.Column:
    return as_timestamp_ntz(value)


def high_water(staged: DataFrame | None, col: str = "event_at") -> dt.datetime | None:
    """Latest value of ``col`` in the state (1970-01-01 when empty); ``None`` on a first run.
    One aggregate; only the single value reaches the driver."""
    if staged is None:
        return None
    value = staged.agg(F.max(col)).first()[0]
    return value if value is not None else EPOCH


def lookback_filter(batch: DataFrame, staged: DataFrame | None, days: int = 3,
                    col: str = "event_at") -> DataFrame:
    """Batch rows strictly later than the state's latest event time minus ``days``
    (time of day kept). No filter on a first run; NULL times never pass."""
    top = high_water(staged, col)
    if top is None:
        return batch
    cutoff = top - dt.timedelta(days=days)
    return batch.filter(F.col(col) > _ntz(cutoff))


def contract_ok(required: Sequence[str] = REQUIRED_EVENT_COLUMNS) -> F.Column:
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return ok


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the last by ``order`` (NULLs lose; among rows equal on
    ``order`` the greatest row wins, so the choice is repeatable).

    An aggregate, not a window: copies of one key combine map-side before the
    shuffle, so a key with very many copies never sorts them all in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = F.max(F.struct(*order, *[c for c in rest if c not in order])).alias("_row")
    return (df.groupBy(*keys).agg(picked)
            .select(*[F.col(k) if k in keys else F.col(f"_row.{k}").alias(k) for k in df.columns]))


def few_keys(source: DataFrame, keys: Sequence[str], check_size: bool = True) -> DataFrame:
    """The distinct ``keys`` of ``source``; with ``check_size`` they are counted, and broadcast when few."""
    side = source.select(*keys).distinct()
    if check_size and side.count() <= MAX_BROADCAST_KEYS:
        return F.broadcast(side)
    return side


def matched(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key occurs in ``source``."""
    return target.join(few_keys(source, keys), list(keys), "left_semi")


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
           check_size: bool = False) -> DataFrame:
    """Matched target rows (all copies of a key) are replaced by the source rows, new
    keys inserted, everything else kept. Applying the same source twice gives the
    same result. With ``check_size`` the source keys are counted and broadcast
    when small, so the large target is not shuffled."""
    if target is None:
        return source
    kept = target.join(few_keys(source, keys, check_size), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def append_new_columns(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert that adds the source's new columns (NULL on old rows) and keeps
    target-only columns: a source row takes them from its matched target rows
    (once per matched row), NULL when unmatched."""
    target_only = [c for c in target.columns if c not in source.columns and c not in keys]
    new_cols = [c for c in source.columns if c not in target.columns]
    kept = target.join(source.select(*keys).distinct(), list(keys), "left_anti")
    matched = source.join(target.select(*keys, *target_only), list(keys), "left")
    columns = target.columns + new_cols
    return kept.unionByName(matched, allowMissingColumns=True).select(*columns)


class Refresh(NamedTuple):
    """Next staged state, plus the batch rows held back for breaching the contract."""
    events: DataFrame
    quarantined: DataFrame


def merge_events(staged: DataFrame | None, changes: DataFrame, check_size: bool = False) -> DataFrame:
    """Merge ``changes`` (one row per event id) into the state by event id. Columns that
    only one side has are kept: new ones are NULL on stored rows, and a replaced
    row hands on its values of columns that the changes lack."""
    if staged is None or set(staged.columns) == set(changes.columns):
        return upsert(staged, changes, ["event_id"], check_size)
    return append_new_columns(staged, changes, ["event_id"])


def staged_batch(raw: DataFrame, run_time: dt.datetime | str | None) -> DataFrame:
    """Parse raw rows into typed staging rows, keeping their lineage columns."""
    return staging.typed_items(staging.parse_events_with_lineage(raw, run_time))


def event_changes(batch: DataFrame, staged: DataFrame | None, days: int = 3) -> DataFrame:
    """The rows of a parsed batch with lineage that a refresh merges: those that keep
    the contract and pass the lookback, one per event id (the last by load time,
    file and row). Staging columns come first, then any others of the batch, but
    for its lineage and working columns, whose names start with an underscore."""
    passed = lookback_filter(batch.filter(contract_ok()), staged, days)
    added = [c for c in batch.columns if c not in (*STAGED_COLUMNS, *LINEAGE_ORDER) and not c.startswith("_")]
    return latest_per_key(passed, ["event_id"], LINEAGE_ORDER).select(*STAGED_COLUMNS, *added)


def refresh_events(batch: DataFrame, staged: DataFrame | None, days: int = 3) -> Refresh:
    """One incremental staging step over a parsed batch with lineage.

    Rows with a NULL event id, session id, event time or customer id are
    quarantined; :func:`event_changes` are merged into the state by event id.
    """
    return Refresh(merge_events(staged, event_changes(batch, staged, days)), batch.filter(~contract_ok()))


def changed_customers(events: DataFrame, dim: DataFrame | None) -> DataFrame:
    """Distinct customers with a fulfilment strictly after the dimension's latest
    order time (1970-01-01 when empty). Late fulfilments at or before it are missed."""
    cutoff = high_water(dim, "last_order_date") or EPOCH
    return (customers.fulfilled_events(events)
            .filter(F.col("event_at") > _ntz(cutoff))
            .select("customer_id").distinct())


def refresh_customers(events: DataFrame, dim: DataFrame | None, as_of=None, run_time=None) -> DataFrame:
    """Incremental dimension: all rows of changed customers are recomputed from every
    event of those customers and replace the old ones; other rows stay as they were,
    activity status included."""
    if dim is None:
        return customers.customer_dimension(events, as_of, run_time)
    changed = changed_customers(events, dim)
    recomputed = customers.customer_dimension(events.join(changed, "customer_id", "left_semi"),
                                              as_of, run_time)
    return (dim.join(changed, "customer_id", "left_anti")
            .unionByName(recomputed.select(*dim.columns)))


def refresh_order_facts(events: DataFrame, facts: DataFrame | None, sessions: DataFrame) -> DataFrame:
    """The order facts of ``events``, computed anew only for ``sessions`` (session_id).

    ``facts`` are those of the state before, and ``sessions`` all that gained, lost or
    changed an event since. A fact depends on the events of its own session alone.
    """
    if facts is None:
        return orders.order_facts(events)
    changed = few_keys(sessions.select(F.col("session_id").alias("_changed")), ["_changed"])
    same = F.col("session_id").eqNullSafe(F.col("_changed"))
    fresh = orders.order_facts(events.join(changed, same, "left_semi"))
    return facts.join(changed, same, "left_anti").unionByName(fresh)


def load_since(target: DataFrame, source: DataFrame, day: dt.date | str,
               col: str = "event_at") -> DataFrame:
    """Target rows dated before ``day`` plus source rows dated on or after it; rows
    with a NULL time come from neither side."""
    d = F.lit(str(day)[:10]).cast("date")
    return (target.filter(F.to_date(col) < d)
            .unionByName(source.select(*target.columns).filter(F.to_date(col) >= d)))


def dedupe_day(events: DataFrame, day: dt.date | str, key: str = "event_id",
               order: str = "processed_at", col: str = "event_at") -> DataFrame:
    """Rows of one day, one per key: the latest by ``order``."""
    d = F.lit(str(day)[:10]).cast("date")
    return latest_per_key(events.filter(F.to_date(col) == d), [key], [order])


def _running_max_before(per: DataFrame, col: str, hour: str, floor) -> F.Column:
    """Largest ``col`` over the batches before each one (``floor`` included)."""
    ordered = Window.orderBy(hour).rowsBetween(Window.unboundedPreceding, -1)
    return F.greatest(floor, F.max(col).over(ordered))


class Replay(NamedTuple):
    events: DataFrame
    changes: DataFrame
    exact: bool


def replay_batches(staged: DataFrame | None, batch: DataFrame, days: int = 3,
                   hour: str = "_hour") -> Replay:
    """Apply :func:`refresh_events` batch after batch, in ``hour`` order, as one plan.

    ``batch`` holds parsed rows with lineage and a batch column ``hour``. A batch's
    cutoff is the state's latest event time before it, less ``days``. That time
    is estimated as the running maximum over earlier batches (and the starting
    state); the kept rows follow from the estimate, and the final state takes,
    per event id, the kept row of the last batch that held it.

    The estimate is then checked against the kept rows: the true latest time
    before a batch lies between a lower bound (rows never replaced afterwards)
    and the estimate, so when no row of the batch falls between the two cutoffs
    the kept rows are exactly those of a one-batch-at-a-time replay. ``exact``
    is False otherwise, and the caller replays batch by batch. All windows here
    run over one row per batch. ``changes`` holds the kept rows per batch, from
    which any intermediate state can be rebuilt.
    """
    valid = batch.filter(contract_ok())
    start = high_water(staged)
    none_ts = F.lit(None).cast("timestamp_ntz")
    start_lit = _ntz(start) if start is not None else none_ts
    interval = F.expr(f"INTERVAL {int(days)} DAYS")

    per = valid.groupBy(hour).agg(F.max("event_at").alias("_batch_max")).coalesce(1)
    cut = per.select(hour, (_running_max_before(per, "_batch_max", hour, start_lit) - interval).alias("_cutoff"))
    cut = cut.checkpoint()
    kept = valid.join(F.broadcast(cut), hour)
    kept = kept.filter(F.col("_cutoff").isNull() | (F.col("event_at") > F.col("_cutoff"))).drop("_cutoff")
    # The kept rows feed the check, the change log and the final merge: materialise once.
    per_batch = latest_per_key(kept, ["event_id", hour], LINEAGE_ORDER).checkpoint()
    final = latest_per_key(per_batch, ["event_id"], [hour]).select(*STAGED_COLUMNS)

    # Lower bound of the state's latest time before each batch: stored rows not yet
    # replaced (an event's stored copies live until its first kept batch), and
    # kept rows of earlier batches that no later batch replaces.
    k = per_batch.select("event_id", hour, "event_at")
    later = Window.partitionBy("event_id").orderBy(hour)
    lasting = (k.withColumn("_next", F.lead(hour).over(later)).filter(F.col("_next").isNull())
               .groupBy(hour).agg(F.max("event_at").alias("_lasting_max")))
    bounds = per.join(lasting, hour, "left")
    static_lit = none_ts
    if staged is not None:
        first_kept = k.groupBy("event_id").agg(F.min(hour).alias(hour))
        if first_kept.count() <= MAX_BROADCAST_KEYS:  # the stored rows then stay where they are
            first_kept = F.broadcast(first_kept)
        static = staged.join(first_kept, "event_id", "left_anti").agg(F.max("event_at")).first()[0]
        static_lit = _ntz(static) if static is not None else none_ts
        replaced = (staged.join(first_kept, "event_id")
                    .groupBy(hour).agg(F.max("event_at").alias("_replaced_max")))
        bounds = bounds.join(replaced, hour, "left")
    else:
        bounds = bounds.withColumn("_replaced_max", none_ts)
    bounds = bounds.coalesce(1)
    still_stored = F.max("_replaced_max").over(
        Window.orderBy(hour).rowsBetween(Window.currentRow, Window.unboundedFollowing))
    floor = F.greatest(static_lit, still_stored)
    low = bounds.select(hour, (_running_max_before(bounds, "_lasting_max", hour, floor) - interval)
                        .alias("_low_cutoff"))
    window = cut.join(low, hour).filter(F.col("_cutoff").isNotNull())
    unsure = (valid.join(F.broadcast(window), hour)
              .filter((F.col("event_at") <= F.col("_cutoff"))
                      & (F.col("_low_cutoff").isNull() | (F.col("event_at") > F.col("_low_cutoff")))))
    exact = unsure.limit(1).count() == 0
    return Replay(upsert(staged, final, ["event_id"], check_size=True), per_batch, exact)


def late_arrivals(batch: DataFrame, staged: DataFrame | None, days: int = 3,
                  col: str = "event_at") -> DataFrame:
    """Batch events the lookback drops: a known time at or before the cutoff (the
    state's latest event time minus ``days``). Columns: event_id, event_type,
    event_at, cutoff and seconds_behind (cutoff minus event time). Nothing is
    dropped on a first run."""
    top = high_water(staged, col)
    if top is None:
        return batch.limit(0).select("event_id", "event_type", col,
                                     F.lit(None).cast("timestamp_ntz").alias("cutoff"),
                                     F.lit(None).cast("bigint").alias("seconds_behind"))
    cutoff = _ntz(top - dt.timedelta(days=days))
    behind = (F.unix_micros(cutoff.cast("timestamp")) - F.unix_micros(F.col(col).cast("timestamp")))
    return (batch.filter(F.col(col) <= cutoff)
            .select("event_id", "event_type", col, cutoff.alias("cutoff"),
                    behind.alias("_behind"))
            .select("event_id", "event_type", col, "cutoff",
                    (F.col("_behind") / 1_000_000).cast("bigint").alias("seconds_behind")))
