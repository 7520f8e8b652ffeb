"""The batch jobs: raw load, staging refresh, replay, customer refresh, snapshot,
the scheduled hourly run and a full rebuild.

Jobs take storage locations as arguments. Outputs are written to new folders
(a job refuses to write over an existing path) and read back, so a job never
reads a table it is replacing, and the written table cuts the lineage of the
next step. Two tables change in place: each load appends its new files to the raw
table, and a staging table of the catalogue has only the dates replaced that a
refresh touches.
"""

from __future__ import annotations

import datetime as dt
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from cartwheel.operators import customers, erasure, history, incremental, orders, quality, reporting, staging
from cartwheel.operators.sessions import session_rollup
from cartwheel.schemas import ORDER_FACT_COLUMNS, REQUIRED_EVENT_COLUMNS, STAGED_COLUMNS, STAGED_EVENTS
from cartwheel.sources import dated, landing


class RawLoad(NamedTuple):
    raw: DataFrame
    rejected: DataFrame


def _read_back(spark: SparkSession, df: DataFrame, path: str | None, mode: str = "errorifexists",
               partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (which must not exist yet, unless ``mode`` appends) and read it back."""
    if path is None:
        return df
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def new_landing_files(spark: SparkSession, root: str, raw: DataFrame | None,
                      emptied: DataFrame | None = None, day: dt.date | None = None) -> list[str] | None:
    """Paths of landing files, of one day if ``day`` is given, whose name neither the
    raw table nor ``emptied`` holds (None: all files).

    The listing is compared with loaded names before any file is opened, so a run
    reads only what arrived since the last one."""
    if raw is None and day is None:
        return None
    listing = landing.list_landing_files(spark, root).select(F.col("path").alias("source_file"))
    if day is not None:
        listing = listing.filter(F.col("source_file").contains(f"raw-events/{day:%Y/%m/%d}/"))
    loaded = listing.limit(0) if raw is None else raw.select("source_file").filter(
        F.col("source_file").isNotNull()).distinct()
    if emptied is not None:
        loaded = loaded.union(emptied.select("source_file"))
    fresh = listing.join(loaded, "source_file", "left_anti")
    return [f"{root.rstrip('/')}/{r.source_file}" for r in fresh.toLocalIterator()]


def load_raw_events(spark: SparkSession, root: str, raw: DataFrame | None = None,
                    run_time: dt.datetime | str | None = None, out: str | None = None,
                    rejected_out: str | None = None, use_file_time: bool = False,
                    append: bool = False, emptied: DataFrame | None = None,
                    day: dt.date | None = None) -> RawLoad:
    """Landing files to the raw table: lineage, bad-file rejection, load-once by name.

    Returns the next raw state (written to ``out`` when given) and the rejected
    files with their count of bad lines (written to ``rejected_out``). With
    ``append``, ``out`` is where ``raw`` is stored: only the rows of new files
    are written, and the files already there stay as they are. ``emptied`` names
    files (source_file) that were loaded once and have since lost all their rows.
    ``day`` leaves the files of all other days for later.
    """
    paths = new_landing_files(spark, root, raw, emptied, day)
    if raw is not None and not paths:
        empty_rejects = spark.createDataFrame([], "source_file string, total_lines bigint, bad_lines bigint, first_bad_row bigint")
        return RawLoad(raw if append else _read_back(spark, raw, out), empty_rejects)
    scan = landing.scan_landing(spark, root, paths)
    # Both outputs read the parsed lines: checkpoint them once instead of scanning twice.
    lineage = landing.with_lineage(scan, run_time, use_file_time=use_file_time).checkpoint()
    rejected = landing.rejected_files(lineage)
    rejected = rejected.checkpoint() if rejected_out is None else _read_back(spark, rejected, rejected_out)
    # Few files are rejected: their names go to the lines, which then stay where they are.
    good = landing.skip_bad_files(lineage, incremental.few_keys(rejected, ["source_file"]))
    if append and raw is not None:
        written = _read_back(spark, good.select(*raw.columns), out, mode="append")
    else:
        written = _read_back(spark, landing.load_new_files(raw, good), out)
    return RawLoad(written, rejected)


def parse_raw(raw: DataFrame, run_time: dt.datetime | str | None) -> DataFrame:
    """Raw rows to typed staging rows, lineage kept."""
    return incremental.staged_batch(raw, run_time)


class StageRun(NamedTuple):
    events: DataFrame
    quarantined: DataFrame
    #: Event ids that the refresh added, and earlier ones that it replaced, where they are counted.
    new_keys: int | None = None
    changed_keys: int | None = None
    #: Sessions (session_id) that gained, lost or changed an event, where they are known.
    sessions: DataFrame | None = None


def _checked_changes(batch: DataFrame, staged: DataFrame | None, days: int) -> DataFrame:
    """The rows of ``batch`` to merge, computed once; a breach of the staging contract stops the job."""
    changes = incremental.event_changes(batch, staged, days).checkpoint()
    breaches = quality.check_contract(changes.select(*STAGED_COLUMNS), STAGED_EVENTS, REQUIRED_EVENT_COLUMNS,
                                      "event_id").collect()
    if breaches:
        raise ValueError("the batch breaches the staging contract: "
                         + ", ".join(f"{b.rule} ({b.failures})" for b in breaches))
    return changes


def refresh_staging(raw: DataFrame, staged: DataFrame | None, run_time: dt.datetime | str | None,
                    days: int = 3, out: str | None = None, quarantine_out: str | None = None) -> StageRun:
    """The hourly staging job: parse, quarantine, lookback, dedupe, check the contract, merge.

    Rows breaching the row rules are quarantined (written to ``quarantine_out``).
    The rows about to be merged are computed once and checked against the whole
    staging contract: any breach stops the job before a table is written. The
    whole next state is written to ``out``; :func:`refresh_staged_table` writes
    only what changes.
    """
    batch = parse_raw(raw, run_time)
    changes = _checked_changes(batch, staged, days)
    quarantined = _read_back(raw.sparkSession, batch.filter(~incremental.contract_ok()), quarantine_out)
    events = incremental.merge_events(staged, changes, check_size=out is not None)
    return StageRun(_read_back(raw.sparkSession, events, out), quarantined)


def refresh_staged_table(raw: DataFrame, name: str, run_time: dt.datetime | str | None, days: int = 3,
                         quarantine_out: str | None = None) -> StageRun:
    """:func:`refresh_staging` on the catalogue table ``name``, which is laid out by event date.

    Only the dates of merged rows, and of the stored rows that they replace, are
    written. To find these dates, just the ids of the stored rows are read.
    Running it again on the same input gives the same table.
    """
    spark, table = raw.sparkSession, raw.sparkSession.table(name)
    latest = max((d for d in dated.held_dates(spark, name) if d), default=None)
    batch = parse_raw(raw, run_time)
    changes = _checked_changes(batch, table.where(dated.on_dates([latest])).drop(dated.DATE), days)
    quarantined = _read_back(spark, batch.filter(~incremental.contract_ok()), quarantine_out)
    replaced = incremental.matched(table.select("event_id", "event_at", "session_id"), changes, ["event_id"]).checkpoint()
    known = replaced.select("event_id").distinct().count()
    new = changes.count() - known
    dates = {*dated.dates_of(changes), *dated.dates_of(replaced)}
    stored = table.where(dated.on_dates(dates)).drop(dated.DATE)
    events = dated.replace_dates(spark, name, incremental.merge_events(stored, changes, check_size=True), dates)
    sessions = changes.select("session_id").union(replaced.select("session_id")).distinct()
    return StageRun(events.drop(dated.DATE), quarantined, new, known, sessions)


def reload_since(spark: SparkSession, name: str, source: DataFrame, day: dt.date | str) -> DataFrame:
    """Let ``source`` be all that the catalogue table ``name`` holds from ``day`` on. Earlier dates
    keep their files; rows without a time go, and come from neither side."""
    since = dt.date.fromisoformat(str(day)[:10])
    rows = source.filter(F.to_date("event_at") >= F.lit(since))
    replaced = {d for d in dated.held_dates(spark, name) if d is None or d >= since}
    return dated.replace_dates(spark, name, rows, replaced.union(dated.dates_of(rows))).drop(dated.DATE)


def hour_of_file(col: str = "source_file") -> F.Column:
    """The landing hour of a file from its ``raw-events/YYYY/MM/DD/HH/`` folder."""
    parts = F.regexp_extract(F.col(col), r"raw-events/(\d{4})/(\d{2})/(\d{2})/(\d{2})/", 0)
    stamp = F.regexp_replace(F.regexp_extract(parts, r"(\d{4}/\d{2}/\d{2}/\d{2})", 1), "/", "")
    return F.to_timestamp_ntz(F.nullif(stamp, F.lit("")), F.lit("yyyyMMddHH"))


def hourly_batches(raw: DataFrame) -> DataFrame:
    """Raw rows parsed, with their landing hour (``_hour``); loaded_at and
    processed_at are the hour's end, the time the hourly run would load them.
    Files outside an hour folder belong to no batch. The hour's end is read as
    UTC whatever the session time zone."""
    parsed = staging.typed_items(staging.parse_events_with_lineage(raw, None))
    end = F.col("_hour") + F.expr("INTERVAL 1 HOUR")
    end_utc = F.concat(F.date_format(end, "yyyy-MM-dd HH:mm:ss"), F.lit("Z")).cast("timestamp")
    return (parsed.withColumn("_hour", hour_of_file()).filter(F.col("_hour").isNotNull())
            .withColumn("loaded_at", end)
            .withColumn("processed_at", end_utc))


def replay_hourly(spark: SparkSession, raw: DataFrame, staged: DataFrame | None, days: int = 3,
                  work: str | None = None) -> DataFrame:
    """Apply the staging refresh hour by hour over every landing hour, in order.

    Runs as one plan when the running latest event time never drops (checked on
    the data); otherwise one refresh per hour, each state written to ``work``.
    The rows kept per hour are written (partitioned by hour) so any intermediate
    state can be rebuilt from the initial state and the changes up to it.
    """
    batches = hourly_batches(raw)
    if work is not None:
        batches = _read_back(spark, batches, f"{work}/batches")
    replay = incremental.replay_batches(staged, batches, days)
    if work is not None:
        replay.changes.repartition("_hour").write.partitionBy("_hour").parquet(f"{work}/changes")
    if replay.exact:
        return _read_back(spark, replay.events, f"{work}/state" if work else None)
    state = staged
    hours = [r[0] for r in batches.select("_hour").distinct().orderBy("_hour").toLocalIterator()]
    for i, h in enumerate(hours):
        step = incremental.refresh_events(batches.filter(F.col("_hour") == F.lit(h)), state, days)
        nxt = step.events
        state = _read_back(spark, nxt, f"{work}/states/{i:06d}") if work else nxt.checkpoint()
    return state


def states_by_day(spark: SparkSession, raw: DataFrame, staged: DataFrame | None,
                  days: list[dt.date], lookback_days: int = 3, work: str | None = None):
    """The staged state at the end of each day when the landing hours are applied in
    order: yields (day, state). One replay serves every day when it is exact;
    otherwise each day's state is replayed from the start."""
    batches = hourly_batches(raw)
    if work is not None:
        batches = _read_back(spark, batches, f"{work}/batches")
    replay = incremental.replay_batches(staged, batches, lookback_days)
    changes = replay.changes
    if work is not None and replay.exact:
        changes = _read_back(spark, changes, f"{work}/changes")
    for day in days:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        if replay.exact:
            upto = changes.filter(F.col("_hour") < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))
            final = incremental.latest_per_key(upto, ["event_id"], ["_hour"]).select(*staged.columns)
            yield day, incremental.upsert(staged, final, ["event_id"])
        else:
            day_raw = raw.filter(hour_of_file() < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))
            yield day, replay_hourly(spark, day_raw, staged, lookback_days,
                                     f"{work}/day-{day:%Y%m%d}" if work else None)


def snapshot_over_days(spark: SparkSession, raw: DataFrame, staged: DataFrame, order_history: DataFrame,
                       days: list[dt.date], work: str) -> DataFrame:
    """Fold the order history forward day by day: refresh staging with the day's
    landing hours, build the order facts of that state and run the snapshot with
    the next midnight as its time. Each day's history is written, which cuts the
    lineage of the next day's plan."""
    hist_state = order_history
    for i, (day, state) in enumerate(states_by_day(spark, raw, staged, days, work=f"{work}/replay")):
        as_of = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        nxt = history.snapshot_orders(hist_state, orders.order_facts(state), as_of)
        hist_state = _read_back(spark, nxt, f"{work}/history/{i:03d}-{day:%Y%m%d}")
    return hist_state


class Models(NamedTuple):
    events: DataFrame
    sessions: DataFrame
    order_facts: DataFrame
    item_facts: DataFrame
    customers: DataFrame
    orders_wide: DataFrame
    order_items_wide: DataFrame
    customer_summary: DataFrame
    daily_sales: DataFrame


def build_models(events: DataFrame, as_of, dim: DataFrame | None = None, out: str | None = None) -> Models:
    """Every model downstream of staging, written under ``out`` when given (each
    written table is read back, so later models read files, not plans)."""
    spark = events.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        return _read_back(spark, df, f"{out}/{name}" if out else None)

    sess = keep(session_rollup(events), "int_session_events")
    facts = keep(orders.order_facts(events, sess), "fct_orders")
    items = keep(orders.order_item_facts(staging.flatten_order_items(events)), "fct_order_items")
    dim = keep(dim if dim is not None else customers.customer_dimension(events, as_of, as_of), "dim_customers")
    wide = keep(reporting.orders_wide(facts, dim), "analytics_orders")
    wide_items = keep(reporting.order_items_wide(items, facts, dim), "analytics_order_items")
    summary = keep(reporting.customer_summary(
        dim, reporting.customer_order_stats(facts, as_of),
        reporting.favorite_category(reporting.category_affinity(facts, items))), "analytics_customer_summary")
    daily = keep(reporting.daily_sales(wide), "daily_sales")
    return Models(events, sess, facts, items, dim, wide, wide_items, summary, daily)


def build_report(models: Models) -> DataFrame:
    """Row count of every model, one small aggregate per table."""
    spark = models.events.sparkSession
    parts = [spark.createDataFrame([], "model string, row_count bigint")]
    for name, df in models._asdict().items():
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_rebuild(spark: SparkSession, raw: DataFrame, staged: DataFrame | None, as_of, out: str) -> DataFrame:
    """Rebuild every model from scratch: every valid raw row is merged into the
    stored staging history with no lookback (the last copy of an event by load
    time, file and row wins), the customer dimension is built in full rather
    than incrementally, and all reports follow. Returns the row count per model."""
    batch = parse_raw(raw, as_of).filter(incremental.contract_ok())
    latest = incremental.latest_per_key(batch, ["event_id"], incremental.LINEAGE_ORDER)
    events = _read_back(spark, incremental.upsert(staged, latest.select(*STAGED_EVENTS.fieldNames()),
                                                  ["event_id"]), f"{out}/stg_events")
    return build_report(build_models(events, as_of, out=out))


def wait_for_arrivals(spark: SparkSession, root: str, day: dt.date | str, poke_seconds: float = 3600,
                      timeout_seconds: float = 10800) -> bool:
    """Poll the landing listing of ``day`` until a file is there or the time is up.
    Only the folder listing is read, never the files."""
    deadline = time.monotonic() + timeout_seconds
    while True:
        if landing.landing_arrivals(spark, root, day).limit(1).count() > 0:
            return True
        if time.monotonic() + poke_seconds > deadline:
            return False
        time.sleep(poke_seconds)


def hourly_run(spark: SparkSession, root: str, day: dt.date | str, run_time, state: dict[str, str | None],
               out: str, wait_seconds: float = 0, poke_seconds: float = 3600,
               staged_table: str | None = None) -> DataFrame:
    """The scheduled hourly job.

    Waits up to ``wait_seconds`` for files of ``day`` to arrive; loads the new landing files into the raw
    table; refreshes staging (with quarantine) and the customer dimension
    incrementally; rebuilds facts and reports; brings the order history up to
    date; runs the data tests. ``state`` names the previous ``raw``, ``staged``,
    ``customers`` and ``order_history`` tables (None for a first run). New raw rows
    are appended to the previous raw table. ``staged_table`` names a catalogue table
    laid out by event date, which takes the place of the previous ``staged`` and is
    refreshed in place; every other output goes under ``out``. A run that failed can be repeated with the same ``run_time`` and a
    new ``out``. Returns the test report, with one 'no_files' row when nothing
    arrived.
    """
    if not wait_for_arrivals(spark, root, day, poke_seconds, wait_seconds):
        return spark.createDataFrame([("landing", "files_arrived", 1, "error", "no_files")],
                                     "table_name string, check_name string, failures bigint, "
                                     "severity string, status string")

    def table(name):
        path = state.get(name)
        return spark.read.parquet(path) if path else None

    raw_prev, staged_prev, dim_prev = table("raw"), table("staged"), table("customers")
    load = load_raw_events(spark, root, raw_prev, run_time, out=state.get("raw") or f"{out}/raw",
                           rejected_out=f"{out}/rejected", append=raw_prev is not None)
    new_rows = load.raw.filter(F.col("loaded_at") == F.lit(str(run_time)).cast("timestamp_ntz"))
    if staged_table:
        stage = refresh_staged_table(new_rows, staged_table, run_time, quarantine_out=f"{out}/quarantine")
    else:
        stage = refresh_staging(new_rows, staged_prev, run_time, out=f"{out}/stg_events",
                                quarantine_out=f"{out}/quarantine")
    dim = incremental.refresh_customers(stage.events, dim_prev, run_time, run_time)
    models = build_models(stage.events, run_time, dim=dim, out=f"{out}/models")
    versions = table("order_history")
    if versions is None:
        versions = spark.createDataFrame([], models.order_facts.select(*ORDER_FACT_COLUMNS).schema).withColumns(
            {c: F.lit(None).cast("timestamp_ntz") for c in ("valid_from", "valid_to")})
    _read_back(spark, history.snapshot_orders(versions, models.order_facts, run_time), f"{out}/order_history")
    report = quality.quality_report(stage.events, customers.purchase_history(stage.events),
                                    models.orders_wide, models.customer_summary, run_time)
    return _read_back(spark, report, f"{out}/quality_report")


class Erasure(NamedTuple):
    raw: DataFrame
    events: DataFrame
    order_history: DataFrame
    receipt: DataFrame


def erase_customers(spark: SparkSession, requested: DataFrame, raw: DataFrame, staged_table: str,
                    order_history: DataFrame, out: str) -> Erasure:
    """Remove all rows of the ``requested`` customers (customer_id) from every stored layer.

    The raw table and the order history are written anew under ``out``; in the
    catalogue table ``staged_table``, only the dates that hold such rows are replaced.
    The receipt has the rows removed per customer and table and is written first, so
    a run that stops half-way has told what it was about to remove. Raw files that
    lose all their rows are listed in ``out``/emptied_files: give them to
    :func:`load_raw_events`, or the next load would take them in again.
    """
    requested = _read_back(spark, requested.select("customer_id").distinct(), f"{out}/requested")
    table = spark.table(staged_table)
    layers = {"raw_events": erasure.Stored(raw, erasure.raw_customer()),
              "stg_events": erasure.Stored(table, F.col("customer_id")),
              "order_snapshot": erasure.Stored(order_history, F.col("customer_id"))}
    receipt = _read_back(spark, erasure.rows_of_customers(layers, requested), f"{out}/receipt")
    kept = _read_back(spark, erasure.without_customers(layers["raw_events"], requested), f"{out}/raw")
    files = raw.select("source_file").distinct().join(kept.select("source_file").distinct(), "source_file", "left_anti")
    _read_back(spark, files, f"{out}/emptied_files")
    dates = dated.dates_of(incremental.matched(table.select("customer_id", "event_at"), requested, ["customer_id"]))
    if dates:
        part = layers["stg_events"]._replace(rows=table.where(dated.on_dates(dates)))
        table = dated.replace_dates(spark, staged_table, erasure.without_customers(part, requested), dates)
    versions = _read_back(spark, erasure.without_customers(layers["order_snapshot"], requested), f"{out}/order_history")
    return Erasure(kept, table.drop(dated.DATE), versions, receipt)


def landing_reconciliation(spark: SparkSession, root: str, staged: DataFrame, run_time: dt.datetime | str,
                           days: int = 3, out: str | None = None) -> DataFrame:
    """What became of every landing line when all files are loaded and merged into ``staged``.

    One row per file: its lines, and how many of them are blank; stand in a file
    that the load rejects; lack a required value (invalid); come too late for
    the lookback; give way to another line of the same event (superseded); replace a
    staged event (updated); or are new (inserted). The seven add up to the lines.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(root)
    every = text.groupBy(landing.relative_path(F.col("_metadata.file_path"), landing.root_path(spark, root)).alias(
        "source_file")).agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("value").rlike(r"^\s*$")).alias("blank"))
    lineage = landing.with_lineage(landing.scan_landing(spark, root), run_time).checkpoint()
    rejected = landing.rejected_files(lineage).select("source_file", F.col("total_lines").alias("rejected"))
    batch = parse_raw(landing.skip_bad_files(lineage), run_time).select(
        "source_file", "file_row_number", "loaded_at", *REQUIRED_EVENT_COLUMNS)
    passed = incremental.lookback_filter(batch.filter(incremental.contract_ok()), staged, days)
    valid = batch.groupBy("source_file").agg(F.count_if(~incremental.contract_ok()).alias("invalid"),
                                             F.count_if(incremental.contract_ok()).alias("_valid"))
    in_time = passed.groupBy("source_file").agg(F.count(F.lit(1)).alias("_passed"))
    merged = incremental.latest_per_key(passed.select("event_id", *incremental.LINEAGE_ORDER), ["event_id"],
                                        incremental.LINEAGE_ORDER)
    known = staged.select("event_id", F.lit(True).alias("_known")).distinct()
    kept = merged.join(known, "event_id", "left").groupBy("source_file").agg(
        F.count_if(F.col("_known").isNotNull()).alias("updated"), F.count_if(F.col("_known").isNull()).alias("inserted"))
    for part in (rejected, valid, in_time, kept):
        every = every.join(part, "source_file", "left")
    every = every.na.fill(0)
    return _read_back(spark, every.select(
        "source_file", "lines", "blank", "rejected", "invalid", (F.col("_valid") - F.col("_passed")).alias("late"),
        (F.col("_passed") - F.col("updated") - F.col("inserted")).alias("superseded"), "updated", "inserted"), out)
