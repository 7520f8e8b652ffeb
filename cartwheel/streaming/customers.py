"""The customer dimension kept up to date by a stream of hourly landing batches.

Every micro-batch holds the raw rows of one landing hour. The staged table and
the dimension are never written anew: a batch appends the events it merges and
the profiles it recomputes, and both tables are their starting state plus the
newest of those rows. Every ``FOLD_EVERY`` batches the rows so far are folded into
one folder, so a batch reads few folders however long the stream has run. A
batch reads only folders of earlier batches and always writes the same rows, so
it can be repeated after a failure or a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.functions import as_timestamp_ntz
from cartwheel.operators import customers, incremental
from cartwheel.plans.pipeline import hourly_batches
from cartwheel.schemas import STAGED_COLUMNS
from cartwheel.streaming.batches import committed_batches, write_batch

#: Batches after which the appended rows are folded into one folder.
FOLD_EVERY = 24


def _newest(log: DataFrame, key: str) -> DataFrame:
    """The rows of each key's last batch."""
    last = log.groupBy(key).agg(F.max("batch").alias("batch"))
    return log.join(last, [key, "batch"], "left_semi")


def _log(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Rows appended to ``table`` (before a batch): the newest fold and the batches after it."""
    def ids(path: str) -> list[int]:
        return [i for i in committed_batches(spark, path) if before is None or i < before]

    folds = ids(f"{table}/folded")[-1:]
    paths = [f"{table}/folded/batch_id={i}" for i in folds]
    paths += [f"{table}/added/batch_id={i}" for i in ids(f"{table}/added") if not folds or i > folds[0]]
    return spark.read.parquet(*paths) if paths else None


def _append(rows: DataFrame, table: str, batch_id: int) -> None:
    write_batch(rows.withColumn("batch", F.lit(batch_id).cast("bigint")), f"{table}/added", batch_id)


def _fold(spark: SparkSession, table: str, key: str, batch_id: int) -> None:
    if batch_id - 1 in committed_batches(spark, f"{table}/folded"):
        return  # a repeated batch finds its fold written
    log = _log(spark, table, before=batch_id)
    if log is not None:
        write_batch(_newest(log, key), f"{table}/folded", batch_id - 1)


def _current(start: DataFrame, log: DataFrame | None, key: str) -> DataFrame:
    """``start`` with the rows of every key in ``log`` replaced by its newest."""
    return start if log is None else incremental.upsert(start, _newest(log, key), [key])


def update_customers(batch: DataFrame, batch_id: int, staged: str, dimension: str, out: str, days: int = 3) -> None:
    """Merge one landing hour into the staged events, then recompute the customers it changes.

    Those are the customers with a fulfilment later than any the dimension has
    seen. All earlier batches left none behind, so the merged rows alone show
    them and the staged table is read only for their history. The hour's end is
    the time of the run. Rows without a required value or too old are not merged.
    """
    spark = batch.sparkSession
    events_log, customers_log = f"{out}/events", f"{out}/customers"
    if batch_id and batch_id % FOLD_EVERY == 0:
        _fold(spark, events_log, "event_id", batch_id)
        _fold(spark, customers_log, "customer_id", batch_id)
    start = spark.read.parquet(staged)
    before = _current(start, _log(spark, events_log, batch_id), "event_id")
    hour = hourly_batches(batch).withColumn("run_at", F.col("loaded_at"))
    _append(incremental.event_changes(hour, before, days), events_log, batch_id)

    merged = spark.read.parquet(f"{events_log}/added/batch_id={batch_id}")
    orders = customers.fulfilled_events(merged)
    first, run_at, latest = orders.agg(F.min("run_at"), F.max("run_at"), F.max("event_at")).first()
    if first != run_at:
        raise ValueError(f"batch {batch_id} holds more than one landing hour")
    if latest is None:
        return
    seen = spark.read.parquet(dimension).select("last_order_date")
    log = _log(spark, customers_log, batch_id)
    top = incremental.high_water(seen if log is None else seen.union(log.select("last_order_date")), "last_order_date")
    if latest <= top:
        return
    changed = orders.where(F.col("event_at") > as_timestamp_ntz(top)).select("customer_id")
    after = _current(start, _log(spark, events_log, batch_id + 1), "event_id").select(*STAGED_COLUMNS)
    _append(customers.customer_dimension(after.join(changed, "customer_id", "left_semi"), run_at, run_at),
            customers_log, batch_id)


def stream_customers(spark: SparkSession, raw_stream: DataFrame, staged: str, dimension: str, out: str,
                     checkpoint: str, days: int = 3) -> StreamingQuery:
    """Process all hours that have arrived, one per micro-batch, and stop.

    ``staged`` and ``dimension`` are the Parquet tables to start from; the dimension must
    know every fulfilment of the staged table. The stream must
    hand over one landing hour at a time, for example one file per hour with
    ``maxFilesPerTrigger`` at 1.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        update_customers(batch, batch_id, staged, dimension, out, days)

    return (raw_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def current_customers(spark: SparkSession, dimension: str, out: str, after_batch: int | None = None) -> DataFrame:
    """The dimension after the newest batch, or after an earlier one that no later fold has replaced."""
    start = spark.read.parquet(dimension)
    log = _log(spark, f"{out}/customers", None if after_batch is None else after_batch + 1)
    return _current(start, log, "customer_id").select(*start.columns)
