"""Streaming raw load: each arriving landing file loaded once, with lineage and
bad-file rejection, surviving restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwheel.sources import landing
from cartwheel.streaming.batches import read_batches, write_batch

LANDING_GLOB = "raw-events/*/*/*/*/*"


def landing_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a stream, with the file metadata the lineage needs."""
    reader = (spark.readStream.format("text")
              .option("maxFileAge", "3650d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(f"{root.rstrip('/')}/{LANDING_GLOB}")
    return lines.select("value", F.col("_metadata.file_path").alias("_path"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.col("_metadata.file_modification_time").alias("_file_time"))


def _scan_batch(batch: DataFrame, root: str) -> DataFrame:
    spark = batch.sparkSession
    rel = landing.root_path(spark, root)
    return (batch.filter(~F.col("value").rlike(r"^\s*$"))
            .withColumn("_row_id", F.monotonically_increasing_id())
            .select(landing.relative_path(F.col("_path"), rel).alias("source_file"),
                    landing.parse_line(F.col("value")).alias("event_data"), "_block", "_row_id", "_file_time"))


def ingest_batch(batch: DataFrame, batch_id: int, root: str, out: str, rejected_out: str,
                 loaded_at: dt.datetime) -> None:
    """One micro-batch: lineage, reject bad files, skip names already loaded, write."""
    spark = batch.sparkSession
    scan = _scan_batch(batch, root)
    lineage = landing.with_lineage(scan, loaded_at)
    write_batch(landing.rejected_files(lineage), rejected_out, batch_id)
    good = landing.skip_bad_files(lineage)
    earlier = read_batches(spark, out, before=batch_id)
    if earlier is not None:
        names = earlier.select("source_file").distinct()
        good = good.join(names, "source_file", "left_anti")
    write_batch(good.select("event_data", "source_file", "file_row_number", "loaded_at"), out, batch_id)


def stream_ingest(spark: SparkSession, root: str, out: str, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the raw load stream over ``root``; rows go to ``out/batch_id=N``, rejected
    files to ``out_rejected``. Each trigger stamps its rows with its own time."""
    rejected_out = f"{out.rstrip('/')}_rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        ingest_batch(batch, batch_id, root, out, rejected_out, now)

    writer = (landing_stream(spark, root, max_files_per_trigger).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def raw_table(spark: SparkSession, out: str) -> DataFrame | None:
    """The raw table written by :func:`stream_ingest` (all committed batches)."""
    df = read_batches(spark, out)
    return None if df is None else df.select("event_data", "source_file", "file_row_number", "loaded_at")
