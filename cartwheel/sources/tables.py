"""Reading tables from a folder of Parquet files, and publishing results."""

from __future__ import annotations

import re
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import shared_dir

#: Spark's setting for removing the shuffle files of a query as soon as it has ended.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Where the tables are that ``stored`` has written in this run.
_STORED_AT: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path in the shared folder and read it back.

    Later steps start from the written files, so they neither repeat the work
    before them nor depend on the executors that did it. The shuffle files behind
    the table are of no more use then and are dropped at once.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _STORED_AT[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``stored`` returned in this run, once nothing reads them any more.

    Other DataFrames, also those derived from a stored table, are left alone.
    """
    for table in tables:
        path = _STORED_AT.pop(table, None)
        if path:
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def _check_ident(value: str) -> str:
    if not _IDENT.match(value):
        raise ValueError(f"not a plain identifier: {value!r}")
    return value


def publish(df: DataFrame, name: str, schema: str | None = None, mode: str = "table",
            path: str | None = None, partition_by: list[str] | None = None,
            bucket_by: tuple[int, list[str]] | None = None) -> None:
    """Publish ``df`` as a full-refresh named table or as a view.

    ``mode='table'`` replaces the table's content (creating the schema when
    needed); with ``path`` the table's files live there. ``partition_by`` lays the
    files out by column values (date partitions prune scans); ``bucket_by``
    (count, columns) hash-buckets and sorts the files so that later joins and
    aggregations on those columns between tables bucketed alike need no shuffle.
    ``mode='view'`` registers a temporary view, which sees later changes of its
    inputs. Returns nothing.
    """
    spark = df.sparkSession
    _check_ident(name)
    if mode == "view":
        df.createOrReplaceTempView(name)
        return
    if mode != "table":
        raise ValueError(f"unknown publish mode {mode!r}")
    full = name
    if schema:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_ident(schema)}")
        full = f"{schema}.{name}"
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        count, columns = bucket_by
        writer = writer.bucketBy(count, *columns).sortBy(*columns)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(full)
