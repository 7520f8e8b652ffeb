"""Landing files: gzipped JSON-lines event files under ``raw-events/YYYY/MM/DD/HH/``.

The scan reads every file under a landing root, one row per non-blank line, and
parses each line as exactly one JSON value into a VARIANT. Lineage adds the
file's path relative to the root and the line's 1-based position among the
non-blank lines of its file.

Row numbers are derived without shuffling the lines: each file split is read in
order by one task, so a scan-time monotonic id orders the lines of a split, and
a per-split line count (one small row per split) gives each split's offset
within its file. Only that small table is joined back, by broadcast.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cartwheel.functions import as_timestamp_ntz, utc_wall_clock
from cartwheel.sources.tables import stored

# A broadcast of the per-split offsets (about 100 bytes a row) is used up to this many
# splits; beyond it a shuffle join (still one row per split on the small side) is planned.
MAX_BROADCAST_SPLITS = 200_000


def root_path(spark: SparkSession, root: str) -> str:
    """The root's path component as it appears (URI-escaped) inside scanned file
    paths, without a trailing slash."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getRawPath().rstrip("/")


def relative_path(file_path: Column, root: str) -> Column:
    """A scanned file's path relative to the landing root, URI escapes decoded."""
    # Optional scheme and authority (file:///, s3a://bucket, hdfs://host:port), then the root.
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/]*)?" + re.escape(root) + "/(.*)$"
    return F.url_decode(F.regexp_extract(file_path, pattern, 1))


def parse_line(text: Column) -> Column:
    """The line as one JSON value (VARIANT), or NULL when it is not exactly one value.

    Invalid UTF-8 becomes U+FFFD first. The line is wrapped in a list and followed
    by its own hash, which no line can hold itself. So the parser rejects text
    after the first value (two documents on a line), a line that closes the list
    itself, and truncated text; duplicate keys are rejected by the parser itself. A lone
    ``null`` stays a valid (JSON null) value.
    """
    mark = F.sha2(text, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.make_valid_utf8(text), F.lit(',"'), mark, F.lit('"]')))
    exactly_two = ((F.try_variant_get(wrapped, "$[1]", "string") == mark)
                   & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(exactly_two, F.variant_get(wrapped, "$[0]", "variant"))


def scan_landing(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Non-blank lines of every file under ``root`` (or of ``paths`` under it).

    Columns: source_file (relative path), event_data, and internal ordering columns
    ``_block`` (split start), ``_row_id`` (scan-time id) and ``_file_time``
    (file modification time). The listing is taken once, so every later use of the
    returned DataFrame sees the same files and the same ids.
    """
    root_uri = root_path(spark, root)
    reader = spark.read.option("recursiveFileLookup", "true")
    raw = reader.text(paths) if paths else reader.text(root)
    return (raw.select("value", F.col("_metadata.file_path").alias("_path"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.col("_metadata.file_modification_time").alias("_file_time"))
            .filter(~F.col("value").rlike(r"^\s*$"))
            .withColumn("_row_id", F.monotonically_increasing_id())
            .select(relative_path(F.col("_path"), root_uri).alias("source_file"),
                    parse_line(F.col("value")).alias("event_data"), "_block", "_row_id", "_file_time"))


def read_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-blank landing line: source_file and the parsed event_data."""
    return scan_landing(spark, root).select("source_file", "event_data")


def with_lineage(scan: DataFrame, loaded_at: dt.datetime | str | None = None,
                 use_file_time: bool = False) -> DataFrame:
    """Raw rows with lineage: event_data, source_file, file_row_number (1-based among
    the non-blank lines of the file) and loaded_at (the run time, or each file's
    modification time with ``use_file_time``).

    Triggers one small job: the per-split line counts are checkpointed to the
    shared checkpoint folder before being joined back.
    """
    splits = (scan.groupBy("source_file", "_block")
              .agg(F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines")))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    splits = splits.select("source_file", "_block", "_first_id", "_offset").checkpoint(eager=True)
    if splits.count() <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    loaded = (utc_wall_clock("_file_time") if use_file_time
              else as_timestamp_ntz(loaded_at))
    return (scan.join(splits, ["source_file", "_block"])
            .select("event_data", "source_file",
                    (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).alias("file_row_number"),
                    loaded.alias("loaded_at")))


def rejected_files(lineage: DataFrame) -> DataFrame:
    """Files with at least one line that is not exactly one JSON value: their non-blank
    lines, how many of them are bad, and the row number of the first bad one."""
    bad = F.col("event_data").isNull()
    return (lineage.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("total_lines"), F.count_if(bad).alias("bad_lines"),
                 F.min(F.when(bad, F.col("file_row_number"))).alias("first_bad_row"))
            .filter(F.col("bad_lines") > 0))


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files that hold the same lines in the same order as a file that landed earlier.

    ``lines`` has source_file, line_no, body and landed_at, blank lines included;
    repeated rows count once. Files are compared by a digest of their lines' digests,
    so no text is shuffled. The load knows files by name only and takes the events
    of such a file in again.
    """
    files = (lines.select("source_file", "landed_at", F.struct("line_no", F.sha2("body", 256).alias("digest")).alias("line"))
             .groupBy("source_file")
             .agg(F.max("landed_at").alias("landed_at"), F.array_sort(F.collect_set("line")).alias("all"))
             .select("source_file", "landed_at", F.size("all").cast("bigint").alias("lines"),
                     F.sha2(F.array_join("all.digest", ""), 256).alias("content")))
    originals = files.groupBy("content").agg(F.min_by("source_file", F.struct("landed_at", "source_file"))
                                             .alias("original_file"))
    return (files.join(originals, "content").filter(F.col("source_file") != F.col("original_file"))
            .select("source_file", "landed_at", "original_file", "lines"))


def payload_fields(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Every path and value type inside the raw documents, with the number of documents
    that have it and the first landing time of their files.

    Paths are object keys joined by dots, with ``[]`` for the elements of an array.
    ``landed`` has source_file and landed_at. The documents are opened one level at a
    time, as deep as the deepest one goes.
    """
    spark = raw.sparkSession
    row = ["source_file", "file_row_number"]
    level = raw.select(*row, F.lit("").alias("path"), F.col("event_data").alias("value"))
    found = None
    while True:
        inner = (level.filter(F.schema_of_variant("value").rlike("^(OBJECT|ARRAY)"))
                 .lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).toDF("_pos", "_key", "_value"))
                 .select(*row, F.when(F.col("_key").isNull(), F.concat("path", F.lit("[]")))
                         .when(F.col("path") == "", F.col("_key"))
                         .otherwise(F.concat_ws(".", "path", "_key")).alias("path"), F.col("_value").alias("value")))
        level = stored(inner, "payload-level")
        if level.isEmpty():
            break
        kind = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
        name = (F.when(kind == "VOID", "null").when(kind.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(kind))
                .otherwise("number"))
        per_file = (level.select(*row, "path", name.alias("value_type")).distinct()
                    .groupBy("source_file", "path", "value_type").agg(F.count(F.lit(1)).alias("n")))
        found = per_file if found is None else found.union(per_file)
    if found is None:
        return spark.createDataFrame([], "path string, value_type string, documents bigint, first_landed_at timestamp")
    return (found.join(landed, "source_file", "left").groupBy("path", "value_type")
            .agg(F.sum("n").alias("documents"), F.min("landed_at").alias("first_landed_at")))


def skip_bad_files(lineage: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """All rows of files whose every line parsed; any unparseable line rejects its
    whole file. Kept rows are unchanged. ``rejected`` are the rejected files, if
    they are known already."""
    bad = (rejected_files(lineage) if rejected is None else rejected).select("source_file")
    return lineage.join(bad, "source_file", "left_anti").select(*lineage.columns)


def load_new_files(raw: DataFrame | None, scanned: DataFrame) -> DataFrame:
    """The next raw table: every previous row, plus the scanned rows of files whose
    name the raw table does not hold. A loaded file is never reloaded, even if it
    changed; a NULL name in the raw table blocks nothing."""
    if raw is None:
        return scanned
    loaded = raw.select("source_file").filter(F.col("source_file").isNotNull()).distinct()
    new = scanned.join(loaded, "source_file", "left_anti").select(*raw.columns)
    return raw.unionByName(new)


def match_by_name(raw: DataFrame, targets: list[str], col: str = "event_data") -> DataFrame:
    """Top-level JSON keys mapped to target columns ignoring case: an exact-case key
    wins over other spellings, strings give their text and numbers their JSON
    text; JSON null, missing keys and non-object documents give NULL. Nested keys
    are not searched."""
    doc = F.col(col)
    as_map = F.try_variant_get(doc, "$", "map<string,variant>")
    out = []
    for t in targets:
        exact = F.try_variant_get(doc, f"$['{t}']", "variant")
        folded = F.map_values(F.map_filter(as_map, lambda k, v: F.lower(k) == F.lit(t.lower())))
        chosen = F.coalesce(exact, F.get(folded, 0))
        out.append(F.try_variant_get(chosen, "$", "string").alias(t))
    return raw.select("source_file", "file_row_number", *out)


def list_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under the root: relative path, stored size and modification time.
    File contents are not read."""
    root_uri = root_path(spark, root)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    return files.select(relative_path(F.col("path"), root_uri).alias("path"),
                        F.col("length").cast("bigint").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"))


def landing_arrivals(spark: SparkSession, root: str, day: dt.date | str) -> DataFrame:
    """Files and bytes per hour folder under ``raw-events/YYYY/MM/DD/`` of one day;
    no rows when nothing arrived (a missing folder is not an error)."""
    d = dt.date.fromisoformat(str(day)[:10])
    day_dir = f"{root.rstrip('/')}/raw-events/{d:%Y/%m/%d}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(day_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    empty = spark.createDataFrame([], "hour int, files bigint, bytes bigint")
    if not fs.exists(hpath):
        return empty
    files = list_landing_files(spark, day_dir)
    hour = F.regexp_extract(F.col("path"), r"^(\d{2})/", 1)
    return (files.filter(hour != "")
            .groupBy(hour.cast("int").alias("hour"))
            .agg(F.count_distinct("path").alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes")))
