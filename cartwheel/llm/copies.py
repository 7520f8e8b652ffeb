"""Exact de-duplication by content hash, with the bytes compared inside each hash group."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.storage import documents


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does just that, and fast, where a text is all ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def copy_groups(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the document kept for its text.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Rows are grouped by the 128-bit hash of the text and, inside a hash, by the
    text itself, so a collision never merges different texts. Copies are counted
    before the shuffle, so a text with very many copies arrives as one row per
    task. ``keep`` names the id that stays: "largest" or "smallest". Repeated
    rows of one doc_id count as copies but share one kept flag; a null doc_id
    stays only if all ids of its text are null.

    Returns doc_id, keep_id, group_size, kept and text_sha256.
    """
    pick = {"largest": F.max, "smallest": F.min}[keep]
    texts = docs.select("doc_id", ascii_lower(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("normal"))
    hashed = texts.withColumn("hash", F.unhex(F.md5("normal")))
    groups = hashed.groupBy("hash", "normal").agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size")
                                                  ).select("hash", F.sha2("normal", 256).alias("text_sha256"),
                                                           "keep_id", "group_size")
    rows = hashed.select("doc_id", "hash", F.sha2("normal", 256).alias("text_sha256"))
    return rows.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document's text."""
    return copy_groups(documents(spark, folder))
