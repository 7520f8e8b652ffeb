"""Reading and joining the tables of the corpus tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a table folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


#: Rows up to which a table of a few numbers per row is sent to every executor.
SMALL_ROWS = 1_000_000


def with_small(df: DataFrame, small: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``df`` with a table of short rows, which is broadcast only if it has at most SMALL_ROWS rows."""
    if small.count() <= SMALL_ROWS:
        small = F.broadcast(small)
    return df.join(small, key, how)


#: Rows of the table of bits that stands for a large set of keys.
SIEVE_ROWS = 1 << 20


def may_have(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``df`` with a column ``maybe``: false if ``key``, a 64-bit hash, is surely not in ``keys``.

    Every executor gets a table of bits whose size does not grow with the keys.
    """
    word, bit = F.expr(f"{key} & {SIEVE_ROWS - 1}"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned({key}, 58) as int))")
    bits = keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return df.join(F.broadcast(bits), word == F.col("_word"), "left").withColumn(
        "maybe", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_word", "_bits")


def with_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key``, a 64-bit hash, is in ``keys`` (one column).

    Many keys are not sent to every executor; most other rows are ruled out before
    the join has to move them.
    """
    if keys.count() <= SMALL_ROWS:
        return df.join(F.broadcast(keys), key, "left_semi")
    return may_have(df, keys, key).where("maybe").drop("maybe").join(keys, key, "left_semi")
