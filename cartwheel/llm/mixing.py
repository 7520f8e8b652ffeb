"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source is wanted the same fractional number of times. The
whole part is taken as it is; the fractions are rounded together. Documents are
paired, and words are moved from one fraction to the other, in a direction drawn
at random, until one of the two is taken wholly or not at all. A pair's expected
words never change, so a source's taken words stay at its target until a single
fraction is left per group. These residuals climb a tree of ever fewer groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.storage import documents
from cartwheel.llm.text import WORD
from cartwheel.sources.tables import stored

#: Documents rounded together in a group of the lowest level, on average, and groups merged per level.
GROUP_ROWS = 20_000
FAN_IN = 64

_ROWS = "row_id long, source string, size long, class int, bucket int, share double"


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """(source, weight): weights repeat over the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    steps = F.array(*[F.lit(float(w)) for w in cycle])
    return docs.select(F.col("source").cast("string").alias("source")).distinct().select(
        "source", F.element_at(steps, (F.row_number().over(order) - 1) % len(cycle) + 1).alias("weight"))


def targets(sizes: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """(source, source_size, target) from per-source sizes and weights.

    The sources share the sum of all sizes by weight. A target stops at
    ``max_repeats`` times the source's size; the excess is shared again among
    the others. The common rate of words per weight is found from one ordered
    pass over the sources: sources reach their limit in the order of limit per
    weight. A source without a weight gets the target 0.
    """
    limited = sizes.join(weights.withColumnRenamed("source", "w_source"),
                         F.col("source").eqNullSafe(F.col("w_source")), "left").drop("w_source").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("limit"))
    order = Window.orderBy("ratio", F.col("source").asc_nulls_first())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rates = limited.where("weight > 0").withColumn("ratio", F.col("limit") / F.col("weight")).select(
        "ratio", ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                  / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
                  ).alias("rate"))
    rate = rates.agg(F.coalesce(F.min(F.when(F.col("rate") <= F.col("ratio"), F.struct("ratio", "rate")))["rate"],
                                F.max("ratio"), F.lit(0.0)).alias("rate"))
    return limited.join(F.broadcast(rate)).select(
        "source", "source_size", F.least("limit", F.col("rate") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns doc_id, size (words), source_size, target, copies and taken (words,
    repeats counted). Null texts and texts without words have size 0 and are
    taken as often as their source's whole part says. A null source is a source
    of its own. The result depends on the rows and ``seed`` only, not on how the
    rows are partitioned; repeated rows of one doc_id are rounded separately.
    """
    sized = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(targets(per_source, weights, max_repeats).withColumn(
        "wanted", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))),
        "targets")
    planned = sized.join(plan.withColumnRenamed("source", "p_source"),
                         F.col("source").eqNullSafe(F.col("p_source"))).drop("p_source")
    groups = max(1, math.ceil(sized.count() / GROUP_ROWS))
    whole = F.floor("wanted")
    share = F.col("wanted") - whole
    rounded = _rounded(planned.where((share > 0) & (F.col("size") > 0)).select(
        F.col("doc_id").alias("row_id"), "source", "size", F.floor(F.log2("size")).cast("int").alias("class"),
        F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int").alias("bucket"), share.alias("share")), groups, seed)
    extra = rounded.groupBy("row_id", "source", "size").agg(F.sum("share").cast("int").alias("extra"),
                                                           F.count("*").alias("n"))
    same = (F.col("doc_id").eqNullSafe(F.col("row_id")) & F.col("source").eqNullSafe(F.col("e_source"))
            & (F.col("size") == F.col("e_size")))
    turn = F.row_number().over(Window.partitionBy("doc_id", "source", "size").orderBy("wanted"))
    joined = planned.withColumn("turn", turn).join(
        extra.withColumnsRenamed({"source": "e_source", "size": "e_size"}), same, "left")
    copies = whole + F.when(F.col("turn") <= F.coalesce("extra", F.lit(0)), 1).otherwise(0)
    return joined.select("doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"),
                         (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each repeated as often as the mix takes it. Repeated rows of one doc_id count once."""
    copies = mix(docs, weights, max_repeats, seed).groupBy(F.col("doc_id").alias("mix_id")).agg(
        F.max("copies").alias("mix_copies")).where("mix_copies > 0")
    columns = [docs[c] for c in docs.columns]
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["mix_id"])).select(
        *columns, F.explode(F.sequence(F.lit(1), "mix_copies")).alias("mix_turn")).drop("mix_turn")


def _rounded(rows: DataFrame, groups: int, seed: int) -> DataFrame:
    """Every row with share 0 or 1. Each level rounds within its groups and passes one residual per group up."""
    done = None
    while True:
        last = groups == 1
        step = stored(rows.repartition("source", "class", "bucket").sortWithinPartitions(
            "source", "class", "bucket", "size", "row_id").mapInPandas(_pairing(seed), _ROWS), "rounded")
        settled = step.where("share in (0, 1)")
        done = settled if done is None else done.union(settled)
        rows = step.where("share not in (0, 1)")
        if last:
            break
        groups = math.ceil(groups / FAN_IN)
        rows = rows.withColumn("bucket", F.col("bucket") % groups)
    # one residual per source and size class is left: a few per source
    final = rows.repartition("source").sortWithinPartitions("source", F.desc("size"), "row_id").mapInPandas(
        _settled, _ROWS)
    return done.union(final)


def _draw(seed: int, a: int, b: int) -> float:
    """A number from 0 to 1 that depends on the arguments only."""
    x = (seed * 0x9E3779B97F4A7C15 + a * 0xBF58476D1CE4E5B9 + b * 0x94D049BB133111EB + 1) & 0xFFFFFFFFFFFFFFFF
    for _ in range(2):
        x = ((x ^ (x >> 31)) * 0xD6E8FEB86659FD93) & 0xFFFFFFFFFFFFFFFF
    return (x ^ (x >> 32)) / 2**64


def _pairing(seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # key, row and share of the one open document of the current group
        for batch in batches:
            out = []
            ids = batch["row_id"].astype("object").where(batch["row_id"].notna(), None)
            sources = batch["source"].astype("object").where(batch["source"].notna(), None)
            for row_id, source, size, kind, bucket, share in zip(
                    ids, sources, batch["size"], batch["class"], batch["bucket"], batch["share"]):
                row = (row_id, source, size, kind, bucket)
                if held is None or held[0][1:2] + held[0][3:] != row[1:2] + row[3:]:
                    if held is not None:
                        out.append((*held[0], held[1]))
                    held = (row, share)
                    continue
                other, p = held
                up = min((1 - p) * other[2], share * size)  # words the held one can take from this one
                down = min(p * other[2], (1 - share) * size)
                if _draw(seed, int(other[0] or 0), int(row_id or 0)) * (up + down) < down:
                    p, share = ((1.0, share - up / size) if up == (1 - p) * other[2] else (p + up / other[2], 0.0))
                else:
                    p, share = ((0.0, share + down / size) if down == p * other[2] else (p - down / other[2], 1.0))
                p, share = _snapped(p), _snapped(share)
                if p in (0.0, 1.0):
                    out.append((*other, p))
                    held = (row, share)
                else:
                    out.append((*row, share))
                    held = (other, p)
            yield _frame(out)
        if held is not None:
            yield _frame([(*held[0], held[1])])
    return run


def _snapped(p: float) -> float:
    """Shares within rounding error of 0 or 1 are whole."""
    return 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p


def _settled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Take or leave a source's last residuals, largest first, so that their words come nearest to what they owe."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    rows = pd.concat(held)
    for _, group in rows.groupby("source", dropna=False, sort=False):
        sizes, rest = group["size"].to_numpy(dtype=float), float(group["size"].sum())
        owed, taken = float((group["share"] * group["size"]).sum()), []
        for size in sizes:
            rest -= size
            take = size <= owed or size - owed < owed - rest
            owed -= size * take
            taken.append(float(take))
        yield group.assign(share=taken)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["row_id", "source", "size", "class", "bucket", "share"])
    return frame.astype({"row_id": "Int64", "size": np.int64, "class": np.int32, "bucket": np.int32, "share": float})


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to source weights of 5, 2 and 1 in turn."""
    docs = documents(spark, folder)
    return mix(docs, cycled_weights(docs))
