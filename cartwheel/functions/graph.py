"""Connected components of large edge tables, by star contraction on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.tables import discard, stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that is not the smallest of its component.

    ``edges`` has columns a and b of one sortable type. Each pass
    hangs every node under the smallest node it sees, first from its larger and
    then from its smaller neighbours, until nothing moves; the number of passes
    grows with the logarithm of a component's size. Minima are combined before
    the shuffle, so a node with very many neighbours does not gather them in
    one task. Edges with a null end or two equal ends are ignored.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "edges")
    state = _state(links)
    while state[0]:
        before, links = links, stored(_contracted(links), "edges")
        discard(before)
        after = _state(links)
        if after == state:
            break
        state = after
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def _contracted(links: DataFrame) -> DataFrame:
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
    lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = large.join(lowest, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(lowest).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
