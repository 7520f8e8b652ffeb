"""Exact similarity join of documents on their word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. All shingles get one global order, rarest first. A set can
only reach the threshold with another if the two share one of their rarest
shingles, so only those are exchanged to find candidate pairs. The global order
is also cut into fragments: the overlap of a pair is counted in each fragment
separately and summed per pair, so no task ever needs two whole sets.

Equal sets are joined once and stand for all their documents. In groups of near
copies, each set is first compared with the group's most central one;
only sets that are still apart afterwards are compared with each other. Every
pair that could link two groups is compared, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.graph import components
from cartwheel.llm.storage import documents
from cartwheel.llm.text import mixed, shingle_sets, slices
from cartwheel.sources.tables import stored

#: The top bits of a shingle's hash name its bucket; buckets are ordered by how many shingles they hold.
BUCKET_BITS = 18
#: Fragments of the global order in which overlaps are counted.
FRAGMENTS = 4
#: Open pairs per shared shingle row up to which all pairs that are still apart are compared at once.
PAIRS_PER_ROW = 8
#: Bits of the filter that tells which sets a comparison needs.
FILTER_WORDS = 1 << 18

_LOW = np.uint64((1 << (64 - BUCKET_BITS)) - 1)
_SHIFT = np.uint64(64 - BUCKET_BITS)


def near_groups(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Letters A-Z are lower-cased. A text with fewer than ``words`` words has its
    whole word sequence as its one shingle. Null, empty and blank texts have no
    shingles and are linked with nothing: their component_id is their doc_id.
    Two documents link when ``100 * intersection >= percent * union``;
    component_id is the smallest doc_id reachable by links. Repeated rows each
    get a result row; a null doc_id never becomes a component_id unless no
    other id is in the group. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranks = _bucket_ranks(rows, words)
    sets = stored(rows.mapInArrow(_described(words, percent, ranks),
                                  "doc_id long, set_id long, n_shingles int, rare array<long>"), "shingle-sets")
    roots = _joined(rows, sets, words, percent, ranks)
    members = sets.select("doc_id", "set_id", "n_shingles").join(
        roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    first = members.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first_id"))
    return members.join(first, "root", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
        F.coalesce("first_id", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest id of its group of near copies."""
    kept = near_groups(docs, words, percent).where("doc_id <=> component_id").select(
        F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents: four-word shingles, similarity of at least 85 %."""
    return near_groups(documents(spark, folder))


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _bucket_ranks(rows: DataFrame, words: int) -> np.ndarray:
    """Rank of each hash bucket by the number of shingles of all documents in it."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in slices(batches):
            found = [s >> _SHIFT for s in shingle_sets(_texts(batch), words)]
            if found:
                counts += np.bincount(np.concatenate(found).astype(np.int64), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bucket", "n"])

    totals = rows.select("text").mapInArrow(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    for bucket, n in totals.collect():
        counts[bucket] = n
    ranks = np.empty(len(counts), dtype=np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks


def _ordered(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The same shingles, renamed so that their values follow the global order, and sorted."""
    return np.sort((ranks[(shingles >> _SHIFT).astype(np.int64)] << _SHIFT) | (shingles & _LOW))


def _set_id(shingles: np.ndarray) -> int:
    return int(mixed(np.add.reduce(mixed(shingles + np.uint64(1)), keepdims=True)
                     + np.uint64(len(shingles))).view(np.int64)[0])


def _described(words: int, percent: int, ranks: np.ndarray) -> Callable:
    """Per document its set's id and size; the first time a task meets a set, also its rarest shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            ids, sizes, rare = [], [], []
            for shingles in shingle_sets(_texts(batch), words):
                n = len(shingles)
                set_id = _set_id(shingles) if n else None
                ids.append(set_id)
                sizes.append(n)
                if n and set_id not in seen:
                    seen.add(set_id)
                    rare.append(_ordered(shingles, ranks)[:n + (-percent * n // 100) + 1].view(np.int64))
                else:
                    rare.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()),
                 pa.array(rare, pa.list_(pa.int64()))], ["doc_id", "set_id", "n_shingles", "rare"])
    return run


def _joined(rows: DataFrame, sets: DataFrame, words: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """(node, root) of every set that is linked with a set of smaller id."""
    by_shingle = Window.partitionBy("shingle")
    shared = stored(
        sets.where("rare is not null").select(
            "set_id", F.col("n_shingles").alias("n"), F.posexplode("rare").alias("at", "shingle"))
        .select("shingle", "set_id", "n", (F.col("n") - F.col("at")).alias("left"))
        .withColumn("other", F.min("set_id").over(by_shingle) < F.max("set_id").over(by_shingle))
        .where("other").drop("other").distinct(), "shared-shingles")
    n_rows = shared.count()
    roots = edges = None
    while True:
        members = shared.withColumn("root", F.col("set_id")) if roots is None else stored(shared.join(
            roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left").withColumn(
            "root", F.coalesce("root", "set_id")), "rooted-sets")
        groups = members.groupBy("shingle", "root").count().groupBy("shingle").agg(
            F.sum("count").alias("size"), F.sum(F.expr("count * count")).alias("inner")).where("size * size > inner")
        crossing = groups.agg(F.sum(F.expr("(size * size - inner) div 2"))).first()[0] or 0
        if not crossing:
            break
        all_pairs = roots is not None and crossing <= PAIRS_PER_ROW * n_rows
        open_members = stored(members.join(groups.select("shingle", "size"), "shingle"), "open-sets")
        pairs = _all_pairs(open_members, percent) if all_pairs else _central_pairs(open_members, percent)
        found = stored(_linked(stored(pairs, "pairs"), rows, words, percent, ranks), "links")
        n_found = found.count()
        if not all_pairs and not n_found:
            found = stored(_linked(stored(_all_pairs(open_members, percent), "pairs"), rows, words, percent, ranks),
                           "links")
            all_pairs = True
        edges = found if edges is None else edges.union(found)
        roots = components(edges)
        if all_pairs:
            break
    return roots if roots is not None else sets.sparkSession.createDataFrame([], "node long, root long")


def _may_link(percent: int) -> str:
    """Whether sets x and y can reach the threshold if this is the first shingle they share.

    Their sizes must be near enough, and what follows in the shorter rest must
    still hold the overlap that the threshold asks for.
    """
    return (f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) and "
            f"{100 + percent} * least(x.left, y.left) >= {percent} * (x.n + y.n)")


def _all_pairs(members: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets from different components that can still reach the threshold.

    The smaller set of a pair must share one of its very rarest shingles, so
    shingles that many sets list late bring no pairs. Of the pairs found, the rare
    shingles that both sets list are counted. Up to the earlier end of the two
    lists these are all that the sets share; of the rest, they can share no more
    than what one set has left.
    """
    x, y = members.where(f"{100 + percent} * left >= {2 * percent} * n").alias("x"), members.alias("y")
    pairs = x.join(y, F.expr(
        "x.shingle = y.shingle and x.root <> y.root and (x.n < y.n or x.n = y.n and x.set_id < y.set_id) "
        f"and {_may_link(percent)}")).select(
        F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b")).distinct()
    lists = members.groupBy("set_id").agg(F.collect_list("shingle").alias("rare"))
    rest = f"({percent} * n_b + 99) div 100 - 1"
    return pairs.join(lists.select(F.col("set_id").alias("a"), F.col("rare").alias("rare_a")), "a").join(
        lists.select(F.col("set_id").alias("b"), F.col("rare").alias("rare_b")), "b").where(
        f"{100 + percent} * (size(array_intersect(rare_a, rare_b)) + {rest}) >= {percent} * (n_a + n_b)").select(
        "a", "b", "n_a", "n_b")


def _central_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each set with the most central set it shares a shingle with: the one whose shingles most others hold."""
    weight = members.groupBy("set_id").agg(F.sum("size").alias("weight"))
    weighted = members.join(weight, "set_id")
    centre = weighted.groupBy("shingle").agg(F.max(F.struct(
        "weight", "set_id", "n", "left", "root")).alias("c")).select("shingle", "c.*")
    return weighted.alias("x").join(centre.alias("y"), F.expr(
        f"x.shingle = y.shingle and x.root <> y.root and {_may_link(percent)}")).groupBy(
        F.col("x.set_id").alias("a"), F.col("x.n").alias("n_a")).agg(
        F.max(F.struct("y.weight", "y.set_id", "y.n")).alias("c")).select(
        "a", F.col("c.set_id").alias("b"), "n_a", F.col("c.n").alias("n_b"))


def _linked(pairs: DataFrame, rows: DataFrame, words: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold, by summing exact overlaps over the fragments."""
    wanted = np.zeros(FILTER_WORDS, dtype=np.uint64)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    for word, bits in ids.groupBy(F.expr(f"pmod(id, {FILTER_WORDS})").alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(id div {FILTER_WORDS}, 64) as int))"))).collect():
        wanted[word] = bits & ((1 << 64) - 1)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            out: tuple[list, list, list] = ([], [], [])
            for shingles in shingle_sets(_texts(batch), words):
                if not len(shingles) or (set_id := _set_id(shingles)) in seen:
                    continue
                bit = abs(set_id) // FILTER_WORDS * (1 if set_id >= 0 else -1) % 64
                if not int(wanted[set_id % FILTER_WORDS]) >> bit & 1:
                    continue
                seen.add(set_id)
                ordered = _ordered(shingles, ranks)
                cuts = np.searchsorted(ordered, _CUTS)
                for part, piece in enumerate(np.split(ordered, cuts)):
                    if len(piece):
                        for column, value in zip(out, (set_id, part, piece.tobytes())):
                            column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()),
                                              pa.array(out[2], pa.binary())], ["set_id", "part", "piece"])

    parts = rows.select("text").mapInArrow(pieces, "set_id long, part int, piece binary").dropDuplicates(
        ["set_id", "part"])
    split = pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))))
    both = split.join(parts.select(F.col("set_id").alias("a"), "part", F.col("piece").alias("piece_a")), ["a", "part"]
                      ).join(parts.select(F.col("set_id").alias("b"), "part", F.col("piece").alias("piece_b")),
                             ["b", "part"])
    return both.select("a", "b", "n_a", "n_b", "piece_a", "piece_b").mapInArrow(
        _overlaps, "a long, b long, n_a int, n_b int, shared long").groupBy("a", "b", "n_a", "n_b").agg(
        F.sum("shared").alias("shared")).where(
        f"100 * shared >= {percent} * (n_a + n_b - shared)").select("a", "b")


_CUTS = np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64((1 << 64) // FRAGMENTS)


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        shared = []
        for x, y in zip(batch.column("piece_a").to_pylist(), batch.column("piece_b").to_pylist()):
            both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
            shared.append(int(np.count_nonzero(both[1:] == both[:-1])))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "n_a", "n_b")),
                                          pa.array(shared, pa.int64())], ["a", "b", "n_a", "n_b", "shared"])
