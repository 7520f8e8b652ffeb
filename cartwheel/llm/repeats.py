"""Removal of long byte strings that occur more than once in a corpus.

Every byte that lies in a string of ``length`` bytes which also starts somewhere
else goes. Each such string holds an anchor: its smallest hashed piece, the same
wherever the string occurs. Consecutive strings with one anchor form a run. What
all strings of a run have in common is its core. A run whose core occurs nowhere
else is done with, and a run that occurs as a whole again goes as a whole. Only
the others, at the edges of copies, are cut into shorter runs and looked at
again, down to single strings. All hashes come from running sums over the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.storage import documents, may_have
from cartwheel.llm.text import mixed, slices
from cartwheel.sources.tables import stored

#: Bytes of the pieces from which anchors are chosen; shorter if the strings are.
PIECE = 64
#: Bytes hashed together, unless one text is longer.
BLOCK_BYTES = 1 << 18
#: Strings of a run at each level; the first holds all strings of an anchor.
WIDTHS = (1 << 30, 20, 1)
#: Turns in which the runs of a closer look are compared, each for some of the cores: what is shuffled at once gets smaller.
TURNS = 2
#: Size of the filter that tells which cores need a closer look.
FILTER_WORDS = 1 << 18
#: Ranges up to which they are sent to every executor instead of moving the texts that have any.
SMALL_RANGES = 100_000

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE_BITS = np.uint64(28)


class _Sums:
    """Hashes of any substrings of one buffer."""
    _up = _down = np.ones(1, dtype=np.uint64)

    def __init__(self, raw: np.ndarray):
        n = len(raw) + 1
        if len(_Sums._up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("_up", _BASE), ("_down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(_Sums, name, np.cumprod(steps))
        self._total = np.zeros(n, dtype=np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _Sums._up[:n - 1], out=self._total[1:])

    def hashes(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self._total[ends] - self._total[starts]) * self._down_at(starts))

    @staticmethod
    def _down_at(starts: np.ndarray | slice) -> np.ndarray:
        return _Sums._down[starts]


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive keys, from minima towards both ends of equal parts."""
    n = len(keys)
    parts = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    parts[:n] = keys
    parts = parts.reshape(-1, width)
    ahead = np.minimum.accumulate(parts, axis=1).ravel()
    behind = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _runs(texts: list[bytes], length: int) -> Iterator[tuple]:
    """Per block: sums over its bytes; and for each run its text's begin and number, first place, size and anchor."""
    piece = min(PIECE, length)
    block: list[int] = []
    size = 0
    for k, text in enumerate([*texts, None]):
        if text is not None and len(text) >= length:
            block.append(k)
            size += len(text)
        if block and (text is None or size >= BLOCK_BYTES):
            raw = np.frombuffer(b"".join(texts[i] for i in block), dtype=np.uint8)
            sizes = np.array([len(texts[i]) for i in block])
            begins = np.cumsum(sizes) - sizes
            sums = _Sums(raw)
            n = len(raw) - piece + 1
            keys = (sums.hashes(slice(0, n), slice(piece, piece + n)) >> _PLACE_BITS << _PLACE_BITS) | np.arange(
                n, dtype=np.uint64)
            anchors = _smallest(keys, length - piece + 1) & np.uint64((1 << 28) - 1)
            valid = np.ones(len(anchors) + length, dtype=bool)
            for end in begins + sizes:  # no string reaches over the end of a text
                valid[end - length + 1:end] = False
            valid = valid[:len(anchors)]
            change = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (valid[1:] != valid[:-1])]))
            ends = np.concatenate([change[1:], [len(anchors)]])
            firsts, ends = change[valid[change]], ends[valid[change]]
            of = np.searchsorted(begins, firsts, "right") - 1
            places = anchors[firsts].astype(np.int64)
            yield sums, begins[of], np.array(block)[of], firsts, ends - firsts, places
            block, size = [], 0


def _text_id(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def _distinct_texts(batch: pa.RecordBatch, seen: dict[int, int]) -> tuple[list[bytes], list[int], list[int]]:
    """Texts of a batch that the task has met less than twice, with their ids, and how often they occur in the batch."""
    texts: dict[int, bytes] = {}
    counts: dict[int, int] = {}
    for text in batch.column("text").cast(pa.binary()):
        value = text.as_py() or b""
        key = _text_id(value)
        if seen.get(key, 0) < 2:
            texts[key] = value
            counts[key] = counts.get(key, 0) + 1
    for key, n in counts.items():
        seen[key] = seen.get(key, 0) + n
    return list(texts.values()), list(texts), list(counts.values())


def _cut(sums: _Sums, length: int, width: int, firsts: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> tuple:
    """Cut runs where the distance from string to anchor passes a multiple of ``width``.

    Returns the run each part comes from, its first place and size, and the hashes
    of its core and of all it covers. A core depends on the distances alone, so it
    is the same for all copies, however much of the run they hold.
    """
    farthest = (places - firsts) // width
    counts = farthest - (places - firsts - sizes + 1) // width + 1
    of = np.repeat(np.arange(len(firsts)), counts)
    step = farthest[of] - (np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts))
    place = places[of]
    most = np.minimum((step + 1) * width - 1, length - min(PIECE, length))
    start = np.maximum(firsts[of], place - most)
    end = np.minimum(firsts[of] + sizes[of], place - step * width + 1)
    core = sums.hashes(place - step * width, place - most + length)
    content = mixed(sums.hashes(start, end - 1 + length) + (place - start).astype(np.uint64))
    return of, start, end - start, core.view(np.int64), content.view(np.int64)


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """(text_id, starts, ends): the byte ranges to remove, unmerged, of every text that has any.

    Copies of a text are looked at once or twice per task and count as often as
    they occur. text_id is a 64-bit hash of the text's bytes.
    """
    texts = docs.select(F.col("text").cast("string").alias("text")).where(f"octet_length(text) >= {length}")
    by_core, by_run = Window.partitionBy("core"), Window.partitionBy("core", "content")
    ranges, filters = None, []
    for level, width in enumerate(WIDTHS):
        last = level == len(WIDTHS) - 1
        turns = TURNS if level else 1
        found = []
        for turn in range(turns):
            runs = texts.mapInArrow(_parts(length, filters, width, turn, turns),
                                    "text_id long, at int, size int, core long, content long, n int")
            rows = runs.withColumn("everywhere", F.sum("n").over(by_core)).where("everywhere > 1").withColumn(
                "alike", F.sum("n").over(by_run)).select("text_id", "at", "size", "core", "alike")
            found.append(stored(rows.where("alike > 1") if last else rows, "repeated-runs"))
        repeated = reduce(DataFrame.union, found)
        whole = repeated.where("alike > 1").select(
            "text_id", F.col("at").alias("start"), F.expr(f"at + size - 1 + {length}").alias("end"))
        ranges = whole if ranges is None else ranges.union(whole)
        if not last:
            filters = [*filters, (width, _filter(repeated.where("alike = 1").select("core")))]
    return ranges.distinct().groupBy("text_id").agg(F.collect_list("start").alias("starts"),
                                                    F.collect_list("end").alias("ends"))


def _filter(cores: DataFrame) -> np.ndarray:
    """A bit for each core, found again by its hash. Other cores that share a bit only cost a needless look."""
    wanted = np.zeros(FILTER_WORDS, dtype=np.uint64)
    for word, bits in cores.groupBy(F.expr(f"core & {FILTER_WORDS - 1}").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(core, 58) as int))"))).collect():
        wanted[word] = bits & ((1 << 64) - 1)
    return wanted


def _parts(length: int, filters: list[tuple[int, np.ndarray]], width: int, turn: int = 0, turns: int = 1):
    """Runs of at most ``width`` strings, of those that pass every level's filter and whose core has its ``turn``.

    A run that a task has met before as a whole is not cut again: what it holds is
    known to occur, and one copy is enough to find the others' strings in it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        met: list[set[int]] = [set() for _ in filters]
        for batch in slices(batches):
            values, ids, counts = _distinct_texts(batch, seen)
            ids, counts = np.array(ids, dtype=np.int64), np.array(counts, dtype=np.int32)
            for sums, begins, of, firsts, sizes, places in _runs(values, length):
                for (passed, wanted), known in zip(filters, met):
                    part, firsts, sizes, core, content = _cut(sums, length, passed, firsts, sizes, places)
                    bit = core.view(np.uint64) >> np.uint64(58)
                    open_ = np.flatnonzero(wanted[core & (FILTER_WORDS - 1)] >> bit & np.uint64(1))
                    new = [k for k, c in zip(open_.tolist(), content[open_].tolist())
                           if c not in known and not known.add(c)]
                    firsts, sizes, part = firsts[new], sizes[new], part[new]
                    begins, of, places = begins[part], of[part], places[part]
                part, firsts, sizes, core, content = _cut(sums, length, width, firsts, sizes, places)
                if turns > 1:
                    part, firsts, sizes, core, content = (a[core % turns == turn] for a in (part, firsts, sizes, core, content))
                if len(part):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[of[part]]), pa.array((firsts - begins[part]).astype(np.int32)),
                         pa.array(sizes.astype(np.int32)), pa.array(core), pa.array(content), pa.array(counts[of[part]])],
                        ["text_id", "at", "size", "core", "content", "n"])
    return run


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, removed (merged byte ranges) and kept (the remaining bytes) of every row of ``docs``.

    Texts are taken as UTF-8 bytes, null as empty. A string counts as repeated if
    it starts at two places of the corpus, of one text too; matches never reach
    over the end of a text, and all strings are judged on the texts as they come.
    Repeated rows are copies of each other.
    """
    spans = stored(repeated_spans(docs, length).mapInArrow(
        _merged_ranges, "span_text long, removed array<struct<first:int,last:int>>"), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, kept = [], []
            removed = [spans or [] for spans in batch.column("removed").to_pylist()]
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), removed):
                text = text or b""
                bounds = [0, *(x for span in spans for x in (span["first"], span["last"])), len(text)]
                sizes.append(len(text))
                kept.append(b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, _SPANS), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [_text_id(text.as_py() or b"") for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.int64())], ["doc_id", "text", "span_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        named, f"doc_id {kind}, text string, span_text long")
    if (spans.agg(F.sum(F.size("removed"))).first()[0] or 0) <= SMALL_RANGES:
        found = rows.join(F.broadcast(spans), "span_text", "left").select("doc_id", "text", "removed")
    else:  # only texts that may lose something are moved
        sifted = may_have(rows, spans.select("span_text"), "span_text")
        found = sifted.where("maybe").join(spans, "span_text", "left").select("doc_id", "text", "removed").union(
            sifted.where("not maybe").select("doc_id", "text", F.lit(None).cast(spans.schema["removed"].dataType)))
    return found.mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, removed array<struct<first:int,last:int>>, kept binary")


_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _merged_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged = [[{"first": a, "last": b} for a, b in _merged(starts.values, ends.values)]
                  for starts, ends in zip(batch.column("starts"), batch.column("ends"))]
        yield pa.RecordBatch.from_arrays([batch.column("text_id"), pa.array(merged, _SPANS)], ["span_text", "removed"])


def _merged(starts: pa.Array, ends: pa.Array) -> list[tuple[int, int]]:
    """The ranges as few as cover the same bytes, in order."""
    starts, ends = starts.to_numpy(), ends.to_numpy()
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    gaps = np.flatnonzero(starts[1:] > reach[:-1])
    return list(zip(starts[np.concatenate([[0], gaps + 1])].tolist(),
                    reach[np.concatenate([gaps, [len(reach) - 1]])].tolist()))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 400-byte strings that the corpus holds more than once, as counts and a digest."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
