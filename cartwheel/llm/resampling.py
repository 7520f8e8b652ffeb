"""Choosing documents so that a sample resembles a target text collection.

Runs of words are hashed into buckets by CRC-32. The bucket frequencies of the
target against those of all documents give each bucket a gain; a document's
weight is the sum over its runs. Adding Gumbel noise to the weights and taking the
highest draws without replacement, in proportion to importance.

Each text is scanned once for the running CRC after every word. As a CRC is
linear over GF(2), that of any run of words follows from the two running values
at its ends: the earlier one, shifted by the run's length, cancels out.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.storage import documents
from cartwheel.llm.text import blocks, slices
from cartwheel.sources.tables import stored

#: CRC-32's polynomial, lowest power first.
POLYNOMIAL = 0xEDB88320

#: A-Z lower-cased; every ASCII character but letters and digits becomes a space.
_NORMAL = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_SPACE_CRC = np.uint32(zlib.crc32(b" "))


def _times(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by its values for each of the four bytes."""
    out = tables[0][crcs & np.uint32(255)]
    for k in (1, 2, 3):
        out = out ^ tables[k][crcs >> np.uint32(8 * k) & np.uint32(255)]
    return out


def _shift_tables() -> list[np.ndarray]:
    """For k = 0, 1, ...: the map that shifts a CRC by 2 to the power k bytes."""
    single = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(8):
        single = single >> np.uint32(1) ^ (single & np.uint32(1)) * np.uint32(POLYNOMIAL)
    tables = [single]
    while len(tables) < 40:
        tables.append(_times(tables[-1], tables[-1]))
    return tables


_SHIFTS = _shift_tables()


def shifted(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What each CRC adds to that of a text with so many bytes more."""
    crcs = crcs.copy()
    for k in range(int(sizes.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(sizes >> k & 1)
        crcs[chosen] = _times(_SHIFTS[k], crcs[chosen])
    return crcs


def run_hashes(texts: list[bytes | None], lengths: range) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of all runs of words in the texts, the text that each lies in, and the words per text.

    A run has as many words as ``lengths`` allows, joined by one space, and
    stays inside its text.
    """
    normal = [re.sub(b"  +", b" ", (text or b"").translate(_NORMAL)).strip(b" ") for text in texts]
    words = np.array([text.count(b" ") + 1 if text else 0 for text in normal])
    joined = b"".join(b" " + text for text in normal if text)
    crc = 0
    ends_crc = np.fromiter((crc := zlib.crc32(word[0], crc) for word in re.finditer(b" [^ ]+", joined)), np.uint32)
    spaces = np.flatnonzero(np.frombuffer(joined + b" ", dtype=np.uint8) == 32)
    starts, ends = spaces[:-1] + 1, spaces[1:]
    starts_crc = _times(_SHIFTS[0], np.concatenate([np.zeros(1, np.uint32), ends_crc[:-1]])) ^ _SPACE_CRC
    owner = np.repeat(np.arange(len(texts)), words)
    hashes, owners = [ends_crc[:0]], [owner[:0]]
    for n in lengths:
        inside = np.flatnonzero(owner[:len(owner) - n + 1] == owner[n - 1:])
        last = inside + n - 1
        hashes.append(ends_crc[last] ^ shifted(starts_crc[inside], ends[last] - starts[inside]))
        owners.append(owner[inside])
    return np.concatenate(hashes), np.concatenate(owners), words


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def bucket_counts(rows: DataFrame, lengths: range, buckets: int) -> np.ndarray:
    """How many runs of words in column text fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches):
            texts = _texts(batch)
            for lo, hi in blocks(texts):
                totals += np.bincount(run_hashes(texts[lo:hi], lengths)[0] % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    totals = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows.select(F.col("text").cast("string").alias("text")).mapInArrow(
            counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(target: np.ndarray, every: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share in the target and in all documents, with one run added to each bucket."""
    size = len(every)
    scale_target, scale_every = float(target.sum() + size), float(every.sum() + size)
    return np.array([math.floor(1000 * math.log((float(t + 1) * scale_every) / (float(s + 1) * scale_target)))
                     for t, s in zip(target.tolist(), every.tolist())], dtype=np.int64)


def noise(seed: int, doc_id) -> int:
    """Thousandths of a Gumbel variate, fixed by the seed and the id; a null id counts as an empty one."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
                      min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents, likelier the more their words resemble the texts of ``target``.

    Features are all runs of one to ``longest`` words. Only documents with at
    least ``min_words`` words are drawn and counted for the percentage. Every
    row of ``docs`` (doc_id, text) comes back, as doc_id, n_features, weight,
    score and rank; the drawn ones are ranked from 1 by falling score, ties by
    rising doc_id, and the others have no rank. Null and empty texts weigh 0.
    Repeated rows take part each for itself. An empty target favours rare words.
    """
    lengths = range(1, longest + 1)
    gains = bucket_gains(bucket_counts(target, lengths, buckets), bucket_counts(docs, lengths, buckets))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, found = _texts(batch), []
            for lo, hi in blocks(texts):
                hashes, owner, words = run_hashes(texts[lo:hi], lengths)
                weights = np.zeros(hi - lo, dtype=np.int64)
                np.add.at(weights, owner, gains[hashes % np.uint32(buckets)])
                found.append((words >= min_words, np.bincount(owner, minlength=hi - lo), weights))
            able, features, weights = map(np.concatenate, zip(*found))
            extra = np.array([noise(seed, i) for i in batch.column("doc_id").to_pylist()], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (able, features, weights, weights + extra))],
                ["doc_id", "able", "n_features", "weight", "score"])

    rows = stored(docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, able boolean, n_features long, weight long, "
                "score long"), "scores")
    drawn = rows.where("able").count() * percent // 100
    rank = F.when(F.col("able") & (F.col("place") <= drawn), F.col("place"))
    return numbered(rows, [F.desc("able"), F.desc("score"), F.asc("doc_id"), F.asc("weight")], "place").select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank"))


def numbered(rows: DataFrame, order: list, name: str) -> DataFrame:
    """``rows`` with their place from 1 in the given order, without bringing them together in one task.

    Each task sorts one range of the order; the rows of the ranges before it
    are then added to the places inside it.
    """
    tasks = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    placed = stored(rows.repartitionByRange(int(tasks), *order).sortWithinPartitions(*order).withColumn(
        name, F.monotonically_increasing_id()), "ordered")
    part = F.shiftright(name, 33)
    before, starts = 0, []
    for k, n in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((k, before))
        before += n
    ranges = rows.sparkSession.createDataFrame(starts, "part long, before long")
    inside = F.col(name).bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("part", part).join(F.broadcast(ranges), "part").withColumn(
        name, inside + F.col("before")).drop("part", "before")


def document_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return importance_sample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
