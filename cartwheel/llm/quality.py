"""Quality rules for documents: counts per text, and likeness to a trusted part of the corpus.

Words and word pairs are hashed into buckets. Two multinomials over the buckets,
one of the trusted documents and one of the whole corpus, give each bucket a
log-likelihood ratio; a document's score is its mean ratio. Documents below a
fixed threshold go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.storage import documents, with_small
from cartwheel.llm.text import blocks, distinct, hashed_words, rolled

#: Words and word pairs are counted in this many hash buckets.
BUCKETS = 1 << 16
#: Occurrences, as in the whole corpus, added to each bucket's trusted ones, so that rare words say little.
PRIOR = 10
#: Documents with a lower mean log-likelihood ratio are not kept.
THRESHOLD = -0.1

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Counts, score and verdict for every row of ``docs`` (doc_id, text).

    ``trusted`` has the doc_id of the documents that show what to look for. A
    document fails the base rules with fewer than 10 words or when more than 20 %
    of its words lie in five-word runs that it holds at least twice. It is kept
    if it passes them and its score reaches ``threshold``. Null texts count as
    empty. Without trusted documents every score is 0.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and score.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    ratios = _ratios(rows, trusted)
    counted = rows.mapInArrow(
        _judged(ratios), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                         f"{', '.join(f'{c} long' for c in _COUNTS)}, score double")
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return counted.select("doc_id", *_COUNTS, failed.alias("base_failed"),
                          (~failed & (F.col("score") >= threshold)).alias("kept"), "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """All documents judged against those labelled as good."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    return judge(documents(spark, folder), good)


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _features(hashes: np.ndarray, pairs: np.ndarray, a: int, b: int) -> np.ndarray:
    """Buckets of the words and word pairs of the text whose words are a to b."""
    return (np.concatenate([hashes[a:b], pairs[a:max(a, b - 1)]]) % np.uint64(BUCKETS)).astype(np.int64)


def _ratios(rows: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each bucket, trusted documents against all."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, good = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            texts, marks = _texts(batch), batch.column("trusted").to_pylist()
            for lo, hi in blocks(texts):
                hashes, bounds = hashed_words(texts[lo:hi])
                pairs = rolled(hashes, 2)
                found = [_features(hashes, pairs, a, b) for a, b in zip(bounds[:-1], bounds[1:])]
                every += np.bincount(np.concatenate(found), minlength=BUCKETS)
                if chosen := [f for f, mark in zip(found, marks[lo:hi]) if mark]:
                    good += np.bincount(np.concatenate(chosen), minlength=BUCKETS)
        used = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(every[used]), pa.array(good[used])],
                                         ["bucket", "n", "n_trusted"])

    marked = with_small(rows, trusted.select("doc_id").where("doc_id is not null").distinct().withColumn(
        "trusted", F.lit(True)), "doc_id")
    totals = marked.select("text", "trusted").mapInArrow(counted, "bucket int, n long, n_trusted long").groupBy(
        "bucket").agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"))
    every, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, n, n_trusted in totals.collect():
        every[bucket], good[bucket] = n, n_trusted
    if not good.sum():
        return np.zeros(BUCKETS)
    return np.log((good + PRIOR) / (every * (good.sum() / every.sum()) + PRIOR))


def _judged(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, rows, scores = _texts(batch), [], []
            for lo, hi in blocks(texts):
                hashes, bounds = hashed_words(texts[lo:hi])
                pairs, runs = rolled(hashes, 2), rolled(hashes, 5)
                for text, a, b in zip(texts[lo:hi], bounds[:-1], bounds[1:]):
                    text = text or b""
                    rows.append((b - a, len(text.translate(None, _SPACE).decode()),
                                 len(text) - len(text.translate(None, _SYMBOLS)), _repeated_lines(text),
                                 _repeated_words(runs[a:max(a, b - 4)])))
                    scores.append(float(ratios[_features(hashes, pairs, a, b)].mean()) if b > a else 0.0)
            columns = np.array(rows, dtype=np.int64).reshape(-1, len(_COUNTS)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns), pa.array(scores, pa.float64())],
                ["doc_id", *_COUNTS, "score"])
    return run


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def _repeated_words(runs: np.ndarray) -> int:
    """Words inside five-word runs that occur more than once."""
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(runs, distinct(twice)))
    return int(np.minimum(np.diff(at), 5).sum()) + 5
