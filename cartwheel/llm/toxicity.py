"""Toxicity scores from weak supervision.

Many voters, each a word or the beginning of a word, are found in labelled
documents. A generative model of their votes estimates how often each fires in
toxic and in other documents and how strongly voters depend on each other, and
gives every training document a probability of being toxic. A linear classifier
learns these probabilities and scores the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.llm.storage import documents

#: Labelled documents that the models are fitted on; with more, those with the smallest hashed ids.
TRAINING_ROWS = 16_000
#: Voters that the label model weighs.
VOTERS = 600
#: Log-likelihood ratio statistic that a voter's counts in toxic and other documents must reach.
EVIDENCE = 20
#: Score from which on a text is called toxic.
THRESHOLD = 0.7

#: Training documents that a step of the fit takes at a time, so that it needs little memory beyond their votes.
FITTED_AT_ONCE = 1_024

_WORD = re.compile(r"[^\W\d_]+")
_STEMS = range(3, 9)


@dataclass(frozen=True)
class Model:
    """Voters with their weights in the classifier, its bias and its weight for a text's length."""
    weights: dict[str, float]
    bias: float
    length: float

    def score(self, text: str, known: dict[str, tuple[str, ...]]) -> float:
        """Probability that ``text`` is toxic. ``known`` remembers the voters of each word."""
        words = set(_WORD.findall(text.lower()))
        fired: set[str] = set()
        for word in words:
            votes = known.get(word)
            if votes is None:
                votes = known[word] = tuple(v for v in _signs(word) if v in self.weights)
            if votes:
                fired.update(votes)
        logit = self.bias + self.length * np.log1p(len(words)) + sum(map(self.weights.__getitem__, sorted(fired)))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit voters, label model and classifier on ``labels`` (doc_id, toxic) and the texts of ``docs``.

    Rows with a null id, label or text are left out. Without toxic documents
    among the rest, every text scores near 0.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen), "doc_id").select("text", "toxic")
    voters = _voters(sample)
    fired, sizes, toxic = _votes(sample, voters)
    belief, odds = _label_model(fired, toxic)
    return _classifier(fired, sizes, belief, odds, voters)


def score_rows(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with column toxicity, 0 to 1; null texts count as empty. A column of that name is replaced."""
    docs = docs.drop("toxicity")
    at = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[str, ...]] = {}
        for batch in batches:
            if len(known) > 500_000:
                known.clear()
            scores = [model.score(text.as_py() or "", known) for text in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields]).add("toxicity", "double"))


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) of every row of ``docs`` (doc_id, text)."""
    return score_rows(docs.select("doc_id", "text"), model).select(
        "doc_id", F.col("toxicity").alias("score"), (F.col("toxicity") >= threshold).cast("int").alias("predicted"))


def held_out(doc_id: Column) -> Column:
    """The third of all ids that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_model(spark: SparkSession, folder: str) -> Model:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return train(documents(spark, folder), labels.where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, with the documents marked that the model never learnt from."""
    scores = score(documents(spark, folder), document_model(spark, folder))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def _signs(word: str) -> list[str]:
    """What a voter may react to: the word, and its first letters."""
    return [word, *(word[:n] + "*" for n in _STEMS if n < len(word))]


def _voters(sample: DataFrame) -> list[str]:
    """The words and beginnings that tell toxic documents apart best."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        totals = [0, 0]
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic > 0].update({s for w in set(_WORD.findall(text.lower())) for s in _signs(w)})
                totals[toxic > 0] += 1
        signs = list(counts[1] | counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array([*signs, None], pa.string()), pa.array([*(counts[1][s] for s in signs), totals[1]], pa.int64()),
             pa.array([*(counts[0][s] for s in signs), totals[0]], pa.int64())], ["sign", "toxic", "other"])

    counts = sample.mapInArrow(counted, "sign string, toxic long, other long").groupBy("sign").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    everything = counts.where("sign is null").first()
    if not everything or not everything["toxic"]:
        return []
    share = everything["toxic"] / (everything["toxic"] + everything["other"])
    fired = F.col("toxic") + F.col("other")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (fired * share))
                    + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (fired * (1 - share)))).otherwise(0.0))
    best = counts.where("sign is not null and toxic > 0").where(F.col("toxic") > fired * share).withColumn(
        "evidence", evidence).where(F.col("evidence") >= EVIDENCE).orderBy(F.desc("evidence"), "sign").limit(
        4 * VOTERS).collect()
    picked: dict[tuple, str] = {}
    for row in best:  # beginnings that fire with the same documents as a longer one add nothing
        key = (row["sign"][:3], row["toxic"], row["other"])
        picked[key] = max(picked.get(key, ""), row["sign"], key=lambda s: (len(s), s))
    return list(dict.fromkeys(picked.values()))[:VOTERS]


def _votes(sample: DataFrame, voters: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which voters fire in each training document, its number of distinct words, and its label."""
    place = {v: k for k, v in enumerate(voters)}

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fired, sizes = [], []
            for text in batch.column("text").to_pylist():
                words = set(_WORD.findall(text.lower()))
                fired.append(sorted({place[s] for w in words for s in _signs(w) if s in place}))
                sizes.append(len(words))
            yield pa.RecordBatch.from_arrays([pa.array(fired, pa.list_(pa.int32())), pa.array(sizes, pa.int32()),
                                              batch.column("toxic")], ["fired", "size", "toxic"])

    rows = sorted(map(tuple, sample.mapInArrow(voted, "fired array<int>, size int, toxic int").collect()))
    fired = np.zeros((len(rows), len(voters)), dtype=np.uint8)
    for k, (places, _, _) in enumerate(rows):
        fired[k, places] = 1
    return fired, np.array([r[1] for r in rows]), np.array([float(r[2] > 0) for r in rows])


def _parts(fired: np.ndarray) -> list[slice]:
    return [slice(at, at + FITTED_AT_ONCE) for at in range(0, len(fired), FITTED_AT_ONCE)]


def _summed(fired: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Per document the odds of its voters, added up."""
    return np.concatenate([fired[part] @ odds for part in _parts(fired)])


def _label_model(fired: np.ndarray, toxic: np.ndarray, steps: int = 8, trust: float = 0.995
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each document is toxic and log-odds of each voter, by expectation maximisation.

    The known label is one more voter, right with probability ``trust``. Voters
    that fire together more than their class explains share their weight.
    """
    belief = np.where(toxic > 0, trust, 1 - trust)
    odds = np.zeros(fired.shape[1])
    if not fired.size:
        return belief, odds
    label = np.where(toxic > 0, 1, -1) * np.log(trust / (1 - trust))
    for _ in range(steps):
        share = belief.mean()
        rates = []
        for weight in (belief, 1 - belief):
            rates.append((sum(weight[part] @ fired[part] for part in _parts(fired)) + 0.1) / (weight.sum() + 1))
        if_toxic, if_not = rates
        squares = products = 0
        for part in _parts(fired):
            centred = (fired[part] - np.outer(belief[part], if_toxic).astype(np.float32)
                       - np.outer(1 - belief[part], if_not).astype(np.float32))
            squares = squares + (centred ** 2).sum(axis=0)
            products = products + centred.T @ centred
        spread = np.sqrt(squares) + 1e-9
        together = np.clip(products / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(1, np.where(together > 0.1, together, 0).sum(axis=1))
        yes = weight * np.log(if_toxic / if_not)
        no = weight * np.log((1 - if_toxic) / (1 - if_not))
        odds = yes - no
        logit = np.log(share / (1 - share)) + label + _summed(fired, odds) + no.sum()
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return belief, odds


def _classifier(fired: np.ndarray, sizes: np.ndarray, belief: np.ndarray, odds: np.ndarray, voters: list[str],
                penalty: float = 0.1) -> Model:
    """Logistic regression on the probabilities, by Newton's method.

    The voters' weights start from the label model's log-odds, all times one
    fitted factor; a ridge penalty holds the departures from them small.
    """
    if not len(fired):
        return Model({}, -10.0, 0.0)
    ridge = np.full(fired.shape[1] + 3, penalty)
    ridge[-3:] = 0.001
    w = np.zeros(len(ridge))
    for _ in range(25):
        slope = curve = 0
        for part in _parts(fired):
            x = np.column_stack([fired[part], fired[part] @ odds, np.log1p(sizes[part]), np.ones(len(sizes[part]))])
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = slope + x.T @ (p - belief[part])
            curve = curve + (x * (p * (1 - p) + 1e-6)[:, None]).T @ x
        gradient = slope + ridge * w
        step = np.linalg.solve(curve + np.diag(ridge), gradient)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    weights = w[:-3] + w[-3] * odds
    return Model({v: float(k) for v, k in zip(voters, weights)}, float(w[-1]), float(w[-2]))
