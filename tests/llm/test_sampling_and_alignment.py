"""Importance sampling and tokenizer alignment against plain versions, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import alignment, resampling

SCHEMA = "doc_id long, text string, able string, n_a int, groups int"
#: Made up for the test: mixed scripts, control strings, long runs, separators of every kind, repeated and missing texts.
TEXTS = ["The cat sat on the mat; THE CAT sat!" * 3, "über Änderungen, naïve_café 42 times" * 2, "日本語の文章です。" * 9, None, "",
         " \n\t ", "a" * 700, " " * 300 + "x" + "\n" * 40, "<|endoftext|> and </s><s>", "▁under▁score", "😀👍🏽 ok \x00\x1c",
         "one two three four five six seven eight nine ten " * 4, "one two three four five six seven eight nine ten " * 4,
         "　wide　space", "word " * 3000, "ﬁne ligature ½", " led by  spaces \n and ended by two  ", "tab\t a\n b \x1f c"]


@pytest.fixture(scope="module")
def rows():
    texts = TEXTS + [f"{TEXTS[k % 2]} number {k} of these {'made up ' * (k % 9)}texts" for k in range(40)]
    return [(k if k != 5 else None, text, "x", 1, 2) for k, text in enumerate(texts)] + [(11, "repeated id " * 15, "x", 1, 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _runs(text: str | None, longest: int) -> tuple[list[str], int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)], len(words)


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 97)])
def test_sample_matches_plain_hashing(spark, docs, rows, longest, buckets):
    target = ["the cat sat", None, "naïve café times two", "seven eight nine"]
    got = resampling.importance_sample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30,
                                       longest=longest, buckets=buckets)

    def bucket(run: str) -> int:
        return zlib.crc32(run.encode()) % buckets

    every = Counter(bucket(run) for row in rows for run in _runs(row[1], longest)[0])
    wanted = Counter(bucket(run) for text in target for run in _runs(text, longest)[0])
    scale = (every.total() + buckets) / (wanted.total() + buckets)
    expected, able = [], []
    for doc_id, text, *_ in rows:
        runs, n_words = _runs(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[bucket(r)] + 1) / (every[bucket(r)] + 1) * scale)) for r in runs)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected.append((doc_id, len(runs), weight, score))
        if n_words >= 20:
            able.append((-score, doc_id, weight))
    drawn = {(doc_id, weight): k + 1 for k, (_, doc_id, weight) in enumerate(sorted(able)[:30 * len(able) // 100])}
    assert len(drawn) > 5
    key = str
    assert sorted(map(tuple, got.collect()), key=key) == sorted(
        ((*row, drawn.get((row[0], row[2]))) for row in expected), key=key)


def test_sample_of_nothing(spark, docs):
    none = docs.limit(0)
    assert resampling.importance_sample(none, none).count() == 0
    assert resampling.importance_sample(docs, none).where("rank is not null").count() == 4


def test_places_follow_the_order(spark):
    values = spark.range(5000).select((F.col("id") * 7919 % 1000).alias("v"), "id")
    rows = resampling.numbered(values, [F.desc("v"), F.asc("id")], "at").orderBy("at").collect()
    assert [row["at"] for row in rows] == list(range(1, 5001))
    assert [(-row.v, row.id) for row in rows] == sorted((-row.v, row.id) for row in rows)


def _plain_alignment(rows):
    """Groups and links of every text by walking its bytes."""
    byte_path, piece_path = alignment.default_paths()
    first = Tokenizer.from_file(byte_path)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    sign = {s: bytes([b]) for b, s in enumerate(alignment._byte_signs())}
    found = []
    for _, text, *_ in rows:
        content = f" {text}".encode()
        a = [(k, b"".join(sign[c] for c in first.id_to_token(k))) for k in first.encode(f" {text}", add_special_tokens=False).ids]
        pieces = [(k, second.id_to_piece(k)) for k in second.encode(text or "")]
        b = [(k, bytes([int(p[1:-1], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for k, p in pieces]
        groups = []
        if text and b"".join(t for _, t in a) == content == b"".join(t for _, t in b):
            while a:
                left, right = [a.pop(0)], [b.pop(0)]
                while (gap := sum(len(t) for _, t in left) - sum(len(t) for _, t in right)):
                    (left if gap < 0 else right).append((a if gap < 0 else b).pop(0))
                groups.append(([k for k, _ in left], [k for k, _ in right]))
        found.append(groups)
    return found


@pytest.mark.parametrize("table_pairs", [alignment.TABLE_PAIRS, 60])
def test_alignment_matches_a_walk_over_the_bytes(docs, rows, table_pairs):
    plain = _plain_alignment(rows)
    links = [[(a, b) for left, right in groups for a in left for b in right] for groups in plain]
    counts = Counter(pair for own in links for pair in set(own))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    want = [(row[0], sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(own),
             sum(counts[pair] == best[pair[0]] for pair in own), sum(counts[pair] for pair in own),
             ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups))
            for row, groups, own in zip(rows, plain, links)]
    got = alignment.align(docs, table_pairs=table_pairs).select("doc_id", *alignment._NUMBERS, "groups")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert sum(bool(groups) for groups in plain) > 45


def test_alignment_of_nothing(docs):
    assert alignment.align(docs.limit(0)).count() == 0
    assert alignment.align(docs.where("text is null")).drop("groups").first()[1:] == (0,) * 6


def test_white_space_of_any_length_is_encoded():
    both = alignment.tokenizers(*alignment.default_paths())
    text = " " * 1_200_000 + "x"
    words = alignment.Words(both)
    assert words.codes([text, None])[1].tolist() == [1, 0] and words.numbers[0, 0] > 1


def test_hash_is_perfect_and_minimal():
    keys = np.random.default_rng(1).choice(10 ** 9, 50_000, replace=False)
    known, unknown = keys[:40_000], keys[40_000:]
    hashed = alignment.PairHash(known)
    assert sorted(hashed.slots(known)) == list(range(40_000))
    assert (hashed.slots(unknown) == -1).all()
    assert (alignment.PairHash(known[:0]).slots(known) == -1).all()
