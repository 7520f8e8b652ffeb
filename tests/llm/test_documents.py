"""Operators on whole documents against plain brute-force versions, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import copies, mixing, quality, repeats, shingle_join, storage, toxicity

SCHEMA = "doc_id long, text string, source string, size int, hash string, root long"
WORDS = [a + b for a in "ka lo mi nu re sa ti vo".split() for b in "ba de fi go hu ja".split()]


def _prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", ",", "", "."]) for _ in range(n))


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, one very long text, and empty or null ones."""
    rng = random.Random(7)
    texts: list[str | None] = [_prose(rng, rng.randint(20, 150)) for _ in range(40)]
    base = _prose(rng, 200).split(" ")
    for k in range(12):
        texts.append(" ".join(w if i != 15 * k else "changed" for i, w in enumerate(base)))
    passage = _prose(rng, 120)
    texts += [f"{_prose(rng, 30)} {passage} {_prose(rng, 30)}" for _ in range(4)]
    texts += [texts[0], texts[0].upper(), texts[1], "one two", "one two", "ÄÖ ä", "äö ä", None, "", " \n\t ", None]
    texts += [_prose(rng, 6000), "a" * 900, "line\nline\n\nother line here\nline"]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(k, text, f"s{k % 3}" if k % 7 else None, 1, "x", 5) for k, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_copies_match_grouping_by_text(docs, rows):
    groups: dict[str, list[int]] = {}
    for row in rows:
        groups.setdefault(_lower(row[1]), []).append(row[0])
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert set(map(tuple, copies.copy_groups(docs).collect())) == want


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_groups_match_all_pairs(docs, rows, words, percent):
    sets = {}
    for row in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", _lower(row[1]))
        sets[row[0]] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    root = _components(sets, links)
    got = {r[0]: (r[1], r[2]) for r in shingle_join.near_groups(docs, words, percent).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(links) > 60


def _joined_rows(plan) -> int:
    """Rows that the joins of an executed plan have made."""
    own = plan.metrics().get("numOutputRows").get().value() if "Join" in plan.nodeName() else 0
    return own + sum(_joined_rows(plan.children().apply(k)) for k in range(plan.children().size()))


def test_a_shingle_of_many_sets_does_not_pair_them_all(spark):
    # 300 sets list a common shingle last; only the first two share their rarest ones
    rows = [(at if k < 2 else 1000 * k + at, k, 100, 100 - at, k) for k in range(300) for at in range(15)]
    rows += [(-1, k, 100, 85, k) for k in range(300)]
    members = spark.createDataFrame(rows, "shingle long, set_id long, n int, left int, root long")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pairs = shingle_join._all_pairs(members, 85)
        assert [tuple(r) for r in pairs.collect()] == [(0, 1, 100, 100)]
        assert _joined_rows(pairs._jdf.queryExecution().executedPlan()) < 300
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize("length", [50, 400])
def test_repeats_match_all_strings(docs, rows, length):
    texts = {row[0]: (row[1] or "").encode() for row in rows}
    starts = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs, length).collect()}
    for i, text in texts.items():
        gone = set()
        for at in range(len(text) - length + 1):
            if starts[text[at:at + length]] > 1:
                gone.update(range(at, at + length))
        assert got[i] == bytes(b for k, b in enumerate(text) if k not in gone), i


def test_many_ranges_are_not_sent_to_every_executor(spark, docs, monkeypatch):
    few = sorted(map(str, repeats.remove_repeats(docs, 50).collect()))
    monkeypatch.setattr(repeats, "SMALL_RANGES", 1, raising=False)
    monkeypatch.setattr(storage, "SMALL_ROWS", 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        many = repeats.remove_repeats(docs, 50)
        assert "SortMergeJoin" in many._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, many.collect())) == few
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_mix_meets_targets_and_does_not_depend_on_partitions(docs, rows):
    weights = mixing.cycled_weights(docs)
    assert [r.weight for r in weights.orderBy(F.asc_nulls_last("source")).collect()] == [5, 2, 1, 5]
    mixed = mixing.mix(docs, weights)
    got = {r.doc_id: r for r in mixed.collect()}
    assert {r.doc_id: r.taken for r in mixing.mix(docs.repartition(5), weights).collect()} == {
        i: r.taken for i, r in got.items()}
    size = {row[0]: len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows}
    assert {i: r.size for i, r in got.items()} == size
    assert all(r.taken <= 3 * r.size for r in got.values())
    for source in {row[2] for row in rows}:
        members = [got[row[0]] for row in rows if row[2] == source]
        assert abs(sum(r.taken for r in members) - members[0].target) <= 0.02 * members[0].target + 20 or \
            max(r.size for r in members) > members[0].target / 3
    assert sum({row[2]: got[row[0]].target for row in rows}.values()) == pytest.approx(sum(size.values()))


def test_quality_counts_and_verdict(spark, docs, rows):
    good = [(1000 + k, _prose(random.Random(k), 60)) for k in range(60)]
    junk = [(2000 + k, " ".join(w + "$$$" for w in _prose(random.Random(k), 60).split())) for k in range(60)]
    all_docs = docs.select("doc_id", "text").union(spark.createDataFrame(good + junk, "doc_id long, text string"))
    trusted = spark.createDataFrame([(i,) for i, _ in good[:40]], "doc_id long")
    got = {r.doc_id: r for r in quality.judge(all_docs, trusted).collect()}
    assert all(got[i].kept for i, _ in good) and not any(got[i].kept for i, _ in junk)
    for i, text in [(row[0], row[1] or "") for row in rows]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        filled = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert got[i][1:6] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                               len(filled) - len(set(filled)), len(repeated)), i


def test_toxicity_on_held_out_documents(spark):
    # made-up texts: a third holds made-up insults
    rng = random.Random(3)
    rows = []
    for k in range(900):
        words = _prose(rng, 50).split()
        if k % 3 == 0:
            words[5:5] = [f"zorg{rng.choice(['a', 'en', 'ish'])}", "blapf"]
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 600").select("doc_id", "toxic"))
    got = {r.doc_id: r.predicted for r in toxicity.score(docs, model).collect()}
    assert sum(got[k] == toxic for k, _, toxic in rows[600:]) >= 295
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [r.predicted for r in toxicity.score(odd, model).collect()] == [0, 0]


def test_toxicity_is_fitted_in_parts_with_little_memory(monkeypatch):
    draw = np.random.default_rng(4)
    toxic = (draw.random(9000) < 0.3).astype(float)
    fired = (draw.random((9000, 200)) < 0.02 + 0.1 * toxic[:, None]).astype(np.uint8)
    sizes, voters = draw.integers(20, 90, 9000), [a + b for a in WORDS for b in WORDS][:200]

    def fitted():
        return toxicity._classifier(fired, sizes, *toxicity._label_model(fired, toxic), voters)

    tracemalloc.start()
    model = fitted()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < fired.size * 8  # no copy of all votes as numbers
    monkeypatch.setattr(toxicity, "FITTED_AT_ONCE", 9000, raising=False)
    whole = fitted()
    texts = ["", *(" ".join(draw.choice(voters, 9)) for _ in range(20))]
    assert [model.score(t, {}) for t in texts] == pytest.approx([whole.score(t, {}) for t in texts], rel=1e-3)


def test_repeated_runs_are_dealt_to_turns(rows):
    batch = pa.RecordBatch.from_pydict({"text": [row[1] for row in rows]}, pa.schema([("text", pa.string())]))
    runs = [pa.Table.from_batches(repeats._parts(50, [], 20, turn, turns)(iter([batch]))).to_pylist()
            for turn, turns in ((0, 1), (0, 2), (1, 2))]
    assert max(len(runs[1]), len(runs[2])) < 0.7 * len(runs[0])
    assert not {r["core"] for r in runs[1]} & {r["core"] for r in runs[2]}
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1] + runs[2]))
