"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Where a token of each ends, the text can be
split into groups, and all tokens of one side in a group are linked with all of
the other. The documents that hold a link are counted over the whole corpus,
and every document is then told how usual its own links are.

The distinct pairs of token ids get a minimal perfect hash, so their counts are
dense vectors that tasks fill on their own and a tree of sums brings together.
The pairs are kept in the hash's order, which tells a known pair from an unknown
one. Documents are aligned again to look up their counts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cartwheel.llm.bpe import SPLIT, _byte_signs
from cartwheel.llm.storage import documents
from cartwheel.llm.text import mixed, slices
from cartwheel.sources.tables import stored

#: Pairs whose counts are sent to every executor at once. More are looked up in several passes over the documents.
TABLE_PAIRS = 4_000_000
#: Pairs that a task gathers from its texts before it hands their counts on.
GATHERED_PAIRS = 4_000_000
#: Characters of the different words that a task remembers before it starts afresh.
REMEMBERED = 4_000_000
#: Words with more characters go to the encoder that takes white space of any length.
LONG_WORD = 500_000

_NUMBERS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
_WIDE_SPACE = re.compile(r"\s ")


class Tokenizers:
    """A byte-level BPE vocabulary (a) and a piece vocabulary (b)."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as file:
            data = json.load(file)
        special = {token["content"] for token in data.get("added_tokens", [])}
        byte_of = {sign: k for k, sign in enumerate(_byte_signs())}
        ranks = {bytes(byte_of[c] for c in token): k for token, k in data["model"]["vocab"].items() if token not in special}
        self._byte_path = byte_path
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.size_b = self._pieces.get_piece_size()
        self.size_a = max(ranks.values(), default=0) + 1
        self.length_a = np.zeros(self.size_a, dtype=np.int64)
        for token, k in ranks.items():
            self.length_a[k] = len(token)
        pieces = [self._pieces.id_to_piece(k) for k in range(self.size_b)]
        self._bytes_b = [bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(k) else piece.replace("▁", " ").encode()
                         for k, piece in enumerate(pieces)]
        self.length_b = np.array([*map(len, self._bytes_b)], dtype=np.int64)
        self._separable = not any(re.search("[^▁]▁", piece) for piece in pieces)

    @cached_property
    def _robust(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self._byte_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def words(self, text: str) -> list[str]:
        """The text cut before spaces that no token of either side reaches across; each word is without its first space."""
        if not self._separable:
            return [text]
        if text[:1] != " " and not _WIDE_SPACE.search(text):
            return text.split(" ")
        return [word[1:] for word in _BEFORE_SPACE.split(f" {text}")]

    def in_pieces(self, words: list[str]) -> Iterator[list[int] | None]:
        """Ids of each word in vocabulary b, the space before it included; None if they don't give back its bytes."""
        for word, ids in zip(words, self._pieces.encode(words, num_threads=1)):
            ids = ids if word else [self._pieces.piece_to_id("▁")]
            yield ids if b"".join(map(self._bytes_b.__getitem__, ids)) == f" {word}".encode() else None

    def in_bytes(self, words: list[str]) -> np.ndarray:
        """Ids of all words in vocabulary a, one after another, each with the space before it."""
        ids, joined = [], []
        for word in [*words, None]:
            if word and len(word) <= LONG_WORD and not word[-1].isspace():
                joined.append(word)
                continue
            if joined:
                ids += self._fast.encode_ordinary(f" {' '.join(joined)}")
                joined = []
            if word is not None:
                ids += self._robust.encode(f" {word}", add_special_tokens=False).ids if len(
                    word) > LONG_WORD else self._fast.encode_ordinary(f" {word}")
        return np.array(ids, dtype=np.int64)


_loaded: dict[tuple[str, str], Tokenizers] = {}


def tokenizers(byte_path: str, piece_path: str) -> Tokenizers:
    """The two vocabularies, read once per process."""
    if (byte_path, piece_path) not in _loaded:
        _loaded[byte_path, piece_path] = Tokenizers(byte_path, piece_path)
    return _loaded[byte_path, piece_path]


class Words:
    """The different words that a task has met, each aligned once.

    Tokens and groups end wherever a word does, so a text's alignment is that of
    its words, one after another. New words are aligned together, as one text.
    """

    def __init__(self, both: Tokenizers, written: bool = False):
        self._both, self._written = both, written
        self._code: dict[str, int] = {}
        self._size = 0
        #: Tokens of a and b, groups and links of each word; -1 if its tokens don't give back its bytes.
        self.numbers = np.zeros((0, 4), dtype=np.int64)
        #: Linked pairs a * size_b + b of all words in order, how many links each stands for, and where a word's begin.
        self.pairs, self.times, self.starts = (np.zeros(n, dtype=np.int64) for n in (0, 0, 1))
        #: The groups of each word as text, if they are asked for.
        self.groups: list[str] = []
        ids = [*range(both.size_a), *range(both.size_b)]
        self._signs = [sign + str(k) for sign in (",", ";", "\n") for k in ids] if written else []
        for at in range(both.size_a, len(ids)) if written else ():
            self._signs[len(ids) + at] = f"|{ids[at]}"

    def codes(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts as places in this table, and how many each text has.

        An empty text has none, nor has one that doesn't come back from its tokens.
        """
        if self._size > REMEMBERED:
            self.__init__(self._both, self._written)
        words = [self._both.words(text) if text else [] for text in texts]
        self._learn([*set().union(*words).difference(self._code)])
        codes = np.fromiter(map(self._code.__getitem__, chain.from_iterable(words)), np.int64)
        sizes = np.array([*map(len, words)], dtype=np.int64)
        owner = np.repeat(np.arange(len(texts)), sizes)
        broken = np.zeros(len(texts), dtype=bool)
        broken[owner[self.numbers[codes, 0] < 0]] = True
        return codes[~broken[owner]], np.where(broken, 0, sizes)

    def _learn(self, new: list[str]) -> None:
        pieces = dict(zip(new, self._both.in_pieces(new)))
        good = [word for word, ids in pieces.items() if ids is not None]
        for word in [*good, *(word for word, ids in pieces.items() if ids is None)]:
            self._code[word] = len(self._code)
            self._size += len(word)
        a, b = self._both.in_bytes(good), np.fromiter(chain.from_iterable(pieces[word] for word in good), np.int64)
        ends_a, ends_b = np.cumsum(self._both.length_a[a]), np.cumsum(self._both.length_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        word = np.searchsorted(np.cumsum([len(w.encode()) + 1 for w in good]), cuts)
        numbers = np.full((len(new), 4), -1, dtype=np.int64)
        for k, values in enumerate((in_a, in_b, np.ones(len(cuts), dtype=np.int64), in_a * in_b)):
            numbers[:len(good), k] = 0
            np.add.at(numbers[:, k], word, values)
        groups, pairs, times = _linked(a, b, group_a, group_b, in_a, in_b, self._both.size_b)
        self.numbers = np.concatenate([self.numbers, numbers])
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.bincount(word[groups], minlength=len(new)))])
        if self._written:
            self.groups += self._texts(a, b, group_a, group_b, in_a, in_b, word) + [""] * (len(new) - len(good))

    def _texts(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, in_a: np.ndarray,
               in_b: np.ndarray, word: np.ndarray) -> list[str]:
        """The groups of each word as a1,a2|b1;a3|b2,b3 in decimal ids."""
        if not len(a):
            return []
        size = self._both.size_a + self._both.size_b
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        opens = np.where(np.diff(word, prepend=-1) > 0, 2, 1)  # of groups: 2 for the first of a word
        leads_a, leads_b = np.diff(group_a, prepend=-1) > 0, np.diff(group_b, prepend=-1) > 0
        codes[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a + size * leads_a * opens[group_a]
        codes[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b + self._both.size_a + size * leads_b
        return "".join(map(self._signs.__getitem__, codes.tolist()))[1:].split("\n")

    def links(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``pairs`` of all pairs of these words, and the index of the word that each belongs to."""
        sizes = self.starts[codes + 1] - self.starts[codes]
        owner = np.repeat(np.arange(len(codes)), sizes)
        return np.arange(len(owner)) + (self.starts[codes] - np.cumsum(sizes) + sizes)[owner], owner


def _linked(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray,
            size_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups, pairs of linked ids, and how many links each pair stands for; in the order of the groups."""
    times_a, times_b = np.ones(len(a), dtype=np.int64), np.ones(len(b), dtype=np.int64)
    if (in_a * in_b).max(initial=0) > 1024:  # a long group holds few different tokens
        group_a, a, times_a = _tallied(group_a, a)
        group_b, b, times_b = _tallied(group_b, b)
        in_b = np.bincount(group_b, minlength=len(in_b))
    partners = in_b[group_a]
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - (np.cumsum(partners) - partners - (np.cumsum(in_b) - in_b)[group_a])[left]
    return group_a[left], a[left] * size_b + b[right], times_a[left] * times_b[right]


def _tallied(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of each group, and how often each occurs there."""
    found, times = np.unique(groups << 32 | ids, return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, times


class PairHash:
    """A minimal perfect hash of distinct numbers, with the numbers kept in its order.

    Level by level, the numbers that fall alone into a place of a bit vector take
    it, and the others go on to the next level. A number's slot is the count of
    set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        rest, taken, order = keys, 0, []
        while len(rest):
            size = 2 * len(rest)
            places = self._places(rest, len(self._levels), size)
            alone = np.bincount(places, minlength=-(-size // 64) * 64) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            set_bits = np.bitwise_count(words).astype(np.int64)
            self._levels.append((words, taken + np.cumsum(set_bits) - set_bits, size))
            settled = alone[places]
            order.append(rest[settled][np.argsort(places[settled])])
            taken, rest = taken + int(set_bits.sum()), rest[~settled]
        self.keys = np.concatenate(order) if order else keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((1 + level) * 0x9E3779B97F4A7C15 % 2 ** 64)
        return (mixed(keys.astype(np.uint64) + seed) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for one that is not in the table."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (words, ranks, size) in enumerate(self._levels):
            places = self._places(keys[left], level, size)
            word, bit = words[places >> 6], (places & 63).astype(np.uint64)
            found = (word >> bit & np.uint64(1)) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = ranks[places[found] >> 6] + below[found]
            left = left[~found]
            if not len(left):
                break
        at = np.flatnonzero(out >= 0)
        out[at[self.keys[out[at]] != keys[at]]] = -1
        return out


def default_paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def align(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None,
          table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Align every text of ``docs`` (doc_id, text) in the two vocabularies.

    Returns doc_id; n_a and n_b, the tokens; n_groups; n_links, the linked pairs
    of token occurrences; n_best, the links whose pair of ids is in as many
    documents as any pair of its first id; count_sum, those documents summed
    over all links; and groups, the ids of every group as text. The strings of
    special tokens are plain text. Null and empty texts, and those whose bytes a
    vocabulary doesn't give back, have zeros and an empty ``groups``. Repeated
    rows count as documents of their own. A very long text needs memory for its
    tokens and its different pairs.
    """
    paths = (byte_path or default_paths()[0], piece_path or default_paths()[1])
    size_b = tokenizers(*paths).size_b
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"),
                       *[F.lit(0).cast("long").alias(name) for name in _NUMBERS])
    pairs = stored(pair_counts(rows, *paths), "token-pairs")
    passes = _ranges(pairs, size_b, table_pairs)
    for k, (low, high) in enumerate(passes):
        table = _table(pairs.where((F.col("pair") >= low * size_b) & (F.col("pair") < high * size_b)), size_b)
        rows = _looked_up(rows, table, paths, size_b, last=k == len(passes) - 1)
        if k < len(passes) - 1:
            rows = stored(rows, "aligned")
    return rows


def pair_counts(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """(pair, n): documents that hold a linked pair of ids, as far as one task has counted them; a pair can have several rows."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(byte_path, piece_path)
        words, every, found, size = Words(both), both.size_a * both.size_b, [], 0
        for batch in slices(batches):
            codes, sizes = words.codes(batch.column("text").to_pylist())
            own = np.unique(np.repeat(np.arange(len(sizes)), sizes) << 32 | codes)  # of each text, its different words
            at, owner = words.links(own & 0xFFFFFFFF)
            found.append(np.unique((own >> 32)[owner] * every + words.pairs[at]) % every)
            size += len(found[-1])
            if size > GATHERED_PAIRS:
                yield tallied(found)
                found, size = [], 0
        if found:
            yield tallied(found)

    def tallied(found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, np.unique(np.concatenate(found), return_counts=True))], ["pair", "n"])

    return docs.select("text").mapInArrow(gathered, "pair long, n long")


def _ranges(pairs: DataFrame, size_b: int, most: int) -> list[tuple[int, int]]:
    """Ranges of first ids that have at most ``most`` different pairs each, unless one id alone has more."""
    own = pairs.select("pair").distinct().groupBy(F.expr(f"pair div {size_b}").alias("a")).count().orderBy("a").collect()
    ranges, start, held = [], 0, 0
    for a, n in own:
        if held and held + n > most:
            ranges.append((start, a))
            start, held = a, 0
        held += n
    return [*ranges, (start, own[-1][0] + 1 if own else 1)]


def _table(pairs: DataFrame, size_b: int) -> tuple[PairHash, np.ndarray, np.ndarray]:
    """The hash of all pairs, the documents of each, and the most documents that any pair of a first id has."""
    spark = pairs.sparkSession
    keys = pairs.select("pair").distinct().toArrow().column("pair").to_numpy()
    hashed = PairHash(np.sort(keys))
    sent = spark.sparkContext.broadcast(hashed)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sent.value.keys), dtype=np.int64)
        for batch in batches:
            np.add.at(counts, sent.value.slots(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        for block, start in enumerate(range(0, len(counts), 1 << 16)):
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([counts[start:start + (1 << 16)].tobytes()])],
                                             ["block", "counts"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, key = 0, None
        for batch in batches:
            for vector in batch.column("counts"):
                total = total + np.frombuffer(vector.as_buffer(), dtype=np.int64)
            key = batch.slice(0, 1).drop_columns(["counts"])
        yield pa.RecordBatch.from_arrays([*key.columns, pa.array([total.tobytes()])], [*key.schema.names, "counts"])

    vectors = pairs.mapInArrow(dense, "block long, counts binary").withColumn(
        "branch", F.spark_partition_id() % 16)
    vectors = vectors.groupBy("block", "branch").applyInArrow(added, vectors.select("block", "counts", "branch").schema)
    vectors = vectors.drop("branch").groupBy("block").applyInArrow(added, "block long, counts binary")
    counts = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(row.counts, np.int64) for row in
                                                      sorted(vectors.collect(), key=lambda row: row.block))])
    best = np.zeros(int(hashed.keys.max(initial=0)) // size_b + 1, dtype=np.int64)
    np.maximum.at(best, hashed.keys // size_b, counts)
    return hashed, counts, best


def _looked_up(rows: DataFrame, table: tuple[PairHash, np.ndarray, np.ndarray], paths: tuple[str, str],
               size_b: int, last: bool) -> DataFrame:
    """Add what the table's pairs tell about each text; the last pass replaces the text by its groups."""
    sent = rows.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, counts, best = sent.value
        words = Words(tokenizers(*paths), written=last)
        for batch in slices(batches):
            codes, sizes = words.codes(batch.column("text").to_pylist())
            met, own = np.unique(codes, return_inverse=True)
            at, owner = words.links(met)
            slots = hashed.slots(words.pairs[at])
            at, owner, n = at[slots >= 0], owner[slots >= 0], counts[slots[slots >= 0]]
            usual = n == best[words.pairs[at] // size_b]
            totals = np.zeros((len(codes) + 1, len(_NUMBERS)), dtype=np.int64)
            totals[1:, :4] = words.numbers[codes]
            for k, values in ((4, words.times[at] * usual), (5, words.times[at] * n)):
                sums = np.zeros(len(met), dtype=np.int64)
                np.add.at(sums, owner, values)
                totals[1:, k] = sums[own]
            ends = np.cumsum(sizes)
            totals = np.cumsum(totals, axis=0)
            totals = totals[ends] - totals[ends - sizes]
            for k in (4, 5):
                totals[:, k] += batch.column(_NUMBERS[k]).to_numpy()
            text = batch.column("text")
            if last:
                signs = [*map(words.groups.__getitem__, codes.tolist())]
                text = pa.array([";".join(signs[end - n:end]) for end, n in zip(ends, sizes)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text, *map(pa.array, totals.T)],
                                             ["doc_id", "groups" if last else "text", *_NUMBERS])

    schema = StructType(rows.schema.fields[:1]).add("groups" if last else "text", "string")
    for name in _NUMBERS:
        schema = schema.add(name, "long")
    return rows.mapInArrow(run, schema)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's alignment, with a digest of its groups in place of their text."""
    return align(documents(spark, folder)).select(
        F.col("doc_id").cast("long").alias("doc_id"), *_NUMBERS,
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
