"""Byte-pair encoding in linear time by backtracking over longest token matches.

An Aho-Corasick automaton finds the longest token that starts at each place of a
word. The encoder takes the longest one that may follow the token before it and
steps back when none may. Two tokens may stand side by side when merging their
joined bytes gives exactly these two; that answer is kept in a table. A word's
encoding in which all neighbours may stand side by side is the one that the
merge rules give.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.llm.storage import documents

#: How texts are split before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose encoding a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Rows whose texts and tokens a task holds as Python objects at one time.
ROWS_AT_ONCE = 500


def _byte_signs() -> list[str]:
    """The character that stands for each byte in the vocabulary file: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Vocabulary:
    """A byte-level BPE vocabulary: encodes texts to packed token ids and decodes them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        self.ids: dict[str, int] = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        signs = _byte_signs()
        self._signs = {b: s for b, s in enumerate(signs)}
        self._rank: dict[tuple[str, str], int] = {}
        self._parts: dict[str, tuple[int, str, str]] = {}
        for rank, pair in enumerate(data["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._rank[left, right] = rank
            self._parts.setdefault(left + right, (rank, left, right))
        self._compatible: dict[tuple[str, str], bool] = {}
        self._shorter: dict[str, str | None] = {}
        self._usable = {t for t in self.ids if len(t) == 1 or t in self._parts and self._formed(t)}
        self._automaton = ahocorasick.Automaton()
        for token in self._usable:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._words: dict[str, bytes] = {}
        self._split = regex.compile(SPLIT)
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._load_offsets(signs)

    def _load_offsets(self, signs: list[str]) -> None:
        """One string of all tokens' bytes, and where each token begins in it."""
        byte_of = {s: b for b, s in enumerate(signs)}
        texts = {i: bytes(byte_of[c] for c in t) for t, i in self.ids.items()}
        texts |= {i: t.encode() for t, i in self.special.items()}
        ordered = [texts.get(i, b"") for i in range(max(texts, default=-1) + 1)]
        self._bytes = np.frombuffer(b"".join(ordered), dtype=np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(t) for t in ordered], dtype=np.int64)])

    def _clash(self, left: str, right: str) -> bool:
        """Whether a merge joins the end of ``left`` and the start of ``right`` before both are complete.

        Follows the pieces that touch the border, from single bytes up. Of equal
        merges the leftmost comes first.
        """
        ends, starts = [left], [right]
        while ends[-1] in self._parts:
            ends.append(self._parts[ends[-1]][2])
        while starts[-1] in self._parts:
            starts.append(self._parts[starts[-1]][1])
        never = len(self._rank)
        i, j = len(ends) - 1, len(starts) - 1
        while i or j:
            next_left = self._parts[ends[i - 1]][0] if i else never
            next_right = self._parts[starts[j - 1]][0] if j else never
            across = self._rank.get((ends[i], starts[j]), never)
            if across < next_left and across <= next_right and across < never:
                return True
            if next_left <= next_right:
                i -= 1
            else:
                j -= 1
        return False

    def _formed(self, token: str) -> bool:
        """Whether merging the token's own bytes ends in the token."""
        _, left, right = self._parts[token]
        return all(len(t) == 1 or self._formed(t) for t in (left, right)) and not self._clash(left, right)

    def _fits(self, left: str, right: str) -> bool:
        pair = (left, right)
        known = self._compatible.get(pair)
        if known is None:
            if len(self._compatible) >= REMEMBERED_WORDS:
                self._compatible.clear()
            known = self._compatible[pair] = pair not in self._rank and not self._clash(left, right)
        return known

    def _next_shorter(self, token: str) -> str | None:
        """The longest token that the given one begins with."""
        if token not in self._shorter:
            self._shorter[token] = next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self._usable),
                                        None)
        return self._shorter[token]

    def tokens(self, word: str) -> list[str]:
        """The tokens of one word given in the vocabulary's byte signs."""
        if word in self._usable:
            return [word]
        longest: list[str | None] = [None] * len(word)
        for end, token in self._automaton.iter(word):
            longest[end + 1 - len(token)] = token  # longer ones end later
        taken: list[str] = []
        failed: set[int] = set()
        at, token = 0, longest[0]
        while at < len(word):
            while token and (at + len(token) in failed or taken and not self._fits(taken[-1], token)):
                token = self._next_shorter(token)
            if token:
                taken.append(token)
                at += len(token)
                token = longest[at] if at < len(word) else None
            else:
                failed.add(at)
                last = taken.pop()
                at -= len(last)
                token = self._next_shorter(last)
        return taken

    def _packed(self, word: str) -> bytes:
        if len(self._words) >= REMEMBERED_WORDS:
            self._words.clear()
        signs = "".join(map(self._signs.__getitem__, word.encode()))
        packed = self._words[word] = np.array([self.ids[t] for t in self.tokens(signs)], dtype="<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        pieces = self._special.split(text) if self._special else [text]
        known, out = self._words, []
        for piece in pieces:
            if piece in self.special:
                out.append(self.special[piece].to_bytes(4, "little"))
            else:
                out.extend([known.get(w) or self._packed(w) for w in self._split.findall(piece)])
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, dtype="<u4")
        starts = self._offsets[ids]
        sizes = self._offsets[ids + np.uint32(1)] - starts
        ends = np.cumsum(sizes)
        places = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self._bytes[places].tobytes().decode("utf-8", "replace")


_loaded: dict[str, Vocabulary] = {}


def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once per process."""
    if path not in _loaded:
        _loaded[path] = Vocabulary(path)
    return _loaded[path]


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with column token_ids: the text's token ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens. Every other column and every row stays
    as it is; a column token_ids that was there is replaced.
    """
    docs = docs.drop("token_ids")
    return _mapped(docs, "text", "token_ids", pa.binary(), "binary",
                   lambda vocab, text: vocab.encode(text or ""), path)


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with column decoded: the text of its token_ids; null ids give an empty text."""
    return _mapped(encoded.drop("decoded"), "token_ids", "decoded", pa.string(), "string",
                   lambda vocab, ids: vocab.decode(ids or b""), path)


def _mapped(df: DataFrame, source: str, target: str, kind: pa.DataType, sql_kind: str,
            function: Callable, path: str | None) -> DataFrame:
    path = path or default_path()
    at = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        return _with_values(batches, at, target, kind, lambda value: function(vocab, value))

    return df.mapInArrow(run, StructType([*df.schema.fields]).add(target, sql_kind))


def _with_values(batches: Iterator[pa.RecordBatch], at: int, target: str, kind: pa.DataType,
                 function: Callable) -> Iterator[pa.RecordBatch]:
    """The batches in short parts, each with ``function`` of column ``at`` as its last column ``target``.

    Only one part's values are in memory at a time, however many rows a batch has.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            values = pa.array([function(v) for v in part.column(at).to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([*part.columns, values], [*part.schema.names, target])


def encoded_documents(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as token count and digests.

    doc_id, n_tokens, ids_sha256 (of the packed ids) and decoded_sha256 (of the
    decoded text in UTF-8).
    """
    path = path or default_path()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                ids = vocab.encode(text.as_py() or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(vocab.decode(ids).encode()).hexdigest()))
            n, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents(spark, folder).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
