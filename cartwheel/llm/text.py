"""Vectorised word and shingle hashing for blocks of UTF-8 texts.

A word is a run of bytes other than space and the control characters tab to
carriage return. Words are hashed with a polynomial over their bytes, so the
hashes of all words of a block come from one running sum, and a shingle's hash
combines the hashes of its words. Hashes are 64-bit and do not depend on the
block or machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

BLOCK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLAIN = np.arange(1, 257, dtype=np.uint64)
_LOWERED = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
_scratch: list[np.ndarray] = []


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _scratch_for(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, and two work arrays, for blocks of up to n bytes."""
    if not _scratch or len(_scratch[0]) < n:
        size = 1 << max(18, (n - 1).bit_length())
        _scratch.clear()
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _scratch.append(np.cumprod(steps))
        _scratch.extend([np.zeros(size, dtype=np.uint64), np.zeros(size + 1, dtype=np.uint64)])
    return _scratch


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that only a few texts are held as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def blocks(texts: Sequence[bytes | None]) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts that hold about BLOCK_BYTES together."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= BLOCK_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def hashed_words(texts: Sequence[bytes | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text where its words begin (one more bound at the end)."""
    raw = np.frombuffer(b"\n".join([t or b"" for t in texts] + [b""]), dtype=np.uint8)
    n = len(raw)
    up, down, terms, total = _scratch_for(n)
    space = _SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    np.take(_LOWERED if lower else _PLAIN, raw, out=terms[:n], mode="clip")
    np.multiply(terms[:n], up[:n], out=terms[:n])
    np.cumsum(terms[:n], out=total[1:n + 1])
    hashes = mixed((total[ends] - total[starts]) * down[starts])
    text_ends = np.cumsum([len(t or b"") + 1 for t in texts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, text_ends)])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def rolled(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash of each run of ``words`` consecutive words."""
    n = len(hashes) - words + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(words):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mixed(out)


def shingle_sets(texts: Sequence[bytes | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes per text, letters A-Z lower-cased.

    A text with fewer words than a shingle gives its whole word sequence as its
    one shingle; a text without words gives an empty set.
    """
    for lo, hi in blocks(texts):
        hashes, bounds = hashed_words(texts[lo:hi], lower=True)
        runs = rolled(hashes, words)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= words:
                yield distinct(runs[a:b - words + 1])
            else:
                yield rolled(hashes[a:b], b - a) if b > a else hashes[:0]
