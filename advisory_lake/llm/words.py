"""Words, word hashes and shingles of many texts at once, with numpy.

A word is a run of bytes other than space and the control characters tab to
carriage return.  The hash of a word is a polynomial over its bytes modulo
2^64, taken from one running sum over the whole batch, so no Python code runs
per word.  Batches are cut into slices of about a megabyte, which keeps the
temporary arrays small whatever the texts' lengths.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """The words of a batch: row of the batch, hash, and first and last + 1
    byte within the batch's joined text."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least n of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts hold about SLICE_BYTES
    (one row at least)."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(column))[1])
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offset at which each text starts;
    null texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes; equal spans have equal hashes wherever they
    stand."""
    n = len(data)
    up, down = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def words_of(texts: pa.Array) -> Words:
    data, at = text_bytes(texts)
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none.astype(np.uint64), none, none)
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    bounds = at[1:-1][at[1:-1] < n]
    first[bounds] = inside[bounds]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = at[1:][at[1:] > 0] - 1
    last[ends] = inside[ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(np.searchsorted(at, start, "right") - 1, span_hashes(data, start, end), start, end)


def spans(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Where each row's run begins in a sorted array of row numbers, with the
    total length at the end."""
    return np.searchsorted(rows, np.arange(n_rows + 1))


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``size`` words within a text.  A text with
    fewer words, but at least one, has one shingle of all its words."""
    n = len(words.row)
    if n == 0:
        return words.row, words.hash
    combined = np.zeros(n, np.uint64)
    for k in range(size):
        reach = n - k
        same = words.row[k:] == words.row[:reach]
        combined[:reach] = combined[:reach] * np.uint64(0xD6E8FEB86659FD93) + np.where(same, words.hash[k:], np.uint64(k))
    full = np.zeros(n, bool)
    if n >= size:
        full[:n - size + 1] = words.row[size - 1:] == words.row[:n - size + 1]
    head = np.ones(n, bool)
    head[1:] = words.row[1:] != words.row[:-1]
    use = full | head
    return words.row[use], mix(combined[use])
