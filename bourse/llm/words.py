"""Vectorised word views of text batches, shared by the corpus operators.

A word is a maximal run of characters other than space and the control
characters U+0009 to U+000D.  Whole Arrow batches are hashed at once with NumPy
instead of building a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are processed in groups of about this many bytes, which bounds memory.
GROUP_BYTES = 1_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(4096)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a group of texts: bytes, word bounds and hashes, in text order."""

    data: np.ndarray
    bounds: np.ndarray  # byte offset of each text, and the end
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words


def words_of(texts: list[bytes], lower: bool = False) -> Words:
    """Find and hash the words of several UTF-8 texts; ``lower`` folds A-Z first."""
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=bounds[1:])
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    if lower:
        data = _LOWER[data]
    gap = _SPACE[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if len(data) and not gap[0]:
        edge = np.concatenate([[0], edge])
    starts, ends = edge[0::2], edge[1::2]
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(data, bounds, starts, ends, np.zeros(0, dtype=np.uint64), first)
    longest = int((ends - starts).max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    # Each byte counts by its place in its word; white space counts nothing.
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    place[place >= len(powers)] = 0
    weighed = _BYTE[data[starts[0] :]] * powers[place]
    return Words(data, bounds, starts, ends, mix(np.add.reduceat(weighed, starts - starts[0])), first)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words, by their first word."""
    out = np.zeros(max(0, len(hashes) - n + 1), dtype=np.uint64)
    for k in range(n if len(out) else 0):
        out = mix(out + hashes[k : k + len(out)] + np.uint64(k))
    return out


def groups(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches into slices of bounded text size, with the texts as UTF-8 bytes.

    A missing text becomes an empty one.  A single text is never cut.
    """
    for batch in batches:
        column = batch.column(text)
        start, size, texts = 0, 0, []
        for i in range(len(column)):
            value = column[i].as_buffer()
            value = b"" if value is None else value.to_pybytes()
            if texts and size + len(value) > GROUP_BYTES:
                yield batch.slice(start, i - start), texts
                start, size, texts = i, 0, []
            texts.append(value)
            size += len(value)
        if texts:
            yield batch.slice(start), texts
