"""Words of Arrow text columns and their 64-bit hashes, for whole batches at once.

A word is a run of bytes other than ASCII white space, with A-Z lowered.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_GROUP = 5
U64 = np.uint64


class Words(NamedTuple):
    """Words of a batch: bytes ``data[start[i]:end[i]]``; text ``t`` has words ``first[t]:first[t + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a permutation of them)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return lower, ~space, mixed(np.arange(1, 257, dtype=U64) * U64(_BASE))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(n, base, U64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def words_of(texts: pa.Array) -> Words:
    """Words of each text; null texts have none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    raw = texts.buffers()[2]
    lower, inside, _ = _tables()
    base = int(offsets[0]) if n else 0
    data = lower[np.frombuffer(raw, np.uint8)[base:int(offsets[-1])]] if n and raw is not None else np.empty(0, np.uint8)
    offsets = offsets - base
    within = inside[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = within
    before[offsets] = False  # a word ends with its text
    start = np.flatnonzero(within & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = within
    after[offsets] = False
    end = np.flatnonzero(within & ~after[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), _hashes(data, start, end))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word, from running sums over pieces of the batch."""
    letters = _tables()[2]
    out = np.empty(len(start), U64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _PIECE, side="right")))
        lo, hi = int(start[i]), int(end[j - 1])
        size = hi - lo
        powers, inverse = _powers(_PIECE if size <= _PIECE else size)
        sums = np.zeros(size + 1, U64)
        np.cumsum(letters[data[lo:hi]] * powers[:size], out=sums[1:])
        s, e = start[i:j] - lo, end[i:j] - lo
        out[i:j] = mixed((sums[e] - sums[s]) * inverse[s] + (e - s).astype(U64))
        i = j
    return out


def shingles_of(words: Words, size: int = _GROUP) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's runs begin.

    A text of fewer words has one run, all its words; a text without words has none.
    """
    n_words = np.diff(words.first)
    n = np.where(n_words >= size, n_words - size + 1, (n_words > 0).astype(n_words.dtype))
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(words.first[:-1] - first[:-1], n) + np.arange(first[-1])
    last = np.repeat(words.first[1:], n)
    padded = np.concatenate([words.hash, np.zeros(size, U64)])
    out = np.zeros(len(at), U64)
    for k in range(size):
        out = out * U64(_BASE) + np.where(at + k < last, padded[at + k], U64(0))
    return mixed(out), first


def spelled(words: Words, which: np.ndarray) -> pa.Array:
    """The bytes of chosen words as an Arrow column."""
    length = words.end[which] - words.start[which]
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    at = np.repeat(words.start[which] - offsets[:-1], length) + np.arange(offsets[-1])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(which),
                                            [None, pa.py_buffer(offsets), pa.py_buffer(words.data[at])]).cast(pa.binary())
