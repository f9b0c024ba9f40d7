"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  Texts are
hashed as UTF-8 bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
"""Texts are hashed in blocks of about this many bytes; a longer text is a block of its own."""

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of the hash base ("up") or of its inverse ("down"), modulo 2**64."""
    if len(_powers[kind]) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), _BASE if kind == "up" else pow(_BASE, -1, 1 << 64), np.uint64)
        factors[0] = 1
        _powers[kind] = np.cumprod(factors)
    return _powers[kind][:n]


class Block(NamedTuple):
    """Consecutive rows of a text column: rows first to last - 1 and their bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array) -> Iterator[Block]:
    """Cut a text column into blocks; a null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1)
        yield Block(i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


class Hasher:
    """Hashes of byte ranges of one block."""

    def __init__(self, block: Block, fold_case: bool):
        codes = _FOLDED if fold_case else _CODES
        self.sums = np.zeros(len(block.data) + 1, np.uint64)
        np.cumsum(codes[block.data] * _power("up", len(block.data)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _power("down", len(self.sums))[start])


def spans(block: Block, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes outside gap, cut at the ends of texts."""
    n = len(gap)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    solid = ~gap
    edge = np.zeros(n + 1, bool)
    edge[block.offsets] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= gap[:-1] | edge[1:n]
    last[:-1] &= gap[1:] | edge[1:n]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


class Words(NamedTuple):
    """hashes: of every word; first: for each text the index of its first word, then their number."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """For each word the index of its text in the block."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(block: Block, fold_case: bool = True) -> Words:
    """Hash the words of a block; fold_case reads A-Z as a-z."""
    start, end = spans(block, IS_SPACE[block.data])
    return Words(Hasher(block, fold_case).of(start, end), np.searchsorted(start, block.offsets))


def shingles(w: Words, size: int) -> Words:
    """Hashes of all runs of size words inside one text."""
    n = len(w.hashes) - size + 1
    counts = np.maximum(np.diff(w.first) - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0:
        return Words(np.empty(0, np.uint64), first)
    total = w.hashes[:n].copy()
    for k in range(1, size):
        total = total * np.uint64(_BASE) + w.hashes[k : k + n]
    left = np.repeat(w.first[1:], np.diff(w.first))[:n] - np.arange(n)
    return Words(mix(total[left >= size]), first)


def distinct(w: Words) -> Words:
    """The different hashes of each text, ascending."""
    text = w.text
    order = np.lexsort((w.hashes, text))
    hashes, text = w.hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return Words(hashes[new], np.searchsorted(text[new], np.arange(len(w.first))))
