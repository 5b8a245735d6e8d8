"""Words of many texts at once, as numpy arrays of 64-bit hashes.

Words are found and hashed on the UTF-8 bytes of an Arrow text column without
a Python step per word.  A word's hash is a polynomial over its bytes (each
mapped to a fixed random number), read off running sums, then mixed; different
words of one corpus share a hash with a chance of about 1 in 2**60 a pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20_11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PIECE = 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers; a one-to-one map."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up = np.full(length, _BASE, dtype=np.uint64)
    down = np.full(length, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@dataclass
class Words:
    """Words in text order: hashes, the bounds of each text's words, and byte positions."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text begins and ends; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)


@lru_cache(maxsize=8)
def _tables(separators: bytes, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    codes = _CODES.copy()
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return inside, codes


def words_of(texts: pa.Array, separators: bytes = SPACES, lower: bool = True) -> Words:
    """Split every text at the ASCII bytes in ``separators``; ``lower`` ignores the case of A-Z."""
    data, offsets = text_bytes(texts)
    inside_table, codes = _tables(separators, lower)
    inside = inside_table[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):  # pieces of whole words keep the running sums small
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _PIECE, side="right")))
        high = ends[last - 1]
        up, down = _powers(_PIECE if high - low <= _PIECE else 1 << int(high - low).bit_length())
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(codes[data[low:high]] * up[: high - low], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends)


def hash_of(word: str, lower: bool = True) -> int:
    """The hash that ``words_of`` gives one word."""
    return int(words_of(pa.array([word]), b"", lower).hashes[0])
