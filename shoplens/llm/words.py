"""Words, shingles and their hashes for whole Arrow batches of text.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  Those six are ASCII, so splitting UTF-8 bytes gives
the same words as splitting characters.  Everything here works on a block of
texts at once with numpy; a block holds about ``BLOCK_BYTES`` bytes, or one
text where that is longer, so memory does not follow the batch size.

Hashes are 64 bits: a polynomial over random byte values, then a bit mixer.
Two different words or shingles share a hash with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

U64 = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def seeds(n: int, salt: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=U64) * U64(0x9E3779B97F4A7C15) + U64(salt))


_BYTE_VALUES = seeds(256, 11)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial base and of its inverse, modulo 2**64."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, BLOCK_BYTES * 2)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=U64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Block:
    """Some texts of a batch: their bytes on end, and the words found in them."""

    rows: slice           # rows of the batch
    data: np.ndarray      # bytes of the texts, one after another
    offsets: np.ndarray   # text i is data[offsets[i]:offsets[i + 1]]
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    first: np.ndarray     # words of text i are first[i]:first[i + 1]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """One 64-bit hash for each span of bytes; ``lower`` takes A-Z as a-z."""
        if not len(starts):
            return np.zeros(0, dtype=U64)
        up, down = _powers(len(self.data) + 1)
        table = _LOWER_VALUES if lower else _BYTE_VALUES
        sums = np.zeros(len(self.data) + 1, dtype=U64)
        np.cumsum(table[self.data] * up[:len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash for each word."""
        return self.hashes(self.starts, self.ends, lower)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts; a null text counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield _block(slice(row, stop), raw[at[row]:at[stop]], at[row:stop + 1] - at[row])
        row = stop


def _block(rows: slice, data: np.ndarray, offsets: np.ndarray) -> Block:
    inside = ~_SPACE[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[offsets] = False                       # a word never runs on into the next text
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Block(rows, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words of one text.

    A text of fewer words has one shingle, the whole text; one without words has none.
    """
    n = len(words)
    if n == 0:
        return words
    width = min(width, n)
    total = np.full(n - width + 1, width, dtype=U64)
    for k, factor in enumerate(seeds(width, 23)):
        total += words[k:n - width + 1 + k] * (factor | U64(1))
    return mix(total)
