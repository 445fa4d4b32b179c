"""Words, lines and their hashes for many texts at once, as flat numpy arrays.

An Arrow string column is cut into blocks of whole texts, each about
`BLOCK_BYTES` long (a longer text is a block of its own), so a task's memory
doesn't depend on how many rows an Arrow batch holds. All positions are byte
positions in the block's UTF-8 data. Equal hashes are taken as equal words; with
64 random bits, a wrong match among a billion different words has a chance of
about three in a hundred, and among a million it is negligible.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_SALTS = np.random.default_rng(20_240_607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse modulo 2**64, raised to 0, 1, ..., n - 1."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + BLOCK_BYTES // 4)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64 (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes any byte spans of one array, after a single pass over its bytes."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers_to(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_SALTS[data] * power[:-1], out=self.total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        own = (self.total[ends] - self.total[starts]) * self.inverse[starts]
        return mixed(own + np.asarray(ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per byte span; equal bytes give equal hashes wherever they stand."""
    return SpanHasher(data)(starts, ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` neighbouring hashes, in order."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k : k + n]
    return mixed(out)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given runs, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


@dataclass
class TextBlock:
    """Texts `first` to `first + len(self) - 1` of a column."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> TextBlock:
        """The block with A-Z in lower case."""
        return TextBlock(self.first, LOWER[self.data], self.offsets)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Marked bytes of each text."""
        total = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=total[1:])
        return np.diff(total[self.offsets])

    @cached_property
    def solid(self) -> np.ndarray:
        """Bytes that aren't white space."""
        return ~SPACE[self.data]

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words."""
        edge = self.offsets[:-1][self.offsets[:-1] < len(self.data)]
        joined = np.zeros(len(self.data) + 1, bool)
        joined[1:-1] = self.solid[1:] & self.solid[:-1]
        joined[edge] = False
        return np.flatnonzero(self.solid & ~joined[:-1]), np.flatnonzero(self.solid & ~joined[1:]) + 1

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Text k has the words from entry k up to entry k + 1."""
        return np.searchsorted(self.word_spans[0], self.offsets)

    @cached_property
    def word_text(self) -> np.ndarray:
        """The text of each word, counted from 0."""
        return np.repeat(np.arange(len(self)), np.diff(self.word_bounds))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data, *self.word_spans)

    def within(self, size: int) -> np.ndarray:
        """Whether each run of `size` words lies in one text."""
        n = max(0, len(self.word_text) - size + 1)
        return self.word_text[:n] == self.word_text[size - 1 :]


def text_blocks(column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The column's texts in blocks; a null counts as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(column))
        own = offsets[first : last + 1]
        yield TextBlock(first, data[own[0] : own[-1]], own - own[0])
        first = last
