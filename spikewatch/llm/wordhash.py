"""Words of Arrow text columns as 64-bit hashes, found with array operations.

A word is a maximal run of bytes other than space and ``\\x09-\\x0D``. Texts are
handled in slices of bounded size, so memory stays bounded whatever the
batch holds; a single longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 512 << 10
KEPT_POWERS = 4 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_LETTERS = np.random.default_rng(20250505).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _LETTERS.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _FOLDED[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, 1024), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= KEPT_POWERS:
            _powers[int(base)] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class SpanHasher:
    """Hashes of byte spans of ``data``; equal bytes give equal hashes.

    ``fold_case`` treats A-Z like a-z.
    """

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_FOLDED if fold_case else _LETTERS)[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.shift = powers(BASE_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])


@dataclass
class Words:
    """The words of some consecutive rows: ``first[i]:first[i + 1]`` are row i's."""

    row: int              # position of the first of these rows in the batch
    data: np.ndarray      # bytes of these rows' texts
    offsets: np.ndarray   # where each text begins in ``data``; one more entry than rows
    starts: np.ndarray    # byte positions of the words
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        return SpanHasher(self.data, fold_case)(self.starts, self.ends)

    @property
    def owner(self) -> np.ndarray:
        """The row, counted from ``row``, that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row]
        row = upto


def word_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of every text of an Arrow string column, slice by slice."""
    for row, data, offsets in text_slices(column, slice_bytes):
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_SPACE[data]
        # A text's first byte never continues the word that ends the text before.
        edge = inside[1:] != inside[:-1]
        joint = offsets[1:-1]
        joint = np.unique(joint[(joint > 0) & (joint < len(data))])
        joint = joint[inside[joint] & inside[joint + 1]]
        starts = np.flatnonzero(edge & inside[1:])
        ends = np.flatnonzero(edge & inside[:-1])
        if len(joint):
            starts = np.sort(np.concatenate([starts, joint]))
            ends = np.sort(np.concatenate([ends, joint]))
        yield Words(row, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words; entry i covers words i to i + width - 1."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    if width <= 6:
        out = np.zeros(n, dtype=np.uint64)
        for k in range(width):
            out = out * BASE + words[k:k + n]
        return mix(out)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * powers(BASE_INVERSE, len(words))[:n])
