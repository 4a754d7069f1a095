"""Vectorised word splitting and hashing over Arrow batches of texts.

A word is a maximal run of characters other than the space and U+0009 to
U+000D, so it can be found on the UTF-8 bytes.  Texts are handled in chunks of
bounded size; one text longer than a chunk is a chunk of its own, never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000

_RADIX = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_RADIX), -1, 2**64))
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, length: int) -> np.ndarray:
    """base ** i modulo 2**64 for i below length; kept between chunks."""
    table = _powers.get(name)
    if table is None or len(table) < length:
        table = np.full(max(length, CHUNK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if length <= CHUNK_BYTES + 1:  # one very long text does not stay in memory
            _powers[name] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Texts:
    """Some whole texts as one byte array, with the place of each text in it."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int):
        self.data = data          # uint8
        self.bounds = bounds      # int64, one more than there are texts, from 0
        self.first = first        # number of the first text in its batch
        self.size = len(bounds) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the word range of each text."""
        return self.runs(_IN_WORD[self.data])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like words(), for maximal runs of the marked bytes within a text."""
        n = len(inside)
        if not n:
            none = np.zeros(0, dtype=np.int64)
            return none, none, np.zeros(self.size + 1, dtype=np.int64)
        cut = np.zeros(n + 1, dtype=bool)
        cut[self.bounds] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | cut[1:-1]
        finishes = inside.copy()
        finishes[:-1] &= ~inside[1:] | cut[1:-1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
        """64-bit hash of each byte span; fold maps bytes first."""
        data = self.data if fold is None else fold[self.data]
        n = len(data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table("up", _RADIX, n + 1)[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power_table("down", _INVERSE, n + 1)[starts])

    def characters(self) -> np.ndarray:
        """Code points before each byte position; one entry more than bytes."""
        count = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=count[1:])
        return count


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of one Arrow column, in order; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1
        to = min(max(to, at + 1), len(column))
        yield Texts(whole[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at], at)
        at = to


def word_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of width words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        mixed = mixed * _RADIX + words[k:k + len(mixed)]
    return mix(mixed)
