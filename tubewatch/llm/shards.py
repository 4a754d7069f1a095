"""Shards of texts, with their words as numbers.

A task works on its rows in shards of bounded size, so that counts are summed
over many texts before they leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tubewatch.llm.words import LOWER_ASCII, Texts, chunks

SHARD_BYTES = 8_000_000


def shards(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SHARD_BYTES) -> Iterator[pa.Table]:
    """The rows in tables of about ``limit`` bytes of text; a longer text is one alone."""
    held: list[pa.RecordBatch] = []
    room = limit
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = int(ends[at - 1]) if at else 0
            to = int(np.searchsorted(ends, before + room, side="right"))
            if to > at or not held:
                to = max(to, at + 1)
                held.append(batch.slice(at, to - at))
                room -= int(ends[to - 1]) - before
                at = to
            if at < batch.num_rows:  # the next text doesn't fit
                yield pa.Table.from_batches(held)
                held, room = [], limit
    if held:
        yield pa.Table.from_batches(held)


class CodedWords:
    """All words of a column of texts as places in a sorted vocabulary.

    ``code`` and ``text`` hold each word's place and the row of its text.  Words
    are compared in full, never by a hash.
    """

    def __init__(self, column: pa.ChunkedArray, in_word: np.ndarray, lower: bool = False):
        """``in_word`` marks the byte values that words consist of; ``lower`` folds A to Z."""
        parts: list[Texts] = list(chunks(column, limit=2**62)) or [Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64), 0)]
        self.texts = parts[0]
        data = LOWER_ASCII[self.texts.data] if lower else self.texts.data
        inside = in_word[data]
        self.starts, ends, of_text = self.texts.runs(inside)
        self.text = np.repeat(np.arange(self.texts.size), np.diff(of_text))
        bounds = np.append(0, np.cumsum(ends - self.starts)).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(self.starts), pa.py_buffer(bounds), pa.py_buffer(data[inside]))
        coded = words.dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        self.vocabulary = coded.dictionary.take(pa.array(order)).cast(pa.string())
        self.code = place[coded.indices.to_numpy()]


def runs_of(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)
