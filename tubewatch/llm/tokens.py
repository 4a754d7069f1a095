"""Byte-level BPE ids of whole texts, encoding each distinct word once.

The tokenizer's split pattern never joins a word to the white space after it,
so a text may be cut in front of white space that follows a visible character,
and the ids of the parts follow each other unchanged.  The parts of a chunk are
looked up by hash in a table that a Python worker keeps between batches.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from tubewatch.llm.words import Texts, chunks

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bounds on what a Python worker holds: distinct words kept, and bytes of text encoded at once.
MOST_WORDS = 400_000
PART_BYTES = 250_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _part_starts(texts: Texts) -> np.ndarray:
    """Places where a text may be cut: its start, and white space after a visible character.

    Visible for sure are ASCII signs and the two-byte characters from U+00C0
    on; after any other character there is no cut, which is always right.
    """
    data = texts.data
    cut = np.zeros(len(data) + 1, dtype=bool)
    seen = (data > 0x20) & (data < 0x7F)
    seen[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    cut[1:-1] = _SPACE[data[1:]] & seen[:-1]
    cut[texts.bounds[:-1]] = True
    return np.flatnonzero(cut[:-1])


class Encoder:
    """Ids of the public 50k byte-level vocabulary in the given folder."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.length = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, texts: Texts, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = texts.data.tobytes()
        coded = [self.bpe.encode_ordinary(raw[a:b].decode("utf-8")) for a, b in zip(starts.tolist(), ends.tolist())]
        length = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        at = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.fromiter((i for c in coded for i in c), np.uint32, int(length.sum()))])
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.at = np.insert(self.at, place, at)
        self.length = np.insert(self.length, place, length)

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text of an Arrow column, in order; null is empty."""
        for texts in chunks(column, PART_BYTES):
            starts = _part_starts(texts)
            if not len(starts):
                yield from (self.ids[:0] for _ in range(texts.size))
                continue
            ends = np.append(starts[1:], len(texts.data))
            keys, first, which = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
            if len(self.keys) > MOST_WORDS:
                self._forget()
            place = np.searchsorted(self.keys, keys)
            known = place < len(self.keys)
            known[known] = self.keys[place[known]] == keys[known]
            if not known.all():
                new = first[~known]
                self._learn(texts, keys[~known], starts[new], ends[new])
                place = np.searchsorted(self.keys, keys)
            place = place[which]
            length = self.length[place]
            upto = np.append(0, np.cumsum(length))
            ids = self.ids[np.repeat(self.at[place] - upto[:-1], length) + np.arange(upto[-1])]
            bounds = upto[np.searchsorted(starts, texts.bounds)]
            yield from (ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()))


_encoders: dict[str, Encoder] = {}


def encoder(folder: str) -> Encoder:
    """This worker's encoder for a folder of vocabulary files."""
    if folder not in _encoders:
        _encoders[folder] = Encoder(folder)
    return _encoders[folder]
