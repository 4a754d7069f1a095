"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  A line's features and those of the lines before and
after it speak for either, and neighbouring lines tend to agree.  A document's
quality is the mean of its lines' marginal probabilities of being good,
weighted by length.  The field is trained on documents labelled as a whole,
each line taking its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewatch.llm.learning import climb, held_out, labelled_texts
from tubewatch.llm.words import Texts, chunks

ACCEPT = 0.3
_SLAB = 100_000
_STEPS = (0.02, 0.1, 0.3, 0.6)


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_KINDS = [
    _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789"), _table("#*$%&|<>"), _table("!?"), _table(".,;:'\"()-"),
    _table(" \t\r\v\f"), _table("{}[]=+/\\_@~^`"), np.arange(256) >= 0x80,
]


class Field(NamedTuple):
    """Trained weights: three columns for a line before, itself and after; and steps between states."""

    lines: np.ndarray    # (features, 3)
    steps: np.ndarray    # (2, 2) log weights from state to state; state 1 is good


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start of every line, and the line range of each text; a text has one line at least."""
    breaks = np.flatnonzero(texts.data == 0x0A) + 1
    text_of = np.searchsorted(texts.bounds, breaks, side="right") - 1
    ends_text = breaks == texts.bounds[np.searchsorted(texts.bounds, breaks)]
    text_of = np.where(ends_text, np.searchsorted(texts.bounds, breaks - 1, side="right") - 1, text_of)
    starts = np.concatenate([texts.bounds[:-1], breaks])
    owner = np.concatenate([np.arange(texts.size), text_of])
    order = np.lexsort((starts, owner))
    return starts[order], np.append(0, np.cumsum(np.bincount(owner, minlength=texts.size)))


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of measures for every line, its length, and the line range of each text."""
    starts, of_text = _lines(texts)
    ends = np.append(starts[1:], len(texts.data))
    length = (ends - starts).astype(float)
    upto = lambda marks: np.append(0, np.cumsum(marks))
    share = [(lambda c: (c[ends] - c[starts]) / np.maximum(1, length))(upto(kind[texts.data])) for kind in _KINDS]
    begin, finish, _ = texts.words()
    words = texts.hashes(begin, finish)
    again = np.append(False, words[1:] == words[:-1]) if len(words) else np.zeros(0, bool)
    opening = np.searchsorted(begin, texts.bounds[:-1])
    again[opening[opening < len(again)]] = False  # the word before is another text's
    a, b = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
    number = np.maximum(1, b - a)
    repeated = upto(again)
    lines = texts.hashes(starts, ends)
    same = np.zeros(len(lines), dtype=bool)  # as an earlier line of the text
    key = lines ^ np.repeat(np.arange(texts.size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.diff(of_text))
    same[np.setdiff1d(np.arange(len(key)), np.unique(key, return_index=True)[1])] = True
    measures = [*share, (repeated[b] - repeated[a]) / number, same & (length > 1), np.minimum(1, length / number / 40)]
    plain = np.column_stack([*measures, np.minimum(1, np.log1p(number) / 8), number == 1]).astype(np.float32)
    return plain, length, of_text


def _spread(plain: np.ndarray) -> np.ndarray:
    """Measures, steps of each, and a constant."""
    return np.column_stack([plain, *(plain > s for s in _STEPS), np.ones(len(plain))]).astype(np.float32)


def _support(parts: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """What speaks for each line being good: its own features and its neighbours'."""
    first, last = of_text[:-1], of_text[1:] - 1
    before, after = np.roll(parts[:, 0], 1), np.roll(parts[:, 2], -1)
    before[first], after[last] = 0, 0
    return before + parts[:, 1] + after


def _messages(support: np.ndarray, steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """What the lines up to each one say of its states, summing to 1.

    Each line is a 2 x 2 matrix; products over all lines before are built by
    doubling, so a text of a million lines takes twenty steps.
    """
    lines = np.empty((len(support), 2, 2))
    lines[:, :, 0] = np.exp(steps[:, 0])
    lines[:, :, 1] = np.exp(steps[:, 1])
    odds = np.clip(support, -30, 30)
    lines *= np.stack([np.exp(-np.maximum(odds, 0)), np.exp(np.minimum(odds, 0))], axis=1)[:, None, :]
    lines[place == 0] = lines[place == 0].mean(axis=1, keepdims=True)  # nothing comes before
    reach = 1
    while reach <= (place.max() if len(place) else 0):
        here = np.flatnonzero(place >= reach)
        lines[here] = lines[here - reach] @ lines[here]
        lines[here] /= lines[here].sum(axis=(1, 2), keepdims=True)
        reach *= 2
    ahead = lines.sum(axis=1)
    return ahead / ahead.sum(axis=1, keepdims=True)


def _marginals(support: np.ndarray, steps: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward messages, and each line's probability of being good."""
    count = np.diff(of_text)
    place = np.arange(len(support)) - np.repeat(of_text[:-1], count)
    ahead = _messages(support, steps, place)
    back = _messages(support[::-1], steps.T, (np.repeat(count, count) - 1 - place)[::-1])[::-1]
    odds = np.clip(support, -30, 30)
    good = np.log(ahead[:, 1] + 1e-300) + np.log(back[:, 1] + 1e-300) - odds  # both hold the line's own support
    bad = np.log(ahead[:, 0] + 1e-300) + np.log(back[:, 0] + 1e-300)
    return ahead, back, 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def train(texts: pa.Array, label: np.ndarray, steps: int = 100, penalty: float = 1e-3) -> Field:
    """Fit the field by its likelihood; each text weighs the same within its label."""
    found = [_features(part) for part in chunks(texts)]
    if not found:
        blank = _features(next(chunks(pa.array([""]))))[0]
        return Field(np.zeros((_spread(blank).shape[1], 3)), np.zeros((2, 2)))
    plain = np.concatenate([f[0] for f in found])
    count = np.concatenate([np.diff(f[2]) for f in found])
    of_text = np.append(0, np.cumsum(count))
    spread = _spread(plain)
    width = spread.shape[1]
    truth = np.repeat(label, count)
    sides = np.array([max(1, (label == s).sum()) for s in (0, 1)])
    weight = np.repeat(0.5 / sides[label.astype(int)] / count, count)
    inner = np.ones(len(truth), dtype=bool)
    inner[of_text[1:] - 1] = False
    here = np.flatnonzero(inner)

    def slope(w: np.ndarray) -> np.ndarray:
        lines, between = w[:3 * width].reshape(width, 3), w[3 * width:].reshape(2, 2)
        support = _support(spread @ lines.astype(np.float32), of_text)
        ahead, back, good = _marginals(support, between, of_text)
        miss = weight * (truth - good)
        before, after = np.roll(miss, -1), np.roll(miss, 1)
        before[of_text[1:] - 1], after[of_text[:-1]] = 0, 0
        by_line = spread.T @ np.column_stack([before, miss, after]).astype(np.float32)
        pairs = ahead[here][:, :, None] * np.exp(between) * back[here + 1][:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        seen = np.zeros((len(here), 2, 2))
        seen[np.arange(len(here)), truth[here].astype(int), truth[here].astype(int)] = 1
        return np.append(by_line.ravel(), (weight[here, None, None] * (seen - pairs)).sum(axis=0).ravel()) - penalty * w

    best = climb(slope, np.zeros(3 * width + 4), steps, 0.1)
    return Field(best[:3 * width].reshape(width, 3), best[3 * width:].reshape(2, 2))


def score(texts: pa.Array, field: Field) -> np.ndarray:
    """Quality of each text from 0 to 1; a null text counts as empty, a single line."""
    scores = []
    for part in chunks(texts):
        plain, length, of_text = _features(part)
        parts = np.concatenate([_spread(plain[i:i + _SLAB]) @ field.lines for i in range(0, len(plain), _SLAB)])
        good = _marginals(_support(parts, of_text), field.steps, of_text)[2]
        weight = length + 1
        scores.append(np.add.reduceat(good * weight, of_text[:-1]) / np.add.reduceat(weight, of_text[:-1]))
    return np.concatenate(scores) if scores else np.zeros(0)


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    The model comes from a bounded sample of labelled texts outside the
    held-out fold; without labels every score is 0.5.  Empty and null texts get
    the score of an empty line, repeated rows each their own row.
    """
    sample = labelled_texts(documents, labels, "quality")
    field = train(sample["text"], sample["label"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score(batch.column(2), field)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= ACCEPT).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", held_out().alias("held_out"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {id_type}, held_out boolean, score double, predicted int")


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``ACCEPT``, with all their columns."""
    sample = labelled_texts(documents, labels, "quality")
    field = train(sample["text"], sample["label"].to_numpy())
    at = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column(at), field) >= ACCEPT))

    return documents.mapInArrow(keep, documents.schema)
