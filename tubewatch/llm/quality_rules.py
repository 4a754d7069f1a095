"""Quality rules: simple counts, then a calibrated n-gram model.

The model is a logistic regression on hashed word n-grams (one and two words)
and character n-grams (four bytes), each kind as shares of the text.  A second
regression on texts that the first has not seen turns its margin into a
probability, which is held against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewatch.llm.learning import climb, labelled_texts, logistic, sigmoid
from tubewatch.llm.words import Texts, chunks, word_shingles

BUCKET_BITS = 18
KEEP_AT = 0.2
FEWEST_WORDS = 10
WINDOW = 5
MOST_REPEATED_PERCENT = 20

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    weights: np.ndarray   # one per hash bucket
    slope: float          # of the calibration
    constant: float


def _all_but(n: int, *places: np.ndarray) -> np.ndarray:
    """Numbers below n except those at the given places."""
    stays = np.ones(n, dtype=bool)
    for at in places:
        stays[at[(at >= 0) & (at < n)]] = False
    return np.flatnonzero(stays)


def _grams(texts: Texts, starts: np.ndarray, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind of n-gram: where each begins, and its bucket."""
    data = texts.data.astype(np.uint32)
    four = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else data[:0]
    shift = np.uint64(64 - BUCKET_BITS)
    bucket = lambda h: ((h * _GOLDEN) >> shift).astype(np.int64)
    pairs = words[:-1] * np.uint64(3) + words[1:]
    # No n-gram reaches from one text into the next.
    ends = texts.bounds[1:-1]
    letters = _all_but(len(four), *(ends - k for k in (1, 2, 3)))
    within = _all_but(len(pairs), np.searchsorted(starts, ends) - 1)
    return [(letters, ((four[letters] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)),
            (starts, bucket(words)), (starts[within], bucket(pairs[within]))]


def _margins(texts: Texts, starts: np.ndarray, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = np.zeros(texts.size)
    for where, bucket in _grams(texts, starts, words):
        upto = np.append(0, np.cumsum(weights[bucket], dtype=np.float64))
        at = np.searchsorted(where, texts.bounds)
        total += (upto[at[1:]] - upto[at[:-1]]) / np.maximum(1, np.diff(at))
    return total


def train(texts: pa.Array, label: np.ndarray, steps: int = 60) -> Model:
    """Fit on four fifths of the texts and calibrate on the rest."""
    rows, buckets, shares, first = [], [], [], 0
    for part in chunks(texts):
        starts, ends, _ = part.words()
        for where, bucket in _grams(part, starts, part.hashes(starts, ends)):
            at = np.searchsorted(where, part.bounds)
            of_text = np.repeat(np.arange(part.size), np.diff(at))
            pair, count = np.unique((of_text << BUCKET_BITS) | bucket[at[0]:at[-1]], return_counts=True)
            row = pair >> BUCKET_BITS
            rows.append(row + first)
            buckets.append(pair & (2**BUCKET_BITS - 1))
            shares.append(count / np.maximum(1, np.diff(at))[row])
        first += part.size
    if not rows or len(np.unique(label)) < 2:
        return Model(np.zeros(2**BUCKET_BITS, np.float32), 1.0, 0.0)
    row, bucket, share = map(np.concatenate, (rows, buckets, shares))
    fold = np.arange(len(label)) % 5 == 0
    weight = np.where(fold, 0, 0.5 / np.array([max(1, (label[~fold] == s).sum()) for s in (0, 1)])[label.astype(int)])

    def slope(w: np.ndarray) -> np.ndarray:
        margin = np.bincount(row, w[bucket] * share, minlength=len(label))
        return np.bincount(bucket, (weight * (label - sigmoid(margin)))[row] * share, minlength=len(w)) - 1e-7 * w

    weights = climb(slope, np.zeros(2**BUCKET_BITS), steps, 0.5)
    margin = np.bincount(row, weights[bucket] * share, minlength=len(label))
    calibrated = logistic(margin[fold, None], label[fold])
    return Model(weights.astype(np.float32), float(calibrated[0]), float(calibrated[1]))


def _repeated(words: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of WINDOW words found twice or more in it."""
    out = np.zeros(len(of_text) - 1, dtype=np.int64)
    if len(words) < WINDOW:
        return out
    owner = np.repeat(np.arange(len(out)), np.diff(of_text))
    window = word_shingles(words, WINDOW) ^ (owner[:len(words) - WINDOW + 1].astype(np.uint64) * _GOLDEN)
    whole = owner[WINDOW - 1:] == owner[:len(window)]
    window = np.where(whole, window, np.arange(len(window), dtype=np.uint64))
    ordered = np.sort(window)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return out
    at = np.searchsorted(twice, window)
    found = whole & (twice[np.minimum(at, len(twice) - 1)] == window)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    begin = np.flatnonzero(found)
    np.add.at(covered, begin, 1)
    np.add.at(covered, begin + WINDOW, -1)
    inside = np.append(0, np.cumsum(np.cumsum(covered[:-1]) > 0))
    return inside[of_text[1:]] - inside[of_text[:-1]]


def _repeated_lines(texts: Texts, starts: np.ndarray) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    begin, end, of_text = texts.runs(texts.data != 0x0A)
    upto = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    owner = np.repeat(np.arange(texts.size), np.diff(of_text))[upto]
    lines = texts.hashes(begin[upto], end[upto]) ^ (owner.astype(np.uint64) * _GOLDEN)
    _, first = np.unique(lines, return_index=True)
    return np.bincount(owner, minlength=texts.size) - np.bincount(owner[first], minlength=texts.size)


def measure(texts: pa.Array, model: Model) -> Iterator[dict[str, np.ndarray]]:
    """Counts, and the model's probability of good quality, for each text."""
    for part in chunks(texts):
        starts, ends, of_text = part.words()
        words = part.hashes(starts, ends)
        upto = part.characters()
        letters = np.append(0, np.cumsum(upto[ends] - upto[starts]))
        symbols = np.append(0, np.cumsum(_SYMBOL[part.data]))
        yield {
            "n_words": np.diff(of_text),
            "word_chars": letters[of_text[1:]] - letters[of_text[:-1]],
            "n_symbols": symbols[part.bounds[1:]] - symbols[part.bounds[:-1]],
            "n_dup_lines": _repeated_lines(part, starts),
            "n_repeat_words": _repeated(words, of_text),
            "probability": sigmoid(_margins(part, starts, words, model.weights) * model.slope + model.constant),
        }


def apply_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge each document by counts and by the model.

    Returns ``doc_id``, the counts, ``base_failed``, ``kept`` and
    ``probability``.  Null and empty texts have no words and so fail; repeated
    rows get a row each.  Without labels of both kinds the probability is 0.5.
    """
    sample = labelled_texts(documents, labels, "quality")
    model = train(sample["text"], sample["label"].to_numpy())
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = list(measure(batch.column(1), model))
            of = {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}
            failed = (of["n_words"] < FEWEST_WORDS) | (
                100 * of["n_repeat_words"] > MOST_REPEATED_PERCENT * of["n_words"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(of[c].astype(np.int64)) for c in counts), pa.array(failed),
                 pa.array(~failed & (of["probability"] >= KEEP_AT)), pa.array(of["probability"])],
                names=["doc_id", *counts, "base_failed", "kept", "probability"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {' long, '.join(counts)} long, base_failed boolean, kept boolean, probability double"
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(judge, schema)
