"""Labelled samples and small linear models for scoring texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A model is fitted on at most so many labelled texts, half of each label,
#: leaving out texts over so many bytes.
MOST_TEXTS = 4_000
MOST_BYTES = 50_000
FOLDS = 5


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels no model sees."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % FOLDS == 0, F.lit(False))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of all labelled documents outside the held-out fold.

    Labels that are null, or that differ for one identifier, aren't used.
    """
    return (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
            .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
            .where("label = other").select("doc_id", "label"))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int = MOST_TEXTS) -> pa.Table:
    """A bounded sample of ``text`` and ``label`` (0 or 1), outside the held-out fold.

    Documents are drawn by a hash of their identifier.
    """
    known = known_labels(labels, label)
    drawn = [known.where(F.col("label") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for side in (0, 1)]
    chosen = F.broadcast(drawn[0].union(drawn[1]))  # at most `most` rows of two numbers
    return (documents.where(F.octet_length("text") <= MOST_BYTES).select("doc_id", "text").join(chosen, "doc_id")
            .select("doc_id", "text", F.col("label").cast("double").alias("label"))
            .limit(2 * most).toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def climb(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam ascent along the gradient of a concave function."""
    at, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, steps + 1):
        slope = gradient(at)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        at = at + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return at


def logistic(features: np.ndarray, label: np.ndarray, steps: int = 500, penalty: float = 1e-3,
             times: np.ndarray | None = None) -> np.ndarray:
    """Weights of a logistic regression; the last one is the constant.

    A row counts as often as ``times`` says, or once.
    """
    x = np.column_stack([features, np.ones(len(features))])
    times = np.ones(len(label)) if times is None else times
    weight = times * np.where(label > 0, 0.5 / max(1, times[label > 0].sum()), 0.5 / max(1, times[label <= 0].sum()))
    return climb(lambda w: x.T @ (weight * (label - sigmoid(x @ w))) - penalty * w, np.zeros(x.shape[1]), steps, 0.05)
