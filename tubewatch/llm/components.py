"""Connected components of a graph that no task holds whole."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewatch.llm.stored import stored


#: So few edges are joined up by one task; more take another round.
FEW_EDGES = 2_000


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node of a few edges to one node of its component."""
    edges = [np.column_stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches]
    nodes, places = np.unique(np.concatenate(edges or [np.zeros((0, 2), np.int64)]), return_inverse=True)
    into = np.arange(len(nodes))
    for a, b in places.reshape(-1, 2).tolist():
        if into[a] != into[b]:
            into[into == into[a]] = into[b]
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[into])], names=["node", "into"])


def components(edges: DataFrame, few_edges: int = FEW_EDGES) -> DataFrame:
    """Map each ``node`` of ``edges`` (two long columns ``a`` and ``b``) to a ``component``.

    Every round merges each node into the neighbour, or itself, that comes
    first in an order drawn anew for the round, which leaves a fraction of the
    nodes whatever the graph's shape.  The last few edges are joined up at once.
    The merges of all rounds then compose.
    Loops and repeated edges do no harm; a node in no edge gets no row.
    """
    merges: list[DataFrame] = []
    left = stored(edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct(), "edges")
    while remaining := left.count():
        if remaining <= few_edges:
            merges.append(stored(left.coalesce(1).mapInArrow(_join_up, "node long, into long"), "merges"))
            break
        both = left.select("a", "b").union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = lambda c: F.struct(F.xxhash64(c, F.lit(len(merges))).alias("turn"), F.col(c).alias("into"))
        merge = stored(
            both.groupBy("a").agg(F.min(F.least(first("a"), first("b"))).alias("best"))
            .select(F.col("a").alias("node"), "best.into"), "merges")
        merges.append(merge)
        moved = lambda c: merge.select(F.col("node").alias(c), F.col("into").alias(f"{c}_into"))
        left = stored(
            left.join(moved("a"), "a").join(moved("b"), "b").where("a_into != b_into")
            .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct(), "edges")
    if not merges:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def compose(later: DataFrame, merge: DataFrame) -> DataFrame:
        later = later.select(F.col("node").alias("into"), F.col("into").alias("onto"))
        return merge.join(later, "into", "left").select("node", F.coalesce("onto", "into").alias("into"))

    return reduce(compose, reversed(merges[:-1]), merges[-1]).withColumnRenamed("into", "component")
