"""Mix sources to target weights, block by block.

The words of a source form one line, cut into blocks of ``BLOCK_WORDS``.  The
mix is a row of output shards.  How many blocks of each source a shard holds is
drawn at random, conditional on each source's total, so totals are exact: a
shard finds its own draw by walking down a tree of halvings whose nodes seed
their own generators, with no word from other shards.  Within a source, the
n-th slot of the mix takes the block that a pseudorandom permutation of the
source's block numbers puts at n, and slots and blocks meet in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubewatch.llm.stored import stored
from tubewatch.llm.words import chunks, mix

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 64
SHARD_BLOCKS = 4096
MAX_SOURCES = 100_000
_DIRECT_DRAW = 500_000_000  # the generator's own limit lies at twice this

_SLOTS = "shard long, place int, source_no int, pass int, block long"


def word_count(column: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that the mix takes of each source.

    Sources in order of code points, null last, weigh ``WEIGHTS`` in turn and
    share ``SHARE`` times all words; none gets over ``MOST_PASSES`` times its
    own, and what it can't take goes to the others by weight.  With sources in
    order of (limit / weight), that fixed point is the largest of the levels
    that remain after each source in turn is filled up.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    before = everything.orderBy("fill", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = lambda total, used: total - F.coalesce(used.over(before), F.lit(0))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("source_no") % len(WEIGHTS) + 1))
        .withColumn("most", F.col("source_size") * MOST_PASSES)
        .withColumn("fill", F.col("most") / F.col("weight"))
        .withColumn("level", left(F.sum("source_size").over(everything) * SHARE, F.sum("most"))
                    / left(F.sum("weight").over(everything), F.sum("weight")))
        .withColumn("target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")))
        .select("source_no", "source", "source_size", "target"))


def _halves(totals: np.ndarray, first: int, seed: int) -> np.ndarray:
    """How many of each source's slots fall on the first of the slots in all."""
    rng = np.random.default_rng(seed)
    everything = int(totals.sum())
    if everything < _DIRECT_DRAW:
        return rng.multivariate_hypergeometric(totals, first, method="marginals")
    # The same distribution at any size: each slot falls on the first part by
    # itself, then as many slots as are too many or too few change sides.
    drawn = rng.binomial(totals, first / everything)
    excess = int(drawn.sum()) - first
    side = np.cumsum(drawn if excess > 0 else totals - drawn)
    moved = rng.choice(int(side[-1]), abs(excess), replace=False, shuffle=False)
    return drawn - np.sign(excess) * np.bincount(np.searchsorted(side, moved, side="right"), minlength=len(totals))


def _shard_draw(totals: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A shard's slots of each source, and those in the shards before it."""
    low, high, node, passed = 0, shards, 1, np.zeros_like(totals)
    while high - low > 1:
        middle = (low + high) // 2
        left = _halves(totals, (middle - low) * SHARD_BLOCKS, seed * 1_000_003 + node)
        node *= 2
        if shard < middle:
            totals, high = left, middle
        else:
            totals, passed, low, node = totals - left, passed + left, middle, node + 1
    return totals, passed


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 .. size - 1, at the given places."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):  # a place outside the range is mapped again until it is inside
        left, right = out[todo] >> half, out[todo] & low
        for step in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + step) * 0x9E3779B97F4A7C15 % 2**64)) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _slots(targets: DataFrame, seed: int) -> DataFrame:
    """One row per block of the mix, in its place in an output shard."""
    rows = targets.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources")
    rows = sorted(rows, key=lambda r: r["source_no"])
    blocks = np.array([-(-r["source_size"] // BLOCK_WORDS) for r in rows], dtype=np.int64)
    # A source's last block is short, so targets count in blocks of its mean size.
    totals = np.array([round(r["target"] * int(b) / r["source_size"]) if b else 0 for r, b in zip(rows, blocks)],
                      dtype=np.int64)
    shards = -(-int(totals.sum()) // SHARD_BLOCKS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                # Slots of no source fill the shards up to a whole number.
                spare = shards * SHARD_BLOCKS - int(totals.sum())
                counts, before = _shard_draw(np.append(totals, spare), shard, shards, seed)
                source = np.repeat(np.arange(len(totals)), counts[:-1])
                nth = np.concatenate([np.arange(b, b + c) for b, c in zip(before[:-1], counts[:-1])] or [source])
                block, turn = np.empty_like(nth), nth // np.maximum(blocks, 1)[source]
                for s in np.unique(source):
                    for t in np.unique(turn[source == s]):
                        here = (source == s) & (turn == t)
                        block[here] = permuted(nth[here] - t * blocks[s], int(blocks[s]), (seed * 31 + int(s)) * 7 + int(t))
                place = np.random.default_rng([seed, shard]).permutation(len(source))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(source), shard)), pa.array(place.astype(np.int32)),
                     pa.array(source.astype(np.int32)), pa.array(turn.astype(np.int32)), pa.array(block)],
                    names=["shard", "place", "source_no", "pass", "block"])

    spark = targets.sparkSession
    parts = max(1, min(shards, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return spark.range(0, shards, 1, parts).mapInArrow(fill, _SLOTS)


def _pieces(sizes: DataFrame) -> DataFrame:
    """Which words of which row lie in which block of their source.

    Rows of one source follow each other by input partition, then row; totals
    of the partitions are summed apart, so no window holds a whole source.
    """
    part = F.shiftright("row", 33)
    inside = Window.partitionBy("source_no", "part").orderBy("row")
    totals = sizes.groupBy("source_no", part.alias("part")).agg(F.sum("size").alias("part_size"))
    start = totals.withColumn(
        "part_start", F.sum("part_size").over(Window.partitionBy("source_no").orderBy("part")) - F.col("part_size"))
    return (
        sizes.where("size > 0").withColumn("part", part)
        .withColumn("begin", F.sum("size").over(inside) - F.col("size"))
        .join(start, ["source_no", "part"])
        .withColumn("begin", F.col("begin") + F.col("part_start"))
        .withColumn("block", F.explode(F.sequence(
            F.expr(f"begin div {BLOCK_WORDS}"), F.expr(f"(begin + size - 1) div {BLOCK_WORDS}"))))
        .select("row", "source_no", "block",
                F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("begin")).alias("from_word"),
                F.least("size", (F.col("block") + 1) * BLOCK_WORDS - F.col("begin")).alias("to_word")))


class Mix:
    """A mix of counted rows: its slots, and the words behind them."""

    def __init__(self, counted: DataFrame, seed: int = 7):
        """counted: a stored table of ``row`` (unique), ``source`` and ``size`` in words."""
        self.targets = stored(source_targets(counted), "mix-targets")
        self.sizes = counted.join(self.targets, counted["source"].eqNullSafe(self.targets["source"])).select(
            "row", "source_no", "size", "source_size", "target")
        self.slots = _slots(self.targets, seed)
        self.pieces = _pieces(self.sizes)

    def taken(self) -> DataFrame:
        """Per row: its words, its source's words and target, and the words the mix takes."""
        uses = self.slots.groupBy("source_no", "block").agg(F.count("*").alias("uses"))
        # Both sides grow with the corpus, however well block numbers compress.
        taken = (self.pieces.join(uses.hint("merge"), ["source_no", "block"])
                 .groupBy("row").agg(F.sum((F.col("to_word") - F.col("from_word")) * F.col("uses")).alias("taken")))
        return self.sizes.join(taken, "row", "left").select(
            "row", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))

    def spans(self) -> DataFrame:
        """Per row: the word ranges the mix takes, by pass over the source."""
        return (self.pieces.join(self.slots.select("source_no", "block", "pass").hint("merge"), ["source_no", "block"])
                .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("pass", "from_word", "to_word"))).alias("spans")))


def mix_report(documents: DataFrame, seed: int = 7) -> DataFrame:
    """For each document, its size and how many of its words the mix takes.

    Null and empty texts have no words and aren't taken; null is a source like
    any other.  Repeated rows are rows of their own.  An empty table gives an
    empty result.  Reruns over the same files agree.
    """
    counted = stored(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.col("source").cast("string").alias("source"), word_count("text").alias("size")), "mix-sizes")
    return counted.select("row", "doc_id").join(Mix(counted, seed).taken(), "row").drop("row")


def mixed_documents(documents: DataFrame, seed: int = 7) -> DataFrame:
    """The mix as documents: each row's taken words, once for every pass.

    A row taken whole keeps its text unchanged.  Words of neighbouring blocks
    stay together; a gap between taken blocks becomes a line break.  Null and
    empty texts have no words to take and don't appear; repeated rows are rows
    of their own; an empty table gives an empty mix.
    """
    columns = documents.columns
    rows = stored(documents.withColumns({
        "_mix_row": F.monotonically_increasing_id(), "_mix_size": word_count("text")}), "mix-documents")
    spans = Mix(rows.select(F.col("_mix_row").alias("row"), F.col("source").cast("string").alias("source"),
                            F.col("_mix_size").alias("size")), seed).spans()
    text_at = columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at)
            spans = batch.column(len(columns)).to_pylist()
            rows, out = [], []
            for part in chunks(texts):
                starts, _, of_text = part.words()
                for i in range(part.size):
                    begin, end = int(part.bounds[i]), int(part.bounds[i + 1])
                    words = starts[of_text[i]:of_text[i + 1]]
                    by_pass: dict[int, list[list[int]]] = {}
                    for span in spans[part.first + i]:
                        runs = by_pass.setdefault(span["pass"], [])
                        if runs and runs[-1][1] == span["from_word"]:
                            runs[-1][1] = span["to_word"]
                        else:
                            runs.append([span["from_word"], span["to_word"]])
                    for runs in by_pass.values():
                        pieces = []
                        for a, b in runs:
                            x = begin if a == 0 else int(words[a])
                            y = end if b == len(words) else int(words[b])
                            piece = part.data[x:y].tobytes().decode("utf-8")
                            pieces.append(piece if b == len(words) else piece.rstrip(" \t\n\r\v\f"))
                        rows.append(part.first + i)
                        out.append("\n".join(pieces))
            taken = batch.take(pa.array(rows, pa.int64())).select(columns)
            yield taken.set_column(text_at, "text", pa.array(out, taken.schema.field("text").type))

    return rows.join(spans, rows["_mix_row"] == spans["row"]).select(
        *(rows[c] for c in columns), spans["spans"].alias("_mix_spans")).mapInArrow(cut, documents.schema)
