"""Phrases whose words stand together more often than chance would have it.

Each shard of texts gets an index over word numbers: its occurrences sorted by
what they spell, with the word before and the word after each (the
Burrows-Wheeler transforms of the text and of its reverse).  An interval of the
index is one phrase; extending all intervals by the word on their left or right
yields all phrases that are a word longer, with their counts, down to the
greatest length asked for.  The counts of all shards are then summed.

Phrases travel as sorted lists, one per shard and bucket of phrases.  Where the
corpus needs more buckets than a task should write lists, they get there in
several steps, each merging lists and splitting them further.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubewatch.llm.shards import CodedWords, runs_of, shards
from tubewatch.llm.stored import stored
from tubewatch.llm.words import chunks

#: Phrases found less often are never candidates.
LEAST_FOUND = 10
#: A candidate goes if a longer one holds it in this share (percent) of its occurrences.
HELD_PERCENT = 50

#: Bytes of text whose phrases one bucket receives.
BUCKET_BYTES = 8_000_000
#: Most lists that one task writes per language and step.
FAN_OUT = 1024

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[0x20, 0x09]] = False
_LISTS = "lang string, bucket long, part long, phrases string, counts array<long>"


class PhraseIndex:
    """The phrases of one shard, as intervals of equal occurrences in sorted order."""

    def __init__(self, column: pa.ChunkedArray):
        words = CodedWords(column, _IN_WORD, lower=True)
        self.vocabulary = words.vocabulary
        # Number 0 stands between pieces, so no phrase reaches across.
        piece = np.cumsum(_ENDS_PIECE[words.texts.data])[words.starts] if len(words.starts) else words.starts
        new = (np.diff(piece, prepend=-1) != 0) | (np.diff(words.text, prepend=-1) != 0)
        at = np.arange(len(piece)) + np.cumsum(new)
        self.sequence = np.zeros(len(piece) + int(new.sum()) + 1, dtype=np.int64)
        self.sequence[at] = words.code + 1
        self.start = at[np.argsort(words.code, kind="stable")]  # where each occurrence begins, in phrase order
        self.interval = self.sequence[self.start]               # which phrase each one is
        self.length = 1

    def _narrow(self, keys: np.ndarray, word: np.ndarray, start: np.ndarray) -> None:
        """Split the intervals by the word that occurrences gain; those that meet a piece's end go."""
        stays = np.flatnonzero(word)
        stays = stays[np.argsort(keys[stays], kind="stable")]
        self.start, keys = start[stays], keys[stays]
        self.interval = np.cumsum(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys
        self.length += 1

    def extend_left(self) -> None:
        before = self.sequence[self.start - 1]
        self._narrow(before << 32 | self.interval, before, self.start - 1)

    def extend_right(self) -> None:
        after = self.sequence[self.start + self.length]
        self._narrow(self.interval << 32 | after, after, self.start)

    def phrases(self) -> tuple[pa.StringArray, np.ndarray]:
        """Every phrase of the present length, sorted, with its count."""
        first = runs_of(self.interval)
        words = [self.vocabulary.take(pa.array(self.sequence[self.start[first] + k] - 1)) for k in range(self.length)]
        return pc.binary_join_element_wise(*words, " "), np.diff(np.append(first, len(self.interval)))


@dataclass(frozen=True)
class _Split:
    """Sends phrases to groups of ``together`` neighbouring buckets out of ``buckets``."""

    buckets: int
    together: int

    def next(self) -> _Split:
        return _Split(self.buckets, math.ceil(self.together / FAN_OUT))

    def lists(self, lang: str, part: int, phrases: pa.StringArray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """One list for each group; lists of one group are merged by ``part`` until it is a single bucket."""
        hashes = np.concatenate([t.hashes(t.bounds[:-1], t.bounds[1:]) for t in chunks(phrases)])
        group = (hashes % np.uint64(self.buckets)).astype(np.int64) // self.together
        order = np.argsort(group, kind="stable")
        first = runs_of(group[order])
        for mine in np.split(order, first[1:]):
            yield pa.RecordBatch.from_pydict({
                "lang": [lang], "bucket": [int(group[mine[0]])], "part": [part % self.together],
                "phrases": ["\n".join(phrases.take(pa.array(mine)).to_pylist())],
                "counts": pa.array([counts[mine]], pa.list_(pa.int64()))})


    def divider(self) -> Callable[[pa.Table], pa.Table]:
        """Merges the lists of one group and part, and divides them further."""
        return lambda table: pa.Table.from_batches(
            self.lists(table["lang"][0].as_py(), table["part"][0].as_py(), *_merged(table)))


def _merged(lists: pa.Table) -> tuple[pa.StringArray, np.ndarray]:
    """The phrases of some lists, sorted, with their summed counts."""
    phrases = pc.list_flatten(pc.split_pattern(lists["phrases"], "\n"))
    total = (pa.table({"phrase": phrases, "count": pc.list_flatten(lists["counts"])})
             .group_by("phrase").aggregate([("count", "sum")]).sort_by("phrase"))
    return total["phrase"].combine_chunks().cast(pa.string()), total["count_sum"].to_numpy()


def phrase_counts(documents: DataFrame, longest: int = 3, least: int = LEAST_FOUND) -> DataFrame:
    """``lang``, ``phrase`` and its ``count``, for phrases of up to ``longest`` words found ``least`` times.

    The empty phrase stands for all words of its language, however few.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(size / BUCKET_BYTES) or 1
    split = _Split(buckets, math.ceil(buckets / FAN_OUT))

    def index(batches: Iterator[pa.RecordBatch], split: _Split = split) -> Iterator[pa.RecordBatch]:
        for number, table in enumerate(shards(batches)):
            for lang in pc.unique(table["lang"]).to_pylist():
                found = PhraseIndex(table.filter(pc.equal(table["lang"], lang))["text"])
                part = TaskContext.get().partitionId() + number
                yield from split.lists(lang, part, pa.array([""]), np.array([len(found.start)]))
                while len(found.start):
                    yield from split.lists(lang, part, *found.phrases())
                    if found.length == longest:
                        break
                    found.extend_left() if found.length == 1 else found.extend_right()

    lists = texts.mapInArrow(index, _LISTS)
    while split.together > 1:
        split = split.next()
        lists = lists.groupBy("lang", "bucket", "part").applyInArrow(split.divider(), _LISTS)

    def total(table: pa.Table) -> pa.Table:
        phrases, counts = _merged(table)
        stays = pa.array((counts >= least) | pc.equal(phrases, "").to_numpy(zero_copy_only=False))
        phrases = phrases.filter(stays)
        lang = pa.array([table["lang"][0].as_py()] * len(phrases), pa.string())
        return pa.table({"lang": lang, "phrase": phrases, "count": pa.array(counts).filter(stays)})

    return lists.groupBy("lang", "bucket").applyInArrow(total, "lang string, phrase string, count long")


def collocations(documents: DataFrame, longest: int = 3, ranks: int = 2000) -> DataFrame:
    """The phrases of each language that hold together best.

    Reads ``text`` and ``lang``; a null text is empty and a null language is
    ``und``.  A phrase is two to ``longest`` words within a line and between
    punctuation marks; A to Z count as lower case.  A phrase found ``a`` times
    whose parts, cut after some word, are found ``l`` and ``r`` times scores
    a * a / (l * r), in millionths; its weakest cut counts.  ``n`` is the number
    of words of the language.  Phrases that a longer one mostly holds are left
    out.  Equal scores go by ``a``, then by phrase.  No documents give no rows.
    """
    counts = stored(phrase_counts(documents, longest), "phrases")
    found = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1)
    piece = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    size = F.size("words")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", F.col("count").alias("a"), "k",
        piece(F.lit(1), F.col("k")).alias("left_part"), piece(F.col("k") + 1, size - F.col("k")).alias("right_part"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", whole("a") * whole("a") * F.lit(1_000_000), whole("l") * whole("r"))
    scored = (
        cuts.join(part("left_part", "l"), ["lang", "left_part"]).join(part("right_part", "r"), ["lang", "right_part"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    # Every phrase of two words or more within a longer one, with the longer one's count.
    inner = (
        found.where(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
        .groupBy("lang", piece(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("count").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(inner, ["lang", "phrase"], "left")
        .where(f"longer IS NULL OR CAST(100 AS DECIMAL(3,0)) * longer < {HELD_PERCENT} * a")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks)
        .join(counts.where("phrase = ''").select("lang", F.col("count").alias("n")), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
