"""Remove passages of words that stand earlier in a corpus, wherever they begin.

A passage is repeated where ``WINDOW`` words in a row are.  Suffixes of all texts
that spell the same this far share a node of the corpus's suffix tree, whose
earliest suffix keeps its words.  The tree is never built whole:

* Of the places in each window where ``PREFIX`` words start, the one with the
  least hash is its anchor.  Equal windows have equal anchors, so the words at
  the anchor are the prefix that splits the tree into subtrees, and neighbouring
  windows mostly share one.
* Most prefixes are found once, or once in each copy of one text.  Their windows
  need no tree.
* The others' windows travel as text.  Subtrees are packed into groups that fit
  in memory and built there.  A prefix found too often for that is lengthened to
  the whole window, which is a node by itself; equal windows merge on the way.

What comes back for each text is a list of the windows that are the first of
their kind.  So a passage that fills a third of all texts is never gathered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewatch.llm.mixing import word_count
from tubewatch.llm.shards import CodedWords, runs_of
from tubewatch.llm.stored import stored
from tubewatch.llm.words import Texts, chunks, word_shingles

#: Fewest words in a row that count as a repeated passage.
WINDOW = 20
PREFIX = 6
#: Windows in one group of subtrees.
GROUP_WINDOWS = 200_000
#: A prefix found more often is lengthened.
HEAVY = 20_000

# Some neighbouring windows as one number: the first one's place, then a bit for each.
_BITS = WINDOW - PREFIX + 1
_WORD_BYTES = np.ones(256, dtype=bool)
_WORD_BYTES[0x20] = False
_KEY = ["doc", "version"]
_PLACE = [*_KEY, "windows"]


class _Spelled:
    """The words of some texts, each followed by one space."""

    def __init__(self, texts: Texts):
        self.starts, ends, self.of_text = texts.words()
        self.bounds = np.append(0, np.cumsum(ends - self.starts + 1))
        inside = np.zeros(len(texts.data) + 1, dtype=np.int8)
        inside[self.starts] = 1
        inside[ends] -= 1
        self.data = np.full(self.bounds[-1], 0x20, dtype=np.uint8)
        letters = np.ones(len(self.data), dtype=bool)
        letters[self.bounds[1:] - 1] = False
        self.data[letters] = texts.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
        self.hashes = texts.hashes(self.starts, ends)


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the least of each ``width`` neighbours."""
    at, span = np.arange(len(values)), 1
    while span < width and len(at):
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at, span = np.where(values[right] < values[left], right, left), span + step
    return at


def _stretches(words: _Spelled) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: text, prefix hash, first window and number of windows."""
    n = len(words.starts)
    if n < WINDOW:
        return (np.zeros(0, dtype=np.int64),) * 4
    text = np.repeat(np.arange(len(words.of_text) - 1), np.diff(words.of_text))
    grams = word_shingles(words.hashes, PREFIX)
    anchor = _leftmost_least(grams, _BITS)
    whole = np.flatnonzero(text[:n - WINDOW + 1] == text[WINDOW - 1:])
    first = runs_of(anchor[whole])
    at = whole[first]
    return text[at], grams[anchor[at]].view(np.int64), at, np.diff(np.append(first, len(whole)))


def _coded(first: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return first << _BITS | (1 << windows) - 1


def _windows(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the entry and place of every window that is marked in ``flags``."""
    marks = (flags & (1 << _BITS) - 1).astype("<u2").view(np.uint8).reshape(-1, 2)
    entry, bit = np.nonzero(np.unpackbits(marks, axis=1, bitorder="little"))
    return entry, (flags[entry] >> _BITS) + bit


def _listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of entries of each row's list, and all entries."""
    return (pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False),
            pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.int64))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefix of every stretch, with the document and its windows."""
    for batch in batches:
        for texts in chunks(batch["text"]):
            words = _Spelled(texts)
            text, gram, at, windows = _stretches(words)
            row = pa.array(texts.first + text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram), *(batch[c].take(row) for c in _KEY),
                 pa.array(_coded(at - words.of_text[text], windows))], names=["gram", *_PLACE])


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches whose prefix is found elsewhere too, as text."""
    for batch in batches:
        sizes, flags = _listed(batch["first"])
        known_row = np.repeat(np.arange(len(sizes)), sizes)
        for texts in chunks(batch["text"]):
            words = _Spelled(texts)
            text, gram, at, windows = _stretches(words)
            mine = (known_row >= texts.first) & (known_row < texts.first + texts.size)
            unique = words.of_text[known_row[mine] - texts.first] + (flags[mine] >> _BITS)
            again = ~np.isin(at, unique)
            text, gram, at, windows = text[again], gram[again], at[again], windows[again]
            data = words.data.tobytes()
            spelled = [data[a:b] for a, b in zip(words.bounds[at].tolist(),
                                                 (words.bounds[at + windows + WINDOW - 1] - 1).tolist())]
            row = pa.array(texts.first + text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram), pa.array(spelled, pa.binary()).cast(pa.string()), *(batch[c].take(row) for c in _KEY),
                 pa.array(_coded(at - words.of_text[text], windows))], names=["gram", "words", *_PLACE])


def _subtrees(table: pa.Table) -> pa.Table:
    """The windows of some stretches that are the first of their kind among them."""
    table = table.sort_by([(c, "ascending") for c in _PLACE])
    words = CodedWords(table["words"], _WORD_BYTES)
    # Suffixes sorted by ever longer prefixes: equal numbers share the tree's node at this depth.
    node, depth = words.code, 1
    while depth < WINDOW:
        step = min(depth, WINDOW - depth)
        node = np.unique(node[:-step] * (node.max() + 1) + node[step:], return_inverse=True)[1]
        depth += step
    whole = np.flatnonzero(words.text[:len(node)] == words.text[WINDOW - 1:])
    # Stretches come in order of place, so a node's first window is its earliest.
    first = whole[np.unique(node[whole], return_index=True)[1]]
    row = words.text[first]
    offset = first - np.searchsorted(words.text, row)
    marks = np.zeros(table.num_rows, dtype=np.int64)
    np.bitwise_or.at(marks, row, 1 << offset)
    place = table["windows"].to_numpy() >> _BITS << _BITS
    return pa.table([*(table[c] for c in _KEY), pa.array(place | marks)], names=_PLACE).filter(pa.array(marks > 0))


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of some stretches by itself."""
    for batch in batches:
        for texts in chunks(batch["words"]):
            words = _Spelled(texts)
            text = np.repeat(np.arange(texts.size), np.diff(words.of_text))
            at = np.flatnonzero(text[:len(text) - WINDOW + 1] == text[WINDOW - 1:])
            data = words.data.tobytes()
            spelled = [data[a:b] for a, b in zip(words.bounds[at].tolist(), (words.bounds[at + WINDOW] - 1).tolist())]
            row = texts.first + text[at]
            place = (batch["windows"].to_numpy()[row] >> _BITS) + at - words.of_text[text[at]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(spelled, pa.binary()).cast(pa.string()), *(batch[c].take(pa.array(row)) for c in _KEY),
                 pa.array(place << _BITS | 1)], names=["words", *_PLACE])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of all windows but the first of their kind."""
    for batch in batches:
        sizes, flags = _listed(batch["first"])
        list_row = np.repeat(np.arange(len(sizes)), sizes)
        entry, place = _windows(flags)
        row = list_row[entry]
        unrepeated = batch["unrepeated"].to_numpy(zero_copy_only=False)
        for texts in chunks(batch["text"]):
            words = _Spelled(texts)
            n = len(words.starts)
            text = np.repeat(np.arange(texts.size), np.diff(words.of_text))
            repeated = np.zeros(n + 1, dtype=np.int64)
            if n >= WINDOW:
                whole = (text[:n - WINDOW + 1] == text[WINDOW - 1:]) & ~unrepeated[texts.first + text[:n - WINDOW + 1]]
                mine = (row >= texts.first) & (row < texts.first + texts.size)
                whole[words.of_text[row[mine] - texts.first] + place[mine]] = False
                at = np.flatnonzero(whole)
                np.add.at(repeated, at, 1)
                np.add.at(repeated, at + WINDOW, -1)
            stays = np.cumsum(repeated)[:n] == 0
            size = np.diff(words.bounds) * stays
            data = words.data[np.repeat(stays, np.diff(words.bounds))].tobytes()
            ends = np.append(0, np.cumsum(size))[words.of_text].tolist()
            kept = [data[a:max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:])]
            total = np.diff(words.of_text)
            removed = total - np.diff(np.append(0, np.cumsum(stays))[words.of_text])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(texts.first, texts.size), pa.array(total), pa.array(removed),
                 pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document without the words that also stand earlier in a passage of ``WINDOW`` words.

    Reads ``doc_id``, a whole number, and ``text``, and returns for every row ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text``, the words that stay, joined by
    single spaces.  Earlier means in a smaller doc_id (null comes last), or
    further up in the same text; two different texts with one doc_id have a
    fixed order, too.  Windows are judged on the texts as they come in.  Rows
    that repeat both doc_id and text are one document and get equal results.  A
    null or empty text has no words, and a text shorter than a window stays whole.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # The key of a document has no nulls and sorts like its doc_id.
    texts = texts.select("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc"),
                         F.xxhash64("text", F.isnull("doc_id")).alias("version"), "text")
    place = "doc long, version long, windows long"
    by_document = lambda found: found.groupBy(*_KEY).agg(F.collect_list("windows").alias("first"))

    of_one_text = (F.min("version") == F.max("version")) & (F.min("windows") == F.max("windows"))
    prefixes = stored(
        texts.mapInArrow(_prefixes, f"gram long, {place}").groupBy("gram")
        .agg(of_one_text.alias("alone"), F.count("*").alias("n"), *[F.min(c).alias(c) for c in _PLACE])
        .where(F.col("alone") | (F.col("n") > HEAVY)).drop("n"),
        "prefixes")
    heavy = stored(prefixes.where("NOT alone").select("gram"), "heavy-prefixes")
    marks = F.bit_count(F.col("windows").bitwiseAND(2**_BITS - 1))
    alone = prefixes.where("alone").groupBy(*_KEY).agg(F.collect_list("windows").alias("first"), F.sum(marks).alias("known"))
    originals = (texts.groupBy(F.unhex(F.sha2("text", 256)).alias("digest")).agg(F.min(F.struct(*_KEY)).alias("key"))
                 .select("key.*", F.lit(False).alias("is_copy")))
    # A copy's windows all stand elsewhere, so none of them is in doubt.
    marked = stored(
        texts.join(alone, _KEY, "left").join(originals, _KEY, "left")
        .withColumn("is_copy", F.coalesce("is_copy", F.lit(True)))
        .withColumn("doubtful", F.when(F.col("is_copy"), 0).otherwise(
            F.greatest(F.lit(0), word_count("text") - (WINDOW - 1) - F.coalesce("known", F.lit(0)))))
        .select("doc_id", *_KEY, "text", "is_copy", "doubtful", F.when(F.col("doubtful") > 0, F.col("first")).alias("first")),
        "marked-texts")

    open_texts = marked.where("doubtful > 0")
    groups = math.ceil((open_texts.agg(F.sum("doubtful")).first()[0] or 1) / GROUP_WINDOWS)
    stretches = open_texts.mapInArrow(_spell, f"gram long, words string, {place}")
    found = (stretches.join(heavy, "gram", "left_anti")
             .groupBy(F.pmod(F.xxhash64("gram"), F.lit(groups)).alias("group")).applyInArrow(_subtrees, place))
    if not heavy.isEmpty():
        found = found.unionByName(
            stretches.join(heavy, "gram", "left_semi").mapInArrow(_single_windows, f"words string, {place}")
            .groupBy("words").agg(F.min(F.struct(*_PLACE)).alias("place")).select("place.*"))

    nothing = F.array().cast("array<long>")
    judged = open_texts.withColumnRenamed("first", "alone").join(by_document(found), _KEY, "left").withColumn(
        "first", F.concat(F.coalesce("alone", nothing), F.coalesce("first", nothing)))
    columns = ["doc_id", "text", "first", (~F.col("is_copy") & (F.col("doubtful") == 0)).alias("unrepeated")]
    return (marked.where("doubtful = 0").select(columns).unionByName(judged.select(columns))
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string"))
