"""Remove passages of lines that a corpus holds elsewhere too.

Texts are compared by chunks: from every line on, and back from every line, the
shortest run of whole lines with ``LEAST_WORDS`` words.  A chunk depends on no
line outside it, so a passage that stands in two places has the same chunks in
both, whatever its neighbours are, and together they cover all its lines.  Of
equal chunks throughout the corpus the first one stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewatch.llm.stored import stored
from tubewatch.llm.words import chunks

#: Passages of fewer words stay, however often they are found.
LEAST_WORDS = 10

_SPAN = ["from_line", "to_line", "from_word", "to_word"]


def _shortest_runs(words: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of each chunk; of_text has the range of lines of each text."""
    line = np.arange(len(words))
    text = np.repeat(np.arange(len(of_text) - 1), np.diff(of_text))
    total = np.append(0, np.cumsum(words))
    last = np.searchsorted(total, total[:-1] + LEAST_WORDS) - 1
    first = np.searchsorted(total, total[1:] - LEAST_WORDS, side="right") - 1
    down = (words > 0) & (last < of_text[text + 1])
    up = (words > 0) & (first >= of_text[text])
    both = np.unique(np.append(line[down] * len(words) + last[down], first[up] * len(words) + line[up]))
    return both // len(words), both % len(words)


def line_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Chunks of some texts at a time: text, range of lines, range of words, and digest."""
    for part in chunks(texts):
        begin, end, of_text = part.runs(part.data != 0x0A)
        if not len(begin):
            continue
        starts, _, words_of_text = part.words()
        before = np.searchsorted(starts, begin)
        after = np.searchsorted(starts, end)
        at, to = _shortest_runs(after - before, of_text)
        text = np.searchsorted(of_text, at, side="right") - 1
        # Empty lines have numbers too, though no chunk begins or ends with one.
        breaks = np.append(0, np.cumsum(part.data == 0x0A))
        number = lambda line: breaks[begin[line]] - breaks[part.bounds[text]]
        data = part.data.tobytes()
        yield (part.first + text, number(at), number(to) + 1, before[at] - words_of_text[text], after[to] - words_of_text[text],
               np.array([blake2b(data[x:y], digest_size=16).digest() for x, y in zip(begin[at].tolist(), end[to].tolist())],
                        dtype=object))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite the sorted spans of each row where they overlap or touch."""
    for batch in batches:
        spans = batch.column(1)
        size = spans.value_lengths().to_numpy()
        if not len(size):
            continue
        from_line, to_line, from_word, to_word = (c.to_numpy() for c in spans.flatten().flatten())
        owner = np.repeat(np.arange(len(size)), size)
        # Every row's lines and words get a range of their own, above those of the rows before.
        line_shift, word_shift = owner * (to_line.max() + 1), owner * (to_word.max() + 1)
        reached = np.maximum.accumulate(to_line + line_shift)
        first = np.flatnonzero(np.append(True, (from_line + line_shift)[1:] > reached[:-1]))
        last = np.append(first[1:], len(owner)) - 1
        words = (np.maximum.accumulate(to_word + word_shift) - word_shift)[last] - from_word[first]
        lines = pa.StructArray.from_arrays([pa.array(from_line[first]), pa.array((reached - line_shift)[last])], names=_SPAN[:2])
        bounds = np.searchsorted(owner[first], np.arange(len(size) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.bincount(owner[first], words, len(size)).astype(np.int64)),
             pa.ListArray.from_arrays(pa.array(bounds), lines)], names=["row", "removed_words", "removed"])


def repeated_chunks(documents: DataFrame) -> DataFrame:
    """Passages of lines that stand earlier in the corpus, by document.

    Returns for every row ``doc_id``, ``n_chunks``, ``removed_words`` and
    ``removed``, an array of ``from_line`` and ``to_line`` (from 0, end
    exclusive).  Earlier means in a smaller doc_id, then further up.  Chunks are
    equal when their 128-bit BLAKE2 digests are.  Every line keeps its first
    copy; where a chunk overlaps its own first copy, only the rest goes.  A null
    text counts as empty and has no chunks; repeated rows count as documents.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", *_SPAN, "digest"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nothing = pa.nulls(batch.num_rows)  # a row for each document, with or without chunks
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *[nothing.cast(pa.int64())] * 4, nothing.cast(pa.binary())], names=names)
            for at, *span, digest in line_chunks(batch.column(2)):
                at = pa.array(at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), *map(pa.array, span), pa.array(digest, pa.binary())],
                    names=names)

    rows = stored(documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
                  .select("row", "doc_id", F.col("text").cast("string"))
                  .mapInArrow(cut, f"row long, doc_id {id_type}, {', '.join(f'{c} long' for c in _SPAN)}, digest binary"),
                  "line-chunks")
    found = rows.where("digest IS NOT NULL")
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row", "from_line", "to_line", "to_word")
    again = (found.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first"))
             .where("n > 1").select("digest", F.col("first.row").alias("first_row"), F.col("first.from_line").alias("first_line"),
                                    F.col("first.to_line").alias("end_line"), F.col("first.to_word").alias("end_word")))
    same_row = F.col("row") == F.col("first_row")
    outside = lambda start, end: F.when(same_row, F.greatest(start, end)).otherwise(F.col(start)).alias(start)
    removed = (found.select("row", *_SPAN, "digest").join(again, "digest")
               .where(~(same_row & (F.col("from_line") == F.col("first_line"))))
               .select("row", F.struct(outside("from_line", "end_line"), "to_line", outside("from_word", "end_word"), "to_word").alias("span"))
               .groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans"))
               .mapInArrow(_joined, "row long, removed_words long, removed array<struct<from_line:bigint,to_line:bigint>>"))
    counts = rows.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.count("digest").alias("n_chunks"))
    return counts.join(removed, "row", "left").select(
        "doc_id", "n_chunks",
        F.coalesce("removed_words", F.lit(0)).alias("removed_words"),
        F.coalesce("removed", F.array().cast("array<struct<from_line:bigint,to_line:bigint>>")).alias("removed"))


def without_lines(text: str | None, removed: list[tuple[int, int]]) -> str | None:
    """A text without the given ranges of lines."""
    if text is None or not removed:
        return text
    gone = {line for start, end in removed for line in range(start, end)}
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
