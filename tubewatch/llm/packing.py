"""Pack tokenized documents into as few fixed-length sequences as possible.

Pieces are dealt to groups of bounded size, and each group packs its own by
best-fit decreasing.  Dual-feasible functions give a number of sequences below
which no packing can go; a group that reaches it is certified and keeps its
sequences, all but its emptiest.  A group above the bound keeps only its full
sequences.  What isn't kept is exchanged: dealt anew over fewer groups, which
pack again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewatch.llm.stored import stored
from tubewatch.llm.tokens import encoder

CAPACITY = 2048
END_OF_TEXT = 0
GROUP_PIECES = 50_000
ROUNDS = 4

_PIECE = "piece int, start long, length long, ids_crc32 long"


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths of a document; only the first may be short."""
    rest = tokens % capacity
    return [rest] * (rest > 0) + [capacity] * (tokens // capacity)


def token_pieces(documents: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY,
                 text_column: str = "text", id_column: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Each document's ids and a closing id 0, cut to the capacity.

    A null or empty text is the closing id alone.  ``with_ids`` adds the ids.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    schema = f"doc_id {id_type}, {_PIECE}" + ", ids array<int>" * with_ids
    names = [f.split()[0] for f in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir).encode
        for batch in batches:
            rows, found, ids = [], [], []
            for row, tokens in enumerate(encode(batch.column(1))):
                tokens = np.append(tokens, np.uint32(END_OF_TEXT)).astype("<u4")
                start = 0
                for piece, length in enumerate(cut_lengths(len(tokens), capacity)):
                    part = tokens[start:start + length]
                    rows.append(row)
                    found.append((piece, start, length, zlib.crc32(part.tobytes())))
                    if with_ids:
                        ids.append(part.astype(np.int32))
                    start += length
            number, start, length, crc = np.array(found, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(number.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(crc), *([pa.array(ids, pa.list_(pa.int32()))] if with_ids else [])],
                names=names)

    return documents.select(id_column, F.col(text_column).cast("string")).mapInArrow(cut, schema)


def fewest_bins(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """No packing of these lengths has fewer bins.

    For each k up to half the capacity, the dual-feasible function takes
    lengths over capacity - k as full and those under k as nothing.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    weight = np.cumsum(count * np.arange(capacity + 1))
    k = np.arange(0, capacity // 2 + 1)
    large = count.sum() - np.cumsum(count)[capacity - k]
    middle = weight[capacity - k] - np.where(k > 0, weight[np.maximum(k - 1, 0)], 0)
    return int((-(-(large * capacity + middle) // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: bin and offset of each length, and what each bin has left."""
    bins, offsets, left = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit f: some bin has f places left
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
        else:
            room, chosen = capacity, len(left)
            left.append(capacity)
        bins[i], offsets[i] = chosen, capacity - room
        left[chosen] = room - length
        if room > length:
            open_bins[room - length].append(chosen)
            free |= 1 << (room - length)
    return bins, offsets, np.array(left, dtype=np.int64)


def _settler(turn: int, last: bool, capacity: int):
    """Packs one group; marks the rows whose sequences stay as they are."""

    def settle(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins, offsets, left = best_fit(lengths, capacity)
        keeps = left == 0
        if last:
            keeps[:] = True
        elif len(left) == fewest_bins(lengths, capacity):
            keeps[:] = True
            keeps[np.argmax(left)] = False
        number = ((turn * 2**30 + table["_group"][0].as_py()) << 30) + bins
        return (table.drop_columns(["_group"]).append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(offsets)).append_column("_kept", pa.array(keeps[bins])))

    return settle


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to capacity.

    Repeated rows are packed one by one; an empty table gives an empty result.
    """
    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    waiting = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # A full piece is a sequence by itself; its number lies below zero.
    done = [waiting.where(F.col("length") == capacity).select(
        *columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    waiting = waiting.where(F.col("length") < capacity)
    for turn in range(ROUNDS):
        groups = -(-waiting.count() // group_pieces)
        if not groups:
            break
        last = groups == 1 or turn == ROUNDS - 1

        packed = stored(
            waiting.withColumn("_group", F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(groups)))
            .groupBy("_group").applyInArrow(
                _settler(turn, last, capacity), f"{schema}, _row long, sequence_id long, offset long, _kept boolean"), "packed")
        done.append(packed.where("_kept").select(*columns, "sequence_id", "offset"))
        waiting = packed.where("NOT _kept").select(*columns, "_row")
        if last:
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def packed_documents(documents: DataFrame, tokenizer_dir: str, with_ids: bool = False) -> DataFrame:
    """Tokenize documents and place every piece in a sequence."""
    return pack(token_pieces(documents, tokenizer_dir, with_ids=with_ids))


def packed_tokens(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Like :func:`packed_documents`, with each piece's ids and the number of its row.

    ``row`` tells rows of one ``doc_id`` apart.  A null or empty text is the
    closing id alone, and an empty table gives an empty result.  Ids take more
    room than texts, so only lengths take part in packing; the places then meet
    the texts again, which are tokenized anew.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    key = [F.xxhash64("doc_id", "text").alias("k1"), F.xxhash64("text", "doc_id").alias("k2")]
    named = texts.select(F.struct("doc_id", *key, F.monotonically_increasing_id().alias("row")).alias("doc_id"), "text")
    columns = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    places = (pack(token_pieces(named, tokenizer_dir)).select("doc_id.*", *columns)
              .groupBy("k1", "k2", "row").agg(F.collect_list(F.struct(*columns)).alias("places")))
    # Equal rows share one text.
    once = texts.select("doc_id", "text", *key).groupBy("k1", "k2").agg(
        F.first("doc_id").alias("doc_id"), F.first("text").alias("text"))

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_dir).encode
        for batch in batches:
            sizes = pc.list_value_length(batch["places"]).to_numpy()
            place = pa.RecordBatch.from_struct_array(pc.list_flatten(batch["places"]))
            start, length = place["start"].to_numpy(), place["length"].to_numpy()
            at = np.append(0, np.cumsum(sizes))
            for row, tokens in enumerate(encode(batch["text"])):
                tokens = np.append(tokens, np.uint32(END_OF_TEXT)).astype(np.int32)
                mine = range(at[row], at[row + 1])
                ids = pa.array([tokens[start[i]:start[i] + length[i]] for i in mine], pa.list_(pa.int32()))
                same = lambda c: batch[c].take(pa.array([row] * len(mine), pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [same("doc_id"), same("row"), *place.slice(at[row], len(mine)).columns, ids],
                    names=["doc_id", "row", *columns, "ids"])

    schema = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, ids array<int>"
    return (once.join(places.hint("merge"), ["k1", "k2"]).select("doc_id", "text", "row", "places")
            .mapInArrow(attach, f"doc_id {id_type}, row long, {schema}"))
