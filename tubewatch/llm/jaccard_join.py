"""Exact set-similarity join of documents on word n-grams.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  The join runs in three steps, none of them approximate:

1. *Elimination.*  A set that links with another shares almost all of its
   shingles.  Counting only shingles whose hash lies in the lower part of the
   range, a set may miss no more of them than it may miss in all, so most
   documents drop out at the price of a partial count.
2. *Candidate groups.*  Among the rest, shingles are ranked from rare to
   frequent; sets that can link share one of their first few.  Groups are the
   components of that relation.
3. *Linking.*  A group's sets are indexed by shingle, lists in order of set
   size.  The overlaps of one set with all others are counted from the lists;
   the next set is the one most similar to it, whose overlaps follow from the
   computed ones by the lists of the shingles in which the two differ.  Large
   groups are split by set size, then into blocks that meet pairwise.

Shingles travel as sorted binary blocks by range of hash, one row per task and
range, instead of a row each.  A task sends at most two owners of a shingle and
counts the others itself, so a passage that a third of all documents share
costs no more than a rare one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewatch.llm.components import components
from tubewatch.llm.stored import stored
from tubewatch.llm.words import LOWER_ASCII, chunks, mix, word_shingles

WIDTH = 5
PERCENT = 80
#: Part of the hash range that the elimination counts.
LOWER_PART = 0.5
TASK_SHINGLES = 1_000_000
BLOCK_SETS = 4096

_U64 = np.uint64
_LOWER = _U64(int(2**32 * LOWER_PART) << 32)


def least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """A set that links shares at least so many of its shingles."""
    return -(-size * percent // 100)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in chunks(texts):
        starts, ends, of_text = part.words()
        words = part.hashes(starts, ends, LOWER_ASCII)
        every = word_shingles(words, width)  # those that run on into the next text are left out
        for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist()):
            found = np.sort(every[a:b - width + 1] if b - a >= width else word_shingles(words[a:b], width))
            new = np.ones(len(found), dtype=bool)
            np.not_equal(found[1:], found[:-1], out=new[1:])
            yield found[new]


#: A number for each place in a set; longer sets compute their own.
_PLACES = mix(np.arange(1, 4097, dtype=_U64))


def _set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a set; sets of one number count as equal."""
    n = len(shingles)
    places = _PLACES[:n] if n <= len(_PLACES) else mix(np.arange(1, n + 1, dtype=_U64))
    return int((np.bitwise_xor.reduce(mix(shingles ^ places)) ^ _U64(n)).view(np.int64))


def _short(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash."""
    return np.ascontiguousarray((shingles >> _U64(16)).view(np.uint16).reshape(-1, 4)[:, :3]).tobytes()


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 4), dtype=np.uint16)
    out[:, 1:] = np.frombuffer(data, dtype=np.uint16).reshape(-1, 3)
    return out.reshape(-1).view(_U64)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def _packed(part: np.ndarray, owner: np.ndarray, keys: np.ndarray, shingles: np.ndarray, *more: np.ndarray) -> list[tuple]:
    """A row for each part: its number, shingles, their sets with a count each, and more data."""
    order = np.argsort(part.astype(np.int64) * len(keys) + owner, kind="stable")
    part, owner, shingles, more = part[order], owner[order], shingles[order], [m[order] for m in more]
    edges = np.append(_run_starts(part), len(part)).tolist()
    rows = []
    for a, b in zip(edges[:-1], edges[1:]):
        begin = _run_starts(owner[a:b])
        rows.append((int(part[a]), _short(shingles[a:b]), keys[owner[a:b][begin]].tobytes(),
                     np.diff(np.append(begin, b - a)).astype(np.uint32).tobytes(), *(m[a:b].tobytes() for m in more)))
    return rows


def _blocks(shingles: np.ndarray, owner: np.ndarray, keys: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple]]:
    """Split a task's shingles by range of hash; count owners after the second here."""
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    begin = _run_starts(shingles)
    length = np.diff(np.append(begin, len(shingles)))
    nth = np.arange(len(shingles)) - np.repeat(begin, length)
    extra = np.bincount(owner[nth >= 2], minlength=len(keys))
    shingles, owner = shingles[nth < 2], owner[nth < 2]
    bucket = (shingles >> _U64(32)) * _U64(buckets) // (_LOWER >> _U64(32))
    return extra, _packed(bucket, owner, keys, shingles)


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Shingles, and the key of the set that each is from."""
    shingles, owners = [], []
    for data, keys, counts in zip(*(table[c].to_pylist() for c in ("shingles", "owners", "counts"))):
        shingles.append(_long(data))
        owners.append(np.repeat(np.frombuffer(keys, np.int64), np.frombuffer(counts, np.uint32)))
    return np.concatenate(shingles), np.concatenate(owners)


def _by_shingle(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles in order, their sets, and where each shingle begins and how often it is there."""
    shingles, owners = _unpacked(table)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    begin = _run_starts(shingles)
    return shingles, owners, begin, np.diff(np.append(begin, len(shingles)))


def _count_shared(buckets: int):
    """Per set, how many of its shingles here are in another set too; a row for each home of sets."""
    schema = pa.schema([("home", pa.int64()), ("owners", pa.binary()), ("counts", pa.binary())])

    def count(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:  # counted by the task that sent them
            home = pa.array(-1 - table["bucket"].to_numpy().astype(np.int64))
            return pa.table([home, table["owners"], table["counts"]], schema=schema)
        _, owners, begin, length = _by_shingle(table)
        other = owners != np.repeat(owners[begin], length)
        keys, counts = np.unique(owners[np.repeat(np.logical_or.reduceat(other, begin), length)], return_counts=True)
        order = np.argsort(keys % buckets, kind="stable")
        keys, counts = keys[order], counts[order]
        edges = np.append(_run_starts(keys % buckets), len(keys)).tolist()
        rows = [(int(keys[a] % buckets), keys[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(edges[:-1], edges[1:])]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * 3, schema)], schema=schema)

    return count


def _sum_shared(table: pa.Table) -> pa.Table:
    keys, counts = (np.concatenate([np.frombuffer(x, np.int64) for x in table[c].to_pylist()]) for c in ("owners", "counts"))
    keys, at = np.unique(keys, return_inverse=True)
    return pa.table([pa.array(keys), pa.array(np.bincount(at, counts).astype(np.int64))], names=["set_key", "shared"])


def _members(documents: DataFrame, width: int) -> DataFrame:
    """Documents with the size and key of their set, and how much of it lies in the lower part."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), int(np.searchsorted(s, _LOWER)), _set_key(s) if len(s) else None)
                     for s in shingle_sets(batch.column(2), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 3))],
                names=["doc_id", "text_key", "size", "low_size", "set_key"])

    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sign, f"doc_id {id_type}, text_key long, size long, low_size long, set_key long")


def _shared_counts(documents: DataFrame, width: int, buckets: int) -> DataFrame:
    """Per set, how many shingles of the lower part are in another set too, and never too few."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: dict[int, np.ndarray] = {}

        def flush() -> pa.RecordBatch:
            keys = np.array(list(sets), dtype=np.int64)
            owner = np.repeat(np.arange(len(keys)), [len(s) for s in sets.values()])
            extra, rows = _blocks(np.concatenate(list(sets.values())), owner, keys, buckets)
            sets.clear()
            some = np.flatnonzero(extra)
            for home in np.unique(keys[some] % buckets).tolist():
                own = some[keys[some] % buckets == home]
                rows.append((-1 - home, None, keys[own].tobytes(), extra[own].astype(np.int64).tobytes()))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 3])],
                names=["bucket", "shingles", "owners", "counts"])

        held = 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                low = shingles[:np.searchsorted(shingles, _LOWER)]
                if len(low):
                    key = _set_key(shingles)
                    held += len(low) * (key not in sets)
                    sets[key] = low
                if held >= TASK_SHINGLES:
                    yield flush()
                    held = 0
        if sets:
            yield flush()

    return (documents.select("text").mapInArrow(split, "bucket int, shingles binary, owners binary, counts binary")
            .groupBy("bucket").applyInArrow(_count_shared(buckets), "home long, owners binary, counts binary")
            .groupBy("home").applyInArrow(_sum_shared, "set_key long, shared long"))


def _ranked_blocks(sets: DataFrame, buckets: int) -> DataFrame:
    """Per set and part of the hash range, the shingles that others have too, and in how many sets."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upto = np.cumsum(batch.column(2).to_numpy())
            at = 0
            while at < batch.num_rows:  # some sets at a time, one at least
                to = max(at + 1, int(np.searchsorted(upto, upto[at] + TASK_SHINGLES)))
                own = [_long(s) for s in batch.column(1).slice(at, to - at).to_pylist()]
                owner = np.repeat(np.arange(len(own)), [len(s) for s in own])
                shingles = np.concatenate(own)
                bucket = (shingles >> _U64(32)) * _U64(buckets) >> _U64(32)
                rows = _packed(bucket, owner, batch.column(0).slice(at, to - at).to_numpy(), shingles)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "shingles", "owners", "counts"])
                at = to

    def count(table: pa.Table) -> pa.Table:
        shingles, owners, _, length = _by_shingle(table)
        many = np.repeat(length, length)
        shingles, owners, many = shingles[many > 1], owners[many > 1], many[many > 1]
        keys, owner = np.unique(owners, return_inverse=True)
        rows = _packed(owners % buckets, owner, keys, shingles, many.astype(np.uint32)) if len(keys) else []
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, [pa.int64(), *[pa.binary()] * 4])],
                        names=["home", "shingles", "owners", "counts", "many"])

    packed = "shingles binary, owners binary, counts binary"
    return (sets.select("set_key", "shingles", "size").mapInArrow(split, f"bucket long, {packed}")
            .groupBy("bucket").applyInArrow(count, f"home long, {packed}, many binary"))


def _candidates(sets: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Sets by the rare shingles of which any two that link share one."""

    def first_ones(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([("shingle", pa.int64()), ("set_key", pa.int64())])
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        shingles, owners = _unpacked(left)
        many = np.concatenate([np.frombuffer(x, np.uint32) for x in left["many"].to_pylist()])
        keys, sizes = right["set_key"].to_numpy(), right["size"].to_numpy()
        order = np.lexsort((shingles, many, owners))
        shingles, owners = shingles[order], owners[order]
        begin = _run_starts(owners)
        shared = np.diff(np.append(begin, len(owners)))
        by_key = np.argsort(keys)
        size = sizes[by_key[np.searchsorted(keys[by_key], owners[begin])]]
        least = least_overlap(size, percent)
        # Shingles that no other set has come first of all, and link nothing.
        upto = np.where(shared >= least, size - least + 1 - (size - shared), 0)
        taken = np.arange(len(owners)) - np.repeat(begin, shared) < np.repeat(upto, shared)
        return pa.table([pa.array(shingles[taken].view(np.int64)), pa.array(owners[taken])], schema=schema)

    home = F.pmod("set_key", F.lit(buckets))
    return (_ranked_blocks(sets, buckets).groupBy("home")
            .cogroup(sets.select(home.alias("home"), "set_key", "size").groupBy("home"))
            .applyInArrow(first_ones, "shingle long, set_key long"))


class _Index:
    """Sets of shingles and, for each shingle, the places of the sets that have it."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        self.at = np.append(0, np.cumsum(self.size))
        _, self.shingles = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(self.shingles, kind="stable")
        self.places = np.repeat(np.arange(len(sets)), self.size)[order]
        self.list_at = np.append(0, np.cumsum(np.bincount(self.shingles)))

    def set(self, i: int) -> np.ndarray:
        return self.shingles[self.at[i]:self.at[i + 1]]

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """How many of the shingles each set has, read from their lists."""
        begin = self.list_at[shingles]
        length = self.list_at[shingles + 1] - begin
        upto = np.cumsum(length)
        where = np.arange(upto[-1] if len(upto) else 0) + np.repeat(begin - (upto - length), length)
        return np.bincount(self.places[where], minlength=len(self.size))


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, by place, the places of all other sets it links with.

    Sets come in order of size, so those of a fitting size are one stretch.
    """
    index = _Index(sets)
    waiting = np.ones(len(sets), dtype=bool)
    overlap, here = np.zeros(len(sets), dtype=np.int64), -1
    for _ in range(len(sets)):
        near = np.flatnonzero(waiting & (overlap > 0))
        following = int(near[np.argmax(overlap[near])]) if len(near) else int(np.argmax(waiting))
        own = index.set(following)
        if here >= 0 and 2 * overlap[following] > index.size[here]:
            before = index.set(here)
            overlap = (overlap + index.overlaps(np.setdiff1d(own, before, assume_unique=True))
                       - index.overlaps(np.setdiff1d(before, own, assume_unique=True)))
        else:
            overlap = index.overlaps(own)
        here = following
        waiting[here] = False
        low = np.searchsorted(index.size, least_overlap(index.size[here], percent))
        high = np.searchsorted(index.size, index.size[here] * 100 // percent, side="right")
        both = overlap[low:high]
        hits = low + np.flatnonzero(100 * both >= percent * (index.size[low:high] + index.size[here] - both))
        yield here, hits[hits != here]


def _link_cell(percent: int):
    schema = pa.schema([("set_key", pa.int64()), ("root", pa.int64()), ("links", pa.int64())])

    def link(table: pa.Table) -> pa.Table:
        """Links inside one block, or between two; per set, one set it is connected with."""
        table = table.take(np.argsort(table["size"].to_numpy(), kind="stable"))
        keys, copies, side, smaller = (table[c].to_numpy() for c in ("set_key", "copies", "side", "smaller"))
        two = table["low"][0].as_py() != table["high"][0].as_py()
        root = np.arange(len(keys))
        links = np.zeros(len(keys), dtype=np.int64)
        for i, others in linked([_long(s) for s in table["shingles"].to_pylist()], percent):
            if two:
                others = others[side[others] != side[i]]
            if smaller[i]:  # two of the smaller class meet in a cell of their own
                others = others[smaller[others] == 0]
            links[i] = copies[others].sum()
            if (root[others] != root[i]).any():  # most links lie within what is connected already
                joined = np.unique(np.append(root[others], root[i]))
                root[np.isin(root, joined)] = joined[0]
        some = np.flatnonzero(links)
        return pa.table([pa.array(keys[some]), pa.array(keys[root[some]]), pa.array(links[some])], schema=schema)

    return link


def _cells(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Deal sets to cells in which all links of a set are found, each once.

    Small groups share cells.  In a large group a set meets only its own class
    of size and the next smaller one, as sets that link differ by less than a
    class.  Classes of many sets are split into blocks that meet pairwise.
    """
    joined = groups.withColumnRenamed("node", "set_key").join(sets.select("set_key", "size"), "set_key")
    members = joined.groupBy("component").agg(F.count("*").alias("members"))
    small = F.col("members") <= BLOCK_SETS
    total = max(1, groups.count() // BLOCK_SETS)
    own_class = F.floor(F.log("size") / math.log(100.001 / percent))
    placed = (joined.join(members, "component")
              .withColumn("cell", F.when(small, F.pmod(F.xxhash64("component"), F.lit(total))).otherwise(F.col("component")))
              .withColumn("class", F.when(small, -1).otherwise(own_class))
              .withColumn("smaller", F.explode(F.when(small, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))))
              .withColumn("class", F.col("class") + F.col("smaller")))
    many = placed.groupBy("cell", "class").agg(F.ceil(F.count("*") / (2 * BLOCK_SETS)).cast("int").alias("blocks"))
    return (
        placed.drop("size").join(many, ["cell", "class"])
        .withColumn("own", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(sets, "set_key")
        .select("cell", "class", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                (F.col("own") > F.col("other")).cast("int").alias("side"), "smaller", "set_key", "size", "copies", "shingles"))


def jaccard_components(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Link documents (``doc_id``, ``text``) by the similarity of their shingle sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that links lead to, its own included) and ``n_links`` (other rows that it
    links with directly).  A-Z count as lower case.  A text of fewer words than
    ``width`` is one shingle; a null text or one without words has an empty set
    and links with nothing.  Repeated rows link with each other.  A null doc_id
    is never a component's name unless all are null.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = stored(_members(documents, width), "set-members")
    counted = _shared_counts(documents, width, buckets)
    distinct = stored(
        members.where("set_key IS NOT NULL").groupBy("set_key").agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.first("size").alias("size"),
            F.first("low_size").alias("low_size"), F.min(F.struct("doc_id", "text_key")).alias("sample")), "sets")

    may_miss = F.col("size") - F.expr(f"(size * {percent} + 99) div 100")
    rest = distinct.join(counted, "set_key", "left").where(
        F.coalesce("shared", F.lit(0)) >= F.col("low_size") - may_miss)
    sample = rest.select("set_key", "copies", "sample.doc_id", "sample.text_key")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(2), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_short(s) for s in sets], pa.binary())], names=["set_key", "copies", "size", "shingles"])

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sets = stored(
        texts.join(sample, texts["doc_id"].eqNullSafe(sample["doc_id"]) & (texts["text_key"] == sample["text_key"]))
        .select("set_key", "copies", "text").mapInArrow(collect, "set_key long, copies long, size long, shingles binary")
        .dropDuplicates(["set_key"]), "shingle-sets")

    found = stored(_candidates(sets, percent, buckets), "candidates")
    leaders = found.groupBy("shingle").agg(F.min("set_key").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = stored(components(found.join(leaders, "shingle").select(F.col("set_key").alias("a"), "b")), "groups")
    links = stored(
        _cells(sets, groups, percent).groupBy("cell", "class", "low", "high")
        .applyInArrow(_link_cell(percent), "set_key long, root long, links long"), "links")

    classes = components(links.select(F.col("set_key").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    named = (distinct.select("set_key", "least_id", "copies")
             .join(classes.withColumnRenamed("node", "set_key"), "set_key").join(counts, "set_key"))
    names = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    linked_sets = named.join(names, "component").select("set_key", "component_id", "links")
    alone = distinct.select("set_key", "least_id", "copies").join(linked_sets, "set_key", "left")
    repeated = alone.where("copies > 1 OR component_id IS NOT NULL").select(
        "set_key", F.coalesce("component_id", "least_id").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return members.join(repeated, "set_key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents with one row of each component, that of the smallest doc_id.

    Rows are told apart by numbers of their own, so a null or repeated doc_id
    takes no other row with it.  A null doc_id stays only where all of its
    component are null.
    """
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    linked = jaccard_components(rows.select(F.col("_row").alias("doc_id"), "text")).where("n_links > 0").select(
        F.col("doc_id").alias("_row"), "component_id")
    linked = stored(linked.join(rows.select("_row", "doc_id"), "_row"), "linked-documents")
    stays = linked.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row")).alias("best")).select("best._row")
    return rows.join(linked.select("_row").join(stays, "_row", "left_anti"), "_row", "left_anti").select(*documents.columns)
