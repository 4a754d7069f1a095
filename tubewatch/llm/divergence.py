"""How far the sources of a language differ in the words they use.

Counts per group (a language's source) and term become shares.  The
divergence of every two groups is summed over a cube: a task owns the cell of
two blocks of groups and one block of terms, gets the slices of both blocks
for these terms, and returns partial sums, which are added along the terms.
So neither all terms nor all groups ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubewatch.llm.shards import CodedWords, runs_of, shards
from tubewatch.llm.stored import stored

#: A term is kept if at least this many documents of its language hold it.
LEAST_DOCUMENTS = 30
#: Shares are whole numbers of this fraction.
SCALE = 1_000_000_000
#: Added to every count, so that no share is zero.
PRIOR = 5

GROUPS_PER_BLOCK = 64
TERMS_PER_BLOCK = 8192

_IN_TERM = np.zeros(256, dtype=bool)
_IN_TERM[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
_COUNTS = "lang string, source string, term string, count long, documents long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group; every group also gets a row without a term."""
    for table in shards(batches):
        groups = pa.StructArray.from_arrays(
            [table["lang"].combine_chunks(), table["source"].combine_chunks()], names=["lang", "source"])
        first: dict[tuple, int] = {}
        group = np.array([first.setdefault((g["lang"], g["source"]), i) for i, g in enumerate(groups.to_pylist())])
        words = CodedWords(table["text"], _IN_TERM, lower=True)
        width = len(words.vocabulary) + 1
        found = np.sort(words.text * width + words.code)
        begin = runs_of(found)
        count = np.diff(np.append(begin, len(found)))
        place = group[found[begin] // width] * width + found[begin] % width
        order = np.argsort(place)
        place, count = place[order], count[order]
        begin = runs_of(place)
        total = np.add.reduceat(count, begin) if len(begin) else begin
        documents = np.diff(np.append(begin, len(place)))
        for at, terms, *numbers in [
                (place[begin] // width, words.vocabulary.take(pa.array(place[begin] % width)), total, documents),
                (np.array(list(first.values())), pa.nulls(len(first), pa.string()), *[np.zeros(len(first), np.int64)] * 2)]:
            lang, source = groups.take(pa.array(at)).flatten()
            yield pa.RecordBatch.from_arrays([lang, source, terms, *map(pa.array, numbers)],
                                             names=["lang", "source", "term", "count", "documents"])


def _cell(table: pa.Table) -> pa.Table:
    """Partial divergences between the groups of two blocks over one block of terms.

    A row without a term stands for its group and holds the share of terms the
    group lacks.  Terms that both groups lack are left to the caller: a partial
    sum holds each term's divergence less that of a term both lack.
    """
    side = table["side"].to_numpy()
    number, share = table["number"].to_numpy(), table["share"].to_numpy()
    is_group = table["term"].is_null().to_numpy()
    terms = table["term"].combine_chunks().dictionary_encode()
    width = len(terms.dictionary)
    numbers, absent, rows = [], [], []
    for which in (0, 1):
        mine = is_group & (side == which)
        order = np.argsort(number[mine])
        numbers.append(number[mine][order])
        absent.append(share[mine][order])
        has = ~is_group & (side == which)
        dense = np.repeat(absent[which][:, None], width, axis=1)
        dense[np.searchsorted(numbers[which], number[has]), terms.indices.filter(pa.array(has)).to_numpy()] = share[has]
        rows.append(dense)
    if not len(numbers[1]):  # both blocks are the same one
        numbers[1], absent[1], rows[1] = numbers[0], absent[0], rows[0]
    out: dict[str, list[np.ndarray]] = {"a": [], "b": [], "partial": []}
    for a, number_a in enumerate(numbers[0]):
        others = numbers[1] > number_a if numbers[0] is numbers[1] else np.ones(len(numbers[1]), dtype=bool)
        both_lack = np.abs(absent[1][others] - absent[0][a])
        out["a"].append(np.full(others.sum(), number_a))
        out["b"].append(numbers[1][others])
        out["partial"].append(np.abs(rows[1][others] - rows[0][a]).sum(axis=1) - width * both_lack)
    names = ["lang", "a", "b", "partial"]
    arrays = [np.concatenate(out[c]).astype(np.int64) for c in names[1:]]
    lang = pa.array([table["lang"][0].as_py()] * len(arrays[0]), pa.string())
    return pa.table([lang, *map(pa.array, arrays)], names=names)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * terms)), exactly; 0 without terms."""
    whole = lambda c: c.cast("decimal(20,0)")
    top, bottom = whole(count + PRIOR) * F.lit(SCALE), whole(total + PRIOR * terms)
    return F.when(terms > 0, F.call_function("div", top, F.when(terms > 0, bottom)) + 1).otherwise(F.lit(0)).cast("long")


def source_divergence(documents: DataFrame, ranks: int = 50) -> DataFrame:
    """What sets each source of a language apart.

    Reads ``text``, ``lang`` and ``source``; null counts as empty.  Terms are
    runs of letters (A to Z in lower case, and every character beyond ASCII).
    Per ``lang`` and ``source``, rows of part ``pair`` rank the language's other
    sources by divergence, the sum of differences in the shares of all kept
    terms; rows of part ``term`` rank the terms the source uses more than its
    language as a whole, down to ``ranks``.  Ties go to the smaller ``item``.
    A source without terms has pairs but no terms; a language without kept terms
    has divergences of 0.  No documents give no rows.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    counts = stored(
        documents.select(text("lang"), text("source"), text("text")).mapInArrow(_count_terms, _COUNTS)
        .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")),
        "term-counts")
    overall = stored(
        counts.where("term IS NOT NULL").groupBy("lang", "term")
        .agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"),
        "kept-terms")
    kept = stored(counts.drop("documents").join(overall, ["lang", "term"]), "kept-counts")

    langs = overall.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    zero = lambda *names: [F.coalesce(c, F.lit(0)).alias(c) for c in names]
    groups = stored(
        counts.where("term IS NULL").select("lang", "source")
        .join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *zero("total", "terms", "lang_total"))
        .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
        .withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms"))),
        "groups")
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "number", "term",
        _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
        F.ceil(F.col("terms") / TERMS_PER_BLOCK).alias("term_blocks"))

    # Every slice goes to the cells of its block with each block of its language.
    blocks = groups.groupBy("lang").agg(
        (F.floor(F.max("number") / GROUPS_PER_BLOCK) + 1).alias("blocks"),
        F.greatest(F.ceil(F.max("terms") / TERMS_PER_BLOCK), F.lit(1)).alias("term_blocks"))
    slices = (
        shares.withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks"))
        .select("lang", "number", "term", "share", "term_block")
        .unionByName(
            groups.join(blocks, "lang").select(
                "lang", "number", F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("term_block")))
        .join(blocks.select("lang", "blocks"), "lang")
        .withColumn("own", F.floor(F.col("number") / GROUPS_PER_BLOCK))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("lang", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"), "term_block",
                (F.col("own") > F.col("other")).cast("int").alias("side"), F.col("number").cast("long"), "term", "share"))
    partial = (slices.groupBy("lang", "block_a", "block_b", "term_block")
               .applyInArrow(_cell, "lang string, a long, b long, partial long")
               .groupBy("lang", "a", "b").agg(F.sum("partial").alias("partial")))
    named = lambda c: groups.select("lang", F.col("number").cast("long").alias(c), F.col("source").alias(f"{c}_source"),
                                    F.col("absent").alias(f"{c}_absent"), F.col("terms").alias(f"{c}_terms"))
    both_lack = F.col("a_terms") * F.abs(F.col("a_absent") - F.col("b_absent"))
    between = partial.join(named("a"), ["lang", "a"]).join(named("b"), ["lang", "b"]).select(
        "lang", "a_source", "b_source", (F.col("partial") + both_lack).alias("value"))
    pairs = between.select("lang", F.explode(F.array(
        F.struct(F.col("a_source").alias("source"), F.col("b_source").alias("item")),
        F.struct(F.col("b_source").alias("source"), F.col("a_source").alias("item")))).alias("pair"), "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.select("lang", "pair.*", "value").withColumn("part", F.lit("pair"))
        .withColumn("rank", F.row_number().over(order)).select(columns)
        .unionByName(
            shares.where("share > lang_share")
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                    (F.col("share") - F.col("lang_share")).alias("value"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks).select(columns)))
