"""Exact de-duplication by merging runs of digests in a tree.

Every row becomes a digest record in one of many runs.  Runs are merged in
rounds, ``FAN_IN`` at a time, each keeping per digest the record that stays and
the number of rows behind it; the answers then go back down the same tree.  So
a text that makes up a third of all rows is counted in every run apart and is
never gathered in one task.

Two texts count as equal when their SHA-256 and their length in bytes agree;
every merge compares both, so a record is never merged on a shorter key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubewatch.llm.stored import stored

FAN_IN_BITS = 4
FAN_IN = 2 ** FAN_IN_BITS
ROUNDS = 2

_KEY = ["digest", "size"]


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _digest(column: str) -> Column:
    return F.unhex(F.sha2(_text(column), 256))


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "largest") -> DataFrame:
    """For each row, which row of its group of equal texts stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  ``keep`` is ``largest`` or ``smallest`` (identifier).
    A null text counts as empty.  A null identifier stays only where all of its
    group are null.  Of rows that repeat identifier and text, exactly one is
    kept.  An empty table gives an empty result; other columns are not read.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    known = F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull()
    records = stored(
        documents.select(
            F.col(id_column).alias("doc_id"),
            _digest(text_column).alias("digest"),
            F.octet_length(_text(text_column)).alias("size"),
            F.monotonically_increasing_id().alias("row"),
        ).withColumn("run", F.pmod(F.xxhash64("row"), F.lit(FAN_IN ** ROUNDS))),
        "digests")

    levels = [records.groupBy(*_KEY, "run").agg(
        best(F.struct(known.alias("rank"), "doc_id", "row")).alias("best"), F.count("*").alias("rows"))]
    for _ in range(ROUNDS):
        levels.append(
            levels[-1].groupBy(*_KEY, F.shiftright("run", FAN_IN_BITS).alias("run"))
            .agg(best("best").alias("best"), F.sum("rows").alias("rows")))

    # Only repeated texts travel back: a single row is its own answer.
    answer = levels[-1].where("rows > 1")
    for level in reversed(levels[:-1]):
        below = level.select(*_KEY, F.col("run").alias("lower"), F.shiftright("run", FAN_IN_BITS).alias("run"))
        answer = below.join(answer, [*_KEY, "run"]).drop("run").withColumnRenamed("lower", "run")
    return records.join(answer, [*_KEY, "run"], "left").select(
        "doc_id",
        F.when(F.col("rows").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             keep: str = "largest") -> DataFrame:
    """The documents with one row of each group of equal texts, all columns kept."""
    dropped_or_kept = exact_duplicates(documents, id_column, text_column, keep)
    stays = dropped_or_kept.where("kept").select(
        F.col("doc_id").alias("_stay_id"), F.col("text_sha256").alias("_stay_sha"))
    marked = documents.withColumn("_sha", F.sha2(_text(text_column), 256))
    found = marked.join(stays, F.col(id_column).eqNullSafe(F.col("_stay_id")) & (F.col("_sha") == F.col("_stay_sha")),
                        "left_semi")
    # Rows that repeat both identifier and text all match; one of them stays.
    copy = Window.partitionBy(id_column, "_sha").orderBy(F.lit(0))
    return found.withColumn("_copy", F.row_number().over(copy)).where("_copy = 1").drop("_copy", "_sha")
