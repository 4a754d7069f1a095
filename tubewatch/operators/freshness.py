"""When did a history folder last receive data?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubewatch.functions import timecols as tc


def utc_text(ts: F.Column) -> F.Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, seconds truncated."""
    us = F.unix_micros(ts)
    secs = F.floor(us / F.lit(tc.MICROS_PER_SECOND))
    day = F.floor(secs / F.lit(86_400))
    sod = secs - day * F.lit(86_400)
    return F.when(ts.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d", F.date_from_unix_date(day.cast("int")).cast("string"),
        (sod / 3600).cast("int"), ((sod / 60) % 60).cast("int"), (sod % 60).cast("int")))


def data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data files under ``folder`` with size and modification time.

    Names starting with ``_`` or ``.`` (and everything under such folders:
    commit logs, checkpoints, markers) are skipped by the file listing.  Only
    metadata columns are selected, so file contents are never read.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
            .select("path", "modificationTime", "length"))


def history_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the newest data file's modification time, formatted in UTC."""
    newest = data_files(spark, folder).agg(F.max("modificationTime").alias("_t"))
    return newest.select(utc_text(F.col("_t")).alias("last_modified"))
