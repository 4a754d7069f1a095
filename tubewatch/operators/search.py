"""Search and approximate counts over the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewatch.functions.text import fold_text, nfc_lower


def current_titles(history: DataFrame) -> DataFrame:
    """Each video's current row: greatest timestamp, then smallest title."""
    rows = history.where(F.col("video_id").isNotNull() & F.col("timestamp").isNotNull()
                         & F.col("title").isNotNull())
    newest = rows.groupBy("video_id").agg(F.max("timestamp").alias("_t")) \
        .withColumnRenamed("video_id", "_vid")
    at = rows.join(newest, (F.col("video_id") == F.col("_vid")) & (F.col("timestamp") == F.col("_t")),
                   "left_semi")
    # Smallest title, then smallest channel_id (NULL last) among rows at the newest time.
    cur = at.groupBy("video_id").agg(
        F.min(F.struct("title", F.col("channel_id").isNull().alias("_cn"), "channel_id", "timestamp"))
        .alias("_c"))
    return cur.select("video_id", F.col("_c.channel_id").alias("channel_id"),
                      F.col("_c.title").alias("title"), F.col("_c.timestamp").alias("timestamp"))


def title_search(history: DataFrame, term: str) -> DataFrame:
    """Videos whose current title contains ``term``, ignoring case but not accents."""
    needle = fold_text(term)
    cur = current_titles(history)
    return cur.where(F.contains(nfc_lower(F.col("title")), F.lit(needle))) \
        .select("video_id", "channel_id", "title", "timestamp")


def distinct_videos_per_day(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct videos per crawl date (mergeable sketches)."""
    rows = history.where(F.col("crawl_date").isNotNull() & F.col("video_id").isNotNull())
    return rows.groupBy("crawl_date").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("approx_videos"))
