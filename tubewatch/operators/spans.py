"""Distinct videos and view percentiles over spans of days, from one small summary a day.

Counts of distinct videos and percentiles can't be added up over days, but their
sketches can be merged: HyperLogLog for the videos, KLL for their views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY = "day DATE, channel_id STRING, n BIGINT, videos BINARY, views BINARY"
#: Sketch sizes: distinct counts are off by about 1.6 %, percentile ranks by about 0.4 %.
VIDEOS_LOG_SIZE = 12
VIEWS_SIZE = 800


def day_summaries(values: DataFrame) -> DataFrame:
    """Per channel and day, from one row per video with its greatest views."""
    return values.groupBy("day", "channel_id").agg(
        F.count("*").alias("n"), F.hll_sketch_agg("video_id", VIDEOS_LOG_SIZE).alias("videos"),
        F.kll_sketch_agg_bigint("views", VIEWS_SIZE).alias("views"))


def rolling_statistics(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per channel and day with values: the span of ``days`` that ends with it.

    ``n`` counts the values, one a video and day; ``videos`` estimates the
    distinct videos, ``p50`` and ``p90`` the percentiles of the values.
    """
    span = Window.partitionBy("channel_id").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    held = summaries.select("channel_id", "day", F.sum("n").over(span).alias("n"),
                            F.collect_list("videos").over(span).alias("v"), F.collect_list("views").over(span).alias("w"))
    merged = lambda sketches, merge: F.reduce(F.slice(sketches, 2, days), F.get(sketches, F.lit(0)), lambda a, b: merge(a, b))
    return held.select(
        "channel_id", "day", "n", merged(F.col("v"), F.hll_union).alias("v"),
        merged(F.col("w"), F.kll_sketch_merge_bigint).alias("w")).select(
        "channel_id", "day", "n", F.hll_sketch_estimate("v").cast("double").alias("videos"),
        *[F.kll_sketch_get_quantile_bigint("w", F.lit(q)).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))])
