"""When each video gained views fastest, put together from summaries of single days.

A step leads from one crawl of a video to its next.  Steps within a day depend on
that day alone; a step between days needs only the last crawl of the one and the
first of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubewatch.functions import timecols as tc
from tubewatch.operators.quality import true_time

_STEP = "STRUCT<rate: DOUBLE, earlier: BIGINT, from_time: TIMESTAMP, to_time: TIMESTAMP, gained: BIGINT>"
_POINT = "STRUCT<time: TIMESTAMP, views: BIGINT>"
SUMMARY = f"day DATE, video_id STRING, first {_POINT}, last {_POINT}, best {_STEP}"


def points(history: DataFrame) -> DataFrame:
    """Day, video, crawl time and views of every row that has all of them."""
    return (history.where("video_id IS NOT NULL AND timestamp IS NOT NULL AND views IS NOT NULL")
            .select("video_id", true_time("timestamp").alias("time"), "views").withColumn("day", tc.utc_date("time")))


def _step(start: Column, end: Column) -> Column:
    """A step that compares as greater if it is faster, or as fast and earlier; NULL without a start."""
    micros = F.unix_micros(end["time"]) - F.unix_micros(start["time"])
    gained = end["views"] - start["views"]
    # Equal rates are equal as doubles too: both numbers are whole and divided once.
    return F.when(start["time"].isNotNull(), F.struct(
        (gained.cast("double") / micros.cast("double")).alias("rate"), (-F.unix_micros(start["time"])).alias("earlier"),
        start["time"].alias("from_time"), end["time"].alias("to_time"), gained.alias("gained")))


def day_summaries(values: DataFrame) -> DataFrame:
    """Per day and video: its first and last crawl, and the fastest step between two of them."""
    point = F.struct("time", "views")
    order = Window.partitionBy("day", "video_id").orderBy("time")
    steps = values.select("day", "video_id", point.alias("p"), F.lag(point).over(order).alias("q"))
    return steps.groupBy("day", "video_id").agg(
        F.min("p").alias("first"), F.max("p").alias("last"), F.max(_step(F.col("q"), F.col("p"))).alias("best"))


def fastest(summaries: DataFrame) -> DataFrame:
    """Each video's fastest step, within a day or between two; videos seen once have none."""
    order = Window.partitionBy("video_id").orderBy("day")
    steps = summaries.select("video_id", "first", "best", F.lag("last").over(order).alias("before"))
    best = steps.groupBy("video_id").agg(
        F.max(F.greatest("best", _step(F.col("before"), F.col("first")))).alias("s")).where("s IS NOT NULL")
    return best.select("video_id", "s.from_time", "s.to_time", "s.gained",
                       (F.col("s.gained") / tc.hours_between("s.to_time", "s.from_time")).alias("views_per_hour"))
