"""Forecast views from each video's recent hourly gain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubewatch.functions import timecols as tc


def _points(history: DataFrame) -> tuple[DataFrame, int]:
    """Rows to learn from, and the newest time among them in epoch microseconds (0 without rows)."""
    rows = history.dropna(subset=["video_id", "timestamp", "views"]).select("video_id", "timestamp", "views")
    return rows, rows.agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0


def _trend(until: int, days: int) -> list[Column]:
    """Aggregates per video: its last point up to ``until`` and its views per hour by then.

    The slope is that of the last ``days`` days; a video without two crawls in
    them takes the slope of all its rows, or none.
    """
    at, hours = F.unix_micros("timestamp"), tc.hours_since_epoch("timestamp")
    known = at <= until
    recent = known & (at > until - days * tc.MICROS_PER_DAY)
    gain = F.coalesce(F.regr_slope(F.when(recent, F.col("views")), hours),
                      F.regr_slope(F.when(known, F.col("views")), hours), F.lit(0.0))
    return [F.max(F.when(known, F.struct("timestamp", "views"))).alias("last"),
            F.greatest(gain, F.lit(0.0)).alias("gain")]


def _forecast(target: Column) -> Column:
    views = F.col("last.views") + F.col("gain") * tc.hours_between(target, F.col("last.timestamp"))
    return F.greatest(views, F.lit(0.0)).alias("forecast_views")


def views_forecast(history: DataFrame, days: int = 7) -> DataFrame:
    """Forecasts for the last ``days`` days of the history, made without them, beside what came."""
    rows, newest = _points(history)
    cutoff = newest - days * tc.MICROS_PER_DAY
    later = F.when(F.unix_micros("timestamp") > cutoff, F.struct("timestamp", "views"))
    videos = rows.groupBy("video_id").agg(*_trend(cutoff, days), F.max(later).alias("target"))
    return videos.where("last IS NOT NULL AND target IS NOT NULL").select(
        "video_id", F.col("target.timestamp").alias("target_time"), F.col("last.views").alias("last_views"),
        F.col("target.views").alias("actual_views"), _forecast(F.col("target.timestamp")))


def coming_views(history: DataFrame, days: int = 7) -> DataFrame:
    """Each video's forecast ``days`` days past the newest crawl, learned from all rows."""
    rows, newest = _points(history)
    target = F.timestamp_micros(F.lit(newest + days * tc.MICROS_PER_DAY))
    return rows.groupBy("video_id").agg(*_trend(newest, days)).select(
        "video_id", target.alias("target_time"), F.col("last.views").alias("last_views"), _forecast(target))
