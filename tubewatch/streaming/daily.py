"""Summaries by day that follow the history, whatever order it arrives in.

The greatest views of every key are kept by day, and each day has a summary made
from them.  A late crawl renews its own day alone, and questions about longer
spans are answered from the small summaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubewatch.functions import timecols as tc
from tubewatch.operators import rises, spans
from tubewatch.sources.catalog import Versions
from tubewatch.sources.parts import PartedTable, parts_of


class DailySummaries:
    """Greatest views by day and ``keys`` (columns with types), and ``summarize`` of each day's."""

    def __init__(self, spark: SparkSession, root: str, keys: str, summary: str,
                 summarize: Callable[[DataFrame], DataFrame]):
        self.keys = ["day", *[k.split()[0] for k in keys.split(", ")]]
        self.values = PartedTable(spark, f"{root}/values", f"day DATE, {keys}, views BIGINT", "day")
        self.summaries = PartedTable(spark, f"{root}/summaries", summary, "day")
        self.summarize = summarize

    def add(self, values: DataFrame, batch_id: int) -> None:
        """Take in one batch; running it again changes nothing."""
        greatest = lambda rows: rows.groupBy(*self.keys).agg(F.max("views").alias("views"))
        days = parts_of(values, "day")
        if not days:
            return
        self.values.replace(greatest(greatest(values).unionByName(self.values.rows(days, below=batch_id))), days, batch_id)
        self.summaries.replace(self.summarize(self.values.rows(days)), days, batch_id)


def _started(history: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
             available_now: bool, interval: str) -> StreamingQuery:
    writer = history.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def week_summaries(spark: SparkSession, root: str) -> DailySummaries:
    """Per channel and day: how many videos had views, and sketches of who they were and of their views."""
    return DailySummaries(spark, root, "channel_id STRING, video_id STRING", spans.SUMMARY, spans.day_summaries)


def start_week_summaries(spark: SparkSession, history: DataFrame, root: str, checkpoint: str,
                         available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Keep :func:`week_summaries` up to date with a stream of the history."""
    kept = week_summaries(spark, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        kept.add(batch.where("channel_id IS NOT NULL AND video_id IS NOT NULL AND timestamp IS NOT NULL AND views IS NOT NULL")
                 .select(tc.utc_date("timestamp").alias("day"), "channel_id", "video_id", "views"), batch_id)

    return _started(history, each, checkpoint, available_now, interval)


def start_fastest_rises(spark: SparkSession, history: DataFrame, table: str, root: str, checkpoint: str,
                        available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Keep ``table`` at every video's fastest rise in views, correct after each batch of the history."""
    kept = DailySummaries(spark, f"{root}/days", "video_id STRING, time TIMESTAMP", rises.SUMMARY, rises.day_summaries)
    versions = Versions(spark, table, f"{root}/fastest")

    def each(batch: DataFrame, batch_id: int) -> None:
        kept.add(rises.points(batch), batch_id)
        versions.publish(rises.fastest(kept.summaries.rows()), batch_id)

    return _started(history, each, checkpoint, available_now, interval)
