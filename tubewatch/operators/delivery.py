"""Follow crawled videos from the API over the topic to the history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubewatch.functions import wire
from tubewatch.operators.crawl import crawl_stamp
from tubewatch.sources import responses as rs
from tubewatch.sources.topic import message_values

STEPS = ("fetched", "published", "stored")


def snapshot_delivery_audit(api: DataFrame, messages: DataFrame, history: DataFrame) -> DataFrame:
    """Per channel and crawl: videos that reached each step, and those lost on the way.

    Each step's videos are marked and combined per video, so one shuffle
    compares all three; crawls that only the history knows are left out.
    """
    keys = ["channel_id", "crawl_time", "video_id"]
    fetched = rs.items(api, "videos").join(crawl_stamp(api).select("crawl_id", "crawl_time"), "crawl_id").select(
        F.col("item.snippet.channelId").alias("channel_id"), "crawl_time", F.col("item.id").alias("video_id"))
    accepted = wire.parse_strict(message_values(messages)).where("reason IS NULL")
    published, stored = (rows.select("channel_id", F.col("timestamp").alias("crawl_time"), "video_id")
                         for rows in (accepted, history))
    marked = [rows.dropna().select(*keys, *(F.lit(step == own).alias(step) for step in STEPS))
              for own, rows in zip(STEPS, (fetched, published, stored))]
    videos = reduce(DataFrame.unionByName, marked).groupBy(*keys).agg(*(F.bool_or(s).alias(s) for s in STEPS))
    counts = videos.groupBy("channel_id", "crawl_time").agg(
        *(F.count_if(s).alias(s) for s in STEPS),
        F.count_if(F.expr("fetched AND NOT published")).alias("unpublished"),
        F.count_if(F.expr("(fetched OR published) AND NOT stored")).alias("unstored"))
    return counts.where("fetched > 0 OR published > 0")
