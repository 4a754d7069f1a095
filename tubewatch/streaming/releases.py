"""Release snapshots from the topic only when they have fully arrived.

The wire has no end mark.  A snapshot's lines count as complete once the topic
has gone on for ``PAUSE_SECONDS`` without another of them; a line that comes
after such a pause starts a new release, as when a snapshot is published twice.
All lines are kept by the day of their crawl.  A batch decides anew about the
days it has lines for and those with open releases, so a straggler still joins
the release it belongs to.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubewatch.functions import timecols as tc
from tubewatch.schemas import HISTORY_COLUMNS
from tubewatch.sources import topic as topic_io
from tubewatch.sources.catalog import Record
from tubewatch.sources.parts import PartedTable, parts_of
from tubewatch.streaming.ingest import parse_lines

PAUSE_SECONDS = 10
_ROW = ("index INT, title STRING, published_date DATE, views BIGINT, likes BIGINT, comments BIGINT, "
        "timestamp TIMESTAMP, video_id STRING, channel_id STRING, crawl_date DATE, published_at TIMESTAMP")
_SNAPSHOT = ["channel_id", "timestamp"]


def with_releases(lines: DataFrame) -> DataFrame:
    """Add ``first_line`` and ``last_line``, the times of the release that each line belongs to."""
    at = F.unix_micros("published_at")
    order = Window.partitionBy(*_SNAPSHOT).orderBy("published_at")
    starts = F.coalesce(at - F.lag(at).over(order) >= PAUSE_SECONDS * tc.MICROS_PER_SECOND, F.lit(True))
    # Lines of one time share a release: the range up to the current row holds all of them.
    release = Window.partitionBy(*_SNAPSHOT, "first_line")
    return (lines.withColumn("_start", F.when(starts, F.col("published_at")))
            .withColumn("first_line", F.max("_start").over(order)).drop("_start")
            .withColumn("last_line", F.max("published_at").over(release)))


class WholeSnapshots:
    """The released snapshots of a topic; everything is kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.lines = PartedTable(spark, f"{root}/lines", _ROW, "crawl_date")
        self.released = PartedTable(spark, f"{root}/released", f"{_ROW}, first_line TIMESTAMP, last_line TIMESTAMP", "crawl_date")
        # The latest time on the topic, and the days that still have open releases.
        self.progress = Record(spark, f"{root}/progress")

    def add(self, messages: DataFrame, batch_id: int) -> None:
        """Take in one batch of messages; running it again changes nothing."""
        latest = messages.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        if latest is None:
            return
        found = self.progress.latest(below=batch_id)
        before = json.loads(found[1]) if found else {"latest": latest, "open": []}
        latest = max(latest, before["latest"])
        new = (parse_lines(topic_io.message_values(messages)).where("reason IS NULL AND channel_id IS NOT NULL AND published_at IS NOT NULL")
               .select(*HISTORY_COLUMNS, "published_at").checkpoint())
        touched = parts_of(new, "crawl_date")
        self.lines.replace(new.unionByName(self.lines.rows(touched, below=batch_id)), touched, batch_id)
        days = sorted({*touched, *before["open"]})
        lines = with_releases(self.lines.rows(days))
        whole = F.unix_micros("last_line") + PAUSE_SECONDS * tc.MICROS_PER_SECOND <= latest
        still_open = parts_of(lines.where(~whole), "crawl_date")
        self.released.replace(lines.where(whole), days, batch_id)
        self.progress.write(batch_id, json.dumps({"latest": latest, "open": still_open}))

    def start(self, topic: topic_io.Topic, available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
        """Follow a topic from where the last run stopped."""
        writer = (topic_io.subscribe(self.spark, topic).writeStream.foreachBatch(self.add)
                  .option("checkpointLocation", f"{self.root}/checkpoint"))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    def releases(self) -> DataFrame:
        """One row per release: its lines, and the positions missing below its greatest."""
        positions = F.greatest(F.max("index").cast("long") + 1, F.lit(0))
        return self.released.rows().groupBy("channel_id", F.col("timestamp").alias("crawl_time"), "first_line").agg(
            F.max("last_line").alias("last_line"), F.count("*").alias("rows"),
            (positions - F.count_distinct(F.when(F.col("index") >= 0, F.col("index")))).alias("missing"))
