"""The whole tracker: landed crawls and snapshot files to one topic, history and summary.

Two publishers share one outbox.  A row of it is a line to send, and its crawl
or file version is thereby recorded as published, so sending and recording can't
fall apart.  A stream relays the outbox to the topic, and the live pipeline takes
it from there.  Every step goes on from its own checkpoint or from the outbox
after a stop.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubewatch.operators import crawl
from tubewatch.plans.crawl_jobs import snapshot_messages
from tubewatch.sources import snapshot_files as sf
from tubewatch.sources import topic as topic_io
from tubewatch.sources.responses import read_decoded
from tubewatch.sources.tables import path_exists
from tubewatch.streaming import ingest
from tubewatch.streaming.pipeline import PipelineLayout, start_pipeline
from tubewatch.streaming.publish import data_lines, relative_path
from tubewatch.streaming.refresh import SUMMARY_COLUMNS
from tubewatch.streaming.responses import start_response_store

# A crawl or file version without any line to send has one row without a value.
OUTBOX = "crawl_id BIGINT, channel_id STRING, path STRING, modified_at TIMESTAMP, line_no INT, value STRING"
_COLUMNS = ["crawl_id", "channel_id", "path", "modified_at", "line_no", "value"]


@dataclass(frozen=True)
class Tracker:
    """Follows a folder of landed responses (Parquet) and a folder of snapshot files.

    All responses of a crawl must land together.  ``root`` holds everything the
    tracker keeps; ``topic`` carries the lines.
    """

    spark: SparkSession
    responses: str
    watchlist: DataFrame
    files: str
    topic: topic_io.Topic
    root: str
    summary_table: str = "channel_summary"

    def _published(self, *key: str) -> DataFrame:
        """Crawls or file versions that are in the outbox."""
        outbox = f"{self.root}/outbox"
        rows = (self.spark.read.schema(OUTBOX).parquet(outbox) if path_exists(self.spark, outbox)
                else self.spark.createDataFrame([], OUTBOX))
        return rows.where(F.col(key[0]).isNotNull()).select(*key).distinct()

    def _put(self, lines: DataFrame, every: DataFrame, *key: str) -> None:
        """Add lines to the outbox, and a row for each of ``every`` key."""
        rows = lines.unionByName(every, allowMissingColumns=True)
        missing = [F.lit(None).cast(f.dataType).alias(f.name)
                   for f in self.spark.createDataFrame([], OUTBOX).schema if f.name not in rows.columns]
        (rows.select("*", *missing).select(_COLUMNS)
         .repartition(*key).sortWithinPartitions(*key, "channel_id", "line_no")
         .write.mode("append").parquet(f"{self.root}/outbox"))

    def publish_crawls(self) -> None:
        """Put the snapshots of crawls that aren't in the outbox yet into it."""
        if not path_exists(self.spark, self.responses):
            return
        stored = f"{self.root}/responses"
        ingest.drain([start_response_store(self.spark, self.responses, stored, f"{self.root}/decoding", True)])
        if not path_exists(self.spark, stored):
            return
        landed = read_decoded(self.spark, stored)
        new = landed.select("crawl_id").distinct().join(self._published("crawl_id"), "crawl_id", "left_anti").checkpoint()
        if new.isEmpty():
            return
        snapshots = crawl.crawl_snapshots(landed.join(new, "crawl_id", "left_semi"), self.watchlist)
        self._put(snapshot_messages(snapshots).withColumnRenamed("index", "line_no"), new, "crawl_id")

    def publish_files(self) -> None:
        """Put the lines of new and rewritten files into the outbox; no other file is opened."""
        if not path_exists(self.spark, self.files):
            return
        key = ["path", "modified_at"]
        listed = sf.list_versions(self.spark, self.files).withColumnRenamed("path", "uri") \
            .withColumn("path", relative_path(F.col("uri"), self.files))
        new = [r["uri"] for r in listed.join(self._published(*key), key, "left_anti").select("uri").collect()]
        if not new:
            return
        # Spark prunes the file list by this filter before it reads.
        versions = (sf.read_file_versions(self.spark, self.files).where(F.col("path").isin(new))
                    .withColumn("path", relative_path(F.col("path"), self.files)).checkpoint())
        self._put(data_lines(versions), versions.select(*key), *key)

    def run_once(self) -> None:
        """Take in all that has landed, from responses and files to the channel summary."""
        self.publish_crawls()
        self.publish_files()
        outbox = f"{self.root}/outbox"
        if not path_exists(self.spark, outbox):
            return
        lines = self.spark.readStream.schema(OUTBOX).parquet(outbox).where("value IS NOT NULL").select("value")
        ingest.drain([topic_io.publish_stream(lines, self.topic, f"{self.root}/relay").trigger(availableNow=True).start()])
        start_pipeline(self.spark, self.topic, self.root, self.summary_table, available_now=True)

    def run(self, pause: float = 10, rounds: int | None = None) -> None:
        """Keep tracking, with ``pause`` seconds between rounds, forever or for some rounds."""
        done = 0
        while rounds is None or done < rounds:
            if done:
                time.sleep(pause)
            self.run_once()
            done += 1

    def channels(self) -> DataFrame:
        """Per channel of the history: its rows, and its summary.  Rows without a channel form one more."""
        history = ingest.read_history(self.spark, PipelineLayout(self.root).ingest.history)
        rows = history.groupBy(F.col("channel_id").alias("channel")).agg(F.count("*").alias("history_rows"))
        summary = self.spark.table(self.summary_table)
        return rows.join(summary, F.col("channel") == summary["channel_id"], "left").select(
            F.col("channel").alias("channel_id"), "history_rows", *SUMMARY_COLUMNS[1:])
