"""Publish snapshot files and history rows as keyless topic messages.

The folder watcher detects file *versions*, (path, modification time), so a
file rewritten in place is published again, and files already present at
start are published too.  Each poll fixes the new versions' data lines with
a checkpoint, sends them, and only then records them in the outbox table,
which doubles as the record of versions already published: a poll that dies
before recording is repeated in full (at-least-once), never lost.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubewatch.sources import snapshot_files as sf
from tubewatch.sources import topic as topic_io

OUTBOX_SCHEMA = "path STRING, modified_at TIMESTAMP, line_no INT, value STRING"


def relative_path(file_path: F.Column, folder: str) -> F.Column:
    """A file URI made relative to ``folder``."""
    uri = "://" in folder or folder.startswith("file:")
    root = (unquote(urlparse(folder).path) if uri else folder).rstrip("/")
    # File paths come percent-encoded, but a plus sign in them is itself.
    plain = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(plain, r"(?s)\A.*?\Q" + root + r"\E/(.*)\z", 1)


def data_lines(versions: DataFrame) -> DataFrame:
    """Every non-header line of each file version, numbered from 1."""
    lines = sf.split_content(versions)
    return lines.where(~sf.is_header(F.col("value"))).select("path", "modified_at", "line_no", "value")


def poll_snapshot_folder(spark: SparkSession, folder: str, outbox: str, topic: topic_io.Topic) -> DataFrame:
    """Publish every file version under ``folder`` not yet in ``outbox``; returns this poll's messages."""
    versions = sf.read_file_versions(spark, folder).withColumn("path", relative_path(F.col("path"), folder))
    try:
        done = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox).select("path", "modified_at").distinct()
        versions = versions.join(done, ["path", "modified_at"], "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # No outbox yet: this is the first poll.
    lines = data_lines(versions).checkpoint()
    ordered = lines.repartition("path", "modified_at").sortWithinPartitions("path", "modified_at", "line_no")
    topic_io.publish(ordered, topic)
    poll = f"{outbox}/poll={uuid.uuid4().hex}"
    lines.write.parquet(poll)
    return spark.read.schema(OUTBOX_SCHEMA).parquet(poll)


def published(spark: SparkSession, outbox: str) -> DataFrame:
    """Every message the watcher has published so far."""
    return spark.read.schema(OUTBOX_SCHEMA).parquet(outbox).select("path", "modified_at", "line_no", "value")


def start_folder_publisher(spark: SparkSession, folder: str, topic: topic_io.Topic, checkpoint: str,
                           available_now: bool = False, interval: str = "1 second"):
    """Stream every new file of an immutable landing folder to the topic.

    For landing folders where each crawl writes a new file (never rewriting a
    path), the streaming file source tracks the files it has seen in its
    checkpoint; each new file's data lines are sent in line order.  Folders
    whose files are rewritten in place need :func:`poll_snapshot_folder`.
    """
    files = (spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
             .load(folder)
             .select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_modification_time").alias("modified_at"),
                     F.col("value").alias("content")))
    lines = data_lines(files.withColumn("path", relative_path(F.col("path"), folder)))
    writer = topic_io.publish_stream(lines, topic, checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
