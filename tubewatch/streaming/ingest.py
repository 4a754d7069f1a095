"""Topic to history: parse wire lines and append typed rows, quarantining the rest.

Two file-sink queries share the parsing plan: accepted rows go to the
history (partitioned by ``crawl_date``), rejected lines with their reason to
a quarantine table (partitioned by ``reason``).  Each has its own checkpoint,
so both are exactly-once and a restart resumes where the last committed
micro-batch ended.  Ingest is a chain of narrow expressions: no shuffle, no
state, no watermark (old rows are appended like any other).  Partitioned file
sinks write no file for a batch without rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubewatch.functions import wire
from tubewatch.schemas import HISTORY, HISTORY_COLUMNS
from tubewatch.sources import topic as topic_io


@dataclass(frozen=True)
class IngestPaths:
    history: str
    quarantine: str
    checkpoints: str

    @staticmethod
    def under(root: str) -> "IngestPaths":
        return IngestPaths(f"{root}/history", f"{root}/quarantine", f"{root}/checkpoints")


def parse_lines(lines: DataFrame, mode: str = "strict") -> DataFrame:
    """Parse a frame with a string ``value`` column in ``strict`` or ``compat`` mode."""
    if mode == "strict":
        return wire.parse_strict(lines)
    if mode == "compat":
        return wire.parse_compat(lines)
    raise ValueError(f"unknown parse mode {mode!r}")


def history_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*HISTORY_COLUMNS)


def rejected_lines(parsed: DataFrame, *context: str) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("value", *context, "reason")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_topic_ingest(spark: SparkSession, topic: topic_io.Topic, paths: IngestPaths, mode: str = "strict",
                       available_now: bool = False, interval: str = "2 seconds") -> list[StreamingQuery]:
    """Start the history and quarantine queries over the topic; returns both."""
    parsed = parse_lines(topic_io.message_values(topic_io.subscribe(spark, topic)), mode)
    hist = (history_rows(parsed).writeStream.format("parquet")
            .partitionBy("crawl_date")
            .option("path", paths.history)
            .option("checkpointLocation", f"{paths.checkpoints}/history"))
    quar = (rejected_lines(parsed, "topic", "partition", "offset").writeStream.format("parquet")
            .partitionBy("reason")
            .option("path", paths.quarantine)
            .option("checkpointLocation", f"{paths.checkpoints}/quarantine"))
    return [_trigger(hist, available_now, interval).start(),
            _trigger(quar, available_now, interval).start()]


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish, surfacing any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def ingest_available(spark: SparkSession, topic: topic_io.Topic, paths: IngestPaths, mode: str = "strict") -> None:
    """Ingest everything currently on the topic, then stop (backfills and restarts)."""
    drain(start_topic_ingest(spark, topic, paths, mode, available_now=True))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history as its file sink published it (committed batches only)."""
    return spark.read.schema(HISTORY).parquet(path).select(*HISTORY_COLUMNS)
