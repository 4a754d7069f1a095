"""The live pipeline: topic -> history -> derived tables, as running queries.

``start_pipeline`` starts the ingest (history + quarantine) and the two
refresh streams that read the history as it grows.  Every query has its own
checkpoint under ``root``, so the whole pipeline can be stopped and restarted
at any point without losing or repeating data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tubewatch.sources.topic import Topic
from tubewatch.streaming import ingest, refresh


@dataclass(frozen=True)
class PipelineLayout:
    root: str

    @property
    def ingest(self) -> ingest.IngestPaths:
        return ingest.IngestPaths.under(f"{self.root}/ingest")

    @property
    def title_index(self) -> str:
        return f"{self.root}/title_index"

    @property
    def summary_versions(self) -> str:
        return f"{self.root}/channel_summary"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/checkpoints"


def start_pipeline(spark: SparkSession, topic: Topic, root: str, summary_table: str = "channel_summary",
                   mode: str = "strict", available_now: bool = False) -> list[StreamingQuery]:
    """Start ingest and refresh; returns the running queries.

    With ``available_now`` the ingest drains the topic first and the refresh
    streams then catch up with the history, so one call processes everything
    currently available and stops (backfills, tests).
    """
    layout = PipelineLayout(root)
    queries = ingest.start_topic_ingest(spark, topic, layout.ingest, mode, available_now=available_now)
    if available_now:
        ingest.drain(queries)
    history_path = layout.ingest.history
    queries.append(refresh.start_title_index(
        refresh.history_stream(spark, history_path), layout.title_index,
        f"{layout.checkpoints}/title_index", available_now=available_now))
    queries.append(refresh.start_summary_refresh(
        spark, refresh.history_stream(spark, history_path), summary_table, layout.summary_versions, f"{layout.checkpoints}/channel_summary",
        available_now=available_now))
    if available_now:
        ingest.drain(queries)
    return queries
