"""Keep derived tables current as the history grows.

* The title index (``SELECT index, title FROM videos``) is row-wise, so it is
  maintained by appending: a file sink whose commit log means readers only
  ever see whole micro-batches.
* The channel summary comes from a small table of the rows at each channel's
  newest time, into which every batch is folded; both are swapped in as new
  table versions.  A batch that runs again changes nothing.
* The per-video current state is merged batch by batch into a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tubewatch import schemas
from tubewatch.operators.snapshots import channel_summary, newest_snapshot
from tubewatch.sources import catalog
from tubewatch.sources.tables import stream_path
from tubewatch.streaming.state import merge_video_state


SUMMARY_COLUMNS = ["channel_id", "snapshot_time", "videos", "total_views", "total_likes", "total_comments"]


def history_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The history, a folder or a single file, as a stream of newly committed files."""
    reader = spark.readStream.schema(schemas.HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, folder))


def title_index(history: DataFrame) -> DataFrame:
    """SELECT index, title FROM videos: one row per history row, repeats kept."""
    return history.select("index", "title")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_title_index(history: DataFrame, result_path: str, checkpoint: str,
                      available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Append the title index of every new history batch to ``result_path``."""
    writer = (title_index(history).writeStream.format("parquet")
              .option("path", result_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_summary_refresh(spark: SparkSession, history: DataFrame, table: str, root: str, checkpoint: str,
                          available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Refresh the summary table after every history micro-batch.

    A second table, ``<table>_rows``, holds the distinct rows at each channel's
    newest time.  A batch is folded into it, so the history isn't read again.
    Both go on from ``root`` after a restart, even if the catalog was lost.
    """
    rows_table = f"{table}_rows"
    rows_versions = catalog.Versions(spark, rows_table, f"{root}/rows")
    versions = catalog.Versions(spark, table, f"{root}/summary")

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*schemas.HISTORY_COLUMNS)
        before = rows_versions.before(batch_id)
        if before is not None:
            rows = rows.unionByName(before.select(*schemas.HISTORY_COLUMNS))
        rows_versions.publish(newest_snapshot(rows), batch_id)
        versions.publish(channel_summary(spark.table(rows_table)).select(*SUMMARY_COLUMNS), batch_id)

    writer = history.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_video_state_upsert(spark: SparkSession, history: DataFrame, table: str, root: str, checkpoint: str,
                             available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Merge each history micro-batch into the per-video current-state table."""

    versions = catalog.Versions(spark, table, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        versions.publish(merge_video_state(versions.before(batch_id), batch), batch_id)

    writer = history.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
