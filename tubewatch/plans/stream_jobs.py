"""Streaming and table-maintenance jobs over ``{base}/video_history.parquet``.

Each job runs its stream to completion over what is available
(``availableNow``) in a fresh folder under the shared checkpoint folder and
returns the table it maintains.  In production the same functions run with a
processing-time trigger against the live history folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tubewatch.operators import quality, spans
from tubewatch.operators.quality import dedupe_history as distinct_rows
from tubewatch.plans.history_reports import BACKFILL_MISSING_VIDEO_IDS_SQL, NEWEST_SNAPSHOT_CTE
from tubewatch.schemas import HISTORY_COLUMNS
from tubewatch.session import run_folder
from tubewatch.sources import catalog
from tubewatch.sources.tables import history, table_path
from tubewatch.streaming import changelog, daily, refresh, state
from tubewatch.streaming.ingest import drain

DEFAULT_SQL = "SELECT index, title FROM videos"


def _table_name(purpose: str) -> str:
    return f"tubewatch_{purpose}_{uuid.uuid4().hex[:10]}"


def sql_over_videos(spark: SparkSession, base: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Run a SQL statement against the history exposed as view ``videos``."""
    history(spark, base).createOrReplaceTempView("videos")
    return spark.sql(sql)


def title_index(spark: SparkSession, base: str) -> DataFrame:
    """SELECT index, title FROM videos over the stored history (batch)."""
    return sql_over_videos(spark, base, DEFAULT_SQL)


def refresh_title_index(spark: SparkSession, base: str) -> DataFrame:
    """Maintain the (index, title) result table as the history grows; returns it."""
    root = run_folder(spark, "title-index")
    q = refresh.start_title_index(refresh.history_stream(spark, table_path(base, "video_history")), f"{root}/result",
                                  f"{root}/checkpoint", available_now=True)
    drain([q])
    return spark.read.parquet(f"{root}/result").select("index", "title")


def refresh_channel_summary(spark: SparkSession, base: str) -> DataFrame:
    """Maintain the per-channel newest-snapshot summary table; returns it."""
    root = run_folder(spark, "summary")
    table = _table_name("channel_summary")
    q = refresh.start_summary_refresh(spark, refresh.history_stream(spark, table_path(base, "video_history")),
                                      table, f"{root}/versions",
                                      f"{root}/checkpoint", available_now=True)
    drain([q])
    return spark.table(table)


def current_video_state_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Maintain each video's newest row by merging history batches; returns the table."""
    root = run_folder(spark, "video-state")
    table = _table_name("video_state")
    q = refresh.start_video_state_upsert(spark, refresh.history_stream(spark, table_path(base, "video_history")), table,
                                         f"{root}/versions", f"{root}/checkpoint", available_now=True)
    drain([q])
    return spark.table(table)


def streaming_channel_totals(spark: SparkSession, base: str) -> DataFrame:
    """Stateful per-channel newest-snapshot totals over the history stream."""
    root = run_folder(spark, "channel-totals")
    updates = state.channel_totals_updates(refresh.history_stream(spark, table_path(base, "video_history")))
    drain([changelog.start_changelog(updates, root, f"{root}/checkpoint")])
    buckets = changelog.latest_values(spark, root, ["channel_id", "bucket"],
                                      ["snapshot_us", "videos", "total_views", "views_known"])
    return state.combine_channel_totals(buckets)


def crawls_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Streaming count of crawls and rows per channel and UTC hour."""
    root = run_folder(spark, "crawls-per-hour")
    updates = state.crawls_per_hour_updates(refresh.history_stream(spark, table_path(base, "video_history")))
    drain([changelog.start_changelog(updates, root, f"{root}/checkpoint")])
    return changelog.latest_values(spark, root, ["channel_id", "window_start"],
                                   ["window_end", "snapshots", "rows"])


def rolling_week_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Distinct videos and view percentiles of each channel's rolling week, from stored daily summaries."""
    root = run_folder(spark, "week-summaries")
    stream = refresh.history_stream(spark, table_path(base, "video_history"))
    drain([daily.start_week_summaries(spark, stream, root, f"{root}/checkpoint", available_now=True)])
    return spans.rolling_statistics(daily.week_summaries(spark, root).summaries.rows())


def fastest_rise_live(spark: SparkSession, base: str) -> DataFrame:
    """When each video gained views fastest, kept right as crawls arrive in any order."""
    root = run_folder(spark, "fastest-rises")
    table = _table_name("fastest_rises")
    stream = refresh.history_stream(spark, table_path(base, "video_history"))
    drain([daily.start_fastest_rises(spark, stream, table, root, f"{root}/checkpoint", available_now=True)])
    return spark.table(table)


def compact_history(spark: SparkSession, source: DataFrame, table: str, version_path: str) -> None:
    """Rewrite a history without repeated rows, partitioned by crawl_date, and swap it in.

    NULL crawl dates land in their own (default) partition.
    """
    catalog.publish_version(spark, distinct_rows(source), table, version_path, ["crawl_date"])


def dedupe_history(spark: SparkSession, base: str) -> DataFrame:
    """Compact the history; returns the new content read back by table name."""
    table = _table_name("videos")
    compact_history(spark, history(spark, base), table, f"{run_folder(spark, 'compact')}/v1")
    return spark.table(table).select(*HISTORY_COLUMNS)


def write_analysis_table(spark: SparkSession, source: DataFrame, table: str, root: str) -> None:
    """Write the cleaned history as ``table`` and the unusable rows, with a reason, to ``root/set_aside``."""
    repaired = quality.repaired_history(source)
    repaired.where("reason IS NOT NULL").write.parquet(f"{root}/set_aside")
    catalog.publish_version(spark, quality.one_row_per_crawl(repaired), table, f"{root}/history", ["crawl_date"])


def analysis_ready_history(spark: SparkSession, base: str) -> DataFrame:
    """The history for analysts: true crawl times, ids filled in, one row per video and crawl."""
    table = _table_name("analysis_history")
    write_analysis_table(spark, history(spark, base), table, run_folder(spark, "analysis"))
    return spark.table(table)


# ---------------------------------------------------------------------------
# Reference statements for DuckDB; calendar rules are UTC whatever the session zone.

SQL_OVER_VIDEOS_SQL = "SELECT index, title FROM video_history"

REFRESH_TITLE_INDEX_SQL = "SELECT index, title FROM video_history"

DEDUPE_HISTORY_SQL = "SELECT DISTINCT * FROM video_history"

ANALYSIS_READY_HISTORY_SQL = """
WITH b AS (""" + BACKFILL_MISSING_VIDEO_IDS_SQL + """),
a AS (SELECT * FROM video_history UNION ALL SELECT * EXCLUDE (matched) FROM b),
f AS (SELECT * REPLACE (CASE WHEN epoch_us(timestamp) >= 0 AND epoch_us(timestamp) < 2678400000000
                             THEN to_timestamp(epoch_us(timestamp) / 1000.0) ELSE timestamp END AS timestamp)
      FROM a WHERE video_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT * REPLACE (CAST(timezone('UTC', timestamp) AS DATE) AS crawl_date) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY video_id, timestamp
    ORDER BY views DESC NULLS LAST, likes DESC NULLS LAST, comments DESC NULLS LAST, index DESC NULLS LAST,
             title DESC NULLS LAST, published_date DESC NULLS LAST, channel_id DESC NULLS LAST) AS k FROM f)
WHERE k = 1
"""

FASTEST_RISE_LIVE_SQL = """
WITH r AS (SELECT video_id, views, CASE WHEN epoch_us(timestamp) >= 0 AND epoch_us(timestamp) < 2678400000000
                                        THEN to_timestamp(epoch_us(timestamp) / 1000.0) ELSE timestamp END AS t
           FROM video_history WHERE video_id IS NOT NULL AND timestamp IS NOT NULL AND views IS NOT NULL),
p AS (SELECT video_id, t, max(views) AS v FROM r GROUP BY ALL),
s AS (SELECT video_id, lag(t) OVER w AS from_time, t AS to_time, v - lag(v) OVER w AS gained
      FROM p WINDOW w AS (PARTITION BY video_id ORDER BY t))
SELECT *, gained / ((epoch_us(to_time) - epoch_us(from_time)) / 3600000000.0) AS views_per_hour
FROM s WHERE from_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY video_id ORDER BY gained::DOUBLE / (epoch_us(to_time) - epoch_us(from_time)) DESC, from_time) = 1
"""

REFRESH_CHANNEL_SUMMARY_SQL = NEWEST_SNAPSHOT_CTE + """
SELECT channel_id, max(timestamp) AS snapshot_time, count(*) AS videos,
       sum(views)::BIGINT AS total_views, sum(likes)::BIGINT AS total_likes,
       sum(comments)::BIGINT AS total_comments
FROM s GROUP BY channel_id
"""

STREAMING_CHANNEL_TOTALS_SQL = NEWEST_SNAPSHOT_CTE + """
SELECT channel_id, max(timestamp) AS snapshot_time, count(*) AS videos, sum(views)::BIGINT AS total_views
FROM s GROUP BY channel_id
"""

CRAWLS_PER_HOUR_SQL = """
WITH r AS (SELECT channel_id, timestamp,
                  to_timestamp(floor(epoch_us(timestamp) / 3600000000) * 3600) AS ws
           FROM video_history WHERE channel_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT channel_id, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT timestamp) AS snapshots, count(*) AS rows
FROM r GROUP BY 1, 2
"""

CURRENT_VIDEO_STATE_UPSERT_SQL = """
SELECT index, title, published_date, views, likes, comments, timestamp, video_id, channel_id, crawl_date
FROM (SELECT *, row_number() OVER (
        PARTITION BY video_id
        ORDER BY timestamp DESC, views DESC NULLS LAST, likes DESC NULLS LAST, comments DESC NULLS LAST,
                 index DESC NULLS LAST, title DESC NULLS LAST, published_date DESC NULLS LAST,
                 channel_id DESC NULLS LAST, crawl_date DESC NULLS LAST) AS q
      FROM video_history WHERE video_id IS NOT NULL AND timestamp IS NOT NULL)
WHERE q = 1
"""
