"""Stateful streams over the history.

``channel_totals_updates`` keeps, per channel, only its newest snapshot: the
greatest timestamp seen so far and the distinct rows at it.  A row older
than that changes nothing; a row at the same time joins the snapshot, so a
snapshot split over micro-batches ends complete.  The state is keyed by
(channel, row-hash bucket): a hot channel spreads over ``buckets`` groups,
identical rows always meet in the same group, and a bucket whose newest
time is behind the channel's newest simply drops out of the final sum.

``crawls_per_hour_updates`` is a built-in streaming aggregation per channel
and UTC hour; ``collect_set`` of crawl times keeps the exact distinct count
in bounded state (the crawls of one channel in one hour).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tubewatch.functions.shipping import ship_by_value
from tubewatch.schemas import HISTORY_COLUMNS

ship_by_value(sys.modules[__name__])

TOTALS_BUCKETS = 16
_TOTALS_STATE = "ts LONG, row_keys ARRAY<STRING>, views ARRAY<LONG>"
_TOTALS_OUT = "channel_id STRING, bucket INT, snapshot_us LONG, videos LONG, total_views LONG, views_known LONG"


def row_identity(cols: list[str]) -> F.Column:
    """An exact, time-zone independent text identity of a row (NULLs kept)."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]),
                     {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                      "ignoreNullFields": "false"})


def _update_totals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        ts, keys, views = state.get
        seen = dict(zip(keys, views))
    else:
        ts, seen = None, {}
    before = (ts, len(seen))
    for pdf in batches:
        if pdf.empty:
            continue
        newest = int(pdf["ts_us"].max())
        if ts is None or newest > ts:
            ts, seen = newest, {}
        at = pdf[pdf["ts_us"] == ts]
        for k, v in zip(at["row_key"], at["views"]):
            if k not in seen:
                seen[k] = None if pd.isna(v) else int(v)
    if ts is None or (ts, len(seen)) == before:
        return
    state.update((ts, list(seen.keys()), list(seen.values())))
    known = [v for v in seen.values() if v is not None]
    yield pd.DataFrame({"channel_id": [key[0]], "bucket": [int(key[1])], "snapshot_us": [ts],
                        "videos": [len(seen)], "total_views": [sum(known) if known else None],
                        "views_known": [len(known)]}).astype({"total_views": "Int64"})


def channel_totals_updates(history_stream: DataFrame, buckets: int = TOTALS_BUCKETS) -> DataFrame:
    """Per (channel, bucket) updates of the newest-snapshot totals, one per changed state."""
    rows = history_stream.where(F.col("channel_id").isNotNull() & F.col("timestamp").isNotNull())
    keyed = rows.select(
        "channel_id",
        F.pmod(F.xxhash64(*HISTORY_COLUMNS), F.lit(buckets)).cast("int").alias("bucket"),
        F.unix_micros("timestamp").alias("ts_us"),
        row_identity(HISTORY_COLUMNS).alias("row_key"),
        "views")
    return keyed.groupBy("channel_id", "bucket").applyInPandasWithState(
        _update_totals, _TOTALS_OUT, _TOTALS_STATE, "update", GroupStateTimeout.NoTimeout)


def combine_channel_totals(bucket_totals: DataFrame) -> DataFrame:
    """Per channel from its buckets' newest states: newest time, rows and views at it."""
    newest = bucket_totals.groupBy("channel_id").agg(F.max("snapshot_us").alias("_t"))
    at = bucket_totals.join(newest, "channel_id").where(F.col("snapshot_us") == F.col("_t"))
    agg = at.groupBy("channel_id").agg(
        F.max("snapshot_us").alias("_us"), F.sum("videos").alias("videos"),
        F.sum("total_views").alias("total_views"), F.sum("views_known").alias("_known"))
    return agg.select("channel_id", F.timestamp_micros("_us").alias("snapshot_time"),
                      F.col("videos").cast("long").alias("videos"),
                      F.when(F.col("_known") > 0, F.col("total_views")).cast("long").alias("total_views"))


def crawls_per_hour_updates(history_stream: DataFrame) -> DataFrame:
    """Per channel and UTC hour: distinct crawl times and rows (no watermark)."""
    rows = history_stream.where(F.col("channel_id").isNotNull() & F.col("timestamp").isNotNull())
    agg = rows.groupBy("channel_id", F.window("timestamp", "1 hour").alias("w")).agg(
        F.size(F.collect_set("timestamp")).cast("long").alias("snapshots"),
        F.count(F.lit(1)).alias("rows"))
    return agg.select("channel_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "snapshots", "rows")


def newest_per_video(rows: DataFrame) -> DataFrame:
    """Each video's newest row: by timestamp, then views, likes, comments,
    index, title, NULL lowest.  Commutative, so input order never matters."""
    order = ["timestamp", "views", "likes", "comments", "index", "title",
             "published_date", "channel_id", "crawl_date"]
    best = rows.groupBy("video_id").agg(F.max(F.struct(*order)).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) if c != "video_id" else F.col("video_id")
                         for c in HISTORY_COLUMNS])


def merge_video_state(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-state table after folding in one batch of history rows.

    A MERGE by video_id: videos the batch does not touch pass through an
    anti-join unchanged (no shuffle of the whole table); touched videos are
    re-decided from their current row and the batch's rows.
    """
    rows = batch.where(F.col("video_id").isNotNull() & F.col("timestamp").isNotNull()).select(*HISTORY_COLUMNS)
    if current is None:
        return newest_per_video(rows)
    current = current.select(*HISTORY_COLUMNS)
    touched = rows.select("video_id").distinct()
    untouched = current.join(touched, "video_id", "left_anti")
    changed = newest_per_video(current.join(touched, "video_id", "left_semi").unionByName(rows))
    return untouched.unionByName(changed)
