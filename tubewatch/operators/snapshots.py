"""Newest-snapshot analytics over the stored history.

A *snapshot* is the set of rows one crawl stored for a channel: they share
``channel_id`` and ``timestamp``.  Counters are running totals, so channel
figures are read from the newest snapshot rather than summed over history.

Plan shape: the per-channel maximum timestamp comes from a map-side combined
aggregate (two columns read, tiny output), and the history is semi-joined to
it.  AQE broadcasts the maxima once their runtime size is known to be small,
so the large side is never shuffled by channel and a hot channel cannot pile
into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubewatch.functions.ranking import greater_count_rank


def snapshot_rows(history: DataFrame) -> DataFrame:
    """Rows that belong to a snapshot: channel and crawl time known."""
    return history.where(F.col("channel_id").isNotNull() & F.col("timestamp").isNotNull())


def newest_snapshot(history: DataFrame) -> DataFrame:
    """Distinct rows of each channel's newest snapshot, columns as stored.

    Rows with NULL channel_id or timestamp are ignored; identical rows count
    once (a snapshot published twice collapses); rows with NULL video_id stay.
    """
    rows = snapshot_rows(history)
    newest = rows.groupBy("channel_id").agg(F.max("timestamp").alias("_newest")) \
        .withColumnRenamed("channel_id", "_cid")
    at_newest = rows.join(
        newest,
        (F.col("channel_id") == F.col("_cid")) & (F.col("timestamp") == F.col("_newest")),
        "left_semi")
    return at_newest.dropDuplicates()


def channel_summary(history: DataFrame) -> DataFrame:
    """Per channel from its newest snapshot: size, totals, mean and engagement."""
    snap = newest_snapshot(history)
    agg = snap.groupBy("channel_id").agg(
        F.max("timestamp").alias("snapshot_time"),
        F.count(F.lit(1)).alias("videos"),
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"),
        F.sum("comments").alias("total_comments"),
        F.avg("views").alias("mean_views"),
    )
    interactions = F.coalesce(F.col("total_likes"), F.lit(0)) + F.coalesce(F.col("total_comments"), F.lit(0))
    engagement = F.when(F.col("total_views").isNull() | (F.col("total_views") == 0), F.lit(None)) \
        .otherwise(interactions.cast("double") / F.col("total_views").cast("double"))
    return agg.select("channel_id", "snapshot_time", "videos", "total_views", "total_likes",
                      "total_comments", "mean_views", engagement.alias("engagement"))


def channel_totals(history: DataFrame) -> DataFrame:
    """Per channel: newest snapshot time, row count and counter sums (no ratios)."""
    snap = newest_snapshot(history)
    return snap.groupBy("channel_id").agg(
        F.max("timestamp").alias("snapshot_time"),
        F.count(F.lit(1)).alias("videos"),
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"),
        F.sum("comments").alias("total_comments"),
    )


def top_videos(history: DataFrame, metric: str = "views", k: int = 10) -> DataFrame:
    """The k highest rows by ``metric`` in each channel's newest snapshot.

    Ties are broken by playlist position, then video id (NULL last).  The
    ``rank <= k`` filter lets Spark insert a per-partition group limit before
    the shuffle, so at most k rows per channel leave each map task.
    """
    snap = newest_snapshot(history).where(F.col(metric).isNotNull())
    order = Window.partitionBy("channel_id").orderBy(
        F.col(metric).desc(), F.col("index").asc(), F.col("video_id").asc_nulls_last(),
        # Rows still tied are distinct rows of one video; order them stably.
        F.col("title").asc_nulls_last(), F.col("published_date").asc_nulls_last(),
        F.col("likes").asc_nulls_last(), F.col("comments").asc_nulls_last())
    ranked = snap.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("channel_id", F.col("rank").cast("int").alias("rank"), "video_id",
                         "index", "title", metric)


def channel_views_ranking(history: DataFrame) -> DataFrame:
    """Rank channels by the total views of their newest snapshot (ties share)."""
    totals = newest_snapshot(history).groupBy("channel_id") \
        .agg(F.sum("views").alias("total_views")) \
        .where(F.col("total_views").isNotNull())
    return greater_count_rank(totals, "total_views", "rank") \
        .select("channel_id", "total_views", "rank")


def video_share_of_channel(history: DataFrame) -> DataFrame:
    """Each video's share of its channel's total views in the newest snapshot."""
    snap = newest_snapshot(history)
    totals = snap.groupBy("channel_id").agg(F.sum("views").alias("_total"))
    rows = snap.where(F.col("video_id").isNotNull() & F.col("views").isNotNull())
    share = F.when(F.col("_total") == 0, F.lit(None)) \
        .otherwise(F.col("views").cast("double") / F.col("_total").cast("double"))
    return rows.join(totals, "channel_id") \
        .select("channel_id", "video_id", "index", "views", share.alias("share"))


def views_percentiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of views in each channel's newest snapshot.

    ``percentile_approx`` merges fixed-size sketches, so the aggregate is
    partial on the map side; with ``accuracy`` 10,000 the rank error is at
    most n / 10,000 and every answer is a value of the sample.
    """
    snap = newest_snapshot(history).where(F.col("views").isNotNull())
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    agg = snap.groupBy("channel_id").agg(F.count("views").alias("n"), q.alias("_q"))
    return agg.select("channel_id", "n",
                      F.col("_q")[0].cast("long").alias("p50"),
                      F.col("_q")[1].cast("long").alias("p90"),
                      F.col("_q")[2].cast("long").alias("p99"))


def views_rank_per_snapshot(history: DataFrame) -> DataFrame:
    """Rank of every video by views within each snapshot of its channel."""
    rows = history.where(F.col("channel_id").isNotNull() & F.col("video_id").isNotNull()
                         & F.col("timestamp").isNotNull() & F.col("views").isNotNull())
    per_video = rows.groupBy("channel_id", "timestamp", "video_id").agg(F.max("views").alias("views"))
    w = Window.partitionBy("channel_id", "timestamp").orderBy(F.col("views").desc())
    return per_video.withColumn("views_rank", F.rank().over(w).cast("int"))
