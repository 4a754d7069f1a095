"""Channel-level history reports: cadence, staleness, daily and weekly growth,
video lifecycles and changes between a channel's two newest crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubewatch.functions import timecols as tc
from tubewatch.operators.snapshots import snapshot_rows


def _full_keys(history: DataFrame) -> DataFrame:
    return history.where(F.col("video_id").isNotNull() & F.col("channel_id").isNotNull()
                         & F.col("timestamp").isNotNull())


def _period_snapshots(rows: DataFrame, period_col: str) -> DataFrame:
    """Per channel and period: the period's last snapshot time, size and views.

    Repeated rows cannot change which time is a period's greatest, so only
    the rows at those times are de-duplicated, not the whole history.
    """
    last = rows.groupBy("channel_id", period_col).agg(F.max("timestamp").alias("_t")) \
        .withColumnRenamed("channel_id", "_cid").withColumnRenamed(period_col, "_p")
    at_last = rows.join(last, (F.col("channel_id") == F.col("_cid")) & F.col(period_col).eqNullSafe(F.col("_p"))
                        & (F.col("timestamp") == F.col("_t")), "left_semi").dropDuplicates()
    return at_last.groupBy("channel_id", period_col).agg(
        F.max("timestamp").alias("snapshot_time"),
        F.count(F.lit(1)).alias("videos"),
        F.sum("views").alias("total_views"))


def daily_channel_growth(history: DataFrame) -> DataFrame:
    """Per channel and crawl date: the day's last snapshot and the change in views."""
    days = _period_snapshots(snapshot_rows(history), "crawl_date")
    # A NULL crawl_date has no earlier day; it is kept apart from the dated rows.
    w = Window.partitionBy("channel_id", F.col("crawl_date").isNull()).orderBy("crawl_date")
    return days.withColumn("delta_views", F.col("total_views") - F.lag("total_views").over(w)) \
        .select("channel_id", "crawl_date", "snapshot_time", "videos", "total_views", "delta_views")


def weekly_channel_report(history: DataFrame) -> DataFrame:
    """Per channel and week (Monday, UTC): last snapshot views, gain and new videos."""
    rows = snapshot_rows(history).withColumn("week_start", tc.week_start(tc.utc_date("timestamp")))
    weeks = _period_snapshots(rows, "week_start")
    w = Window.partitionBy("channel_id").orderBy("week_start")
    weeks = weeks.withColumn("views_gained", F.col("total_views") - F.lag("total_views").over(w))
    first_seen = rows.where(F.col("video_id").isNotNull()) \
        .groupBy("channel_id", "video_id").agg(F.min("timestamp").alias("_first"))
    new = first_seen.groupBy("channel_id", tc.week_start(tc.utc_date("_first")).alias("week_start")) \
        .agg(F.count(F.lit(1)).alias("new_videos"))
    return weeks.join(new, ["channel_id", "week_start"], "left").select(
        "channel_id", "week_start", "snapshot_time", "total_views", "views_gained",
        F.coalesce(F.col("new_videos"), F.lit(0).cast("long")).alias("new_videos"))


def subscriber_growth_vs_views(polls: DataFrame, history: DataFrame) -> DataFrame:
    """Per channel and week (Monday, UTC): subscribers beside tracked views, and whether they diverge.

    Both are the week's last known figures; changes are against the calendar
    week before, NULL if that week or either figure is missing.
    """
    subscribers = polls.dropna(subset=["channel_id", "fetched_at", "subscribers"]) \
        .groupBy("channel_id", tc.week_start(tc.utc_date("fetched_at")).alias("week_start")) \
        .agg(F.max(F.struct("fetched_at", "subscribers"))["subscribers"].alias("subscribers"))
    rows = snapshot_rows(history).withColumn("week_start", tc.week_start(tc.utc_date("timestamp")))
    views = _period_snapshots(rows, "week_start").select("channel_id", "week_start", "total_views")
    weeks = subscribers.join(views, ["channel_id", "week_start"], "full") \
        .where("subscribers IS NOT NULL OR total_views IS NOT NULL")
    w = Window.partitionBy("channel_id").orderBy("week_start")
    follows = F.lag("week_start").over(w) == F.date_sub("week_start", 7)
    changes = weeks.select(
        "*", F.when(follows, F.col("subscribers") - F.lag("subscribers").over(w)).alias("subscriber_change"),
        F.when(follows, F.col("total_views") - F.lag("total_views").over(w)).alias("view_gain"))
    return changes.withColumn("diverging", F.signum("subscriber_change") * F.signum("view_gain") < 0)


def crawl_times(history: DataFrame) -> DataFrame:
    """Distinct (channel_id, timestamp): one row per crawl of a channel."""
    return snapshot_rows(history).select("channel_id", "timestamp").distinct()


def crawl_cadence_report(history: DataFrame) -> DataFrame:
    """Per channel: crawl count, first and last crawl, mean and longest gap."""
    crawls = crawl_times(history)
    w = Window.partitionBy("channel_id").orderBy("timestamp")
    gaps = crawls.withColumn("_gap", F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(w)))
    agg = gaps.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("crawls"),
        F.min("timestamp").alias("first_crawl"),
        F.max("timestamp").alias("last_crawl"),
        F.max("_gap").alias("_max_gap"))
    mean_gap = F.when(F.col("crawls") > 1,
                      tc.seconds_between("last_crawl", "first_crawl") / (F.col("crawls") - 1))
    max_gap = F.floor(F.col("_max_gap") / F.lit(tc.MICROS_PER_SECOND)).cast("long")
    return agg.select("channel_id", "crawls", "first_crawl", "last_crawl",
                      mean_gap.alias("mean_gap_seconds"), max_gap.alias("max_gap_seconds"))


def stale_channels(history: DataFrame, max_lag_hours: int = 48) -> DataFrame:
    """Channels whose newest crawl lags the history's newest crawl by over max_lag_hours."""
    per_channel = snapshot_rows(history).groupBy("channel_id").agg(F.max("timestamp").alias("last_crawl"))
    newest = per_channel.agg(F.max(F.unix_micros("last_crawl")).alias("t")).first()["t"]
    if newest is None:
        return per_channel.select("channel_id", "last_crawl", F.lit(None).cast("double").alias("hours_behind")) \
            .where(F.lit(False))
    t = F.timestamp_micros(F.lit(newest))
    cut = F.timestamp_micros(F.unix_micros(t) - F.lit(max_lag_hours * tc.MICROS_PER_HOUR))
    return per_channel.where(F.col("last_crawl") < cut) \
        .select("channel_id", "last_crawl", tc.hours_between(t, "last_crawl").alias("hours_behind"))


def _channel_newest(history_keyed: DataFrame) -> DataFrame:
    return history_keyed.groupBy("channel_id").agg(F.max("timestamp").alias("_channel_newest"))


def video_lifecycle(history: DataFrame) -> DataFrame:
    """Per video: channel, first and last crawl, crawl count, and whether it is gone."""
    rows = _full_keys(history)
    points = rows.groupBy("video_id", "timestamp").agg(F.min("channel_id").alias("_cid"))
    videos = points.groupBy("video_id").agg(
        F.min("_cid").alias("channel_id"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("crawls"))
    newest = _channel_newest(rows)
    return videos.join(newest, "channel_id", "left").select(
        "video_id", "channel_id", "first_seen", "last_seen", "crawls",
        (F.col("last_seen") < F.col("_channel_newest")).alias("removed"))


def removed_videos(history: DataFrame) -> DataFrame:
    """Videos a channel listed before but not in its newest crawl, with last views."""
    rows = _full_keys(history)
    per_video = rows.groupBy("channel_id", "video_id").agg(
        F.max(F.struct("timestamp", "views")).alias("_last"))
    newest = _channel_newest(rows)
    return per_video.join(newest, "channel_id") \
        .where(F.col("_last.timestamp") < F.col("_channel_newest")) \
        .select("channel_id", "video_id", F.col("_last.timestamp").alias("last_seen"),
                F.col("_last.views").alias("last_views"))


def latest_snapshot_changes(history: DataFrame) -> DataFrame:
    """Videos added, removed, retitled or moved between a channel's two newest crawls."""
    rows = _full_keys(history)
    crawls = rows.select("channel_id", "timestamp").distinct()
    w = Window.partitionBy("channel_id").orderBy(F.col("timestamp").desc())
    two = crawls.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)
    has_two = two.groupBy("channel_id").agg(F.max("_rank").alias("_n")).where(F.col("_n") == 2)
    two = two.join(has_two.select("channel_id"), "channel_id", "left_semi")
    sides = rows.join(two, ["channel_id", "timestamp"])
    # Per video and side: the row with the smallest index, then smallest title (NULL last).
    picked = sides.groupBy("channel_id", "video_id", "_rank").agg(
        F.min(F.struct("index", F.col("title").isNull().alias("_tnull"), "title")).alias("_r"))
    old = picked.where(F.col("_rank") == 2).select(
        "channel_id", "video_id", F.col("_r.index").alias("old_index"), F.col("_r.title").alias("old_title"),
        F.lit(True).alias("_in_old"))
    new = picked.where(F.col("_rank") == 1).select(
        "channel_id", "video_id", F.col("_r.index").alias("new_index"), F.col("_r.title").alias("new_title"),
        F.lit(True).alias("_in_new"))
    both = old.join(new, ["channel_id", "video_id"], "full")
    change = (F.when(F.col("_in_old").isNull(), "added")
              .when(F.col("_in_new").isNull(), "removed")
              .when(~F.col("old_title").eqNullSafe(F.col("new_title")), "retitled")
              .when(F.col("old_index") != F.col("new_index"), "moved"))
    return both.select("channel_id", "video_id", change.alias("change"), "old_index", "new_index",
                       "old_title", "new_title").where(F.col("change").isNotNull())


def new_uploads_per_day(history: DataFrame) -> DataFrame:
    """Per channel and publish date: distinct videos published, over all crawls."""
    rows = _full_keys(history).where(F.col("published_date").isNotNull())
    videos = rows.groupBy("video_id").agg(
        F.min("channel_id").alias("channel_id"),
        # Greatest timestamp first; among its rows the earliest date wins.
        F.max(F.struct("timestamp", (-F.unix_date("published_date")).alias("neg"))).alias("_p"))
    return videos.groupBy("channel_id", F.date_from_unix_date(-F.col("_p.neg")).alias("published_date")) \
        .agg(F.count(F.lit(1)).alias("uploads"))


def snapshot_size_changes(history: DataFrame) -> DataFrame:
    """Per channel and crawl: distinct videos, the change since the previous
    crawl, and how many videos appeared or disappeared.

    Crawls of a channel are numbered by a window over its distinct crawl
    times (a small group); appearance and disappearance come from each
    video's own sequence of crawl numbers, a window per (channel, video).
    """
    rows = _full_keys(history)
    crawls = rows.select("channel_id", "timestamp").distinct()
    w_crawl = Window.partitionBy("channel_id").orderBy("timestamp")
    crawls = crawls.withColumn("_seq", F.row_number().over(w_crawl)) \
        .withColumn("prev_timestamp", F.lag("timestamp").over(w_crawl))
    seen = rows.select("channel_id", "timestamp", "video_id").distinct().join(
        crawls.select("channel_id", "timestamp", "_seq"), ["channel_id", "timestamp"])
    w_video = Window.partitionBy("channel_id", "video_id").orderBy("_seq")
    seen = seen.withColumn("_prev", F.lag("_seq").over(w_video)) \
        .withColumn("_next", F.lead("_seq").over(w_video))
    appeared = seen.where((F.col("_seq") > 1) & (F.col("_prev").isNull() | (F.col("_prev") != F.col("_seq") - 1))) \
        .groupBy("channel_id", "_seq").agg(F.count(F.lit(1)).alias("added"))
    gone = seen.where(F.col("_next").isNull() | (F.col("_next") != F.col("_seq") + 1)) \
        .groupBy("channel_id", (F.col("_seq") + 1).alias("_seq")).agg(F.count(F.lit(1)).alias("removed"))
    sizes = seen.groupBy("channel_id", "_seq").agg(F.count(F.lit(1)).alias("videos"))
    out = crawls.join(sizes, ["channel_id", "_seq"]) \
        .join(appeared, ["channel_id", "_seq"], "left").join(gone, ["channel_id", "_seq"], "left")
    w = Window.partitionBy("channel_id").orderBy("_seq")
    zero = F.lit(0).cast("long")
    first = F.col("_seq") == 1
    return out.select(
        "channel_id", "timestamp", "videos", "prev_timestamp",
        (F.col("videos") - F.lag("videos").over(w)).alias("delta_videos"),
        F.when(first, F.lit(None).cast("long")).otherwise(F.coalesce("added", zero)).alias("added"),
        F.when(first, F.lit(None).cast("long")).otherwise(F.coalesce("removed", zero)).alias("removed"))


def channel_upload_cadence(history: DataFrame) -> DataFrame:
    """Per channel: videos, first and last publish date, publishing days and
    the mean and longest gap in days between consecutive publishing days.

    Each video counts once, under its smallest channel_id, with the publish
    date of its newest row (the earliest if those rows disagree).  Gaps are
    taken over distinct publish dates, a group bounded by calendar days.
    """
    rows = _full_keys(history).where(F.col("published_date").isNotNull())
    videos = rows.groupBy("video_id").agg(
        F.min("channel_id").alias("channel_id"),
        F.max(F.struct("timestamp", (-F.unix_date("published_date")).alias("neg"))).alias("_p")) \
        .select("channel_id", F.date_from_unix_date(-F.col("_p.neg")).alias("published_date"))
    days = videos.groupBy("channel_id", "published_date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("channel_id").orderBy("published_date")
    days = days.withColumn("_gap", F.datediff("published_date", F.lag("published_date").over(w)))
    agg = days.groupBy("channel_id").agg(
        F.sum("_n").alias("videos"), F.min("published_date").alias("first_published"),
        F.max("published_date").alias("last_published"), F.count(F.lit(1)).alias("publish_days"),
        F.max("_gap").alias("max_gap_days"))
    mean_gap = F.when(F.col("publish_days") > 1,
                      F.datediff("last_published", "first_published") / (F.col("publish_days") - 1))
    return agg.select("channel_id", F.col("videos").cast("long").alias("videos"), "first_published",
                      "last_published", "publish_days", mean_gap.alias("mean_gap_days"),
                      F.col("max_gap_days").cast("int").alias("max_gap_days"))
