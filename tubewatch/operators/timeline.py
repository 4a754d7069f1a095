"""Per-video time series: consecutive crawls compared, milestones, trends.

A video's rows are first reduced to one per (video_id, timestamp) with a
hash aggregate (partial on the map side), so a snapshot published twice or a
video listed twice in a crawl cannot double a point.  Windows then run per
video over its crawl points only, a group bounded by the number of crawls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubewatch.functions import timecols as tc

COUNTERS = ("views", "likes", "comments")
MILESTONES = (100_000, 1_000_000, 10_000_000)


def _keyed(history: DataFrame) -> DataFrame:
    return history.where(F.col("video_id").isNotNull() & F.col("timestamp").isNotNull())


def counter_points(history: DataFrame) -> DataFrame:
    """One row per video and crawl time, each counter its greatest non-NULL value."""
    return _keyed(history).groupBy("video_id", "timestamp").agg(
        *[F.max(c).alias(c) for c in COUNTERS])


def video_growth(history: DataFrame) -> DataFrame:
    """Counter changes between each video's consecutive crawls."""
    pts = counter_points(history)
    w = Window.partitionBy("video_id").orderBy("timestamp")
    out = pts.withColumn("prev_timestamp", F.lag("timestamp").over(w))
    for c in COUNTERS:
        out = out.withColumn(f"delta_{c}", F.col(c) - F.lag(c).over(w))
    return out.select("video_id", "timestamp", *COUNTERS, "prev_timestamp",
                      *[f"delta_{c}" for c in COUNTERS])


def counter_regressions(history: DataFrame) -> DataFrame:
    """Counters that went down between a video's consecutive crawls."""
    pts = counter_points(history)
    w = Window.partitionBy("video_id").orderBy("timestamp")
    prev = pts.select("video_id", "timestamp", F.lag("timestamp").over(w).alias("prev_timestamp"),
                      *[F.struct(F.lit(c).alias("counter"), F.lag(c).over(w).alias("previous"),
                                 F.col(c).alias("current")).alias(f"_{c}") for c in COUNTERS])
    exploded = prev.select("video_id", "timestamp", "prev_timestamp",
                           F.explode(F.array(*[F.col(f"_{c}") for c in COUNTERS])).alias("_c"))
    return exploded.where(F.col("_c.current") < F.col("_c.previous")).select(
        "video_id", "timestamp", F.col("_c.counter").alias("counter"), "prev_timestamp",
        F.col("_c.previous").alias("previous"), F.col("_c.current").alias("current"))


def title_changes(history: DataFrame) -> DataFrame:
    """Each crawl where a video's title differs exactly from the previous crawl's.

    Rows are dealt out by video first, so that one sort of a bounded part serves
    both steps; scans don't sort all they read.
    """
    pts = _keyed(history).where(F.col("title").isNotNull()).select("video_id", "timestamp", "title").repartition("video_id") \
        .groupBy("video_id", "timestamp").agg(F.max("title").alias("new_title"))
    w = Window.partitionBy("video_id").orderBy("timestamp")
    out = pts.withColumn("old_title", F.lag("new_title").over(w))
    return out.where(F.col("old_title").isNotNull() & (F.col("old_title") != F.col("new_title"))) \
        .select("video_id", "timestamp", "old_title", "new_title")


def index_shifts(history: DataFrame) -> DataFrame:
    """Each crawl where a video's playlist position differs from the previous crawl's."""
    pts = _keyed(history).groupBy("video_id", "timestamp").agg(F.min("index").alias("new_index"))
    w = Window.partitionBy("video_id").orderBy("timestamp")
    out = pts.withColumn("old_index", F.lag("new_index").over(w))
    return out.where(F.col("old_index").isNotNull() & (F.col("old_index") != F.col("new_index"))) \
        .select("video_id", "timestamp", "old_index", "new_index",
                F.expr("try_subtract(new_index, old_index)").alias("shift"))


def milestone_crossings(history: DataFrame, thresholds=MILESTONES) -> DataFrame:
    """When each video was first seen at or above each view threshold.

    One pass: each row fans out to the thresholds it reaches, then a min of
    (timestamp, -views) per video and threshold picks the first crawl and the
    greatest views at it.
    """
    rows = _keyed(history).where(F.col("views").isNotNull())
    marks = F.array(*[F.lit(t).cast("long") for t in thresholds])
    reached = rows.select("video_id", "timestamp", "views",
                          F.explode(F.filter(marks, lambda t: F.col("views") >= t)).alias("threshold"))
    first = reached.groupBy("video_id", "threshold").agg(
        F.min(F.struct("timestamp", (-F.col("views")).alias("neg"))).alias("_f"))
    return first.select("video_id", "threshold", F.col("_f.timestamp").alias("first_reached"),
                        (-F.col("_f.neg")).alias("views_then"))


def video_growth_trend(history: DataFrame) -> DataFrame:
    """Least-squares slope of views against time, in views per hour."""
    pts = _keyed(history).where(F.col("views").isNotNull()) \
        .groupBy("video_id", "timestamp").agg(F.max("views").alias("views"))
    x = tc.hours_since_epoch("timestamp")
    agg = pts.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(F.col("views").cast("double"), x).alias("slope_per_hour"))
    return agg.where(F.col("points") >= 2)


def daily_video_views(history: DataFrame) -> DataFrame:
    """Each video's views as of the end of every UTC day, carried forward.

    Days run from the video's first crawl date to the history's last crawl
    date.  Only crawl days are aggregated; the days between are generated per
    video from its next crawl day, so no video-by-day cross product is built.
    """
    rows = _keyed(history).where(F.col("views").isNotNull())
    last_day = rows.agg(F.max(F.unix_date(tc.utc_date("timestamp"))).alias("d")).first()["d"]
    per_day = rows.groupBy("video_id", tc.utc_date("timestamp").alias("day")) \
        .agg(F.max(F.struct("timestamp", "views")).alias("_last"))
    w = Window.partitionBy("video_id").orderBy("day")
    spans = per_day.withColumn("_next", F.lead("day").over(w))
    end = F.coalesce(F.date_sub(F.col("_next"), 1), F.date_from_unix_date(F.lit(last_day).cast("int")))
    return spans.select("video_id", F.explode(F.sequence("day", end)).alias("day"),
                        F.col("_last.timestamp").alias("as_of"), F.col("_last.views").alias("views"))


def views_after_first_day(history: DataFrame) -> DataFrame:
    """Views one day after publishing, for videos first crawled on their publish day.

    Rows are reduced to one point per video and crawl time first (greatest
    views, smallest publish date), so repeated copies never widen the
    per-video window.
    """
    rows = _keyed(history).where(F.col("views").isNotNull() & F.col("published_date").isNotNull())
    pts = rows.groupBy("video_id", "timestamp").agg(F.max("views").alias("views"),
                                                    F.min("published_date").alias("_pd"))
    w = Window.partitionBy("video_id")
    with_video = pts.select(
        "video_id", "timestamp", "views",
        F.min("_pd").over(w).alias("published_date"),
        F.min("timestamp").over(w).alias("_first"))
    cut = F.timestamp_micros(F.unix_micros(tc.utc_midnight("published_date")) + F.lit(tc.MICROS_PER_DAY))
    eligible = with_video.where((tc.utc_date("_first") == F.col("published_date"))
                                & (F.col("timestamp") >= cut))
    at = eligible.groupBy("video_id", "published_date").agg(
        F.min(F.struct("timestamp", (-F.col("views")).alias("neg"))).alias("_a"))
    return at.select("video_id", "published_date", F.col("_a.timestamp").alias("at"),
                     (-F.col("_a.neg")).alias("views"),
                     tc.hours_between(F.col("_a.timestamp"), tc.utc_midnight("published_date"))
                     .alias("hours_after"))


def trending_videos(history: DataFrame, n: int = 20, window_hours: int = 24) -> DataFrame:
    """The n videos that gained the most views in the history's last day.

    The history's newest time is a single scalar; each video's newest point
    and newest point at least ``window_hours`` older come from one struct-max
    aggregate, and the final top n is a distributed take-ordered.
    """
    rows = _keyed(history).where(F.col("views").isNotNull())
    newest = rows.agg(F.max(F.unix_micros("timestamp")).alias("t")).first()["t"]
    if newest is None:
        return rows.sparkSession.createDataFrame(
            [], "rank INT, video_id STRING, views_now BIGINT, views_before BIGINT, gain BIGINT")
    cut = F.timestamp_micros(F.lit(newest) - F.lit(window_hours * tc.MICROS_PER_HOUR))
    per_video = rows.groupBy("video_id").agg(
        F.max(F.struct("timestamp", "views")).alias("_now"),
        F.max(F.when(F.col("timestamp") <= cut, F.struct("timestamp", "views"))).alias("_before"),
        F.max("timestamp").alias("_last"))
    scored = per_video.where(F.col("_last") > cut).select(
        "video_id", F.col("_now.views").alias("views_now"),
        F.coalesce(F.col("_before.views"), F.lit(0).cast("long")).alias("views_before"))
    scored = scored.withColumn("gain", F.col("views_now") - F.col("views_before"))
    top = scored.orderBy(F.col("gain").desc(), F.col("video_id").asc()).limit(n)
    # At most n rows remain, so an unpartitioned window is cheap here.
    return top.select(F.row_number().over(Window.orderBy(F.col("gain").desc(), F.col("video_id").asc()))
                      .cast("int").alias("rank"), "video_id", "views_now", "views_before", "gain")


def engagement_trend(history: DataFrame) -> DataFrame:
    """Per video and crawl: (likes + comments) / views and its change since the
    previous crawl.  A hidden counter counts as 0; NULL when views is NULL or 0."""
    pts = counter_points(history)
    interactions = F.coalesce(F.col("likes"), F.lit(0)) + F.coalesce(F.col("comments"), F.lit(0))
    rate = F.when(F.col("views").isNull() | (F.col("views") == 0), F.lit(None).cast("double")) \
        .otherwise(interactions.cast("double") / F.col("views").cast("double"))
    w = Window.partitionBy("video_id").orderBy("timestamp")
    out = pts.select("video_id", "timestamp", "views", rate.alias("engagement"))
    return out.withColumn("delta_engagement", F.col("engagement") - F.lag("engagement").over(w))


def hidden_counter_episodes(history: DataFrame) -> DataFrame:
    """Per video, each run of consecutive crawls in which likes or comments was hidden.

    Gaps and islands: a crawl point is hidden when its likes or comments is
    NULL (after reducing each crawl to its greatest values); consecutive
    hidden points share ``row_number() - hidden-run position``.  Windows run
    per video over its crawl points only.
    """
    pts = counter_points(history).select(
        "video_id", "timestamp", (F.col("likes").isNull() | F.col("comments").isNull()).alias("_hidden"))
    w = Window.partitionBy("video_id").orderBy("timestamp")
    pts = pts.withColumn("_pos", F.row_number().over(w)) \
        .withColumn("_next_ts", F.lead("timestamp").over(w))
    wh = Window.partitionBy("video_id", "_hidden").orderBy("timestamp")
    runs = pts.where(F.col("_hidden")).withColumn("_island", F.col("_pos") - F.row_number().over(wh))
    return runs.groupBy("video_id", "_island").agg(
        F.min("timestamp").alias("hidden_from"),
        F.max("timestamp").alias("hidden_until"),
        F.count(F.lit(1)).alias("crawls"),
        F.max(F.struct("timestamp", "_next_ts")).alias("_last")) \
        .select("video_id", "hidden_from", "hidden_until", "crawls",
                F.col("_last._next_ts").alias("visible_again"))
