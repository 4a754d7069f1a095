"""How videos do compared with the rest of their channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubewatch.functions import timecols as tc
from tubewatch.functions.text import nfc_lower
from tubewatch.operators.snapshots import newest_snapshot
from tubewatch.operators.timeline import title_changes

#: A letter or number with the letters, combining marks and numbers that follow it.
WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"


def same_age_performance(history: DataFrame) -> DataFrame:
    """Each video's views at each age in days beside its channel's median at that age.

    The median comes from a sort within one channel's videos of one age, which
    can spill, not from a list of values held in memory.
    """
    rows = history.dropna(subset=["video_id", "channel_id", "timestamp", "published_date", "views"]) \
        .withColumn("age_days", F.datediff(tc.utc_date("timestamp"), "published_date")).where("age_days >= 0")
    videos = rows.groupBy("channel_id", "video_id", "age_days") \
        .agg(F.max(F.struct("timestamp", "views"))["views"].alias("views"))
    peers = Window.partitionBy("channel_id", "age_days")
    ranked = videos.withColumn("_rank", F.row_number().over(peers.orderBy("views"))) \
        .withColumn("peers", F.count(F.lit(1)).over(peers))
    middle = F.expr("_rank BETWEEN (peers + 1) DIV 2 AND peers DIV 2 + 1")
    typical = ranked.withColumn("typical_views", F.avg(F.when(middle, F.col("views"))).over(peers))
    return typical.select("channel_id", "video_id", "age_days", "views", "peers", "typical_views",
                          F.when(F.col("typical_views") != 0, F.col("views") / F.col("typical_views")).alias("ratio"))


def title_word_performance(history: DataFrame) -> DataFrame:
    """Per word of current titles: videos, channels, and their views against the channel's mean.

    Counts are combined per word and channel first, so a word that most titles
    hold reaches its final task as one row per channel.
    """
    snap = newest_snapshot(history)
    means = snap.groupBy("channel_id").agg(F.avg("views").alias("_mean"))
    words = F.array_distinct(F.regexp_extract_all(nfc_lower(F.col("title")), F.lit(WORD), F.lit(0)))
    found = snap.where("title IS NOT NULL AND views IS NOT NULL").join(means, "channel_id").select(
        "channel_id", F.when(F.col("_mean") != 0, F.col("views") / F.col("_mean")).alias("_lift"),
        F.explode(words).alias("word"))
    per_channel = found.groupBy("word", "channel_id").agg(
        F.count(F.lit(1)).alias("_videos"), F.sum("_lift").alias("_sum"), F.count("_lift").alias("_n"))
    return per_channel.groupBy("word").agg(
        F.sum("_videos").alias("videos"), F.count(F.lit(1)).alias("channels"),
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias("lift"))


def publish_time_performance(videos: DataFrame, history: DataFrame) -> DataFrame:
    """Per weekday and UTC hour of publishing: videos, and their median score against videos of the same age.

    A score is the mean of a video's ratios to its channel's typical views;
    ``videos`` has ``video_id`` and ``published_at`` as text.
    """
    text = F.col("published_at")
    is_time = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z")
    published = videos.groupBy("video_id").agg(F.min(F.when(is_time, text.try_cast("timestamp"))).alias("at")).where("at IS NOT NULL")
    scores = same_age_performance(history).where("peers >= 2 AND ratio IS NOT NULL") \
        .groupBy("video_id").agg(F.avg("ratio").alias("score"))
    slots = published.join(scores, "video_id").select(
        (F.weekday(tc.utc_date("at")) + 1).cast("int").alias("weekday"),
        F.pmod(F.floor(F.unix_seconds("at") / 3600), F.lit(24)).cast("int").alias("hour"), "score")
    slot = Window.partitionBy("weekday", "hour")
    ranked = slots.withColumn("_rank", F.row_number().over(slot.orderBy("score"))).withColumn("_n", F.count("*").over(slot))
    middle = F.expr("_rank BETWEEN (_n + 1) DIV 2 AND _n DIV 2 + 1")
    return ranked.groupBy("weekday", "hour").agg(
        F.count("*").alias("videos"), F.avg(F.when(middle, F.col("score"))).alias("typical_score"))


def title_change_effect(history: DataFrame, days: int = 7) -> DataFrame:
    """Views a video gained before and after each new title, beside its channel's other videos.

    Videos of a channel that changed together share their start, change and end
    times, so the channel's gains are summed once for all of them, and each
    video's own gains are taken off again.
    """
    # Dealt out by video first, as a scan's own rows hardly repeat and would only fill its memory.
    known = history.dropna(subset=["video_id", "channel_id", "timestamp", "views"]) \
        .select("channel_id", "video_id", F.col("timestamp").alias("at"), "views").repartition("video_id")
    points = known.groupBy("channel_id", "video_id", "at").agg(F.max("views").alias("views"))
    changes = title_changes(history).select("video_id", "timestamp") \
        .join(points.withColumnRenamed("at", "timestamp"), ["video_id", "timestamp"]) \
        .groupBy("video_id", "timestamp").agg(F.max(F.struct("channel_id", "views")).alias("_c")).select(
            "video_id", "timestamp", "_c.channel_id", F.col("_c.views").alias("now"))
    near = F.abs(F.unix_micros("at") - F.unix_micros("timestamp")) <= days * tc.MICROS_PER_DAY
    point = F.struct("at", "views")
    spans = changes.join(points, ["channel_id", "video_id"]).where(near) \
        .groupBy("channel_id", "video_id", "timestamp", "now").agg(F.min(point).alias("s"), F.max(point).alias("e")) \
        .where("s.at < timestamp AND e.at > timestamp").select(
            "channel_id", "video_id", "timestamp", F.col("s.at").alias("start"), F.col("e.at").alias("end"),
            (F.col("now") - F.col("s.views")).alias("gained_before"), (F.col("e.views") - F.col("now")).alias("gained_after"))
    span = ["channel_id", "start", "timestamp", "end"]
    moments = spans.select(*span).distinct().select("*", F.posexplode(F.array("start", "timestamp", "end")).alias("k", "at"))
    views = [F.max(F.when(F.col("k") == k, F.col("views"))).alias(f"v{k}") for k in range(3)]
    channel = (moments.join(points, ["channel_id", "at"]).groupBy(*span, "video_id").agg(*views).dropna()
               .groupBy(*span).agg(F.count("*").alias("_n"), F.sum(F.expr("v1 - v0")).alias("_before"),
                                   F.sum(F.expr("v2 - v1")).alias("_after")))
    peers = F.col("_n") - 1
    others = lambda total, own: F.when(peers > 0, F.col(total) - F.col(own))
    out = spans.join(channel, span).select(
        "video_id", "timestamp", "channel_id", "gained_before", "gained_after", peers.alias("peers"),
        others("_before", "gained_before").alias("peers_before"), others("_after", "gained_after").alias("peers_after"))
    return out.withColumn("effect", F.when(
        F.expr("gained_before > 0 AND peers_before > 0 AND peers_after > 0"),
        (F.col("gained_after") / F.col("gained_before")) / (F.col("peers_after") / F.col("peers_before"))))
