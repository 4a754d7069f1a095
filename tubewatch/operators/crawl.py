"""Crawl jobs over landed API responses.

A crawl lists channels, pages through a channel's uploads playlist and fetches
video details in batches.  Here each step is a DataFrame: channel items,
playlist pages, listed ids and detail items, joined on ``crawl_id``.  Request
order is data (``request_no`` and the item position), never row order.
"""

from __future__ import annotations

import sys
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubewatch.functions import timecols as tc
from tubewatch.functions.shipping import ship_by_value
from tubewatch.functions.text import loose_name
from tubewatch.functions.wire import digits_to_long
from tubewatch.sources import responses as rs

ship_by_value(sys.modules[__name__])

DETAIL_BATCH = 50


def first_channel_items(api: DataFrame) -> DataFrame:
    """Per crawl and channel id, the first channels item by request_no then position."""
    it = rs.items(api, "channels")
    first = it.groupBy("crawl_id", F.col("item.id").alias("channel_id")).agg(
        F.min(F.struct("request_no", "pos", "fetched_at", "item")).alias("_f"))
    return first.select(
        "crawl_id", "channel_id",
        F.col("_f.item.snippet.title").alias("channel_name"),
        digits_to_long(F.col("_f.item.statistics.subscriberCount")).alias("subscribers"),
        digits_to_long(F.col("_f.item.statistics.viewCount")).alias("views"),
        digits_to_long(F.col("_f.item.statistics.videoCount")).alias("video_count"),
        F.col("_f.item.contentDetails.relatedPlaylists.uploads").alias("uploads_playlist"),
        F.col("_f.fetched_at").alias("fetched_at"),
        F.col("_f.request_no").alias("request_no"))


def channel_stats(api: DataFrame) -> DataFrame:
    """Per crawl: statistics and uploads playlist of every listed channel."""
    return first_channel_items(api).drop("request_no")


def active_names(watchlist: DataFrame) -> DataFrame:
    """Distinct channel names with at least one active watchlist row."""
    return watchlist.where(F.col("active")).select("channel_name").distinct()


def uploads_playlist(api: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per crawl and watched name: the first exactly matching channel and its playlist."""
    names = active_names(watchlist)
    it = rs.items(api, "channels")
    matches = it.join(names, F.col("item.snippet.title") == F.col("channel_name"))
    first = matches.groupBy("crawl_id", "channel_name").agg(
        F.min(F.struct("request_no", "pos", F.col("item.id").alias("channel_id"),
                       F.col("item.contentDetails.relatedPlaylists.uploads").alias("playlist_id")))
        .alias("_f"))
    return first.select("crawl_id", "channel_name", F.col("_f.channel_id").alias("channel_id"),
                        F.col("_f.playlist_id").alias("playlist_id"))


def playlist_pages(api: DataFrame) -> DataFrame:
    """Distinct valid playlist pages with their item count and the offset of their first item.

    The offset is a running sum of item counts over the playlist's earlier
    pages: a window over pages (a few per playlist), not over items.
    """
    pages = rs.decoded(api, "playlistItems").select(
        "crawl_id", "playlist_id", "request_no", "fetched_at", "body",
        F.col("b.items").alias("items"), F.col("b.nextPageToken").alias("next_token"))
    w = Window.partitionBy("crawl_id", "playlist_id").orderBy("request_no", "fetched_at", "body") \
        .rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.size("items"), F.lit(0))
    return pages.withColumn("_n", F.when(n < 0, 0).otherwise(n)) \
        .withColumn("offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))


def playlist_video_ids(api: DataFrame) -> DataFrame:
    """Every id on every landed playlist page, numbered in page then item order."""
    pages = playlist_pages(api)
    return pages.select("crawl_id", "playlist_id", "offset",
                        F.posexplode("items").alias("pos", "item")) \
        .select("crawl_id", "playlist_id", (F.col("offset") + F.col("pos")).cast("int").alias("position"),
                F.col("item.contentDetails.videoId").alias("video_id"))


def iso_date_prefix(s) -> F.Column:
    """First ten characters as a yyyy-mm-dd date (no time-zone shift), else NULL."""
    head = F.substring(s, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def video_stats(api: DataFrame) -> DataFrame:
    """Every returned video detail item as typed statistics."""
    it = rs.items(api, "videos")
    return it.select(
        "crawl_id", "request_no", F.col("pos").cast("int").alias("pos"),
        F.col("item.id").alias("video_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.publishedAt").alias("published_at"),
        iso_date_prefix(F.col("item.snippet.publishedAt")).alias("published_date"),
        digits_to_long(F.col("item.statistics.viewCount")).alias("views"),
        digits_to_long(F.col("item.statistics.likeCount")).alias("likes"),
        digits_to_long(F.col("item.statistics.commentCount")).alias("comments"))


def response_items(api: DataFrame) -> DataFrame:
    """Every item of every valid response, whatever its endpoint, with its id, title and views.

    Playlist items have neither title nor views.  An id listed twice gives two rows.
    """
    title, views = F.col("item.snippet.title"), digits_to_long(F.col("item.statistics.viewCount"))
    none = F.lit(None)
    kinds = {"channels": (F.col("item.id"), title, views),
             "playlistItems": (F.col("item.contentDetails.videoId"), none.cast("string"), none.cast("long")),
             "videos": (F.col("item.id"), title, views)}
    return reduce(DataFrame.unionByName, [
        rs.items(api, endpoint).select(
            "crawl_id", F.lit(endpoint).alias("endpoint"), "playlist_id", "request_no", "fetched_at", "pos",
            item_id.alias("item_id"), name.alias("title"), count.alias("views"))
        for endpoint, (item_id, name, count) in kinds.items()])


def playlist_completeness(api: DataFrame) -> DataFrame:
    """Per crawl and playlist: whether the landed pages form one complete token chain."""
    pages = rs.playlist_responses(api)
    per_request = pages.groupBy("crawl_id", "playlist_id", "request_no").agg(
        F.count_distinct("body").alias("_bodies"),
        F.min("page_token").alias("page_token"),
        F.max("next_token").alias("_next"),
        F.bool_and("valid").alias("_valid"))
    w = Window.partitionBy("crawl_id", "playlist_id").orderBy("request_no")
    prev_next = F.lag("_next").over(w)
    is_first = F.row_number().over(w) == 1
    is_last = F.lead("request_no").over(w).isNull()
    chained = F.when(is_first, F.col("page_token").isNull()) \
        .otherwise(F.coalesce(F.col("page_token") == prev_next, F.lit(False)))
    checks = per_request.select(
        "crawl_id", "playlist_id", "request_no",
        (chained & F.col("_valid") & (F.col("_bodies") == 1)
         & F.when(is_last, F.col("_next").isNull()).otherwise(F.lit(True))).alias("_ok"))
    return checks.groupBy("crawl_id", "playlist_id").agg(
        F.count(F.lit(1)).cast("int").alias("pages"), F.bool_and("_ok").alias("complete"))


def id_request_batches(api: DataFrame, size: int = DETAIL_BATCH) -> DataFrame:
    """Consecutive batches of ``size`` listed ids per crawl and playlist, comma-joined."""
    ids = playlist_video_ids(api).withColumn("batch_no", F.floor(F.col("position") / size).cast("int"))
    batches = ids.groupBy("crawl_id", "playlist_id", "batch_no").agg(
        F.sort_array(F.collect_list(F.struct("position", "video_id"))).alias("_ids"))
    return batches.select("crawl_id", "playlist_id", "batch_no",
                          F.array_join(F.transform("_ids", lambda x: x["video_id"]), ",", "").alias("ids_csv"),
                          F.size("_ids").cast("int").alias("n_ids"))


def crawl_stamp(api: DataFrame) -> DataFrame:
    """Per crawl: the snapshot time, the whole second of its last fetch."""
    last = api.groupBy("crawl_id").agg(F.max("fetched_at").alias("last_fetched_at"))
    ms = tc.whole_second_ms("last_fetched_at")
    return last.select("crawl_id", "last_fetched_at", ms.alias("crawl_ms"),
                       F.timestamp_millis(ms).alias("crawl_time"))


def returned_ids(api: DataFrame) -> DataFrame:
    """Distinct (crawl_id, video_id) of returned detail items."""
    return rs.items(api, "videos").select("crawl_id", F.col("item.id").alias("video_id")).distinct()


def missing_details(api: DataFrame) -> DataFrame:
    """Listed ids whose details the crawl never returned, with first position."""
    listed = playlist_video_ids(api).groupBy("crawl_id", "playlist_id", "video_id") \
        .agg(F.min("position").alias("first_position"))
    return listed.join(returned_ids(api), ["crawl_id", "video_id"], "left_anti") \
        .select("crawl_id", "playlist_id", "video_id", "first_position")


def crawl_coverage(api: DataFrame) -> DataFrame:
    """Per crawl: responses, duplicates, broken bodies, ids listed and returned, paging."""
    raw = api.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("responses"))
    distinct = rs.distinct_responses(api).groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(~F.col("valid"), 1).otherwise(0)).cast("long").alias("bad_bodies"))
    ids = playlist_video_ids(api)
    listed = ids.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("listed_ids"),
                                         F.count_distinct("video_id").alias("distinct_listed"))
    listed_distinct = ids.select("crawl_id", "video_id").distinct()
    returned = returned_ids(api).join(listed_distinct, ["crawl_id", "video_id"], "left_semi") \
        .groupBy("crawl_id").agg(F.count(F.lit(1)).alias("returned"))
    complete = playlist_completeness(api).groupBy("crawl_id").agg(F.bool_and("complete").alias("complete"))
    out = raw.join(distinct, "crawl_id", "left").join(listed, "crawl_id", "left") \
        .join(returned, "crawl_id", "left").join(complete, "crawl_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "crawl_id", "responses", (F.col("responses") - F.col("_distinct")).alias("duplicate_rows"),
        F.coalesce("bad_bodies", zero).alias("bad_bodies"),
        F.coalesce("listed_ids", zero).alias("listed_ids"),
        F.coalesce("distinct_listed", zero).alias("distinct_listed"),
        F.coalesce("returned", zero).alias("returned"), "complete")


def video_count_mismatch(api: DataFrame) -> DataFrame:
    """Crawls where a channel's reported video count differs from its listed distinct ids."""
    ch = first_channel_items(api).select("crawl_id", "channel_id", F.col("video_count").alias("reported"),
                                         F.col("uploads_playlist").alias("playlist_id"))
    pages = playlist_pages(api)
    listed = pages.select("crawl_id", "playlist_id", F.explode_outer("items").alias("item")) \
        .groupBy("crawl_id", "playlist_id") \
        .agg(F.count_distinct(F.col("item.contentDetails.videoId")).alias("listed"))
    joined = ch.join(listed, ["crawl_id", "playlist_id"])
    return joined.where(F.col("reported").isNull() | (F.col("reported") != F.col("listed"))) \
        .select("crawl_id", "channel_id", "reported", "listed")


def channel_subscriber_history(api: DataFrame) -> DataFrame:
    """Each channel's subscriber count per crawl, with the change since the previous one."""
    obs = first_channel_items(api).where(F.col("subscribers").isNotNull()) \
        .select("channel_id", "crawl_id", "fetched_at", "subscribers")
    w = Window.partitionBy("channel_id").orderBy("fetched_at", "crawl_id")
    return obs.withColumn("delta", F.col("subscribers") - F.lag("subscribers").over(w))


def watchlist_matches(api: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watchlist name: distinct channels matching exactly and loosely, over all crawls."""
    names = watchlist.groupBy("channel_name").agg(
        F.coalesce(F.bool_or("active"), F.lit(False)).alias("active"))
    names = names.withColumn("_loose", loose_name(F.col("channel_name")))
    channels = rs.items(api, "channels").select(F.col("item.id").alias("id"),
                                                F.col("item.snippet.title").alias("title")).distinct()
    channels = channels.withColumn("_loose", loose_name(F.col("title")))
    exact = channels.join(names.select("channel_name"), F.col("title") == F.col("channel_name")) \
        .groupBy("channel_name").agg(F.count_distinct("id").alias("exact_matches"))
    loose = channels.join(names.select("channel_name", F.col("_loose").alias("_n")),
                          F.col("_loose") == F.col("_n")) \
        .groupBy("channel_name").agg(F.count_distinct("id").alias("loose_matches"))
    zero = F.lit(0).cast("long")
    return names.join(exact, "channel_name", "left").join(loose, "channel_name", "left").select(
        "channel_name", "active", F.coalesce("exact_matches", zero).alias("exact_matches"),
        F.coalesce("loose_matches", zero).alias("loose_matches"))


_CHAIN_SCHEMA = "crawl_id BIGINT, playlist_id STRING, request_no INT, chain_step INT"


def _missing(value) -> bool:
    return value is None or (isinstance(value, float) and pd.isna(value))


def _walk_pages(pdf: pd.DataFrame) -> pd.DataFrame:
    """Follow page tokens from the first page of one playlist in one crawl."""
    pdf = pdf.sort_values(["request_no", "body"], kind="stable").reset_index(drop=True)
    steps: list[int | None] = [None] * len(pdf)
    by_token: dict[str, list[int]] = {}
    for i, tok in enumerate(pdf["page_token"]):
        if not _missing(tok):
            by_token.setdefault(tok, []).append(i)
    current = next((i for i, tok in enumerate(pdf["page_token"]) if _missing(tok)), None)
    step = 0
    while current is not None:
        steps[current] = step
        nxt = pdf.at[current, "next_token"]
        if not pdf.at[current, "valid"] or _missing(nxt):
            break
        current = next((j for j in by_token.get(nxt, []) if steps[j] is None), None)
        step += 1
    return pd.DataFrame({"crawl_id": pdf["crawl_id"], "playlist_id": pdf["playlist_id"],
                         "request_no": pdf["request_no"],
                         "chain_step": pd.array(steps, dtype="Int32")})


def playlist_page_chain(api: DataFrame) -> DataFrame:
    """Each landed page's step along its playlist's token chain (NULL if unreached).

    The walk is sequential within one playlist of one crawl, a group of a few
    pages, so it runs per group in pandas while Spark spreads the groups.
    """
    pages = rs.playlist_responses(api).groupBy("crawl_id", "playlist_id", "request_no", "body").agg(
        F.min("page_token").alias("page_token"), F.bool_and("valid").alias("valid"),
        F.max("next_token").alias("next_token"))
    return pages.groupBy("crawl_id", "playlist_id").applyInPandas(_walk_pages, _CHAIN_SCHEMA)


def crawl_snapshots(api: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The snapshot of each watched channel in each crawl, rebuilt from responses.

    Name -> first matching channel -> its uploads playlist (only when the
    pages chain completely) -> distinct listed ids -> first returned detail
    item per id -> gapless index in detail order, stamped with the crawl time.
    """
    resolved = uploads_playlist(api, watchlist).select("crawl_id", "channel_id", "playlist_id").distinct()
    complete = playlist_completeness(api).where(F.col("complete")).select("crawl_id", "playlist_id")
    tracked = resolved.join(complete, ["crawl_id", "playlist_id"], "left_semi")
    listed = playlist_video_ids(api).join(tracked, ["crawl_id", "playlist_id"]) \
        .select("crawl_id", "channel_id", "video_id").distinct()
    # Joined before they are grouped, so that other channels' details are never sorted.
    joined = video_stats(api).join(listed, ["crawl_id", "video_id"]).groupBy("crawl_id", "video_id", "channel_id").agg(
        F.min(F.struct("request_no", "pos", "title", "published_date", "views", "likes", "comments"))
        .alias("_d"))
    w = Window.partitionBy("crawl_id", "channel_id").orderBy("_d.request_no", "_d.pos", "video_id")
    stamp = crawl_stamp(api).select("crawl_id", "crawl_ms")
    return joined.join(stamp, "crawl_id").select(
        "crawl_id", "channel_id", "video_id",
        (F.row_number().over(w) - 1).cast("int").alias("index"),
        F.col("_d.title").alias("title"), F.col("_d.published_date").alias("published_date"),
        F.col("_d.views").alias("views"), F.col("_d.likes").alias("likes"),
        F.col("_d.comments").alias("comments"), "crawl_ms")


def incomplete_chains(api: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Crawls of watched channels whose uploads playlist did not chain completely."""
    resolved = uploads_playlist(api, watchlist)
    chains = playlist_completeness(api)
    return resolved.join(chains, ["crawl_id", "playlist_id"], "left") \
        .where(~F.coalesce(F.col("complete"), F.lit(False))) \
        .select("crawl_id", "channel_name", "channel_id", "playlist_id", "pages")


def reported_vs_tracked_views(api: DataFrame, history: DataFrame) -> DataFrame:
    """Channel-reported view totals next to the tracked snapshot they correspond to.

    An as-of join: each channels observation (first item per crawl and
    channel, with digit viewCount) is paired with the channel's newest
    snapshot whose time is at or before the response's fetch time.  Both
    sides are unioned per channel and a window carries the last snapshot
    forward, a group bounded by the channel's crawls; no range join or cross
    product is formed.
    """
    obs = first_channel_items(api).where(F.col("views").isNotNull()).select(
        "channel_id", "crawl_id", F.col("fetched_at").alias("_t"), F.col("views").alias("reported_views"),
        F.lit(1).alias("_kind"), F.lit(None).cast("timestamp").alias("_snap_time"),
        F.lit(None).cast("long").alias("_snap_views"))
    snaps = history.where(F.col("channel_id").isNotNull() & F.col("timestamp").isNotNull()).dropDuplicates() \
        .groupBy("channel_id", "timestamp").agg(F.sum("views").alias("_views"))
    snaps = snaps.select("channel_id", F.lit(None).cast("long").alias("crawl_id"), F.col("timestamp").alias("_t"),
                         F.lit(None).cast("long").alias("reported_views"), F.lit(0).alias("_kind"),
                         F.col("timestamp").alias("_snap_time"), F.col("_views").alias("_snap_views"))
    # Snapshots sort before observations at the same instant ("at or before").
    w = Window.partitionBy("channel_id").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    snapshot = F.when(F.col("_kind") == 0, F.struct("_snap_time", "_snap_views"))
    carried = obs.unionByName(snaps).select("*", F.last(snapshot, ignorenulls=True).over(w).alias("_asof"))
    ratio = F.when(F.col("reported_views") > 0,
                   F.col("_asof._snap_views").cast("double") / F.col("reported_views").cast("double"))
    return carried.where(F.col("_kind") == 1).select(
        "channel_id", "crawl_id", F.col("_t").alias("fetched_at"), "reported_views",
        F.col("_asof._snap_time").alias("snapshot_time"), F.col("_asof._snap_views").alias("tracked_views"),
        ratio.alias("tracked_share"))
