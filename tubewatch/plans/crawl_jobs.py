"""Crawl jobs over ``api_responses`` (and ``watchlist``) under folder ``base``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubewatch.functions import wire
from tubewatch.operators import crawl, performance
from tubewatch.plans.history_reports import SAME_AGE_PERFORMANCE_SQL
from tubewatch.session import run_folder
from tubewatch.sources import responses as rs
from tubewatch.sources import topic as topic_io
from tubewatch.sources.snapshot_csv import write_snapshot_csv
from tubewatch.sources.tables import api_responses, history, path_exists, watchlist


def channel_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl: statistics and uploads playlist of every listed channel."""
    return crawl.channel_stats(api_responses(spark, base))


def uploads_playlist(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl: each watched name's channel and uploads playlist."""
    return crawl.uploads_playlist(api_responses(spark, base), watchlist(spark, base))


def playlist_video_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every listed id on every landed playlist page, in page then item order."""
    return crawl.playlist_video_ids(api_responses(spark, base))


def video_stats(spark: SparkSession, base: str) -> DataFrame:
    """Every returned video detail item as typed statistics."""
    return crawl.video_stats(api_responses(spark, base))


def playlist_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl and playlist: whether the pages form one complete token chain."""
    return crawl.playlist_completeness(api_responses(spark, base))


def id_request_batches(spark: SparkSession, base: str) -> DataFrame:
    """Detail-request work list: batches of 50 listed ids per crawl and playlist."""
    return crawl.id_request_batches(api_responses(spark, base), 50)


def crawl_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl: the snapshot time in whole seconds after the last fetch."""
    return crawl.crawl_stamp(api_responses(spark, base))


def missing_details(spark: SparkSession, base: str) -> DataFrame:
    """Listed ids whose details were never returned in the crawl."""
    return crawl.missing_details(api_responses(spark, base))


def crawl_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl: responses, duplicates, broken bodies, ids and paging completeness."""
    return crawl.crawl_coverage(api_responses(spark, base))


def video_count_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Crawls where a channel's reported video count differs from its listed ids."""
    return crawl.video_count_mismatch(api_responses(spark, base))


def channel_subscriber_history(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's subscriber count over time, with changes."""
    return crawl.channel_subscriber_history(api_responses(spark, base))


def watchlist_matches(spark: SparkSession, base: str) -> DataFrame:
    """Per watchlist name: channels matching exactly and loosely."""
    return crawl.watchlist_matches(api_responses(spark, base), watchlist(spark, base))


def playlist_page_chain(spark: SparkSession, base: str) -> DataFrame:
    """Each landed page's step along its playlist's token chain."""
    return crawl.playlist_page_chain(api_responses(spark, base))


def reported_vs_tracked_views(spark: SparkSession, base: str) -> DataFrame:
    """Channel-reported views per crawl beside the tracked snapshot as of that fetch."""
    return crawl.reported_vs_tracked_views(api_responses(spark, base), history(spark, base))


def publish_time_performance(spark: SparkSession, base: str) -> DataFrame:
    """On which weekday and at which hour published videos do better than others of their age."""
    videos = crawl.video_stats(api_responses(spark, base))
    return performance.publish_time_performance(videos, history(spark, base))


def build_snapshots(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Rebuild snapshots from responses and land them under ``out``.

    Writes ``out/responses`` (decoded once for all that follows), ``out/rows``
    (the snapshot rows, computed once), ``out/snapshots`` (CSV per crawl and
    channel, from those rows), ``out/quarantine`` (responses whose body is not
    valid JSON) and ``out/incomplete`` (crawls of watched channels whose
    playlist pages did not chain); returns the rows.
    """
    api, wl = rs.decode_into(api_responses(spark, base), f"{out}/responses"), watchlist(spark, base)
    crawl.crawl_snapshots(api, wl).write.parquet(f"{out}/rows")
    snapshots = spark.read.parquet(f"{out}/rows")
    rs.bad_bodies(api).write.parquet(f"{out}/quarantine")
    crawl.incomplete_chains(api, wl).write.parquet(f"{out}/incomplete")
    write_snapshot_csv(snapshots, f"{out}/snapshots")
    return snapshots


def crawl_to_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Turn landed responses into per-channel snapshots and write them as CSV files."""
    snaps = build_snapshots(spark, base, run_folder(spark, "snapshots"))
    return snaps.select("crawl_id", "channel_id", "video_id", "index", "title", "published_date",
                        "views", "likes", "comments", "crawl_ms")


def snapshot_messages(snapshots: DataFrame) -> DataFrame:
    """One nine-field wire line per snapshot row, ordered by index within each crawl."""
    value = wire.encode_line(F.col("index"), F.col("title"), F.col("published_date"), F.col("views"),
                             F.col("likes"), F.col("comments"), F.col("crawl_ms"),
                             F.col("video_id"), F.col("channel_id"))
    return snapshots.select("crawl_id", "channel_id", "index", value.alias("value"))


def publish_snapshots(spark: SparkSession, api: DataFrame, names: DataFrame, topic: topic_io.Topic,
                      topic_partitions: int | None = None) -> DataFrame:
    """Encode each crawl's snapshots and send them, in index order, as keyless messages.

    The messages are first written to an outbox folder, so what is sent and
    what is returned are the same rows, computed once.  Given the Kafka
    topic's partition count, each snapshot goes to a single partition.
    """
    out = run_folder(spark, "outbox")
    outbox = f"{out}/messages"
    if not rs.is_decoded(api):
        api = rs.decode_into(api, f"{out}/responses")
    snapshot_messages(crawl.crawl_snapshots(api, names)).write.parquet(outbox)
    msgs = spark.read.parquet(outbox)
    ordered = msgs.repartition("crawl_id", "channel_id").sortWithinPartitions("crawl_id", "channel_id", "index")
    topic_io.publish(ordered, topic, group_by=["crawl_id", "channel_id"], partitions=topic_partitions)
    return msgs.select("crawl_id", "index", "value")


def publish_crawl_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Publish rebuilt snapshots to a file-backed topic; returns the messages sent."""
    return publish_snapshots(spark, api_responses(spark, base), watchlist(spark, base),
                             topic_io.Topic.files(run_folder(spark, "topic")))


def publish_new_crawls(spark: SparkSession, api: DataFrame, names: DataFrame, topic: topic_io.Topic, record: str,
                       topic_partitions: int | None = None) -> DataFrame | None:
    """Publish the snapshots of crawls that no earlier run published; returns the messages, if any.

    ``record`` is a folder that keeps the ids of published crawls.  A crawl is
    recorded once its messages are sent, so a run that fails in between sends
    it again and loses nothing.  Its responses must all have landed.
    """
    crawls = api.select("crawl_id").distinct()
    if path_exists(spark, record):
        crawls = crawls.join(spark.read.schema("crawl_id BIGINT").parquet(record), "crawl_id", "left_anti")
    found = f"{run_folder(spark, 'new-crawls')}/ids"
    crawls.write.parquet(found)
    new = spark.read.schema("crawl_id BIGINT").parquet(found)
    if new.isEmpty():
        return None
    sent = publish_snapshots(spark, api.join(new, "crawl_id", "left_semi"), names, topic, topic_partitions)
    new.write.mode("append").parquet(record)
    return sent


# ---------------------------------------------------------------------------
# Reference statements for DuckDB over the same tables (JSON via json_valid /
# json_extract); calendar rules are UTC whatever the session time zone.

_ITEMS = """
WITH r AS (SELECT DISTINCT * FROM api_responses WHERE endpoint = '{endpoint}'),
v AS (SELECT *, CAST(json_extract(body, '$.items') AS JSON[]) AS items FROM r WHERE json_valid(body)),
e AS (SELECT crawl_id, playlist_id, request_no, fetched_at, body, unnest(items) AS item,
             unnest(generate_series(0, len(items) - 1)) AS pos FROM v)
"""

_DIGITS = "CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"

CRAWL_STAMP_SQL = """
SELECT crawl_id, max(fetched_at) AS last_fetched_at,
       (epoch_us(max(fetched_at)) // 1000000) * 1000 AS crawl_ms,
       to_timestamp(epoch_us(max(fetched_at)) // 1000000) AS crawl_time
FROM api_responses GROUP BY crawl_id
"""

VIDEO_STATS_SQL = _ITEMS.format(endpoint="videos") + """
SELECT crawl_id, request_no, pos::INT AS pos, item->>'$.id' AS video_id,
       item->>'$.snippet.title' AS title, item->>'$.snippet.publishedAt' AS published_at,
       CASE WHEN regexp_full_match(substr(item->>'$.snippet.publishedAt', 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(substr(item->>'$.snippet.publishedAt', 1, 10) AS DATE) END AS published_date,
       """ + _DIGITS.format(x="item->>'$.statistics.viewCount'") + """ AS views,
       """ + _DIGITS.format(x="item->>'$.statistics.likeCount'") + """ AS likes,
       """ + _DIGITS.format(x="item->>'$.statistics.commentCount'") + """ AS comments
FROM e
"""

CHANNEL_STATS_SQL = _ITEMS.format(endpoint="channels") + """
, f AS (SELECT *, row_number() OVER (PARTITION BY crawl_id, item->>'$.id'
                                     ORDER BY request_no, pos, fetched_at, item::VARCHAR) AS q FROM e)
SELECT crawl_id, item->>'$.id' AS channel_id, item->>'$.snippet.title' AS channel_name,
       """ + _DIGITS.format(x="item->>'$.statistics.subscriberCount'") + """ AS subscribers,
       """ + _DIGITS.format(x="item->>'$.statistics.viewCount'") + """ AS views,
       """ + _DIGITS.format(x="item->>'$.statistics.videoCount'") + """ AS video_count,
       item->>'$.contentDetails.relatedPlaylists.uploads' AS uploads_playlist, fetched_at
FROM f WHERE q = 1
"""

PLAYLIST_VIDEO_IDS_SQL = _ITEMS.format(endpoint="playlistItems") + """
SELECT crawl_id, playlist_id,
       (row_number() OVER (PARTITION BY crawl_id, playlist_id ORDER BY request_no, fetched_at, body, pos) - 1)::INT
         AS position,
       item->>'$.contentDetails.videoId' AS video_id
FROM e
"""

ID_REQUEST_BATCHES_SQL = """
WITH p AS (""" + PLAYLIST_VIDEO_IDS_SQL + """)
SELECT crawl_id, playlist_id, (position // 50)::INT AS batch_no,
       string_agg(coalesce(video_id, ''), ',' ORDER BY position) AS ids_csv, count(*)::INT AS n_ids
FROM p GROUP BY 1, 2, 3
"""

MISSING_DETAILS_SQL = """
WITH p AS (""" + PLAYLIST_VIDEO_IDS_SQL + """),
ret AS (SELECT DISTINCT crawl_id, video_id FROM (""" + VIDEO_STATS_SQL + """))
SELECT crawl_id, playlist_id, video_id, min(position) AS first_position FROM p
WHERE NOT EXISTS (SELECT 1 FROM ret WHERE ret.crawl_id = p.crawl_id AND ret.video_id = p.video_id)
GROUP BY 1, 2, 3
"""

UPLOADS_PLAYLIST_SQL = _ITEMS.format(endpoint="channels") + """
, n AS (SELECT DISTINCT channel_name FROM watchlist WHERE active),
m AS (SELECT e.crawl_id, n.channel_name, e.item->>'$.id' AS channel_id,
             e.item->>'$.contentDetails.relatedPlaylists.uploads' AS playlist_id, e.request_no, e.pos
      FROM e JOIN n ON e.item->>'$.snippet.title' = n.channel_name),
q AS (SELECT *, row_number() OVER (PARTITION BY crawl_id, channel_name
                                   ORDER BY request_no, pos, channel_id, playlist_id) AS k FROM m)
SELECT crawl_id, channel_name, channel_id, playlist_id FROM q WHERE k = 1
"""

CHANNEL_SUBSCRIBER_HISTORY_SQL = """
WITH cs AS (""" + CHANNEL_STATS_SQL + """),
o AS (SELECT channel_id, crawl_id, fetched_at, subscribers FROM cs WHERE subscribers IS NOT NULL)
SELECT *, subscribers - lag(subscribers) OVER (PARTITION BY channel_id ORDER BY fetched_at, crawl_id) AS delta
FROM o
"""

VIDEO_COUNT_MISMATCH_SQL = """
WITH cs AS (""" + CHANNEL_STATS_SQL + """),
ids AS (SELECT crawl_id, playlist_id, count(DISTINCT video_id) AS listed
        FROM (""" + PLAYLIST_VIDEO_IDS_SQL + """) GROUP BY 1, 2),
pl AS (SELECT DISTINCT crawl_id, playlist_id FROM api_responses
       WHERE endpoint = 'playlistItems' AND json_valid(body))
SELECT cs.crawl_id, cs.channel_id, cs.video_count AS reported, coalesce(ids.listed, 0) AS listed
FROM cs JOIN pl ON pl.crawl_id = cs.crawl_id AND pl.playlist_id = cs.uploads_playlist
LEFT JOIN ids ON ids.crawl_id = cs.crawl_id AND ids.playlist_id = cs.uploads_playlist
WHERE cs.video_count IS NULL OR cs.video_count <> coalesce(ids.listed, 0)
"""

PLAYLIST_COMPLETENESS_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_responses WHERE endpoint = 'playlistItems'),
p AS (SELECT crawl_id, playlist_id, request_no, count(DISTINCT body) AS bodies, min(page_token) AS page_token,
             max(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.nextPageToken') END) AS nxt,
             bool_and(json_valid(body)) AS valid
      FROM r GROUP BY 1, 2, 3),
c AS (SELECT *, row_number() OVER w AS rn, lag(nxt) OVER w AS prev_next, lead(request_no) OVER w AS next_req
      FROM p WINDOW w AS (PARTITION BY crawl_id, playlist_id ORDER BY request_no))
SELECT crawl_id, playlist_id, count(*)::INT AS pages,
       bool_and(valid AND bodies = 1
                AND CASE WHEN rn = 1 THEN page_token IS NULL ELSE coalesce(page_token = prev_next, false) END
                AND CASE WHEN next_req IS NULL THEN nxt IS NULL ELSE true END) AS complete
FROM c GROUP BY 1, 2
"""

CRAWL_TO_SNAPSHOTS_SQL = """
WITH up AS (""" + UPLOADS_PLAYLIST_SQL + """),
pc AS (""" + PLAYLIST_COMPLETENESS_SQL + """),
ids AS (""" + PLAYLIST_VIDEO_IDS_SQL + """),
vs AS (""" + VIDEO_STATS_SQL + """),
st AS (""" + CRAWL_STAMP_SQL + """),
tracked AS (SELECT DISTINCT up.crawl_id, up.channel_id, up.playlist_id FROM up
            JOIN pc ON pc.crawl_id = up.crawl_id AND pc.playlist_id = up.playlist_id WHERE pc.complete),
listed AS (SELECT DISTINCT t.crawl_id, t.channel_id, i.video_id FROM tracked t
           JOIN ids i ON i.crawl_id = t.crawl_id AND i.playlist_id = t.playlist_id),
det AS (SELECT * FROM (SELECT *, row_number() OVER (
          PARTITION BY crawl_id, video_id
          ORDER BY request_no, pos, title NULLS FIRST, published_date NULLS FIRST, views NULLS FIRST,
                   likes NULLS FIRST, comments NULLS FIRST) AS q FROM vs) WHERE q = 1),
j AS (SELECT l.crawl_id, l.channel_id, l.video_id, d.request_no, d.pos, d.title, d.published_date,
             d.views, d.likes, d.comments
      FROM listed l JOIN det d ON d.crawl_id = l.crawl_id AND d.video_id = l.video_id)
SELECT j.crawl_id, j.channel_id, j.video_id,
       (row_number() OVER (PARTITION BY j.crawl_id, j.channel_id ORDER BY j.request_no, j.pos) - 1)::INT AS index,
       j.title, j.published_date, j.views, j.likes, j.comments, st.crawl_ms
FROM j JOIN st USING (crawl_id)
"""

CRAWL_COVERAGE_SQL = """
WITH raw AS (SELECT crawl_id, count(*) AS responses FROM api_responses GROUP BY 1),
d AS (SELECT DISTINCT * FROM api_responses),
dc AS (SELECT crawl_id, count(*) AS n_distinct, count(*) FILTER (WHERE NOT json_valid(body)) AS bad
       FROM d GROUP BY 1),
ids AS (""" + PLAYLIST_VIDEO_IDS_SQL + """),
li AS (SELECT crawl_id, count(*) AS listed_ids, count(DISTINCT video_id) AS distinct_listed FROM ids GROUP BY 1),
ret AS (SELECT DISTINCT crawl_id, video_id FROM (""" + VIDEO_STATS_SQL + """)),
rt AS (SELECT r.crawl_id, count(*) AS returned FROM ret r
       WHERE EXISTS (SELECT 1 FROM ids i WHERE i.crawl_id = r.crawl_id AND i.video_id = r.video_id)
       GROUP BY 1),
pc AS (""" + PLAYLIST_COMPLETENESS_SQL + """),
cp AS (SELECT crawl_id, bool_and(complete) AS complete FROM pc GROUP BY 1)
SELECT raw.crawl_id, raw.responses, raw.responses - dc.n_distinct AS duplicate_rows,
       coalesce(dc.bad, 0) AS bad_bodies, coalesce(li.listed_ids, 0) AS listed_ids,
       coalesce(li.distinct_listed, 0) AS distinct_listed, coalesce(rt.returned, 0) AS returned, cp.complete
FROM raw LEFT JOIN dc USING (crawl_id) LEFT JOIN li USING (crawl_id) LEFT JOIN rt USING (crawl_id)
LEFT JOIN cp USING (crawl_id)
"""

# One value as a wire field in DuckDB: empty for NULL, quoted only when needed.
WIRE_FIELD_SQL = ("CASE WHEN {x} IS NULL THEN '' WHEN regexp_matches(CAST({x} AS VARCHAR), '[\",\\r\\n]') "
               "THEN '\"' || replace(CAST({x} AS VARCHAR), '\"', '\"\"') || '\"' ELSE CAST({x} AS VARCHAR) END")

PUBLISH_CRAWL_SNAPSHOTS_SQL = """
WITH s AS (""" + CRAWL_TO_SNAPSHOTS_SQL + """)
SELECT crawl_id, index, concat_ws(',', """ + ", ".join(
    WIRE_FIELD_SQL.format(x=c) for c in ("index", "title", "published_date", "views", "likes", "comments",
                                      "crawl_ms", "video_id", "channel_id")) + """) AS value
FROM s
"""

WATCHLIST_MATCHES_SQL = _ITEMS.format(endpoint="channels") + """
, ch AS (SELECT DISTINCT item->>'$.id' AS id, item->>'$.snippet.title' AS title FROM e),
n AS (SELECT channel_name, coalesce(bool_or(active), false) AS active FROM watchlist GROUP BY 1)
SELECT n.channel_name, n.active,
       (SELECT count(DISTINCT id) FROM ch WHERE ch.title = n.channel_name) AS exact_matches,
       (SELECT count(DISTINCT id) FROM ch
        WHERE lower(nfc_normalize(regexp_replace(ch.title, '^\\s+|\\s+$', '', 'g')))
            = lower(nfc_normalize(regexp_replace(n.channel_name, '^\\s+|\\s+$', '', 'g')))) AS loose_matches
FROM n
"""

REPORTED_VS_TRACKED_VIEWS_SQL = """
WITH cs AS (""" + CHANNEL_STATS_SQL + """),
obs AS (SELECT channel_id, crawl_id, fetched_at, views AS reported_views FROM cs WHERE views IS NOT NULL),
snaps AS (SELECT channel_id, timestamp AS snapshot_time, sum(views)::BIGINT AS tracked_views
          FROM (SELECT DISTINCT * FROM video_history WHERE channel_id IS NOT NULL AND timestamp IS NOT NULL)
          GROUP BY 1, 2)
SELECT o.channel_id, o.crawl_id, o.fetched_at, o.reported_views, s.snapshot_time, s.tracked_views,
       CASE WHEN o.reported_views > 0 THEN s.tracked_views::DOUBLE / o.reported_views END AS tracked_share
FROM obs o ASOF LEFT JOIN snaps s ON o.channel_id = s.channel_id AND o.fetched_at >= s.snapshot_time
"""

PUBLISH_TIME_PERFORMANCE_SQL = r"""
WITH v AS (""" + VIDEO_STATS_SQL + r"""),
d AS (SELECT video_id, min(CASE WHEN regexp_full_match(published_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                               THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') END) AS tm FROM v GROUP BY 1),
a AS (""" + SAME_AGE_PERFORMANCE_SQL + """),
s AS (SELECT video_id, avg(ratio) AS score FROM a WHERE peers >= 2 AND ratio IS NOT NULL GROUP BY 1)
SELECT isodow(tm)::INT AS weekday, hour(tm)::INT AS hour, count(*) AS videos, median(score) AS typical_score
FROM d JOIN s USING (video_id) WHERE tm IS NOT NULL GROUP BY 1, 2
"""
