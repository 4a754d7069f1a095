"""History reports: jobs of ``(spark, base)`` over ``{base}/video_history.parquet``.

Each job has, where its result can be stated exactly in SQL, a reference
statement for DuckDB over the same tables (``*_SQL``); the test suite runs
both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubewatch.operators import channels, forecast, performance, quality, search, snapshots, timeline
from tubewatch.sources.tables import history, read_table

DEFAULT_SEARCH_TERM = "tập"


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's newest crawl: removed videos drop out, repeats collapse."""
    return snapshots.newest_snapshot(history(spark, base))


def channel_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per channel from its newest snapshot: videos, totals, mean views, engagement."""
    return snapshots.channel_summary(history(spark, base))


def top_videos(spark: SparkSession, base: str) -> DataFrame:
    """The ten most viewed videos of each channel's newest snapshot."""
    return snapshots.top_videos(history(spark, base), "views", 10)


def channel_views_ranking(spark: SparkSession, base: str) -> DataFrame:
    """All channels ranked by the total views of their newest snapshot."""
    return snapshots.channel_views_ranking(history(spark, base))


def video_share_of_channel(spark: SparkSession, base: str) -> DataFrame:
    """Each video's share of its channel's views in the newest snapshot."""
    return snapshots.video_share_of_channel(history(spark, base))


def views_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, p90 and p99 of views per channel's newest snapshot."""
    return snapshots.views_percentiles(history(spark, base))


def views_rank_per_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Rank of every video by views within each crawl of its channel."""
    return snapshots.views_rank_per_snapshot(history(spark, base))


def video_growth(spark: SparkSession, base: str) -> DataFrame:
    """Counter changes between each video's consecutive crawls."""
    return timeline.video_growth(history(spark, base))


def counter_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Counters that dropped between consecutive crawls of a video."""
    return timeline.counter_regressions(history(spark, base))


def title_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every crawl where a video's title changed."""
    return timeline.title_changes(history(spark, base))


def index_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Every crawl where a video's playlist position changed."""
    return timeline.index_shifts(history(spark, base))


def milestone_crossings(spark: SparkSession, base: str) -> DataFrame:
    """First crawl at or above 100k, 1M and 10M views per video."""
    return timeline.milestone_crossings(history(spark, base))


def video_growth_trend(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares views-per-hour slope of each video."""
    return timeline.video_growth_trend(history(spark, base))


def daily_video_views(spark: SparkSession, base: str) -> DataFrame:
    """Each video's end-of-day views, carried across days without crawls."""
    return timeline.daily_video_views(history(spark, base))


def views_after_first_day(spark: SparkSession, base: str) -> DataFrame:
    """Views one day after publishing, for videos first crawled on publish day."""
    return timeline.views_after_first_day(history(spark, base))


def trending_videos(spark: SparkSession, base: str) -> DataFrame:
    """The 20 videos with the largest view gain over the history's last 24 hours."""
    return timeline.trending_videos(history(spark, base), 20, 24)


def daily_channel_growth(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and day: last snapshot's views and change since the previous day."""
    return channels.daily_channel_growth(history(spark, base))


def weekly_channel_report(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and week: views, gain over the previous week, new videos."""
    return channels.weekly_channel_report(history(spark, base))


def crawl_cadence_report(spark: SparkSession, base: str) -> DataFrame:
    """Per channel: crawl count, first and last crawl, mean and longest gap."""
    return channels.crawl_cadence_report(history(spark, base))


def stale_channels(spark: SparkSession, base: str) -> DataFrame:
    """Channels more than 48 hours behind the history's newest crawl."""
    return channels.stale_channels(history(spark, base), 48)


def video_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """Per video: channel, first and last crawl, crawls, and whether it is gone."""
    return channels.video_lifecycle(history(spark, base))


def removed_videos(spark: SparkSession, base: str) -> DataFrame:
    """Videos missing from their channel's newest crawl, with last known views."""
    return channels.removed_videos(history(spark, base))


def latest_snapshot_changes(spark: SparkSession, base: str) -> DataFrame:
    """Added, removed, retitled and moved videos between the two newest crawls."""
    return channels.latest_snapshot_changes(history(spark, base))


def new_uploads_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and publish date: distinct videos published."""
    return channels.new_uploads_per_day(history(spark, base))


def duplicate_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots stored more than once."""
    return quality.duplicate_snapshots(history(spark, base))


def history_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl_date: rows, repeats, missing ids, defaults, hidden counters, odd dates."""
    return quality.history_quality_profile(history(spark, base))


def backfill_missing_video_ids(spark: SparkSession, base: str) -> DataFrame:
    """Seven-field rows with ids filled from an unambiguous (title, date) match."""
    return quality.backfill_missing_video_ids(history(spark, base))


def preview_history(spark: SparkSession, base: str) -> DataFrame:
    """The 20 newest history rows in a fixed total order."""
    return quality.preview_history(history(spark, base), 20)


def title_search(spark: SparkSession, base: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Videos whose current title contains the term (case-insensitive, accent-exact)."""
    return search.title_search(history(spark, base), term)


def distinct_videos_per_day_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct videos crawled per day."""
    return search.distinct_videos_per_day(history(spark, base))


def snapshot_size_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and crawl: videos, change, and videos added or removed."""
    return channels.snapshot_size_changes(history(spark, base))


def channel_upload_cadence(spark: SparkSession, base: str) -> DataFrame:
    """Per channel: publishing days and the gaps between them."""
    return channels.channel_upload_cadence(history(spark, base))


def engagement_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per video and crawl: engagement rate and its change."""
    return timeline.engagement_trend(history(spark, base))


def hidden_counter_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Per video: runs of consecutive crawls with likes or comments hidden."""
    return timeline.hidden_counter_episodes(history(spark, base))


def subscriber_growth_vs_views(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and week: subscriber change beside tracked view gain."""
    return channels.subscriber_growth_vs_views(read_table(spark, base, "channel_history"), history(spark, base))


def same_age_performance(spark: SparkSession, base: str) -> DataFrame:
    """Each video's views beside its channel's median at the same age."""
    return performance.same_age_performance(history(spark, base))


def title_change_effect(spark: SparkSession, base: str) -> DataFrame:
    """Whether new titles made videos gain views faster than their channel's other videos."""
    return performance.title_change_effect(history(spark, base))


def title_word_performance(spark: SparkSession, base: str) -> DataFrame:
    """Title words with the views their videos get against the channel's mean."""
    return performance.title_word_performance(history(spark, base))


def views_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Views forecast for the history's last week, beside the views that came."""
    return forecast.views_forecast(history(spark, base))


def coming_views(spark: SparkSession, base: str) -> DataFrame:
    """Each video's views forecast for a week past the newest crawl."""
    return forecast.coming_views(history(spark, base))


# ---------------------------------------------------------------------------
# Reference statements for DuckDB, one per exact job; calendar rules are UTC
# whatever the DuckDB session time zone.

NEWEST_SNAPSHOT_CTE = """
WITH r AS (SELECT DISTINCT * FROM video_history
           WHERE channel_id IS NOT NULL AND timestamp IS NOT NULL),
m AS (SELECT channel_id, max(timestamp) AS t FROM r GROUP BY 1),
s AS (SELECT r.* FROM r JOIN m ON r.channel_id = m.channel_id AND r.timestamp = m.t)
"""

LATEST_SNAPSHOT_SQL = NEWEST_SNAPSHOT_CTE + "SELECT * FROM s"

CHANNEL_SUMMARY_SQL = NEWEST_SNAPSHOT_CTE + """
SELECT channel_id, max(timestamp) AS snapshot_time, count(*) AS videos,
       sum(views)::BIGINT AS total_views, sum(likes)::BIGINT AS total_likes,
       sum(comments)::BIGINT AS total_comments, avg(views) AS mean_views,
       CASE WHEN sum(views) IS NULL OR sum(views) = 0 THEN NULL
            ELSE (coalesce(sum(likes), 0) + coalesce(sum(comments), 0))::DOUBLE / sum(views) END AS engagement
FROM s GROUP BY channel_id
"""

TOP_VIDEOS_SQL = NEWEST_SNAPSHOT_CTE + """
SELECT channel_id, rank::INT AS rank, video_id, index, title, views FROM (
  SELECT *, row_number() OVER (PARTITION BY channel_id
                               ORDER BY views DESC, index ASC, video_id ASC NULLS LAST,
                                        title NULLS LAST, published_date NULLS LAST,
                                        likes NULLS LAST, comments NULLS LAST) AS rank
  FROM s WHERE views IS NOT NULL) WHERE rank <= 10
"""

CHANNEL_VIEWS_RANKING_SQL = NEWEST_SNAPSHOT_CTE + """
, t AS (SELECT channel_id, sum(views)::BIGINT AS total_views FROM s GROUP BY 1
        HAVING sum(views) IS NOT NULL)
SELECT channel_id, total_views, (rank() OVER (ORDER BY total_views DESC))::INT AS rank FROM t
"""

VIDEO_SHARE_OF_CHANNEL_SQL = NEWEST_SNAPSHOT_CTE + """
, t AS (SELECT channel_id, sum(views) AS total FROM s GROUP BY 1)
SELECT s.channel_id, s.video_id, s.index, s.views,
       CASE WHEN t.total = 0 THEN NULL ELSE s.views::DOUBLE / t.total END AS share
FROM s JOIN t USING (channel_id) WHERE s.video_id IS NOT NULL AND s.views IS NOT NULL
"""

VIEWS_RANK_PER_SNAPSHOT_SQL = """
WITH p AS (SELECT channel_id, timestamp, video_id, max(views) AS views FROM video_history
           WHERE channel_id IS NOT NULL AND video_id IS NOT NULL AND timestamp IS NOT NULL
             AND views IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, (rank() OVER (PARTITION BY channel_id, timestamp ORDER BY views DESC))::INT AS views_rank
FROM p
"""

_POINTS = """
WITH p AS (SELECT video_id, timestamp, max(views) AS views, max(likes) AS likes,
                  max(comments) AS comments
           FROM video_history WHERE video_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2)
"""

VIDEO_GROWTH_SQL = _POINTS + """
SELECT video_id, timestamp, views, likes, comments, lag(timestamp) OVER w AS prev_timestamp,
       views - lag(views) OVER w AS delta_views, likes - lag(likes) OVER w AS delta_likes,
       comments - lag(comments) OVER w AS delta_comments
FROM p WINDOW w AS (PARTITION BY video_id ORDER BY timestamp)
"""

COUNTER_REGRESSIONS_SQL = _POINTS + """
, l AS (SELECT video_id, timestamp, lag(timestamp) OVER w AS prev_timestamp,
               views, lag(views) OVER w AS pv, likes, lag(likes) OVER w AS pl,
               comments, lag(comments) OVER w AS pc
        FROM p WINDOW w AS (PARTITION BY video_id ORDER BY timestamp))
SELECT video_id, timestamp, 'views' AS counter, prev_timestamp, pv AS previous, views AS current
FROM l WHERE views < pv
UNION ALL
SELECT video_id, timestamp, 'likes', prev_timestamp, pl, likes FROM l WHERE likes < pl
UNION ALL
SELECT video_id, timestamp, 'comments', prev_timestamp, pc, comments FROM l WHERE comments < pc
"""

TITLE_CHANGES_SQL = """
WITH p AS (SELECT video_id, timestamp, max(title) AS t FROM video_history
           WHERE video_id IS NOT NULL AND timestamp IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2),
l AS (SELECT video_id, timestamp, lag(t) OVER (PARTITION BY video_id ORDER BY timestamp) AS old_title,
             t AS new_title FROM p)
SELECT * FROM l WHERE old_title IS NOT NULL AND old_title <> new_title
"""

INDEX_SHIFTS_SQL = """
WITH p AS (SELECT video_id, timestamp, min(index) AS i FROM video_history
           WHERE video_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2),
l AS (SELECT video_id, timestamp, lag(i) OVER (PARTITION BY video_id ORDER BY timestamp) AS old_index,
             i AS new_index FROM p)
SELECT video_id, timestamp, old_index, new_index, (new_index - old_index)::INT AS shift
FROM l WHERE old_index IS NOT NULL AND old_index <> new_index
"""

_VIEW_ROWS = """
WITH r AS (SELECT video_id, timestamp, views, published_date FROM video_history
           WHERE video_id IS NOT NULL AND timestamp IS NOT NULL AND views IS NOT NULL)
"""

MILESTONE_CROSSINGS_SQL = _VIEW_ROWS + """
, th AS (SELECT unnest([100000, 1000000, 10000000]::BIGINT[]) AS threshold),
f AS (SELECT video_id, threshold, min(timestamp) AS first_reached
      FROM r JOIN th ON r.views >= th.threshold GROUP BY 1, 2)
SELECT f.video_id, f.threshold, f.first_reached, max(r.views) AS views_then
FROM f JOIN r ON r.video_id = f.video_id AND r.timestamp = f.first_reached GROUP BY 1, 2, 3
"""

VIDEO_GROWTH_TREND_SQL = _VIEW_ROWS + """
, p AS (SELECT video_id, timestamp, max(views) AS views FROM r GROUP BY 1, 2)
SELECT video_id, count(*) AS points,
       regr_slope(views::DOUBLE, epoch_us(timestamp) / 3600000000.0) AS slope_per_hour
FROM p GROUP BY 1 HAVING count(*) >= 2
"""

DAILY_VIDEO_VIEWS_SQL = _VIEW_ROWS + """
, last AS (SELECT max(CAST(timezone('UTC', timestamp) AS DATE)) AS d FROM r),
f AS (SELECT video_id, min(CAST(timezone('UTC', timestamp) AS DATE)) AS d0 FROM r GROUP BY 1),
days AS (SELECT f.video_id, CAST(unnest(generate_series(f.d0::TIMESTAMP, last.d::TIMESTAMP,
                                                         INTERVAL 1 DAY)) AS DATE) AS day
         FROM f CROSS JOIN last),
a AS (SELECT d.video_id, d.day, max(r.timestamp) AS as_of FROM days d
      JOIN r ON r.video_id = d.video_id AND r.timestamp < timezone('UTC', d.day + INTERVAL 1 DAY)
      GROUP BY 1, 2)
SELECT a.video_id, a.day, a.as_of, max(r.views) AS views
FROM a JOIN r ON r.video_id = a.video_id AND r.timestamp = a.as_of GROUP BY 1, 2, 3
"""

VIEWS_AFTER_FIRST_DAY_SQL = _VIEW_ROWS + """
, q AS (SELECT * FROM r WHERE published_date IS NOT NULL),
v AS (SELECT video_id, min(published_date) AS pd FROM q GROUP BY 1
      HAVING CAST(timezone('UTC', min(timestamp)) AS DATE) = min(published_date)),
a AS (SELECT v.video_id, v.pd, min(q.timestamp) AS at FROM v
      JOIN q ON q.video_id = v.video_id AND q.timestamp >= timezone('UTC', CAST(v.pd AS TIMESTAMP) + INTERVAL 1 DAY)
      GROUP BY 1, 2)
SELECT a.video_id, a.pd AS published_date, a.at, max(q.views) AS views,
       (epoch_us(a.at) - epoch_us(timezone('UTC', CAST(a.pd AS TIMESTAMP)))) / 3600000000.0 AS hours_after
FROM a JOIN q ON q.video_id = a.video_id AND q.timestamp = a.at GROUP BY a.video_id, a.pd, a.at
"""

TRENDING_VIDEOS_SQL = _VIEW_ROWS + """
, p AS (SELECT video_id, timestamp, max(views) AS v FROM r GROUP BY 1, 2),
tt AS (SELECT max(timestamp) AS t FROM r),
n AS (SELECT video_id, max(timestamp) AS ts FROM p GROUP BY 1),
b AS (SELECT video_id, max(timestamp) AS ts FROM p CROSS JOIN tt
      WHERE timestamp <= tt.t - INTERVAL 24 HOUR GROUP BY 1),
c AS (SELECT n.video_id, pn.v AS views_now, coalesce(pb.v, 0) AS views_before
      FROM n JOIN p pn ON pn.video_id = n.video_id AND pn.timestamp = n.ts
      CROSS JOIN tt
      LEFT JOIN b ON b.video_id = n.video_id
      LEFT JOIN p pb ON pb.video_id = b.video_id AND pb.timestamp = b.ts
      WHERE n.ts > tt.t - INTERVAL 24 HOUR)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY views_now - views_before DESC, video_id))::INT AS rank,
         video_id, views_now, views_before, views_now - views_before AS gain FROM c)
WHERE rank <= 20
"""

DAILY_CHANNEL_GROWTH_SQL = """
WITH r AS (SELECT DISTINCT * FROM video_history WHERE channel_id IS NOT NULL AND timestamp IS NOT NULL),
m AS (SELECT channel_id, crawl_date, max(timestamp) AS t FROM r GROUP BY 1, 2),
d AS (SELECT r.channel_id, r.crawl_date, max(r.timestamp) AS snapshot_time, count(*) AS videos,
             sum(r.views)::BIGINT AS total_views
      FROM r JOIN m ON r.channel_id = m.channel_id AND r.crawl_date IS NOT DISTINCT FROM m.crawl_date
                   AND r.timestamp = m.t GROUP BY 1, 2)
SELECT *, total_views - lag(total_views) OVER (PARTITION BY channel_id, crawl_date IS NULL
                                               ORDER BY crawl_date) AS delta_views
FROM d
"""

WEEKLY_CHANNEL_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM video_history WHERE channel_id IS NOT NULL AND timestamp IS NOT NULL),
w AS (SELECT *, date_trunc('week', CAST(timezone('UTC', timestamp) AS DATE))::DATE AS week_start FROM r),
m AS (SELECT channel_id, week_start, max(timestamp) AS t FROM w GROUP BY 1, 2),
s AS (SELECT w.channel_id, w.week_start, max(w.timestamp) AS snapshot_time,
             sum(w.views)::BIGINT AS total_views
      FROM w JOIN m ON w.channel_id = m.channel_id AND w.week_start = m.week_start AND w.timestamp = m.t
      GROUP BY 1, 2),
f AS (SELECT channel_id, video_id, min(timestamp) AS ft FROM r WHERE video_id IS NOT NULL GROUP BY 1, 2),
n AS (SELECT channel_id, date_trunc('week', CAST(timezone('UTC', ft) AS DATE))::DATE AS week_start, count(*) AS new_videos
      FROM f GROUP BY 1, 2)
SELECT s.channel_id, s.week_start, s.snapshot_time, s.total_views,
       s.total_views - lag(s.total_views) OVER (PARTITION BY s.channel_id ORDER BY s.week_start)
         AS views_gained,
       coalesce(n.new_videos, 0) AS new_videos
FROM s LEFT JOIN n ON s.channel_id = n.channel_id AND s.week_start = n.week_start
"""

CRAWL_CADENCE_REPORT_SQL = """
WITH c AS (SELECT DISTINCT channel_id, timestamp FROM video_history
           WHERE channel_id IS NOT NULL AND timestamp IS NOT NULL),
g AS (SELECT channel_id, timestamp,
             epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (PARTITION BY channel_id ORDER BY timestamp))
               AS gap FROM c)
SELECT channel_id, count(*) AS crawls, min(timestamp) AS first_crawl, max(timestamp) AS last_crawl,
       CASE WHEN count(*) > 1
            THEN (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 / (count(*) - 1) END
         AS mean_gap_seconds,
       CAST(floor(max(gap) / 1e6) AS BIGINT) AS max_gap_seconds
FROM g GROUP BY 1
"""

STALE_CHANNELS_SQL = """
WITH c AS (SELECT channel_id, max(timestamp) AS last_crawl FROM video_history
           WHERE channel_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1),
tt AS (SELECT max(last_crawl) AS t FROM c)
SELECT channel_id, last_crawl, (epoch_us(tt.t) - epoch_us(last_crawl)) / 3600000000.0 AS hours_behind
FROM c CROSS JOIN tt WHERE last_crawl < tt.t - INTERVAL 48 HOUR
"""

_FULL_KEYS = """
WITH r AS (SELECT * FROM video_history
           WHERE video_id IS NOT NULL AND channel_id IS NOT NULL AND timestamp IS NOT NULL)
"""

VIDEO_LIFECYCLE_SQL = _FULL_KEYS + """
, c AS (SELECT channel_id, max(timestamp) AS t FROM r GROUP BY 1),
v AS (SELECT video_id, min(channel_id) AS channel_id, min(timestamp) AS first_seen,
             max(timestamp) AS last_seen, count(DISTINCT timestamp) AS crawls FROM r GROUP BY 1)
SELECT v.video_id, v.channel_id, v.first_seen, v.last_seen, v.crawls, v.last_seen < c.t AS removed
FROM v JOIN c USING (channel_id)
"""

REMOVED_VIDEOS_SQL = _FULL_KEYS + """
, c AS (SELECT channel_id, max(timestamp) AS t FROM r GROUP BY 1),
v AS (SELECT channel_id, video_id, max(timestamp) AS last_seen FROM r GROUP BY 1, 2)
SELECT v.channel_id, v.video_id, v.last_seen,
       (SELECT max(views) FROM r WHERE r.channel_id = v.channel_id AND r.video_id = v.video_id
          AND r.timestamp = v.last_seen) AS last_views
FROM v JOIN c USING (channel_id) WHERE v.last_seen < c.t
"""

LATEST_SNAPSHOT_CHANGES_SQL = _FULL_KEYS + """
, ts AS (SELECT channel_id, timestamp,
                row_number() OVER (PARTITION BY channel_id ORDER BY timestamp DESC) AS k
         FROM (SELECT DISTINCT channel_id, timestamp FROM r)),
ok AS (SELECT channel_id FROM ts WHERE k = 2),
side AS (SELECT r.channel_id, r.video_id, ts.k, r.index, r.title,
                row_number() OVER (PARTITION BY r.channel_id, r.video_id, ts.k
                                   ORDER BY r.index, r.title NULLS LAST) AS q
         FROM r JOIN ts USING (channel_id, timestamp)
         WHERE ts.k <= 2 AND r.channel_id IN (SELECT channel_id FROM ok)),
a AS (SELECT * FROM side WHERE k = 2 AND q = 1),
b AS (SELECT * FROM side WHERE k = 1 AND q = 1),
j AS (SELECT coalesce(a.channel_id, b.channel_id) AS channel_id, coalesce(a.video_id, b.video_id) AS video_id,
             a.index AS old_index, b.index AS new_index, a.title AS old_title, b.title AS new_title,
             a.video_id IS NULL AS only_b, b.video_id IS NULL AS only_a
      FROM a FULL JOIN b ON a.channel_id = b.channel_id AND a.video_id = b.video_id),
x AS (SELECT channel_id, video_id,
             CASE WHEN only_b THEN 'added' WHEN only_a THEN 'removed'
                  WHEN old_title IS DISTINCT FROM new_title THEN 'retitled'
                  WHEN old_index <> new_index THEN 'moved' END AS change,
             old_index, new_index, old_title, new_title FROM j)
SELECT * FROM x WHERE change IS NOT NULL
"""

NEW_UPLOADS_PER_DAY_SQL = _FULL_KEYS + """
, q AS (SELECT * FROM r WHERE published_date IS NOT NULL),
v AS (SELECT video_id, min(channel_id) AS channel_id, max(timestamp) AS t FROM q GROUP BY 1),
d AS (SELECT v.video_id, v.channel_id, min(q.published_date) AS pd
      FROM v JOIN q ON q.video_id = v.video_id AND q.timestamp = v.t GROUP BY 1, 2)
SELECT channel_id, pd AS published_date, count(*) AS uploads FROM d GROUP BY 1, 2
"""

DUPLICATE_SNAPSHOTS_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM video_history WHERE timestamp IS NOT NULL GROUP BY ALL)
SELECT channel_id, timestamp, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, max(n) AS copies
FROM g GROUP BY channel_id, timestamp HAVING sum(n) > count(*)
"""

HISTORY_QUALITY_PROFILE_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM video_history GROUP BY ALL)
SELECT crawl_date, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       sum(CASE WHEN video_id IS NULL THEN n ELSE 0 END)::BIGINT AS null_id_rows,
       sum(CASE WHEN timestamp IS NULL THEN n ELSE 0 END)::BIGINT AS null_timestamp_rows,
       sum(CASE WHEN views = 0 AND likes = 0 AND comments = 0 THEN n ELSE 0 END)::BIGINT AS zero_counter_rows,
       sum(CASE WHEN likes IS NULL OR comments IS NULL THEN n ELSE 0 END)::BIGINT AS hidden_counter_rows,
       sum(CASE WHEN timestamp < TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN n ELSE 0 END)::BIGINT
         AS pre_2000_rows,
       sum(CASE WHEN published_date > CAST(timezone('UTC', timestamp) AS DATE) THEN n ELSE 0 END)::BIGINT
         AS future_publish_rows
FROM g GROUP BY crawl_date
"""

BACKFILL_MISSING_VIDEO_IDS_SQL = """
WITH k AS (SELECT DISTINCT title, published_date, video_id, channel_id FROM video_history
           WHERE video_id IS NOT NULL AND title IS NOT NULL AND published_date IS NOT NULL),
c AS (SELECT title, published_date, count(*) AS n, min(video_id) AS vid, min(channel_id) AS cid
      FROM k GROUP BY 1, 2)
SELECT h.index, h.title, h.published_date, h.views, h.likes, h.comments, h.timestamp,
       CASE WHEN c.n = 1 THEN c.vid END AS video_id, CASE WHEN c.n = 1 THEN c.cid END AS channel_id,
       h.crawl_date, coalesce(c.n = 1, false) AS matched
FROM video_history h LEFT JOIN c ON h.title = c.title AND h.published_date = c.published_date
WHERE h.video_id IS NULL
"""

PREVIEW_HISTORY_SQL = """
SELECT * FROM video_history
ORDER BY timestamp DESC NULLS LAST, channel_id NULLS LAST, index NULLS LAST, video_id NULLS LAST,
         title NULLS LAST, published_date NULLS LAST, views NULLS LAST, likes NULLS LAST,
         comments NULLS LAST
LIMIT 20
"""

TITLE_SEARCH_SQL = """
WITH r AS (SELECT * FROM video_history
           WHERE video_id IS NOT NULL AND timestamp IS NOT NULL AND title IS NOT NULL),
m AS (SELECT video_id, max(timestamp) AS t FROM r GROUP BY 1),
c AS (SELECT r.video_id, r.channel_id, r.title, r.timestamp,
             row_number() OVER (PARTITION BY r.video_id ORDER BY r.title, r.channel_id NULLS LAST) AS q
      FROM r JOIN m ON r.video_id = m.video_id AND r.timestamp = m.t)
SELECT video_id, channel_id, title, timestamp FROM c
WHERE q = 1 AND contains(lower(nfc_normalize(title)), lower(nfc_normalize('tập')))
"""

SNAPSHOT_SIZE_CHANGES_SQL = _FULL_KEYS + """
, c AS (SELECT channel_id, timestamp,
               row_number() OVER (PARTITION BY channel_id ORDER BY timestamp) AS seq,
               lag(timestamp) OVER (PARTITION BY channel_id ORDER BY timestamp) AS prev_timestamp
        FROM (SELECT DISTINCT channel_id, timestamp FROM r)),
v AS (SELECT DISTINCT r.channel_id, r.video_id, c.seq FROM r JOIN c USING (channel_id, timestamp)),
n AS (SELECT channel_id, seq, count(*) AS videos FROM v GROUP BY 1, 2),
a AS (SELECT cur.channel_id, cur.seq, count(*) AS added FROM v cur
      WHERE cur.seq > 1 AND NOT EXISTS (SELECT 1 FROM v p WHERE p.channel_id = cur.channel_id
                                        AND p.video_id = cur.video_id AND p.seq = cur.seq - 1)
      GROUP BY 1, 2),
d AS (SELECT p.channel_id, p.seq + 1 AS seq, count(*) AS removed FROM v p
      WHERE NOT EXISTS (SELECT 1 FROM v cur WHERE cur.channel_id = p.channel_id
                        AND cur.video_id = p.video_id AND cur.seq = p.seq + 1)
      GROUP BY 1, 2)
SELECT c.channel_id, c.timestamp, n.videos, c.prev_timestamp,
       n.videos - lag(n.videos) OVER (PARTITION BY c.channel_id ORDER BY c.seq) AS delta_videos,
       CASE WHEN c.seq = 1 THEN NULL ELSE coalesce(a.added, 0) END AS added,
       CASE WHEN c.seq = 1 THEN NULL ELSE coalesce(d.removed, 0) END AS removed
FROM c JOIN n USING (channel_id, seq) LEFT JOIN a USING (channel_id, seq) LEFT JOIN d USING (channel_id, seq)
"""

CHANNEL_UPLOAD_CADENCE_SQL = _FULL_KEYS + """
, q AS (SELECT * FROM r WHERE published_date IS NOT NULL),
v AS (SELECT video_id, min(channel_id) AS channel_id, max(timestamp) AS t FROM q GROUP BY 1),
p AS (SELECT v.video_id, v.channel_id, min(q.published_date) AS pd
      FROM v JOIN q ON q.video_id = v.video_id AND q.timestamp = v.t GROUP BY 1, 2),
days AS (SELECT channel_id, pd, count(*) AS n FROM p GROUP BY 1, 2),
g AS (SELECT *, pd - lag(pd) OVER (PARTITION BY channel_id ORDER BY pd) AS gap FROM days)
SELECT channel_id, sum(n)::BIGINT AS videos, min(pd) AS first_published, max(pd) AS last_published,
       count(*) AS publish_days,
       CASE WHEN count(*) > 1 THEN (max(pd) - min(pd))::DOUBLE / (count(*) - 1) END AS mean_gap_days,
       max(gap)::INT AS max_gap_days
FROM g GROUP BY 1
"""

ENGAGEMENT_TREND_SQL = _POINTS + """
, e AS (SELECT video_id, timestamp, views,
               CASE WHEN views IS NULL OR views = 0 THEN NULL
                    ELSE (coalesce(likes, 0) + coalesce(comments, 0))::DOUBLE / views END AS engagement
        FROM p)
SELECT *, engagement - lag(engagement) OVER (PARTITION BY video_id ORDER BY timestamp) AS delta_engagement
FROM e
"""

SUBSCRIBER_GROWTH_VS_VIEWS_SQL = """
WITH q AS (SELECT *, date_trunc('week', CAST(timezone('UTC', fetched_at) AS DATE))::DATE AS week_start
           FROM channel_history WHERE channel_id IS NOT NULL AND fetched_at IS NOT NULL AND subscribers IS NOT NULL),
a AS (SELECT channel_id, week_start, subscribers FROM (
        SELECT *, row_number() OVER (PARTITION BY channel_id, week_start
                                     ORDER BY fetched_at DESC, subscribers DESC) AS k FROM q) WHERE k = 1),
r AS (SELECT DISTINCT *, date_trunc('week', CAST(timezone('UTC', timestamp) AS DATE))::DATE AS week_start
      FROM video_history WHERE channel_id IS NOT NULL AND timestamp IS NOT NULL),
v AS (SELECT channel_id, week_start, sum(views)::BIGINT AS total_views FROM (
        SELECT *, rank() OVER (PARTITION BY channel_id, week_start ORDER BY timestamp DESC) AS k FROM r)
      WHERE k = 1 GROUP BY 1, 2),
w AS (SELECT channel_id, week_start, subscribers, total_views FROM a FULL JOIN v USING (channel_id, week_start)),
c AS (SELECT w.*, w.subscribers - p.subscribers AS subscriber_change, w.total_views - p.total_views AS view_gain
      FROM w LEFT JOIN w p ON p.channel_id = w.channel_id AND p.week_start = w.week_start - 7)
SELECT *, CASE WHEN subscriber_change IS NOT NULL AND view_gain IS NOT NULL
               THEN (subscriber_change > 0 AND view_gain < 0) OR (subscriber_change < 0 AND view_gain > 0) END
            AS diverging
FROM c WHERE subscribers IS NOT NULL OR total_views IS NOT NULL
"""

SAME_AGE_PERFORMANCE_SQL = """
WITH r AS (SELECT *, (CAST(timezone('UTC', timestamp) AS DATE) - published_date)::INT AS age_days FROM video_history
           WHERE video_id IS NOT NULL AND channel_id IS NOT NULL AND views IS NOT NULL),
p AS (SELECT channel_id, video_id, age_days, views FROM (
        SELECT *, row_number() OVER (PARTITION BY channel_id, video_id, age_days
                                     ORDER BY timestamp DESC, views DESC) AS k FROM r WHERE age_days >= 0)
      WHERE k = 1),
t AS (SELECT channel_id, age_days, count(*) AS peers, median(views)::DOUBLE AS typical_views FROM p GROUP BY 1, 2)
SELECT p.*, t.peers, t.typical_views, CASE WHEN typical_views <> 0 THEN views / typical_views END AS ratio
FROM p JOIN t USING (channel_id, age_days)
"""

TITLE_CHANGE_EFFECT_SQL = """
WITH p AS (SELECT channel_id, video_id, timestamp AS tm, max(views) AS v FROM video_history
           WHERE channel_id IS NOT NULL AND video_id IS NOT NULL AND timestamp IS NOT NULL AND views IS NOT NULL GROUP BY ALL),
c AS (SELECT p.* FROM p JOIN (""" + TITLE_CHANGES_SQL + """) t ON p.video_id = t.video_id AND tm = timestamp
      QUALIFY row_number() OVER (PARTITION BY p.video_id, tm ORDER BY channel_id DESC) = 1),
s AS (SELECT c.channel_id, c.video_id, c.tm AS t, c.v, min(p.tm) AS a, max(p.tm) AS b, arg_min(p.v, p.tm) AS va, arg_max(p.v, p.tm) AS vb
      FROM c JOIN p ON p.channel_id = c.channel_id AND p.video_id = c.video_id
                   AND abs(epoch_us(p.tm) - epoch_us(c.tm)) <= 604800000000
      GROUP BY ALL HAVING min(p.tm) < c.tm AND max(p.tm) > c.tm),
o AS (SELECT s.video_id, s.t, count(*) AS n, sum(y.v - x.v) AS before, sum(z.v - y.v) AS after
      FROM s JOIN p x ON x.channel_id = s.channel_id AND x.tm = s.a AND x.video_id <> s.video_id
             JOIN p y ON y.channel_id = s.channel_id AND y.tm = s.t AND y.video_id = x.video_id
             JOIN p z ON z.channel_id = s.channel_id AND z.tm = s.b AND z.video_id = x.video_id GROUP BY ALL)
SELECT s.video_id, s.t AS timestamp, channel_id, v - va AS gained_before, vb - v AS gained_after, coalesce(n, 0) AS peers,
       before::BIGINT AS peers_before, after::BIGINT AS peers_after,
       CASE WHEN v > va AND before > 0 AND after > 0
            THEN ((vb - v)::DOUBLE / (v - va)) / (after::DOUBLE / before::DOUBLE) END AS effect
FROM s LEFT JOIN o ON o.video_id = s.video_id AND o.t = s.t
"""

TITLE_WORD_PERFORMANCE_SQL = NEWEST_SNAPSHOT_CTE + r"""
, c AS (SELECT channel_id, avg(views) AS mean_views FROM s GROUP BY 1),
t AS (SELECT channel_id, CASE WHEN mean_views <> 0 THEN views / mean_views END AS lift,
             unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(title)),
                                                     '[\p{L}\p{N}][\p{L}\p{M}\p{N}]*'))) AS word
      FROM s JOIN c USING (channel_id) WHERE title IS NOT NULL AND views IS NOT NULL)
SELECT word, count(*) AS videos, count(DISTINCT channel_id) AS channels, avg(lift) AS lift FROM t GROUP BY 1
"""

HIDDEN_COUNTER_EPISODES_SQL = _POINTS + """
, h AS (SELECT video_id, timestamp, (likes IS NULL OR comments IS NULL) AS hidden,
               row_number() OVER (PARTITION BY video_id ORDER BY timestamp) AS pos,
               lead(timestamp) OVER (PARTITION BY video_id ORDER BY timestamp) AS next_ts
        FROM p),
r AS (SELECT *, pos - row_number() OVER (PARTITION BY video_id ORDER BY timestamp) AS island
      FROM h WHERE hidden)
SELECT video_id, min(timestamp) AS hidden_from, max(timestamp) AS hidden_until, count(*) AS crawls,
       CASE WHEN count(next_ts) = count(*) THEN max(next_ts) END AS visible_again
FROM r GROUP BY video_id, island
"""
