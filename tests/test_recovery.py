"""A rebuilt history against a plain reading of the rows of its sources."""

from collections import defaultdict

from pyspark.sql import functions as F

from tests import wire_bruteforce as ref
from tests.oracle import check_against_sql
from tubewatch.plans import crawl_jobs as cj
from tubewatch.plans import history_reports as hr
from tubewatch.sources.tables import history, snapshot_files, topic_messages

DAY = 86_400_000_000


def expected_history(spark, base):
    """One tuple per video and time: (values in order of rank, source)."""
    rows = []  # (trust, source, views, likes, comments, index, title, date, channel, video, microseconds)
    for r in cj.crawl_to_snapshots(spark, base).withColumn("d", F.col("published_date").cast("string")).collect():
        rows.append((3, "responses", r["views"], r["likes"], r["comments"], r["index"], r["title"], r["d"],
                     r["channel_id"], r["video_id"], r["crawl_ms"] * 1000))
    lines = [(2, "topic", r[0]) for r in topic_messages(spark, base).select(F.col("value").cast("string")).collect()]
    newest = {}
    for r in snapshot_files(spark, base).orderBy("modified_at").collect():
        newest[r["path"]] = r["content"]
    for content in newest.values():
        pieces = content.split("\n")
        lines += [(1, "files", p.removesuffix("\r")) for p in (pieces[:-1] if pieces[-1] == "" else pieces)]
    for trust, source, line in lines:
        row = None if line in ref.HEADERS else ref.parse_strict(line)
        if row is not None:
            index, title, date, views, likes, comments, ms, video, channel = row
            rows.append((trust, source, views, likes, comments, index, title, date.isoformat(), channel, video, ms * 1000))
    known = defaultdict(set)
    for r in rows:
        if r[9] is not None and r[6] is not None and r[7] is not None:
            known[r[6], r[7]].add((r[9], r[8]))
    best = {}
    for trust, source, *values, channel, video, at in rows:
        if video is None and len(known[values[4], values[5]]) == 1:
            video, channel = next(iter(known[values[4], values[5]]))
        if video is not None:
            at = at * 1000 if 0 <= at < 31 * DAY else at
            rank = (trust, [(v is not None, v) if v is not None else (False,) for v in (*values, channel)])
            if (video, at) not in best or rank > best[video, at][0]:
                best[video, at] = (rank, (*values, channel, source))
    return [(i, t, d, v, lk, c, at, video, channel, source)
            for (video, at), (_, (v, lk, c, i, t, d, channel, source)) in best.items()]


def test_titles_and_publish_times_match_sql(spark, sf001, odd):
    for base in (sf001, odd):
        check_against_sql(hr.title_change_effect(spark, base), base, hr.TITLE_CHANGE_EFFECT_SQL, "title changes")
        check_against_sql(cj.publish_time_performance(spark, base), base, cj.PUBLISH_TIME_PERFORMANCE_SQL, "publish times")
