"""Daily summaries and whole snapshots, with rows that arrive in any order over several sessions."""

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests import wire_bruteforce as ref
from tests.oracle import check_against_sql
from tubewatch.operators import spans
from tubewatch.plans import stream_jobs as sj
from tubewatch.sources.tables import history
from tubewatch.streaming import daily, refresh
from tubewatch.streaming.ingest import drain

UTC = dt.timezone.utc


def test_fastest_rise_matches_sql(spark, sf001, odd):
    for base in (sf001, odd):
        check_against_sql(sj.fastest_rise_live(spark, base), base, sj.FASTEST_RISE_LIVE_SQL, "fastest rise")


def test_late_crawls_correct_earlier_steps(spark, odd, scratch_dir):
    rows = history(spark, odd).withColumn("_batch", F.pmod(F.xxhash64("timestamp", "video_id"), F.lit(3))).cache()
    for batch in range(3):
        rows.where(F.col("_batch") == batch).drop("_batch").write.mode("append").parquet(f"{scratch_dir}/history")
        session = spark.newSession()  # as after a restart that lost the catalog
        session.sql("DROP TABLE IF EXISTS late_rises")
        drain([daily.start_fastest_rises(session, refresh.history_stream(session, f"{scratch_dir}/history"), "late_rises",
                                         f"{scratch_dir}/rises", f"{scratch_dir}/checkpoint", True)])
    check_against_sql(session.table("late_rises"), odd, sj.FASTEST_RISE_LIVE_SQL, "late crawls")


def check_weeks(got, rows):
    """Compare rolling weeks with a plain reading of history rows."""
    values = defaultdict(dict)
    for r in rows:
        if None not in (r["channel_id"], r["video_id"], r["us"], r["views"]):
            seen = values[r["channel_id"], r["us"] // 86_400_000_000]
            seen[r["video_id"]] = max(r["views"], seen.get(r["video_id"], r["views"]))
    assert {(r["channel_id"], r["d"]) for r in got} == set(values) and len(got) == len(values)
    for r in got:
        week = [values.get((r["channel_id"], r["d"] - back), {}) for back in range(7)]
        views = [v for day in week for v in day.values()]
        assert r["n"] == len(views)
        assert abs(r["videos"] - len(set().union(*week))) <= 0.1 * len(set().union(*week))
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert value in views
            assert sum(v < value for v in views) <= math.ceil((q + 0.02) * len(views))
            assert sum(v <= value for v in views) >= math.floor((q - 0.02) * len(views))


def test_rolling_weeks_are_within_their_error(spark, sf001, odd):
    for base in (sf001, odd):
        got = sj.rolling_week_statistics(spark, base).withColumn("d", F.unix_date("day")).collect()
        check_weeks(got, history(spark, base).withColumn("us", F.unix_micros("timestamp")).collect())


def test_large_days_and_late_rows_renew_one_summary(spark, scratch_dir):
    # Made-up days of 6,000 videos, more than a sketch holds exactly; a late crawl then raises some views.
    day = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)
    some = lambda d, n, views: (spark.range(n).select(
        F.concat(F.lit("v"), F.col("id") + 1000 * d).alias("video_id"), F.lit("UCa").alias("channel_id"),
        F.lit(day + dt.timedelta(days=d)).alias("timestamp"), (F.pmod(F.xxhash64("id"), F.lit(10**6)) + views).alias("views")))
    folder, root = f"{scratch_dir}/history", f"{scratch_dir}/weeks"
    before = None
    for batch in ([some(d, 6000, 0) for d in range(9)], [some(4, 3000, 500_000)]):
        for rows in batch:
            rows.write.mode("append").parquet(folder)
        drain([daily.start_week_summaries(spark, refresh.history_stream(spark, folder), root, f"{scratch_dir}/checkpoint", True)])
        kept = daily.week_summaries(spark, root).summaries
        if before:
            assert {d for d, f in kept.folders().items() if before[d] != f} == {"2024-03-05"}
        before = kept.folders()
    got = spans.rolling_statistics(kept.rows()).withColumn("d", F.unix_date("day")).collect()
    check_weeks(got, spark.read.parquet(folder).withColumn("us", F.unix_micros("timestamp")).collect())


def expected_releases(messages):
    """Releases of (message time in microseconds, line) pairs, one snapshot at a time."""
    snapshots, latest = defaultdict(list), max((at for at, _ in messages), default=0)
    for at, line in messages:
        row = ref.parse_strict(line)
        if row is not None and row[8] is not None:
            snapshots[row[8], row[6]].append((at, row[0]))
    out = []
    for (channel, ms), lines in snapshots.items():
        lines.sort()
        cuts = [0, *[i for i in range(1, len(lines)) if lines[i][0] - lines[i - 1][0] >= 10_000_000], len(lines)]
        for a, b in zip(cuts, cuts[1:]):
            part = lines[a:b]
            if latest - part[-1][0] >= 10_000_000:
                there = {i for _, i in part if i >= 0}
                out.append((channel, ms * 1000, part[0][0], part[-1][0], len(part), max(there, default=-1) + 1 - len(there)))
    return out
