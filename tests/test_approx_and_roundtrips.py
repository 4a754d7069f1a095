"""Approximate queries against exact values; snapshot files and messages
against an exact round trip through the strict parser."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tubewatch.plans import history_reports as hr
from tubewatch.plans.history_reports import NEWEST_SNAPSHOT_CTE
from tubewatch.sources.tables import watchlist


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_percentiles_within_rank_bounds(spark, base):
    samples = {}
    for cid, v in duck(base).sql(NEWEST_SNAPSHOT_CTE + "SELECT channel_id, views FROM s WHERE views IS NOT NULL") \
            .fetchall():
        samples.setdefault(cid, []).append(v)
    got = {r["channel_id"]: r for r in hr.views_percentiles_approx(spark, base).collect()}
    assert set(got) == set(samples)
    for cid, values in samples.items():
        n = len(values)
        assert got[cid]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = got[cid][col]
            assert x in values
            below = sum(v < x for v in values)
            at_or_below = sum(v <= x for v in values)
            assert below <= math.ceil((q + 0.01) * n), (cid, col)
            assert at_or_below >= math.floor((q - 0.01) * n), (cid, col)


def test_distinct_videos_within_ten_percent(spark, base):
    exact = dict(duck(base).sql(
        "SELECT crawl_date, count(DISTINCT video_id) FROM video_history "
        "WHERE crawl_date IS NOT NULL AND video_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r["crawl_date"]: r["approx_videos"] for r in hr.distinct_videos_per_day_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.1 * n, (d, got[d], n)


def _history_columns(df):
    return df.select("index", "title", "published_date", "views", "likes", "comments",
                     (F.col("crawl_ms") * 1000).alias("ts_us"), "video_id", "channel_id")
