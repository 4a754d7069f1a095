"""Crawl jobs against their DuckDB reference statements."""

import pytest

from tests.oracle import check_against_sql
from tubewatch.plans import crawl_jobs as cj

NAMES = ["crawl_stamp", "video_stats", "channel_stats", "playlist_video_ids", "id_request_batches",
         "missing_details", "uploads_playlist", "channel_subscriber_history", "video_count_mismatch",
         "playlist_completeness", "crawl_to_snapshots", "crawl_coverage",
         "publish_crawl_snapshots", "reported_vs_tracked_views"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_crawl_job_matches_reference(spark, request, name, which):
    base = request.getfixturevalue(which)
    check_against_sql(getattr(cj, name)(spark, base), base, getattr(cj, f"{name.upper()}_SQL"), name)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_watchlist_matches_reference(spark, request, which):
    base = request.getfixturevalue(which)
    check_against_sql(cj.watchlist_matches(spark, base), base, cj.WATCHLIST_MATCHES_SQL, "watchlist_matches")
