"""History reports against their DuckDB reference statements."""

import pytest

from tubewatch.plans import history_reports as hr
from tests.oracle import check_against_sql

EXACT = [
    "latest_snapshot", "channel_summary", "top_videos", "channel_views_ranking",
    "video_share_of_channel", "views_rank_per_snapshot", "video_growth", "counter_regressions",
    "title_changes", "index_shifts", "milestone_crossings", "video_growth_trend",
    "daily_video_views", "views_after_first_day", "trending_videos", "daily_channel_growth",
    "weekly_channel_report", "crawl_cadence_report", "stale_channels", "video_lifecycle",
    "removed_videos", "latest_snapshot_changes", "new_uploads_per_day", "duplicate_snapshots",
    "history_quality_profile", "backfill_missing_video_ids", "preview_history",
    "title_search", "snapshot_size_changes", "channel_upload_cadence", "engagement_trend",
    "hidden_counter_episodes", "subscriber_growth_vs_views", "same_age_performance", "title_word_performance",
]


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_reference(spark, request, name, which):
    base = request.getfixturevalue(which)
    df = getattr(hr, name)(spark, base)
    check_against_sql(df, base, getattr(hr, f"{name.upper()}_SQL"), f"{name}@{which}")
