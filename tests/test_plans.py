"""Physical plans: what reaches the scan, where shuffles happen, no slow paths."""

import contextlib
import io

import pytest

from tubewatch.functions import wire
from tubewatch.operators.crawl import crawl_snapshots
from tubewatch.plans import history_reports as hr
from tubewatch.plans import stream_jobs as sj
from tubewatch.sources.tables import api_responses, topic_messages, watchlist
from pyspark.sql import functions as F


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_ingest_parse_is_shuffle_free(spark, sf001):
    lines = topic_messages(spark, sf001).select(F.col("value").cast("string").alias("value"))
    text = plan_text(wire.parse_strict(lines).where(F.col("reason").isNull()))
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_title_index_reads_two_columns(spark, sf001):
    text = plan_text(sj.title_index(spark, sf001))
    assert "ReadSchema: struct<index:int,title:string>" in text


def test_null_filters_reach_the_scan(spark, sf001):
    text = plan_text(hr.latest_snapshot(spark, sf001))
    assert "PushedFilters: [IsNotNull(channel_id), IsNotNull(timestamp)" in text


def test_top_k_limits_each_partition_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_text(hr.top_videos(spark, sf001))


@pytest.mark.parametrize("name", ["latest_snapshot", "channel_summary", "video_growth", "daily_channel_growth",
                                  "removed_videos", "history_quality_profile", "weekly_channel_report",
                                  "milestone_crossings", "counter_regressions"])
def test_reports_stay_in_the_jvm(spark, sf001, name):
    text = plan_text(getattr(hr, name)(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_rows_are_dealt_out_before_they_are_grouped(spark, sf001):
    tree = plan_text(hr.title_change_effect(spark, sf001)).split("\n\n")[0].splitlines()
    scans = [at for at, line in enumerate(tree) if "Scan parquet" in line]
    assert scans
    for at in scans:
        above = "\n".join(tree[:at])
        assert "Aggregate" not in above[above.rindex("Exchange"):]


def test_details_of_other_channels_are_left_out_before_grouping(spark, sf001):
    snapshots = crawl_snapshots(api_responses(spark, sf001), watchlist(spark, sf001))
    nodes = [line.lstrip(" :+-") for line in snapshots._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    grouping = next(i for i, node in enumerate(nodes) if node.startswith("Aggregate") and "min(struct(request_no" in node
                    and "published_date" in node)
    assert next(node for node in nodes[grouping + 1:] if not node.startswith("Project")).startswith("Join")
