"""Streaming and table-maintenance jobs against reference statements,
including multi-batch runs fed in shuffled order."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import check_against_sql, spark_rows, assert_same_rows, duck_rows, duck
from tubewatch.plans import stream_jobs as sj
from tubewatch.schemas import HISTORY_COLUMNS
from tubewatch.streaming import changelog, refresh, state
from tubewatch.streaming.ingest import drain

JOBS = ["sql_over_videos", "refresh_title_index", "refresh_channel_summary", "current_video_state_upsert",
        "streaming_channel_totals", "crawls_per_hour", "dedupe_history"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference(spark, request, name, which):
    base = request.getfixturevalue(which)
    check_against_sql(getattr(sj, name)(spark, base), base, getattr(sj, f"{name.upper()}_SQL"), name)


def _split_history(src_base, folder, pieces=4, seed=7):
    """Write the history as several files whose names shuffle the arrival order."""
    table = pq.read_table(os.path.join(src_base, "video_history.parquet"))
    n = table.num_rows
    idx = list(range(n))
    random.Random(seed).shuffle(idx)
    os.makedirs(folder, exist_ok=True)
    size = (n + pieces - 1) // pieces
    for p in range(pieces):
        part = table.take(sorted(idx[p * size:(p + 1) * size]))
        pq.write_table(part, os.path.join(folder, f"part-{p:03d}.parquet"))


def test_stateful_jobs_over_many_batches(spark, odd, scratch_dir):
    folder = os.path.join(scratch_dir, "history")
    _split_history(odd, folder)
    root = os.path.join(scratch_dir, "totals")
    stream = refresh.history_stream(spark, folder, max_files_per_trigger=1)
    drain([changelog.start_changelog(state.channel_totals_updates(stream), root, f"{root}/cp")])
    got = state.combine_channel_totals(changelog.latest_values(
        spark, root, ["channel_id", "bucket"], ["snapshot_us", "videos", "total_views", "views_known"]))
    assert_same_rows(spark_rows(got), duck_rows(duck(odd), sj.STREAMING_CHANNEL_TOTALS_SQL, got.columns), "totals")

    table = "state_multi"
    stream = refresh.history_stream(spark, folder, max_files_per_trigger=1)
    drain([refresh.start_video_state_upsert(spark, stream, table, f"{scratch_dir}/state", f"{scratch_dir}/cp2",
                                            available_now=True)])
    got = spark.table(table).select(*HISTORY_COLUMNS)
    assert_same_rows(spark_rows(got), duck_rows(duck(odd), sj.CURRENT_VIDEO_STATE_UPSERT_SQL, got.columns), "state")

    table = "summary_multi"
    stream = refresh.history_stream(spark, folder, max_files_per_trigger=1)
    drain([refresh.start_summary_refresh(spark, stream, table,
                                         f"{scratch_dir}/summary", f"{scratch_dir}/cp3", available_now=True)])
    got = spark.table(table)
    assert_same_rows(spark_rows(got), duck_rows(duck(odd), sj.REFRESH_CHANNEL_SUMMARY_SQL, got.columns), "summary")

    root = os.path.join(scratch_dir, "hours")
    stream = refresh.history_stream(spark, folder, max_files_per_trigger=1)
    drain([changelog.start_changelog(state.crawls_per_hour_updates(stream), root, f"{root}/cp")])
    got = changelog.latest_values(spark, root, ["channel_id", "window_start"], ["window_end", "snapshots", "rows"])
    assert_same_rows(spark_rows(got), duck_rows(duck(odd), sj.CRAWLS_PER_HOUR_SQL, got.columns), "hours")


def test_title_index_has_one_row_per_history_row(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "history")
    _split_history(sf001, folder, pieces=3)
    q = refresh.start_title_index(refresh.history_stream(spark, folder, max_files_per_trigger=1),
                                  f"{scratch_dir}/result", f"{scratch_dir}/cp", available_now=True)
    drain([q])
    assert spark.read.parquet(f"{scratch_dir}/result").count() == spark.read.parquet(folder).count()
    # A restart with nothing new leaves the result unchanged.
    q = refresh.start_title_index(refresh.history_stream(spark, folder), f"{scratch_dir}/result",
                                  f"{scratch_dir}/cp", available_now=True)
    drain([q])
    assert spark.read.parquet(f"{scratch_dir}/result").count() == spark.read.parquet(folder).count()


def test_compacted_history_is_partitioned_by_crawl_date(spark, odd):
    df = sj.dedupe_history(spark, odd)
    assert df.inputFiles() and all("crawl_date=" in f for f in df.inputFiles())
    assert df.where(F.col("crawl_date").isNull()).count() == \
        spark.read.parquet(os.path.join(odd, "video_history.parquet")).where(F.col("crawl_date").isNull()) \
        .dropDuplicates().count()
