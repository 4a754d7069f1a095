"""Tables stored as folders, batches that run twice, and inputs at the edges of their formats."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, spark_rows
from tubewatch import schemas
from tubewatch.functions import timecols as tc
from tubewatch.functions.wire import parse_compat, parse_strict
from tubewatch.operators.channels import stale_channels
from tubewatch.operators.snapshots import channel_summary
from tubewatch.plans import stream_jobs as sj
from tubewatch.sources.catalog import Versions
from tubewatch.sources.responses import with_validity
from tubewatch.streaming.publish import relative_path


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    """The tables as folders of part files, the history by day."""
    base, out = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("folders"))
    spark.read.parquet(f"{base}/video_history.parquet").write.partitionBy("crawl_date").parquet(f"{out}/video_history.parquet")
    spark.read.parquet(f"{base}/topic_messages.parquet").repartition(3).write.parquet(f"{out}/topic_messages.parquet")
    return base, out


@pytest.mark.parametrize("job", [
     sj.refresh_title_index, sj.refresh_channel_summary,
    sj.current_video_state_upsert, sj.streaming_channel_totals, sj.crawls_per_hour])
def test_streams_read_folders_like_files(spark, folders, job):
    single, folder = (spark_rows(job(spark, base)) for base in folders)
    assert single
    assert_same_rows(folder, single, job.__name__)


def test_a_version_may_be_written_twice(spark, scratch_dir):
    versions = Versions(spark, "replayed_versions", f"{scratch_dir}/versions")
    for batch in (0, 1, 1, 2):
        before = spark.table("replayed_versions") if batch else spark.range(0)
        versions.publish(before.union(spark.range(batch, batch + 1)).distinct(), batch)
    assert sorted(r[0] for r in spark.table("replayed_versions").collect()) == [0, 1, 2]
    assert len(os.listdir(f"{scratch_dir}/versions")) == 2


def test_summary_ignores_the_crawl_date(spark):
    # Made-up rows of one snapshot, one of them filed under another day.
    at = dt.datetime(2024, 3, 2, 5)
    rows = [(0, "a", None, 5, 1, 1, at, "v1", "c", dt.date(2024, 3, 2)), (1, "b", None, 7, 1, 1, at, "v2", "c", dt.date(2024, 3, 9))]
    got = channel_summary(spark.createDataFrame(rows, schemas.HISTORY)).first()
    assert (got["videos"], got["total_views"]) == (2, 12)


def test_numbers_and_dates_end_where_the_field_ends(spark):
    # Made-up lines: trailing line breaks, and the smallest BIGINT as a time.
    good = "1,t,2024-03-01,5,6,7,1709251200000"
    lines = [good, good + "\r", good + "\n", good.replace("1,t", "1\n,t"), good.replace("-01,", "-01\n,"),
             good.replace(",5,", ",5\n,"), "1,t,2024-03-01,5,6,7,-9223372036854775808"]
    frame = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i INT, value STRING")
    assert [r["reason"] is None for r in parse_strict(frame).orderBy("i").collect()] == [True] + [False] * 6
    assert [r["timestamp"] is not None for r in parse_compat(frame).orderBy("i").collect()][:2] == [True, False]


def test_a_body_is_one_json_value(spark):
    # Made-up bodies, damaged on purpose.
    bodies = {'{"items":[]}': True, '{"a":1,"a":2}': True, '{"items":[]} xyz': False, '{"items":[]}}': False,
              '{"items":[]}{"items":[]}': False, '{"items":[]},{"items":[]}': False, '{"items":[': False, "": False,
              "{'items':[]}": False, "{\"items\":['a']}": False, '{"items":["it\'s"]}': True}
    frame = with_validity(spark.createDataFrame([(b,) for b in [*bodies, None]], "body STRING"))
    assert {r["body"]: r["valid"] for r in frame.collect()} == bodies | {None: False}


def test_times_survive_repeated_hours_and_far_years(spark):
    def channels(*micros):
        rows = spark.createDataFrame([(f"c{i}", m) for i, m in enumerate(micros)], "channel_id STRING, us BIGINT")
        return rows.select("channel_id", F.timestamp_micros("us").alias("timestamp"))

    hour = 3_600_000_000
    newest = 1_730_624_400_000_000  # 2024-11-03 09:00 UTC, in the hour that Los Angeles repeats
    assert [r["hours_behind"] for r in stale_channels(channels(newest, newest - 50 * hour)).collect()] == [50.0]
    far = 253_402_300_800_000_000 + 86_400_000_000  # in the year 10000
    assert [r["channel_id"] for r in stale_channels(channels(far, newest)).select("channel_id").collect()] == ["c1"]
    exact = 8_999_999_999_999_123_000
    assert channels(exact).select(tc.epoch_ms("timestamp")).first()[0] == exact // 1000


def test_relative_paths_are_plain_text(spark):
    frame = spark.createDataFrame([("file:/data/t%E1%BA%ADp%201/in/a%20b+c.csv",)], "path STRING")
    assert frame.select(relative_path(F.col("path"), "/data/tập 1")).first()[0] == "in/a b+c.csv"
    assert frame.select(relative_path(F.col("path"), "file:/data/t%E1%BA%ADp%201")).first()[0] == "in/a b+c.csv"
