"""Responses decoded once give every report the same rows as the landed ones."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, spark_rows
from tubewatch.operators import crawl
from tubewatch.schemas import API_RESPONSES
from tubewatch.sources import responses as rs
from tubewatch.sources.tables import api_responses, watchlist
from tubewatch.streaming.ingest import drain
from tubewatch.streaming.responses import response_digest, start_response_store


def store(spark, folder):
    drain([start_response_store(spark, f"{folder}/landed", f"{folder}/stored", f"{folder}/checkpoint", True)])
    return rs.read_decoded(spark, f"{folder}/stored")


def expected_items(rows):
    """Items of distinct responses, read with Python's own JSON parser."""
    found = Counter()
    for row in set(rows):
        if row["endpoint"] not in rs.BODY_SCHEMAS:
            continue
        try:
            body = json.loads(row["body"] or "")
        except ValueError:
            continue
        for pos, item in enumerate(body.get("items") or []):
            listed = row["endpoint"] == "playlistItems"
            views = None if listed else item.get("statistics", {}).get("viewCount")
            found[(row["crawl_id"], row["endpoint"], row["playlist_id"], row["request_no"], row["fetched_at"], pos,
                   item["contentDetails"]["videoId"] if listed else item["id"],
                   None if listed else item.get("snippet", {}).get("title"),
                   int(views) if str(views).isascii() and str(views).isdigit() else None)] += 1
    return found


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_rounds_and_repeats_do_not_matter(spark, request, scratch_dir, name):
    api = api_responses(spark, request.getfixturevalue(name))
    part = F.monotonically_increasing_id() % 2
    for now in (0, 1):  # the second round also brings every response of the first again
        api.withColumn("part", part).where(F.col("part") <= now).drop("part") \
            .write.mode("append").parquet(f"{scratch_dir}/landed")
        stored = store(spark, scratch_dir)
    rows = api.collect()
    assert Counter(map(tuple, crawl.response_items(stored).collect())) == expected_items(rows)
    assert_same_rows(spark_rows(rs.bad_bodies(stored)), spark_rows(rs.bad_bodies(api)), "quarantine")

    names = watchlist(spark, request.getfixturevalue(name))
    for report in (crawl.channel_stats, crawl.playlist_video_ids, crawl.video_stats, crawl.playlist_completeness,
                   crawl.playlist_page_chain, crawl.missing_details, crawl.crawl_stamp,
                   lambda a: crawl.uploads_playlist(a, names), lambda a: crawl.crawl_snapshots(a, names)):
        assert_same_rows(spark_rows(report(stored)), spark_rows(report(api)), str(report))


def test_made_up_bodies(spark, scratch_dir):
    bodies = ["{'items':[{'id':'a'}]}", '{"items":[{"id":"a"},{"id":"a"}]}', '{"items":[]}', "{}", "", None, "[1]"]
    rows = [(1, "videos", None, n, None, None, body) for n, body in enumerate(bodies)]
    for _ in range(2):
        spark.createDataFrame(rows + rows, API_RESPONSES).write.mode("append").parquet(f"{scratch_dir}/landed")
        stored = store(spark, scratch_dir)
    assert [tuple(r)[3:7] for r in crawl.response_items(stored).orderBy("pos").collect()] == [(1, None, 0, "a"), (1, None, 1, "a")]
    assert sorted(r["request_no"] for r in rs.bad_bodies(stored).collect()) == [0, 4, 5]


def test_digest_hashes_bodies_as_they_are(spark):
    # Bodies made up for the test; two of them differ only in a byte that is not valid text.
    bodies = spark.sql("""SELECT * FROM VALUES (CAST(NULL AS STRING)), (''), ('null'), ('{"a": 1}'), ('{"a":1}'),
                          (CAST(X'2280' AS STRING)), (CAST(X'2281' AS STRING)) AS t(body)""")
    rows = bodies.selectExpr("1L crawl_id", "'videos' endpoint", "NULL playlist_id", "explode(array(1, NULL)) request_no",
                             "NULL page_token", "TIMESTAMP '2024-03-01 00:00:00' fetched_at", "body")
    twice = rows.unionAll(rows)
    assert twice.select(response_digest()).distinct().count() == rows.count() == 14
