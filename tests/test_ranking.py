"""Distributed ranking against a brute-force rank."""

import random

from tubewatch.functions.ranking import greater_count_rank


def test_greater_count_rank(spark):
    rng = random.Random(11)
    # Made-up totals: heavy ties (one value holds a third of the rows), negatives, zeros.
    values = [0] * 300 + [rng.randint(-50, 5000) for _ in range(600)] + [10**12, 10**12, -(10**12)]
    rows = [(f"c{i}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "channel_id STRING, total BIGINT")
    got = {r["channel_id"]: r["rank"] for r in
           greater_count_rank(df, "total", "rank", buckets=16).collect()}
    for cid, v in rows:
        assert got[cid] == 1 + sum(1 for _, w in rows if w > v), cid
