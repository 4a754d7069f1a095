"""Merging small history files: rows unchanged, few files, streams undisturbed."""

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, spark_rows
from tubewatch.sources.tables import history
from tubewatch.streaming import compaction, refresh
from tubewatch.streaming.compaction import MergedHistory
from tubewatch.streaming.ingest import drain


def follow(spark, folder, scratch):
    drain([refresh.start_title_index(refresh.history_stream(spark, folder), f"{scratch}/titles", f"{scratch}/checkpoint",
                                     available_now=True)])
    return spark.read.parquet(f"{scratch}/titles").count()


def test_merged_history_holds_every_row_once(spark, odd, scratch_dir, monkeypatch):
    folder = f"{scratch_dir}/history"
    rows = history(spark, odd).limit(3000).withColumn("_batch", F.pmod(F.monotonically_increasing_id(), F.lit(6))).cache()
    merged = MergedHistory(spark, folder, f"{scratch_dir}/merged")
    land = lambda some: some.drop("_batch").coalesce(1).write.mode("append").partitionBy("crawl_date").parquet(folder)
    for batch in range(3):
        land(rows.where(F.col("_batch") == batch))
    assert merged.merge() and not merged.merge()
    assert {r["files"] for r in merged.files_by_day().collect()} == {1}
    # More small files land: readers see them at once, and only their days are merged again.
    for batch in range(3, 6):
        land(rows.where((F.col("_batch") == batch) & (F.col("crawl_date") > "2024-03-15")))
    landed = rows.where("_batch < 3 OR crawl_date > '2024-03-15'").drop("_batch")
    assert_same_rows(spark_rows(merged.rows()), spark_rows(landed), "before the second merge")
    assert follow(spark, folder, scratch_dir) == landed.count()
    assert merged.merge()
    assert_same_rows(spark_rows(merged.rows()), spark_rows(landed), "after the second merge")
    assert {r["files"] for r in merged.files_by_day().collect()} == {1}
    assert follow(spark, folder, scratch_dir) == landed.count()
    assert follow(spark, f"{scratch_dir}/history", scratch_dir) == merged.rows().count()


def test_large_days_are_split(spark, sf001, scratch_dir, monkeypatch):
    monkeypatch.setattr(compaction, "FILE_BYTES", 20_000)
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these parts are far too small
    folder = f"{scratch_dir}/history"
    history(spark, sf001).repartition(4).write.partitionBy("crawl_date").parquet(folder)
    merged = MergedHistory(spark, folder, f"{scratch_dir}/merged")
    before = {r["crawl_date"]: r for r in merged.files_by_day().collect()}
    assert merged.merge()
    for r in merged.files_by_day().collect():
        assert r["rows"] == before[r["crawl_date"]]["rows"]
        assert r["files"] <= -(-before[r["crawl_date"]]["bytes"] // 20_000)
    assert max(r["files"] for r in merged.files_by_day().collect()) > 1


def test_days_are_dealt_evenly_to_tasks(spark, sf001, scratch_dir):
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the history is far too small for several tasks
    spark.conf.set("spark.sql.shuffle.partitions", "15")
    folder = f"{scratch_dir}/history"
    history(spark, sf001).coalesce(1).write.partitionBy("crawl_date").parquet(folder)
    merged = MergedHistory(spark, folder, f"{scratch_dir}/merged")
    assert merged.merge()
    task = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    rows = [r["count"] for r in spark.read.parquet(f"{scratch_dir}/merged/files").groupBy(task).count().collect()]
    assert max(rows) < 2 * sum(rows) / 15
