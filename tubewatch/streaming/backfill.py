"""Load a folder of snapshot CSV files into the history in one batch run."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tubewatch.sources import snapshot_files as sf
from tubewatch.streaming.ingest import IngestPaths, history_rows, parse_lines, rejected_lines


def backfill_from_files(spark: SparkSession, folder: str, paths: IngestPaths, mode: str = "strict") -> None:
    """Parse every data line under ``folder``; append rows and quarantine rejects.

    Lines are read with the line-based text source (split at LF only), so
    large files split across tasks; header lines are skipped.
    """
    lines = sf.read_lines(spark, folder).where(~sf.is_header(F.col("value")))
    parsed = parse_lines(lines, mode)
    history_rows(parsed).hint("rebalance", "crawl_date") \
        .write.mode("append").partitionBy("crawl_date").parquet(paths.history)
    rejected_lines(parsed, "path").write.mode("append").partitionBy("reason").parquet(paths.quarantine)
