"""tubewatch: track video-channel statistics over time on Apache Spark.

Landed API responses are flattened into timestamped per-video snapshots,
carried as CSV wire lines over a message topic or a folder of files, ingested
with Structured Streaming into an append-only Parquet history, and analysed
with DataFrame jobs: newest snapshots, rankings, growth, data quality.
"""

__all__ = ["schemas", "session"]
