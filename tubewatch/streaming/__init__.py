"""Structured Streaming jobs: ingest, publish, refresh and stateful totals."""
