"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tubewatch.session import run_folder


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame once and read it back.

    Cuts the lineage, fixes row numbers and gives the planner real sizes; a
    lost executor costs nothing, as the files are in the shared folder.
    """
    path = run_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
