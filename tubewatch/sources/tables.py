"""Scans of the stored tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tubewatch import schemas

_DECLARED = {
    "video_history": schemas.HISTORY,
    "topic_messages": schemas.TOPIC,
    "snapshot_files": schemas.SNAPSHOT_FILES,
    "api_responses": schemas.API_RESPONSES,
    "watchlist": schemas.WATCHLIST,
    "channel_history": schemas.CHANNEL_HISTORY,
}


def table_path(base: str, name: str) -> str:
    """Where table ``name`` lives under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def stream_path(spark: SparkSession, path: str) -> str:
    """The path under which a file stream reads a table.

    A folder is read as it is, with its partitions.  A table of a single file
    has to be named by a pattern, which a stream lists like a folder.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{path[:-1]}[{path[-1]}]" if files.exists(place) and files.getFileStatus(place).isFile() else path


def read_table(spark: SparkSession, base: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of folder ``base`` with its declared schema."""
    declared = schema or _DECLARED.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(base, name))


def scan_history(spark: SparkSession, path: str) -> DataFrame:
    """All stored snapshots of a history folder or file."""
    return spark.read.schema(schemas.HISTORY).parquet(path)


def history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "video_history")


def topic_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "topic_messages")


def snapshot_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "snapshot_files")


def api_responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_responses")


def watchlist(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "watchlist")
