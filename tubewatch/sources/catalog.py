"""Named tables for SQL clients, and atomic replacement of derived tables.

A derived table is written as a new version folder and then swapped in by
pointing the catalog table at it, a metadata-only change: readers by name
see either the old or the new version, never a partial write.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tubewatch.sources.tables import path_exists


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Create (or repoint) table ``name`` over the Parquet folder ``path``."""
    q = _quote(name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{path}'")
    refresh_table(spark, name, partitioned)


def refresh_table(spark: SparkSession, name: str, partitioned: bool = False) -> None:
    """Make table ``name`` see files and partitions added since it was last read."""
    if partitioned:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def publish_version(spark: SparkSession, df: DataFrame, name: str, version_path: str,
                    partition_by: list[str] | None = None) -> None:
    """Write ``df`` to a new version folder and swap table ``name`` onto it.

    Partitioned writes are rebalanced on the partition columns first: AQE
    sizes the write tasks, so a busy day is split over several files and
    quiet days are not written as one small file per task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path)
    register_table(spark, name, version_path, partitioned=bool(partition_by))


class Record:
    """A numbered series of short texts in a shared folder, one small file each.

    It outlives sessions and catalogs.  Readers find an entry whole or not at
    all.  Of several entries with one number, the last one written counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.files = self.path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def latest(self, below: int | None = None) -> tuple[int, str] | None:
        """The entry with the greatest number, or the greatest one under ``below``."""
        if not path_exists(self.spark, self.folder):
            return None
        names = [f.getPath().getName() for f in self.files.listStatus(self.path(self.folder))]
        names = [n for n in names if n[0].isdigit() and (below is None or int(n[:12]) < below)]
        if not names:
            return None
        text = self.spark.read.text(f"{self.folder}/{max(names)}", wholetext=True).first()[0]
        return int(max(names)[:12]), text

    def write(self, number: int, text: str) -> None:
        name = f"{number:012d}-{time.time_ns():020d}"
        draft = self.path(f"{self.folder}/_{name}")
        out = self.files.create(draft)
        out.write(text.encode("utf-8"))
        out.close()
        if not self.files.rename(draft, self.path(f"{self.folder}/{name}")):
            raise OSError(f"could not record {name} in {self.folder}")


class Versions:
    """Versions of one derived table, each attempt to write one in a folder of its own.

    Which version is current, and which batch wrote it, is recorded beside the
    versions, so a new session goes on from there whatever its catalog knows.  A
    batch that runs again starts from the version before it and never writes
    where the table is read from.  That version stays for readers that are still
    at it; older ones written by this object are removed.
    """

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark, self.name, self.root = spark, name, root
        self.written: list[str] = []
        self.record = Record(spark, f"{root}-versions")
        current = self.record.latest()
        if current:
            register_table(spark, name, f"{root}/{current[1]}")

    def before(self, batch_id: int) -> DataFrame | None:
        """The table as the batch before this one left it, if any did."""
        found = self.record.latest(below=batch_id)
        return self.spark.read.parquet(f"{self.root}/{found[1]}") if found else None

    def publish(self, df: DataFrame, batch_id: int) -> None:
        version = f"v{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{version}"
        publish_version(self.spark, df, self.name, path)
        self.record.write(batch_id, version)
        self.written.append(path)
        while len(self.written) > 2:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.written.pop(0))
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)


def register_history(spark: SparkSession, database: str, history_path: str, result_path: str) -> None:
    """Register the history as ``<database>.videos`` and the result as ``<database>.result``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    register_table(spark, f"{database}.videos", history_path, partitioned=True)
    register_table(spark, f"{database}.result", result_path)


def refresh_history(spark: SparkSession, database: str) -> None:
    """Pick up partitions and files added since the last refresh."""
    refresh_table(spark, f"{database}.videos", partitioned=True)
    refresh_table(spark, f"{database}.result")


def table_row_counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """(table_name, row_count) read by name for each table of ``database``."""
    parts = [spark.table(f"{database}.{n}").groupBy().count()
             .selectExpr(f"'{n}' AS table_name", "count AS row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
