"""Merge a history's small files without touching the folder that streams follow.

Frequent micro-batches leave many small files a day.  Merged copies go to a
folder of their own, and a manifest says which files make up the history: the
merged ones and, of the followed folder, those written since.  Readers take one
manifest, so they see each row once at any moment; streams keep following the
original files and never meet a merged row.  Only days that gained files are
merged again.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubewatch.schemas import HISTORY, HISTORY_COLUMNS
from tubewatch.sources.catalog import Record

#: A day is split over several files beyond this size.
FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class MergedHistory:
    """A history folder partitioned by ``crawl_date``, and the folder ``root`` for its merged files."""

    spark: SparkSession
    history: str
    root: str

    def _read(self, base: str, files: list[str]) -> DataFrame:
        reader = self.spark.read.schema(HISTORY)
        if not files:
            return self.spark.createDataFrame([], HISTORY).select("*", F.lit(None).cast("string").alias("file"),
                                                                  F.lit(0).cast("long").alias("bytes"))
        rows = reader.option("basePath", base).parquet(*files)
        return rows.select(*HISTORY_COLUMNS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))

    def _manifest(self) -> tuple[int, dict[str, list[str]]]:
        """Number and content of the newest manifest: merged files, and the original files they cover."""
        found = Record(self.spark, f"{self.root}/manifests").latest()
        return (found[0], json.loads(found[1])) if found else (-1, {"merged": [], "covered": []})

    def _with_files(self, manifest: dict[str, list[str]]) -> tuple[DataFrame, list[str]]:
        covered = set(manifest["covered"])
        followed = self.spark.read.schema(HISTORY).parquet(self.history).inputFiles()
        new = [f for f in followed if f not in covered]
        return self._read(f"{self.root}/files", manifest["merged"]).unionByName(self._read(self.history, new)), new

    def rows(self) -> DataFrame:
        """The history, every row once, from as few files as there are."""
        return self._with_files(self._manifest()[1])[0].select(*HISTORY_COLUMNS)

    def files_by_day(self) -> DataFrame:
        """Per ``crawl_date``: ``rows``, ``files`` and ``bytes`` of the data files that readers open."""
        return _by_day(self._with_files(self._manifest()[1])[0])

    def merge(self) -> bool:
        """Merge the files of every day that gained some; tells whether there was anything to do.

        Rows stay as they are, repeated ones and NULLs included.  A run that dies
        leaves the old manifest in force.  Run one merge at a time.
        """
        number, manifest = self._manifest()
        rows, new = self._with_files(manifest)
        if not new:
            return False
        gained = self._read(self.history, new).select(F.col("crawl_date").alias("day")).distinct()
        sizes = (_by_day(rows).join(gained, F.col("crawl_date").eqNullSafe(F.col("day")), "left_semi")
                 .select(F.col("crawl_date").alias("day"), F.ceil(F.col("bytes") / FILE_BYTES).alias("parts")))
        # One row a day goes to every task, so that no task has to read all rows of a day for the join.
        touched = rows.join(F.broadcast(sizes), F.col("crawl_date").eqNullSafe(F.col("day")))
        run = f"{self.root}/files/run={uuid.uuid4().hex}"
        (touched.withColumn("part", F.pmod(F.xxhash64("video_id", "timestamp", "index"), "parts"))
         .select(*HISTORY_COLUMNS, "part").repartitionByRange("crawl_date", "part").drop("part")
         .write.partitionBy("crawl_date").parquet(run))
        written = self.spark.read.schema(HISTORY).parquet(run).inputFiles()
        days = {_folder(f) for f in written}
        Record(self.spark, f"{self.root}/manifests").write(number + 1, json.dumps({
            "merged": [f for f in manifest["merged"] if _folder(f) not in days] + written,
            "covered": manifest["covered"] + new}))
        return True


def _folder(file: str) -> str:
    """The partition folder's name, such as ``crawl_date=2024-03-01``."""
    return file.rsplit("/", 2)[1]


def _by_day(rows: DataFrame) -> DataFrame:
    files = rows.groupBy("crawl_date", "file", "bytes").agg(F.count("*").alias("rows"))
    return files.groupBy("crawl_date").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
