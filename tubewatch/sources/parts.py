"""Tables kept in parts, so that a small batch doesn't rewrite a large table.

A part is a folder of its own, for example one day.  A version of the table is a
list of such folders, recorded beside them: a batch writes new folders for the
parts it touches, and the next version takes all others over as they are.
Readers see a version whole or not at all, and a new session goes on from the
last one whatever its catalog knows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubewatch.sources.catalog import Record


class PartedTable:
    """A table with columns ``schema``, cut into parts by the values of column ``by``."""

    def __init__(self, spark: SparkSession, root: str, schema: str, by: str):
        self.spark, self.root, self.schema, self.by = spark, root, schema, by
        self.record = Record(spark, f"{root}-versions")
        self.written: set[str] = set()

    def folders(self, below: int | None = None) -> dict[str, str]:
        """The folder of every part, now or before batch ``below``."""
        found = self.record.latest(below)
        return json.loads(found[1]) if found else {}

    def rows(self, parts: Iterable[str] | None = None, below: int | None = None) -> DataFrame:
        """The table, or only some parts of it, now or as it was before batch ``below``."""
        folders = self.folders(below)
        chosen = folders if parts is None else folders.keys() & set(parts)
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{folders[p]}" for p in sorted(chosen)])

    def replace(self, rows: DataFrame, parts: Iterable[str], batch_id: int) -> None:
        """Put ``rows`` in the place of all rows of ``parts``; a part without rows goes.

        A batch that runs again starts from the version before it.
        """
        version = f"v{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        (rows.withColumn("part", F.col(self.by).cast("string")).hint("rebalance", "part")
         .write.partitionBy("part").parquet(f"{self.root}/{version}"))
        path, files = self.record.path, self.record.files
        names = [f.getPath().getName() for f in files.listStatus(path(f"{self.root}/{version}"))]
        new = {n.removeprefix("part="): f"{version}/{n}" for n in names if n.startswith("part=")}
        before, gone = self.folders(below=batch_id), set(parts)
        now = {p: f for p, f in before.items() if p not in gone} | new
        self.record.write(batch_id, json.dumps(now))
        # The version before stays for readers that are still at it.
        self.written.update(new.values())
        for old in self.written - set(now.values()) - set(before.values()):
            files.delete(path(f"{self.root}/{old}"), True)
            self.written.discard(old)


def parts_of(rows: DataFrame, by: str) -> list[str]:
    """The parts that some rows belong to."""
    return [r[0] for r in rows.select(F.col(by).cast("string")).distinct().collect()]
