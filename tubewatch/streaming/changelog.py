"""Per-micro-batch change logs for stateful streams.

A stateful query in update mode emits, per micro-batch, the keys whose value
changed.  Each batch is written to its own folder named by batch id, so a
replayed batch overwrites its own output and the log stays exactly-once.
The current table is the newest logged value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_changelog(updates: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                    interval: str = "2 seconds", output_mode: str = "update") -> StreamingQuery:
    """Start writing ``updates`` (a stateful streaming frame) to ``root/changes``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")

    writer = updates.writeStream.outputMode(output_mode).foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def latest_values(spark: SparkSession, root: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest logged value of every key (by batch id)."""
    log = spark.read.parquet(f"{root}/changes")
    newest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
