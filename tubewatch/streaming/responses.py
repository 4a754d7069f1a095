"""Landed API responses, decoded once as they arrive and stored for every crawl report.

``sources.responses.read_decoded`` reads the store.  Bodies that aren't valid JSON stand in a folder of their own, ``valid=false``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tubewatch.schemas import API_RESPONSES
from tubewatch.sources import responses as rs
from tubewatch.sources.tables import stream_path
from tubewatch.streaming.state import row_identity


def response_digest() -> F.Column:
    """A digest that only equal responses share.

    The body, nearly all of a response, is hashed as it is; only the other columns are written out as text.
    """
    others = [c for c in API_RESPONSES.fieldNames() if c != "body"]
    return F.sha2(F.concat_ws("\n", row_identity(others), F.sha2("body", 256)), 256)


def start_response_store(spark: SparkSession, landed: str, stored: str, checkpoint: str,
                         available_now: bool = False, interval: str = "2 seconds") -> StreamingQuery:
    """Decode responses that land in folder ``landed`` into folder ``stored``.

    A row equal to one that has ever landed before, NULLs being equal, is left out.
    The checkpoint keeps a digest of every response for that, spread over the
    shuffle partitions.  After a stop the stream goes on without loss or repeats.
    """
    rows = spark.readStream.schema(API_RESPONSES).parquet(stream_path(spark, landed))
    new = rows.withColumn("digest", response_digest()).dropDuplicates(["digest"]).drop("digest")
    writer = (rs.decode(new).writeStream.format("parquet").partitionBy("valid", "endpoint")
              .option("path", stored).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
