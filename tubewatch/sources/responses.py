"""Landed API responses: one row per response, bodies decoded with declared schemas.

Identical response rows count once.  A body is valid when it parses as JSON
and holds nothing else; invalid bodies contribute nothing to decoded views and
are reported by :func:`bad_bodies`.

Every function also takes responses that :func:`decode` has decoded, such as the
ones that ``streaming.responses`` stores: they are distinct and aren't parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubewatch import schemas

BODY_SCHEMAS = {
    "channels": schemas.CHANNELS_BODY,
    "playlistItems": schemas.PLAYLIST_ITEMS_BODY,
    "videos": schemas.VIDEOS_BODY,
}


def with_validity(responses: DataFrame) -> DataFrame:
    """Add ``valid``: the body is one JSON value.

    Wrapped in brackets, such a body is an array of one element; text after the
    value makes the array malformed or longer.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<string>",
                          {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})
    return responses.withColumn("valid", F.coalesce(F.size(wrapped) == 1, F.lit(False)))


def decode(responses: DataFrame) -> DataFrame:
    """Add ``valid`` and, named for each endpoint, the decoded body of its valid responses."""
    rows = with_validity(responses)
    return rows.select("*", *[
        F.when(F.col("valid") & (F.col("endpoint") == endpoint), F.from_json("body", schema)).alias(endpoint)
        for endpoint, schema in BODY_SCHEMAS.items()])


DECODED = T.StructType([*schemas.API_RESPONSES.fields, T.StructField("valid", T.BooleanType()),
                        *[T.StructField(endpoint, schema) for endpoint, schema in BODY_SCHEMAS.items()]])


def read_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Stored responses, as :func:`decode` made them."""
    return spark.read.schema(DECODED).parquet(folder).select(DECODED.fieldNames())


def decode_into(responses: DataFrame, folder: str) -> DataFrame:
    """Decode distinct responses into ``folder``, for jobs that look at them in several ways."""
    decode(responses.dropDuplicates()).write.partitionBy("valid", "endpoint").parquet(folder)
    return read_decoded(responses.sparkSession, folder)


def is_decoded(responses: DataFrame) -> bool:
    return "valid" in responses.columns


def distinct_responses(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Distinct response rows (optionally of one endpoint) with a ``valid`` flag."""
    if endpoint is not None:
        responses = responses.where(F.col("endpoint") == endpoint)
    return responses if is_decoded(responses) else with_validity(responses.dropDuplicates())


def playlist_responses(responses: DataFrame) -> DataFrame:
    """Distinct playlist pages with a ``valid`` flag and their ``next_token``."""
    rows = distinct_responses(responses, "playlistItems")
    token = (F.col("playlistItems.nextPageToken") if is_decoded(responses)
             else F.get_json_object("body", "$.nextPageToken"))
    return rows.withColumn("next_token", F.when(F.col("valid"), token))


def decoded(responses: DataFrame, endpoint: str) -> DataFrame:
    """Distinct valid responses of ``endpoint`` with the body decoded into ``b``."""
    rows = distinct_responses(responses, endpoint).where(F.col("valid"))
    body = F.col(endpoint) if is_decoded(responses) else F.from_json(F.col("body"), BODY_SCHEMAS[endpoint])
    return rows.withColumn("b", body)


def bad_bodies(responses: DataFrame) -> DataFrame:
    """The quarantine: distinct responses whose body is not valid JSON."""
    return distinct_responses(responses).where(~F.col("valid")).select(schemas.API_RESPONSES.fieldNames())


def items(responses: DataFrame, endpoint: str) -> DataFrame:
    """One row per item of every decoded body, with its zero-based ``pos``."""
    rows = decoded(responses, endpoint)
    return rows.select("crawl_id", "playlist_id", "request_no", "page_token", "fetched_at",
                       F.posexplode(F.col("b.items")).alias("pos", "item"))
