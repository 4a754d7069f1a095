"""Declared schemas and wire constants.

Every read declares its schema: nothing is inferred, and columns are always
resolved by name.
"""

from pyspark.sql import types as T

# The stored history: one row per video per crawl, partitioned by crawl_date.
HISTORY = T.StructType([
    T.StructField("index", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("crawl_date", T.DateType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

# Messages as a topic source delivers them (the Kafka source schema).
TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Snapshot CSV files as landed: one row per file version.
SNAPSHOT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

# Landed API responses: one row per response, body kept as raw JSON text.
API_RESPONSES = T.StructType([
    T.StructField("crawl_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("playlist_id", T.StringType()),
    T.StructField("request_no", T.IntegerType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("channel_name", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("active", T.BooleanType()),
])

# Stored channel statistics: one row per channel and poll.
CHANNEL_HISTORY = T.StructType([
    T.StructField("channel_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("subscribers", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("video_count", T.LongType()),
    T.StructField("uploads_playlist", T.StringType()),
])

# Body schemas of the three API endpoints, declared rather than inferred.
CHANNELS_BODY = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("snippet", T.StructType([
            T.StructField("title", T.StringType())])),
        T.StructField("statistics", T.StructType([
            T.StructField("subscriberCount", T.StringType()),
            T.StructField("viewCount", T.StringType()),
            T.StructField("videoCount", T.StringType())])),
        T.StructField("contentDetails", T.StructType([
            T.StructField("relatedPlaylists", T.StructType([
                T.StructField("uploads", T.StringType())]))])),
    ]))),
])

PLAYLIST_ITEMS_BODY = T.StructType([
    T.StructField("nextPageToken", T.StringType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("contentDetails", T.StructType([
            T.StructField("videoId", T.StringType())])),
    ]))),
])

VIDEOS_BODY = T.StructType([
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("snippet", T.StructType([
            T.StructField("title", T.StringType()),
            T.StructField("publishedAt", T.StringType()),
            T.StructField("channelId", T.StringType())])),
        T.StructField("statistics", T.StructType([
            T.StructField("viewCount", T.StringType()),
            T.StructField("likeCount", T.StringType()),
            T.StructField("commentCount", T.StringType())])),
    ]))),
])

# Header lines of a snapshot CSV file: seven names, or nine with the ids.
HEADER_7 = "Index,Title,Published_date,Views,Likes,Comments,Timestamp"
HEADER_9 = HEADER_7 + ",Video_id,Channel_id"

# The topic the snapshot lines travel on.
SNAPSHOT_TOPIC = "video-tracking"
