"""Schemas of the message, the Bronze and Silver tables, and the API response."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven members of one snapshot message, in publishing order.
MESSAGE_FIELDS = (
    "video_id",
    "title",
    "channel",
    "published_at",
    "viewCount",
    "likeCount",
    "ingested_at",
)

MESSAGE = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("viewCount", T.LongType()),
        T.StructField("likeCount", T.LongType()),
        T.StructField("ingested_at", T.StringType()),
    ]
)

BRONZE_FIELDS = MESSAGE_FIELDS + ("processing_time",)

BRONZE = T.StructType(MESSAGE.fields + [T.StructField("processing_time", T.TimestampType())])

SILVER_FIELDS = (
    "video_id",
    "title",
    "channel",
    "published_at",
    "viewCount",
    "likeCount",
    "ingested_at",
    "processing_time",
    "ingestion_time",
)

SILVER = T.StructType(
    [
        T.StructField("video_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("viewCount", T.LongType()),
        T.StructField("likeCount", T.LongType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("processing_time", T.TimestampType()),
        T.StructField("ingestion_time", T.TimestampType()),
    ]
)

# One listed video in an API response. Counters are declared as text so that
# quoted and bare JSON numbers both load; the producer rules decide later.
RESPONSE_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "snippet",
            T.StructType(
                [
                    T.StructField("title", T.StringType()),
                    T.StructField("channelTitle", T.StringType()),
                    T.StructField("publishedAt", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "statistics",
            T.StructType(
                [
                    T.StructField("viewCount", T.StringType()),
                    T.StructField("likeCount", T.StringType()),
                ]
            ),
        ),
    ]
)

RESPONSE = T.StructType([T.StructField("items", T.ArrayType(RESPONSE_ITEM))])

# Gold table names, in the order a refresh writes them.
GOLD_TABLES = ("channel_performance", "trending_leaderboard", "hourly_growth")
