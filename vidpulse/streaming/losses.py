"""Listed videos that never reached the topic, found by joining polls and messages as streams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.functions import parse_observed
from vidpulse.functions.messages import decode_into_columns, is_one_object, parsed_document
from vidpulse.session import accept_repeated_members, use_utc
from vidpulse.sources.messages import TopicSource, read_topic_stream
from vidpulse.sources.responses import read_bodies_stream
from vidpulse.streaming.ingest import start


def listed_videos(polls: DataFrame) -> DataFrame:
    """The videos that each successful poll lists, once each: ``poll_id``, ``video_id``, ``region``, ``polled_at``."""
    document = F.struct(parsed_document("body").alias("_doc"))
    answered = polls.select("poll_id", "region", "polled_at", "body", "http_status", F.inline(F.array(document)))
    items = F.try_variant_get("_doc", "$[0].items", "array<variant>")
    ids = F.transform(items, lambda item: F.try_variant_get(item, "$.id", "variant"))
    texts = F.filter(ids, lambda i: F.schema_of_variant(i) == "STRING")
    distinct = F.array_distinct(F.transform(texts, lambda i: F.variant_get(i, "$", "string")))
    # Not a filter: failed polls have to pass a stream's watermark, as they too tell how far the polls are.
    listed = F.when((F.col("http_status") == 200) & is_one_object("body", "_doc"), distinct)
    return answered.select("poll_id", F.explode(listed).alias("video_id"), "region", "polled_at")


def deciding_messages(seen: DataFrame, within: int) -> DataFrame:
    """The messages that can decide whether a listing arrived: ``seen_id``, ``span``, ``observed``.

    Time is cut into spans of ``within`` seconds. A poll accepts messages from its
    own span, where the last one decides, and from the next, where the first one
    does. So of all messages that are read together, a video needs two per span,
    each marked with the ``span`` of the polls that it is for.
    """

    def ends(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            spans = rows.assign(span=rows["observed"] // within).groupby(["seen_id", "span"], as_index=False)["observed"]
            yield pd.concat([spans.max(), spans.min().assign(span=lambda first: first["span"] - 1)])[["seen_id", "span", "observed"]]

    found = seen.select("seen_id", F.unix_seconds("observed").alias("observed")).mapInPandas(ends, "seen_id string, span long, observed long")
    return found.withColumn("observed", F.timestamp_seconds("observed"))


def lost_videos(polls: DataFrame, records: DataFrame, within: int = 3600, lateness: int = 172_800) -> DataFrame:
    """Listed videos without a message observed from ``polled_at`` to ``within`` seconds later.

    Both streams may bring rows up to ``lateness`` seconds late. A poll is judged
    once both have gone further than that past the end of its time. Until then the
    join keeps the listing as its state, and each deciding message as long as it can
    match. They meet by video and span, so a video that is on every poll costs no
    more for each of them than others do.
    A restarted stream learns how far each side is from its next rows.
    """
    listed = listed_videos(polls.withWatermark("polled_at", f"{lateness} seconds")).dropDuplicates(["poll_id", "video_id", "polled_at"])
    seen = decode_into_columns(records).select(F.col("video_id").alias("seen_id"), parse_observed("ingested_at").alias("observed"))
    seen = deciding_messages(seen.where("seen_id IS NOT NULL AND observed IS NOT NULL"), within).withWatermark("observed", f"{lateness} seconds")
    same_span = (F.col("seen_id") == F.col("video_id")) & (F.col("span") == F.floor(F.unix_seconds("polled_at") / within))
    in_time = same_span & F.expr(f"observed >= polled_at AND observed <= polled_at + INTERVAL {within} SECONDS")
    return listed.join(seen, in_time, "left_outer").where("seen_id IS NULL").select("poll_id", "video_id", "region", "polled_at")


def lost_polls(
    spark: SparkSession, bodies: str, source: TopicSource, path: str, checkpoint: str, trigger: dict | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Append every lost video to a table once, also across restarts; ``bodies`` is the landing folder of polls."""
    use_utc(spark)
    accept_repeated_members(spark)
    found = lost_videos(read_bodies_stream(spark, bodies, "parquet"), read_topic_stream(spark, source))
    return start(found, path, checkpoint, trigger, fmt, "lost_polls")
