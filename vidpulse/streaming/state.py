"""Stateful streams: latest snapshot per video, running aggregates.

Every job here is a Structured Streaming aggregation in update mode. State
lives in the checkpoint's state store, keyed by the grouping columns, and the
rows of the keys that changed are stored per micro-batch by
``changelog_writer``. Distinct counts cannot be kept by a streaming
aggregation, so those jobs keep one state row per (group, video) and roll the
pairs up when the table is read; the state is bounded by the number of keys,
not by the number of records. Time-bucketed jobs carry an event-time
watermark so that state of closed hours is dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.functions import By, hours_between, parse_observed, pick_key
from vidpulse.operators.observations import with_previous
from vidpulse.schemas import MESSAGE_FIELDS
from vidpulse.session import use_utc
from vidpulse.sources.messages import TopicSource, read_topic_stream
from vidpulse.sources.tables import table_exists
from vidpulse.streaming.changelog import BATCH, changelog_writer, current_rows, read_changelog
from vidpulse.streaming.ingest import decode_records

# Newest message first: observation text, then counters descending; then the
# least title, channel and publication text (nulls last).
NEWEST_MESSAGE = [
    By("ingested_at", True),
    By("viewCount", True),
    By("likeCount", True),
    By("title"),
    By("channel"),
    By("published_at"),
]


def start_update(
    df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None, name: str
) -> StreamingQuery:
    """Hand the changed rows of each micro-batch to ``write``."""
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .queryName(name)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _with_video(records: DataFrame) -> DataFrame:
    return decode_records(records).where(F.col("video_id").isNotNull())


def _observed(records: DataFrame) -> DataFrame:
    obs = _with_video(records).withColumn("_observed", parse_observed("ingested_at"))
    return obs.where(F.col("_observed").isNotNull())


def newest_per_video(decoded: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Streaming-safe pick of each video's newest message: ``min`` over a sort-key struct."""
    payload = F.struct(*MESSAGE_FIELDS, *extra)
    key = pick_key(decoded.schema, NEWEST_MESSAGE)
    best = decoded.groupBy("video_id").agg(F.min(F.struct(key.alias("k"), payload.alias("row"))).alias("_best"))
    return best.select(*[F.col(f"_best.row.{c}").alias(c) for c in (*MESSAGE_FIELDS, *extra)])


def latest_state(
    spark: SparkSession, source: TopicSource, changes_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each video's newest message; publish the changed videos of each micro-batch.

    A record that arrives late never replaces a newer one: the state holds the
    best row by observation order, not by arrival.
    """
    use_utc(spark)
    newest = newest_per_video(_with_video(read_topic_stream(spark, source)))
    return start_update(newest, changelog_writer(changes_path, ["video_id"]), checkpoint, trigger, "latest_state")


def read_latest_state(spark: SparkSession, changes_path: str) -> DataFrame:
    return current_rows(read_changelog(spark, changes_path), ["video_id"]).select(*MESSAGE_FIELDS)


def _channel_totals(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("channel").agg(
        F.max("max_views").alias("max_views"),
        F.sum("records").cast("long").alias("records"),
        F.count("*").alias("videos"),
    )


def channel_running_max(
    spark: SparkSession, source: TopicSource, changes_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running peak views, records and videos per channel; each micro-batch publishes the channels it changed.

    The state is kept per channel and video, so that videos are counted once.
    Totals are published beside it, at ``<changes_path>_totals``.
    """
    use_utc(spark)
    pairs = _with_video(read_topic_stream(spark, source)).groupBy("channel", "video_id").agg(
        F.count("*").alias("records"), F.max("viewCount").alias("max_views")
    )
    write_pairs = changelog_writer(changes_path, ["channel", "video_id"])
    write_totals = changelog_writer(f"{changes_path}_totals", ["channel"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_pairs(batch, batch_id)
        if not table_exists(batch.sparkSession, changes_path):
            return  # nothing has arrived yet
        changes = read_changelog(batch.sparkSession, changes_path)
        changed = changes.where(F.col(BATCH) == batch_id).select(F.col("channel").alias("_changed")).distinct()
        current = current_rows(changes, ["channel", "video_id"])
        write_totals(_channel_totals(current.join(changed, F.col("channel").eqNullSafe(F.col("_changed")), "left_semi")), batch_id)

    return start_update(pairs, publish, checkpoint, trigger, "channel_running_max")


def read_channel_running_max(spark: SparkSession, changes_path: str) -> DataFrame:
    totals = current_rows(read_changelog(spark, f"{changes_path}_totals"), ["channel"])
    return totals.select("channel", "max_views", "records", "videos")


def messages_per_hour(
    spark: SparkSession,
    source: TopicSource,
    changes_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    lateness: str = "24 hours",
) -> StreamingQuery:
    """Per observation hour and video: records, with a watermark of ``lateness``."""
    use_utc(spark)
    obs = _observed(read_topic_stream(spark, source)).withWatermark("_observed", lateness)
    pairs = obs.groupBy(F.window("_observed", "1 hour").alias("w"), "video_id").agg(F.count("*").alias("records"))
    out = pairs.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "video_id", "records"
    )
    return start_update(out, changelog_writer(changes_path, ["window_start", "video_id"]), checkpoint, trigger, "messages_per_hour")


def read_messages_per_hour(spark: SparkSession, changes_path: str) -> DataFrame:
    pairs = current_rows(read_changelog(spark, changes_path), ["window_start", "video_id"])
    return pairs.groupBy("window_start", "window_end").agg(
        F.sum("records").cast("long").alias("records"), F.count("*").alias("videos")
    )


def channel_hourly(
    spark: SparkSession,
    source: TopicSource,
    changes_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    lateness: str = "24 hours",
) -> StreamingQuery:
    """Snapshots and peak views per channel and observation hour, watermarked."""
    use_utc(spark)
    obs = _observed(read_topic_stream(spark, source)).withWatermark("_observed", lateness)
    agg = obs.groupBy(F.window("_observed", "1 hour").alias("w"), "channel").agg(
        F.count("*").alias("records"), F.max("viewCount").alias("max_views")
    )
    out = agg.select(F.col("w.start").alias("window_start"), "channel", "records", "max_views")
    return start_update(out, changelog_writer(changes_path, ["window_start", "channel"]), checkpoint, trigger, "channel_hourly")


def read_channel_hourly(spark: SparkSession, changes_path: str) -> DataFrame:
    return current_rows(read_changelog(spark, changes_path), ["window_start", "channel"])


def hourly_views(
    spark: SparkSession,
    source: TopicSource,
    changes_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Peak views per video and observation hour; late records update their own hour.

    There is no watermark, which would drop records that come later than it
    allows: the state keeps one row per video and hour on the chart.
    """
    use_utc(spark)
    obs = _observed(read_topic_stream(spark, source))
    agg = obs.groupBy("video_id", F.window("_observed", "1 hour").alias("w")).agg(
        F.max("viewCount").alias("max_views_hour")
    )
    out = agg.select("video_id", F.col("w.start").alias("hour"), "max_views_hour")
    return start_update(out, changelog_writer(changes_path, ["video_id", "hour"]), checkpoint, trigger, "hourly_views")


def read_view_growth(spark: SparkSession, changes_path: str) -> DataFrame:
    """Hourly growth from the streamed hourly peaks."""
    hourly = current_rows(read_changelog(spark, changes_path), ["video_id", "hour"])
    prev = with_previous(hourly, "video_id", "hour", ["max_views_hour"])
    return prev.select(
        "video_id",
        "hour",
        "max_views_hour",
        (F.col("max_views_hour") - F.col("prev_max_views_hour")).alias("views_gained"),
        hours_between("hour", "prev_hour").alias("hours_elapsed"),
    )


__all__ = [
    "channel_hourly",
    "channel_running_max",
    "latest_state",
    "messages_per_hour",
    "hourly_views",
    "read_channel_hourly",
    "read_channel_running_max",
    "read_latest_state",
    "read_messages_per_hour",
    "read_view_growth",
]
