"""Videos that drop off the chart, reported once each by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.functions import parse_observed
from vidpulse.functions.messages import decode_into_columns
from vidpulse.session import use_utc
from vidpulse.sources.messages import TopicSource, read_topic_stream
from vidpulse.streaming.ingest import start


def finished_stays(records: DataFrame, absence: int = 3600, lateness: int = 86_400) -> DataFrame:
    """Stays on the chart that are over: ``video_id``, ``entered_at``, ``left_at``, ``observations``.

    A stay ends when a video is not observed for more than ``absence`` seconds. It is
    reported once the stream's newest observation is more than ``absence`` and
    ``lateness`` seconds past its end, so records may arrive that much late.
    Repeated observations are dropped first, which lets each stay keep only a count
    and two times as its state, however long it lasts.
    """
    observed = decode_into_columns(records).select("video_id", parse_observed("ingested_at").alias("observed"))
    kept = observed.where(F.col("video_id").isNotNull() & F.col("observed").isNotNull())
    # A session ends ``absence`` after its last time and is closed when the watermark has got there, so one
    # second more makes it "more than". A time at its very end still extends it. Times are whole seconds.
    once = kept.withWatermark("observed", f"{lateness + 1} seconds").dropDuplicates(["video_id", "observed"])
    stay = F.session_window("observed", f"{absence} seconds")
    stays = once.groupBy("video_id", stay.alias("stay")).agg(
        F.min("observed").alias("entered_at"), F.max("observed").alias("left_at"), F.count("*").alias("observations")
    )
    return stays.drop("stay")


def chart_exits(
    spark: SparkSession, source: TopicSource, path: str, checkpoint: str, trigger: dict | None = None, fmt: str = "parquet"
) -> StreamingQuery:
    """Append every finished stay to a table once, also across restarts."""
    use_utc(spark)
    return start(finished_stays(read_topic_stream(spark, source)), path, checkpoint, trigger, fmt, "chart_exits")
