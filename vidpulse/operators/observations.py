"""Bronze history as a time series of observations.

Every snapshot is one observation of a video's cumulative counters at the
producer's clock (``ingested_at``). These helpers keep the rows that have a
video and a valid observation time, and reduce them to one value per video and
time bucket *before* any per-video window runs. The reduction is a two-phase
aggregation, so a video that is on almost every poll contributes one partial
row per task and bucket; the windows that follow see at most one row per
video and bucket, a number bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import day_bucket, hour_bucket, hours_between, parse_observed


def observations(bronze: DataFrame, require_views: bool = False) -> DataFrame:
    """Rows with a video and a valid ``ingested_at``, with ``observed`` as a timestamp."""
    df = bronze.withColumn("observed", parse_observed("ingested_at"))
    cond = F.col("video_id").isNotNull() & F.col("observed").isNotNull()
    if require_views:
        cond = cond & F.col("viewCount").isNotNull()
    return df.where(cond)


def peaks(obs: DataFrame, bucket: Column, name: str, value: str) -> DataFrame:
    """Largest ``viewCount`` per video and bucket."""
    return obs.groupBy("video_id", bucket.alias(name)).agg(F.max("viewCount").alias(value))


def hourly_peaks(bronze: DataFrame) -> DataFrame:
    """``video_id, hour, max_views_hour`` over valid observations."""
    return peaks(observations(bronze), hour_bucket("observed"), "hour", "max_views_hour")


def daily_peaks(bronze: DataFrame) -> DataFrame:
    """``video_id, day, max_views_day`` over valid observations."""
    return peaks(observations(bronze), day_bucket("observed"), "day", "max_views_day")


def with_previous(df: DataFrame, key: str, order: str, cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``order`` and ``cols`` within each ``key``."""
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumns(
        {f"{prefix}{c}": F.lag(c).over(w) for c in [order, *cols]}
    )


def view_growth(bronze: DataFrame) -> DataFrame:
    """Peak views per video and observation hour, with the gain since the previous observed hour."""
    hourly = with_previous(hourly_peaks(bronze), "video_id", "hour", ["max_views_hour"])
    return hourly.select(
        "video_id",
        "hour",
        "max_views_hour",
        (F.col("max_views_hour") - F.col("prev_max_views_hour")).alias("views_gained"),
        hours_between("hour", "prev_hour").alias("hours_elapsed"),
    )
