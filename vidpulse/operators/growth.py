"""View growth from Bronze history: daily gains, rolling windows, leaders, trends.

All of these first reduce raw snapshots to one value per video and time
bucket (see ``observations``), then run per-video windows over the reduced
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import hour_bucket, hours_between
from vidpulse.operators.observations import (
    daily_peaks,
    hourly_peaks,
    observations,
    peaks,
    view_growth,
    with_previous,
)
from vidpulse.operators.sequences import previous_row
from vidpulse.session import materialize


def daily_view_gain(bronze: DataFrame) -> DataFrame:
    """Peak views per video and UTC day, with the gain since the previous observed day."""
    daily = with_previous(daily_peaks(bronze), "video_id", "day", ["max_views_day"])
    return daily.select(
        "video_id",
        "day",
        "max_views_day",
        (F.col("max_views_day") - F.col("prev_max_views_day")).alias("views_gained"),
        F.datediff("day", "prev_day").alias("days_elapsed"),
    )


def rolling_24h_gain(bronze: DataFrame) -> DataFrame:
    """Per video and hour: gain over the latest observed hour at least 24 hours earlier.

    A range frame ending 86,400 seconds before the current hour holds exactly the
    candidate base hours; ``max(struct(hour, views))`` over it picks the latest.
    Spark evaluates an unbounded-preceding frame incrementally.
    """
    hourly = hourly_peaks(bronze).withColumn("_sec", F.unix_seconds("hour"))
    frame = (
        Window.partitionBy("video_id")
        .orderBy("_sec")
        .rangeBetween(Window.unboundedPreceding, -86400)
    )
    base = F.max(F.struct("hour", "max_views_hour")).over(frame)
    return hourly.withColumn("_base", base).select(
        "video_id",
        "hour",
        "max_views_hour",
        F.col("_base.hour").alias("base_hour"),
        (F.col("max_views_hour") - F.col("_base.max_views_hour")).alias("gain_24h"),
    )


def peak_gain_hour(bronze: DataFrame) -> DataFrame:
    """The hour in which each video gained the most views (ties to the earliest hour)."""
    gains = view_growth(bronze).where(F.col("views_gained").isNotNull())
    w = Window.partitionBy("video_id").orderBy(F.col("views_gained").desc(), F.col("hour").asc())
    return (
        gains.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select("video_id", "hour", "views_gained", "hours_elapsed")
    )


def view_surge_alerts(bronze: DataFrame, factor: float = 2.0, least_rates: int = 3) -> DataFrame:
    """Hours in which a video gained views more than ``factor`` times as fast as is usual for it.

    ``rate`` is the gain per hour since the previous observed hour, and
    ``usual_rate`` the exact median of the video's earlier rates, of which
    there must be ``least_rates`` or more. The window sees one row per video
    and observed hour.
    """
    hourly = peaks(observations(bronze, require_views=True), hour_bucket("observed"), "hour", "views")
    gains = with_previous(hourly, "video_id", "hour", ["views"])
    rates = gains.withColumn("rate", (F.col("views") - F.col("prev_views")) / hours_between("hour", "prev_hour"))
    earlier = Window.partitionBy("video_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    judged = rates.withColumns({"usual_rate": F.percentile("rate", F.lit(0.5)).over(earlier), "_rates": F.count("rate").over(earlier)})
    surging = (F.col("_rates") >= least_rates) & (F.col("rate") > 0) & (F.col("rate") > factor * F.col("usual_rate"))
    return judged.where(surging).select("video_id", "hour", "views", "rate", "usual_rate")


def velocity_leaderboard(bronze: DataFrame, k: int = 10, window_hours: int = 24) -> DataFrame:
    """The ``k`` videos that gained the most views in the last ``window_hours`` of data.

    Snapshots are reduced once to one point per video and observation time;
    ``T`` is one global ``max`` over those points (a one-row side, broadcast). Per video, the views
    at its latest observation inside ``(T - 24h, T]`` and at its latest one at or
    before ``T - 24h`` come from one grouped ``max_by`` each; the top ``k`` is a
    ``TakeOrderedAndProject``.
    """
    obs = observations(bronze, require_views=True)
    points = materialize(obs.groupBy("video_id", "observed").agg(F.max("viewCount").alias("views")))
    latest = points.agg(F.max("observed").alias("_t"))
    cutoff = F.col("_t") - F.expr(f"INTERVAL {int(window_hours)} HOURS")
    marked = points.crossJoin(F.broadcast(latest))
    recent = F.when((F.col("observed") > cutoff) & (F.col("observed") <= F.col("_t")), F.col("observed"))
    before = F.when(F.col("observed") <= cutoff, F.col("observed"))
    per_video = marked.groupBy("video_id").agg(
        F.max_by("views", recent).alias("views_now"),
        F.max(recent).alias("_now_at"),
        F.max_by("views", before).alias("views_then"),
        F.max(before).alias("_then_at"),
    )
    scored = per_video.where(F.col("_now_at").isNotNull() & F.col("_then_at").isNotNull()).withColumn(
        "gain", F.col("views_now") - F.col("views_then")
    )
    order = [F.col("gain").desc(), F.col("video_id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "video_id", "views_then", "views_now", "gain"
    )


def views_trend_slope(bronze: DataFrame) -> DataFrame:
    """Least-squares slope of views against hours on the chart, per video.

    One grouped aggregation: ``regr_slope`` is shift-invariant, and the intercept
    at the video's first point is ``mean(y) - slope * (mean(x) - min(x))``.
    """
    obs = observations(bronze, require_views=True)
    points = obs.groupBy("video_id", "observed").agg(F.max("viewCount").alias("views"))
    x = (F.unix_micros("observed") / F.lit(3_600_000_000.0)).alias("x")
    pts = points.select("video_id", x, F.col("views").cast("double").alias("y"))
    fit = pts.groupBy("video_id").agg(
        F.count("*").alias("points"),
        F.regr_slope("y", "x").alias("views_per_hour"),
        F.avg("y").alias("_my"),
        F.avg("x").alias("_mx"),
        F.min("x").alias("_x0"),
    )
    return fit.where(F.col("points") >= 2).select(
        "video_id",
        "points",
        "views_per_hour",
        (F.col("_my") - F.col("views_per_hour") * (F.col("_mx") - F.col("_x0"))).alias("intercept"),
    )


def counter_regressions(bronze: DataFrame) -> DataFrame:
    """Observations where a video's cumulative views went down from the previous one.

    The previous observation comes from a segmented scan per video and UTC day.
    """
    obs = observations(bronze, require_views=True)
    points = materialize(obs.groupBy("video_id", "ingested_at").agg(F.max("viewCount").alias("views")))
    day = F.substring("ingested_at", 1, 10)
    prev = previous_row(points, "video_id", ["ingested_at"], ["ingested_at", "views"], day)
    return prev.where(F.col("views") < F.col("prev_views")).select(
        "video_id",
        "ingested_at",
        "views",
        "prev_ingested_at",
        "prev_views",
        (F.col("prev_views") - F.col("views")).alias("drop"),
    )
