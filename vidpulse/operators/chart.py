"""Chart presence: tenure, positions, runs and title history from Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import day_bucket, hour_bucket, parse_observed, parse_published
from vidpulse.operators.observations import observations
from vidpulse.operators.sequences import previous_row, running_sum
from vidpulse.session import materialize


def chart_tenure(bronze: DataFrame) -> DataFrame:
    """First and last observation, snapshots, distinct hours and days per video.

    Rows are reduced to hours, then to days, so that nothing has to be counted as distinct.
    """
    span = [F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    hours = observations(bronze).groupBy("video_id", hour_bucket("observed").alias("hour")).agg(
        F.min("observed").alias("first_seen"), F.max("observed").alias("last_seen"), F.count("*").alias("snapshots")
    )
    days = hours.groupBy("video_id", day_bucket("hour").alias("day")).agg(
        *span, F.sum("snapshots").alias("snapshots"), F.count("*").alias("observed_hours")
    )
    return days.groupBy("video_id").agg(
        *span,
        F.sum("snapshots").alias("snapshots"),
        F.sum("observed_hours").alias("observed_hours"),
        F.count("*").alias("observed_days"),
    )


def time_to_chart(bronze: DataFrame) -> DataFrame:
    """Hours from a video's (earliest parsable) publication to its first observation."""
    obs = observations(bronze)
    per_video = obs.groupBy("video_id").agg(
        F.min(parse_published("published_at")).alias("published"),
        F.min("observed").alias("first_seen"),
    )
    hours = (F.unix_micros("first_seen") - F.unix_micros("published")) / F.lit(3_600_000_000.0)
    return per_video.select("video_id", "published", "first_seen", hours.alias("hours_to_chart"))


def chart_positions(bronze: DataFrame) -> DataFrame:
    """Position of each video within each chart snapshot (one ``ingested_at``), by views."""
    rows = bronze.where(
        F.col("video_id").isNotNull() & parse_observed("ingested_at").isNotNull()
    )
    views = rows.groupBy("ingested_at", "video_id").agg(F.max("viewCount").alias("views"))
    w = Window.partitionBy("ingested_at").orderBy(F.col("views").desc_nulls_last(), F.col("video_id").asc())
    return views.withColumn("position", F.row_number().over(w).cast("int"))


def position_changes(bronze: DataFrame) -> DataFrame:
    """Moves between a video's consecutive chart snapshots (positive means up).

    The previous snapshot comes from a segmented scan per video and UTC day.
    """
    positions = materialize(chart_positions(bronze))
    day = F.substring("ingested_at", 1, 10)
    prev = previous_row(positions, "video_id", ["ingested_at"], ["ingested_at", "position"], day)
    return prev.where(F.col("prev_ingested_at").isNotNull()).select(
        "video_id",
        "ingested_at",
        "prev_ingested_at",
        "prev_position",
        "position",
        (F.col("prev_position") - F.col("position")).alias("moved"),
    )


def new_entries_per_hour(bronze: DataFrame) -> DataFrame:
    """Number of videos whose first observation falls in each hour."""
    first = observations(bronze).groupBy("video_id").agg(F.min("observed").alias("entered"))
    return first.groupBy(hour_bucket("entered").alias("hour")).agg(F.count("*").alias("new_videos"))


def chart_runs(bronze: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Continuous runs on the chart; a gap of more than ``gap_seconds`` starts a new run.

    Works on distinct observation times. The previous time and the run number
    come from a segmented scan per video and UTC day (see ``sequences``), so a
    video that is on every poll is split over its days.
    """
    times = materialize(observations(bronze).select("video_id", "observed").distinct())
    day = day_bucket("observed")
    prev = previous_row(times, "video_id", ["observed"], ["observed"], day)
    gap = F.unix_seconds("observed") - F.unix_seconds("prev_observed")
    starts = materialize(prev.withColumn("_start", F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0)))
    numbered = running_sum(starts, "video_id", ["observed"], "_start", day, "run_number")
    return numbered.groupBy("video_id", F.col("run_number").cast("int").alias("run_number")).agg(
        F.min("observed").alias("run_start"),
        F.max("observed").alias("run_end"),
        F.count("*").alias("observations"),
    )


def video_title_history(bronze: DataFrame) -> DataFrame:
    """Versions of each video's (title, channel) over all of Bronze."""
    return title_versions(observations(bronze))


def title_versions(observed: DataFrame) -> DataFrame:
    """Versions of each video's (title, channel): one per run of unchanged values.

    Rows are ordered by observation time, then title and channel (nulls last).
    Repeated (time, title, channel) rows cannot start a version, so they are
    collapsed first; a version starts where the pair differs (null-safe) from
    the previous row. The previous row and the version number come from a
    segmented scan per video and UTC day; each version's end is the next
    version's start, found by an equi-join on the version number.
    """
    rows = materialize(observed.select("video_id", "observed", "title", "channel").distinct())
    day = day_bucket("observed")
    order = ["observed", "title", "channel"]
    prev = previous_row(rows, "video_id", order, ["observed", "title", "channel"], day)
    same = F.col("prev_title").eqNullSafe(F.col("title")) & F.col("prev_channel").eqNullSafe(F.col("channel"))
    marked = materialize(prev.withColumn("_new", F.when(F.col("prev_observed").isNull() | ~same, 1).otherwise(0)))
    versioned = materialize(
        running_sum(marked, "video_id", order, "_new", day, "version")
        .where(F.col("_new") == 1)
        .select("video_id", F.col("version").cast("int").alias("version"), "title", "channel",
                F.col("observed").alias("valid_from"))
    )
    # Version numbers are consecutive, so the next version is an equi-join on
    # (video, version + 1): no per-video window, however many versions a video has.
    following = versioned.select(
        "video_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    return versioned.join(following, ["video_id", "version"], "left").select(
        "video_id",
        "version",
        "title",
        "channel",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
