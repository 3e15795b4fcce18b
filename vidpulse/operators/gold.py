"""Gold tables derived from Silver, and reports over Silver.

Silver has one row per video. Each Gold table is a single aggregation or
projection; aggregations are two-phase (partial on the map side, final after
the shuffle), so a channel with many videos costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import hour_bucket
from vidpulse.operators.quantiles import exact_median


def channel_performance(silver: DataFrame) -> DataFrame:
    """Per channel (exact text; null is a group): peak views, mean likes, row count.

    ``video_count`` counts rows with a non-null ``video_id``; it is not distinct.
    """
    return silver.groupBy("channel").agg(
        F.max("viewCount").alias("max_views"),
        F.avg("likeCount").alias("avg_likes"),
        F.count("video_id").alias("video_count"),
    )


def trending_leaderboard(silver: DataFrame) -> DataFrame:
    """Silver's videos projected to six display columns, unranked and unfiltered."""
    return silver.select("video_id", "title", "channel", "viewCount", "likeCount", "published_at")


def hourly_growth(silver: DataFrame) -> DataFrame:
    """Largest view count per publication hour and video (null hour and id are groups)."""
    return silver.groupBy(hour_bucket("published_at").alias("hour"), "video_id").agg(
        F.max("viewCount").alias("max_views_hour")
    )


def top_videos(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos, ranked 1..k.

    ``orderBy().limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps its
    own top ``k`` and only those reach the final merge. The rank is numbered over
    those ``k`` rows alone.
    """
    order = [
        F.col("viewCount").desc_nulls_last(),
        F.col("likeCount").desc_nulls_last(),
        F.col("video_id").asc(),
        F.col("ingested_at").asc_nulls_last(),
    ]
    top = silver.where(F.col("video_id").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"), "video_id", "title", "channel", "viewCount", "likeCount", "published_at"
    )


def publication_hour_profile(silver: DataFrame) -> DataFrame:
    """Videos by UTC hour of day of publication, with the exact median of views.

    The median is computed with bounded state per hour (see ``quantiles``); the
    distinct video count is a two-phase distinct aggregation.
    """
    rows = silver.where(F.col("video_id").isNotNull() & F.col("published_at").isNotNull()).withColumn(
        "hour_of_day", F.hour("published_at").cast("int")
    )
    videos = rows.groupBy("hour_of_day").agg(F.countDistinct("video_id").alias("videos"))
    medians = exact_median(rows, ["hour_of_day"], "viewCount")
    return videos.join(medians, "hour_of_day", "left").select(
        "hour_of_day", "videos", F.col("median").alias("median_views")
    )


def current_channel_performance(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Channel performance on each video's newest snapshot across Silver and Bronze.

    Both sides are projected to five columns and pooled; the newest row per
    video wins (a Silver row wins a full tie), then the channel aggregation runs.
    """
    cols = ["video_id", "channel", "viewCount", "likeCount", "ingested_at"]
    pooled = silver.select(*cols, F.lit(0).alias("_side")).unionByName(
        bronze.select(*cols, F.lit(1).alias("_side"))
    )
    w = Window.partitionBy("video_id").orderBy(
        F.col("ingested_at").desc_nulls_last(),
        F.col("viewCount").desc_nulls_last(),
        F.col("likeCount").desc_nulls_last(),
        F.col("_side").asc(),
        F.col("channel").asc_nulls_last(),
    )
    newest = pooled.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
    return channel_performance(newest)
