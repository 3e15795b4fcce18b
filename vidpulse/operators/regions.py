"""Reports across chart regions, from nested API responses."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import day_bucket
from vidpulse.functions.counters import integer_or_null
from vidpulse.operators.responses import listed_videos
from vidpulse.session import materialize


def best_chart_position(responses: DataFrame) -> DataFrame:
    """Per video and region: best position, listings, first and last poll time."""
    listed = listed_videos(responses)
    return listed.groupBy("video_id", "region").agg(
        F.min("position").alias("best_position"),
        F.count("*").alias("listings"),
        F.min("polled_at").alias("first_polled"),
        F.max("polled_at").alias("last_polled"),
    )


def multi_region_videos(responses: DataFrame) -> DataFrame:
    """Videos listed in two or more regions, with the sorted regions and distinct polls.

    ``collect_set`` of regions is bounded by the number of chart regions; the
    distinct poll count is planned as a two-phase distinct aggregation.
    """
    listed = listed_videos(responses)
    per_video = listed.groupBy("video_id").agg(
        F.array_sort(F.collect_set("region")).alias("regions"),
        F.countDistinct("poll_id").alias("polls"),
    )
    return per_video.withColumn("region_count", F.size("regions").cast("long")).where(
        F.col("region_count") >= 2
    ).select("video_id", "region_count", "regions", "polls")


def region_overlap(responses: DataFrame) -> DataFrame:
    """Shared and union video counts, and Jaccard index, per pair of regions.

    Videos are first reduced to their set of regions and counted per distinct
    set, so region pairs are expanded once per distinct set (bounded by the
    number of regions), never per video and never as a cross join of videos.
    The union is ``|A| + |B| - shared``, with ``|A|`` from a per-region count;
    Spark broadcasts those small sides only when its size estimate allows.
    """
    pairs = materialize(listed_videos(responses).select("region", "video_id").distinct())
    sets = pairs.groupBy("video_id").agg(F.array_sort(F.collect_set("region")).alias("regions"))
    per_set = sets.groupBy("regions").agg(F.count("*").alias("_videos"))
    a = per_set.select("regions", "_videos", F.posexplode("regions").alias("_i", "region_a"))
    expanded = a.select(
        "region_a", "_videos", F.explode(F.slice("regions", F.col("_i") + 2, F.size("regions"))).alias("region_b")
    )
    shared = expanded.groupBy("region_a", "region_b").agg(F.sum("_videos").cast("long").alias("shared_videos"))
    sizes = pairs.groupBy("region").agg(F.count("*").alias("_n"))
    sa = sizes.select(F.col("region").alias("region_a"), F.col("_n").alias("_na"))
    sb = sizes.select(F.col("region").alias("region_b"), F.col("_n").alias("_nb"))
    joined = shared.join(sa, "region_a").join(sb, "region_b")
    union = (F.col("_na") + F.col("_nb") - F.col("shared_videos")).cast("long")
    return joined.select(
        "region_a",
        "region_b",
        "shared_videos",
        union.alias("union_videos"),
        (F.col("shared_videos") / union).cast("double").alias("jaccard"),
    )


def region_channel_cube(responses: DataFrame) -> DataFrame:
    """Listings, distinct videos and their views by day, region and channel, with every subtotal.

    ``by_day``, ``by_region`` and ``by_channel`` tell a subtotal from a group of null
    values. Each video counts with its largest views in the group, so it is part of
    all eight groupings first; what these add up to is then a plain sum.
    """
    items = responses.select(F.to_date(day_bucket("polled_at")).alias("day"), "region", F.explode("items").alias("item"))
    listed = items.where("item.id IS NOT NULL").select(
        "day",
        "region",
        F.col("item.snippet.channelTitle").alias("channel"),
        F.col("item.id").alias("video_id"),
        integer_or_null("item.statistics.viewCount").alias("seen"),
    )
    keys = ["day", "region", "channel"]
    # One row per day, region, channel and video first: eight times as many are fewer than eight times all listings.
    listed = listed.groupBy(*keys, "video_id").agg(F.count("*").alias("listings"), F.max("seen").alias("seen"))
    sets = [[*(key for key, used in zip(keys, chosen) if used), "video_id"] for chosen in product((True, False), repeat=3)]
    videos = listed.groupingSets([[F.col(c) for c in some] for some in sets], *keys, "video_id").agg(
        *((F.grouping(key) == 0).alias(f"by_{key}") for key in keys), F.sum("listings").alias("listings"), F.max("seen").alias("seen")
    )
    return videos.groupBy(*(f"by_{key}" for key in keys), *keys).agg(
        F.sum("listings").alias("listings"), F.count("video_id").alias("videos"), F.sum(F.coalesce("seen", F.lit(0))).alias("views")
    )
