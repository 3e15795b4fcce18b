"""Channel reports over Bronze: current totals, shares, leaders, name variants.

Channel names are display names compared exactly (case and white space count;
null is a group of its own), as the messages carry no channel id.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import day_bucket, parse_observed, pick_key, week_start
from vidpulse.operators.observations import observations
from vidpulse.operators.sequences import global_rank
from vidpulse.operators.snapshots import NEWEST, latest_snapshot
from vidpulse.session import materialize


def newest_per_video(bronze: DataFrame) -> DataFrame:
    """Each video's newest snapshot (rows with a video id)."""
    return latest_snapshot(bronze.where(F.col("video_id").isNotNull()))


def engagement_rate(bronze: DataFrame) -> DataFrame:
    """Likes per view at each video's newest snapshot (null for 0 or unknown views)."""
    newest = newest_per_video(bronze)
    rate = F.when(F.col("viewCount") != 0, F.col("likeCount") / F.col("viewCount"))
    return newest.select("video_id", "channel", "viewCount", "likeCount", rate.cast("double").alias("like_rate"))


def channel_latest_totals(bronze: DataFrame) -> DataFrame:
    """Per channel, from each video's newest snapshot: videos, total and peak views, total likes."""
    newest = newest_per_video(bronze)
    return newest.groupBy("channel").agg(
        F.count("*").alias("videos"),
        F.coalesce(F.sum("viewCount"), F.lit(0)).cast("long").alias("total_views"),
        F.coalesce(F.sum("likeCount"), F.lit(0)).cast("long").alias("total_likes"),
        F.max("viewCount").alias("max_views"),
    )


def channel_report_by_id(bronze: DataFrame, owners: DataFrame) -> DataFrame:
    """Current videos, views and likes per channel id, named as on the channel's newest snapshot.

    Videos whose owner is unknown are grouped by channel name instead.
    """
    owned = newest_per_video(bronze).join(owners.select("video_id", "channel_id"), "video_id", "left")
    unowned_name = F.when(F.col("channel_id").isNull(), F.col("channel"))
    newest = F.min(F.struct(pick_key(owned.schema, NEWEST).alias("order"), "channel"))
    return (
        owned.groupBy("channel_id", unowned_name.alias("_name"))
        .agg(
            newest["channel"].alias("channel"),
            F.count("*").alias("videos"),
            F.sum("viewCount").alias("total_views"),
            F.sum("likeCount").alias("total_likes"),
            F.max("viewCount").alias("max_views"),
        )
        .drop("_name")
    )


def channel_share_of_views(bronze: DataFrame) -> DataFrame:
    """Each channel's share of all current views, ranked.

    The per-channel totals are materialised once; the grand total is a one-row
    aggregate over them, joined by broadcast. The rank is computed over range
    partitions of the totals (``sequences.global_rank``), not in one task.
    """
    totals = materialize(
        newest_per_video(bronze)
        .groupBy("channel")
        .agg(F.coalesce(F.sum("viewCount"), F.lit(0)).cast("long").alias("total_views"))
    )
    grand = totals.agg(F.sum("total_views").alias("_all"))
    order = [F.col("total_views").desc(), F.col("channel").asc_nulls_last()]
    share = F.when(F.col("_all") != 0, F.col("total_views") / F.col("_all"))
    ranked = global_rank(totals.crossJoin(F.broadcast(grand)), order)
    return ranked.select("rank", "channel", "total_views", share.cast("double").alias("share"))


def channel_daily_leaders(bronze: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` channels with the most views each UTC day (sum of each video's daily peak)."""
    obs = observations(bronze, require_views=True).where(F.col("channel").isNotNull())
    peaks = obs.groupBy(day_bucket("observed").alias("day"), "channel", "video_id").agg(
        F.max("viewCount").alias("peak")
    )
    daily = peaks.groupBy("day", "channel").agg(F.sum("peak").cast("long").alias("views"))
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("channel").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "channel", "views")


def channel_distinct_videos(bronze: DataFrame) -> DataFrame:
    """Per channel: distinct videos, snapshots and the first/last valid observation text."""
    valid = F.when(parse_observed("ingested_at").isNotNull(), F.col("ingested_at"))
    return bronze.groupBy("channel").agg(
        F.countDistinct("video_id").alias("videos"),
        F.count("*").alias("snapshots"),
        F.min(valid).alias("first_seen"),
        F.max(valid).alias("last_seen"),
    )


def weekly_channel_report(bronze: DataFrame) -> DataFrame:
    """Per Monday-week and channel: videos, snapshots, peak views, views gained in the week.

    Two aggregation levels, no join: per (week, channel, video) the row count and
    the views range, then per (week, channel) their sums.
    """
    obs = observations(bronze)
    per_video = obs.groupBy(week_start("observed").alias("week_start"), "channel", "video_id").agg(
        F.count("*").alias("_rows"),
        F.max("viewCount").alias("_hi"),
        F.min("viewCount").alias("_lo"),
    )
    return per_video.groupBy("week_start", "channel").agg(
        F.count("*").alias("videos"),
        F.sum("_rows").cast("long").alias("snapshots"),
        F.max("_hi").alias("peak_views"),
        F.sum(F.coalesce(F.col("_hi") - F.col("_lo"), F.lit(0))).cast("long").alias("views_gained"),
    )


def approx_view_quantiles_by_channel(bronze: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of current views per channel.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches across tasks; with ``accuracy`` 10,000 the rank error is at most
    1/10,000 of the group size. It returns the first value whose rank reaches the
    fraction asked for; asking for 0.0099 less finds a value within 0.01 of it
    wherever there is one.
    """
    newest = newest_per_video(bronze)
    q = F.percentile_approx("viewCount", [0.4901, 0.8901], accuracy)
    return newest.groupBy("channel").agg(F.count("*").alias("videos"), q.alias("_q")).select(
        "channel",
        "videos",
        F.col("_q")[0].alias("p50_views"),
        F.col("_q")[1].alias("p90_views"),
    )


def channel_name_variants(bronze: DataFrame) -> DataFrame:
    """Channel names that differ only in case, white space or Unicode form.

    Snapshots are counted per raw name first (a two-phase aggregation), so the
    Python normaliser runs once per distinct name, in Arrow batches.
    """
    per_name = bronze.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count("*").alias("_rows")
    )

    # The normal form: NFKC, trimmed, inner white space runs made one space,
    # lower-cased. Defined here, self-contained, so that it is shipped to the
    # Python workers by value and the workers need not import this package.
    def normalise_names(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda s: None if s is None else " ".join(ud.normalize("NFKC", s).split()).lower())

    normalise = F.pandas_udf(normalise_names, "string")
    named = per_name.withColumn("normal_channel", normalise("channel"))
    grouped = named.groupBy("normal_channel").agg(
        F.array_sort(F.collect_list("channel")).alias("variants"),
        F.sum("_rows").cast("long").alias("snapshots"),
    )
    return grouped.withColumn("variant_count", F.size("variants").cast("long")).where(
        F.col("variant_count") >= 2
    ).select("normal_channel", "variant_count", "variants", "snapshots")
