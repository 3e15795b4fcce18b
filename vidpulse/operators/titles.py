"""Snapshots and the title history: the title at the time of a snapshot, and what a new title did for a video."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import day_bucket, parse_observed
from vidpulse.operators.observations import observations

COPIED = ("video_id", "ingested_at", "viewCount", "likeCount", "processing_time")


def titles_as_of(bronze: DataFrame, history: DataFrame) -> DataFrame:
    """Every Bronze row with the ``version``, ``title`` and ``channel`` that its video had at ``ingested_at``.

    That is the version with the greatest ``valid_from`` up to then; of several,
    the one with the greatest number. Rows without a video, a valid time or so
    early a version get nulls.

    Versions and snapshots are put in order together, for each video and UTC day
    by itself, so a video that is on every poll is spread over many tasks. What
    was valid when a day began comes from a table of one row per video and day.
    """
    timed = bronze.select(*COPIED, parse_observed("ingested_at").alias("_at"))
    findable = F.col("video_id").isNotNull() & F.col("_at").isNotNull()
    snapshots = timed.where(findable).withColumn("_row", F.lit(1))
    version = F.struct("valid_from", "version", "title", "channel")
    versions = history.where("video_id IS NOT NULL AND valid_from IS NOT NULL").select(
        "video_id", F.col("valid_from").alias("_at"), F.lit(0).alias("_row"), version.alias("_version")
    )
    both = snapshots.unionByName(versions, allowMissingColumns=True).withColumn("_day", day_bucket("_at"))

    newest = both.groupBy("video_id", "_day").agg(F.max("_version").alias("_newest"))
    earlier = Window.partitionBy("video_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    began = newest.select("video_id", "_day", F.last("_newest", ignorenulls=True).over(earlier).alias("_began"))

    so_far = Window.partitionBy("video_id", "_day").orderBy("_at", "_row", "_version.version").rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("_since", F.last("_version", ignorenulls=True).over(so_far)).where("_row = 1")
    found = placed.join(began, ["video_id", "_day"], "left").withColumn("_valid", F.coalesce("_since", "_began"))
    with_title = found.select(*COPIED, "_valid.version", "_valid.title", "_valid.channel")
    return with_title.unionByName(timed.where(~findable).select(*COPIED), allowMissingColumns=True)


def retitle_effect(history: DataFrame, bronze: DataFrame, hours: int = 72) -> DataFrame:
    """Views per hour in the ``hours`` before and after each change of a title.

    A version with the title of the one before it, such as one with only a new channel, is no
    change. A rate goes from the first to the last observation on its side and is
    null if these are not at two different times.

    Changes meet the observations of their video by UTC day, and each side is an
    aggregation, so all observations of a video never meet in one task.
    """
    before = Window.partitionBy("video_id").orderBy("version")
    versions = history.select("video_id", "version", "title", F.col("valid_from").alias("retitled_at")).distinct()
    followed = versions.withColumns({"old_title": F.lag("title").over(before), "_first": F.row_number().over(before) == 1})
    changes = followed.where(~F.col("_first") & ~F.col("title").eqNullSafe(F.col("old_title"))).select(
        "video_id", "version", "retitled_at", "old_title", F.col("title").alias("new_title")
    )
    span = F.expr(f"INTERVAL {int(hours)} HOURS")
    days = F.sequence(day_bucket(F.col("retitled_at") - span), day_bucket(F.col("retitled_at") + span))
    seen = observations(bronze, require_views=True).select("video_id", "observed", "viewCount", day_bucket("observed").alias("_day"))
    near = changes.select("video_id", "version", "retitled_at", F.explode(days).alias("_day")).join(seen, ["video_id", "_day"])
    within = near.where(F.col("observed").between(F.col("retitled_at") - span, F.col("retitled_at") + span))
    after = F.col("observed") >= F.col("retitled_at")

    def ends(side: Column, name: str) -> list[Column]:
        first = F.min(F.when(side, F.struct("observed", (-F.col("viewCount")).alias("less"))))
        return [first.alias(f"{name}_first"), F.max(F.when(side, F.struct("observed", "viewCount"))).alias(f"{name}_last")]

    def rate(name: str) -> Column:
        gained = F.col(f"{name}_last.viewCount") + F.col(f"{name}_first.less")
        elapsed = (F.unix_micros(f"{name}_last.observed") - F.unix_micros(f"{name}_first.observed")) / 3_600_000_000
        return F.try_divide(gained.cast("double"), elapsed).alias(f"rate_{name}")

    rates = within.groupBy("video_id", "version").agg(*ends(~after, "before"), *ends(after, "after"))
    return changes.join(rates.select("video_id", "version", rate("before"), rate("after")), ["video_id", "version"], "left")
