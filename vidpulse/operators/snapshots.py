"""Snapshot cleaning, ordered dedup and merges into Silver.

Dedup keeps one row per key with ``row_number() = 1`` over a window. Spark
plans that as a ``WindowGroupLimit`` on both sides of the shuffle: every map
task first keeps only its best row per key, so a hot video that holds a third
of all snapshots sends one row per map task, not all its rows, to the reducer.

Merges never rewrite Silver. The insert-only merge is an anti join of the new
rows against Silver's keys (null-safe, so a null key matches a null key), and
the result is appended; matched rows are untouched and a rerun inserts nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import By, hour_bucket, parse_observed, parse_published, pick_key, window_order
from vidpulse.schemas import BRONZE_FIELDS, SILVER_FIELDS

KEYS = ("video_id",)

# Earliest snapshot first; ties fall to the remaining columns, text by code point.
FIRST = [
    By("ingested_at"),
    By("viewCount"),
    By("likeCount"),
    By("title"),
    By("channel"),
    By("published_at"),
    By("processing_time"),
]

# Newest snapshot first (descending observation and counters), same tie-breaks.
NEWEST = [
    By("ingested_at", True),
    By("viewCount", True),
    By("likeCount", True),
    By("title"),
    By("channel"),
    By("published_at"),
    By("processing_time"),
]


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[By]) -> DataFrame:
    """One row per key (nulls form one group): the first by ``order``, nulls last."""
    w = Window.partitionBy(*keys).orderBy(*window_order(list(order)))
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def dedup_by_key(
    df: DataFrame, keys: Sequence[str] = KEYS, order: Sequence[By] | None = None, keep: str = "first"
) -> DataFrame:
    """One row per key: the first (``keep="first"``) or newest (``keep="last"``) snapshot.

    ``order`` overrides the snapshot ordering; ``keep`` then picks its first row.
    """
    if order is None:
        order = FIRST if keep == "first" else NEWEST
    return keep_one(df, keys, order)


def first_snapshot(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each key's earliest snapshot (what the Silver load keeps)."""
    return keep_one(df, keys, FIRST)


def latest_snapshot(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each key's newest snapshot: current title, channel and counters."""
    return keep_one(df, keys, NEWEST)


def thin(bronze: DataFrame, before: dt.datetime) -> DataFrame:
    """Bronze with at most three snapshots per video and hour observed before ``before``: first, newest and peak.

    First and newest snapshots and hourly peaks stay as they are. Later rows and
    rows without a valid observation time are all kept.
    """
    timed = bronze.withColumn("observed", parse_observed("ingested_at"))
    old = F.coalesce(F.col("observed") < F.lit(before).cast("timestamp"), F.lit(False))
    rest = [By(c) for c in ("title", "channel", "published_at", "processing_time")]
    orders = [
        [By("observed"), By("viewCount"), By("likeCount"), *rest],
        [By("observed", True), By("viewCount", True), By("likeCount", True), *rest],
        [By("viewCount", True), By("observed"), By("likeCount", True), *rest],
    ]
    row = F.struct(*bronze.columns).alias("row")
    picks = [F.min(F.struct(pick_key(timed.schema, order).alias("order"), row))["row"] for order in orders]
    hours = timed.where(old).groupBy("video_id", hour_bucket("observed").alias("hour"))
    kept = hours.agg(F.array_distinct(F.array(*picks)).alias("rows")).select(F.inline("rows"))
    return timed.where(~old).select(*bronze.columns).unionByName(kept)


def bronze_columns(df: DataFrame) -> DataFrame:
    """Project a (possibly widened) Bronze batch to the eight Bronze columns."""
    return df.select(*BRONZE_FIELDS)


def cast_counters(df: DataFrame, cols: Sequence[str] = ("viewCount", "likeCount")) -> DataFrame:
    """Counters as longs; text that is not a number becomes null instead of failing."""
    return df.withColumns({c: F.col(c).try_cast("long") for c in cols})


def to_silver_rows(snapshots: DataFrame, ingestion_time: Column) -> DataFrame:
    """Type deduplicated Bronze rows as Silver rows stamped with the run time."""
    typed = cast_counters(bronze_columns(snapshots)).withColumn(
        "published_at", parse_published("published_at")
    )
    return typed.withColumn("ingestion_time", ingestion_time).select(*SILVER_FIELDS)


def silver_candidates(bronze: DataFrame, ingestion_time: Column) -> DataFrame:
    """Clean Bronze into one Silver row per video (earliest snapshot)."""
    return to_silver_rows(first_snapshot(bronze_columns(bronze)), ingestion_time)


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return F.expr("true") if not keys else _and([left[k].eqNullSafe(right[k]) for k in keys])


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def new_rows(target: DataFrame, source: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Source rows whose key is absent from the target, null matching null."""
    target_keys = target.select(*keys)
    return source.join(target_keys, key_match(source, target_keys, keys), "left_anti")


def insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Insert-only merge as a pure result: target rows unchanged plus new keys."""
    return target.unionByName(new_rows(target, source, keys))


def upsert_order() -> list[Column]:
    # Newest wins; on a full tie the existing (target) row wins, then least text.
    return [
        F.col("ingested_at").desc_nulls_last(),
        F.col("viewCount").desc_nulls_last(),
        F.col("likeCount").desc_nulls_last(),
        F.col("_from_source").asc(),
        F.col("title").asc_nulls_last(),
        F.col("channel").asc_nulls_last(),
        F.col("processing_time").asc_nulls_last(),
        F.col("published_at").asc_nulls_last(),
        F.col("ingestion_time").asc_nulls_last(),
    ]


def upsert_latest(
    target: DataFrame, source: DataFrame, ingestion_time: Column, keys: Sequence[str] = KEYS
) -> DataFrame:
    """True upsert: each key ends with its newest snapshot, whichever side holds it.

    ``source`` holds Bronze rows. Pooling both sides and keeping the newest makes
    the result independent of the order in which source batches are applied.
    """
    src = cast_counters(bronze_columns(source)).withColumns(
        {"published_at": parse_published("published_at"), "ingestion_time": ingestion_time}
    ).select(*SILVER_FIELDS)
    pooled = target.select(*SILVER_FIELDS).withColumn("_from_source", F.lit(0)).unionByName(
        src.withColumn("_from_source", F.lit(1))
    )
    w = Window.partitionBy(*keys).orderBy(*upsert_order())
    return (
        pooled.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .drop("_rank", "_from_source")
    )
