"""Gold tables that follow Silver by adding what each refresh run has inserted.

Silver only grows, and each refresh run stamps its rows with one
``ingestion_time``. So every run leaves partial aggregates of its own rows, and a
Gold table is what they add up to. An update reads only the Silver rows of new runs.

    <state>/gold_runs/<table>/run=<micros>     a run's part of a Gold table
    <state>/gold_runs/<table>_folded/<micros>  the parts of all runs up to that one, added up
    <state>/gold_runs/done                     the runs whose parts are complete

Readers use only runs that are done, so the three tables change together. An
update that died is done again and overwrites its own parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.functions import hour_bucket
from vidpulse.operators import gold
from vidpulse.plans.lake import Lake
from vidpulse.schemas import GOLD_TABLES
from vidpulse.session import materialize, use_utc
from vidpulse.sources.tables import append_table, read_table, subfolders, table_exists

#: Partial aggregates of channel_performance, and how those of several runs add up.
_CHANNEL_SUMS = {"max_views": F.max, "likes": F.sum, "liked_videos": F.sum, "video_count": F.sum}


def _path(lake: Lake, name: str) -> str:
    return f"{lake.state('gold_runs')}/{name}"


def _parts(silver: DataFrame, name: str) -> DataFrame:
    """Each run's part of a Gold table, from Silver rows with their ``run``."""
    if name == "channel_performance":
        return silver.groupBy("run", "channel").agg(
            F.max("viewCount").alias("max_views"),
            F.sum(F.col("likeCount").cast("decimal(38,0)")).alias("likes"),
            F.count("likeCount").alias("liked_videos"),
            F.count("video_id").alias("video_count"),
        )
    if name == "hourly_growth":
        hour = hour_bucket("published_at").alias("hour")
        return silver.groupBy("run", hour, "video_id").agg(F.max("viewCount").alias("max_views_hour"))
    return silver.select("run", *gold.trending_leaderboard(silver).columns)


def _added_up(parts: DataFrame, name: str) -> DataFrame:
    """The parts of several runs as one, in the same columns without ``run``."""
    if name == "channel_performance":
        return parts.groupBy("channel").agg(*(add(c).cast(parts.schema[c].dataType).alias(c) for c, add in _CHANNEL_SUMS.items()))
    if name == "hourly_growth":
        return parts.groupBy("hour", "video_id").agg(F.max("max_views_hour").alias("max_views_hour"))
    return parts.drop("run")


def _mean(total: Column, n: Column) -> Column:
    return F.try_divide(total.cast("double"), n)


def _done(spark: SparkSession, lake: Lake) -> int | None:
    """The last run whose parts are complete."""
    if not table_exists(spark, _path(lake, "done")):
        return None
    return read_table(spark, _path(lake, "done")).agg(F.max("run")).first()[0]


def update_gold(spark: SparkSession, lake: Lake) -> int:
    """Add the Silver rows of every run since the last update to the Gold tables; returns the number of runs.

    The filter on ``ingestion_time`` reaches the scan, and a refresh appends files of
    its own, so the files of earlier runs are skipped. Doing it again changes nothing.
    """
    use_utc(spark)
    last = _done(spark, lake)
    silver = read_table(spark, lake.silver, lake.fmt)
    if last is not None:
        silver = silver.where(F.col("ingestion_time") > F.timestamp_micros(F.lit(last)))
    fresh = silver.withColumn("run", F.unix_micros("ingestion_time"))
    runs = materialize(fresh.select("run").distinct())
    n = runs.count()
    if n:
        upto = runs.agg(F.max("run")).first()[0]  # rows of a run that starts meanwhile are left to the next update
        for name in GOLD_TABLES:
            parts = _parts(fresh.where(F.col("run") <= upto), name)
            gathered = spark.sql("SELECT /*+ REBALANCE(run) */ * FROM {parts}", parts=parts)
            writer = gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("run").parquet(_path(lake, name))
        append_table(runs, _path(lake, "done"))
    return n


def _read_parts(spark: SparkSession, lake: Lake, name: str, upto: int) -> DataFrame:
    """The parts that add up to a Gold table after the run ``upto``; folded ones have no ``run``."""
    folds = [int(fold) for fold in subfolders(spark, f"{_path(lake, name)}_folded", "_SUCCESS") if int(fold) <= upto]
    parts = read_table(spark, _path(lake, name)).where(F.col("run") <= upto)
    if not folds:
        return parts
    newer = parts.where(F.col("run") > max(folds))
    return newer.unionByName(read_table(spark, f"{_path(lake, name)}_folded/{max(folds)}"), allowMissingColumns=True)


def read_gold(spark: SparkSession, lake: Lake, name: str, as_of: dt.datetime | None = None) -> DataFrame:
    """A Gold table as of the last finished run, or of the last one up to ``as_of``."""
    if name not in GOLD_TABLES:
        raise ValueError(f"unknown Gold table {name!r}; expected one of {', '.join(GOLD_TABLES)}")
    use_utc(spark)
    last = _done(spark, lake)
    if last is None:
        raise FileNotFoundError(f"no finished Gold run in {lake.root}")
    if as_of is not None:
        last = min(last, spark.range(1).select(F.unix_micros(F.lit(as_of).cast("timestamp"))).first()[0])
    total = _added_up(_read_parts(spark, lake, name, last), name)
    if name == "channel_performance":
        return total.select("channel", "max_views", _mean(F.col("likes"), F.col("liked_videos")).alias("avg_likes"), "video_count")
    return total


def fold_gold(spark: SparkSession, lake: Lake) -> None:
    """Add up the parts of all finished runs, so that readers open one part instead of many.

    Readers switch to the folded part once it is complete. The runs' own parts stay for
    ``channel_runs`` and for reading Gold as of an earlier run.
    """
    last = _done(spark, lake)
    for name in GOLD_TABLES if last is not None else ():
        if str(last) not in subfolders(spark, f"{_path(lake, name)}_folded", "_SUCCESS"):
            _added_up(_read_parts(spark, lake, name, last), name).write.mode("overwrite").parquet(f"{_path(lake, name)}_folded/{last}")


def channel_runs(spark: SparkSession, lake: Lake) -> DataFrame:
    """How each run changed the channels it had rows for: their figures up to and including that run.

    Sums run over a channel's partial aggregates, one for each run.
    """
    parts = read_table(spark, _path(lake, "channel_performance")).where(F.col("run") <= _done(spark, lake))
    so_far = Window.partitionBy("channel").orderBy("run")
    sums = {c: add(c).over(so_far) for c, add in _CHANNEL_SUMS.items()}
    return parts.select(
        F.timestamp_micros("run").alias("run_time"),
        "channel",
        sums["max_views"].alias("max_views"),
        _mean(sums["likes"], sums["liked_videos"]).alias("avg_likes"),
        sums["video_count"].alias("video_count"),
    )
