"""Forecast of views: videos of one age grow alike, so growth is learned by age over all videos."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions import hour_bucket, parse_published
from vidpulse.operators.observations import observations, peaks

STEPS = 4  # steps of age per doubling
LAST_STEP = 79  # ages up to 2**20 hours


def _age(hour, published) -> Column:
    """Age in steps: a quarter of a doubling each, counted from one hour."""
    hours = (F.unix_seconds(hour) - F.unix_seconds(published)) / 3600 + 1
    return F.least(F.log2(F.greatest(hours, F.lit(1.0))) * STEPS, F.lit(float(LAST_STEP)))


def _growth_by_age(seen: DataFrame) -> list[float]:
    """Growth of ln(1 + views) in each step of age: the median pace between videos' consecutive observed hours.

    A few absurd counts do not move a median.
    """
    w = Window.partitionBy("video_id").orderBy("hour")
    log_views = F.log1p(F.greatest("views", F.lit(0)))
    pairs = seen.select(
        F.lag("age").over(w).alias("a"), F.col("age").alias("b"), (log_views - F.lag(log_views).over(w)).alias("gain")
    ).where("b > a")
    steps = pairs.withColumn("step", F.explode(F.sequence(F.floor("a").cast("int"), F.floor("b").cast("int"))))
    pace = F.percentile_approx(F.col("gain") / (F.col("b") - F.col("a")), 0.5)
    growth = [0.0] * (LAST_STEP + 1)
    for step, middle in steps.groupBy("step").agg(pace).collect():  # one row per step of age
        growth[step] = middle
    return growth


def _grown(age: str, growth: list[float]) -> Column:
    """Growth of ln(1 + views) from publication to an age."""
    until = [sum(growth[:i]) for i in range(len(growth))]
    step = F.floor(age).cast("int")
    reached, here = (F.get(F.array(*map(F.lit, values)), step) for values in (until, growth))
    return reached + here * (F.col(age) - step)


def forecast_views(bronze: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Views of each video in its observed hours from ``cutoff`` on, forecast from what was observed before it.

    A video's last count before the cutoff grows as videos of its age do. Age
    counts from publication, or from the first observation where that is unknown.
    """
    obs = observations(bronze, require_views=True)
    before = F.col("observed") < F.lit(cutoff).cast("timestamp")
    past, later = obs.where(before), obs.where(~before)
    born = past.groupBy("video_id").agg(
        F.coalesce(F.min(parse_published("published_at")), F.min(hour_bucket("observed"))).alias("born")
    )
    seen = peaks(past, hour_bucket("observed"), "hour", "views").join(born, "video_id")
    seen = seen.withColumn("age", _age("hour", "born"))
    growth = _growth_by_age(seen)
    last = seen.groupBy("video_id", "born").agg(F.max_by(F.struct("views", "age"), "hour").alias("last"))
    ahead = peaks(later, hour_bucket("observed"), "hour", "actual_views").join(last, "video_id")
    ahead = ahead.withColumns({"age": _age("hour", "born"), "last_views": F.col("last.views"), "last_age": F.col("last.age")})
    log_views = F.log1p(F.greatest("last_views", F.lit(0))) + _grown("age", growth) - _grown("last_age", growth)
    predicted = F.greatest(F.expm1(log_views), F.lit(0.0))
    return ahead.select("video_id", "hour", "last_views", "actual_views", predicted.alias("predicted_views"))
