"""Stretches of steady view growth, and the hours at which the pace changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.operators.observations import hourly_peaks


def _lines_to(x: np.ndarray, y: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared residuals and slope of the least-squares line over points ``i..last``, for each ``i``.

    Sums run backwards from ``last``, in distances from it, so short pieces lose no digits.
    """
    dx, dy = (x[last::-1] - x[last]), (y[last::-1] - y[last])
    n = np.arange(1, last + 2)
    sx, sy = np.cumsum(dx), np.cumsum(dy)
    sxx = np.cumsum(dx * dx) - sx * sx / n
    sxy = np.cumsum(dx * dy) - sx * sy / n
    syy = np.cumsum(dy * dy) - sy * sy / n
    slope = np.divide(sxy, sxx, out=np.zeros_like(sxy), where=sxx > 0)
    return np.maximum(syy - slope * sxy, 0)[::-1], slope[::-1]


def steady_pieces(x: np.ndarray, y: np.ndarray, price: float = 0.01, least: int = 3) -> list[tuple[int, int, float]]:
    """Cut a series into pieces ``(first, last, slope)`` of at least ``least`` points.

    The cut minimises the residuals of all pieces' lines as a share of the variance, plus
    ``price`` for each piece. The best cut up to a point follows from the best ones
    before it, so time grows with the square of the number of points, memory with the number.
    """
    x, y = x.astype(float), y.astype(float)
    total = float(np.sum((y - y.mean()) ** 2))
    if total == 0:
        return [(0, len(x) - 1, 0.0)]
    cost = np.full(len(x) + 1, np.inf)  # of the best cut of the first so many points
    cost[0] = 0
    starts, slopes = np.zeros(len(x), int), np.zeros(len(x))
    for last in range(least - 1, len(x)):
        residuals, slope = _lines_to(x, y, last)
        firsts = last + 2 - least
        costs = cost[:firsts] + residuals[:firsts] / total + price
        best = int(np.argmin(costs))
        cost[last + 1], starts[last], slopes[last] = costs[best], best, slope[best]
    pieces, last = [], len(x) - 1
    while last >= 0:
        pieces.append((int(starts[last]), last, float(slopes[last])))
        last = int(starts[last]) - 1
    return pieces[::-1]


@F.pandas_udf(T.ArrayType(T.StructType().add("first", T.IntegerType()).add("last", T.IntegerType()).add("slope", T.DoubleType())))
def _cut(x: pd.Series, y: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("first", "last", "slope"), piece)) for piece in steady_pieces(*points)] for points in zip(x, y)], dtype=object)


def growth_change_points(bronze: DataFrame) -> DataFrame:
    """Each video's history in pieces of steady growth; a new piece starts where the pace changes.

    A video is one row with its observed hours, however many snapshots it has.
    Videos with fewer than three such hours are left out.
    """
    tasks = int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # cutting takes time, not room, so few bytes are spread too
    hourly = hourly_peaks(bronze.where("viewCount IS NOT NULL")).repartition(tasks, "video_id")
    point = F.struct("hour", (F.unix_seconds("hour") / 3600).cast("long").alias("x"), F.col("max_views_hour").alias("y"))
    series = hourly.groupBy("video_id").agg(F.array_sort(F.collect_list(point)).alias("points")).where(F.size("points") >= 3)
    pieces = series.select("video_id", "points", F.posexplode(_cut("points.x", "points.y")).alias("n", "piece"))
    first, last = F.col("piece.first"), F.col("piece.last")
    return pieces.select(
        "video_id",
        (F.col("n") + 1).alias("piece"),
        F.col("points")[first]["hour"].alias("start_hour"),
        F.col("points")[last]["hour"].alias("end_hour"),
        (last - first + 1).cast("long").alias("points"),
        F.col("piece.slope").alias("views_per_hour"),
    )
