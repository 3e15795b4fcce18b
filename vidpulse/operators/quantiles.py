"""Exact medians per group without holding a group's values in one task.

``percentile`` (and ``median``) keep a map of every distinct value of a group
and merge the maps in one task per group. Here the median is found in two
passes with bounded state:

1. Per group: the count ``n`` and two approximate percentiles just below and
   above one half. ``percentile_approx`` guarantees a rank error of at most
   ``n / accuracy``, so the two values bracket the middle ranks.
2. Per group: the number of values below the bracket, and the (value, count)
   pairs inside it (about ``4 n / accuracy`` distinct values). A window over
   those few rows finds the middle ranks exactly.

The median of an even count is the mean of the two middle values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.session import materialize


def exact_median(df: DataFrame, groups: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """``groups`` plus ``median`` (double) of the non-null ``value`` per group.

    The groups must be few, as hours of the day are: one row for each is
    broadcast, so that the values need no shuffle. Groups whose values are all
    null are absent; join the result to the group list when they must appear with
    a null median.
    """
    groups = list(groups)
    vals = materialize(df.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_v")))
    margin = 2.0 / accuracy
    bounds = vals.groupBy(*groups).agg(
        F.count("*").alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_q"),
    ).select(
        *groups,
        "_n",
        F.col("_q")[0].alias("_lo"),
        F.col("_q")[1].alias("_hi"),
        # 1-based ranks of the middle value(s).
        F.floor((F.col("_n") + 1) / 2).cast("long").alias("_k1"),
        F.ceil((F.col("_n") + 1) / 2).cast("long").alias("_k2"),
    )
    bounds = F.broadcast(materialize(bounds))
    marked = vals.join(bounds, groups)
    below = marked.groupBy(*groups).agg(F.sum((F.col("_v") < F.col("_lo")).cast("long")).alias("_below"))
    inside = (
        marked.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
        .groupBy(*groups, "_v")
        .agg(F.count("*").alias("_c"))
    )
    w = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        inside.join(F.broadcast(below), groups)
        .join(bounds.select(*groups, "_k1", "_k2"), groups)
        .withColumn("_upto", F.col("_below") + F.sum("_c").over(w))
        .withColumn("_from", F.col("_upto") - F.col("_c") + 1)
    )
    # The value whose rank range [_from, _upto] holds _k1 (and _k2).
    holds = ranked.select(
        *groups,
        F.when((F.col("_from") <= F.col("_k1")) & (F.col("_k1") <= F.col("_upto")), F.col("_v")).alias("_m1"),
        F.when((F.col("_from") <= F.col("_k2")) & (F.col("_k2") <= F.col("_upto")), F.col("_v")).alias("_m2"),
    )
    return holds.groupBy(*groups).agg(
        ((F.max("_m1").cast("double") + F.max("_m2").cast("double")) / 2).alias("median")
    )
