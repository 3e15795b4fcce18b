"""Running totals within groups of any size, none of which has to fit one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 2_000


def part_of(order: Column, rows: int, rows_per_part: int = ROWS_PER_PART) -> Column:
    """The part of the order's range that a row falls in, about ``rows_per_part`` rows each.

    ``order`` is a 64-bit hash, so its leading bits cut any group into even
    parts that follow one another in the same order.
    """
    bits = max(0, math.ceil(math.log2(max(rows, 1) / rows_per_part)))
    return F.shiftright(order, 64 - bits) if bits else F.lit(0).cast("long")


def part_totals(df: DataFrame, group: str, part: str, value: Column) -> DataFrame:
    """One row per group and part: its total, and ``before``, the total of the group's earlier parts."""
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(group, part).agg(F.sum(value).alias("part_total"))
    return totals.withColumn("before", F.coalesce(F.sum("part_total").over(earlier), F.lit(0)))


def within_part(group: str, part: str, *order: str) -> Window:
    """Window over the rows that precede a row in its own part."""
    return Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
