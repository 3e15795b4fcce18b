"""Per-key sequence windows that do not put a hot key in one task.

``lag`` and running sums over each video's observations are classic window
functions, but a window partitioned by video alone puts all of a hot video's
rows in one task. Here the sequence is cut into segments (for example one per
UTC day): the window runs per (key, segment), and a small carry table with one
row per (key, segment) supplies what a segment needs from the segments before
it: the last row of the previous segment for ``lag``, and the total of the
earlier segments for cumulative sums. The carry table has one row per key and
segment, so its own window is tiny; the large side is joined to it on
(key, segment), which the large side's window has already partitioned it by.

The input is read twice (once for the carry aggregate, once for the window),
so callers pass a materialised input (see ``session.materialize``) rather than
a long lineage that Spark would compute twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.session import materialize

SEGMENT = "_segment"


def _last_key(order: Sequence[str]):
    # Ascending order with nulls last is the ascending order of (is null, value).
    parts = []
    for i, c in enumerate(order):
        parts += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    return parts


def _join_carry(local: DataFrame, carry: DataFrame, key: str, null_safe: bool) -> DataFrame:
    """Left join on (key, segment). Equi-join on the plain columns keeps the large
    side's partitioning; ``null_safe`` also matches a null key to the null key."""
    if not null_safe:
        return local.join(carry, [key, SEGMENT], "left")
    c = carry.withColumnRenamed(key, "_carry_key").withColumnRenamed(SEGMENT, "_carry_segment")
    cond = local[key].eqNullSafe(c["_carry_key"]) & (local[SEGMENT] == c["_carry_segment"])
    return local.join(c, cond, "left").drop("_carry_key", "_carry_segment")


def previous_row(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    cols: Sequence[str],
    segment,
    prefix: str = "prev_",
    null_safe: bool = False,
) -> DataFrame:
    """Add ``prefix + c`` holding the previous row's ``c`` within each key.

    Rows are ordered by the ``order`` columns, ascending with nulls last;
    ``segment`` must not decrease along that order (a day or hour bucket of the
    leading order column).
    """
    seg = df.withColumn(SEGMENT, segment)
    lasts = seg.groupBy(key, SEGMENT).agg(
        F.max(F.struct(*_last_key(order), F.struct(*cols).alias("row"))).alias("_last")
    )
    wc = Window.partitionBy(key).orderBy(SEGMENT)
    carry = lasts.select(
        key, SEGMENT, *[F.lag(F.col(f"_last.row.{c}")).over(wc).alias(f"_carry_{c}") for c in cols]
    )
    w = Window.partitionBy(key, SEGMENT).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    local = seg.withColumns(
        {"_first": F.row_number().over(w) == 1, **{f"_lag_{c}": F.lag(c).over(w) for c in cols}}
    )
    joined = _join_carry(local, carry, key, null_safe)
    out = joined.withColumns(
        {
            f"{prefix}{c}": F.when(F.col("_first"), F.col(f"_carry_{c}")).otherwise(F.col(f"_lag_{c}"))
            for c in cols
        }
    )
    return out.drop("_first", *[f"_lag_{c}" for c in cols], *[f"_carry_{c}" for c in cols], SEGMENT)


def running_sum(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    segment,
    name: str,
    null_safe: bool = False,
) -> DataFrame:
    """Add ``name``: the running sum of ``value`` within each key, in ``order``.

    Each segment sums locally; the carry adds the totals of the key's earlier
    segments (a grouped sum with map-side combining, then a tiny window).
    """
    seg = df.withColumn(SEGMENT, segment)
    totals = seg.groupBy(key, SEGMENT).agg(F.sum(value).alias("_total"))
    wc = Window.partitionBy(key).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(key, SEGMENT, F.coalesce(F.sum("_total").over(wc), F.lit(0)).alias("_before"))
    w = Window.partitionBy(key, SEGMENT).orderBy(*[F.col(c).asc_nulls_last() for c in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = seg.withColumn("_local", F.sum(value).over(w))
    joined = _join_carry(local, carry, key, null_safe)
    return joined.withColumn(name, F.col("_local") + F.col("_before")).drop("_local", "_before", SEGMENT)


def global_rank(df: DataFrame, order: Sequence, name: str = "rank", segments: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... over all rows in ``order`` (sort expressions), without one task.

    ``row_number()`` over an unpartitioned window moves every row to one task.
    Here the rows are range-partitioned on the sort order (sampled bounds,
    materialised once so the ranges stay fixed), numbered within each range, and
    offset by the row counts of the ranges before (one row per range, broadcast).
    Ties in ``order`` are numbered in an arbitrary but fixed order, as with
    ``row_number``; make ``order`` total for a deterministic result.
    """
    n = segments or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy("_range").agg(F.count("*").alias("_rows"))
    offsets = counts.select(
        "_range",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_range", "_offset", "_local")
    )
