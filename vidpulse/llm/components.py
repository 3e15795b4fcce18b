"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.session import materialize


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``keep`` chooses the neighbours that move: the larger or the smaller ones.
    The smallest neighbour is found by an aggregation, not by gathering a
    node's neighbours, so a node with very many of them is no burden.
    """
    if keep == "larger":
        near = edges.union(edges.select("b", "a")).toDF("a", "b")
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    both = near.join(smallest, "a")
    if keep == "larger":
        moved = both.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = both.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b")))
    return moved.where(F.col("a") != F.col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node on an edge: ``node``, ``root`` (its smallest node).

    ``edges`` has two columns of one sortable type; direction, repeats and
    loops don't matter. Large and small stars alternate until the edges no
    longer change, which takes a number of steps logarithmic in the size of
    the largest component. Every step is written to the shared checkpoint
    folder, which cuts the lineage.
    """
    now = materialize(edges.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while (state := now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen and state[0]:
        seen = state
        now = materialize(_to_smallest(_to_smallest(now, "larger"), "smaller").distinct())
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
