"""Pairs that have nearly all of their parts in common: words of titles, days on the chart.

Two sets match if at least four fifths of the parts that either has are in both.
The join finds every such pair, however common its parts are:

* Members with the same set are compared once, as one set.
* Different sets that match share four parts or more. With the parts of every set in
  one order, rarest first, four shared ones are then among the first few of both
  sets. So sets meet at fours of their rarest parts. Few sets that don't match have
  these in common, even if there are no more parts than the days of a month.
* Long sets, of which there are few, meet at single parts, as they would have too many fours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import day_bucket
from vidpulse.functions.text import words
from vidpulse.operators.observations import observations
from vidpulse.session import materialize

LONG = 30
TOGETHER = 4  # parts that sets of up to LONG parts meet at


def _matches(shared: Column, together: Column) -> Column:
    return shared * 5 >= together * 4


def _meeting_points(parts: Column) -> Column:
    """Keys of which two matching sets have one in common, given their parts from the rarest on."""
    size = F.size(parts)
    spare = size - F.ceil(size * 4 / 5).cast("int")  # so many parts may be missing in the other set
    first = F.slice(parts, F.lit(1), spare + TOGETHER)
    places = F.sequence(F.lit(1), F.size(first))

    def with_later(chosen: Column) -> Column:
        later = F.slice(places, chosen["last"] + 1, F.size(first))
        return F.transform(later, lambda i: F.struct(i.alias("last"), F.xxhash64(chosen["key"], F.get(first, i - 1)).alias("key")))

    fours = F.array(F.struct(F.lit(0).alias("last"), F.lit(0).cast("bigint").alias("key")))
    for _ in range(TOGETHER):
        fours = F.flatten(F.transform(fours, with_later))
    singles = F.transform(F.slice(parts, F.lit(1), spare + 1), lambda part: F.xxhash64(part))
    none = F.array().cast("array<bigint>")
    # A set that matches one of more than LONG parts has at least four fifths as many.
    return F.concat(F.when((size <= LONG) & (size >= TOGETHER), fours["key"]).otherwise(none), F.when(size * 5 >= LONG * 4, singles).otherwise(none))


def similar_sets(sets: DataFrame) -> DataFrame:
    """Matching pairs of different sets: ``id_a``, ``id_b``, ``shared``, ``together``, each pair once.

    ``sets`` has a row per set: ``id`` and ``parts``, an array without repeats.
    """
    each = sets.select("id", F.explode("parts").alias("part"))
    ranked = each.join(each.groupBy("part").count(), "part").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("count", "part"))).alias("ranked"))
    ordered = materialize(ranked.select("id", F.col("ranked.part").alias("parts")))
    keyed = ordered.select("id", "parts", F.explode(_meeting_points(F.col("parts"))).alias("key"))
    a, b = keyed.toDF("id_a", "parts_a", "key"), keyed.toDF("id_b", "parts_b", "key")
    near_size = F.least(F.size("parts_a"), F.size("parts_b")) * 5 >= F.greatest(F.size("parts_a"), F.size("parts_b")) * 4
    # Keys are many times larger than the sets they come from, so neither side is ever sent whole to every executor.
    met = a.join(b.hint("merge"), "key").where((F.col("id_a") < F.col("id_b")) & near_size)
    shared = F.size(F.array_intersect("parts_a", "parts_b")).cast("long")
    counted = met.select("id_a", "id_b", shared.alias("shared"), (F.size("parts_a") + F.size("parts_b") - shared).alias("together"))
    return counted.where(_matches(F.col("shared"), F.col("together"))).distinct()


def similar_members(parts: DataFrame, least: int = 1) -> DataFrame:
    """Matching pairs of members: ``video_a`` (the lower id), ``video_b``, ``shared``, ``together``.

    ``parts`` has rows of ``video_id`` and ``part`` (text), repeats allowed. Members
    with fewer than ``least`` parts are left out. Members with equal sets match
    too, so the result holds every pair of them.
    """
    known = parts.distinct().groupBy("video_id").agg(F.array_sort(F.collect_list("part")).alias("parts")).where(F.size("parts") >= least)
    members = materialize(known.withColumn("id", F.sha2(F.concat_ws("\n", "parts"), 256)))
    sets = members.select("id", "parts").dropDuplicates(["id"])
    size = F.size("parts").cast("long")
    pairs = materialize(similar_sets(sets).unionByName(sets.select(F.col("id").alias("id_a"), F.col("id").alias("id_b"), size.alias("shared"), size.alias("together"))))
    a, b = members.select(F.col("id").alias("id_a"), F.col("video_id").alias("a")), members.select(F.col("id").alias("id_b"), F.col("video_id").alias("b"))
    both = pairs.join(a, "id_a").join(b, "id_b").where("id_a <> id_b OR a < b")
    return both.select(F.least("a", "b").alias("video_a"), F.greatest("a", "b").alias("video_b"), "shared", "together")


def similar_titles(silver: DataFrame) -> DataFrame:
    """Videos whose titles have nearly the same words; case, order and repeats don't matter."""
    parts = silver.where("video_id IS NOT NULL").select("video_id", F.explode(words("title")).alias("part"))
    return similar_members(parts).withColumnsRenamed({"shared": "shared_words", "together": "all_words"})


def charting_together(bronze: DataFrame, least_days: int = 5) -> DataFrame:
    """Videos that were on the chart for ``least_days`` days or more, and on nearly the same ones."""
    days = observations(bronze).select("video_id", day_bucket("observed").cast("string").alias("part"))
    return similar_members(days, least_days).withColumnsRenamed({"shared": "shared_days", "together": "all_days"})
