"""Mix sources to target weights with a curriculum that changes during training.

DataFrame functions only; no step gathers a source in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.columns import Carried
from vidpulse.llm.running import part_of, part_totals, within_part
from vidpulse.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _in_turn(values: Sequence[float], nth: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (nth % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Words to take from each source: ``source_key``, ``source_size``, ``nth``, ``target``.

    ``sizes`` has ``source_key`` and ``source_size``, one row per source. All
    sources together give ``share`` times their size, by weight; no target
    exceeds ``repeats`` times its source, and the excess goes to the others by
    weight. That is a common level of words per unit of weight, cut off at each
    source's limit: with the sources sorted by the level at which they reach
    it, the level follows from running totals.
    """
    ranked = sizes.withColumn("nth", F.row_number().over(Window.orderBy("source_key")) - 1)
    known = ranked.withColumns({"weight": _in_turn(weights, F.col("nth")), "limit": F.col("source_size") * F.lit(float(repeats))})
    known = known.withColumn("full_at", F.col("limit") / F.col("weight"))
    order = Window.orderBy("full_at", "nth")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    total = F.sum("source_size").over(everyone) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    known = known.withColumn("level", level)
    # The first source that the level leaves below its limit sets the level of all.
    common = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "nth", "level"))).over(everyone)["level"]
    target = F.when(common.isNull(), F.col("limit")).otherwise(F.least(F.col("limit"), common * F.col("weight")))
    return known.select("source_key", "source_size", "nth", target.alias("target"))


def _time_of(demand: Column, slope: Column) -> Column:
    """When a source has given the share ``demand`` of its target.

    Its weight at time t of 0 to 1 is in proportion to 1 + slope * (2t - 1), so
    the share given by then is (1 - slope) * t + slope * t^2; this is the inverse.
    """
    rest = F.lit(1.0) - slope
    return 2 * demand / (rest + F.sqrt(rest * rest + 4 * slope * demand))


def curriculum(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    slopes: Sequence[float] = (-0.5, 0.0, 0.5),
    share: float = 1.5,
    repeats: int = 2,
) -> DataFrame:
    """Decide how much of every document the mix takes, and when.

    Sources, by code point and null last, have the given weights and slopes in
    turn. A slope of -0.5 lets a source's weight fall from 1.5 times its mean
    to half of it during training, 0.5 the reverse. Within a source, documents
    follow one another in the order of a hash and are repeated until the
    source's target is met to the word.

    Returns every input row with ``size`` (words), ``source_size``, ``target``
    (its source's), ``taken`` (words, repeats counted; the last document of a
    source counts in part) and ``positions``: the training time, from 0 to 1, of
    each copy that is at least half taken. Input columns of these names are
    replaced. Null and empty texts have size 0 and keep their place. Equal rows
    are documents of their own.
    """
    source = Carried(docs, id_column, text_column, source_column)
    doc_id, text, name = (source.at[c] for c in (id_column, text_column, source_column))
    rows = source.df.withColumns(
        {
            # Sorts null last and never is null itself.
            "source_key": F.when(F.col(name).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(name).cast("string"))),
            "size": words(F.col(text)),
            "order": F.xxhash64(doc_id, text),
        }
    ).withColumn("part", part_of(F.col("order"), docs.count()))

    parts = materialize(part_totals(rows, "source_key", "part", F.col("size")))
    sizes = parts.groupBy("source_key").agg(F.sum("part_total").alias("source_size"))
    targets = source_targets(sizes, weights, share, repeats).withColumn("slope", _in_turn(slopes, F.col("nth")))
    places = materialize(parts.join(targets, "source_key").drop("part_total", "nth"))

    earlier = F.coalesce(F.sum("size").over(within_part("source_key", "part", "order", "size")), F.lit(0))
    placed = rows.join(places, ["source_key", "part"]).withColumn("start", F.col("before") + earlier)

    def up_to(words_: Column) -> Column:
        return F.floor(F.least(words_.cast("double"), F.col("target")))

    def taken(copy: int) -> Column:
        start = F.col("start") + copy * F.col("source_size")
        return up_to(start + F.col("size")) - up_to(start)

    def position(copy: int) -> Column:
        middle = F.col("start") + copy * F.col("source_size") + F.col("size") / 2
        reached = F.when(F.col("target") > 0, middle / F.col("target")).otherwise(F.lit(0.5) if copy == 0 else F.lit(2.0))
        return F.when(reached <= 1, _time_of(reached, F.col("slope")))

    copies = range(repeats)
    return source.restore(
        placed,
        {
            "size": F.col("size"),
            "source_size": F.col("source_size"),
            "target": F.col("target"),
            "taken": sum((taken(i) for i in copies), F.lit(0)).cast("long"),
            "positions": F.array_compact(F.array(*(position(i) for i in copies))),
        },
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """The documents of a ``curriculum`` in the order of training, one row for every copy taken.

    The sort is by ranges of positions, so that files, read by name, follow the curriculum.
    """
    copies = mixed.withColumn("position", F.explode("positions"))
    return copies.orderBy("position").drop("positions", "position")
