"""The segmented scan equals a plain per-key window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import normalise
from vidpulse.operators.sequences import previous_row, running_sum


def _frame(spark):
    rng = random.Random(11)
    rows = []
    # A hot key spread over many segments, plus small keys and a null key.
    for t in range(600):
        rows.append(("hot", t, rng.choice([0, 1]), rng.choice(["a", "b", None])))
    for k in range(20):
        for t in rng.sample(range(600), 5):
            rows.append((f"k{k}", t, rng.choice([0, 1]), None))
    rows.append((None, 3, 1, "z"))
    rows.append((None, 900, 0, "y"))
    return spark.createDataFrame(rows, "key string, t int, flag int, label string")


def test_previous_row_matches_window(spark):
    df = _frame(spark)
    got = previous_row(df, "key", ["t"], ["t", "label"], F.floor(F.col("t") / 50), null_safe=True)
    w = Window.partitionBy("key").orderBy("t")
    want = df.withColumns({"prev_t": F.lag("t").over(w), "prev_label": F.lag("label").over(w)})
    cols = ["key", "t", "flag", "label", "prev_t", "prev_label"]
    assert normalise(got.select(*cols).collect()) == normalise(want.select(*cols).collect())


def test_running_sum_matches_window(spark):
    df = _frame(spark)
    got = running_sum(df, "key", ["t"], "flag", F.floor(F.col("t") / 50), "total", null_safe=True)
    w = Window.partitionBy("key").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("total", F.sum("flag").over(w))
    cols = ["key", "t", "flag", "total"]
    assert normalise(got.select(*cols).collect()) == normalise(want.select(*cols).collect())


def test_materialized_tables_are_dropped(spark):
    from vidpulse.session import drop_materialized, materialize

    df = materialize(spark.range(10))
    assert df.count() == 10
    assert drop_materialized(spark) >= 1
    assert drop_materialized(spark) == 0


def test_global_rank_matches_row_number(spark):
    from vidpulse.operators.sequences import global_rank

    rng = random.Random(2)
    rows = [(f"c{i}", rng.randint(0, 50)) for i in range(3000)] + [(None, 7)]
    df = spark.createDataFrame(rows, "name string, v long")
    order = [F.col("v").desc(), F.col("name").asc_nulls_last()]
    got = global_rank(df, order, segments=9)
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    assert normalise(got.collect()) == normalise(want.select("name", "v", "rank").collect())
