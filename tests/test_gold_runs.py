"""Gold tables that grow with Silver equal those built anew from all of it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from tests.conftest import data_dir
from vidpulse.plans import gold_runs, jobs
from vidpulse.plans.lake import Lake
from vidpulse.schemas import GOLD_TABLES
from vidpulse.sources.tables import append_table, read_table


def rows(df):
    return normalise(df.select(*sorted(df.columns)).collect())


def assert_current(spark, lake, silver=None):
    for name, rebuilt in jobs.gold_tables(silver or read_table(spark, lake.silver)).items():
        assert rows(gold_runs.read_gold(spark, lake, name)) == rows(rebuilt), name


def test_equals_a_rebuild_after_every_batch(spark, scratch):
    lake = Lake(scratch)
    silver = spark.read.parquet(f"{data_dir('odd')}/silver_current.parquet")
    times = sorted(row[0] for row in silver.select("ingestion_time").distinct().collect())
    borders = [times[0] - dt.timedelta(days=1), times[5], times[6], times[-1]]
    for after, upto in zip(borders, borders[1:]):
        append_table(silver.where((F.col("ingestion_time") > after) & (F.col("ingestion_time") <= upto)), lake.silver)
        assert gold_runs.update_gold(spark, lake) == sum(after < time <= upto for time in times)
        assert_current(spark, lake)
        gold_runs.fold_gold(spark, lake)
        assert_current(spark, lake)
        assert gold_runs.update_gold(spark, lake) == 0
        assert_current(spark, lake)
    earlier = silver.where(F.col("ingestion_time") <= times[5])
    for name, rebuilt in jobs.gold_tables(earlier).items():
        assert rows(gold_runs.read_gold(spark, lake, name, as_of=times[5])) == rows(rebuilt)


def test_an_update_that_died_is_done_again(spark, scratch, monkeypatch):
    """The second table's parts are written, but the run is not recorded."""
    lake = Lake(scratch)
    silver = spark.read.parquet(f"{data_dir('odd')}/silver_current.parquet")
    newest = silver.agg(F.max("ingestion_time")).first()[0]
    before = silver.where(F.col("ingestion_time") < newest)
    append_table(before, lake.silver)
    gold_runs.update_gold(spark, lake)
    append_table(silver.where(F.col("ingestion_time") == newest), lake.silver)
    with monkeypatch.context() as patch:
        patch.setattr(gold_runs, "GOLD_TABLES", [*GOLD_TABLES[:2], "lost"])
        patch.setattr(gold_runs, "_parts", lambda df, name, made=gold_runs._parts: made(df, name) if name != "lost" else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            gold_runs.update_gold(spark, lake)
    assert_current(spark, lake, before)  # readers still see the former three tables
    assert gold_runs.update_gold(spark, lake) == 1
    assert_current(spark, lake)


def test_an_update_reads_new_rows_only(spark, scratch, monkeypatch):
    lake = Lake(scratch)
    silver = spark.read.parquet(f"{data_dir('odd')}/silver_current.parquet")
    append_table(silver, lake.silver)
    gold_runs.update_gold(spark, lake)
    seen = []
    monkeypatch.setattr(gold_runs, "_parts", lambda df, name, made=gold_runs._parts: seen.append(df) or made(df, name))
    later = silver.limit(5).withColumn("ingestion_time", F.lit("2025-07-01 00:00:00").cast("timestamp"))
    append_table(later, lake.silver)
    gold_runs.update_gold(spark, lake)
    for df in seen:
        assert df.count() == 5
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThan(ingestion_time" in plan[plan.index("PushedFilters") :]


def test_unknown_names_and_no_run_yet(spark, scratch):
    with pytest.raises(ValueError):
        gold_runs.read_gold(spark, Lake(scratch), "nothing")
    with pytest.raises(FileNotFoundError):
        gold_runs.read_gold(spark, Lake(scratch), "hourly_growth")
