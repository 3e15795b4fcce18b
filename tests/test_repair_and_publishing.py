"""Taking a bad day out of the lake, and Gold tables that are shown only after checks."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import normalise
from tests.conftest import data_dir
from vidpulse.operators.snapshots import silver_candidates
from vidpulse.plans import jobs, published_gold
from vidpulse.plans.lake import Lake
from vidpulse.schemas import GOLD_TABLES
from vidpulse.sources.tables import overwrite_table, read_table

DAY = dt.datetime(2025, 6, 10, tzinfo=dt.timezone.utc)
NOW = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def rows(df):
    return normalise(df.select(*sorted(df.columns)).collect())


def test_viewers_keep_the_former_tables_if_a_check_fails(spark, scratch):
    lake = Lake(scratch)
    silver = spark.read.parquet(f"{data_dir('sf0.01')}/silver_current.parquet").where("video_id IS NOT NULL").dropDuplicates(["video_id"])
    clean = silver.fillna({"channel": "unknown", "viewCount": 0})
    with pytest.raises(FileNotFoundError):
        published_gold.read_published(spark, lake, "hourly_growth")

    def assert_shown(source):
        for name, table in jobs.gold_tables(source).items():
            assert rows(published_gold.read_published(spark, lake, name)) == rows(table)

    overwrite_table(clean, lake.silver)
    assert {r.passed for r in published_gold.publish_gold(spark, lake).collect()} == {True}
    assert_shown(clean)
    overwrite_table(clean.unionByName(clean.limit(20)), lake.silver)
    outcome = {r.check_name: (r.failed_rows, r.passed) for r in published_gold.publish_gold(spark, lake).collect()}
    assert outcome.pop("repeated_video_id") == (40, False) and set(outcome.values()) == {(0, True)}
    assert_shown(clean)
    overwrite_table(clean.limit(50), lake.silver)
    published_gold.publish_gold(spark, lake)
    assert_shown(read_table(spark, lake.silver))
    overwrite_table(clean.limit(0), lake.silver)
    assert [(r.failed_rows, r.passed) for r in published_gold.publish_gold(spark, lake).collect()] == [(0, True)] * 4
    with pytest.raises(ValueError):
        published_gold.read_published(spark, lake, GOLD_TABLES[0] + "x")
