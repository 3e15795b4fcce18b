"""Physical plans: pruned scans, pushed filters, map-side reduction before shuffles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vidpulse.operators import gold, quality, snapshots
from vidpulse.plans import queries


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_keeps_one_row_per_key_before_the_shuffle(spark):
    bronze = spark.read.parquet(f"{data_dir('odd')}/bronze_history.parquet")
    text = plan(snapshots.first_snapshot(bronze))
    exchange = text.index("Exchange hashpartitioning(video_id")
    partial = text.index("WindowGroupLimit", exchange)
    assert "Partial" in text[partial : text.index("\n", partial)]


def test_gold_scans_read_only_needed_columns(spark):
    silver = spark.read.parquet(f"{data_dir('odd')}/silver_current.parquet")
    text = plan(gold.channel_performance(silver))
    assert "ReadSchema: struct<video_id:string,channel:string,viewCount:bigint,likeCount:bigint>" in text
    text = plan(gold.hourly_growth(silver))
    assert "ReadSchema: struct<video_id:string,published_at:timestamp,viewCount:bigint>" in text


def test_aggregations_are_two_phase(spark):
    silver = spark.read.parquet(f"{data_dir('odd')}/silver_current.parquet")
    text = plan(gold.channel_performance(silver))
    assert "partial_max(viewCount" in text and "partial_avg(likeCount" in text


def test_incremental_refresh_filter_reaches_the_scan(spark):
    bronze = spark.read.parquet(f"{data_dir('odd')}/bronze_history.parquet")
    since = dt.datetime(2025, 6, 20, tzinfo=dt.timezone.utc)
    newer = bronze.where(F.col("processing_time") > F.lit(since).cast("timestamp"))
    text = plan(snapshots.silver_candidates(newer, F.current_timestamp()))
    assert "PushedFilters: [IsNotNull(processing_time), GreaterThan(processing_time" in text


def test_topic_json_parsed_once_per_record(spark):
    text = plan(queries.approx_distinct_videos_per_hour(spark, data_dir("odd")))
    assert text.count("from_json(") == 1


def test_validation_parses_once_whatever_is_filtered(spark):
    topic = spark.read.parquet(f"{data_dir('odd')}/topic_messages.parquet")
    for split in (quality.quarantined(topic), quality.well_formed(topic)):
        text = split._jdf.queryExecution().optimizedPlan().toString()
        assert text.count("parseJson") == 1 and text.count("from_json(") <= 1


def test_only_name_normaliser_uses_python(spark):
    text = plan(queries.channel_name_variants(spark, data_dir("odd")))
    assert "ArrowEvalPython" in text
