"""Reports without a fixed answer (estimates) and table maintenance round trips."""

from __future__ import annotations

import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from tests.conftest import data_dir
from vidpulse.functions import hour_bucket, parse_observed
from vidpulse.operators import channels, quality
from vidpulse.operators.quality import decode_topic
from vidpulse.plans import queries
from vidpulse.schemas import BRONZE_FIELDS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_videos_estimate_within_five_percent(spark, folder):
    got = {r.hour: r.videos_estimate for r in queries.approx_distinct_videos_per_hour(spark, data_dir(folder)).collect()}
    decoded = decode_topic(spark.read.parquet(f"{data_dir(folder)}/topic_messages.parquet"), [])
    exact = (
        decoded.where(F.col("video_id").isNotNull())
        .withColumn("h", hour_bucket(parse_observed("ingested_at")))
        .where(F.col("h").isNotNull())
        .groupBy("h")
        .agg(F.countDistinct("video_id").alias("n"))
        .collect()
    )
    assert set(got) == {r.h for r in exact}
    for r in exact:
        assert abs(got[r.h] - r.n) <= 0.05 * r.n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_view_quantiles_rank_bounds(spark, folder):
    bronze = spark.read.parquet(f"{data_dir(folder)}/bronze_history.parquet")
    got = {r.channel: r for r in channels.approx_view_quantiles_by_channel(bronze).collect()}
    newest = channels.newest_per_video(bronze)
    values = {}
    for r in newest.select("channel", "viewCount").collect():
        values.setdefault(r.channel, []).append(r.viewCount)
    assert set(got) == set(values)
    for ch, vals in values.items():
        assert got[ch].videos == len(vals)
        xs = sorted(v for v in vals if v is not None)
        n = len(xs)
        for q, v in ((0.5, got[ch].p50_views), (0.9, got[ch].p90_views)):
            if n == 0:
                assert v is None
                continue
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks
            # With few values no rank may lie within 0.01 of q: n = 2 has fractions 0.5 and 1.0.
            if any(abs(r / n - q) <= 0.01 for r in range(1, n + 1)):
                assert any(abs(r / n - q) <= 0.01 for r in ranks), (ch, q, v, n)


def test_heavy_hitters_bounds(spark):
    for folder in ("sf0.01", "odd"):
        got = {r.video_id: r.share_estimate for r in queries.heavy_hitter_videos(spark, data_dir(folder)).collect()}
        decoded = decode_topic(spark.read.parquet(f"{data_dir(folder)}/topic_messages.parquet"), [])
        counts = Counter(r.video_id for r in decoded.where(F.col("video_id").isNotNull()).collect())
        total = sum(counts.values())
        for vid, n in counts.items():
            share = n / total
            if share >= 0.01:
                assert vid in got
            if share < 0.005:
                assert vid not in got
            if vid in got:
                assert abs(got[vid] - share) <= 0.1 * share
        assert "hX7q-Lt0wRa" in got


def test_channel_name_variants_match_python(spark):
    bronze = spark.read.parquet(f"{data_dir('sf0.01')}/bronze_history.parquet")
    names = Counter(r.channel for r in bronze.select("channel").collect() if r.channel is not None)
    groups = {}
    for name, n in names.items():
        norm = " ".join(unicodedata.normalize("NFKC", name).split()).lower()
        groups.setdefault(norm, []).append((name, n))
    want = [
        (k, len(v), sorted(x for x, _ in v), sum(n for _, n in v))
        for k, v in groups.items()
        if len(v) >= 2
    ]
    got = channels.channel_name_variants(bronze).collect()
    # Python's str ordering is by code point, like Spark's binary string order.
    assert normalise(got) == normalise(want)


def test_compact_partition_and_widen_keep_every_row(spark):
    sf = data_dir("odd")
    bronze = spark.read.parquet(f"{sf}/bronze_history.parquet")
    want = normalise(bronze.collect())
    assert normalise(queries.compact_bronze(spark, sf).collect()) == want
    by_day = queries.partition_bronze_by_day(spark, sf)
    assert normalise(by_day.select(*BRONZE_FIELDS).collect()) == want
    assert by_day.where(F.col("observed_date").isNull()).count() == bronze.where(
        parse_observed("ingested_at").isNull()
    ).count()
    widened = queries.append_widened_batch(spark, sf)
    extra = spark.read.parquet(f"{sf}/bronze_widened.parquet")
    assert widened.count() == bronze.count() + extra.count()
    assert normalise(widened.where(F.col("region").isNotNull()).collect()) == normalise(
        extra.where(F.col("region").isNotNull()).collect()
    )


def test_quarantine_and_bronze_split_every_record(spark, scratch):
    topic = spark.read.parquet(f"{data_dir('odd')}/topic_messages.parquet")
    quality.split_topic(topic, f"{scratch}/bronze", f"{scratch}/quarantine")
    good = spark.read.parquet(f"{scratch}/bronze")
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert good.count() + bad.count() == topic.count()
    report = {r.reason: r.records for r in quality.message_validation_report(topic).collect()}
    assert good.count() == report["ok"]
    assert dict(Counter(r.reason for r in bad.collect())) == {k: v for k, v in report.items() if k != "ok"}


def test_read_gold_rejects_unknown_names(spark, scratch):
    from vidpulse.plans import jobs
    from vidpulse.plans.lake import Lake

    with pytest.raises(ValueError):
        jobs.read_gold(spark, Lake(scratch), "secret_table")


def test_ingest_latency_matches_exact_figures(spark):
    import math

    bronze = spark.read.parquet(f"{data_dir('sf0.01')}/bronze_history.parquet")
    got = {r.hour: r for r in quality.ingest_latency_hourly(bronze).collect()}
    obs = bronze.withColumn("_o", parse_observed("ingested_at")).where(F.col("_o").isNotNull())
    delays = obs.select(
        hour_bucket("_o").alias("h"),
        ((F.unix_micros("processing_time") - F.unix_micros("_o")) / 1e6).alias("d"),
    ).collect()
    by_hour = {}
    for r in delays:
        by_hour.setdefault(r.h, []).append(r.d)
    assert set(got) == set(by_hour)
    for h, ds in by_hour.items():
        ds.sort()
        n = len(ds)
        row = got[h]
        assert row.snapshots == n
        assert row.max_delay_seconds == ds[-1]
        assert row.late_rows == sum(d > 3600 for d in ds)
        for q, v in ((0.5, row.p50_delay_seconds), (0.95, row.p95_delay_seconds)):
            ranks = [i + 1 for i, x in enumerate(ds) if math.isclose(x, v)]
            assert ranks and any(abs(r / n - q) <= max(0.01, 1 / n) for r in ranks)


def test_late_records_independent_of_segmentation(spark):
    topic = spark.read.parquet(f"{data_dir('odd')}/topic_messages.parquet")
    one = normalise(quality.late_records(topic, segments=1).collect())
    many = normalise(quality.late_records(topic, segments=13).collect())
    assert one == many and len(one) > 0
