"""Silver jobs: ordered dedup, insert-only merge, upsert, incremental refresh."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vidpulse.functions import parse_published
from vidpulse.operators import snapshots
from vidpulse.plans import jobs
from vidpulse.plans.lake import Lake
from vidpulse.schemas import BRONZE_FIELDS, SILVER_FIELDS
from vidpulse.sources.tables import overwrite_table, read_table

NOW = dt.datetime(2030, 1, 1, 0, 0, 0)


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def bronze(spark, folder="odd"):
    return spark.read.parquet(f"{data_dir(folder)}/bronze_history.parquet")


def silver(spark, folder="odd"):
    return spark.read.parquet(f"{data_dir(folder)}/silver_current.parquet")


def test_first_snapshot_ignores_order_and_partitioning(spark):
    b = bronze(spark)
    one = rows(snapshots.first_snapshot(b.coalesce(1)), BRONZE_FIELDS)
    many = rows(snapshots.first_snapshot(b.repartition(7, "title").orderBy(F.rand(3))), BRONZE_FIELDS)
    assert one == many
    assert len(one) == b.select("video_id").distinct().count()


def test_create_silver_is_first_snapshot_parsed(spark, scratch):
    lake = Lake(scratch)
    jobs.create_silver(spark, f"{data_dir('odd')}/bronze_history.parquet", lake.silver, NOW)
    got = read_table(spark, lake.silver)
    assert got.columns == list(SILVER_FIELDS)
    want = snapshots.first_snapshot(bronze(spark)).withColumn("published_at", parse_published("published_at"))
    cols = [c for c in SILVER_FIELDS if c != "ingestion_time"]
    assert rows(got, cols) == rows(want, cols)
    assert got.select("ingestion_time").distinct().count() == 1
    with pytest.raises(FileExistsError):
        jobs.create_silver(spark, f"{data_dir('odd')}/bronze_history.parquet", lake.silver, NOW)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_refresh_silver_inserts_only_new_keys_and_is_idempotent(spark, scratch, folder):
    lake = Lake(scratch)
    start = silver(spark, folder)
    overwrite_table(start, lake.silver)
    bronze_path = f"{data_dir(folder)}/bronze_history.parquet"
    jobs.refresh_silver(spark, bronze_path, lake.silver, NOW)
    first = read_table(spark, lake.silver)
    old_keys = {r.video_id for r in start.select("video_id").collect()}
    new_keys = {r.video_id for r in bronze(spark, folder).select("video_id").distinct().collect()} - old_keys
    assert first.count() == start.count() + len(new_keys)
    # Every existing row is still there, unchanged.
    assert rows(first.where(F.col("ingestion_time") != F.lit(NOW)), SILVER_FIELDS) == rows(start, SILVER_FIELDS)
    inserted = first.where(F.col("ingestion_time") == F.lit(NOW))
    assert {r.video_id for r in inserted.collect()} == new_keys
    jobs.refresh_silver(spark, bronze_path, lake.silver, dt.datetime(2031, 1, 1))
    assert read_table(spark, lake.silver).count() == first.count()


def test_insert_new_videos_keeps_silver_schema(spark, scratch):
    lake = Lake(scratch)
    overwrite_table(silver(spark), lake.silver)
    batch = spark.read.parquet(f"{data_dir('odd')}/bronze_widened.parquet")
    jobs.insert_new_videos(spark, batch, lake.silver, NOW)
    jobs.insert_new_videos(spark, batch, lake.silver, NOW)
    got = read_table(spark, lake.silver)
    assert got.columns == list(SILVER_FIELDS)
    keys = {r.video_id for r in silver(spark).select("video_id").collect()} | {
        r.video_id for r in batch.select("video_id").distinct().collect()
    }
    assert got.count() == silver(spark).count() + len(keys) - len(
        {r.video_id for r in silver(spark).select("video_id").collect()}
    )


def _upsert_brute_force(target: pd.DataFrame, source: pd.DataFrame) -> dict:
    best = {}

    def rank(r, side):
        def desc(v):
            return (0, _neg(v)) if v is not None else (1, 0)

        def asc(v):
            return (0, v) if v is not None else (1, "")

        return (desc(r["ingested_at"]), desc(r["viewCount"]), desc(r["likeCount"]), side,
                asc(r["title"]), asc(r["channel"]), asc(r["processing_time"]))

    for side, frame in ((0, target), (1, source)):
        for r in frame.to_dict("records"):
            r = {k: (None if pd.isna(v) else v) for k, v in r.items()}
            key = r["video_id"]
            cand = (rank(r, side), r)
            if key not in best or cand[0] < best[key][0]:
                best[key] = cand
    return {k: (v[1]["ingested_at"], v[1]["viewCount"], v[1]["likeCount"], v[1]["title"]) for k, v in best.items()}


class _neg:
    """Reverses the order of any comparable value."""

    def __init__(self, v):
        self.v = v

    def __lt__(self, other):
        return self.v > other.v

    def __eq__(self, other):
        return self.v == other.v


def test_upsert_latest_matches_brute_force(spark):
    t, s = silver(spark), bronze(spark)
    got = snapshots.upsert_latest(t, s, F.lit(NOW).cast("timestamp"))
    assert got.count() == got.select("video_id").distinct().count()
    want = _upsert_brute_force(t.toPandas(), s.toPandas())
    have = {r.video_id: (r.ingested_at, r.viewCount, r.likeCount, r.title) for r in got.collect()}
    assert have == want


def test_upsert_latest_ignores_batch_order(spark):
    t, s = silver(spark), bronze(spark)
    now = F.lit(NOW).cast("timestamp")
    a, b = s.randomSplit([0.5, 0.5], seed=7)
    stepwise = snapshots.upsert_latest(snapshots.upsert_latest(t, b, now), a, now)
    at_once = snapshots.upsert_latest(t, s, now)
    # Two source rows can tie on every ordering column and differ only in their
    # micro-batch time; applied stepwise, the first one becomes a target row and
    # wins the tie, so that one column may differ.
    cols = [c for c in SILVER_FIELDS if c != "processing_time"]
    assert rows(stepwise, cols) == rows(at_once, cols)


def test_incremental_refresh_reads_only_new_batches(spark, scratch):
    lake = Lake(scratch)
    overwrite_table(silver(spark, "sf0.01"), lake.silver)
    bronze_path = f"{data_dir('sf0.01')}/bronze_history.parquet"
    since = dt.datetime(2025, 6, 20, tzinfo=dt.timezone.utc)
    mark = jobs.refresh_silver_since(spark, bronze_path, lake.silver, lake.state("since"), since=since, now=NOW)
    newer = bronze(spark, "sf0.01").where(F.col("processing_time") > F.lit(since))
    old_keys = {r.video_id for r in silver(spark, "sf0.01").select("video_id").collect()}
    new_keys = {r.video_id for r in newer.select("video_id").distinct().collect()} - old_keys
    assert read_table(spark, lake.silver).count() == silver(spark, "sf0.01").count() + len(new_keys)
    assert read_table(spark, lake.state("since")).first()[0] == mark
    # The next run starts from the recorded mark and finds nothing new.
    before = read_table(spark, lake.silver).count()
    jobs.refresh_silver_since(spark, bronze_path, lake.silver, lake.state("since"), now=NOW)
    assert read_table(spark, lake.silver).count() == before


def test_refresh_all_leaves_gold_untouched_when_silver_fails(spark, scratch):
    lake = Lake(scratch)
    overwrite_table(silver(spark), lake.silver)
    counts = jobs.refresh_all(spark, f"{data_dir('odd')}/bronze_history.parquet", lake, NOW)
    assert [c[0] for c in counts] == ["silver", "channel_performance", "trending_leaderboard", "hourly_growth"]
    gold_files = sorted(os.listdir(lake.gold("channel_performance").replace("file:", "")))
    with pytest.raises(Exception):
        jobs.refresh_all(spark, os.path.join(scratch, "no-such-bronze"), lake, NOW)
    assert sorted(os.listdir(lake.gold("channel_performance").replace("file:", ""))) == gold_files
    again = jobs.refresh_all(spark, f"{data_dir('odd')}/bronze_history.parquet", lake, NOW)
    assert again == counts


def test_title_history_merge_equals_full_rebuild(spark, scratch):
    from vidpulse.operators.chart import video_title_history

    bronze_all = bronze(spark, "sf0.01")
    cut = dt.datetime(2025, 6, 20, tzinfo=dt.timezone.utc)
    history_path = os.path.join(scratch, "history")
    jobs.write_title_history(spark, bronze_all.where(F.col("processing_time") <= F.lit(cut)), history_path)
    jobs.merge_title_history(spark, f"{data_dir('sf0.01')}/bronze_history.parquet", history_path, cut)
    got = read_table(spark, history_path).drop("bucket")
    want = video_title_history(bronze_all)
    assert rows(got, want.columns) == rows(want, want.columns)


def test_incremental_refresh_prunes_date_partitions(spark, scratch):
    from vidpulse.sources.messages import TopicSource
    from vidpulse.streaming import ingest

    lake = Lake(scratch)
    source = TopicSource(fmt="parquet", path=f"{data_dir('odd')}/topic_messages.parquet")
    ingest.ingest_bronze(
        spark, source, lake.bronze, lake.checkpoint("b"), {"availableNow": True}, partition_by_date=True
    ).awaitTermination()
    bronze = read_table(spark, lake.bronze)
    assert "processing_date" in bronze.columns
    since = dt.datetime(2000, 1, 1)
    plan = bronze.where(F.col("processing_date") >= F.to_date(F.lit(since))).select("video_id")
    assert "PartitionFilters: [isnotnull(processing_date" in plan._jdf.queryExecution().executedPlan().toString()
    jobs.refresh_silver_since(spark, lake.bronze, lake.silver, lake.state("s"), since=since, now=NOW)
    assert read_table(spark, lake.silver).count() == bronze.select("video_id").distinct().count()


def test_refresh_completes_a_partial_append_without_duplicates(spark, scratch):
    from vidpulse.sources.tables import append_table

    lake = Lake(scratch)
    start = silver(spark)
    overwrite_table(start, lake.silver)
    bronze_path = f"{data_dir('odd')}/bronze_history.parquet"
    candidates = snapshots.silver_candidates(bronze(spark), F.lit(NOW).cast("timestamp"))
    fresh = snapshots.new_rows(start, candidates)
    # A run that died after committing part of its append.
    half = fresh.orderBy("video_id").limit(max(1, fresh.count() // 2))
    append_table(half, lake.silver)
    jobs.refresh_silver(spark, bronze_path, lake.silver, NOW)
    got = read_table(spark, lake.silver)
    assert got.count() == start.count() + fresh.count()
    assert got.count() == got.select("video_id").distinct().count() + (start.count() - start.select("video_id").distinct().count())
