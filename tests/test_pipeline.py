"""End to end: message folder -> Bronze (stream) -> Silver -> Gold, on golden batches."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from vidpulse.operators import gold
from vidpulse.operators.observations import view_growth
from vidpulse.operators.snapshots import upsert_latest
from vidpulse.plans import jobs
from vidpulse.plans.lake import Lake
from vidpulse.sources.messages import TopicSource
from vidpulse.sources.tables import read_table
from vidpulse.streaming import ingest

# Made-up messages for the test; the last line of the first batch is deliberately malformed.
BATCH_1 = [
    '{"video_id":"a","title":"Alpha","channel":"Red","published_at":"2024-03-01T10:15:00Z","viewCount":100,"likeCount":10,"ingested_at":"2024-03-02 08:00:00"}',
    '{"video_id":"a","title":"Alpha","channel":"Red","published_at":"2024-03-01T10:15:00Z","viewCount":150,"likeCount":12,"ingested_at":"2024-03-02 08:30:00"}',
    '{"video_id":"b","title":"Beta","channel":"Red","published_at":"2024-03-01T10:59:59Z","viewCount":300,"likeCount":0,"ingested_at":"2024-03-02 08:00:00"}',
    '{"video_id":"c","title":"Caf\\u00e9","channel":"Blue","published_at":"not-a-date","viewCount":300,"ingested_at":"2024-03-02 08:00:00"}',
    "oops",
]
BATCH_2 = [
    '{"video_id":"a","title":"Alpha","channel":"Red","published_at":"2024-03-01T10:15:00Z","viewCount":400,"likeCount":20,"ingested_at":"2024-03-02 09:05:00"}',
    '{"video_id":"a","title":"Alpha","channel":"Red","published_at":"2024-03-01T10:15:00Z","viewCount":700,"likeCount":26,"ingested_at":"2024-03-02 12:00:00"}',
    '{"video_id":"b","title":"Beta","channel":"Red","published_at":"2024-03-01T10:59:59Z","viewCount":290,"likeCount":0,"ingested_at":"2024-03-02 09:05:00"}',
    '{"video_id":"d","title":"Dune","channel":null,"published_at":"2024-03-01T11:00:00Z","viewCount":50,"likeCount":5,"ingested_at":"2024-03-02 09:05:00","extra":1}',
]


def _ingest_and_refresh(spark, landing, lake, now):
    source = TopicSource(fmt="text", path=landing)
    ingest.ingest_bronze(spark, source, lake.bronze, lake.checkpoint("bronze"), {"availableNow": True}).awaitTermination()
    return jobs.refresh_all(spark, lake.bronze, lake, now)


def test_golden_pipeline(spark, scratch):
    landing = os.path.join(scratch, "topic")
    os.makedirs(landing)
    lake = Lake(os.path.join(scratch, "lake"))
    with open(os.path.join(landing, "batch-1.json"), "w") as f:
        f.write("\n".join(BATCH_1) + "\n")
    counts = _ingest_and_refresh(spark, landing, lake, dt.datetime(2024, 3, 2, 9))
    assert read_table(spark, lake.bronze).count() == 5
    assert dict(counts)["silver"] == 4

    with open(os.path.join(landing, "batch-2.json"), "w") as f:
        f.write("\n".join(BATCH_2) + "\n")
    counts = _ingest_and_refresh(spark, landing, lake, dt.datetime(2024, 3, 2, 13))
    assert read_table(spark, lake.bronze).count() == 9
    assert dict(counts)["silver"] == 5
    # A rerun on unchanged Bronze adds nothing.
    assert jobs.refresh_all(spark, lake.bronze, lake, dt.datetime(2024, 3, 3))[0] == ("silver", 5)

    silver = read_table(spark, lake.silver)
    board = {r.video_id: (r.title, r.channel, r.viewCount, r.likeCount, r.published_at) for r in gold.trending_leaderboard(silver).collect()}
    assert board == {
        "a": ("Alpha", "Red", 100, 10, dt.datetime(2024, 3, 1, 10, 15)),
        "b": ("Beta", "Red", 300, 0, dt.datetime(2024, 3, 1, 10, 59, 59)),
        "c": ("Café", "Blue", 300, None, None),
        "d": ("Dune", None, 50, 5, dt.datetime(2024, 3, 1, 11, 0)),
        None: (None, None, None, None, None),
    }
    perf = {r.channel: (r.max_views, r.avg_likes, r.video_count) for r in jobs.read_gold(spark, lake, "channel_performance").collect()}
    assert perf == {"Red": (300, 5.0, 2), "Blue": (300, None, 1), None: (50, 5.0, 1)}
    hourly = {(r.hour, r.video_id): r.max_views_hour for r in jobs.read_gold(spark, lake, "hourly_growth").collect()}
    assert hourly == {
        (dt.datetime(2024, 3, 1, 10), "a"): 100,
        (dt.datetime(2024, 3, 1, 10), "b"): 300,
        (None, "c"): 300,
        (dt.datetime(2024, 3, 1, 11), "d"): 50,
        (None, None): None,
    }
    assert [r.video_id for r in gold.top_videos(silver).collect()] == ["b", "c", "a", "d"]

    bronze = read_table(spark, lake.bronze)
    growth = {(r.video_id, r.hour.hour): (r.max_views_hour, r.views_gained, r.hours_elapsed) for r in view_growth(bronze).collect()}
    assert growth == {
        ("a", 8): (150, None, None),
        ("a", 9): (400, 250, 1),
        ("a", 12): (700, 300, 3),
        ("b", 8): (300, None, None),
        ("b", 9): (290, -10, 1),
        ("c", 8): (300, None, None),
        ("d", 9): (50, None, None),
    }
    upserted = upsert_latest(silver, bronze, F.current_timestamp())
    latest = {r.video_id: (r.viewCount, r.likeCount) for r in upserted.collect()}
    assert latest == {"a": (700, 26), "b": (290, 0), "c": (300, None), "d": (50, 5), None: (None, None)}
