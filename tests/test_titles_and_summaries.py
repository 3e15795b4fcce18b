"""Titles as of a snapshot, and distinct videos of any period, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from tests.compare import normalise
from tests.conftest import data_dir
from vidpulse.operators.titles import titles_as_of
from vidpulse.plans import queries

START = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def test_titles_as_of_equal_a_search_of_all_versions(spark):
    draw = random.Random(3)

    def moment():
        return START + dt.timedelta(hours=draw.randrange(120))

    versions = [(draw.choice("abc"), n, f"title {n}", draw.choice([None, "x"]), moment()) for n in range(40)]
    times = [*(moment().strftime("%Y-%m-%d %H:%M:%S") for _ in range(300)), None, "2025-06-31 00:00:00", "later"]
    rows = [(draw.choice(["a", "b", "c", "d", None]), at, 5, None, START, "own title") for at in times]
    rows += rows[:20]
    history = spark.createDataFrame(versions, "video_id string, version int, title string, channel string, valid_from timestamp")
    bronze = spark.createDataFrame(rows, "video_id string, ingested_at string, viewCount long, likeCount long, processing_time timestamp, title string")

    def valid(video, at):
        try:
            time = dt.datetime.strptime(at or "", "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            return (None, None, None)
        known = [(start, n, title, channel) for v, n, title, channel, start in versions if v == video and start <= time]
        return max(known, key=lambda v: v[:2])[1:] if known else (None, None, None)

    want = [(*row[:5], *valid(row[0], row[1])) for row in rows]
    assert normalise(titles_as_of(bronze, history).collect()) == normalise(want)
    assert {row.version for row in titles_as_of(bronze, history.limit(0)).collect()} == {None}


def test_no_task_holds_all_rows_of_a_video(spark):
    df = queries.snapshot_title_as_of(spark, data_dir("odd"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(video_id" in plan and "_day" in plan[plan.index("hashpartitioning(video_id") :][:80]
