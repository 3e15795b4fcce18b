"""Streams: restarts neither lose nor repeat records, and results equal the batch definition."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import normalise
from tests.conftest import data_dir
from vidpulse.functions import By
from vidpulse.operators import snapshots
from vidpulse.operators.quality import decode_topic
from vidpulse.plans.lake import Lake
from vidpulse.schemas import MESSAGE_FIELDS
from vidpulse.sources.messages import TopicSource
from vidpulse.sources.tables import read_table
from vidpulse.streaming import exits, ingest, losses, state

ONCE = {"availableNow": True}


def split_topic(folder: str, target: str, parts: int = 3) -> list[str]:
    """Write the topic dump as ``parts`` files in arrival order (test input)."""
    table = pq.read_table(f"{data_dir(folder)}/topic_messages.parquet").sort_by("broker_time")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def staged(scratch: str, folder: str = "odd"):
    """A landing folder that receives the topic files one by one."""
    source_dir = os.path.join(scratch, "all")
    landing = os.path.join(scratch, "landing")
    os.makedirs(source_dir)
    os.makedirs(landing)
    files = split_topic(folder, source_dir)
    return landing, files


def land(landing: str, path: str) -> None:
    os.link(path, os.path.join(landing, os.path.basename(path)))


def batch_decoded(spark, folder="odd"):
    topic = spark.read.parquet(f"{data_dir(folder)}/topic_messages.parquet")
    return decode_topic(topic, ["broker_time"])


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    landing, files = staged(scratch)
    lake = Lake(os.path.join(scratch, "lake"))
    source = TopicSource(fmt="parquet", path=landing, max_files_per_trigger=1)
    land(landing, files[0])
    ingest.ingest_bronze(spark, source, lake.bronze, lake.checkpoint("b"), ONCE).awaitTermination()
    ingest.ingest_bronze(spark, source, lake.bronze, lake.checkpoint("b"), ONCE).awaitTermination()
    for f in files[1:]:
        land(landing, f)
    ingest.ingest_bronze(spark, source, lake.bronze, lake.checkpoint("b"), ONCE).awaitTermination()
    got = read_table(spark, lake.bronze)
    assert normalise(got.select(*MESSAGE_FIELDS).collect()) == normalise(
        batch_decoded(spark).select(*MESSAGE_FIELDS).collect()
    )
    assert got.where(F.col("processing_time").isNull()).count() == 0


def test_latest_state_across_batches_and_restart(spark, scratch):
    landing, files = staged(scratch)
    lake = Lake(os.path.join(scratch, "lake"))
    source = TopicSource(fmt="parquet", path=landing, max_files_per_trigger=1)
    land(landing, files[0])
    land(landing, files[1])
    state.latest_state(spark, source, lake.table("latest"), lake.checkpoint("l"), ONCE).awaitTermination()
    land(landing, files[2])
    state.latest_state(spark, source, lake.table("latest"), lake.checkpoint("l"), ONCE).awaitTermination()
    got = state.read_latest_state(spark, lake.table("latest"))
    order = [By("ingested_at", True), By("viewCount", True), By("likeCount", True),
             By("title"), By("channel"), By("published_at")]
    decoded = batch_decoded(spark).where(F.col("video_id").isNotNull())
    want = snapshots.keep_one(decoded, ["video_id"], order).select(*MESSAGE_FIELDS)
    assert normalise(got.collect()) == normalise(want.collect())


def test_dedup_stream_emits_each_message_once(spark, scratch):
    landing, files = staged(scratch)
    lake = Lake(os.path.join(scratch, "lake"))
    source = TopicSource(fmt="parquet", path=landing, max_files_per_trigger=1)
    land(landing, files[0])
    ingest.ingest_deduplicated(spark, source, lake.bronze, lake.checkpoint("d"), ONCE).awaitTermination()
    for f in files[1:]:
        land(landing, f)
    ingest.ingest_deduplicated(spark, source, lake.bronze, lake.checkpoint("d"), ONCE).awaitTermination()
    got = read_table(spark, lake.bronze).select(*MESSAGE_FIELDS)
    from vidpulse.functions import parse_observed

    want = (
        batch_decoded(spark)
        .where(F.col("video_id").isNotNull() & parse_observed("ingested_at").isNotNull())
        .select(*MESSAGE_FIELDS)
        .distinct()
    )
    assert normalise(got.collect()) == normalise(want.collect())


def test_running_aggregates_survive_restart(spark, scratch):
    landing, files = staged(scratch)
    lake = Lake(os.path.join(scratch, "lake"))
    source = TopicSource(fmt="parquet", path=landing, max_files_per_trigger=1)
    land(landing, files[0])
    runs = [
        (state.channel_running_max, "pairs", state.read_channel_running_max),
        (state.messages_per_hour, "hours", state.read_messages_per_hour),
        (state.channel_hourly, "channel_hours", state.read_channel_hourly),
        (state.hourly_views, "video_hours", state.read_view_growth),
    ]
    for job, name, _ in runs:
        job(spark, source, lake.table(name), lake.checkpoint(name), ONCE).awaitTermination()
    for f in files[1:]:
        land(landing, f)
    for job, name, _ in runs:
        job(spark, source, lake.table(name), lake.checkpoint(name), ONCE).awaitTermination()
        job(spark, source, lake.table(name), lake.checkpoint(name), ONCE).awaitTermination()

    from vidpulse.functions import hour_bucket, parse_observed
    from vidpulse.operators.observations import view_growth

    decoded = batch_decoded(spark).where(F.col("video_id").isNotNull())
    want_channel = decoded.groupBy("channel").agg(
        F.max("viewCount").alias("max_views"), F.count("*").alias("records"),
        F.countDistinct("video_id").alias("videos"),
    )
    assert normalise(state.read_channel_running_max(spark, lake.table("pairs")).collect()) == normalise(
        want_channel.collect()
    )
    obs = decoded.withColumn("h", hour_bucket(parse_observed("ingested_at"))).where(F.col("h").isNotNull())
    want_hours = obs.groupBy("h").agg(F.count("*"), F.countDistinct("video_id")).collect()
    got_hours = state.read_messages_per_hour(spark, lake.table("hours")).drop("window_end").collect()
    assert normalise(got_hours) == normalise(want_hours)
    want_ch = obs.groupBy("h", "channel").agg(F.count("*"), F.max("viewCount")).collect()
    assert normalise(state.read_channel_hourly(spark, lake.table("channel_hours")).collect()) == normalise(want_ch)
    bronze_like = decoded.select(*MESSAGE_FIELDS)
    assert normalise(state.read_view_growth(spark, lake.table("video_hours")).collect()) == normalise(
        view_growth(bronze_like).collect()
    )


def test_dedup_keeps_records_observed_long_before_arrival(spark, scratch):
    import datetime as dt

    landing = os.path.join(scratch, "landing")
    lake = Lake(os.path.join(scratch, "lake"))
    t0 = dt.datetime(2025, 6, 10, 12, 0, 0)
    schema = "kafka_partition int, kafka_offset long, broker_time timestamp, value binary"

    # Made-up records for the test: one on time, then a retry of it and a record
    # that was observed three days before it reached the broker.
    def msg(vid, ingested):
        return bytearray(
            ('{"video_id":"%s","title":"T","channel":"C","published_at":"2025-06-01T00:00:00Z",'
             '"viewCount":1,"likeCount":1,"ingested_at":"%s"}' % (vid, ingested)).encode()
        )

    first = [(0, 0, t0, msg("a", "2025-06-10 12:00:00"))]
    second = [
        (0, 1, t0 + dt.timedelta(minutes=5), msg("a", "2025-06-10 12:00:00")),
        (0, 2, t0 + dt.timedelta(minutes=6), msg("late", "2025-06-07 12:00:00")),
    ]
    spark.createDataFrame(first, schema).write.parquet(os.path.join(landing, "b1"))
    source = TopicSource(fmt="parquet", path=landing + "/*")
    ingest.ingest_deduplicated(spark, source, lake.bronze, lake.checkpoint("d"), ONCE).awaitTermination()
    spark.createDataFrame(second, schema).write.parquet(os.path.join(landing, "b2"))
    ingest.ingest_deduplicated(spark, source, lake.bronze, lake.checkpoint("d"), ONCE).awaitTermination()
    got = sorted(r.video_id for r in read_table(spark, lake.bronze).collect())
    assert got == ["a", "late"]


def test_bodies_stream_from_text_files(spark, scratch):
    from tests.test_responses import BODIES

    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    lake = Lake(os.path.join(scratch, "lake"))
    with open(os.path.join(landing, "poll-0.json"), "w") as f:
        f.write(BODIES[0])
    ingest.ingest_bodies(spark, landing, lake.bronze, lake.checkpoint("t"), ONCE, landing_fmt="text").awaitTermination()
    with open(os.path.join(landing, "poll-1.json"), "w") as f:
        f.write(BODIES[1])
    ingest.ingest_bodies(spark, landing, lake.bronze, lake.checkpoint("t"), ONCE, landing_fmt="text").awaitTermination()
    got = sorted((r.video_id, r.viewCount, r.likeCount) for r in read_table(spark, lake.bronze).collect())
    assert got == [("a", 100, 10), ("b", 300, 0), ("z", 0, 0)]


def test_folded_changelog_reads_the_same(spark, scratch):
    from vidpulse.streaming.changelog import changelog_writer, current_rows, read_changelog

    plain, folded = os.path.join(scratch, "plain"), os.path.join(scratch, "folded")
    writers = changelog_writer(plain, ["k"]), changelog_writer(folded, ["k"], fold_every=2)
    batches = [[(None, 0), ("a", 0)], [("a", 1)], [("b", 2)], [("a", 3), ("c", 3)], [("b", 4)], [(None, 5)]]
    for i, rows in enumerate(batches):
        for write in writers:
            write(spark.createDataFrame(rows, "k string, v int"), i)
            write(spark.createDataFrame(rows, "k string, v int"), i)  # a replay
        got, want = (normalise(current_rows(read_changelog(spark, p), ["k"]).collect()) for p in (folded, plain))
        assert got == want
    assert sorted(os.listdir(folded + "_folded")) == ["1", "3"]
    assert read_changelog(spark, folded).count() < read_changelog(spark, plain).count()


def test_chart_exits_are_reported_once_across_restarts(spark, scratch):
    """Made-up stays; the records of one arrive half a day late, and an observation is repeated."""
    landing = os.path.join(scratch, "landing")
    lake = Lake(os.path.join(scratch, "lake"))
    source = TopicSource(fmt="parquet", path=landing)
    batches = [
        [("a", "02 10:00:00"), ("a", "02 11:00:00"), ("b", "02 10:00:00"), ("b", "02 11:00:01"), (None, "09 00:00:00"), ("c", "02 20:00:00")],
        [("a", "02 10:30:00"), ("a", "02 11:00:00"), ("c", "02 21:00:00")],
        [("c", "03 12:00:00"), ("d", "yesterday")],
        [("c", "03 12:00:01")],
        [("e", "20 00:00:00")],
    ]
    day = "2025-06-"
    want = [
        [],
        [],
        [("b", "02 10:00:00", "02 10:00:00", 1)],
        [("a", "02 10:00:00", "02 11:00:00", 3)],
        [("b", "02 11:00:01", "02 11:00:01", 1), ("c", "02 20:00:00", "02 21:00:00", 2), ("c", "03 12:00:00", "03 12:00:01", 2)],
    ]
    seen = []
    for batch, more in zip(batches, want):
        rows = spark.createDataFrame([(video, day + at) for video, at in batch], "video_id string, ingested_at string")
        values = rows.select(F.to_json(F.struct("*")).cast("binary").alias("value"))
        values.coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # the second start finds nothing new
            exits.chart_exits(spark, source, lake.table("x"), lake.checkpoint("x"), ONCE).awaitTermination()
        seen += [(video, day + start, day + end, n) for video, start, end, n in more]
        found = read_table(spark, lake.table("x")).selectExpr("video_id", "string(entered_at)", "string(left_at)", "observations")
        assert sorted(tuple(row) for row in found.collect()) == sorted(seen)


def test_lost_polls_are_reported_once_both_streams_are_far_enough(spark, scratch):
    """Made-up polls and messages; a failed poll counts as progress, and a message two days late as arrived."""
    lake = Lake(os.path.join(scratch, "lake"))
    source = TopicSource(fmt="parquet", path=os.path.join(scratch, "topic"))
    polls = os.path.join(scratch, "polls")
    listing = '{"items":[{"id":"a"},{"id":"b"},{"id":"a"},{"id":"c"},{"id":"d"},{"id":7},{}]}'
    steps = [
        ([(1, "02 10:00:00", 200, listing), (2, "02 10:00:01", 200, '{"items":[{"id":"e"}]}')], [("a", "02 10:00:00"), ("b", "02 11:00:01"), ("c", "02 09:59:59")], []),
        ([(3, "04 11:00:01", 500, "")], [("d", "02 11:00:00"), ("x", "03 00:00:00")], []),
        ([(1, "02 10:00:00", 200, listing)], [("x", "04 11:00:00")], []),
        ([(5, "04 11:00:01", 503, "")], [("x", "04 11:00:01")], [(1, "b"), (1, "c")]),
        ([(4, "20 00:00:00", 200, "{}")], [("x", "20 00:00:00")], [(2, "e")]),
    ]
    want = []
    for answers, messages, lost in steps:
        rows = [(i, "US", "2025-06-" + at, status, body) for i, at, status, body in answers]
        df = spark.createDataFrame(rows, "poll_id long, region string, polled_at string, http_status int, body string")
        df.withColumn("polled_at", F.col("polled_at").cast("timestamp")).coalesce(1).write.mode("append").parquet(polls)
        sent = spark.createDataFrame([(video, "2025-06-" + at) for video, at in messages], "video_id string, ingested_at string")
        sent.select(F.to_json(F.struct("*")).cast("binary").alias("value")).coalesce(1).write.mode("append").parquet(source.path)
        losses.lost_polls(spark, polls, source, lake.table("x"), lake.checkpoint("x"), ONCE).awaitTermination()
        want += lost
        found = read_table(spark, lake.table("x")).collect()
        assert sorted((row.poll_id, row.video_id) for row in found) == sorted(want)


def test_few_messages_of_a_video_decide_which_polls_lost_it(spark):
    """A made-up video with a message every three seconds; polls must not be compared with each of them."""
    seen = spark.range(0, 7200, 3, 1).selectExpr("'a' AS seen_id", "timestamp_seconds(id + 1748858400) AS observed")
    found = losses.deciding_messages(seen, 3600).selectExpr("span - 485794", "unix_seconds(observed) - 1748858400").collect()
    assert sorted(map(tuple, found)) == [(-1, 0), (0, 3597), (0, 3600), (1, 7197)]
