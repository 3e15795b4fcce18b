"""Round trips and brute-force checks for queries without a SQL statement."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F

from tests.compare import normalise
from tests.conftest import data_dir
from tests.test_streams import land, staged
from vidpulse.functions.messages import decode_into_columns
from vidpulse.operators import snapshots
from vidpulse.plans import jobs, queries
from vidpulse.plans.lake import Lake
from vidpulse.schemas import MESSAGE_FIELDS, SILVER_FIELDS
from vidpulse.sources.messages import TopicSource
from vidpulse.sources.tables import overwrite_table, read_table
from vidpulse.streaming import silver

INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def test_encode_bronze_messages_round_trip(spark):
    sf = data_dir("odd")
    out = queries.encode_bronze_messages(spark, sf)
    bronze = spark.read.parquet(f"{sf}/bronze_history.parquet").select(*MESSAGE_FIELDS)
    assert normalise(out.select(*MESSAGE_FIELDS).collect()) == normalise(bronze.collect())
    again = decode_into_columns(out.select("value"))
    assert normalise(again.collect()) == normalise(bronze.collect())


def test_insert_new_videos_rows_exactly(spark, scratch):
    lake = Lake(scratch)
    target = spark.read.parquet(f"{data_dir('odd')}/silver_current.parquet")
    batch = spark.read.parquet(f"{data_dir('odd')}/bronze_widened.parquet")
    overwrite_table(target, lake.silver)
    now = dt.datetime(2030, 1, 1)
    jobs.insert_new_videos(spark, batch, lake.silver, now)
    got = read_table(spark, lake.silver)
    candidates = snapshots.silver_candidates(batch, F.lit(now).cast("timestamp"))
    existing = {r.video_id for r in target.select("video_id").collect()}
    want = target.collect() + [r for r in candidates.collect() if r.video_id not in existing]
    assert normalise(got.select(*SILVER_FIELDS).collect()) == normalise(want)


def test_stream_silver_upsert_matches_pooled_batch(spark, scratch):
    landing, files = staged(scratch)
    lake = Lake(os.path.join(scratch, "lake"))
    source = TopicSource(fmt="parquet", path=landing, max_files_per_trigger=1)
    start = spark.read.parquet(f"{data_dir('odd')}/silver_current.parquet")
    silver.create_streamed_silver(start, lake.silver, buckets=4)

    def stream(checkpoint="s"):
        silver.silver_upsert(
            spark, source, lake.silver, lake.checkpoint(checkpoint), {"availableNow": True}, buckets=4
        ).awaitTermination()

    land(landing, files[0])
    stream()
    for f in files[1:]:
        land(landing, f)
    stream()
    got = normalise(silver.read_streamed_silver(spark, lake.silver).collect())
    stream("again")  # every batch once more
    assert normalise(silver.read_streamed_silver(spark, lake.silver).collect()) == got
    topic = spark.read.parquet(f"{data_dir('odd')}/topic_messages.parquet")
    decoded = decode_into_columns(topic).withColumn(
        "processing_time", F.lit(None).cast("timestamp")
    )
    want = snapshots.upsert_latest(start, decoded, F.lit(None).cast("timestamp"))
    times = ("processing_time", "ingestion_time")
    assert [row[:-2] for row in got] == normalise(want.drop(*times).collect())
    assert sum(row[0] is None for row in got) == 1


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    start = spark.read.parquet(f"{data_dir('odd')}/silver_current.parquet")
    path = os.path.join(scratch, "silver")
    silver.create_streamed_silver(start, path, buckets=8)

    def files():
        return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    before = files()
    silver.merge_batch(start.where("video_id is not null").limit(1), path, buckets=8)
    assert len({os.path.dirname(f) for f in files() ^ before}) == 1
    silver.merge_batch(start.limit(0), path, buckets=8)


def test_folding_changes_never_changes_what_readers_see(spark, scratch):
    lake = Lake(scratch)
    given = spark.read.parquet(f"{data_dir('odd')}/silver_changelog.parquet")
    old = f"{data_dir('odd')}/silver_current.parquet"
    changes, folded = lake.table("changes"), lake.state("folded")
    middle = given.approxQuantile("batch_id", [0.5], 0.0)[0]
    given.where(F.col("batch_id") <= middle).write.parquet(changes)

    def seen(path):
        rows = silver.newest_rows(spark.read.parquet(path), silver.open_changes(spark, changes, folded))
        return normalise(rows.collect())

    first = seen(old)
    silver.fold_changes(spark, old, changes, folded, f"{lake.silver}-1")
    assert seen(old) != first or middle == 0  # the old table alone lacks the retired batches
    assert seen(f"{lake.silver}-1") == first == normalise(read_table(spark, f"{lake.silver}-1").collect())
    given.where(F.col("batch_id") > middle).write.mode("append").parquet(changes)
    both = seen(f"{lake.silver}-1")
    silver.fold_changes(spark, f"{lake.silver}-1", changes, folded, f"{lake.silver}-2")
    assert seen(f"{lake.silver}-2") == both
    # Rows that tie in time and counters may differ from those of a single fold: what Silver holds stays.
    ranked = ["video_id", "ingested_at", "viewCount", "likeCount"]
    at_once = queries.silver_compaction(spark, data_dir("odd")).select(*ranked)
    assert normalise(read_table(spark, f"{lake.silver}-2").select(*ranked).collect()) == normalise(at_once.collect())
    assert silver.open_changes(spark, changes, folded).count() == 0


def test_silver_incremental_since_rows_exactly(spark):
    sf = data_dir("sf0.01")
    got = queries.silver_incremental_since(spark, sf)
    start = spark.read.parquet(f"{sf}/silver_current.parquet")
    bronze = spark.read.parquet(f"{sf}/bronze_history.parquet")
    since = dt.datetime(2025, 6, 20, tzinfo=dt.timezone.utc)
    newer = bronze.where(F.col("processing_time") > F.lit(since))
    candidates = snapshots.silver_candidates(newer, F.lit(None).cast("timestamp")).collect()
    keys = {r.video_id for r in start.collect()}
    want = [tuple(r)[:-1] for r in start.collect()] + [tuple(r)[:-1] for r in candidates if r.video_id not in keys]
    cols = [c for c in SILVER_FIELDS if c != "ingestion_time"]
    assert normalise(got.select(*cols).collect()) == normalise(want)


def _python_reason(raw: bytes) -> str:
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"

    def no_constants(name):
        raise ValueError(name)

    try:
        doc = json.loads(text, parse_constant=no_constants)
    except ValueError:
        return "not_json_object"
    if not isinstance(doc, dict):
        return "not_json_object"
    if not isinstance(doc.get("video_id"), str):
        return "missing_video_id"
    for k in ("viewCount", "likeCount"):
        v = doc.get(k)
        if v is not None and not (isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63):
            return "bad_counter"
    return "ok"


def test_quarantine_matches_python_validation(spark):
    for folder in ("sf0.01", "odd"):
        topic = spark.read.parquet(f"{data_dir(folder)}/topic_messages.parquet")
        want = []
        for r in topic.collect():
            raw = bytes(r.value)
            reason = _python_reason(raw)
            if reason != "ok":
                text = raw.decode("utf-8", errors="replace")
                want.append((r.kafka_partition, r.kafka_offset, r.broker_time, text, reason))
        got = queries.quarantine_bad_messages(spark, data_dir(folder))
        assert normalise(got.collect()) == normalise(want)
