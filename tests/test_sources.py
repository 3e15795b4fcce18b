"""Readers and writers: landed response files, message folders, create-or-merge."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.compare import normalise
from tests.conftest import data_dir
from vidpulse.functions import encode_message
from vidpulse.operators import snapshots
from vidpulse.plans import jobs
from vidpulse.schemas import BRONZE_FIELDS, MESSAGE_FIELDS
from vidpulse.sources.messages import TopicSource, replay_messages, write_messages
from vidpulse.sources.tables import compact_table, folder_bytes, read_table


def test_message_folder_round_trip(spark, scratch):
    bronze = spark.read.parquet(f"{data_dir('odd')}/bronze_history.parquet").select(*MESSAGE_FIELDS)
    folder = os.path.join(scratch, "topic")
    write_messages(bronze.select(encode_message().alias("value")), TopicSource(fmt="text", path=folder))
    back = replay_messages(spark, TopicSource(fmt="text", path=folder))
    assert normalise(back.select(*MESSAGE_FIELDS).collect()) == normalise(bronze.collect())


def test_create_or_merge_creates_then_inserts_only_new_keys(spark, scratch):
    bronze = spark.read.parquet(f"{data_dir('odd')}/bronze_history.parquet")
    first = snapshots.dedup_by_key(bronze.where(F.col("ingested_at") < "2025-06-15"))
    path = os.path.join(scratch, "t")
    jobs.create_or_merge(spark, first, path)
    everything = snapshots.dedup_by_key(bronze)
    jobs.create_or_merge(spark, everything, path)
    jobs.create_or_merge(spark, everything, path)
    got = read_table(spark, path)
    assert got.count() == got.select("video_id").distinct().count() == everything.count()
    keys = first.select(F.col("video_id").alias("k"))
    kept = got.join(keys, got["video_id"].eqNullSafe(keys["k"]), "left_semi")
    assert normalise(kept.collect()) == normalise(first.collect())


def test_dedup_by_key_last_is_latest_snapshot(spark):
    bronze = spark.read.parquet(f"{data_dir('odd')}/bronze_history.parquet").select(*BRONZE_FIELDS)
    a = snapshots.dedup_by_key(bronze, keep="last")
    b = snapshots.latest_snapshot(bronze)
    assert normalise(a.collect()) == normalise(b.collect())


def test_compaction_joins_files_without_dealing_out_their_rows(spark, scratch):
    small, large = f"{scratch}/small", f"{scratch}/large"
    spark.range(0, 8000, 1, 8).withColumn("source", F.spark_partition_id()).write.parquet(small)
    compact_table(spark, small, large, folder_bytes(spark, small) // 2 + 1)
    rows = spark.read.parquet(large).withColumn("file", F.input_file_name())
    assert rows.select("id").distinct().count() == rows.count() == 8000
    assert rows.select("file").distinct().count() == 2
    assert rows.select("source", "file").distinct().count() == 8  # every small file went into one large one
