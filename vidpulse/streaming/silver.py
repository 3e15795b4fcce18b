"""Silver kept up to date by streams: every video holds its newest snapshot.

``silver_upsert`` merges each micro-batch into a bucketed Silver table.
``fold_changes`` brings a changelog, which another stream has written, into a
Silver table. Both pick the newest of all rows of a video, so neither the order
of the batches nor a repeated batch changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidpulse.functions import By, parse_published
from vidpulse.operators.snapshots import KEYS, keep_one
from vidpulse.schemas import SILVER_FIELDS
from vidpulse.session import use_utc
from vidpulse.sources.buckets import BUCKETS, bucket_of, write_buckets
from vidpulse.sources.messages import TopicSource, read_topic_stream
from vidpulse.sources.tables import append_table, read_table, table_exists
from vidpulse.streaming.ingest import to_bronze

# Newest first. On a tie a row that was in Silver before (``changed`` 0) wins, then the least text and times.
NEWEST_ROW = [
    By("ingested_at", True),
    By("viewCount", True),
    By("likeCount", True),
    By("changed"),
    By("title"),
    By("channel"),
    By("published_at"),
    By("processing_time"),
    By("ingestion_time"),
]


def newest_rows(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per video, rows without an id being one group: the newest of Silver and its changes."""
    old = silver.select(*SILVER_FIELDS, F.lit(0).alias("changed"))
    new = changes.select(*SILVER_FIELDS, F.lit(1).alias("changed"))
    return keep_one(old.unionByName(new), KEYS, NEWEST_ROW).select(*SILVER_FIELDS)


def create_streamed_silver(silver: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Lay out Silver rows for ``silver_upsert``, one per video."""
    write_buckets(keep_one(silver.select(*SILVER_FIELDS, F.lit(0).alias("changed")), KEYS, NEWEST_ROW), path, buckets)


def merge_batch(batch: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Merge Silver-shaped rows into the bucketed Silver table; merging them again changes nothing."""
    spark = batch.sparkSession
    newest = keep_one(batch.select(*SILVER_FIELDS, F.lit(1).alias("changed")), KEYS, NEWEST_ROW).persist()
    try:
        touched = [row[0] for row in newest.select(bucket_of(buckets)).distinct().collect()]  # bucket numbers only
        if not touched:
            return
        merged = newest
        if table_exists(spark, path):
            kept = read_table(spark, path).where(F.col("bucket").isin(touched)).drop("bucket")
            merged = keep_one(kept.unionByName(newest), KEYS, NEWEST_ROW)
        write_buckets(merged, path, buckets)
    finally:
        newest.unpersist()


def silver_upsert(
    spark: SparkSession,
    source: TopicSource,
    silver_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Merge every micro-batch of the topic into Silver; ``buckets`` as when the table was made.

    ``processing_time`` and ``ingestion_time`` are the time of the micro-batch
    that delivered the snapshot.
    """
    use_utc(spark)
    rows = to_bronze(read_topic_stream(spark, source)).withColumns(
        {"published_at": parse_published("published_at"), "ingestion_time": F.col("processing_time")}
    )
    writer = (
        rows.writeStream.foreachBatch(lambda batch, _: merge_batch(batch, silver_path, buckets))
        .option("checkpointLocation", checkpoint)
        .queryName("silver_upsert")
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_streamed_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path).select(*SILVER_FIELDS)


def open_changes(spark: SparkSession, changes_path: str, folded_path: str) -> DataFrame:
    """The changelog without the micro-batches that have been folded into Silver."""
    changes = read_table(spark, changes_path)
    if not table_exists(spark, folded_path):
        return changes
    return changes.join(read_table(spark, folded_path), "batch_id", "left_anti")


def fold_changes(spark: SparkSession, silver_path: str, changes_path: str, folded_path: str, target: str) -> None:
    """Write Silver with all its open changes to ``target``, then retire the micro-batches it now holds.

    Retired batches are listed at ``folded_path``, and their files can be deleted
    once nobody reads the old Silver. Batches that arrive meanwhile stay open.
    Reading ``newest_rows`` of a Silver table and the open changes gives the same
    rows before, during and after the fold.
    """
    use_utc(spark)
    changes = open_changes(spark, changes_path, folded_path)
    newest_rows(read_table(spark, silver_path), changes).write.mode("errorifexists").parquet(target)
    append_table(changes.select("batch_id").distinct(), folded_path)  # of the files listed before the fold
