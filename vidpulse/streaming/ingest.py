"""Streaming ingest: topic to Bronze, landed bodies to Bronze, deduplicated ingest.

Each function declares a stateless (or watermark-bounded) streaming plan and
starts it with a checkpoint. Every sink is a file sink, whose commit log
(``_spark_metadata``) plus the checkpoint give exactly-once output: a restart
neither loses nor repeats a micro-batch. Only the stream may write to its
sink folder; readers follow the sink's commit log. A second stream into the same
Bronze table writes to a folder of its own (``sources.bronze.writer_path``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vidpulse.functions import parse_observed
from vidpulse.functions.messages import decode_into_columns
from vidpulse.operators.responses import bodies_to_snapshots
from vidpulse.schemas import MESSAGE, MESSAGE_FIELDS
from vidpulse.session import use_utc
from vidpulse.sources.messages import TopicSource, read_topic_stream
from vidpulse.sources.responses import read_bodies_stream


def decode_records(records: DataFrame, schema: StructType = MESSAGE) -> DataFrame:
    """The message columns (by default seven) decoded from each record's ``value``.

    JSON is parsed once per record (see ``decode_into_columns``).
    """
    return decode_into_columns(records, schema=schema)


def to_bronze(records: DataFrame, schema: StructType = MESSAGE) -> DataFrame:
    """Bronze rows: decoded message plus the micro-batch time."""
    return decode_records(records, schema).withColumn("processing_time", F.current_timestamp())


def start(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
    name: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to a table folder with a checkpoint.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (e.g.
    ``{"availableNow": True}`` for a bounded catch-up run, or
    ``{"processingTime": "1 minute"}`` to batch up small files).
    """
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if fmt == "delta":
        writer = writer.option("mergeSchema", "true")
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def ingest_bronze(
    spark: SparkSession,
    source: TopicSource,
    bronze_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
    partition_by_date: bool = False,
    schema: StructType = MESSAGE,
) -> StreamingQuery:
    """Decode topic records and append them to Bronze, resuming from the checkpoint.

    One row per record, repeats included; malformed records give seven nulls.
    With ``partition_by_date`` the rows are laid out by ``processing_date`` (the
    UTC date of the micro-batch), so incremental readers skip whole folders.
    A ``schema`` with more members than ``MESSAGE`` adds columns to the table, also
    after a restart; rows written before have null there.
    """
    use_utc(spark)
    rows = to_bronze(read_topic_stream(spark, source), schema)
    parts = None
    if partition_by_date:
        rows = rows.withColumn("processing_date", F.to_date("processing_time"))
        parts = ["processing_date"]
    return start(rows, bronze_path, checkpoint, trigger, fmt, "ingest_bronze", parts)


def ingest_bodies(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    landing_fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Watch a landing folder of response bodies and append their snapshots to Bronze.

    The file source remembers the files it has read in the checkpoint, so each
    landed file is processed once, also after a restart. The sink keeps the
    poll and position of each snapshot next to the Bronze columns.
    """
    use_utc(spark)
    bodies = read_bodies_stream(spark, landing_path, landing_fmt, max_files_per_trigger)
    snaps = bodies_to_snapshots(bodies).withColumn("processing_time", F.current_timestamp())
    return start(snaps, bronze_path, checkpoint, trigger, fmt, "ingest_bodies")


def dedup_snapshots(records: DataFrame, horizon: str = "24 hours") -> DataFrame:
    """Drop repeated messages (all seven fields equal, null equal to null).

    Repeats come from producer retries and replayed segments, so they reach the
    broker within hours of the first copy. Where records carry their broker
    time, the dedup state of a message lives until the stream's broker time has
    moved ``horizon`` past its first copy (``dropDuplicatesWithinWatermark``):
    state stays bounded, and a record observed long before it arrived is never
    dropped as late, since arrival order follows broker time. Sources without
    a broker time (message folders) have no such order, so the first copy of every
    message stays in the state and nothing is dropped as late. Records
    without a video or a valid observation time are not passed on.
    """
    keep = ["broker_time"] if "broker_time" in records.columns else []
    decoded = decode_into_columns(records, "value", keep).withColumn("_observed", parse_observed("ingested_at"))
    kept = decoded.where(F.col("video_id").isNotNull() & F.col("_observed").isNotNull())
    if keep:
        unique = kept.withWatermark("broker_time", horizon).dropDuplicatesWithinWatermark(list(MESSAGE_FIELDS))
    else:
        unique = kept.dropDuplicates(list(MESSAGE_FIELDS))
    return unique.select(*MESSAGE_FIELDS)


def ingest_deduplicated(
    spark: SparkSession,
    source: TopicSource,
    bronze_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    horizon: str = "24 hours",
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append only first occurrences of each message to Bronze; dedup state lives in the checkpoint."""
    use_utc(spark)
    unique = dedup_snapshots(read_topic_stream(spark, source), horizon)
    stamped = unique.withColumn("processing_time", F.current_timestamp())
    return start(stamped, bronze_path, checkpoint, trigger, fmt, "ingest_deduplicated")
