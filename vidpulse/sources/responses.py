"""Landed API response bodies.

The poller lands each response body as one document: either as a row of a
table (``poll_id, region, polled_at, landed_at, http_status, body``) or as one
file per body in a landing folder. Files are read whole (``wholetext``), so
pretty-printed, multi-line documents parse like single-line ones; a per-line
JSON reader would silently find no items in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.sources.messages import stream_files


def _file_bodies(files: DataFrame) -> DataFrame:
    # A landed file is one poll: its path identifies it, and its landing time
    # stands in for the poll time (a backfill must not stamp every snapshot
    # with the job's clock).
    landed = F.col("_metadata.file_modification_time")
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("poll_id"),
        F.col("_metadata.file_path").alias("source_file"),
        landed.alias("polled_at"),
        landed.alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_bodies(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed bodies; a ``text`` folder gives one row per file."""
    if fmt == "text":
        return _file_bodies(spark.read.text(path, wholetext=True))
    return spark.read.format(fmt).load(path)


def read_bodies_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Watch a landing folder; each file is picked up once, also after a restart."""
    if fmt == "text":
        return _file_bodies(stream_files(spark, path, "text", max_files_per_trigger, wholetext="true"))
    return stream_files(spark, path, fmt, max_files_per_trigger)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed response files (one JSON document per file, any layout) parsed into ``items``."""
    from vidpulse.operators.responses import parse_bodies

    return parse_bodies(read_bodies(spark, path, "text"))
