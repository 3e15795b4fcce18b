"""The message topic as a batch or a stream, and message sinks.

A topic is either Kafka (where Spark's Kafka connector is installed) or a
folder: Parquet files with the Kafka record columns (``kafka_partition``,
``kafka_offset``, ``broker_time``, ``value``), or text files with one message per
line. Every reader returns a ``value`` column plus whatever position columns
the source has, so the decoding code is the same for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TopicSource:
    """Where messages come from.

    ``fmt`` is ``kafka``, ``parquet`` (a folder of record files) or ``text`` (one
    message per line). ``start`` is the Kafka starting offset of a fresh stream;
    folders always deliver every file present, then each new file once.
    ``spread`` redistributes the raw records of a stream over that many tasks
    before decoding, for sources that arrive in fewer, larger files than there
    are cores (a Kafka source gets the same from its ``minPartitions`` option).
    """

    fmt: str
    path: str | None = None
    options: dict = field(default_factory=dict)
    start: str = "latest"
    max_files_per_trigger: int | None = None
    spread: int | None = None


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("topic"),
        F.col("value"),
    )


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Read every record of the topic in one batch, earliest first."""
    if source.fmt == "kafka":
        reader = spark.read.format("kafka").options(**source.options).option("startingOffsets", "earliest")
        if source.spread:
            reader = reader.option("minPartitions", source.spread)
        return _kafka_columns(reader.load())
    if source.fmt == "text":
        return spark.read.text(source.path)
    return spark.read.format(source.fmt).load(source.path)


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Read the topic as an unbounded stream."""
    if source.fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**source.options).option("startingOffsets", source.start)
        if source.spread:
            # Kafka splits large offset ranges itself; no shuffle is needed.
            reader = reader.option("minPartitions", source.spread)
        return _kafka_columns(reader.load())
    records = stream_files(spark, source.path, source.fmt, source.max_files_per_trigger)
    return records.repartition(source.spread) if source.spread else records


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over ``partitions`` tasks when the input has fewer.

    A topic dump in one large file (one Parquet row group) is read by one task;
    the JSON decoding that follows is the costly part, so the raw records are
    spread first. Inputs that already have enough partitions are left alone,
    so this adds no shuffle at cluster scale.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


def stream_files(
    spark: SparkSession, path: str, fmt: str, max_files_per_trigger: int | None = None, **options
) -> DataFrame:
    """A file stream over a folder, or over one file (its folder, filtered to its name).

    The schema is taken from the files present when the stream is declared.
    """
    folder, name = split_file_path(spark, path)
    reader = spark.readStream.options(**options)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt != "text":
        reader = reader.schema(spark.read.options(**options).format(fmt).load(path).schema)
    return reader.format(fmt).load(folder)


def split_file_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """``(folder, file name)`` when ``path`` is a file, else ``(path, None)``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def write_messages(df: DataFrame, sink: TopicSource) -> None:
    """Publish the ``value`` column as keyless messages (append)."""
    values = df.select(F.col("value").cast("string").alias("value"))
    if sink.fmt == "kafka":
        values.write.format("kafka").options(**sink.options).save()
    elif sink.fmt == "text":
        values.write.mode("append").text(sink.path)
    else:
        values.write.mode("append").format(sink.fmt).save(sink.path)


def replay_messages(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Every record of the topic from the earliest one, decoded, with its topic position."""
    from vidpulse.functions.messages import decode_into_columns

    records = read_topic(spark, source)
    keep = [c for c in ("kafka_partition", "kafka_offset", "broker_time") if c in records.columns]
    return decode_into_columns(records, "value", keep)
