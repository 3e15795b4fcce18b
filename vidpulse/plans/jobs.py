"""Batch jobs over the lake: Silver refresh, Gold refresh, and table maintenance.

Each job reads tables by path, runs one declarative plan per output, and
writes with a single action. Silver is insert-only: a refresh appends the
videos it has not seen, so existing rows never change and a rerun on the same
Bronze appends nothing. Gold tables are replaced on every run, after Silver
succeeded.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions import day_bucket, parse_observed
from vidpulse.operators import chart, gold, snapshots
from vidpulse.operators.observations import observations
from vidpulse.operators.responses import bodies_to_snapshots
from vidpulse.plans.lake import Lake
from vidpulse.schemas import BRONZE_FIELDS, GOLD_TABLES
from vidpulse.session import materialize, use_utc
from vidpulse.sources.bronze import append_bronze, bronze_parts, read_bronze, remove_rows
from vidpulse.sources.buckets import BUCKETS, bucket_of, write_buckets
from vidpulse.sources.tables import (
    append_table,
    overwrite_table,
    read_table,
    switch_table_location,
    table_exists,
    table_location,
)


def run_time(now: dt.datetime | None = None) -> Column:
    """The run's clock: one value for every row the run writes."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def _delta_merge_insert(spark: SparkSession, path: str, rows: DataFrame) -> None:
    from delta.tables import DeltaTable

    (
        DeltaTable.forPath(spark, path)
        .alias("s")
        .merge(rows.alias("b"), "s.video_id <=> b.video_id")
        .whenNotMatchedInsertAll()
        .execute()
    )


def create_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, now: dt.datetime | None = None, fmt: str = "parquet"
) -> int:
    """First Silver load: one row per video (earliest snapshot) from Bronze alone.

    Refuses to run when a Silver table already exists at ``silver_path``.
    Returns the number of rows written.
    """
    use_utc(spark)
    if table_exists(spark, silver_path, fmt):
        raise FileExistsError(f"a Silver table already exists at {silver_path}")
    rows = snapshots.silver_candidates(read_bronze(spark, bronze_path, fmt), run_time(now))
    rows.write.format(fmt).mode("errorifexists").save(silver_path)
    return read_table(spark, silver_path, fmt).count()


def create_or_merge(
    spark: SparkSession, rows: DataFrame, path: str, keys: tuple[str, ...] = ("video_id",), fmt: str = "parquet"
) -> None:
    """Create the table from ``rows`` when none exists at ``path``; otherwise insert-only merge.

    The merge appends the rows whose key is absent from the table (null
    matching null) and leaves every existing row as it is.
    """
    if not table_exists(spark, path, fmt):
        rows.write.format(fmt).mode("errorifexists").save(path)
        return
    if fmt == "delta" and keys == ("video_id",):
        _delta_merge_insert(spark, path, rows)
        return
    table = read_table(spark, path, fmt)
    append_table(snapshots.new_rows(table, rows.select(*table.columns), keys), path, fmt)


def refresh_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, now: dt.datetime | None = None, fmt: str = "parquet"
) -> None:
    """Clean all of Bronze and insert the videos Silver does not hold yet.

    Creates Silver when none exists. Existing rows never change; a rerun with
    unchanged Bronze inserts nothing, because every candidate key is then found.
    """
    use_utc(spark)
    bronze = read_bronze(spark, bronze_path, fmt)
    create_or_merge(spark, snapshots.silver_candidates(bronze, run_time(now)), silver_path, fmt=fmt)


def insert_new_videos(
    spark: SparkSession, batch: DataFrame, silver_path: str, now: dt.datetime | None = None, fmt: str = "parquet"
) -> None:
    """Insert-only merge of one Bronze batch (widened or not) into Silver.

    The batch is projected to the eight Bronze columns first, so added columns
    never reach Silver and its schema stays as it is.
    """
    use_utc(spark)
    create_or_merge(spark, snapshots.silver_candidates(batch, run_time(now)), silver_path, fmt=fmt)


def unseen_rows(
    spark: SparkSession, bronze_path: str, state_path: str, since: dt.datetime | None = None, fmt: str = "parquet"
) -> tuple[DataFrame, dict[str, dt.datetime]]:
    """The Bronze rows that a job has not read yet, and the marks to record once it is done.

    Each Bronze writer has its own mark at ``state_path``: the newest
    ``processing_time`` that the job has read of it. A backfill that started early
    and was committed late is therefore found in full. ``since`` replaces the
    marks of all writers. The filter on ``processing_time`` is pushed into the
    scan, so row groups outside the range are skipped; on a Bronze partitioned by
    ``processing_date`` (see ``ingest_bronze``) whole folders are pruned too.
    """
    marks = {}
    if table_exists(spark, state_path):
        marks = {row.writer: row.last_processing_time for row in read_table(spark, state_path).collect()}
    unseen = newest = None
    for writer, rows in bronze_parts(spark, bronze_path, fmt).items():
        if (seen := since or marks.get(writer)) is not None:
            mark = F.lit(seen).cast("timestamp")
            if "processing_date" in rows.columns:
                rows = rows.where(F.col("processing_date").isNull() | (F.col("processing_date") >= F.to_date(mark)))
            rows = rows.where(F.col("processing_time") > mark)
        rows = rows.select(*BRONZE_FIELDS)
        last = rows.agg(F.max("processing_time").alias("last_processing_time")).withColumn("writer", F.lit(writer))
        unseen = rows if unseen is None else unseen.unionByName(rows)
        newest = last if newest is None else newest.unionByName(last)
    if unseen is None:
        raise FileNotFoundError(f"no Bronze table at {bronze_path}")
    return unseen, marks | {row.writer: row.last_processing_time for row in newest.collect() if row.last_processing_time}


def record_marks(spark: SparkSession, marks: dict[str, dt.datetime], state_path: str) -> None:
    """Store the marks of ``unseen_rows``, one row per Bronze writer."""
    if marks:
        rows = [(time, writer) for writer, time in marks.items()]
        overwrite_table(spark.createDataFrame(rows, "last_processing_time timestamp, writer string"), state_path)


def refresh_silver_since(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    state_path: str,
    since: dt.datetime | None = None,
    now: dt.datetime | None = None,
    fmt: str = "parquet",
) -> dt.datetime | None:
    """Incremental Silver refresh from the Bronze rows that earlier refreshes have not seen (see ``unseen_rows``).

    Returns the newest ``processing_time`` read so far.
    """
    use_utc(spark)
    fresh, marks = unseen_rows(spark, bronze_path, state_path, since, fmt)
    create_or_merge(spark, snapshots.silver_candidates(fresh, run_time(now)), silver_path, fmt=fmt)
    record_marks(spark, marks, state_path)
    return max(marks.values(), default=since)


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The three Gold tables as plans over one Silver scan each."""
    return {
        "channel_performance": gold.channel_performance(silver),
        "trending_leaderboard": gold.trending_leaderboard(silver),
        "hourly_growth": gold.hourly_growth(silver),
    }


def refresh_gold(spark: SparkSession, lake: Lake) -> list[tuple[str, int]]:
    """Replace the three Gold tables (rows and schema) from Silver; rows per table.

    Each table is its own plan with its own pruned scan of Silver (4, 6 and 3
    columns). The tables are replaced one after another; Parquet offers no
    atomic replacement of the set, Delta replaces each one atomically.
    """
    use_utc(spark)
    silver = read_table(spark, lake.silver, lake.fmt)
    written = []
    for name, df in gold_tables(silver).items():
        overwrite_table(df, lake.gold(name), lake.fmt)
        written.append((name, read_table(spark, lake.gold(name), lake.fmt).count()))
    return written


def refresh_all(
    spark: SparkSession, bronze_path: str, lake: Lake, now: dt.datetime | None = None
) -> list[tuple[str, int]]:
    """Bring Silver up to date, then rebuild Gold; rows per table.

    Gold is rebuilt only when the Silver step returned normally: an exception
    there propagates before any Gold table is touched. Both steps are safe to
    rerun.
    """
    refresh_silver(spark, bronze_path, lake.silver, now, lake.fmt)
    silver_rows = read_table(spark, lake.silver, lake.fmt).count()
    return [("silver", silver_rows), *refresh_gold(spark, lake)]


def read_gold(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """One Gold table by name, for a viewer; unknown names are rejected."""
    if name not in GOLD_TABLES:
        raise ValueError(f"unknown Gold table {name!r}; expected one of {', '.join(GOLD_TABLES)}")
    return read_table(spark, lake.gold(name), lake.fmt)


def backfill_bronze_from_bodies(
    spark: SparkSession, bodies: DataFrame, bronze_path: str, fmt: str = "parquet"
) -> None:
    """Append the snapshots of landed raw bodies to Bronze, also while streams write to it.

    The rows carry this run's ``processing_time`` and, as added columns, the
    ``poll_id`` and ``position`` they came from (Bronze accepts new columns).
    """
    use_utc(spark)
    snaps = bodies_to_snapshots(bodies).withColumn("processing_time", F.current_timestamp())
    append_bronze(spark, snaps.select(*BRONZE_FIELDS, "poll_id", "position"), bronze_path, fmt)


def append_batch(spark: SparkSession, batch: DataFrame, bronze_path: str, fmt: str = "parquet") -> DataFrame:
    """Append a Bronze batch, accepting new columns; returns Bronze with the columns of all writers."""
    append_bronze(spark, batch, bronze_path, fmt)
    return read_bronze(spark, bronze_path, fmt, schema=None)


def partition_by_day(spark: SparkSession, bronze: DataFrame, path: str) -> DataFrame:
    """Write Bronze partitioned by observation date; returns the table read back.

    Rows whose ``ingested_at`` is not a valid time land in the null-date
    partition. Readers that filter on ``observed_date`` only list those folders.
    Rows are gathered by day first, so that a day is not written by every task;
    large days are split over several.
    """
    use_utc(spark)
    dated = bronze.withColumn("observed_date", day_bucket(parse_observed("ingested_at")))
    by_day = spark.sql("SELECT /*+ REBALANCE(observed_date) */ * FROM {dated}", dated=dated)
    by_day.write.mode("errorifexists").partitionBy("observed_date").parquet(path)
    back = spark.read.parquet(path)
    return back.select(*bronze.columns, F.col("observed_date").cast("date"))


def thin_catalog_table(spark: SparkSession, table: str, before: dt.datetime) -> str:
    """Thin the Bronze rows observed before ``before`` (see ``snapshots.thin``) in a catalog table.

    The thinned table is a new folder, to which the catalog is switched in one
    step: readers see the old rows or the thinned ones. The old folder stays
    until they are done with it.
    """
    use_utc(spark)
    source = table_location(spark, table).rstrip("/")
    target = f"{source}-thinned-{uuid.uuid4().hex[:12]}"
    snapshots.thin(read_table(spark, source), before).write.mode("errorifexists").parquet(target)
    switch_table_location(spark, table, target)
    return target


def write_title_history(spark: SparkSession, bronze: DataFrame, history_path: str, buckets: int = BUCKETS) -> None:
    """Build the title history from Bronze, stored in ``buckets`` hash buckets of video_id."""
    use_utc(spark)
    if table_exists(spark, history_path):
        raise FileExistsError(f"a title history already exists at {history_path}")
    write_buckets(chart.video_title_history(bronze), history_path, buckets)


def merge_title_history(
    spark: SparkSession,
    bronze_path: str,
    history_path: str,
    since: dt.datetime,
    buckets: int = BUCKETS,
) -> None:
    """Merge the Bronze rows written after ``since`` into the title history.

    The videos with new rows get their history recomputed from all their Bronze
    rows, which closes their previous current version and also places rows that
    arrived late; every other video keeps its rows. Only the hash buckets of
    those videos are rewritten, with a dynamic partition overwrite, which
    stages the new files and swaps the buckets when the job commits.
    """
    use_utc(spark)
    bronze = read_bronze(spark, bronze_path)
    fresh = bronze.where(F.col("processing_time") > F.lit(since).cast("timestamp"))
    touched = chart.observations(fresh).select("video_id").distinct()
    recomputed = chart.video_title_history(bronze.join(touched, "video_id", "left_semi"))
    _replace_histories(spark, touched, recomputed, history_path, buckets)


def _replace_histories(
    spark: SparkSession, touched: DataFrame, recomputed: DataFrame, history_path: str, buckets: int
) -> None:
    """Store new histories of the ``touched`` videos; the others in their buckets are written as they were."""
    rewritten = touched.select(bucket_of(buckets).alias("bucket")).distinct()
    existing = read_table(spark, history_path)
    kept = existing.join(rewritten, "bucket", "left_semi").join(touched, "video_id", "left_anti").drop("bucket")
    write_buckets(kept.unionByName(recomputed), history_path, buckets)


def extend_title_history(
    spark: SparkSession,
    bronze_path: str,
    history_path: str,
    state_path: str,
    since: dt.datetime | None = None,
    buckets: int = BUCKETS,
    fmt: str = "parquet",
) -> None:
    """Merge the Bronze rows written since the last merge into the title history, reading only those.

    The versions that a video has and its new rows are put in order of time, and
    runs of equal title and channel become its versions. A late row can so split
    or extend an older version. ``merge_title_history`` reads all Bronze rows of
    the changed videos instead, which also finds when a split version went on.
    The marks of the merge are kept at ``state_path``, as in ``refresh_silver_since``.
    """
    use_utc(spark)
    fresh, marks = unseen_rows(spark, bronze_path, state_path, since, fmt)
    columns = ["video_id", "observed", "title", "channel"]
    new = materialize(observations(fresh).select(*columns).distinct())
    touched = new.select("video_id").distinct()
    known = read_table(spark, history_path).withColumnRenamed("valid_from", "observed").select(*columns)
    versions = chart.title_versions(known.join(touched, "video_id", "left_semi").unionByName(new))
    _replace_histories(spark, touched, versions, history_path, buckets)
    record_marks(spark, marks, state_path)


def erase_videos(
    spark: SparkSession, videos: DataFrame, tables: dict[str, str], bronze: dict[str, str] = {}
) -> list[tuple[str, int, int]]:
    """Erase every row of the given ``video_id``s from tables (name to path); rows erased and left per table.

    ``bronze`` names the tables with one folder per writer, of which all are
    cleared (see ``sources.bronze.remove_rows``). Every other table is replaced
    in its own layout, buckets included, so no file of it holds an erased row
    afterwards. The rows that stay are written to the shared working folder first
    and remain there until ``session.drop_materialized``, should the replacement be
    cut short.
    """
    videos = materialize(videos.select("video_id").where("video_id is not null").distinct())

    def without(rows: DataFrame) -> DataFrame:
        return rows.join(videos, "video_id", "left_anti")

    counts = [(name, *remove_rows(spark, path, without)) for name, path in bronze.items()]
    for name, path in tables.items():
        table = read_table(spark, path, merge_schema=True)
        before = table.count()
        left = materialize(without(table).select(*table.columns))
        overwrite_table(left, path, partition_by=("bucket",) if "bucket" in table.columns else ())
        after = left.count()
        counts.append((name, before - after, after))
    return counts


def repair_bad_batches(
    spark: SparkSession, lake: Lake, since: dt.datetime, until: dt.datetime, now: dt.datetime | None = None
) -> list[tuple[str, int]]:
    """Take the Bronze rows processed from ``since`` up to before ``until`` out of Bronze and Silver, then rebuild Gold.

    A video that so loses its last Silver row gets its earliest snapshot among the
    Bronze rows that stay, if there is one; no other video is added. Returns the rows
    per Gold table. The streams that write to Bronze must be stopped (see
    ``sources.bronze.remove_rows``).

    Silver is replaced before Bronze. A repair that was cut short between the tables can be
    run again, and doing a finished one again changes nothing. Should the replacement of Silver
    itself be cut short, all its rows are in the shared working folder, until ``session.drop_materialized``.
    """
    use_utc(spark)
    bad = F.coalesce(F.col("processing_time") >= F.lit(since).cast("timestamp"), F.lit(False)) & (
        F.col("processing_time") < F.lit(until).cast("timestamp")
    )
    silver = read_table(spark, lake.silver, lake.fmt)
    good = silver.where(~bad)
    lost = snapshots.new_rows(good, silver.where(bad).select("video_id").distinct())
    if not silver.where(bad).isEmpty():
        bronze = read_bronze(spark, lake.bronze, lake.fmt).where(~bad)
        theirs = bronze.join(lost, snapshots.key_match(bronze, lost, snapshots.KEYS), "left_semi")
        repaired = good.unionByName(snapshots.silver_candidates(theirs, run_time(now)))
        overwrite_table(materialize(repaired), lake.silver, lake.fmt)
    remove_rows(spark, lake.bronze, lambda rows: rows.where(~bad))
    return refresh_gold(spark, lake)
