"""The named queries over the project's tables.

Each function takes a session and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Queries that write
tables or run streams do so in a new folder under ``spark.checkpoint.dir`` and
return the written table read back, so the result is what a reader of the
lake would see. Streams run with ``availableNow`` triggers: they process
everything present, then stop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidpulse.functions import encode_message
from vidpulse.functions.messages import decode_into_columns
from vidpulse.operators import (
    channels,
    chart,
    forecast,
    gold,
    growth,
    paces,
    quality,
    regions,
    similarity,
    snapshots,
    titles,
)
from vidpulse.operators.observations import view_growth as _view_growth
from vidpulse.plans import gold_runs, jobs, published_gold, title_index
from vidpulse.plans.lake import Lake
from vidpulse.schemas import BRONZE, BRONZE_FIELDS, MESSAGE, MESSAGE_FIELDS
from vidpulse.session import use_utc, work_dir
from vidpulse.sources.buckets import write_buckets
from vidpulse.sources.messages import TopicSource, spread, write_messages
from vidpulse.sources.tables import append_table, compact_catalog_table, overwrite_table, read_table, table_location
from vidpulse.streaming import exits, ingest, losses, silver, state

BATCH = {"availableNow": True}


def table_path(sf_dir: str, name: str) -> str:
    """``<folder>/<table>.parquet``."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One of the project's tables, with the session set to UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(sf_dir, name))


def topic(spark: SparkSession, sf_dir: str) -> TopicSource:
    """The topic dump as a stream source; batches are decoded where they are read, without a shuffle."""
    return TopicSource(fmt="parquet", path=table_path(sf_dir, "topic_messages"))


def load_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The topic dump as a batch, spread over the cores before decoding."""
    return spread(load(spark, sf_dir, "topic_messages"))


def _lake_with_silver(spark: SparkSession, sf_dir: str, name: str) -> Lake:
    """A new lake folder whose Silver table starts as the given ``silver_current``."""
    lake = Lake(work_dir(spark, name))
    overwrite_table(load(spark, sf_dir, "silver_current"), lake.silver)
    return lake


# Silver and Gold -----------------------------------------------------------------


def channel_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold: per channel in Silver, peak views, mean likes and row count; written, then read back."""
    lake = Lake(work_dir(spark, "channel_performance"))
    overwrite_table(gold.channel_performance(load(spark, sf_dir, "silver_current")), lake.gold("channel_performance"))
    return read_table(spark, lake.gold("channel_performance"))


def incremental_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold kept current by adding each Silver run's rows: the figures of every channel after each run that changed it."""
    lake = Lake(work_dir(spark, "incremental_gold"))
    rows = load(spark, sf_dir, "silver_current")
    newest = rows.agg(F.max("ingestion_time")).first()[0]
    for run in (F.col("ingestion_time") < newest, F.col("ingestion_time") == newest):  # the past, then one more run
        append_table(rows.where(run), lake.silver)
        gold_runs.update_gold(spark, lake)
    return gold_runs.channel_runs(spark, lake)


def publish_checked_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """New Gold tables, shown to viewers only if Silver passes its checks; returns the outcome of the checks."""
    return published_gold.publish_gold(spark, _lake_with_silver(spark, sf_dir, "publish_checked_gold"))


def trending_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold: Silver's videos in six display columns, unranked; written, then read back."""
    lake = Lake(work_dir(spark, "trending_leaderboard"))
    overwrite_table(gold.trending_leaderboard(load(spark, sf_dir, "silver_current")), lake.gold("trending_leaderboard"))
    return read_table(spark, lake.gold("trending_leaderboard"))


def hourly_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold: largest view count per publication hour and video; written, then read back."""
    lake = Lake(work_dir(spark, "hourly_growth"))
    overwrite_table(gold.hourly_growth(load(spark, sf_dir, "silver_current")), lake.gold("hourly_growth"))
    return read_table(spark, lake.gold("hourly_growth"))


def top_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most viewed Silver videos, ranked."""
    return gold.top_videos(load(spark, sf_dir, "silver_current"))


def publication_hour_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver videos by UTC hour of publication, with the exact median of views."""
    return gold.publication_hour_profile(load(spark, sf_dir, "silver_current"))


def current_channel_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Channel performance on each video's newest snapshot across Silver and Bronze."""
    return gold.current_channel_performance(load(spark, sf_dir, "silver_current"), load(spark, sf_dir, "bronze_history"))


def first_snapshot_per_video(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each video's earliest Bronze snapshot (the ordered dedup behind Silver)."""
    return snapshots.first_snapshot(load(spark, sf_dir, "bronze_history").select(*BRONZE_FIELDS))


def latest_snapshot_per_video(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each video's newest Bronze snapshot."""
    return snapshots.latest_snapshot(load(spark, sf_dir, "bronze_history").select(*BRONZE_FIELDS))


def create_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First Silver load from Bronze alone, in a new lake folder."""
    lake = Lake(work_dir(spark, "create_silver"))
    jobs.create_silver(spark, table_path(sf_dir, "bronze_history"), lake.silver)
    return read_table(spark, lake.silver)


def refresh_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert-only Silver refresh from all of Bronze into a copy of the given Silver."""
    lake = _lake_with_silver(spark, sf_dir, "refresh_silver")
    jobs.refresh_silver(spark, table_path(sf_dir, "bronze_history"), lake.silver)
    return read_table(spark, lake.silver)


def insert_new_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert-only merge of the widened Bronze batch into a copy of the given Silver."""
    lake = _lake_with_silver(spark, sf_dir, "insert_new_videos")
    jobs.insert_new_videos(spark, load(spark, sf_dir, "bronze_widened"), lake.silver)
    return read_table(spark, lake.silver)


def upsert_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver where every video holds its newest snapshot from Silver or Bronze."""
    out = Lake(work_dir(spark, "upsert_latest"))
    result = snapshots.upsert_latest(
        load(spark, sf_dir, "silver_current"), load(spark, sf_dir, "bronze_history"), jobs.run_time()
    )
    overwrite_table(result, out.silver)
    return read_table(spark, out.silver)


def silver_incremental_since(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver refresh from the Bronze micro-batches written after 2025-06-20 00:00 UTC."""
    lake = _lake_with_silver(spark, sf_dir, "silver_incremental_since")
    since = dt.datetime(2025, 6, 20, 0, 0, 0, tzinfo=dt.timezone.utc)
    jobs.refresh_silver_since(
        spark, table_path(sf_dir, "bronze_history"), lake.silver, lake.state("silver_since"), since=since
    )
    return read_table(spark, lake.silver)


def refresh_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the three Gold tables from Silver; rows per table."""
    lake = _lake_with_silver(spark, sf_dir, "refresh_gold")
    written = jobs.refresh_gold(spark, lake)
    return spark.createDataFrame(written, "table_name string, row_count bigint")


def refresh_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver refresh, then Gold; rows per table."""
    lake = _lake_with_silver(spark, sf_dir, "refresh_all")
    written = jobs.refresh_all(spark, table_path(sf_dir, "bronze_history"), lake)
    return spark.createDataFrame(written, "table_name string, row_count bigint")


def read_gold_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh Gold, then serve the channel_performance table by name."""
    lake = _lake_with_silver(spark, sf_dir, "read_gold_by_name")
    jobs.refresh_gold(spark, lake)
    return jobs.read_gold(spark, lake, "channel_performance")


# Responses and messages ----------------------------------------------------------


def encode_bronze_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-encode Bronze as messages, publish them to a folder, and decode the folder back."""
    folder = work_dir(spark, "encode_bronze_messages")
    bronze = load(spark, sf_dir, "bronze_history").select(*MESSAGE_FIELDS)
    write_messages(bronze.select(encode_message().alias("value")), TopicSource(fmt="text", path=folder))
    published = spark.read.text(folder)
    return decode_into_columns(published, "value", ["value"]).select(*MESSAGE_FIELDS, "value")


def replay_messages_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole topic, decoded, with each record's position."""
    return quality.decode_topic(
        load_topic(spark, sf_dir), ["kafka_partition", "kafka_offset", "broker_time"]
    )


# Bronze storage ------------------------------------------------------------------


def _bronze_through_catalog(
    spark: SparkSession, sf_dir: str, name: str, rewrite: Callable[[SparkSession, str], str]
) -> DataFrame:
    """Bronze after ``rewrite`` has moved a catalog table over it to a new folder."""
    lake = Lake(work_dir(spark, name))
    overwrite_table(load(spark, sf_dir, "bronze_history"), lake.bronze)
    table = "bronze_" + lake.root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{lake.bronze}'")
    try:
        rewrite(spark, table)
        return read_table(spark, table_location(spark, table))
    finally:
        spark.sql(f"DROP TABLE {table}")  # the entry in the catalog; the files stay


def compact_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze as a catalog table, with its files compacted."""
    return _bronze_through_catalog(spark, sf_dir, "compact_bronze", compact_catalog_table)


def thin_old_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze with at most three snapshots per video and hour before 2025-06-23 00:00 UTC."""
    before = dt.datetime(2025, 6, 23, tzinfo=dt.timezone.utc)
    return _bronze_through_catalog(
        spark, sf_dir, "thin_old_bronze", lambda spark, table: jobs.thin_catalog_table(spark, table, before)
    )


def rebuild_from_bodies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze, Silver and Gold from the landed bodies alone; returns channel performance."""
    lake = Lake(work_dir(spark, "rebuild_from_bodies"))
    jobs.backfill_bronze_from_bodies(spark, load(spark, sf_dir, "poll_responses"), lake.bronze, lake.fmt)
    jobs.refresh_all(spark, lake.bronze, lake)
    return jobs.read_gold(spark, lake, "channel_performance")


def partition_bronze_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze written by observation date and read back."""
    folder = work_dir(spark, "partition_bronze_by_day")
    return jobs.partition_by_day(spark, load(spark, sf_dir, "bronze_history"), f"{folder}/bronze")


def append_widened_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze after appending the widened batch with schema merging."""
    lake = Lake(work_dir(spark, "append_widened_batch"))
    overwrite_table(load(spark, sf_dir, "bronze_history"), lake.bronze)
    return jobs.append_batch(spark, load(spark, sf_dir, "bronze_widened"), lake.bronze)


# Streams -------------------------------------------------------------------------


def ingest_bronze_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The topic streamed into Bronze with a checkpoint."""
    lake = Lake(work_dir(spark, "ingest_bronze_stream"))
    ingest.ingest_bronze(spark, topic(spark, sf_dir), lake.bronze, lake.checkpoint("bronze"), BATCH).awaitTermination()
    return read_table(spark, lake.bronze)


def stream_bodies_to_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed bodies streamed into Bronze as snapshots."""
    lake = Lake(work_dir(spark, "stream_bodies_to_bronze"))
    ingest.ingest_bodies(
        spark, table_path(sf_dir, "poll_responses"), lake.bronze, lake.checkpoint("bodies"), BATCH
    ).awaitTermination()
    return read_table(spark, lake.bronze).drop("processing_time")


def stream_dedup_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The topic streamed into Bronze with repeated messages dropped."""
    lake = Lake(work_dir(spark, "stream_dedup_snapshots"))
    ingest.ingest_deduplicated(spark, topic(spark, sf_dir), lake.bronze, lake.checkpoint("dedup"), BATCH).awaitTermination()
    return read_table(spark, lake.bronze).select(*MESSAGE_FIELDS)


def stream_chart_exits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stay on the chart that the topic stream has seen end."""
    lake = Lake(work_dir(spark, "stream_chart_exits"))
    exits.chart_exits(spark, topic(spark, sf_dir), lake.table("exits"), lake.checkpoint("exits"), BATCH).awaitTermination()
    return read_table(spark, lake.table("exits"))


def stream_lost_polls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every video that a poll listed and that did not reach the topic within an hour."""
    lake = Lake(work_dir(spark, "stream_lost_polls"))
    bodies, checkpoint = table_path(sf_dir, "poll_responses"), lake.checkpoint("losses")
    losses.lost_polls(spark, bodies, topic(spark, sf_dir), lake.table("losses"), checkpoint, BATCH).awaitTermination()
    return read_table(spark, lake.table("losses"))


def stream_latest_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each video's newest message, kept as streaming state."""
    lake = Lake(work_dir(spark, "stream_latest_state"))
    state.latest_state(spark, topic(spark, sf_dir), lake.table("latest"), lake.checkpoint("latest"), BATCH).awaitTermination()
    return state.read_latest_state(spark, lake.table("latest"))


def stream_silver_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver kept up to date from the topic stream, newest snapshot per video."""
    lake = Lake(work_dir(spark, "stream_silver_upsert"))
    silver.create_streamed_silver(load(spark, sf_dir, "silver_current"), lake.silver)
    silver.silver_upsert(spark, topic(spark, sf_dir), lake.silver, lake.checkpoint("silver"), BATCH).awaitTermination()
    return silver.read_streamed_silver(spark, lake.silver)


def silver_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The changes that a stream has written for Silver, folded into the table."""
    lake = Lake(work_dir(spark, "silver_compaction"))
    silver.fold_changes(
        spark, table_path(sf_dir, "silver_current"), table_path(sf_dir, "silver_changelog"), lake.state("folded"), lake.silver
    )
    return read_table(spark, lake.silver)


def stream_channel_running_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running peak views, records and videos per channel from the stream."""
    lake = Lake(work_dir(spark, "stream_channel_running_max"))
    state.channel_running_max(
        spark, topic(spark, sf_dir), lake.table("channel_pairs"), lake.checkpoint("channel"), BATCH
    ).awaitTermination()
    return state.read_channel_running_max(spark, lake.table("channel_pairs"))


def stream_messages_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records and distinct videos per observation hour from the stream, watermarked."""
    lake = Lake(work_dir(spark, "stream_messages_per_hour"))
    state.messages_per_hour(spark, topic(spark, sf_dir), lake.table("hour_pairs"), lake.checkpoint("hours"), BATCH).awaitTermination()
    return state.read_messages_per_hour(spark, lake.table("hour_pairs"))


def stream_channel_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records and peak views per channel and observation hour from the stream, watermarked."""
    lake = Lake(work_dir(spark, "stream_channel_hourly"))
    state.channel_hourly(spark, topic(spark, sf_dir), lake.table("channel_hours"), lake.checkpoint("channel_hours"), BATCH).awaitTermination()
    return state.read_channel_hourly(spark, lake.table("channel_hours"))


def stream_view_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly view growth per video from streamed hourly peaks."""
    lake = Lake(work_dir(spark, "stream_view_growth"))
    state.hourly_views(spark, topic(spark, sf_dir), lake.table("video_hours"), lake.checkpoint("video_hours"), BATCH).awaitTermination()
    return state.read_view_growth(spark, lake.table("video_hours"))


def stream_late_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records observed more than an hour before the topic's high-water mark at arrival."""
    return quality.late_records(load_topic(spark, sf_dir))


# Reports over Bronze ------------------------------------------------------------


def view_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Peak views per video and observation hour, with the gain since the previous hour."""
    return _view_growth(load(spark, sf_dir, "bronze_history"))


def chart_tenure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """First and last observation, snapshots, hours and days on the chart per video."""
    return chart.chart_tenure(load(spark, sf_dir, "bronze_history"))


def time_to_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hours from publication to first chart appearance per video."""
    return chart.time_to_chart(load(spark, sf_dir, "bronze_history"))


def chart_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each video's position within each chart snapshot, by views."""
    return chart.chart_positions(load(spark, sf_dir, "bronze_history"))


def position_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Moves between a video's consecutive chart snapshots."""
    return chart.position_changes(load(spark, sf_dir, "bronze_history"))


def new_entries_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Videos entering the chart for the first time, per hour."""
    return chart.new_entries_per_hour(load(spark, sf_dir, "bronze_history"))


def chart_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Continuous chart runs per video (a gap over an hour starts a new run)."""
    return chart.chart_runs(load(spark, sf_dir, "bronze_history"))


def video_title_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The title history of all but the last day of Bronze batches, with that day merged in."""
    lake = Lake(work_dir(spark, "video_title_history"))
    bronze = load(spark, sf_dir, "bronze_history")
    newest = bronze.agg(F.max("processing_time")).first()[0] or dt.datetime(1970, 1, 2)
    since = newest - dt.timedelta(days=1)
    jobs.write_title_history(spark, bronze.where(F.col("processing_time") <= F.lit(since)), lake.table("title_history"))
    jobs.merge_title_history(spark, table_path(sf_dir, "bronze_history"), lake.table("title_history"), since)
    return read_table(spark, lake.table("title_history")).drop("bucket")


def snapshot_title_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every Bronze snapshot with the title and channel that its video had then."""
    return titles.titles_as_of(load(spark, sf_dir, "bronze_history"), load(spark, sf_dir, "title_history"))


def retitle_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly view growth of each retitled video in the three days before and after the change."""
    return titles.retitle_effect(load(spark, sf_dir, "title_history"), load(spark, sf_dir, "bronze_history"))


def title_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best titles for each of four searches, answered from a stored index."""
    index = Lake(work_dir(spark, "title_search")).table("title_index")
    title_index.write_title_index(load(spark, sf_dir, "silver_current"), index)
    return title_index.search_titles(spark, index, ["night market", "SÃO live", "東京の夜 remix", "guitar lesson"])


def similar_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of videos whose titles have four fifths of their words in common."""
    return similarity.similar_titles(load(spark, sf_dir, "silver_current"))


def charting_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of long-charting videos that have four fifths of their days on the chart in common."""
    return similarity.charting_together(load(spark, sf_dir, "bronze_history"))


def region_channel_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Charting videos and their views by day, region and channel, with all subtotals."""
    return regions.region_channel_cube(load(spark, sf_dir, "response_batches"))


def merge_title_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The given title history with the Bronze batches after 2025-06-20 00:00 UTC merged in."""
    lake = Lake(work_dir(spark, "merge_title_history"))
    since = dt.datetime(2025, 6, 20, tzinfo=dt.timezone.utc)
    history = lake.table("title_history")
    write_buckets(load(spark, sf_dir, "title_history"), history)
    jobs.extend_title_history(spark, table_path(sf_dir, "bronze_history"), history, lake.state("title_history"), since)
    return read_table(spark, history).drop("bucket")


def daily_view_gain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Peak views per video and day, with the gain since the previous day."""
    return growth.daily_view_gain(load(spark, sf_dir, "bronze_history"))


def rolling_24h_gain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per video and hour, views gained since the latest hour at least 24 hours earlier."""
    return growth.rolling_24h_gain(load(spark, sf_dir, "bronze_history"))


def forecast_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Views of charting videos after 2025-06-23 00:00 UTC, forecast from the snapshots before."""
    cutoff = dt.datetime(2025, 6, 23, tzinfo=dt.timezone.utc)
    return forecast.forecast_views(load(spark, sf_dir, "bronze_history"), cutoff)


def peak_gain_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The hour with each video's largest gain."""
    return growth.peak_gain_hour(load(spark, sf_dir, "bronze_history"))


def view_surge_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hours in which a video gained views more than twice as fast as is usual for it."""
    return growth.view_surge_alerts(load(spark, sf_dir, "bronze_history"))


def growth_change_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each video's history cut into stretches of steady view growth."""
    return paces.growth_change_points(load(spark, sf_dir, "bronze_history"))


def velocity_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten videos that gained most in the last 24 hours of data."""
    return growth.velocity_leaderboard(load(spark, sf_dir, "bronze_history"))


def views_trend_slope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least-squares views-per-hour slope per video."""
    return growth.views_trend_slope(load(spark, sf_dir, "bronze_history"))


def counter_regressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Observations where a video's cumulative views went down."""
    return growth.counter_regressions(load(spark, sf_dir, "bronze_history"))


def engagement_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likes per view at each video's newest snapshot."""
    return channels.engagement_rate(load(spark, sf_dir, "bronze_history"))


def channel_latest_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per channel from newest snapshots: videos, total and peak views, total likes."""
    return channels.channel_latest_totals(load(spark, sf_dir, "bronze_history"))


def channel_report_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current videos, views and likes per channel id; channels that share a name are kept apart."""
    return channels.channel_report_by_id(load(spark, sf_dir, "bronze_history"), load(spark, sf_dir, "video_channels"))


def channel_share_of_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each channel's ranked share of current views."""
    return channels.channel_share_of_views(load(spark, sf_dir, "bronze_history"))


def channel_daily_leaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three channels with the most views each day."""
    return channels.channel_daily_leaders(load(spark, sf_dir, "bronze_history"))


def channel_distinct_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per channel: distinct videos, snapshots, first and last observation."""
    return channels.channel_distinct_videos(load(spark, sf_dir, "bronze_history"))


def weekly_channel_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per week and channel: videos, snapshots, peak views, views gained."""
    return channels.weekly_channel_report(load(spark, sf_dir, "bronze_history"))


def approx_view_quantiles_by_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of current views per channel."""
    return channels.approx_view_quantiles_by_channel(load(spark, sf_dir, "bronze_history"))


def channel_name_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Channel names that differ only in case, white space or Unicode form."""
    return channels.channel_name_variants(load(spark, sf_dir, "bronze_history"))


# Quality and monitoring ----------------------------------------------------------


def message_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Topic records per validation outcome."""
    return quality.message_validation_report(load_topic(spark, sf_dir))


def message_field_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The members that messages really carry, with their types, to decide on new Bronze columns."""
    return quality.message_field_inventory(load_topic(spark, sf_dir))


def quarantine_bad_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the topic: well-formed records to Bronze, the rest to a quarantine table."""
    lake = Lake(work_dir(spark, "quarantine_bad_messages"))
    quality.split_topic(load_topic(spark, sf_dir), lake.bronze, lake.table("quarantine"))
    return read_table(spark, lake.table("quarantine"))


def bronze_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Failing Bronze rows per data quality check."""
    return quality.bronze_quality_report(load(spark, sf_dir, "bronze_history"))


def duplicate_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payloads delivered more than once."""
    return quality.duplicate_messages(load_topic(spark, sf_dir))


def late_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records that reached the broker more than ten minutes after observation."""
    return quality.late_messages(load_topic(spark, sf_dir))


def bad_publication_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publication texts that do not parse, with rows and videos."""
    return quality.bad_publication_times(load(spark, sf_dir, "bronze_history"))


def silver_staleness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each Silver row lags its video's newest Bronze snapshot."""
    return quality.silver_staleness(load(spark, sf_dir, "silver_current"), load(spark, sf_dir, "bronze_history"))


def ingest_latency_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per observation hour, delay from observation to Bronze (median, 95th percentile, max)."""
    return quality.ingest_latency_hourly(load(spark, sf_dir, "bronze_history"))


def silver_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver video ids (null included) on more than one row."""
    return quality.silver_key_audit(load(spark, sf_dir, "silver_current"))


def poll_health_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hour and region: polls, failures, unreadable and empty bodies, items, late landings."""
    return quality.poll_health_hourly(load(spark, sf_dir, "poll_responses"))


def heavy_hitter_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Videos holding at least 0.75% of all decoded records."""
    return quality.heavy_hitter_videos(load_topic(spark, sf_dir))


def approx_distinct_videos_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct videos per observation hour (HLL sketches)."""
    return quality.approx_distinct_videos_per_hour(load_topic(spark, sf_dir))


# Regions -------------------------------------------------------------------------


def multi_region_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Videos listed in two or more regions."""
    return regions.multi_region_videos(load(spark, sf_dir, "response_batches"))


def region_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shared videos and Jaccard index per pair of regions."""
    return regions.region_overlap(load(spark, sf_dir, "response_batches"))


def best_chart_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best position, listings and first/last poll per video and region."""
    return regions.best_chart_position(load(spark, sf_dir, "response_batches"))

