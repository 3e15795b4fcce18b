"""Data quality: message validation, quarantine, Bronze checks, duplicates, lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from vidpulse.functions import (
    hour_bucket,
    parse_observed,
    parse_published,
    seconds_between,
    validation_reason,
)
from vidpulse.functions.messages import OK, decode_into_columns, is_one_object, message_text, one_object, parsed_document
from vidpulse.schemas import BRONZE_FIELDS, MESSAGE_FIELDS
from vidpulse.session import accept_repeated_members, materialize


def decode_topic(topic: DataFrame, keep: list[str]) -> DataFrame:
    """Topic records with the seven message columns decoded from ``value``."""
    return decode_into_columns(topic, "value", keep)


def with_reason(topic: DataFrame) -> DataFrame:
    """Add the validation ``reason``; the JSON is parsed once per record.

    Document and reason come from generators, below which the optimizer pushes no
    filter on them. It would repeat the parse for every condition.
    """
    accept_repeated_members(topic.sparkSession)
    parsed = topic.select("*", F.inline(F.array(F.struct(parsed_document("value").alias("_doc")))))
    reason = F.struct(validation_reason("value", "_doc").alias("reason"))
    return parsed.select(*topic.columns, F.inline(F.array(reason)))


def message_validation_report(topic: DataFrame) -> DataFrame:
    """Records per validation outcome (``ok`` or the first failing reason)."""
    return with_reason(topic.select("value")).groupBy("reason").agg(F.count("*").alias("records"))


def quarantined(topic: DataFrame) -> DataFrame:
    """Records that fail validation, with their text (invalid bytes as U+FFFD) and reason."""
    flagged = (topic if "reason" in topic.columns else with_reason(topic)).where(F.col("reason") != OK)
    return flagged.select(
        "kafka_partition",
        "kafka_offset",
        "broker_time",
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
        "reason",
    )


def well_formed(topic: DataFrame) -> DataFrame:
    """Records that pass validation, decoded as Bronze rows are."""
    keep = [c for c in ("kafka_partition", "kafka_offset", "broker_time") if c in topic.columns]
    return decode_topic(with_reason(topic).where(F.col("reason") == OK), keep)


def split_topic(topic: DataFrame, bronze_path: str, quarantine_path: str) -> None:
    """Write well-formed records to Bronze and the others, with their reason, to quarantine.

    The topic is read and classified once for each table, rather than kept on the
    executors. A record's class depends on its value alone, so each record lands in
    exactly one of the two.
    """
    classified = with_reason(topic)
    good = decode_into_columns(classified.where(F.col("reason") == OK))
    good.withColumn("processing_time", F.current_timestamp()).write.mode("errorifexists").parquet(bronze_path)
    quarantined(classified).write.mode("errorifexists").parquet(quarantine_path)


def bronze_quality_report(bronze: DataFrame) -> DataFrame:
    """Failing rows per check; all ten checks are always listed.

    One pass: rows are grouped by all eight columns (a two-phase aggregation)
    and every check is summed as ``copies * predicate`` over the groups, so the
    repeated-row count needs no second scan.
    """
    groups = bronze.groupBy(*BRONZE_FIELDS).agg(F.count("*").alias("_n"))
    observed = parse_observed("ingested_at")
    msg_null = [F.col(c).isNull() for c in MESSAGE_FIELDS]
    all_null = msg_null[0]
    for c in msg_null[1:]:
        all_null = all_null & c
    checks = {
        "null_video_id": F.col("video_id").isNull(),
        "all_fields_null": all_null,
        "bad_published_at": parse_published("published_at").isNull(),
        "bad_ingested_at": observed.isNull(),
        "null_view_count": F.col("viewCount").isNull(),
        "null_like_count": F.col("likeCount").isNull(),
        "negative_counter": (F.col("viewCount") < 0) | (F.col("likeCount") < 0),
        "likes_exceed_views": F.col("likeCount") > F.col("viewCount"),
        "late_rows": (F.unix_micros("processing_time") - F.unix_micros(observed)) > F.lit(3_600_000_000),
    }
    sums = [
        F.sum(F.when(pred, F.col("_n")).otherwise(0)).cast("long").alias(name)
        for name, pred in checks.items()
    ]
    sums.append(F.sum(F.col("_n") - 1).cast("long").alias("repeated_rows"))
    totals = groups.agg(*sums)
    order = list(checks)[:8] + ["repeated_rows", "late_rows"]
    stack = "stack({n}, {pairs}) as (check_name, failing_rows)".format(
        n=len(order), pairs=", ".join(f"'{c}', coalesce({c}, 0L)" for c in order)
    )
    return totals.selectExpr(stack)


def duplicate_messages(topic: DataFrame) -> DataFrame:
    """Payloads (byte for byte) carried by more than one row."""
    return (
        topic.groupBy("value")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("kafka_partition", "kafka_offset").alias("records"),
            F.min("broker_time").alias("first_broker_time"),
        )
        .where(F.col("copies") > 1)
    )


def late_messages(topic: DataFrame, max_delay_seconds: int = 600) -> DataFrame:
    """Records that reached the broker more than ``max_delay_seconds`` after observation."""
    decoded = decode_topic(topic, ["kafka_partition", "kafka_offset", "broker_time"])
    observed = parse_observed("ingested_at")
    delay = seconds_between("broker_time", observed)
    late = decoded.withColumn("_observed", observed).where(
        F.col("_observed").isNotNull()
        & ((F.unix_micros("broker_time") - F.unix_micros("_observed")) > F.lit(max_delay_seconds * 1_000_000))
    )
    return late.select(
        "kafka_partition", "kafka_offset", "video_id", "ingested_at", "broker_time", delay.alias("delay_seconds")
    )


def bad_publication_times(bronze: DataFrame) -> DataFrame:
    """Publication texts that do not parse, with their rows and distinct videos."""
    bad = bronze.where(parse_published("published_at").isNull())
    return bad.groupBy("published_at").agg(
        F.count("*").alias("rows"), F.countDistinct("video_id").alias("videos")
    )


def silver_key_audit(silver: DataFrame) -> DataFrame:
    """Video ids (null included) on more than one Silver row."""
    return (
        silver.groupBy("video_id")
        .agg(
            F.count("*").alias("copies"),
            F.min("ingestion_time").alias("first_ingestion"),
            F.max("ingestion_time").alias("last_ingestion"),
        )
        .where(F.col("copies") > 1)
    )


def poll_health_hourly(polls: DataFrame) -> DataFrame:
    """Per hour and region: polls, failures, unreadable and empty bodies, items, late landings.

    A body is readable if it is exactly one JSON object. Its ``items`` are empty if
    they are absent, null or an array without elements.
    """
    accept_repeated_members(polls.sparkSession)
    late = (F.unix_micros("landed_at") - F.unix_micros("polled_at")) > F.lit(60_000_000)
    parsed = polls.select(
        hour_bucket("polled_at").alias("hour"),
        "region",
        "body",
        (F.col("http_status") == 200).alias("_ok"),
        late.alias("_late"),
        F.inline(F.array(F.struct(parsed_document("body").alias("_doc")))),
    )
    items = F.variant_get("_doc", "$[0].items", "variant")
    read = F.struct(
        is_one_object("body", "_doc").alias("_readable"),
        F.schema_of_variant(items).alias("_type"),
        F.coalesce(F.size(F.try_variant_get("_doc", "$[0].items", "array<variant>")), F.lit(0)).alias("_size"),
    )
    opened = parsed.select("hour", "region", "_ok", "_late", F.inline(F.array(read)))
    readable_ok = F.col("_ok") & F.col("_readable")
    none_listed = F.col("_type").isNull() | (F.col("_type") == "VOID") | (F.startswith("_type", F.lit("ARRAY")) & (F.col("_size") == 0))
    flagged = opened.select(
        "hour",
        "region",
        "_ok",
        "_late",
        (F.col("_ok") & ~F.col("_readable")).alias("_unreadable"),
        (readable_ok & none_listed).alias("_empty"),
        F.when(readable_ok, F.col("_size")).otherwise(0).alias("_n_items"),
    )

    def count_if(c: str):
        return F.sum(F.col(c).cast("long"))

    return flagged.groupBy("hour", "region").agg(
        F.count("*").alias("polls"),
        F.sum((~F.col("_ok")).cast("long")).alias("failed"),
        count_if("_unreadable").alias("unreadable"),
        count_if("_empty").alias("empty"),
        F.sum(F.col("_n_items").cast("long")).alias("items"),
        count_if("_late").alias("late_landings"),
    )


def heavy_hitter_videos(topic: DataFrame, threshold: float = 0.0075) -> DataFrame:
    """Videos whose share of all decoded records is at least ``threshold``.

    Counting per video is a two-phase aggregation (the hot keys are exactly what
    map-side combining absorbs); the total is a one-row aggregate, broadcast.
    The shares are exact, so any threshold between the reporting floor and the
    must-report level separates them.
    """
    videos = decode_topic(topic.select("value"), []).where(F.col("video_id").isNotNull())
    counts = materialize(videos.groupBy("video_id").agg(F.count("*").alias("_n")))
    total = counts.agg(F.sum("_n").alias("_total"))
    shares = counts.crossJoin(F.broadcast(total)).select(
        "video_id", (F.col("_n") / F.col("_total")).alias("share_estimate")
    )
    return shares.where(F.col("share_estimate") >= threshold)


def approx_distinct_videos_per_hour(topic: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct videos per observation hour.

    Each task keeps one DataSketches HLL sketch per hour (``2^lg_k`` registers at
    most, sparse while the hour is small), and sketches are merged after the
    shuffle: the cost per hour is fixed, whatever the volume. ``lg_k`` 14 gives
    a relative standard error of about 0.8%. Sketches skip empty strings, so ids
    are counted behind a letter.
    """
    decoded = decode_topic(topic.select("value"), [])
    observed = parse_observed("ingested_at")
    kept = decoded.where(F.col("video_id").isNotNull() & observed.isNotNull())
    return kept.groupBy(hour_bucket(observed).alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col("video_id")), lg_k)).cast("double").alias("videos_estimate")
    )


def late_records(topic: DataFrame, max_lag_seconds: int = 3600, segments: int | None = None) -> DataFrame:
    """Records observed more than ``max_lag_seconds`` before the high-water mark.

    The high-water mark of a record is the greatest observation time among
    records strictly earlier in arrival order (broker time, partition, offset);
    copies of one record share its place. A global running max would put the
    whole topic in one task, and fixed time buckets would put a burst (a
    replayed segment) in one task, so the distinct arrival positions are cut
    into ``segments`` ranges of equal size with ``repartitionByRange`` (sampled
    bounds, materialised once so the ranges stay fixed). Each range computes a
    running max of the positions before; a carry over the ranges' maxima (one
    row per range, broadcast) adds everything that arrived in earlier ranges.
    Copies of a record are counted per position and replicated in the output.
    """
    place = ["broker_time", "kafka_partition", "kafka_offset"]
    decoded = decode_topic(topic, place)
    obs = decoded.withColumn("_obs", parse_observed("ingested_at")).where(F.col("_obs").isNotNull())
    # Copies of a record share its position and its content, so each position
    # keeps its fields and its number of copies; rows are replicated at the end
    # instead of joining every record back to its mark.
    positions = obs.groupBy(*place).agg(
        F.max("_obs").alias("_obs"),
        F.first("video_id").alias("video_id"),
        F.first("ingested_at").alias("ingested_at"),
        F.count("*").alias("_copies"),
    )
    n = segments or int(topic.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        positions.repartitionByRange(n, *place).withColumn("_range", F.spark_partition_id())
    )
    per_range = ranged.groupBy("_range").agg(F.max("_obs").alias("_range_max"))
    carry = per_range.select(
        "_range",
        F.max("_range_max")
        .over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    before = Window.partitionBy("_range").orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    marked = (
        ranged.withColumn("_local", F.max("_obs").over(before))
        .join(F.broadcast(carry), "_range")
        .withColumn("high_water", F.greatest("_local", "_carry"))
    )
    late = marked.where(
        F.col("high_water").isNotNull()
        & ((F.unix_micros("high_water") - F.unix_micros("_obs")) > F.lit(max_lag_seconds * 1_000_000))
    )
    lag = seconds_between("high_water", "_obs")
    return late.select(
        "kafka_partition",
        "kafka_offset",
        "video_id",
        "ingested_at",
        "high_water",
        lag.alias("lag_seconds"),
        F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def silver_staleness(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """How far each Silver row lags its video's newest Bronze snapshot.

    Silver keeps a video's first snapshot and never updates it; this report
    shows the cost of that: views and likes gained since, and the hours between
    the two observations. One row per Silver row with a video id that Bronze
    also holds; both sides have one row per video, so the join is balanced.
    """
    from vidpulse.operators.snapshots import latest_snapshot

    newest = latest_snapshot(bronze.where(F.col("video_id").isNotNull())).select(
        "video_id",
        F.col("ingested_at").alias("newest_ingested_at"),
        F.col("viewCount").alias("newest_views"),
        F.col("likeCount").alias("newest_likes"),
    )
    kept = silver.where(F.col("video_id").isNotNull()).select(
        "video_id", F.col("ingested_at").alias("silver_ingested_at"), F.col("viewCount").alias("silver_views"),
        F.col("likeCount").alias("silver_likes"),
    )
    joined = kept.join(newest, "video_id")
    hours = (
        F.unix_micros(parse_observed("newest_ingested_at")) - F.unix_micros(parse_observed("silver_ingested_at"))
    ) / F.lit(3_600_000_000.0)
    return joined.select(
        "video_id",
        "silver_ingested_at",
        "newest_ingested_at",
        hours.alias("hours_behind"),
        (F.col("newest_views") - F.col("silver_views")).alias("views_behind"),
        (F.col("newest_likes") - F.col("silver_likes")).alias("likes_behind"),
    )


def ingest_latency_hourly(bronze: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per observation hour: snapshots, approximate median and 95th percentile of the
    seconds from observation to the Bronze micro-batch, the maximum, and rows over an hour.

    Percentiles use a bounded sketch per hour (``percentile_approx``), so a busy
    hour costs the same memory as a quiet one.
    """
    observed = parse_observed("ingested_at")
    rows = bronze.select(observed.alias("_obs"), "processing_time").where(F.col("_obs").isNotNull())
    delay = (F.unix_micros("processing_time") - F.unix_micros("_obs")) / F.lit(1_000_000.0)
    q = F.percentile_approx(delay, [0.5, 0.95], accuracy)
    per_hour = rows.groupBy(hour_bucket("_obs").alias("hour")).agg(
        F.count("*").alias("snapshots"),
        q.alias("_q"),
        F.max(delay).alias("max_delay_seconds"),
        F.sum((delay > 3600).cast("long")).alias("late_rows"),
    )
    return per_hour.select(
        "hour",
        "snapshots",
        F.col("_q")[0].alias("p50_delay_seconds"),
        F.col("_q")[1].alias("p95_delay_seconds"),
        "max_delay_seconds",
        "late_rows",
    )


def message_field_inventory(topic: DataFrame) -> DataFrame:
    """Which members the topic's messages carry, of which JSON type, how often and since when.

    A record counts once per member name and type. Integers are numbers written
    without fraction or exponent, of up to 38 digits.
    """
    members = one_object(message_text("value"), MapType(StringType(), VariantType()))

    def named_type(member: Column) -> Column:
        kind = F.schema_of_variant(member["value"])
        whole = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$")
        name = (
            F.when(kind == "STRING", "string")
            .when(whole, "integer")
            .when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null")
            .when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array")
            .otherwise("fraction")
        )
        return F.struct(member["key"].alias("name"), name.alias("type"))

    found = F.array_distinct(F.transform(F.map_entries(members), named_type))
    return (
        topic.select("broker_time", F.inline(found))
        .groupBy("name", "type")
        .agg(F.count("*").alias("messages"), F.min("broker_time").alias("first_seen"), F.max("broker_time").alias("last_seen"))
        .withColumn("in_schema", F.col("name").isin(*MESSAGE_FIELDS))
    )


def silver_checks(silver: DataFrame, most: float = 0.01) -> DataFrame:
    """How many Silver rows fail each check, and whether these are at most the share ``most`` of all rows.

    One row per check, also where nothing fails. All rows of a repeated video fail.
    """
    videos = silver.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("channel").isNull()).alias("no_channel"), F.count_if(F.col("viewCount").isNull()).alias("no_views")
    )
    known = F.col("video_id").isNotNull()
    failed = {
        "missing_video_id": F.sum(F.when(~known, F.col("rows"))),
        "repeated_video_id": F.sum(F.when(known & (F.col("rows") > 1), F.col("rows"))),
        "missing_channel": F.sum("no_channel"),
        "missing_views": F.sum("no_views"),
    }
    counts = videos.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("all"), *(F.coalesce(n, F.lit(0)).alias(name) for name, n in failed.items()))
    each = [F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failed_rows"), (F.col(name) <= F.col("all") * most).alias("passed")) for name in failed]
    return counts.select(F.inline(F.array(*each)))
