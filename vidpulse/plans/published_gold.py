"""Gold tables that viewers see only after Silver has passed its checks.

    <state>/gold_versions/<version>/<table>   the three tables of one build
    <state>/gold_published                    the versions that passed, one row each

A version is published by adding its row, so viewers change to all three tables at
once. A build that fails its checks, or dies, leaves them what they had.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators.quality import silver_checks
from vidpulse.plans.jobs import gold_tables
from vidpulse.plans.lake import Lake
from vidpulse.schemas import GOLD_TABLES
from vidpulse.session import materialize, use_utc
from vidpulse.sources.tables import append_table, read_table, table_exists


def publish_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Build Gold from Silver beside the published tables, and publish it if every check passes.

    Returns the outcome of the checks.
    """
    use_utc(spark)
    silver = read_table(spark, lake.silver, lake.fmt)
    checks = materialize(silver_checks(silver))
    version = uuid.uuid4().hex
    for name, table in gold_tables(silver).items():
        table.write.parquet(f"{lake.state('gold_versions')}/{version}/{name}")
    if checks.where("NOT passed").isEmpty():
        row = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
        known = table_exists(spark, lake.state("gold_published"))
        last = read_table(spark, lake.state("gold_published")).agg(F.max("number")).first()[0] if known else 0
        append_table(row.withColumn("number", F.lit(last + 1)), lake.state("gold_published"))
    return checks


def read_published(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """A Gold table of the version published last."""
    if name not in GOLD_TABLES:
        raise ValueError(f"unknown Gold table {name!r}; expected one of {', '.join(GOLD_TABLES)}")
    if not table_exists(spark, lake.state("gold_published")):
        raise FileNotFoundError(f"no Gold tables are published in {lake.root}")
    newest = read_table(spark, lake.state("gold_published")).agg(F.max_by("version", "number")).first()[0]
    return read_table(spark, f"{lake.state('gold_versions')}/{newest}/{name}")
