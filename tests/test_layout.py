"""How tables are laid out in files."""

from __future__ import annotations

import glob
import os

from tests.conftest import data_dir
from vidpulse.plans import jobs, queries


def test_a_day_is_not_written_by_every_task(spark, scratch):
    bronze = spark.read.parquet(f"{data_dir('sf0.01')}/bronze_history.parquet").repartition(8)
    path = os.path.join(scratch, "by_day")
    assert jobs.partition_by_day(spark, bronze, path).count() == bronze.count()
    days = glob.glob(f"{path}/observed_date=*")
    assert len(glob.glob(f"{path}/observed_date=*/*.parquet")) <= len(days) + 8


def test_streams_read_the_topic_without_a_shuffle(spark):
    assert queries.topic(spark, data_dir("sf0.01")).spread is None
