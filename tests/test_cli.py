"""The command line runs the lake jobs."""

from __future__ import annotations

import json
import os

from tests.conftest import data_dir
from vidpulse.__main__ import main
from vidpulse.plans.lake import Lake
from vidpulse.sources.tables import overwrite_table, read_table


def test_ingest_command_reads_a_message_folder(spark, scratch):
    from tests.test_pipeline import BATCH_1

    landing = os.path.join(scratch, "topic")
    os.makedirs(landing)
    with open(os.path.join(landing, "batch-1.json"), "w") as f:
        f.write("\n".join(BATCH_1) + "\n")
    lake = Lake(os.path.join(scratch, "lake"))
    args = ["ingest", "--lake", lake.root, "--topic-format", "text", "--topic-path", landing, "--available-now"]
    assert main(args) == 0
    assert main(args) == 0
    assert read_table(spark, lake.bronze).count() == len(BATCH_1)


def test_refresh_silver_since_and_gold_commands(spark, scratch, capsys):
    lake = Lake(os.path.join(scratch, "lake"))
    overwrite_table(spark.read.parquet(f"{data_dir('odd')}/bronze_history.parquet"), lake.bronze)
    overwrite_table(spark.read.parquet(f"{data_dir('odd')}/silver_current.parquet"), lake.silver)
    assert main(["refresh-silver", "--lake", lake.root, "--since", "2025-06-20T00:00:00"]) == 0
    mark = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert mark.startswith("2025-") or mark.startswith("2026-") or mark.startswith("2027-")
    assert read_table(spark, lake.state("silver_since")).count() == 1
    assert main(["refresh-gold", "--lake", lake.root]) == 0
    counts = dict(json.loads(capsys.readouterr().out.strip().splitlines()[-1]))
    assert set(counts) == {"channel_performance", "trending_leaderboard", "hourly_growth"}
    assert counts["trending_leaderboard"] == read_table(spark, lake.silver).count()
