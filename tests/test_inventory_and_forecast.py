"""The inventory of message members against Python's JSON parser; forecasts against later counts."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tests.compare import normalise
from tests.conftest import data_dir
from vidpulse.operators.forecast import forecast_views
from vidpulse.operators.quality import message_field_inventory
from vidpulse.schemas import MESSAGE_FIELDS

# Made-up messages for the test, some of them deliberately malformed.
MESSAGES = [
    b'{"a":1,"b":"1","c":1.0,"d":1e3,"e":null,"f":[1],"g":{"x":1},"h":true}',
    b'{"a":2,"a":"x","a":3}',
    b'{"A":12345678901234567890, "c":-2.50}',
    b'{"a":1} {"a":1}',
    b'{"a":1}x',
    b"{'a':1}",
    b'{"a":NaN}',
    b"[1]",
    b"null",
    b"{}",
    b"",
    b'{"a":"\xff"}',
    '{"é":"ü","video_id":""}'.encode(),
]


def _kind(value) -> str:
    kinds = {str: "string", int: "integer", float: "fraction", bool: "boolean", type(None): "null", list: "array"}
    return kinds.get(type(value), "object")


def _inventory(records: list[tuple]) -> list[tuple]:
    found: dict = {}
    for time, raw in records:
        try:
            members = json.loads(raw.decode("utf-8"), object_pairs_hook=lambda p: ("object", p), parse_constant=int)
        except ValueError:
            continue
        if isinstance(members, tuple):
            for key in {(name, _kind(value)) for name, value in members[1]}:
                found.setdefault(key, []).append(time)
    return [(*key, len(t), min(t), max(t), key[0] in MESSAGE_FIELDS) for key, t in found.items()]


def test_message_members_match_a_json_parser(spark):
    made_up = [(dt.datetime(2025, 1, 1, 0, i), raw) for i, raw in enumerate(MESSAGES)]
    topic = spark.createDataFrame([(t, bytearray(raw)) for t, raw in made_up], "broker_time timestamp, value binary")
    assert normalise(message_field_inventory(topic).collect()) == normalise(_inventory(made_up))
    given = spark.read.parquet(f"{data_dir('odd')}/topic_messages.parquet")
    records = [(r.broker_time, bytes(r.value)) for r in given.select("broker_time", "value").collect()]
    assert normalise(message_field_inventory(given).collect()) == normalise(_inventory(records))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_beat_the_last_count_and_ignore_the_future(spark, folder):
    bronze = spark.read.parquet(f"{data_dir(folder)}/bronze_history.parquet")
    cutoff = dt.datetime(2025, 6, 23)
    rows = forecast_views(bronze, cutoff).collect()

    def error(name):
        return sum(abs(math.log((1 + r[name]) / (1 + r.actual_views))) for r in rows)

    assert all(r.predicted_views >= 0 for r in rows)
    assert error("predicted_views") <= 0.6 * error("last_views")
    later = F.col("ingested_at") >= "2025-06-23"
    changed = bronze.withColumn("viewCount", F.when(later, F.col("viewCount") * 0 + 7).otherwise(F.col("viewCount")))
    again = {(r.video_id, r.hour): r.predicted_views for r in forecast_views(changed, cutoff).collect()}
    assert again == {(r.video_id, r.hour): r.predicted_views for r in rows}


def test_forecast_of_nothing(spark):
    bronze = spark.read.parquet(f"{data_dir('odd')}/bronze_history.parquet")
    assert forecast_views(bronze.limit(0), dt.datetime(2025, 6, 23)).count() == 0
    assert forecast_views(bronze, dt.datetime(2000, 1, 1)).count() == 0
