"""Only text that is exactly one JSON object counts, for messages, bodies and validation alike."""

from __future__ import annotations

from datetime import datetime

import pytest

from vidpulse.functions.messages import decode_into_columns
from vidpulse.operators.quality import approx_distinct_videos_per_hour, with_reason
from vidpulse.streaming.ingest import dedup_snapshots

# Deliberately malformed text, made up for the test.
NOT_ONE_OBJECT = [
    "{'video_id':'a'}",
    '{"video_id":"a"} junk',
    '{"video_id":"a"}{"video_id":"b"}',
    '{"video_id":"a"},{"video_id":"b"}',
    '{"video_id":"a"}],[{"video_id":"b"}',
    '{"video_id":"a"}]',
    '{"video_id":"a","viewCount":NaN}',
    '[{"video_id":"a"}]',
    '"a"',
    "null",
    "",
    " ",
    '{"video_id":"a"',
]
ONE_OBJECT = ['{"video_id":"a"}', ' \n{"video_id":"b","video_id":"a"} \n', '{"video_id":"a","x":[{"y":1}],"viewCount":"7"}']


@pytest.fixture(scope="module")
def topic(spark):
    return spark.createDataFrame([(t.encode(), t) for t in NOT_ONE_OBJECT + ONE_OBJECT], "value binary, text string")


def test_messages(topic):
    found = {r.text: r.video_id for r in decode_into_columns(topic, "value", ["text"]).collect()}
    assert found == {**dict.fromkeys(NOT_ONE_OBJECT), **dict.fromkeys(ONE_OBJECT, "a")}


def test_validation(topic):
    found = {r.text: r.reason for r in with_reason(topic).collect()}
    assert {found[t] for t in NOT_ONE_OBJECT} == {"not_json_object"}
    assert [found[t] for t in ONE_OBJECT] == ["ok", "ok", "bad_counter"]


def test_empty_video_id_is_counted(spark):
    value = '{"video_id":"","ingested_at":"2025-06-02 10:00:00"}'
    found = approx_distinct_videos_per_hour(spark.createDataFrame([(value.encode(),)], "value binary")).collect()
    assert [tuple(r) for r in found] == [(datetime(2025, 6, 2, 10), 1.0)]


def test_text_topics_keep_old_first_copies(spark):
    assert "EventTimeWatermark" not in dedup_snapshots(spark.createDataFrame([], "value binary"))._jdf.queryExecution().analyzed().toString()
