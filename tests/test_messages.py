"""Message decoding, validation and encoding rules."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from vidpulse.functions import encode_message, validation_reason
from vidpulse.functions.messages import decode_into_columns
from vidpulse.schemas import MESSAGE, MESSAGE_FIELDS

# Made-up message values for the test, including deliberately broken ones.
GOOD = '{"video_id":"a","title":"Alpha","channel":"Red","published_at":"2024-03-01T10:15:00Z","viewCount":100,"likeCount":10,"ingested_at":"2024-03-02 08:00:00"}'
CASES = [
    (GOOD.encode(), "ok", ("a", "Alpha", "Red", "2024-03-01T10:15:00Z", 100, 10, "2024-03-02 08:00:00")),
    (b'{"video_id":"c","title":"Caf\\u00e9","viewCount":300}', "ok", ("c", "Café", None, None, 300, None, None)),
    (b'{"video_id":"q","viewCount":"12","likeCount":3}', "bad_counter", ("q", None, None, None, None, 3, None)),
    (b'{"video_id":"f","viewCount":1.5}', "bad_counter", ("f", None, None, None, None, None, None)),
    (b'{"video_id":"g","viewCount":99999999999999999999}', "bad_counter", ("g",) + (None,) * 6),
    (b'{"VideoId":"a","viewCount":1}', "missing_video_id", (None, None, None, None, 1, None, None)),
    (b'{"video_id":null}', "missing_video_id", (None,) * 7),
    (b'{"video_id":5}', "missing_video_id", ("5",) + (None,) * 6),
    (b"oops", "not_json_object", (None,) * 7),
    (b"", "not_json_object", (None,) * 7),
    (b"[1,2,3]", "not_json_object", (None,) * 7),
    (b"null", "not_json_object", (None,) * 7),
    (b'{"video_id":"a","title":"trunc', "not_json_object", (None,) * 7),
    (b'{"video_id":"\xff\xfe"}', "not_utf8", (None,) * 7),
    (b'{"video_id":"x","extra":1,"likeCount":null}', "ok", ("x",) + (None,) * 6),
]


def test_decode_and_validate(spark):
    df = spark.createDataFrame([(bytearray(v),) for v, _, _ in CASES], "value binary")
    decoded = decode_into_columns(df, "value", [validation_reason("value").alias("reason")]).collect()
    assert [r["reason"] for r in decoded] == [c[1] for c in CASES]
    assert [tuple(r[1:]) for r in decoded] == [c[2] for c in CASES]


def test_decode_keeps_one_row_per_record(spark):
    df = spark.createDataFrame([(bytearray(v),) for v, _, _ in CASES], "value binary")
    assert decode_into_columns(df).count() == len(CASES)


def test_encode_writes_nulls_and_decodes_back(spark):
    row = ("a", None, "Rød  ", None, 5, None, "2024-03-02 08:00:00")
    df = spark.createDataFrame([row], MESSAGE)
    text = df.select(encode_message().alias("value")).first()["value"]
    assert set(json.loads(text)) == set(MESSAGE_FIELDS)
    assert json.loads(text)["title"] is None
    back = decode_into_columns(spark.createDataFrame([(text,)], "value string")).first()
    assert tuple(back) == row


text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30))
counter = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(text, text, text, text, counter, counter, text), min_size=1, max_size=20))
def test_encode_decode_round_trip(spark, rows):
    df = spark.createDataFrame(rows, MESSAGE)
    encoded = df.select(encode_message().alias("value"))
    back = decode_into_columns(encoded).collect()
    assert sorted(map(repr, map(tuple, back))) == sorted(map(repr, rows))


def test_time_parsing(spark):
    from vidpulse.functions import parse_observed, parse_published

    pub = [
        "2024-03-01T10:15:00Z",
        "2024-03-01T10:15:00.123456+05:30",
        "2024-03-01T10:15:00.000Z",
        "2024-03-01 10:15:00Z",
        "2024-13-01T10:15:00Z",
        "2024-02-30T10:15:00Z",
        "not-a-date",
        "2024-03-01T10:15:00.1234567Z",
        None,
    ]
    df = spark.createDataFrame([(p,) for p in pub], "p string")
    got = [r[0] for r in df.select(parse_published("p").cast("string")).collect()]
    assert got[0] == "2024-03-01 10:15:00"
    assert got[1] == "2024-03-01 04:45:00.123456"
    assert got[2] == "2024-03-01 10:15:00"
    assert got[3:] == [None] * 6
    obs = spark.createDataFrame([("2024-03-02 08:00:00",), ("2024-3-2 8:00:00",), ("2024-02-30 08:00:00",)], "o string")
    got = [r[0] for r in obs.select(parse_observed("o").cast("string")).collect()]
    assert got == ["2024-03-02 08:00:00", None, None]
