"""Producer rules on API responses, checked against a plain-Python reading."""

from __future__ import annotations

import datetime as dt
import json
import re

from tests.conftest import data_dir
from vidpulse.operators import quality

# Made-up response bodies for the test: kept, dropped and empty items.
BODIES = [
    '{"items":[{"id":"a","snippet":{"title":"Alpha","channelTitle":"Red","publishedAt":"2024-03-01T10:15:00Z"},'
    '"statistics":{"viewCount":"100","likeCount":"10"}},{"id":"b","snippet":{"title":"Beta","channelTitle":"Red",'
    '"publishedAt":"2024-03-01T10:59:59Z"},"statistics":{"viewCount":300}}]}',
    '{\n  "items": [\n    {"id": "x", "snippet": {"title": "No stats"}},\n'
    '    {"id": "y", "snippet": {}, "statistics": {"viewCount": "n/a"}},\n'
    '    {"id": "z", "snippet": {}, "statistics": {}}\n  ]\n}',
    '{"items":[]}',
    "{}",
    '{"error": {"code": 403}}',
    '{"items":[{"id":"t"',
]

INTEGER = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _bodies(spark):
    polled = dt.datetime(2024, 3, 2, 8, 0, 0)
    rows = [(i, "US", polled, polled, 200, b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "poll_id long, region string, polled_at timestamp, landed_at timestamp, http_status int, body string")


def _python_items(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return []
    if not isinstance(doc, dict) or not isinstance(doc.get("items"), list):
        return []
    return doc["items"]


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def test_poll_health_matches_python(spark):
    for folder in ("sf0.01", "odd"):
        polls = spark.read.parquet(f"{data_dir(folder)}/poll_responses.parquet")
        want = {}
        for r in polls.collect():
            key = (r.polled_at.replace(minute=0, second=0, microsecond=0), r.region)
            acc = want.setdefault(key, [0, 0, 0, 0, 0, 0])
            acc[0] += 1
            ok = r.http_status == 200
            try:
                doc = json.loads(r.body)
            except ValueError:
                doc = None
            readable = isinstance(doc, dict)
            acc[1] += not ok
            acc[2] += ok and not readable
            items = doc.get("items") if readable else None
            acc[3] += ok and readable and (items is None or items == [])
            acc[4] += len(items) if ok and readable and isinstance(items, list) else 0
            acc[5] += (r.landed_at - r.polled_at).total_seconds() > 60
        got = {(r.hour, r.region): list(r[2:]) for r in quality.poll_health_hourly(polls).collect()}
        assert got == want


def test_poll_health_of_odd_bodies(spark):
    """Bodies made up for the test: repeated members, text after the object, items that are no list."""
    bodies = {
        '{"items":[1],"items":[1,2]}': (0, 0, 2),
        '{"items":[1]} x': (1, 0, 0),
        '{"items":[1]}, {"items":[1]}': (1, 0, 0),
        '{"items":[1]}, null': (1, 0, 0),
        '{"items":5}': (0, 0, 0),
        '{"items":null}': (0, 1, 0),
        '\n {"items": []}': (0, 1, 0),
        "{}": (0, 1, 0),
        "[1]": (1, 0, 0),
        "": (1, 0, 0),
    }
    rows = [(i, str(i), 200, body) for i, body in enumerate(bodies)]
    polls = spark.createDataFrame(rows, "poll_id long, region string, http_status int, body string").selectExpr(
        "*", "timestamp'2025-06-02 10:00:00' AS polled_at", "timestamp'2025-06-02 10:00:01' AS landed_at"
    )
    found = {bodies_key: None for bodies_key in bodies}
    for row in quality.poll_health_hourly(polls).collect():
        found[rows[int(row.region)][3]] = (row.unreadable, row.empty, row["items"])
    assert found == bodies
