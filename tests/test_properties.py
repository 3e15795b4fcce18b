"""Properties of the snapshot operators on generated rows (nulls, repeated keys, ties)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import normalise
from vidpulse.operators import snapshots
from vidpulse.schemas import BRONZE

keys = st.sampled_from(["a", "b", "B", " a", None])
texts = st.one_of(st.none(), st.sampled_from(["", "x", "y", "é", "2025-06-02 00:00:01", "2025-06-02 00:00:02"]))
counters = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
times = st.one_of(st.none(), st.sampled_from([dt.datetime(2025, 6, 2, h) for h in range(3)]))
rows = st.lists(st.tuples(keys, texts, texts, texts, counters, counters, texts, times), min_size=0, max_size=25)


def _first_by_python(data):
    def nl(v):
        return (v is None, v if v is not None else 0)

    best = {}
    for r in data:
        k = r[0]
        # ingested_at, viewCount, likeCount, then title, channel, published_at, processing_time; nulls last.
        rank = (nl(r[6]), nl(r[4]), nl(r[5]), nl(r[1]), nl(r[2]), nl(r[3]), nl(r[7]))
        if k not in best or rank < best[k][0]:
            best[k] = (rank, r)
    return [v[1] for v in best.values()]


@settings(max_examples=15, deadline=None)
@given(rows)
def test_dedup_matches_python_and_ignores_order(spark, data):
    df = spark.createDataFrame(data, BRONZE)
    got = normalise(snapshots.dedup_by_key(df).collect())
    assert got == normalise(_first_by_python(data))
    shuffled = spark.createDataFrame(list(reversed(data)), BRONZE).repartition(3)
    assert normalise(snapshots.dedup_by_key(shuffled).collect()) == got


@settings(max_examples=15, deadline=None)
@given(rows, rows)
def test_insert_new_is_idempotent_and_keeps_target_rows(spark, target_rows, source_rows):
    target = spark.createDataFrame(target_rows, BRONZE)
    source = spark.createDataFrame(source_rows, BRONZE)
    once = snapshots.insert_new(target, source)
    twice = snapshots.insert_new(once, source)
    assert normalise(twice.collect()) == normalise(once.collect())
    target_keys = {r[0] for r in target_rows}
    want = list(target_rows) + [r for r in source_rows if r[0] not in target_keys]
    assert normalise(once.collect()) == normalise(want)


observations = st.lists(
    st.tuples(keys, st.integers(min_value=0, max_value=59), counters, counters), min_size=0, max_size=20,
    unique_by=lambda r: r[1],
)


@settings(max_examples=10, deadline=None)
@given(observations, st.integers(min_value=0, max_value=20))
def test_upsert_ignores_batch_order(spark, obs, cut):
    from pyspark.sql import functions as F

    from vidpulse.schemas import SILVER_FIELDS

    # Distinct observation times per row, so no two source rows tie on every ordering column.
    data = [(k, "t", "c", "2025-06-01T00:00:00Z", v, lk, f"2025-06-02 00:00:{s:02d}", None) for k, s, v, lk in obs]
    empty = spark.createDataFrame([], "video_id string, title string, channel string, published_at timestamp, "
                                  "viewCount long, likeCount long, ingested_at string, processing_time timestamp, "
                                  "ingestion_time timestamp")
    now = F.lit(None).cast("timestamp")
    first, second = data[:cut], data[cut:]
    stepwise = snapshots.upsert_latest(
        snapshots.upsert_latest(empty, spark.createDataFrame(second, BRONZE), now),
        spark.createDataFrame(first, BRONZE),
        now,
    )
    at_once = snapshots.upsert_latest(empty, spark.createDataFrame(data, BRONZE), now)
    assert normalise(stepwise.select(*SILVER_FIELDS).collect()) == normalise(at_once.select(*SILVER_FIELDS).collect())
