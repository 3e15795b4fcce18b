"""Similar sets, steady pieces and title searches against plain Python."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from tests.compare import normalise
from tests.conftest import data_dir
from vidpulse.operators import paces, similarity
from vidpulse.plans import queries, title_index


def test_no_similar_pair_is_missing(spark):
    """Small and very long sets over few parts, so that every part is common; many sets are equal."""
    draw = random.Random(5)
    sets = {}
    for n in range(260):
        size = draw.choice([1, 2, 4, 5, 6, 9, 12, 24, 29, 31, 36, 60])
        base = draw.sample(range(size + 2), size) if n % 3 or not sets else list(next(reversed(sets.values())))
        sets[f"v{n:03}"] = {*base, *draw.sample(range(100), n % 2)}
    rows = [(video, str(part)) for video, parts in sets.items() for part in parts]
    parts = spark.createDataFrame(rows + rows[:50], "video_id string, part string")
    for least in (1, 5):
        want = [
            (a, b, len(x & y), len(x | y))
            for (a, x), (b, y) in itertools.combinations(sets.items(), 2)
            if min(len(x), len(y)) >= least and len(x & y) * 5 >= len(x | y) * 4
        ]
        assert len(want) > 300
        assert normalise(similarity.similar_members(parts, least).collect()) == normalise(want)
    assert similarity.similar_members(parts.limit(0)).count() == 0


def test_sets_with_few_parts_in_common_do_not_meet(spark):
    """The first two share three parts, however rare; the last two match."""
    sets = spark.createDataFrame([(1, list("abcde")), (2, list("abcfg")), (3, list("pqrst")), (4, list("qrst"))], "id int, parts array<string>")
    keys = [set(row[0]) for row in sets.orderBy("id").select(similarity._meeting_points(F.col("parts"))).collect()]
    assert not keys[0] & keys[1] and keys[2] & keys[3]


def _price(x, y, cut):
    """What a cut costs, from NumPy's own least squares."""
    total = np.sum((y - y.mean()) ** 2)
    left = sum(np.sum((y[a:b] - np.polyval(np.polyfit(x[a:b] - x[a], y[a:b], 1), x[a:b] - x[a])) ** 2) for a, b in itertools.pairwise(cut))
    return left / total + 0.01 * (len(cut) - 1)


def test_pieces_cost_no_more_than_any_cut():
    draw = np.random.default_rng(2)
    for _ in range(25):
        n = int(draw.integers(3, 14))
        x = 485_000 + np.cumsum(draw.integers(1, 6, n))
        y = 10**8 + np.cumsum(draw.choice([1, 50, 4000], n) * draw.integers(0, 9, n)) + np.arange(n)
        found = paces.steady_pieces(x, y)
        assert [a for a, _, _ in found] == [0, *(b + 1 for _, b, _ in found[:-1])] and found[-1][1] == n - 1
        cuts = [
            (0, *inner, n) for k in range(n // 3) for inner in itertools.combinations(range(3, n - 2), k)
            if all(b - a >= 3 for a, b in itertools.pairwise((0, *inner, n)))
        ]
        best = min(_price(x, y, cut) for cut in cuts)
        assert _price(x, y, [0, *(b + 1 for _, b, _ in found)]) <= best + 1e-9
        for a, b, slope in found:
            assert np.isclose(slope, np.polyfit(x[a : b + 1] - x[a], y[a : b + 1], 1)[0], atol=1e-6)


def test_every_observed_hour_is_in_one_piece(spark):
    rows = [("a", f"2025-06-01 {h:02}:{m:02}:00", h * 100 if h < 12 else 1200 + h * 5000) for h in range(24) for m in (0, 30)]
    rows += [("flat", f"2025-06-01 0{h}:00:00", 7) for h in range(5)] + [("short", "2025-06-01 00:00:00", 1), (None, "2025-06-01 00:00:00", 1), ("a", "bad", 9), ("a", "2025-06-02 00:00:00", None)]
    bronze = spark.createDataFrame(rows, "video_id string, ingested_at string, viewCount long")
    found = [(r.video_id, r.piece, r.start_hour.hour, r.end_hour.hour, r.points, round(r.views_per_hour)) for r in paces.growth_change_points(bronze).orderBy("video_id", "piece").collect()]
    assert found == [("a", 1, 0, 11, 12, 100), ("a", 2, 12, 23, 12, 5000), ("flat", 1, 0, 4, 5, 0)]
    assert queries.growth_change_points(spark, data_dir("odd")).count() > 0


def test_a_search_opens_only_the_buckets_of_its_words(spark, scratch):
    titles = [("a", "Night market"), ("b", "NIGHT, night!"), ("c", None), ("d", "夜"), (None, "night market"), ("e", "night market"), ("e", "night market")]
    title_index.write_title_index(spark.createDataFrame(titles, "video_id string, title string"), scratch + "/index")
    found = title_index.search_titles(spark, scratch + "/index", ["Market night", "夜", "nothing", "?"])
    assert [(r.search, r.rank, r.video_id) for r in found.orderBy("search", "rank").collect()] == [
        ("Market night", 1, "a"), ("Market night", 2, "e"), ("Market night", 3, "e"), ("Market night", 4, "b"), ("夜", 1, "d"),
    ]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan
    assert "In(word" in plan
    assert title_index.search_titles(spark, scratch + "/index", ["?"]).count() == 0
