"""The bounded exact median equals the plain median."""

from __future__ import annotations

import random
import statistics

from vidpulse.operators.quantiles import exact_median


def test_exact_median_matches_python(spark):
    rng = random.Random(5)
    rows = []
    for g, n in (("one", 1), ("two", 2), ("odd", 7), ("big", 40000), ("ties", 5000)):
        for _ in range(n):
            v = rng.randint(0, 50) if g == "ties" else rng.randint(-(10**9), 10**9)
            rows.append((g, v))
    rows.append(("nulls", None))
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", accuracy=1000).collect()}
    want = {}
    for g, v in rows:
        if v is not None:
            want.setdefault(g, []).append(v)
    assert got == {g: float(statistics.median(vs)) for g, vs in want.items()}
