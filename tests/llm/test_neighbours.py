"""Neighbour search against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vidpulse.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(ids, x, query, k):
    scores = (x * x[query]).sum(1)
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[query]]
    return [(int(ids[i]), float(scores[i])) for i in order[:k]]


def test_recall_and_order(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_BLOCK", 50)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 7)
    written, write = [], neighbours.materialize
    monkeypatch.setattr(neighbours, "materialize", lambda df: written.append(write(df)) or written[-1])
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, size=(1500, 1))
    x[500:900] = x[500]  # very many equal vectors
    x = x.astype(np.float32).astype(np.float64)
    odd = [(5000, None), (5020, []), (5040, [0.0] * 24), (5060, [float("nan")] * 24), (5080, [float("inf")] + [1.0] * 23), (5100, [None] + [1.0] * 23), (None, [1.0] * 24)]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(*r, "x") for r in odd]
    found = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=10, lists=16, probes=11).collect()
    ids, got = np.arange(1500), {}
    for r in sorted(found):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert sorted(got) == list(range(0, 1500, 20))
    # The last table written is what the lists alone yield, before any query is compared with all vectors.
    from_lists = {(r.query_id, r.vec_id) for r in written[-1].select("query_id", "vec_id").collect()}
    hits = 0
    for query, near in got.items():
        assert near == sorted(near, key=lambda p: (-p[1], p[0])) and len(near) == 10
        assert all(np.isclose(s, x[query] @ x[i], rtol=1e-12) for i, s in near)
        hits += sum((query, i) in from_lists for i, _ in exact(ids, x, query, 10))
    assert hits / (10 * len(got)) >= 0.9


def test_fewer_candidates_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.0, 2.0], ""), (2, [3.0, 1.0], "")], SCHEMA)
    found = neighbours.nearest(vectors, F.col("vec_id") == 0, k=20).collect()
    assert [tuple(r) for r in sorted(found)] == [(0, 1, 2, 3.0), (0, 2, 1, 0.0)]
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(vectors.where("vec_id = 0"), F.lit(True)).count() == 0


def test_queries_that_find_too_few_are_compared_with_all(spark):
    x = np.random.default_rng(4).normal(size=(600, 8)).astype(np.float32).astype(np.float64)
    vectors = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)], SCHEMA)
    found = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, k=40, lists=60, probes=1, sample=60).collect()
    got = {q: [r.vec_id for r in sorted(found) if r.query_id == q] for q in range(0, 600, 50)}
    assert got == {q: [i for i, _ in exact(np.arange(600), x, q, 40)] for q in got}
