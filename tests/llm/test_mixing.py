"""Source mixing against a step-by-step reference."""

from __future__ import annotations

import random
import re

import pytest

from vidpulse.llm import mixing


def targets(sizes, weights, share, repeats):
    """Share out by weight, cap, and share the excess again until nothing is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    given, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > repeats * sizes[s]}
        if not over:
            return given | {s: level * weight[s] for s in open_}
        for s in over:
            given[s] = repeats * sizes[s]
            left -= given[s]
        open_ -= over
    return given


def make_rows():
    rng = random.Random(1)
    sources = ["b", "a", None, "é", "Z", "", "one"]
    rows = [(i, "w\u00a0w " * rng.randint(0, 90), rng.choices(sources, [30, 3, 2, 1, 1, 1, 1])[0]) for i in range(900)]
    return [*rows, (1000, None, "b"), (1001, "", "empty only"), (1002, "big " * 5000, "b"), (5, "same row", "a"), (5, "same row", "a"), (None, "x\x0by", "a")]


def test_curriculum(spark, monkeypatch):
    rows = make_rows()
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, source string, size int").repartition(5)
    monkeypatch.setattr(mixing, "part_of", lambda order, n: mixing_part(order, n))
    found = mixing.curriculum(docs).collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected = targets(sizes, (5, 2, 1), 1.5, 2)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
        assert 0 <= r.taken <= 2 * r.size
        assert all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.taken
    for source, words in taken.items():
        assert expected[source] - 1 <= words <= expected[source] + 1e-6
    again = mixing.curriculum(docs.repartition(2)).collect()
    def key(r):
        return str(r.doc_id), r.text or "", r.taken, r.positions

    assert sorted(map(key, found)) == sorted(map(key, again))


def mixing_part(order, n):
    from vidpulse.llm.running import part_of

    return part_of(order, n, rows_per_part=20)  # several parts even in a small table


def test_weights_change_during_training(spark):
    docs = spark.createDataFrame([(i, "w " * 10, s) for i in range(2000) for s in "ab"], "doc_id long, text string, source string")
    mixed = mixing.curriculum(docs, weights=(1.0, 1.0), slopes=(-0.5, 0.5), share=1.0)
    early = [r.source for r in mixing.in_training_order(mixed).limit(1000).collect()]
    # Source a starts with 1.5 times its mean weight, b with half of it.
    assert 0.65 < early.count("a") / len(early) < 0.8
    assert mixing.in_training_order(mixed).count() == pytest.approx(4000, abs=2)


def test_no_documents(spark):
    assert mixing.curriculum(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
