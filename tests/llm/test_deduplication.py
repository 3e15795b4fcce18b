"""Exact and near duplicates against brute force over small tables, odd rows included."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from vidpulse.llm import exact, simhash
from vidpulse.llm.components import connected_components

SCHEMA = "doc_id long, text string, digest string, n int"
ROWS = [
    (1, "a b c", "x", 1),
    (2, "a b c", "x", None),
    (9, "a b c", None, 2),
    (4, "A b c", "y", 3),
    (5, None, "y", 4),
    (6, "", "z", 5),
    (7, " ", "z", 5),
    (8, "longer " * 30_000, "z", 5),
    (8, "longer " * 30_000, "z", 5),
    (None, "a b c", "z", 6),
    (None, "alone", "z", 6),
    (12, "ab", "z", 6),
    (13, "cd", "z", 6),
]


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    found = []
    for doc_id, text, *_ in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        found.append((doc_id, keep, len(ids), doc_id == keep))
    return sorted(found, key=str)


@pytest.mark.parametrize("digest", [exact.sha256, lambda text: F.length(text)], ids=["sha256", "digest that many texts share"])
def test_exact_duplicates(spark, digest):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    found = exact.exact_duplicates(docs, digest=digest)
    assert set(found.columns) == {"doc_id", "text", "n", "keep_id", "group_size", "kept", "digest"}
    rows = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.select("doc_id", "keep_id", "group_size", "kept").collect()]
    assert sorted(rows, key=str) == expected_groups(ROWS)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact.exact_duplicates(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0


def slow_fingerprint(text, shingle):
    words = [w for w in (text or "").translate({**{c: " " for c in range(9, 14)}, **{c: c + 32 for c in range(65, 91)}}).split(" ") if w]
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_definition():
    texts = [None, "", " \t\n", "One", "one TWO", "a b c", "É é x\x0by\x85z \u2003 w", "the cat " * 50 + "sat", "q w e r t y u i o p"]
    for text in texts:
        assert simhash.fingerprint(text) % 2**64 == slow_fingerprint(text, 3)


def test_close_pairs_misses_none(spark):
    rng = random.Random(5)
    prints = {0, 2**64 - 1}
    for _ in range(60):
        print_ = rng.getrandbits(64)
        prints.add(print_)
        for _ in range(8):  # a dense cluster around each
            print_ ^= 1 << rng.randrange(64)
            prints.add(print_)
    signed = [simhash._signed(p) for p in prints]
    found = {tuple(sorted(r)) for r in simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "p long"), 2).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2}


def test_close_pairs_are_shuffled_however_small_their_table_looks(spark):
    """Every fingerprint has many keys, so sending them all through one machine would take its memory."""
    plan = simhash.close_pairs(spark.range(1000).toDF("print"), 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", "  ", "one"]
    for _ in range(12):
        text = [rng.choice(words) for _ in range(600)]
        for _ in range(8):
            texts.append(" ".join(text))
            text[rng.randrange(600)] = rng.choice(words)
    rows = [(100 - i, t) for i, t in enumerate(texts)] + [(None, "one"), (3, texts[10])]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = [simhash.fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) % 2**64).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = sorted(((doc_id, prints[i], low[group[i]]) for i, (doc_id, _) in enumerate(rows)), key=str)
    assert sorted((tuple(r) for r in found), key=str) == expected
    assert len({g for g in low.values()}) < len(rows) - 20


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 240)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (240, 239), (239, 240)], "x long, y long")
    roots = dict(connected_components(edges).collect())
    assert roots == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in (7, *range(200, 241))}} | ({240: 7})


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    # Made-up rows: a table loaded twice, and rows without ids.
    equal = [(1, "river stone"), (1, "river stone"), (None, "river stone"), (4, "cloud"), (4, "cloud"), (None, "paper"), (None, "paper"), (4, "window")]
    docs = spark.createDataFrame(equal, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "river stone"), (4, "cloud"), (4, "window"), (None, "paper")]

    alike = [*equal, (3, "River stone"), (1, "river STONE"), (None, "RIVER stone"), (None, "Paper")]
    docs = spark.createDataFrame(alike, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(((r.doc_id, r.text.lower()) for r in found.collect()), key=str) == [(1, "river stone"), (4, "cloud"), (4, "window"), (None, "paper")]

    unique = spark.createDataFrame([(1, "river stone"), (3, "River stone"), (5, "river stone")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_exact_duplicates(spark, unique, "").orderBy("doc_id").collect()] == [3, 5]
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, unique, "").collect()] == [1]


def test_pipeline_keeps_columns_named_like_its_own(spark, scratch):
    names = ["positions", "row_key", "score", "kept", "size", "digest", "others", "n", "target", "text_2"]
    words = ["river", "stone", "cloud", "paper", "window", "garden", "music", "winter"]
    rows = [(i, " ".join(words[(i * k) % 8] for k in range(1, 9 + i)), "ab"[i % 2], *(f"{name} {i}" for name in names)) for i in range(40)]
    docs = spark.createDataFrame([*rows, rows[5]], ", ".join(["doc_id long, text string, source string", *(f"{name} string" for name in names)]))
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns, name
        kept = found.collect()
        assert kept and {tuple(row) for row in kept} <= set(rows), name
    assert corpus_pipeline.pack(spark, docs, scratch).count() == 41
