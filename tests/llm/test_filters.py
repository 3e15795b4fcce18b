"""Quality, URL and secret filters on rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from vidpulse.llm import quality, secrets, url_filter


def test_factorisation_machine_sums_all_pairs():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.3, rng.normal(size=50), rng.normal(size=(50, 4)))
    slots, values = np.array([3, 8, 20, 41]), np.array([0.5, 1.0, 2.0, 0.1])
    pairs = sum(model.factors[slots[i]] @ model.factors[slots[j]] * values[i] * values[j] for i in range(4) for j in range(i))
    assert np.isclose(model.logit(slots, values), 0.3 + model.weights[slots] @ values + pairs)


def test_quality_on_held_out_documents(spark):
    rng = random.Random(1)
    words = ["river", "stone", "cloud", "paper", "window", "garden", "music", "winter"]

    def text(good):
        chosen = [rng.choice(words) for _ in range(rng.randint(5, 80))]
        return " ".join(chosen) + "." if good else " ".join(w.upper() + "!!" for w in chosen[:3] * 9)

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, len(t), "x") for i, t, _ in rows] + [(900, None, None, "x"), (901, "", 0, "x"), (902, "word " * 100_000, 1, "x")], "doc_id long, text string, n_chars long, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 5] + [(None, 1), (3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert len(scores) == 603 and all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[i] >= 0.5) == bool(q) for i, _, q in rows if i % 5 == 0]
    assert np.mean(held_out) > 0.95
    unlabelled = quality.train(docs, labels.limit(0))
    assert abs(unlabelled.score("anything at all") - 0.5) < 0.1
    assert quality.score(docs.limit(0).drop("n_chars"), unlabelled).count() == 0


def test_an_id_that_many_rows_share_teaches_once(spark, monkeypatch):
    taught = []
    monkeypatch.setattr(quality, "fit", lambda samples, labels: taught.append((len(samples), labels.tolist())))
    docs = spark.createDataFrame([(0, f"copy {i % 7}") for i in range(300)] + [(1, "one"), (2, "two")], "doc_id long, text string")
    quality.train(docs, spark.createDataFrame([(0, 1), (0, 1), (1, 0), (2, 1)], "doc_id long, quality int"))
    assert taught == [(3, [1.0, 0.0, 1.0])]


RULES = [url_filter.Rule("com/", "allow"), url_filter.Rule("example.com/en/", "block"), url_filter.Rule("www.example.com/en/", "allow")]


def test_url_rules_and_parts(spark):
    cases = {
        "http://A.Example.COM/en/1?q#f": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/x": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "x://notexample.com/en/://b": ("notexample.com", "/en/://b", "com/", "allow"),
        "http://com/": ("com", "/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.org?x=://b.com/": ("a.org", "", None, "allow"),
        "a.com/en/": ("", "", None, "allow"),
        "http://É.com/\nx#y": ("É.com", "/\nx", "com/", "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, rule string")
    judged = url_filter.judge(pages, RULES, url_filter.fit([], []))
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == cases
    assert url_filter.judge(pages.limit(0), RULES, url_filter.fit([], [])).count() == 0


def test_url_model_learns_from_a_small_table(spark):
    rng = random.Random(2)
    rows = [(f"h{rng.randrange(999)}.example", f"/{'casino' if i % 3 == 0 else 'news'}/{rng.randrange(999)}", "block" if i % 3 == 0 else "allow") for i in range(400)]
    model = url_filter.train(spark.createDataFrame(rows[:300], "host string, path string, verdict string"))
    assert np.mean([(model.score(h, p) >= 0.5) == (v == "block") for h, p, v in rows[300:]]) > 0.97


# Made-up credentials in the shapes that real ones have.
PIECES = ["password", "PassWd", "api_key", "apikey", "token", "secret", "=", ":", " ", '"', "hunter2hunter2", "short", "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef" * 2, "ghp_", "A1b2" * 10, "é", "ſecret", "\n", "xoxb-", "-----BEGIN RSA PRIVATE KEY-----"]


def brute_force(text, rules):
    found = []
    for k, rule in enumerate(rules):
        for m in rule.pattern.finditer(text):
            if len(m.group(rule.group)) >= rule.least:
                found.append((m.start(), k, m.end()))
    return [(rules[k].kind, a, b) for a, k, b in sorted(found)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=1, max_size=6))
def test_index_loses_no_secret(texts):
    rules = secrets.BASE_RULES + secrets.MORE_RULES
    assert SCANNER.segment(texts) == [brute_force(t, rules) for t in texts]


SCANNER = secrets.Scanner(secrets.BASE_RULES + secrets.MORE_RULES)


def test_trigram_queries():
    assert secrets.trigram_query(re.compile("[0-9a-f]+")) == []
    assert secrets.trigram_query(re.compile("a.b|xyz")) == []
    assert secrets.trigram_query(re.compile("ABCD+")) == [[frozenset({b"abc", b"bcd"})]]
    assert secrets.trigram_query(re.compile("(abc|xyz)?def")) == [[frozenset({b"def"})]]
    assert secrets.trigram_query(re.compile("(?:abc){2,3}x")) != []


def test_find_secrets(spark):
    rows = [("token: abcdefgh1", 1), (None, 2), ("", 3), ("x" * 2_000_000 + " password=longenough", 4)]
    found = {r.n: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(spark.createDataFrame([(*r, "c") for r in rows], "text string, n int, secrets string")).collect()}
    assert found == {1: [("assign", 0, 16)], 2: [], 3: [], 4: [("assign", 2_000_001, 2_000_020)]}
