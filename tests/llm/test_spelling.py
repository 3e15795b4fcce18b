"""Spelling variants against a comparison of all pairs of words."""

import random

from vidpulse.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)) :] == b[start + 1 :]


def expected(counts: dict[str, int], times: int) -> dict[str, tuple]:
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None

    def root(word: str) -> str:
        return word if form[word] is None else root(form[word])

    return {word: (n, len(near[word]), form[word], form[word] and counts[form[word]], root(word)) for word, n in counts.items()}


def found(spark, counts: dict[str, int], **options) -> dict[str, tuple]:
    words = spark.createDataFrame(list(counts.items()), "word string, n int").selectExpr("explode(array_repeat(word, n)) AS word")
    rows = spelling.group_variants(words, **options).collect()
    assert len(rows) == len({row.word for row in rows})
    return {row.word: (row.n, row.n_near, row.form, row.form_n, row.root) for row in rows}


def test_equals_all_pairs(spark):
    draw = random.Random(4)
    words = {"".join(draw.choices(("an", "na", "é", "o", "st"), k=draw.randint(4, 6))) for _ in range(250)}
    words |= {word[:i] + draw.choice(["", "x", word[i] + "a"]) + word[i + 1 :] for word in list(words) for i in [draw.randrange(len(word))]}
    counts = {word: draw.choice((2, 2, 3, 30, 400)) for word in sorted(words) if len(word) >= 7}
    assert len(counts) > 150
    assert found(spark, counts) == expected(counts, times=10)


def test_forms_are_followed_to_the_end_and_ties_go_by_code_point(spark):
    counts = {"aaaaaaa": 2, "aaaaaab": 20, "aaaaabb": 200, "aaaabbb": 2000, "aaabbbb": 20000, "zzzzzzz": 2, "zzzzzzy": 50, "zzzzzzx": 50, "lonesome": 9}
    rows = found(spark, counts)
    assert rows == expected(counts, times=10)
    assert rows["aaaaaaa"][4] == "aaabbbb" and rows["zzzzzzz"][2] == "zzzzzzx" and rows["lonesome"] == (9, 0, None, None, "lonesome")


def test_short_and_rare_words_take_no_part(spark):
    counts = {"spelling": 40, "speling": 1, "spell": 90, "sspelling": 3}
    assert set(found(spark, counts)) == {"spelling", "sspelling"}
    assert set(found(spark, counts, min_length=5, min_count=1)) == set(counts)


def test_words_of_odd_documents(spark):
    rows = [(1, "The ÀÉß naïve, re-do THE"), (2, None), (3, ""), (None, "Ω 12 x"), (1, "again")]
    docs = spark.createDataFrame([(i, text, "own") for i, text in rows], "doc_id long, text string, word string")
    words = [tuple(row) for row in spelling.document_words(docs).collect()]
    assert words == [(1, "the"), (1, "ÀÉß"), (1, "naïve"), (1, "re"), (1, "do"), (1, "the"), (None, "x"), (1, "again")]
    assert spelling.group_variants(spelling.document_words(docs.limit(0))).collect() == []
