"""Fill-in-the-middle texts against slices of plain strings, and the way back."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from vidpulse.llm import fill_middle as fim

UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
TEXTS = st.text(st.sampled_from("ab Z<P>S>M\n9é漢\U0001f600"), max_size=60)


def expected(text: str, doc_id, seed: int = 1, rearranged: int = 90, suffix_first: int = 20):
    units = UNIT.findall(text)
    one, two, whether, which = fim.draws(doc_id, seed)
    if not text or re.search("<[PSM]>", text) or whether % 100 >= rearranged:
        return text, "plain", len(units), None, None
    first, second = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    if which % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.data())
def test_every_cut_can_be_undone(text, data):
    raw = text.encode()
    starts = [*fim.unit_starts(raw), len(raw)]
    assert len(starts) == len(UNIT.findall(text)) + 1
    if any(mark in raw for mark in (fim.PREFIX, fim.SUFFIX, fim.MIDDLE)):
        return
    first, second = sorted(data.draw(st.tuples(st.sampled_from(starts), st.sampled_from(starts))))
    for form in (fim.PSM, fim.SPM):
        assert fim.restore(bytes(fim.rearrange(raw, first, second, form)), form) == raw


def test_table_with_odd_rows(spark):
    texts = [None, "", "one", "a<M>b", "Äpfel und 東京 ", "x" * 300_000, "two words", "two words"]
    rows = [(i, text, "kept", i) for i, text in enumerate(texts * 6)] + [(None, "no id at all", "kept", -1), (7, "repeated id", "kept", -2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, OUTPUT long")
    found = fim.fill_in_middle(docs)
    assert found.columns == ["doc_id", "text", *fim.MADE]
    found = found.withColumn("restored", fim.restored("output", "form")).collect()
    assert len(found) == len(rows)
    for row in found:
        output, *rest = expected(row["text"] or "", row["doc_id"])
        assert (row["output"].decode(), row["form"], row["units"], row["prefix_chars"], row["middle_chars"]) == (output, *rest)
        assert row["restored"].decode() == (row["text"] or "")
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}


def test_shares_and_empty_table(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'some words to cut' AS text")
    forms = dict(fim.fill_in_middle(docs, rearranged=50, suffix_first=50).groupBy("form").count().collect())
    assert abs(forms["plain"] - 1000) < 120 and abs(forms["spm"] - 500) < 100
    assert fim.fill_in_middle(docs.limit(0)).collect() == []
