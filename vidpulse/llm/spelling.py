"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Near words are found with PartEnum signatures. A word's letters, each
with its number of repetition, are a binary vector, and near words' vectors
differ in at most two places. The places are dealt to parts; whichever two parts
the difference falls into, all the others agree. So every choice of parts left
out gives a signature, and near words share one exactly.
"""

from __future__ import annotations

from itertools import combinations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from vidpulse.llm.columns import Carried
from vidpulse.session import materialize

LETTER_RUN = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Parts of the letter vector, by how many places near words can differ in: a replaced letter changes two, an added one.
PARTS = {2: 4, 1: 2}


def document_words(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every word of every text, repeats included: ``doc_id``, ``word``. Null texts have none.

    Words are runs of Latin letters; only A to Z are lower-cased.
    """
    source = Carried(docs, id_column, text_column)
    text = F.translate(source.at[text_column], CAPITALS, SMALL)
    words = F.explode(F.regexp_extract_all(text, F.lit(LETTER_RUN), F.lit(0)))
    return source.df.select(F.col(source.at[id_column]).alias("doc_id"), words.alias("word"))


def letter_parts(word: str, parts: int) -> list[str]:
    """The places of the word's letter vector, dealt to ``parts`` parts by letter and repetition."""
    dealt, last, repeat = [""] * parts, "", 0
    for letter in sorted(word):
        repeat = repeat + 1 if letter == last else 0
        last = letter
        dealt[(5 * ord(letter) + 3 * repeat) % parts] += letter
    return dealt


def _signatures(word: str, differ: int, *halves: str) -> list[int]:
    """One number for each choice of parts in which all differences may lie, and each half that may be equal."""
    dealt = letter_parts(word, PARTS[differ])
    found = []
    for left_out in combinations(range(len(dealt)), differ):
        rest = "|".join(part for i, part in enumerate(dealt) if i not in left_out)
        found += [xxhash.xxh3_64_intdigest(f"{differ}{left_out}{side}{half}|{rest}") - 2**63 for side, half in enumerate(halves)]
    return found


def signatures(word: str, longer: bool) -> list[int]:
    """Signatures that a word shares with every near word.

    A near word of equal length shares one of the first kind. Of near words that
    differ in length, the shorter one's (``longer`` false) and the longer one's
    (``longer`` true) share one of the second. One edit leaves a half of the
    shorter word as it is, so that half is part of the signature: it keeps
    words of the same letters in another order apart.
    """
    n = len(word)
    same = _signatures(word, 2, f"{n}|{word[: n // 2]}", f"{n}|{word[n // 2 :]}")
    half = (n - longer) // 2
    return same + _signatures(word, 1, f"{n - longer}|{word[:half]}", f"{n - longer}|{word[half + longer :]}")


@F.pandas_udf(ArrayType(LongType()))
def _as_shorter(words: pd.Series) -> pd.Series:
    return words.map(lambda word: signatures(word, longer=False))


@F.pandas_udf(ArrayType(LongType()))
def _as_longer(words: pd.Series) -> pd.Series:
    return words.map(lambda word: signatures(word, longer=True))


def near_words(words: DataFrame) -> DataFrame:
    """All near pairs of distinct words with their counts, each pair once: ``a``, ``n_a``, ``b``, ``n_b``."""
    left = words.select(F.explode(_as_shorter("word")).alias("signature"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    right = words.select(F.explode(_as_longer("word")).alias("signature"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    once = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    # The third argument ends a comparison as soon as it exceeds one edit.
    near = once & (F.levenshtein("a", "b", 1) == 1)
    # Signatures are many times larger than the words, so neither side is ever sent whole to every executor.
    return left.join(right.hint("merge"), "signature").where(near).select("a", "n_a", "b", "n_b").distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """The last form of every word that has one: ``word``, ``root``. Each pass doubles the steps taken."""
    now = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        now = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return now


def group_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """The usual spelling of every word that is long and frequent enough.

    ``words`` has a column ``word``, one row per occurrence; nulls are ignored.
    Returns one row per distinct word of ``min_length`` characters and
    ``min_count`` occurrences ``n``: ``n_near`` counts its near words, ``form`` is
    the most frequent of them (ties: the first in code-point order) if it occurs
    at least ``times`` times as often, ``form_n`` its count, and ``root`` where
    following forms ends. Words without a form are their own root.
    """
    counted = words.groupBy("word").agg(F.count("word").alias("n"))
    counted = materialize(counted.where((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    pairs = materialize(near_words(counted))
    both = pairs.union(pairs.select("b", "n_b", "a", "n_a")).toDF("word", "n", "near", "near_n")
    best = both.groupBy("word", "n").agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    usual = -F.col("best.rank") >= times * F.col("n")
    found = materialize(best.select("word", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.rank")).alias("form_n")))
    roots = _follow(found.where("form IS NOT NULL"))
    every = counted.join(found, "word", "left").join(roots, "word", "left")
    return every.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
