"""Near-duplicate documents by SimHash fingerprints and distances to reference fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.columns import Carried
from vidpulse.llm.components import connected_components
from vidpulse.session import materialize

SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed number.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    Every shingle counts as often as it occurs; a shorter text is one shingle,
    and a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - n + 1].tolist(), ends[n - 1 :].tolist())], np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):  # bounds the memory that one long text needs
        votes += np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


class References:
    """Reference fingerprints in families.

    All of them start from one random fingerprint. Those of a family differ
    from it only inside the family's own block of bits, so the *offset* of a
    fingerprint, its distance to one of them less its distance to the first,
    depends on that block alone. Two fingerprints at most ``max_bits`` apart
    differ in at most ``max_bits`` blocks, so their offsets agree exactly in
    all other families: with ``max_bits + 4`` families, in four at least.
    """

    def __init__(self, max_bits: int, per_family: int = 8, seed: int = SEED):
        rng = np.random.default_rng(seed)
        self.families = max_bits + 4
        self.first = int(rng.integers(0, 2**64, dtype=np.uint64))
        self.near = []
        for block in np.array_split(np.arange(64), self.families):
            flips = [rng.permutation(block)[: (len(block) + 1) // 2] for _ in range(per_family)]
            self.near.append([self.first ^ sum(1 << int(bit) for bit in flip) for flip in flips])
        self.far = [int(x) for x in rng.integers(0, 2**64, 8, dtype=np.uint64)]

    @staticmethod
    def distance(print_: Column, reference: int) -> Column:
        return F.bit_count(print_.bitwiseXOR(F.lit(_signed(reference))))

    def keys(self, print_: Column) -> Column:
        """One key for every four families: equal offsets there give equal keys."""
        first = self.distance(print_, self.first)
        families = [F.xxhash64(*(self.distance(print_, r) - first for r in family)) for family in self.near]
        return F.array(*(F.xxhash64(F.lit(i), *(families[j] for j in chosen)) for i, chosen in enumerate(combinations(range(self.families), 4))))

    def coordinates(self, print_: Column) -> list[Column]:
        return [self.distance(print_, r).cast("byte") for r in self.far]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs of distinct fingerprints that differ in 1 to ``max_bits`` bits: ``a``, ``b``.

    ``prints`` has one column of distinct fingerprints. The distances to the
    reference fingerprints are computed once each. Pairs meet where four
    families of distances agree, which no close pair can miss. Distance obeys
    the triangle inequality, so a pair whose distances to any reference differ
    by more than ``max_bits`` is dropped, and the rest is verified bit by bit.
    Each fingerprint has many keys, so the table is far larger than the one it
    comes from: both sides are shuffled, never sent whole to every executor.
    """
    references = References(max_bits)
    at = F.col("print")
    spots = [f"c{i}" for i in range(len(references.far))]
    table = prints.toDF("print").select(
        "print", *(c.alias(name) for c, name in zip(references.coordinates(at), spots)), F.explode(references.keys(at)).alias("key")
    )
    a, b = table.alias("a"), table.alias("b")
    apart = F.greatest(*(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) for c in spots))
    bits = F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print")))
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.print") < F.col("b.print")) & (apart <= max_bits) & (bits <= max_bits)
    return a.join(b.hint("merge"), met).select(F.col("a.print").alias("a"), F.col("b.print").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: the id, ``fingerprint`` (signed 64-bit) and
    ``component_id``, the smallest id in its group. Rows with one fingerprint
    are combined before any pair is sought. Texts that are null, empty or all
    white space have fingerprint zero and are linked like others. Null ids
    never name a group unless it has no other. Columns other than the two
    named are ignored.
    """
    source = Carried(docs, id_column, text_column)
    rows = materialize(source.df.select(F.col(source.at[id_column]).alias("id"), fingerprints(F.col(source.at[text_column]), shingle).alias("print")))
    each = materialize(rows.groupBy("print").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("n")))
    roots = connected_components(close_pairs(each.select("print"), max_bits))
    linked = each.join(roots, F.col("print") == F.col("node")).select("root", "print", "low")
    labels = linked.join(linked.groupBy("root").agg(F.min("low").alias("component")), "root").select("print", "component")
    # Only fingerprints that several rows share, or that have a neighbour, need looking up.
    named = materialize(
        each.join(labels, "print", "left")
        .where((F.col("n") > 1) | F.col("component").isNotNull())
        .select("print", F.coalesce("component", "low").alias("component"))
    )
    looked_up = rows.join(named, "print", "left")
    return looked_up.select(F.col("id").alias(id_column), F.col("print").alias("fingerprint"), F.coalesce("component", "id").alias("component_id"))
