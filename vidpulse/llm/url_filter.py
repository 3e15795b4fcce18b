"""Allow or block URLs by rules, and where no rule fits by a classifier of host and path."""

from __future__ import annotations

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.columns import Carried

SLOTS = 1 << 16
ALLOW, BLOCK = "allow", "block"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains and the paths that start alike, written ``example.com/en/``."""

    where: str
    verdict: str

    def fits(self, host_: Column, path_: Column) -> Column:
        name, _, rest = self.where.partition("/")
        return ((host_ == name) | host_.endswith("." + name)) & path_.startswith("/" + rest)


def rule_for(rules: Sequence[Rule], host_: Column, path_: Column) -> Column:
    """The longest rule that fits, as a struct of ``where`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<where:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.where)):
        found = F.when(rule.fits(host_, path_), F.struct(F.lit(rule.where).alias("where"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def ngrams(host_: str, path_: str, sizes: Sequence[int] = (3, 4)) -> np.ndarray:
    """Slots of the distinct character n-grams of a host and a path, kept apart and with their ends marked."""
    marked = (b"^" + host_.encode() + b"$", b">" + path_.encode() + b"<")
    grams = {(k, part[i : i + n]) for k, part in enumerate(marked) for n in sizes for i in range(max(1, len(part) - n + 1))}
    return np.unique(np.fromiter((zlib.crc32(gram, k) for k, gram in grams), np.uint32, len(grams)) % SLOTS).astype(np.int64)


@dataclass
class UrlModel:
    """Logistic regression on hashed n-grams; the score is how likely a URL is to be blocked."""

    bias: float
    weights: np.ndarray

    def score(self, host_: str, path_: str) -> float:
        slots = ngrams(host_, path_)
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[slots].sum() / np.sqrt(len(slots)), -30, 30))))


def fit(urls: Sequence[tuple[str, str]], blocked: Sequence[bool], passes: int = 5, rate: float = 0.5, seed: int = 42) -> UrlModel:
    """Fit by stochastic gradient descent. Without examples of both kinds, the one seen (allow, if none) is all it knows."""
    share = float(np.mean(blocked)) if len(blocked) else 0.0
    edge = float(np.clip(share, 0.01, 0.99))
    model = UrlModel(float(np.log(edge / (1 - edge))), np.zeros(SLOTS, np.float32))
    if share in (0.0, 1.0):
        return model
    examples = [ngrams(*url) for url in urls]
    seen, rng = np.full(SLOTS, 1e-2, np.float32), np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(examples)):
            slots = examples[i]
            scale = 1 / np.sqrt(len(slots))
            step = scale * (1 / (1 + np.exp(-np.clip(model.bias + scale * model.weights[slots].sum(), -30, 30))) - blocked[i])
            seen[slots] += step * step
            model.weights[slots] -= rate * step / np.sqrt(seen[slots])
    return model


def train(labelled: DataFrame, most: int = 4_000) -> UrlModel:
    """Learn from a small table of ``host``, ``path``, ``verdict``; ``most`` rows at most, chosen by a hash, are used."""
    sample = labelled.select("host", "path", "verdict").distinct().orderBy(F.xxhash64("host", "path"), "verdict").limit(most).toPandas()
    return fit(list(zip(sample["host"], sample["path"])), (sample["verdict"] == BLOCK).tolist())


def judge(pages: DataFrame, rules: Sequence[Rule], model: UrlModel, url_column: str = "url") -> DataFrame:
    """Every input row with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest fitting rule decides; without one, ``rule`` is null and the
    model blocks from a score of one half on. The host and path of a null URL,
    or one without ``://``, are empty. Input columns of these names are replaced.
    """
    source = Carried(pages, url_column)

    @F.pandas_udf("double")
    def scored(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([model.score(h, p) for h, p in zip(hosts, paths)], dtype="float64")

    url = F.col(source.at[url_column])
    rows = source.df.withColumns({"host": host(url), "path": path(url)})
    rows = rows.withColumns({"found": rule_for(rules, F.col("host"), F.col("path")), "block_score": scored("host", "path")})
    learned = F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    made = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("found.where"), "verdict": F.coalesce("found.verdict", learned), "block_score": F.col("block_score")}
    return source.restore(rows, made)
