"""Score text quality with a factorisation machine over words and structure."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.columns import Carried

WORD_SLOTS = 1 << 14
LEVELS = 16
#: Shares of characters or words, each cut into levels: see ``_structure``.
MEASURES = 12
SLOTS = WORD_SLOTS + MEASURES * LEVELS

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def _structure(raw: bytes, words: list[bytes], distinct: set[bytes], n_chars: int | None) -> list[int]:
    """Structure statistics and the recorded length, as levels from 0 to ``LEVELS - 1``."""
    size = max(len(raw), 1)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n = max(len(words), 1)

    def share(x: float) -> int:
        return min(LEVELS - 1, int(x * LEVELS))

    def log(x: float) -> int:
        return min(LEVELS - 1, int(np.log2(1 + max(x, 0))))

    def without(characters: bytes) -> float:
        return (len(raw) - len(raw.translate(None, characters))) / size

    letters = without(_UPPER + _LOWER)
    return [
        share(without(_UPPER) / max(letters, 1e-9) if letters else 0),
        share(letters),
        share(4 * without(_DIGITS)),
        share(2 * without(_MARKS)),
        share(len(distinct) / n),
        share(len(set(lines)) / max(len(lines), 1)),
        log(len(lines)),
        log(len(words)),
        log(size / n),
        log(max(map(len, distinct), default=0)),
        share(max((len(line) for line in lines), default=0) / size),
        log(n_chars) if n_chars is not None and n_chars == n_chars else 0,
    ]


def features(text: str | None, n_chars: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text's features; all words together weigh as much as one statistic each."""
    raw = (text or "").encode()
    words = raw.lower().split()
    distinct = set(words)
    hashed = np.fromiter(map(zlib.crc32, distinct), np.uint32, len(distinct)) % WORD_SLOTS
    levels = np.array(_structure(raw, words, distinct, n_chars)) + WORD_SLOTS + LEVELS * np.arange(MEASURES)
    values = np.concatenate([np.full(len(hashed), 1 / np.sqrt(max(len(hashed), 1))), np.ones(MEASURES)])
    return np.concatenate([hashed, levels]).astype(np.int32), values.astype(np.float32)


@dataclass
class FactorisationMachine:
    """Logistic model with a weight per feature and a factor vector whose products weigh every pair of features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logit(self, slots: np.ndarray, values: np.ndarray) -> float:
        # The sum over all pairs is half of (sum squared minus sum of squares): linear in the number of features.
        scaled = self.factors[slots] * values[:, None]
        total = scaled.sum(0)
        return float(self.bias + self.weights[slots] @ values + (total @ total - np.einsum("ij,ij->", scaled, scaled)) / 2)

    def score(self, text: str | None, n_chars: int | None = None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logit(*features(text, n_chars)), -30, 30))))


def fit(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, factors: int = 8, passes: int = 4, rate: float = 0.1, seed: int = 42) -> FactorisationMachine:
    """Fit by stochastic gradient descent with a step size of its own for every parameter."""
    rng = np.random.default_rng(seed)
    known = float(np.clip(np.mean(labels), 0.01, 0.99)) if len(labels) else 0.5
    model = FactorisationMachine(float(np.log(known / (1 - known))), np.zeros(SLOTS, np.float32), rng.normal(0, 0.02, (SLOTS, factors)).astype(np.float32))
    seen_w, seen_f = np.full(SLOTS, 1e-2, np.float32), np.full((SLOTS, factors), 1e-2, np.float32)
    for _ in range(passes):
        for i in rng.permutation(len(samples)):
            slots, values = samples[i]
            error = 1 / (1 + np.exp(-np.clip(model.logit(slots, values), -30, 30))) - labels[i]
            step = error * values
            seen_w[slots] += step * step
            model.weights[slots] -= rate * step / np.sqrt(seen_w[slots])
            own = model.factors[slots]
            pull = step[:, None] * ((own * values[:, None]).sum(0) - own * values[:, None])
            seen_f[slots] += pull * pull
            model.factors[slots] = own - rate / 2 * pull / np.sqrt(seen_f[slots])
    return model


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", length_column: str = "n_chars", most: int = 6_000) -> FactorisationMachine:
    """Learn from the labelled documents, ``most`` of them at most, chosen by a hash of the id.

    The bound keeps the sample's features small enough for one machine; scoring
    covers every document. Rows that repeat an id count as one document, whose
    features are the smallest of theirs. Labels that are null are left out. Without labelled
    documents every score is 0.5.
    """
    chosen = labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(most)  # at most this many rows are broadcast
    source = Carried(docs, id_column, text_column)
    length = F.col(source.at[length_column]).cast("long") if length_column in source.at else F.lit(None).cast("long")
    rows = source.df.select(F.col(source.at[id_column]).alias("id"), F.col(source.at[text_column]).alias("text"), length.alias("length"))

    @F.pandas_udf("binary")
    def slots(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([features(t, n)[0].tobytes() for t, n in zip(texts, lengths)])

    labelled = rows.join(F.broadcast(chosen.distinct()), "id").select("id", "label", slots("text", "length").alias("slots"))
    sample = labelled.groupBy("id", "label").agg(F.min("slots").alias("slots")).toPandas().sort_values(["id", "label"])
    samples = []
    for packed in sample["slots"]:
        at = np.frombuffer(packed, np.int32)
        values = np.ones(len(at), np.float32)
        values[:-MEASURES] = 1 / np.sqrt(max(len(at) - MEASURES, 1))
        samples.append((at, values))
    return fit(samples, sample["label"].to_numpy(np.float32))


def score(docs: DataFrame, model: FactorisationMachine, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """Every input row with ``score``, from 0 to 1: how likely label 1 is.

    Whole texts count, null as empty. An input column ``score`` is replaced; a
    missing ``length_column`` counts as null.
    """
    source = Carried(docs, text_column)
    length = F.col(source.at[length_column]).cast("long") if length_column in source.at else F.lit(None).cast("long")

    @F.pandas_udf("double")
    def scored(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([model.score(t, n) for t, n in zip(texts, lengths)], dtype="float64")

    return source.restore(source.df.withColumn("score", scored(F.col(source.at[text_column]), length)), {"score": F.col("score")})
