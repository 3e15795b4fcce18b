"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix. Each part gets a sentinel, and one
rotation brings the middle to the end: ``<P>prefix<S>suffix<M>middle`` (psm) or
``<S>suffix<P>prefix<M>middle`` (spm). Texts are worked on as UTF-8 in one buffer.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from vidpulse.llm.columns import Carried

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
MADE = ["output", "form", "units", "prefix_chars", "middle_chars"]


def unit_starts(text: bytes) -> np.ndarray:
    """Where the units of a UTF-8 text start: runs of ASCII letters, and every other character by itself."""
    codes = np.frombuffer(text, np.uint8)
    letter = ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
    starts = (codes & 0xC0) != 0x80  # not inside a character
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def characters(text: bytes | bytearray) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)) if text else 0


def _turn(buffer: bytearray, start: int, end: int) -> None:
    buffer[start:end] = buffer[start:end][::-1]


def exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:border`` and ``border:end``: turn each round, then both together."""
    _turn(buffer, start, border)
    _turn(buffer, border, end)
    _turn(buffer, start, end)


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text with its middle, the bytes from ``first`` to ``second``, moved to the end."""
    buffer = bytearray(text)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle if form == PSM else 0, suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given, from its output and form alone."""
    if form == PLAIN:
        return bytes(output)
    buffer = bytearray(output)
    start = buffer.index(SUFFIX) if form == PSM else 0
    border = buffer.index(MIDDLE if form == PSM else PREFIX)
    suffix = len(buffer) - (border - start)  # where the suffix block lands
    exchange(buffer, start, border, len(buffer))
    middle = buffer.index(MIDDLE)
    del buffer[suffix : suffix + len(SUFFIX)]
    del buffer[middle : middle + len(MIDDLE)]
    del buffer[: len(PREFIX)]
    return bytes(buffer)


def draws(doc_id: int | None, seed: int) -> tuple[int, ...]:
    """Four unsigned 32-bit numbers that depend on the document's id and the seed only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12))


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 1,
    rearranged: int = 90,
    suffix_first: int = 20,
) -> DataFrame:
    """Rearrange ``rearranged`` percent of the texts, ``suffix_first`` percent of these as spm.

    Cuts fall between units (see ``unit_starts``), at places drawn from the id.
    Adds ``output`` (UTF-8), ``form``, ``units``, ``prefix_chars`` and
    ``middle_chars`` (null for plain texts); input columns of these names are
    replaced. A null text counts as empty. Empty texts and those that hold a
    sentinel stay plain, so every output can be restored. Rows are independent:
    repeated ids and null ids are drawn for alike.
    """
    source = Carried(docs, id_column, text_column)

    def convert(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [_convert(None if pd.isna(i) else int(i), text or b"", seed, rearranged, suffix_first) for i, text in zip(ids, texts)]
        made = pd.DataFrame(rows, columns=MADE)
        return made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    made = F.pandas_udf(convert, "output binary, form string, units long, prefix_chars long, middle_chars long")
    found = source.df.withColumn("_made", made(F.col(source.at[id_column]).cast("string"), F.col(source.at[text_column]).cast("binary")))
    return source.restore(found, {name: F.col(f"_made.{name}") for name in MADE})


def _convert(doc_id: int | None, text: bytes, seed: int, rearranged: int, suffix_first: int) -> tuple:
    starts = unit_starts(text)
    n = len(starts)
    one, two, whether, which = draws(doc_id, seed)
    if not n or whether % 100 >= rearranged or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, PLAIN, n, None, None
    first, second = (int(starts[at]) if at < n else len(text) for at in sorted((one % (n + 1), two % (n + 1))))
    form = SPM if which % 100 < suffix_first else PSM
    return bytes(rearrange(text, first, second, form)), form, n, characters(text[:first]), characters(text[first:second])


@F.pandas_udf(BinaryType())
def restored(output: pd.Series, form: pd.Series) -> pd.Series:
    """The UTF-8 texts that ``fill_in_middle`` was given."""
    return pd.Series([restore(o, f) for o, f in zip(output, form)], dtype=object)
