"""Sort keys that let ``min`` pick one row per group.

A window with ``row_number() = 1`` is the clearest way to keep one row per key
in batch jobs, but streaming aggregations cannot use windows. ``pick_key``
builds a struct whose natural ascending order equals a mixed ordering
(ascending or descending, nulls last), so ``min(struct(key, row))`` selects the
same row inside a streaming aggregation, with partial aggregation on the map
side and state kept in the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.functions._cols import as_col


@dataclass(frozen=True)
class By:
    """One ordering term: a column, its direction, always nulls last."""

    col: str
    descending: bool = False


def _reversed_text(c: Column) -> Column:
    # Byte-wise complement of the UTF-8 text, written as hex, then a terminator
    # that sorts after every hex digit: ascending order of the result is the
    # descending code-point order of the input, prefixes included.
    hexed = F.hex(F.encode(c, "UTF-8"))
    return F.concat(F.translate(hexed, "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("Z"))


def _reversed(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return _reversed_text(c)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.bitwise_not(c.cast("long"))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.bitwise_not(F.unix_micros(c.cast("timestamp")))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return -c
    raise TypeError(f"no descending key for {dtype}")


def pick_key(schema: T.StructType, terms: list[By]) -> Column:
    """Struct whose ascending order is ``terms`` with nulls last."""
    parts = []
    for i, term in enumerate(terms):
        c = as_col(term.col)
        dtype = schema[term.col].dataType
        parts.append(c.isNull().alias(f"n{i}"))
        parts.append((_reversed(c, dtype) if term.descending else c).alias(f"v{i}"))
    return F.struct(*parts)


def window_order(terms: list[By]) -> list[Column]:
    """The same ordering as window sort expressions."""
    return [
        F.col(t.col).desc_nulls_last() if t.descending else F.col(t.col).asc_nulls_last()
        for t in terms
    ]
