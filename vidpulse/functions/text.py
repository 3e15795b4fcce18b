"""Words of titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidpulse.functions._cols import as_col


def words(text) -> Column:
    """The lower-cased words of a text in order: runs of letters, marks and decimal digits of any script. None for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(as_col(text), F.lit(""))), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
