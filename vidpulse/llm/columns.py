"""Keep an operator's own columns apart from whatever columns its input carries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Carried:
    """An input table under neutral column names, so that no name can clash.

    ``df`` holds the input's columns as ``in_0``, ``in_1``, ...; ``at[name]`` is
    the neutral name of an input column. ``restore`` gives the columns their
    names back and adds the operator's; where both have a name, the operator's
    column replaces the input's.
    """

    def __init__(self, df: DataFrame, *needed: str):
        self.names = df.columns
        self.df = df.toDF(*(f"in_{i}" for i in range(len(self.names))))
        self.at: dict[str, str] = {}
        for i, name in enumerate(self.names):
            self.at.setdefault(name, f"in_{i}")
        missing = [name for name in needed if name not in self.at]
        if missing:
            raise ValueError(f"the table lacks the columns {missing}")

    def restore(self, df: DataFrame, made: Mapping[str, Column] = {}) -> DataFrame:
        taken = {name.lower() for name in made}
        old = [F.col(f"in_{i}").alias(name) for i, name in enumerate(self.names) if name.lower() not in taken]
        return df.select(*old, *(column.alias(name) for name, column in made.items()))
