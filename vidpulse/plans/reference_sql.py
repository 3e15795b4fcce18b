"""DuckDB statements that state what some queries return, for comparison in tests.

Each file in ``sql/`` is named after the query it describes and reads the
project's tables as views of the same names. They are deliberately written
without Spark, as a second, independent statement of the result.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement for ``name``."""
    return resources.files("vidpulse.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    folder = resources.files("vidpulse.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
