"""Folder layout of the lake: Bronze, Silver, Gold and checkpoints under one root."""

from __future__ import annotations

from dataclasses import dataclass

from vidpulse.schemas import GOLD_TABLES


@dataclass(frozen=True)
class Lake:
    """Paths of every table under ``root`` (a shared folder, e.g. HDFS or object store)."""

    root: str
    dataset: str = "video_snapshots"
    fmt: str = "parquet"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/{self.dataset}"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/{self.dataset}"

    def gold(self, name: str) -> str:
        if name not in GOLD_TABLES:
            raise ValueError(f"unknown Gold table {name!r}; expected one of {', '.join(GOLD_TABLES)}")
        return f"{self.root}/gold/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"
