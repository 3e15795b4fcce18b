"""Binary files that tasks write and read by byte range in a folder all executors share.

Spark has no writer for byte formats of one's own, so tasks go through Arrow's
file systems. A task writes to a name of its own and reports it; the table of
reported files says which files count, so what a lost or repeated task leaves
behind is never read.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark import TaskContext


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path within."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def new_file(folder: str, ending: str) -> str:
    """A name that no other attempt of any task uses; names sort as the tasks' partitions do."""
    system, inner = locate(folder)
    system.create_dir(inner, recursive=True)
    return f"{folder}/part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}{ending}"


def create(path: str):
    system, inner = locate(path)
    return system.open_output_stream(inner, compression=None)  # the endings name formats that are already compressed


def open_at_random(path: str):
    system, inner = locate(path)
    return system.open_input_file(inner)
