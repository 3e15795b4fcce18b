"""Session settings and the shared working folder.

Jobs that write tables or keep streaming checkpoints put them under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system such as
HDFS or an object store), never under a machine-local temporary folder, so a
lost executor or a restarted driver finds them again.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Run timestamp arithmetic, bucketing and formatting in UTC.

    Observation and publication times are UTC; hour and day buckets must not
    move with the machine's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_members(spark: SparkSession) -> None:
    """Let JSON objects that repeat a member name parse as variants; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, development) has no shared file
        # system; a fresh local folder serves as its checkpoint root.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vidpulse-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store) before running jobs that write tables"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of ``name`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/vidpulse/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder as of ``work_dir`` that is deleted at the end of the block."""
    folder = work_dir(spark, name)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let each query in the block delete its shuffle files once it is done, not when its plan is collected as garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def materialize(df):
    """Compute ``df`` once into a table under the shared checkpoint folder and read it back.

    Used where one intermediate result feeds two branches of a plan, which
    Spark would otherwise compute twice. Writing a Parquet table is one job
    (a reliable ``checkpoint()`` computes its input twice unless cached), cuts
    the lineage, and the files live under ``spark.checkpoint.dir``, so a lost
    executor does not lose them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/vidpulse/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _MATERIALIZED.append(path)
    return spark.read.parquet(path)


_MATERIALIZED: list[str] = []


def drop_materialized(spark: SparkSession) -> int:
    """Delete the intermediate tables this process wrote with ``materialize``.

    Call it once the results that read them have been consumed. Only folders
    created by this process are removed. Returns how many were deleted.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _MATERIALIZED:
        p = jvm.org.apache.hadoop.fs.Path(_MATERIALIZED.pop())
        if p.getFileSystem(conf).delete(p, True):
            removed += 1
    return removed
