"""Per-micro-batch changelog tables for stateful streams on plain Parquet.

A stateful streaming query in update mode emits, after each micro-batch, the
rows of the keys that changed. ``changelog_writer`` stores each micro-batch's
rows in its own ``_batch=<id>`` partition with a dynamic partition overwrite,
so a micro-batch replayed after a restart replaces its own partition instead
of adding to it. ``current_rows`` reads the newest row per key: the table's
current state. Where Delta Lake is installed, a per-batch ``MERGE`` into one
table gives the same result; Parquet has no in-place update.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.sources.tables import subfolders, table_exists

BATCH = "_batch"


def changelog_writer(path: str, keys: Sequence[str], fold_every: int = 100) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each micro-batch idempotently.

    Every ``fold_every`` batches the newest row per key of all earlier batches is
    written to ``<path>_folded/<batch>``, so that readers need only the batches since.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )
        if batch_id and batch_id % fold_every == 0:
            _fold(batch.sparkSession, path, keys, batch_id - 1)  # these batches will not be replayed

    return write


def _newest_fold(spark: SparkSession, path: str) -> int:
    """The last micro-batch that a complete fold covers; -1 if there is none."""
    return max((int(name) for name in subfolders(spark, f"{path}_folded", "_SUCCESS")), default=-1)


def _fold(spark: SparkSession, path: str, keys: Sequence[str], upto: int) -> None:
    if _newest_fold(spark, path) < upto and table_exists(spark, path):
        earlier = read_changelog(spark, path).where(F.col(BATCH) <= upto)
        _newest(earlier, keys).write.mode("overwrite").parquet(f"{path}_folded/{upto}")


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """Changed rows with their micro-batch; of the batches folded so far, only the newest row per key."""
    changes = spark.read.parquet(path)
    folded = _newest_fold(spark, path)
    if folded < 0:
        return changes
    return changes.where(F.col(BATCH) > folded).unionByName(spark.read.parquet(f"{path}_folded/{folded}"))


def _newest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return changes.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def current_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key (nulls are a key value) across all micro-batches."""
    return _newest(changes, keys).drop(BATCH)
