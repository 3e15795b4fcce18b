"""Tables of one or few rows per video, stored in hash buckets so that a merge rewrites only the buckets it touches.

The number of buckets is fixed when the table is made. A bucket is the unit of
rewriting, not of work: a large one is written by several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 64


def bucket_of(buckets: int = BUCKETS) -> Column:
    """The bucket of a row's ``video_id``; rows without one share a bucket."""
    return F.pmod(F.xxhash64("video_id"), F.lit(buckets)).cast("int")


def write_buckets(rows: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Replace the buckets that ``rows`` fall into and leave the others as they are.

    ``rows`` may read the same table: the new files are staged, and the buckets
    swapped when the job commits.
    """
    placed = rows.withColumn("bucket", bucket_of(buckets))
    gathered = rows.sparkSession.sql("SELECT /*+ REBALANCE(bucket) */ * FROM {placed}", placed=placed)
    writer = gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("bucket").parquet(path)
