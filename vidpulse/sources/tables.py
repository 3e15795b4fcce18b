"""Tables addressed by path: read, create, append, replace, compact.

Parquet is the default format. ``fmt="delta"`` works where the Delta Lake
connector is installed; it adds atomic replacement and a native merge, which
plain Parquet cannot give: an overwrite of a Parquet path is not atomic, and
only one writer may append at a time.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable table (not just an empty folder)."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def read_table(
    spark: SparkSession, path: str, fmt: str = "parquet", merge_schema: bool = False
) -> DataFrame:
    """Scan a table's current contents; ``merge_schema`` unions the files' columns."""
    reader = spark.read.format(fmt)
    if merge_schema and fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Replace a table's rows and schema, also in folders of ``partition_by`` that get no rows.

    Never point ``path`` at a table that ``df`` itself reads: Parquet deletes the
    old files before the plan has read them.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static").save(path)


def append_table(
    df: DataFrame, path: str, fmt: str = "parquet", merge_schema: bool = False
) -> None:
    """Append rows; with ``merge_schema`` new columns are accepted."""
    writer = df.write.format(fmt).mode("append")
    if merge_schema:
        writer = writer.option("mergeSchema", "true")
    writer.save(path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``, asked of the file system in one call."""
    p, fs = _jvm_path(spark, path)
    return fs.getContentSummary(p).getLength()


def subfolders(spark: SparkSession, path: str, holding: str = "") -> list[str]:
    """Names of the folders in ``path``, sorted; none if it does not exist. ``holding`` names a file that they must hold."""
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    found = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    return sorted(name for name in found if not holding or fs.exists(_jvm_path(spark, f"{path}/{name}/{holding}")[0]))


def compact_table(
    spark: SparkSession,
    path: str,
    target: str,
    target_file_bytes: int = 256 * 1024 * 1024,
    fmt: str = "parquet",
) -> str:
    """Rewrite a table's many small files into fewer, larger ones at ``target``.

    The rows are copied unchanged (no dedup, no filter). The number of output
    files comes from the input's byte size, so each task reads and writes about
    ``target_file_bytes``. Files are joined as they are, without a shuffle: rows take
    many times more room there, and neighbouring rows, which compress well, stay
    together. Readers keep using ``path`` until the caller
    switches to ``target`` in one step (a catalog ``SET LOCATION`` or a pointer
    swap), so they see the old files or the new ones, never a mix.
    """
    n = max(1, math.ceil(folder_bytes(spark, path) / target_file_bytes))
    df = read_table(spark, path, fmt, merge_schema=True)
    df.coalesce(n).write.format(fmt).mode("errorifexists").save(target)
    return target


def switch_table_location(spark: SparkSession, table: str, location: str) -> None:
    """Point a catalog table at a new folder in one metadata operation."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder a catalog table reads."""
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return info["data_type"]


def compact_catalog_table(
    spark: SparkSession, table: str, target_file_bytes: int = 256 * 1024 * 1024
) -> str:
    """Compact a catalog table's files into a sibling folder, then switch the table to it.

    Readers that resolve the table by name see either the old folder or the new
    one: the switch is a single catalog update, and the old folder is left in
    place for readers that already listed it (remove it once they are done).
    """
    source = table_location(spark, table).rstrip("/")
    target = f"{source}-compacted-{uuid.uuid4().hex[:12]}"
    compact_table(spark, source, target, target_file_bytes)
    switch_table_location(spark, table, target)
    return target
