"""From raw documents to packed training sequences: filter, deduplicate, mix, pack.

Every stage is a function ``(spark, docs, folder)`` that works on all documents
the stage before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import exact, mixing, packing, quality, queries, simhash
from vidpulse.session import materialize


def _apart(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """The documents with all but the ``used`` columns in one, so that no name clashes, and how to select them again."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in used] or [F.lit(None).alias("none")]
    back = [F.col(name) if name in used else F.col(f"others.`{name}`").alias(name) for name in docs.columns]
    return docs.select(*(name for name in docs.columns if name in used), F.struct(*others).alias("others")), back


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    texts, columns = _apart(docs, "doc_id", "text", "n_chars")
    scored = quality.score(texts, queries.quality_model(spark, texts, folder))
    return scored.where(F.col("score") >= queries.KEEP_SCORE).select(*columns)


def _with_row_key(docs: DataFrame, first: Column) -> DataFrame:
    """The documents with ``row_key``, which no two rows share and which sorts by ``first``, then by id.

    Ids serve as they are if none is missing or repeated. Otherwise rows are
    numbered in a written table, so that the numbers stay the same when read again.
    """
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs.withColumn("row_key", F.col("doc_id"))
    return materialize(docs.withColumn("row_key", F.struct(first.alias("first"), "doc_id", F.monotonically_increasing_id().alias("row"))))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the largest id, of each group of equal texts."""
    texts, columns = _apart(docs, "doc_id", "text")
    keyed = _with_row_key(texts, F.col("doc_id").isNotNull())
    return exact.exact_duplicates(keyed, id_column="row_key").where("kept").select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    texts, columns = _apart(docs, "doc_id", "text")
    keyed = _with_row_key(texts, F.col("doc_id").isNull())
    groups = simhash.near_duplicates(keyed, id_column="row_key", shingle=3, max_bits=2)
    dropped = groups.where(F.col("row_key") != F.col("component_id")).select("row_key")
    return keyed.join(dropped, "row_key", "left_anti").select(*columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their target weights: documents are left out or repeated, in the order of training."""
    texts, columns = _apart(docs, "doc_id", "text", "source")
    return mixing.in_training_order(mixing.curriculum(texts)).select(*columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, capacity=1024)


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
