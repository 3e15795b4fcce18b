"""Exact deduplication that no single text can overload."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.columns import Carried
from vidpulse.session import materialize


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = 16,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Mark which row stays of every group of equal texts.

    Equal texts are combined three times, always by digest *and* full text, so
    a digest that two texts share never merges them:

    1. each task combines its own rows (Spark's map-side aggregation);
    2. the tasks' results meet by digest and salt, so one very common text is
       spread over ``salts`` tasks;
    3. the salts' winners meet by digest.

    Returns every input row with ``keep_id`` (largest id of its group),
    ``group_size``, ``kept`` and ``digest``. Input columns of these names are
    replaced. A null text counts as empty. Rows that repeat an id and its text
    are one document: all of them are kept or none. Null ids lose to any other;
    in a group without ids ``keep_id`` is null and all rows are kept.
    """
    source = Carried(docs, id_column, text_column)
    doc_id, text = source.at[id_column], source.at[text_column]
    rows = source.df.withColumn(text, F.coalesce(F.col(text), F.lit(""))).withColumn("digest", digest(F.col(text)))

    # The salt is one per task, so a task still sends a text at most once.
    local = rows.select("digest", F.col(text).alias("text"), F.col(doc_id).alias("id"), (F.spark_partition_id() % salts).alias("salt"))
    salted = local.groupBy("digest", "text", "salt").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))
    winners = salted.repartition("digest").groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
    # Texts are kept only for digests that several texts share; there the text decides.
    same_digest = F.count(F.lit(1)).over(Window.partitionBy("digest"))
    groups = materialize(
        winners.withColumn("texts", same_digest)
        .where((F.col("group_size") > 1) | (F.col("texts") > 1))
        .select("digest", "keep_id", "group_size", F.when(F.col("texts") > 1, F.col("text")).alias("text"))
    )

    shared = groups.where(F.col("text").isNotNull())
    plain = groups.where(F.col("text").isNull()).drop("text")
    found = rows.join(plain, "digest", "left")
    if not shared.isEmpty():
        by_text = shared.select("digest", F.col("text").alias(text), F.col("keep_id").alias("keep_2"), F.col("group_size").alias("size_2"))
        found = (
            found.join(by_text, ["digest", text], "left")
            .withColumn("keep_id", F.coalesce("keep_2", "keep_id"))
            .withColumn("group_size", F.coalesce("size_2", "group_size"))
        )
    keep = F.when(F.col("group_size").isNull(), F.col(doc_id)).otherwise(F.col("keep_id"))
    return source.restore(
        found,
        {
            "keep_id": keep,
            "group_size": F.coalesce("group_size", F.lit(1)).cast("long"),
            "kept": F.col(doc_id).eqNullSafe(keep),
            "digest": F.col("digest"),
        },
    )
