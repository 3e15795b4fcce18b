"""A stored index of titles by word, and ranked searches that read only the words they ask for.

    <index>/postings/bucket=<n>   one row per word and title that holds it, sorted by word
    <index>/totals                number of titles and their mean length

A word's rows are in one bucket. A search names buckets and words in its filter, so
other buckets are not opened and row groups of other words are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidpulse.functions.text import words
from vidpulse.sources.tables import read_table

BUCKETS = 64


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_title_index(silver: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Index the title of every Silver row with a video; a null title is empty."""
    spark = silver.sparkSession
    titles = silver.where("video_id IS NOT NULL").select("video_id", "title", words("title").alias("words"))
    numbered = titles.withColumn("row", F.monotonically_increasing_id())  # before the words are listed, so that they share it
    each = numbered.select("row", "video_id", "title", F.size("words").alias("length"), F.explode("words").alias("word"))
    postings = each.groupBy("word", "row").agg(
        F.first("video_id").alias("video_id"), F.first("title").alias("title"), F.first("length").alias("length"), F.count(F.lit(1)).alias("times")
    ).withColumn("bucket", _bucket(F.col("word"), buckets))
    gathered = spark.sql("SELECT /*+ REBALANCE(bucket) */ * FROM {postings}", postings=postings)
    gathered.sortWithinPartitions("bucket", "word").write.partitionBy("bucket").parquet(f"{path}/postings")
    totals = titles.agg(F.count(F.lit(1)).alias("titles"), F.avg(F.size("words")).alias("mean_length"), F.lit(buckets).alias("buckets"))
    totals.write.parquet(f"{path}/totals")


def search_titles(spark: SparkSession, path: str, searches: Sequence[str], most: int = 10) -> DataFrame:
    """The ``most`` best titles for each search, ranked by BM25 (k1 1.2, b 0.75).

    ``score`` has six decimals; equal scores are ranked by video, then title.
    """
    totals = read_table(spark, f"{path}/totals").first()
    asked = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string")
    terms = asked.select("search", F.explode(F.array_distinct(words("search"))).alias("word"))
    wanted = terms.select("word", _bucket(F.col("word"), totals.buckets).alias("bucket")).distinct().collect()  # words of the searches
    found = read_table(spark, f"{path}/postings").where(
        F.col("bucket").isin([row.bucket for row in wanted]) & F.col("word").isin([row.word for row in wanted])
    )
    held = found.groupBy("word").agg(F.count(F.lit(1)).alias("held"))  # one row per searched word
    rarity = F.log(1 + (F.lit(totals.titles) - F.col("held") + 0.5) / (F.col("held") + 0.5))
    weight = rarity * 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(totals.mean_length))
    matched = found.join(F.broadcast(terms.join(held, "word")), "word")
    scores = matched.groupBy("search", "row", "video_id", "title").agg(F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "video_id", F.asc_nulls_last("title"))
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("search", "rank", "video_id", "title", "score")
