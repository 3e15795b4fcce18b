"""The operators applied to whole tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import (
    exact,
    fill_middle,
    mixing,
    neighbours,
    packing,
    page_text,
    quality,
    secrets,
    simhash,
    token_files,
    url_filter,
    warc,
)
from vidpulse.session import work_dir

KEEP_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    found = exact.exact_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id; these teach the classifier nothing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.FactorisationMachine:
    return quality.train(docs, _table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it passes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    scored = quality.score(docs, quality_model(spark, docs, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes, in the order of training."""
    mixed = mixing.curriculum(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    first = F.element_at(F.concat("positions", F.array(F.lit(2.0))), 1)  # documents not taken come last
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "positions").orderBy(first, F.xxhash64("doc_id"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), capacity=1024)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    archives = warc.write_archives(_table(spark, folder, "pages"), work_dir(spark, "archives"))
    records = warc.read_archives(archives)

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"(-?\d+)>$", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def token_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what the files hold of each."""
    written = token_files.write_token_files(_table(spark, folder, "documents"), work_dir(spark, "tokens"))
    found = token_files.read_token_files(written)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


URL_RULES = (
    url_filter.Rule("com/", url_filter.ALLOW),
    url_filter.Rule("example.com/en/", url_filter.BLOCK),
    url_filter.Rule("www.example.com/en/", url_filter.ALLOW),
    url_filter.Rule("net/es/", url_filter.BLOCK),
    url_filter.Rule("net/fr/", url_filter.BLOCK),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL.

    The URLs that a rule decides are the labelled ones from which the classifier learns to judge the rest.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    parts = pages.select(url_filter.host(F.col("url")).alias("host"), url_filter.path(F.col("url")).alias("path"))
    labelled = parts.withColumn("verdict", url_filter.rule_for(URL_RULES, F.col("host"), F.col("path"))["verdict"]).where("verdict IS NOT NULL")
    return url_filter.judge(pages, URL_RULES, url_filter.train(labelled)).select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets in every document."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin([rule.kind for rule in secrets.BASE_RULES]))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *(number(rule.kind) for rule in secrets.BASE_RULES), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = page_text.extract_main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "repeated_words")


def middles_filled_in(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged, and checksums of the outcome and of the text restored from it."""
    found = fill_middle.fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    restored = F.sha2(fill_middle.restored("output", "form"), 256).alias("restored_sha256")
    return found.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), restored)
