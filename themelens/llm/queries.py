"""Ready-to-run corpus jobs: ``(spark, folder of tables) -> DataFrame``, each over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themelens.llm import (
    exact_dedup, filter_audit, html_text, mixing, packing, quality, repeated_text, secrets, simhash, topk, toxicity, warc,
    whitening)
from themelens.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors, by inner product, of every 50th embedding."""
    vectors = _table(spark, folder, "embeddings")
    return topk.top_k_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents from text and page data, and which documents to keep."""
    docs = _table(spark, folder, "documents")
    return quality.quality_scores(docs, quality.learn_quality(docs, _table(spark, folder, "labels")))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files, read them back, and list what they hold of each page."""
    archives = fresh_folder(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.archived_pages(spark, archives)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents from a network trained on the labelled ones."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, _table(spark, folder, "labels")))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose texts are equal but for white space, and which of them to keep."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document so that sources meet their target shares."""
    return mixing.mixing_plan(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of several lengths."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by fingerprints of three-word shingles at most two bits apart."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 400 bytes and more that repeat."""
    cleaned = repeated_text.remove_repeated_text(_table(spark, folder, "documents"), min_bytes=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with weak candidates that other parts of a credential give away."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    strong = F.filter("spans", lambda s: s["kind"] < len(secrets.STRONG))
    counts = [F.size(F.filter("spans", lambda s: s["name"] == part.name)).cast("long").alias(f"n_{part.name}")
              for part in secrets.STRONG]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(strong), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first 32 principal components, one row per vector and component."""
    rows = whitening.whitened_components(_table(spark, folder, "embeddings"), components=32)
    return rows.select("vec_id", "n", "deviation", "explained", "identity_error",
                       F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", "place").alias("explained"), "identity_error")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, per language."""
    return filter_audit.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
