"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it kept, and is written as Parquet before the next begins.

In all stages a NULL text counts as an empty one, rows are told apart even where ids are NULL or
repeat, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from themelens.llm import exact_dedup, mixing, packing, quality, simhash
from themelens.session import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels in ``folder``.

    Every row is judged by itself, so copies share their fate. Without any label all documents stay.
    """
    return quality.keep_good(docs, quality.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space: the longest, then that of the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of nearly equal fingerprints. Texts without words are nearly equal to each other."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned until every source meets its target share; a NULL source is one of its own."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of the documents; repeats share one only where no other document leaves room."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
