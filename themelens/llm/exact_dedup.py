"""Exact deduplication of texts that differ at most in white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themelens.operators.partitioning import broadcast_if_small
from themelens.session import numbered, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def squeezed(text: Column | str) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Group documents with equal texts and choose the one to keep.

    Texts are equal when they match after white space is removed. They are grouped by a
    128-bit digest; the texts of groups of two or more are then compared byte for byte, and
    different texts that share a digest are set apart. Of equal texts the longest original
    stays, then the smallest id.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row. NULL
    and empty texts are equal to each other. Rows that repeat an id with the same text count
    in ``group_size`` and share the decision. A NULL id sorts before all others. An empty
    table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), squeezed(text_col).alias("squeezed"),
                        F.length(F.coalesce(text_col, F.lit(""))).alias("n_chars"))
    rows = stored(texts.select("doc_id", "n_chars", digest(F.col("squeezed")).alias("digest"),
                               F.sha2("squeezed", 256).alias("text_sha256")), "digests")
    rows = rows.withColumn("variant", F.lit(None).cast("string"))
    repeated = stored(rows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"), "repeated")
    members = rows.join(repeated, "digest", "left_semi").select(F.col("doc_id").alias("member")).distinct()
    # The grouping key holds the text itself, so this aggregation compares bytes; copies
    # collapse before the shuffle.
    distinct_texts = (texts.join(members, texts.doc_id.eqNullSafe(members.member), "left_semi")
                      .select(digest(F.col("squeezed")).alias("digest"), "squeezed").distinct())
    clashes = stored(distinct_texts.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"),
                     "clashes")
    if not clashes.isEmpty():
        rows = _set_apart(texts, clashes, digest)
    best = F.min(F.struct((-F.col("n_chars")).alias("shortness"), "doc_id"))
    groups = stored(rows.groupBy("digest", F.coalesce("variant", F.lit("")).alias("variant")).agg(
        best.alias("best"), F.count("*").alias("group_size")).select(
        "digest", "variant", F.col("best.doc_id").alias("keep_id"), "group_size"), "groups")
    return rows.withColumn("variant", F.coalesce("variant", F.lit(""))).join(groups, ["digest", "variant"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _set_apart(texts: DataFrame, clashes: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """The rows anew, with the text as ``variant`` wherever different texts share a digest."""
    marked = clashes.withColumn("clash", F.lit(True))
    return stored(texts.withColumn("digest", digest(F.col("squeezed"))).join(marked, "digest", "left").select(
        "doc_id", "n_chars", "digest", F.sha2("squeezed", 256).alias("text_sha256"),
        F.when(F.col("clash"), F.col("squeezed")).alias("variant")), "digests")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    Rows are told apart by a number of their own, so ids may be NULL or repeat.
    """
    rows = numbered(docs, "numbered-documents")
    texts = rows.select(F.struct(F.col("doc")[id_col].alias("id"), "row").alias("doc_id"), F.col("doc")[text_col].alias("text"))
    dropped = exact_duplicates(texts).where(~F.col("kept")).select("doc_id.row")
    return rows.join(broadcast_if_small(stored(dropped, "dropped")), "row", "left_anti").select("doc.*")
