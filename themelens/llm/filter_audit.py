"""What each document filter adds to the others, in every order in which they could run.

Five filters are tried on every document. Which of them a document fails is a combination of five
bits, and the effect of any order of filters follows from how many documents there are of each
combination. So the texts are read once, whatever the number of orders.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themelens.session import stored

#: The filters, by letter, in the order of their bits.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_ORDERS = ["".join(order) for order in permutations(FILTERS)]


def _steps() -> list[dict]:
    """Every step of every order: its filter's bit, and the bits of the filters before it."""
    bits = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    return [{"filter_order": order, "step": i + 1, "bit": bits[letter], "earlier": sum(bits[x] for x in order[:i])}
            for order in _ORDERS for i, letter in enumerate(order)]


def failed_alone(text: Column) -> Column:
    """Bits of the filters that look at one text: A few words, B repeated words, C capitals, D markup characters."""
    def bits(words: Column, distinct: Column) -> Column:
        capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
        tests = [words < 200, distinct * 100 < words * 50, capitals * 100 > F.length(text).cast("long") * 3,
                 text.rlike(r"[#$%&*|]")]
        return sum((F.when(test, F.lit(1 << i)).otherwise(F.lit(0)) for i, test in enumerate(tests)), F.lit(0))

    def measured(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("words"), F.size(F.array_distinct(words)).cast("long").alias("distinct"))

    # Bound once by a lambda, so that the text is split once.
    words = F.filter(F.split(text, _WHITE_SPACE), lambda w: w != "")
    sizes = F.transform(F.array(words), measured)
    return F.element_at(F.transform(sizes, lambda s: bits(s["words"], s["distinct"])), 1)


def _copies(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``doc_id, hash`` of every text that is identical to one with a smaller id."""
    hashes = stored(rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated-hashes")
    repeated = texts.join(hashes, "hash", "left_semi")
    # Of equal texts only the smallest id can show that another one is smaller. Copies collapse
    # before the shuffle; written, so that a join on a text with very many copies can be split.
    first = stored(repeated.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id")), "first-copies")
    same = (repeated["hash"] == first["hash"]) & (repeated["text"] == first["text"]) & (first["first_id"] < repeated["doc_id"])
    return repeated.join(first, same, "left_semi").select("doc_id", "hash")


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "lang") -> DataFrame:
    """``part, failed, n, good, toxic``: documents, and labelled ones among them, by part and failed filters.

    ``failed`` has a bit per filter of ``FILTERS``. E fails for a text that is identical to the text
    of a smaller id anywhere in the table.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(part_col, F.lit("")).alias("part"), text.alias("text"),
                        F.xxhash64(text).alias("hash"))
    rows = stored(texts.select("doc_id", "part", "hash", failed_alone(F.col("text")).alias("failed")), "failures")
    copies = _copies(texts.select("doc_id", "hash", "text"), rows)
    known = labels.groupBy(F.col(id_col).alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    # One shuffle by id brings a document's failures and labels together.
    marks = rows.select("doc_id", "hash", "part", "failed").unionByName(
        copies.select("doc_id", "hash", F.lit(None).cast("string").alias("part"), F.lit(COPY).alias("failed")))
    per_doc = marks.groupBy("doc_id", "hash").agg(F.bit_or("failed").alias("failed"), F.collect_list("part").alias("parts"))
    return per_doc.join(known, "doc_id", "left").select(F.explode("parts").alias("part"), "failed", "good", "toxic").groupBy(
        "part", "failed").agg(F.count("*").alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"),
                              F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        part_col: str = "lang") -> DataFrame:
    """The effect of every filter at every place of every order, per part of the corpus.

    Returns ``part, filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley``: one row per part, order and step, zeros included. ``shapley`` is what
    the step's filter removes, summed over all orders.

    NULL texts count as empty and a NULL part as the empty string. Rows that repeat an id with the
    same text share a decision and count each; a NULL id is smaller than none. An unlabelled
    document is neither good nor toxic. An empty table gives an empty result.
    """
    counts = failure_counts(docs, labels, id_col, text_col, part_col)
    table = F.from_json(F.lit(json.dumps(_steps())), "array<struct<filter_order: string, step: int, bit: int, earlier: int>>")
    placed = counts.select("*", F.inline(table))
    fails, failed_earlier = F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("failed").bitwiseAND(F.col("earlier")) != 0
    removed = fails & ~failed_earlier

    def total(which: Column, of: str = "n") -> Column:
        return F.sum(F.when(which, F.col(of)).otherwise(F.lit(0))).cast("long")

    # Of k filters that a document fails, each comes first in 1 / k of all orders.
    first_in = F.lit(len(_ORDERS)) / F.bit_count("failed")
    return placed.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~failed_earlier).alias("kept"), total(removed).alias("removed"),
        total(fails & failed_earlier).alias("redundant"), total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * first_in.cast("long")).otherwise(F.lit(0))).cast("long").alias("shapley"))
