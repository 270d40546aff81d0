"""Mix document sources to target shares by repeating or thinning whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themelens.operators.partitioning import broadcast_if_small
from themelens.session import stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Hash seeds tried per source; the one whose draw lands nearest the target is used.
SEEDS = 16


def word_count(text: Column | str) -> Column:
    """Number of runs of characters other than ASCII white space; NULL has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from per-source totals.

    Sources in code point order, NULL last, take the weights in turn and share the sum of
    all sizes by weight. No target exceeds ``max_repeats`` times its source; the excess is
    shared among the others, again by weight, until every target holds.
    """
    sizes = _numbered(sizes)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    table = stored(sizes.select("source", "source_size", F.get(turn, (F.col("place") % len(weights)).cast("int")).alias("weight"),
                                (F.col("source_size") * max_repeats).cast("double").alias("most")), "sources")
    total = float(table.agg(F.sum("source_size")).first()[0] or 0)
    share, full = 0.0, -1
    while True:
        # Capped sources leave the sharing for good, so each pass raises the share per unit of weight.
        capped = F.col("weight") * share >= F.col("most")
        n, held, open_weight = table.agg(F.count_if(capped), F.sum(F.when(capped, F.col("most")).otherwise(0.0)),
                                         F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        if n == full or not open_weight:
            break
        share, full = (total - held) / open_weight, n
    return table.select("source", "source_size", F.least("most", F.col("weight") * share).alias("target"))


def _numbered(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``place``, the source's rank from 0, counted partition by partition."""
    ordered = stored(sizes.orderBy(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()), "ordered")
    # One row per partition, so this window stays small however many sources there are.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ordered.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    return ordered.withColumn("within", within).join(F.broadcast(before), "part").withColumn(
        "place", F.col("before") + F.col("within") - 1)


def source_rates(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                 seeds: int = SEEDS) -> DataFrame:
    """``source, source_size, target, rate, seed`` from rows of ``doc_id, source, size``.

    ``rate`` is how often a source is repeated. The seed of its draws is chosen from ``seeds``
    so that the words taken come nearest the target.
    """
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    targets = stored(targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                        .otherwise(1.0)), "targets")
    few = broadcast_if_small(targets.select(F.col("source").alias("of"), "rate", "target"))
    sums = sizes.join(few, F.col("source").eqNullSafe(F.col("of"))).groupBy("source").agg(
        F.first("target").alias("target"), *[F.sum(copies(F.col("doc_id"), F.lit(s)) * F.col("size")).alias(f"taken_{s}")
                                             for s in range(seeds)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")), F.lit(s).alias("seed"))
                                    for s in range(seeds)]))
    seeded = sums.select(F.col("source").alias("of"), nearest["seed"].alias("seed"))
    return stored(targets.join(seeded, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "rates")


def copies(doc_id: Column, seed: Column) -> Column:
    """``floor(rate)``, and one more if a seeded hash of the id falls below the rate's fraction."""
    draw = F.pmod(F.xxhash64(seed, doc_id), F.lit(1 << 40)) / float(1 << 40)
    return F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                              word_count(text_col).alias("size")), "sizes")


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    A source's rate is its target over its size. Each document is taken ``floor(rate)``
    times, and once more if a hash of its id, seeded per source, falls below the rate's fraction.

    Returns ``doc_id, size, source_size, target, copies, taken``, one row per input row. A
    NULL source is a source of its own, named last. Documents without words, NULL texts
    included, have size 0 and are repeated like others of their source; a source without any
    words is taken once. Rows that repeat an id draw alike. An empty table gives an empty result.
    """
    sizes = _sizes(docs, id_col, text_col, source_col)
    rates = source_rates(sizes, weights, max_repeats).withColumnRenamed("source", "of")
    return sizes.join(broadcast_if_small(rates), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "copies", copies(F.col("doc_id"), F.col("seed"))).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: each document as many times as the plan takes it, all columns as they were."""
    rates = source_rates(_sizes(docs, id_col, text_col, source_col), weights, max_repeats)
    rows = docs.select(F.struct("*").alias("doc")).join(
        broadcast_if_small(rates), F.col("doc")[source_col].cast("string").eqNullSafe(F.col("source")))
    times = copies(F.col("doc")[id_col], F.col("seed")).cast("int")
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*")
