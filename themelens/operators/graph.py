"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themelens.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every linked node; a component is named by its smallest node.

    Each round points a node's larger neighbours, then its smaller ones, at the smallest
    of them, so long chains fold in a logarithmic number of rounds. The loop ends when a
    round changes no link, never earlier. Links with a NULL end, and of a node to itself,
    add nothing.
    """
    links = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct(),
                   "links")
    before = _state(links)
    while True:
        both = links.union(links.select("v", "u"))
        lowest = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "lowest")
        links = stored(both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .distinct(), "links")
        lowest = stored(links.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        links = stored(links.join(lowest, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .union(lowest).distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of the links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
