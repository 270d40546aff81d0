"""Near-duplicate documents by 64-bit SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themelens.operators.graph import connected_components
from themelens.operators.partitioning import broadcast_if_small
from themelens.session import numbered, stored

#: Fingerprints that every fingerprint's distances are computed to.
REFERENCES = tuple(xxhash.xxh64_intdigest(bytes([i]), 0) - (1 << 63) for i in range(12))
#: Fingerprints that share a bucket are compared in pairs up to this many; more are linked by neighbours.
PAIRED_BUCKET = 64


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are runs of ``shingle_words`` words, ASCII letters lower-cased, repeats
    included. A text of fewer words is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1])).tolist()
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    counts, hashes = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(stops), 1 << 16):
        part = np.array([hashes(joined[s:e], 42) for s, e in zip(starts[i:i + (1 << 16)], stops[i:i + (1 << 16)])],
                        dtype="<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(stops), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(bytes(t), shingle_words) for t in texts], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("doc_id"), fingerprints(text).alias("fingerprint"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents linked by fingerprints at most ``max_bits`` apart.

    ``component_id`` is the smallest id reachable over links, the document's own included.
    NULL, empty and blank texts have fingerprint 0 and are linked like any other. Rows that
    repeat an id keep a row each. Rows with a NULL id link others but never name a
    component, unless no linked row has an id. An empty table gives an empty result.
    """
    rows = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    nodes = stored(connected_components(fingerprint_links(prints.select("fingerprint"), max_bits)), "components")
    placed = prints.join(nodes, prints.fingerprint == nodes.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(placed.join(names, "component").select("fingerprint", "component_id"), "named-fingerprints")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` (1 or 2) apart.

    Every fingerprint carries its distances to the reference fingerprints. Cut into
    ``max_bits + 2`` spans, two such fingerprints agree on at least two spans, so only those
    that do meet in a bucket. A pair whose distances to any reference differ by more than
    ``max_bits`` is discarded; the bits of the rest are compared. Buckets too full for pairs
    are linked exactly by shared neighbours: fingerprints two bits apart have a common
    neighbour one bit from each, and at most 65 fingerprints are that near to any value.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    width = 64 // (max_bits + 2)
    spans = [((1 << width) - 1) << (i * width) for i in range(max_bits + 1)]
    spans.append(((1 << 64) - 1) ^ sum(spans))
    keys = [F.struct(F.lit(i).alias("spans"), F.col("fingerprint").bitwiseAND(_signed(x | y)).alias("bits"))
            for i, (x, y) in enumerate(combinations(spans, 2))]
    placed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("bucket")).select("fingerprint", "bucket.*")
    sizes = stored(placed.groupBy("spans", "bits").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    placed = stored(placed.join(sizes, ["spans", "bits"]), "shared-buckets")

    distances = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(r))).alias(f"to_{i}")
                 for i, r in enumerate(REFERENCES)]
    table = placed.where(F.col("n") <= PAIRED_BUCKET).select("spans", "bits", "fingerprint", *distances)
    x, y = table.alias("x"), table.alias("y")
    apart = F.greatest(*[F.abs(F.col(f"x.to_{i}") - F.col(f"y.to_{i}")) for i in range(len(REFERENCES))])
    pairs = x.join(y, (F.col("x.spans") == F.col("y.spans")) & (F.col("x.bits") == F.col("y.bits"))
                   & (F.col("x.fingerprint") < F.col("y.fingerprint")) & (apart <= max_bits)
                   & (F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits)).select(
        F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))

    crowded = placed.where(F.col("n") > PAIRED_BUCKET).select("fingerprint").distinct()
    near = crowded.select("fingerprint", F.explode(_neighbours(max_bits)).alias("near")).groupBy("near").agg(
        F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    stars = near.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a < b")
    return pairs.union(stars).distinct()


def _neighbours(max_bits: int) -> Column:
    """Values that two fingerprints share exactly if they are at most ``max_bits`` apart."""
    bits, own = [_signed(1 << i) for i in range(64)], F.col("fingerprint")
    if max_bits == 2:
        return F.array(*[F.struct(F.lit(0).alias("bit"), own.bitwiseXOR(F.lit(b)).alias("value")) for b in [0, *bits]])
    return F.array(*[F.struct(F.lit(i).alias("bit"), own.bitwiseAND(F.lit(~b)).alias("value"))
                     for i, b in enumerate(bits)])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each linked group (the smallest id), all columns as they were.

    Rows are told apart by a number of their own, so ids may be NULL or repeat. A row with a
    NULL id stays only if no linked row has an id.
    """
    rows = numbered(docs, "numbered-documents")
    own = F.col("doc")[id_col]
    texts = rows.select(F.struct(own.isNull().alias("unnamed"), own.alias("id"), "row").alias("doc_id"),
                        F.col("doc")[text_col].alias("text"))
    groups = near_duplicate_groups(texts, shingle_words=shingle_words, max_bits=max_bits)
    dropped = groups.where(F.col("doc_id.row") != F.col("component_id.row")).select("doc_id.row")
    return rows.join(broadcast_if_small(stored(dropped, "dropped")), "row", "left_anti").select("doc.*")
