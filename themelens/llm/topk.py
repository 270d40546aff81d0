"""Exact top-k inner-product search with a three-phase uniform threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from themelens.session import stored

#: Each vector is cut into so many runs of components; a run's partial products form one score list.
LISTS = 4
BLOCK_ROWS = 2048
QUERY_ROWS = 1024
#: Vectors are put beside others that are near the same one of so many sampled vectors.
PIVOTS = 256
#: So many blocks of candidates, the likeliest ones, give a block of queries its cutoffs.
FIRST_BLOCKS = 8
#: Candidate blocks are dealt to so many shares, each of which meets every block of queries.
SHARES = 64
_BLOCK = "ids binary, limits binary, width int, vectors binary, centre array<double>, radius double"
_FOUND = "query_id long, vec_id long, score long"


def _padded(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """One row per vector, short ones filled with 0."""
    out = np.zeros((len(vectors), max(width, max(map(len, vectors), default=0))))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _side_by_side(df: DataFrame, pivots: list[list[float]]) -> DataFrame:
    """``df`` with vectors near the same pivot next to each other, in partitions of even size."""
    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        values = _padded(vectors, max(map(len, pivots), default=0))
        points = _padded(pd.Series(pivots, dtype=object), values.shape[1])
        return pd.Series(np.argmax(values @ points.T - (points ** 2).sum(axis=1) / 2, axis=1))

    return df.withColumn("cell", nearest("vector")).hint("rebalance", "cell").sortWithinPartitions("cell", "vec_id")


def vector_blocks(df: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` vectors of ``vec_id, vector, limit`` a row: as bytes, with the ball around them. Numbered by ``block``."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), rows):
                part = batch.iloc[i:i + rows]
                values = _padded(part["vector"])
                centre = values.mean(axis=0)
                yield pd.DataFrame({
                    "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                    "limits": [part["limit"].to_numpy(np.float64).tobytes()],
                    "width": [values.shape[1]], "vectors": [values.tobytes()],
                    "centre": [centre], "radius": [np.linalg.norm(values - centre, axis=1).max()]})

    packed = df.select("vec_id", "vector", "limit").mapInPandas(pack, _BLOCK)
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def _opened(ids: bytes, width: int, vectors: bytes, to: int) -> tuple[np.ndarray, np.ndarray]:
    ids_ = np.frombuffer(ids, np.int64)
    values = np.zeros((len(ids_), to))
    values[:, :width] = np.frombuffer(vectors).reshape(len(ids_), width)
    return ids_, values


def _dealt(query_blocks: DataFrame) -> DataFrame:
    """A copy of every query block for every share."""
    return query_blocks.select(
        *[F.col(c).alias(f"q_{c}") for c in ("ids", "limits", "width", "vectors")], F.col("block").alias("group"),
        F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))


def _share(block: str) -> Column:
    return F.pmod(F.xxhash64(block), F.lit(SHARES)).cast("int")


def block_pairs(query_blocks: DataFrame, blocks: DataFrame) -> DataFrame:
    """How near each query block (``group``) is to each block of candidates, from the balls around these alone.

    ``near`` is the mean inner product of the queries with the ball's centre. ``needed`` says whether
    the ball can hold a vector that reaches the limit of any query.
    """
    centres = vector_blocks(blocks.select(F.col("block").alias("vec_id"), F.col("centre").alias("vector"),
                                          F.col("radius").alias("limit")), BLOCK_ROWS)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                width = max(row.width, row.q_width)
                _, q = _opened(row.q_ids, row.q_width, row.q_vectors, width)
                ids, c = _opened(row.ids, row.width, row.vectors, width)
                scores, sizes = q @ c.T, np.linalg.norm(q, axis=1)[:, None]
                radius = np.frombuffer(row.limits)
                # The last term outweighs what rounding can take from the bound.
                most = scores + sizes * radius + 1e-9 * sizes * (np.linalg.norm(c, axis=1) + radius)
                needed = (most >= np.frombuffer(row.q_limits)[:, None]).any(axis=0)
                yield pd.DataFrame({"group": row.group, "block": ids, "near": scores.mean(axis=0), "needed": needed})

    # Both sides grow with the data, whatever their files' sizes suggest: never broadcast them.
    met = centres.withColumn("share", _share("block")).drop("block").join(_dealt(query_blocks).hint("merge"), "share")
    return met.mapInPandas(compare, "group long, block long, near double, needed boolean")


def _local_scores(row, lists: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Query ids, candidate ids, one queries x candidates score list per run, and each query's own row."""
    width = max(row.width, row.q_width)
    q_ids, q = _opened(row.q_ids, row.q_width, row.q_vectors, width)
    ids, x = _opened(row.ids, row.width, row.vectors, width)
    runs = np.array_split(np.arange(width), max(1, min(lists, width)))
    return q_ids, ids, [q[:, r] @ x[:, r].T for r in runs], q_ids[:, None] == ids[None, :]


def _best(q_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best entries of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, q_ids))
    q = q_ids[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    order = order[rank < k]
    return pd.DataFrame({"query_id": q_ids[order], "vec_id": ids[order],
                         "score": np.clip(scores[order], -2.0 ** 62, 2.0 ** 62).astype(np.int64)})


def top_k_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                         vector_col: str = "embedding", scale: float = 256.0, lists: int = LISTS) -> DataFrame:
    """The ``k`` highest integer inner products of every query vector with all other vectors.

    Components become ``floor(scale * x)``. A score is the sum of ``lists`` local scores, one
    per run of components.

    1. The blocks of candidates nearest to a query give their ``k`` best entries of each local list,
       with their full scores. The k-th best full score found for a query is its safe cutoff.
    2. A candidate at or above the cutoff has a local score of at least cutoff / lists in some
       list, so entries below that in every list are left out.
    3. The remaining candidates' scores are resolved exactly, and the best ``k`` returned.

    Queries and candidates meet block by block, so a query's scores never gather in one task
    beyond ``k`` per block. Blocks hold vectors near each other, and those whose ball can't reach a
    cutoff are never opened.

    Returns ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``, and fewer than
    ``k`` rows if there are fewer candidates. Vectors that are NULL or hold NULL or non-finite
    components take no part; missing trailing components count as 0. A row with the query's own
    id is not a candidate; other repeated rows are candidates each. Rows without an id take no
    part. Scores are exact up to 2**53. An empty table gives an empty result.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(F.col(vector_col), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
        whole = F.transform(F.col(vector_col).cast("array<double>"), lambda v: F.floor(v * scale).cast("double"))
        return df.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
            F.col(id_col).cast("long").alias("vec_id"), whole.alias("vector"))

    candidates = usable(vectors)
    pivots = [r.vector for r in candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()]
    asked = stored(_side_by_side(usable(queries).dropDuplicates(["vec_id"]), pivots), "queries")
    blocks = vector_blocks(_side_by_side(candidates, pivots).withColumn("limit", F.lit(0.0)), BLOCK_ROWS)

    def meetings(pairs: DataFrame, query_blocks: DataFrame) -> DataFrame:
        opened = pairs.select("group", "block").join(blocks.drop("centre", "radius").hint("merge"), "block")
        return opened.withColumn("share", _share("block")).join(_dealt(query_blocks).hint("merge"), ["group", "share"])

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                q_ids, ids, local, own = _local_scores(row, lists)
                seen = np.zeros(own.shape, bool)
                for scores in local:
                    n = min(k, len(ids))
                    top = np.argpartition(np.where(own, np.inf, -scores), n - 1, axis=1)[:, :n]
                    np.put_along_axis(seen, top, True, axis=1)
                i, j = np.nonzero(seen & ~own)
                yield _best(q_ids[i], ids[j], sum(scores[i, j] for scores in local), k)

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                q_ids, ids, local, own = _local_scores(row, lists)
                cutoffs = np.frombuffer(row.q_limits)[:, None]
                enough = np.zeros(own.shape, bool)
                for scores in local:
                    enough |= scores * len(local) >= cutoffs
                i, j = np.nonzero(enough & ~own)
                yield _best(q_ids[i], ids[j], sum(scores[i, j] for scores in local), k)

    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    nearest = Window.partitionBy("group").orderBy(F.col("near").desc(), "block")
    open_ended = vector_blocks(asked.withColumn("limit", F.lit(float("-inf"))), QUERY_ROWS)
    likeliest = block_pairs(open_ended, blocks).withColumn("place", F.row_number().over(nearest)).where(
        F.col("place") <= FIRST_BLOCKS)
    first = meetings(likeliest, open_ended).mapInPandas(gather, _FOUND)
    cutoffs = first.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k).select(
        "query_id", F.col("score").cast("double").alias("limit"))
    # A query without a k-th entry so far has no cutoff, and meets all candidates.
    bounded = asked.join(cutoffs, asked["vec_id"] == cutoffs["query_id"], "left").fillna(float("-inf"), ["limit"])
    bounded = vector_blocks(bounded.hint("rebalance", "cell").sortWithinPartitions("cell", "vec_id"), QUERY_ROWS)
    found = meetings(block_pairs(bounded, blocks).where("needed"), bounded).mapInPandas(collect, _FOUND)
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
