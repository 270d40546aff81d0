"""Broadcasts of a checked or fixed size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables at or under this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 100_000
# Keys of a few numbers or dates take far less room than lookup rows.
BROADCAST_MAX_KEYS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows, otherwise leave the join to shuffle.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap when the table is
    unexpectedly large; in that case Spark plans a shuffle join as for any other table.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def keep_matches(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns occur in ``keys``, each as often as before."""
    return df.join(broadcast_if_small(keys.select(*on), BROADCAST_MAX_KEYS), list(on), "left_semi")


def dealt_out(df: DataFrame, key: str) -> DataFrame:
    """``df`` spread by ``key`` over as many tasks as shuffles use, for work that takes far longer than the shuffle.

    The number is fixed, since adaptive execution would merge tasks by their bytes, not by their work.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
