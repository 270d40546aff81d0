"""Keeping the latest delivery of each call.

Call rows can arrive more than once: exact repeats, and early deliveries that a
later load supersedes. The current row of a call is the one with the greatest
``loaded_at``; rows equal in ``event_id`` and ``loaded_at`` are copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .partitioning import BROADCAST_MAX_KEYS, broadcast_if_small


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (any one among copies)."""
    w = Window.partitionBy(*keys).orderBy(order.desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_load_per_call(calls: DataFrame) -> DataFrame:
    """``(event_id, loaded_at)`` of each call's latest delivery (a narrow, pre-aggregated shuffle)."""
    return calls.groupBy("event_id").agg(F.max("loaded_at").alias("loaded_at"))


def keep_latest_rows(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """Rows derived from call rows, restricted to each call's latest delivery, copies once.

    ``rows`` carries ``event_id`` and ``loaded_at`` of the call row it came from and may
    already be much narrower than the calls (per-row counts instead of transcripts),
    so only narrow rows are shuffled.
    """
    latest = latest_load_per_call(calls)
    current = rows.join(latest, ["event_id", "loaded_at"], "left_semi")
    return current.dropDuplicates(["event_id", "loaded_at"])


def _once_per(calls: DataFrame, keys: Sequence[str], repeated: DataFrame | None = None) -> DataFrame:
    """The latest of the rows that share ``keys``, all columns as they were.

    Repeated keys are found from narrow columns. Only their rows, a small part of the
    table, are shuffled with the transcripts in them. The latest of them are stored, so
    each use of the result reads the table once.
    """
    if repeated is None:
        repeated = calls.groupBy(*keys).count().where("count > 1")
    repeated = stored(repeated.select(*keys), "repeated-calls")
    if repeated.isEmpty():
        return calls
    few = broadcast_if_small(repeated, BROADCAST_MAX_KEYS)
    single = calls.join(few, list(keys), "left_anti").select(*calls.columns)
    latest = latest_per_key(calls.join(few, list(keys), "left_semi"), keys, F.col("loaded_at")).select(*calls.columns)
    return single.unionByName(stored(latest, "latest-of-repeated"))


def current_calls(calls: DataFrame) -> DataFrame:
    """The latest delivery of every call, copies once."""
    return _once_per(calls, ["event_id"])


def distinct_deliveries(calls: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Every delivery of every call, copies once; ``repeated``: the keys of those with copies, if they are known."""
    return _once_per(calls, ["event_id", "loaded_at"], repeated)
