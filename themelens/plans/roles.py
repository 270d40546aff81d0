"""Owner role history: intervals, transitions and point-in-time (as-of) role lookup.

The as-of lookup is an equi-join: each ``(owner, call day)`` that needs a role is
fanned out to the ``max_lag_days + 1`` days it may fall back to, joined to the
snapshots on ``(user_id, date)``, and the latest matching day wins. The fan-out is a
fixed factor, so no range join or per-user sort of the whole history is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DateWindow
from ..functions import utc_date
from ..operators import enrich, filters
from ..operators.themes import Lexicon
from ..sources import Tables
from . import core, reports


def owner_role_intervals(tables: Tables) -> DataFrame:
    """Maximal runs of consecutive days on which a user holds a role (gaps end a run)."""
    days = tables.user_snapshots.where(F.col("user_role").isNotNull()).select("user_id", "user_role", "date") \
        .distinct()
    w = Window.partitionBy("user_id", "user_role").orderBy("date")
    runs = days.withColumn("_run", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    out = runs.groupBy("user_id", "user_role", "_run").agg(F.min("date").alias("valid_from"),
                                                           F.max("date").alias("valid_to"))
    return out.select("user_id", "user_role", "valid_from", "valid_to",
                      (F.datediff("valid_to", "valid_from") + 1).cast("int").alias("n_days"))


def owner_role_transitions(tables: Tables) -> DataFrame:
    """Counts of consecutive role intervals per user whose roles differ."""
    intervals = owner_role_intervals(tables)
    w = Window.partitionBy("user_id").orderBy("valid_from", "user_role")
    steps = intervals.select("user_id", F.col("user_role").alias("to_role"),
                             F.lag("user_role").over(w).alias("from_role"))
    moves = steps.where(F.col("from_role").isNotNull() & (F.col("from_role") != F.col("to_role")))
    return moves.groupBy("from_role", "to_role").agg(F.count_distinct("user_id").alias("n_users"),
                                                     F.count(F.lit(1)).alias("n_transitions"))


def asof_roles(needed: DataFrame, user_snapshots: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """For ``(owner_id, call_date)`` rows: ``snapshot_date`` and each distinct role held that day.

    ``snapshot_date`` is the latest snapshot day in ``[call_date - max_lag_days, call_date]``
    with a non-NULL role; rows without one keep NULL ``snapshot_date`` and ``user_role``.
    """
    keys = needed.select("owner_id", "call_date").distinct()
    fanned = keys.withColumn("_day", F.explode(F.sequence(F.date_sub("call_date", max_lag_days), F.col("call_date"))))
    snaps = user_snapshots.where(F.col("user_role").isNotNull()).select(
        F.col("user_id").alias("owner_id"), F.col("date").alias("_day"), "user_role").distinct()
    hits = fanned.join(snaps.select("owner_id", "_day").distinct(), ["owner_id", "_day"])
    latest = hits.groupBy("owner_id", "call_date").agg(F.max("_day").alias("snapshot_date"))
    with_roles = latest.join(snaps.withColumnRenamed("_day", "snapshot_date"), ["owner_id", "snapshot_date"])
    return keys.join(with_roles, ["owner_id", "call_date"], "left")


def asof_owner_role_context(tables: Tables, window: DateWindow, max_lag_days: int = 7) -> DataFrame:
    """Each call's owner role as of the call day, falling back up to ``max_lag_days`` earlier."""
    calls = filters.filter_date_window(tables.calls, window.start, window.end)
    calls = calls.select("event_id", "opportunity_id", utc_date("event_start").alias("call_date")).distinct()
    keys = enrich.deal_days(calls)
    owners = keys.join(tables.opportunities.where(F.col("owner_id").isNotNull())
                       .select("opportunity_id", "owner_id").distinct(), "opportunity_id")
    snaps = tables.user_snapshots.where(F.col("date").between(F.lit(window.start - _days(max_lag_days)),
                                                              F.lit(window.end)))
    roles = asof_roles(owners, snaps, max_lag_days)
    per_key = owners.join(roles, ["owner_id", "call_date"])
    out = calls.join(per_key, ["opportunity_id", "call_date"])
    return out.select("event_id", "opportunity_id", "owner_id", "call_date", "snapshot_date", "user_role",
                      F.datediff("call_date", "snapshot_date").cast("int").alias("lag_days")).distinct()


def _days(n: int):
    import datetime as dt

    return dt.timedelta(days=n)


def asof_roles_by_day(tables: Tables, window: DateWindow, max_lag_days: int = 7) -> DataFrame:
    """``(user_id, date, user_role)`` rows giving each owner's as-of role on each needed call day."""
    scalar = filters.eligible_calls(tables.speech_calls, window, require_transcript_array=False)
    keys = enrich.deal_days(scalar.withColumn("call_date", utc_date("event_start")))
    owners = keys.join(tables.opportunities.select("opportunity_id", "owner_id"), "opportunity_id") \
        .where(F.col("owner_id").isNotNull())
    snaps = tables.user_snapshots.where(F.col("date").between(F.lit(window.start - _days(max_lag_days)),
                                                              F.lit(window.end)))
    roles = asof_roles(owners, snaps, max_lag_days).where(F.col("user_role").isNotNull())
    return roles.select(F.col("owner_id").alias("user_id"), F.col("call_date").alias("date"), "user_role")


def theme_prevalence_asof_roles(tables: Tables, window: DateWindow, max_lag_days: int = 7,
                                lexicon: Lexicon | None = None) -> DataFrame:
    """The flagship report with owner roles taken as of the latest snapshot within ``max_lag_days``."""
    roles = asof_roles_by_day(tables, window, max_lag_days)
    return reports.theme_prevalence_report(tables, window, lexicon, roles_by_day=roles)


__all__ = [
    "asof_owner_role_context",
    "asof_roles",
    "asof_roles_by_day",
    "core",
    "owner_role_intervals",
    "owner_role_transitions",
    "theme_prevalence_asof_roles",
]
