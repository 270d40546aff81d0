"""Deal, account and owner-role context of a call.

A call's context depends only on its deal and its UTC call date: the deal row gives
the account, owner, stage and product, and the owner's role is the snapshot of that
day. So the context is built once per distinct ``(opportunity_id, call_date)`` and
joined to the (much larger) call or sentence rows in a single equi-join. Keying the
join on the date as well spreads a deal that carries a large share of all calls over
as many join keys as it has call days.

All joins are inner: a missing match or NULL key removes the row, and repeated
lookup rows multiply it (bag semantics).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..config import DateWindow
from ..functions import labels, utc_date
from .partitioning import broadcast_if_small

CONTEXT_COLUMNS = (
    "opportunity_id",
    "call_date",
    "account_id",
    "owner_id",
    "user_role",
    "rep_segment",
    "rep_region",
    "rep_motion",
    "account_subregion",
    "apac_subregion",
    "segment_bucket",
    "current_stage_name",
    "primary_product_interest",
    "is_plus_acquisition",
)


def join_opportunity(calls: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Each call (or deal-day) with every row of its deal."""
    opps = opportunities.select(
        "opportunity_id", "account_id", "owner_id", "current_stage_name", "primary_product_interest"
    )
    return calls.join(opps, "opportunity_id")


def join_account(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Adds the deal's account sub-region."""
    return df.join(accounts.select("account_id", "account_subregion"), "account_id")


def owner_roles_on_day(user_snapshots: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """``(user_id, date, user_role)`` rows, the snapshot table read for the window's dates.

    Both ends of the window are read; the date filter prunes date partitions.
    """
    snaps = user_snapshots
    if window is not None:
        snaps = snaps.where(F.col("date").between(F.lit(window.start), F.lit(window.end)))
    return snaps.select("user_id", "date", "user_role")


def join_owner_snapshot(df: DataFrame, roles_by_day: DataFrame) -> DataFrame:
    """The deal owner's role on the call's day: exact date match, no fallback."""
    cond = (df["owner_id"] == roles_by_day["user_id"]) & (df["call_date"] == roles_by_day["date"])
    return df.join(roles_by_day, cond).drop("user_id", "date")


def join_role(df: DataFrame, user_roles: DataFrame, region: str | None = config.REP_REGION) -> DataFrame:
    """Adds the role's segment, region and motion as ``rep_*``; keeps roles in ``region``.

    The role lookup is a small fixed table, broadcast after a size check.
    """
    roles = user_roles.select(
        "user_role",
        F.col("segment").alias("rep_segment"),
        F.col("region").alias("rep_region"),
        F.col("motion").alias("rep_motion"),
    )
    if region is not None:
        roles = roles.where(F.col("rep_region") == F.lit(region))
    return df.join(broadcast_if_small(roles), "user_role")


def project_call_context(calls: DataFrame, ts: str = "event_start") -> DataFrame:
    """Adds ``call_date``, the UTC date of the call's start, keeping every call column.

    The date is taken from the instant, so it does not depend on the session time zone.
    Role fields get their ``rep_*`` names where the role joins (:func:`join_role`).
    """
    return calls.withColumn("call_date", utc_date(ts))


def bucket_subregion(df: DataFrame, mapping: Mapping[str, str] = config.SUBREGION_LABELS,
                     source: str = "account_subregion") -> DataFrame:
    """Adds ``apac_subregion``, the report label of the account's sub-region."""
    return df.withColumn("apac_subregion", labels.subregion_label(source, mapping))


def bucket_segment(df: DataFrame, mapping: Mapping[str, str] = config.SEGMENT_BUCKETS,
                   source: str = "rep_segment") -> DataFrame:
    """Adds ``segment_bucket``, the report bucket of the rep's segment."""
    return df.withColumn("segment_bucket", labels.segment_bucket(source, mapping))


def flag_plus_acquisition(df: DataFrame, product: str = config.PLUS_PRODUCT,
                          motion: str = config.ACQUISITION_MOTION) -> DataFrame:
    """Adds ``is_plus_acquisition``: the deal's product and the rep's motion both match (never NULL)."""
    return df.withColumn("is_plus_acquisition", labels.plus_acquisition("primary_product_interest", "rep_motion",
                                                                       product, motion))


def add_labels(df: DataFrame,
               subregions: Mapping[str, str] = config.SUBREGION_LABELS,
               segments: Mapping[str, str] = config.SEGMENT_BUCKETS) -> DataFrame:
    """Adds ``apac_subregion``, ``segment_bucket`` and ``is_plus_acquisition``."""
    return flag_plus_acquisition(bucket_segment(bucket_subregion(df, subregions), segments))


def bucket_stage(df: DataFrame, mapping: Mapping[str, str] = config.STAGE_GROUPS,
                 fallback: str = config.STAGE_FALLBACK) -> DataFrame:
    """Keeps every column and adds ``stage_group``."""
    return df.withColumn("stage_group", labels.stage_group("current_stage_name", mapping, fallback))


def stamp_window(df: DataFrame, window: DateWindow) -> DataFrame:
    """Adds the window actually used as ``window_start`` and ``window_end``."""
    return df.withColumns({"window_start": F.lit(window.start), "window_end": F.lit(window.end)})


def deal_days(eligible: DataFrame) -> DataFrame:
    """Distinct ``(opportunity_id, call_date)`` of eligible calls; NULL deals cannot join."""
    return (
        eligible.where(F.col("opportunity_id").isNotNull())
        .select("opportunity_id", "call_date")
        .distinct()
    )


def deal_day_context(deal_day_keys: DataFrame, opportunities: DataFrame, accounts: DataFrame,
                     roles_by_day: DataFrame, user_roles: DataFrame,
                     region: str | None = config.REP_REGION) -> DataFrame:
    """Context rows per ``(opportunity_id, call_date)``, one per matching combination.

    ``roles_by_day`` holds ``(user_id, date, user_role)``: the exact-day snapshots, or an
    as-of resolution of them.
    """
    df = join_opportunity(deal_day_keys, opportunities)
    df = join_account(df, accounts)
    df = join_owner_snapshot(df, roles_by_day)
    df = join_role(df, user_roles, region)
    return add_labels(df).select(*CONTEXT_COLUMNS)
