"""Share aggregates over per-call theme counts.

A share is the number of per-call rows in a group whose theme count reaches a
threshold, divided by the number of distinct calls in the group. The numerator
counts rows while the denominator counts calls, so a call with several context rows
(an owner holding two roles that day) can push a share above 1; the reports keep
that behaviour. All shares of a report come from one aggregation with a single
distinct count, which Spark plans as a two-level aggregate with no ``Expand``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import rows_at_least, safe_ratio
from ..functions.metrics import round_half_up_sql


def distinct_calls(approx_rsd: float | None = None, col: str = "event_id") -> Column:
    """Exact distinct count, or a HyperLogLog++ estimate with relative error ``approx_rsd``."""
    if approx_rsd is None:
        return F.count_distinct(col)
    return F.approx_count_distinct(col, approx_rsd)


def count_distinct_calls(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """``total_calls``: distinct ``event_id`` per group."""
    return df.groupBy(*by).agg(F.count_distinct("event_id").alias("total_calls"))


def share_report(df: DataFrame, by: Sequence[str], shares: Sequence[tuple[str, str, int]],
                 digits: int | None = config.SHARE_DIGITS, approx_rsd: float | None = None) -> DataFrame:
    """One row per group: ``by``, ``total_calls`` and one share per ``(name, count column, min hits)``.

    ``digits=None`` leaves shares unrounded. Groups without rows give no row.
    """
    numerators = [rows_at_least(count_col, min_hits).alias(f"_n{i}") for i, (_, count_col, min_hits) in
                  enumerate(shares)]
    agg = df.groupBy(*by).agg(distinct_calls(approx_rsd).cast("long").alias("total_calls"), *numerators)

    def ratio(i: int) -> Column:
        if digits is None:
            return safe_ratio(F.col(f"_n{i}"), F.col("total_calls"))
        return round_half_up_sql(f"_n{i}", "total_calls", digits)

    return agg.select(*by, "total_calls", *[ratio(i).alias(name) for i, (name, _, _) in enumerate(shares)])


def theme_prevalence(df: DataFrame, by: Sequence[str], themes: Sequence[tuple[str, str]],
                     digits: int | None = config.SHARE_DIGITS) -> DataFrame:
    """Shares at one or more hits for ``(share column, count column)`` pairs."""
    return share_report(df, by, [(name, col, 1) for name, col in themes], digits)


def theme_intensity(df: DataFrame, by: Sequence[str], themes: Sequence[tuple[str, str]],
                    min_hits: int = config.INTENSE_HITS, digits: int | None = config.SHARE_DIGITS) -> DataFrame:
    """Shares at ``min_hits`` or more hits."""
    return share_report(df, by, [(name, col, min_hits) for name, col in themes], digits)


def long_theme_shares(df: DataFrame, by: Sequence[str], theme_names: Sequence[str], min_hits: int = 1,
                      digits: int | None = config.SHARE_DIGITS, raising_col: str | None = None) -> DataFrame:
    """Shares in long form: one row per group and theme, ``total_calls`` and ``share``.

    Aggregates wide (one pass, one distinct count) and unpivots the small result.
    ``raising_col`` also keeps the numerator under that name.
    """
    wide = df.groupBy(*by).agg(
        F.count_distinct("event_id").alias("total_calls"),
        *[rows_at_least(t, min_hits).alias(t) for t in theme_names],
    )
    return shares_of_counts(wide, by, theme_names, digits, raising_col)


def shares_of_counts(wide: DataFrame, by: Sequence[str], theme_names: Sequence[str],
                     digits: int | None = config.SHARE_DIGITS, raising_col: str | None = None) -> DataFrame:
    """Long shares from ``by``, ``total_calls`` and one column of raising rows per theme."""
    long = wide.unpivot([*by, "total_calls"], list(theme_names), "theme", "_raising")
    share = round_half_up_sql("_raising", "total_calls", digits) if digits is not None else \
        safe_ratio(F.col("_raising"), F.col("total_calls"))
    cols = [*by, "theme", "total_calls"]
    if raising_col:
        cols.append(F.col("_raising").alias(raising_col))
    return long.select(*cols, share.alias("share"))
