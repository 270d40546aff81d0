"""The theme reports: flagship prevalence, rolling window, pipeline stages, Plus breakout, quotes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..config import DateWindow
from ..operators import aggregates, enrich, ordering
from ..operators.themes import Lexicon
from ..sources import Tables
from . import core

REPORT_KEYS = ("apac_subregion", "stage_group", "segment_bucket")


def prevalence_from_staged(staged: DataFrame, lexicon: Lexicon, window: DateWindow,
                           approx_rsd: float | None = None,
                           keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """The flagship shares from staged per-call counts (closed deals, classified sub-regions)."""
    reported = core.restrict_to_reported(staged, config.CLOSED_STAGES)
    shares = lexicon.report_columns()
    report = aggregates.share_report(reported, keys, shares, approx_rsd=approx_rsd)
    report = enrich.stamp_window(report, window)
    return report.select(*keys, "total_calls", "window_start", "window_end", *[s[0] for s in shares])


def theme_prevalence_report(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None,
                            roles_by_day: DataFrame | None = None,
                            approx_rsd: float | None = None) -> DataFrame:
    """Share of closed-deal calls raising each theme, by sub-region, outcome and segment bucket.

    One row per group with calls (at most 4 × 2 × 4), ordered ANZ, Japan, Greater China
    Region, Rest of Asia, then outcome and segment. ``approx_rsd`` swaps the exact
    distinct call count for a HyperLogLog++ estimate.
    """
    lexicon = lexicon or core.lexicon_of(tables)
    staged = core.reported_call_themes(tables, window, lexicon, roles_by_day=roles_by_day)
    return ordering.sort_by_subregion_rank(prevalence_from_staged(staged, lexicon, window, approx_rsd))


def rolling_theme_prevalence(tables: Tables, as_of: dt.date | None = None, days: int = config.ROLLING_DAYS,
                             lexicon: Lexicon | None = None) -> DataFrame:
    """The flagship report over the ``days`` days before ``as_of`` (default today, UTC), ``as_of`` excluded."""
    return theme_prevalence_report(tables, DateWindow.rolling(as_of, days), lexicon)


def open_and_closed_stage_report(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None,
                                 themes: Sequence[tuple[str, str]] = config.PIPELINE_THEMES,
                                 staged: DataFrame | None = None) -> DataFrame:
    """Shares of five objection themes by sub-region across open and closed stage groups.

    ``staged``: the window's staged per-call counts, if they are stored already.
    """
    if staged is None:
        staged = core.reported_call_themes(tables, window, lexicon or core.lexicon_of(tables), config.STAGE_ORDER)
    reported = core.restrict_to_reported(staged, config.STAGE_ORDER)
    report = aggregates.theme_prevalence(reported, ["apac_subregion", "stage_group"], themes)
    return ordering.sort_by_stage_rank(report)


def plus_acquisition_report(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None,
                            themes: Sequence[tuple[str, str]] = config.PLUS_ACQUISITION_THEMES,
                            staged: DataFrame | None = None) -> DataFrame:
    """Closed-deal shares split by whether the deal is a Plus product acquisition; ``staged`` as above."""
    if staged is None:
        staged = core.reported_call_themes(tables, window, lexicon or core.lexicon_of(tables))
    reported = core.restrict_to_reported(staged, config.CLOSED_STAGES)
    keys = ["apac_subregion", "stage_group", "is_plus_acquisition"]
    return ordering.sort_by_keys(aggregates.theme_prevalence(reported, keys, themes), keys)


QUOTE_COLUMNS = ("call_date", "apac_subregion", "current_stage_name", "speaker_text")


def theme_quotes(tables: Tables, window: DateWindow, pattern: str = config.QUOTE_PATTERN,
                 k: int = config.QUOTE_LIMIT, spoken: core.SpokenCalls | None = None) -> DataFrame:
    """The ``k`` most recent verbatim prospect quotes matching ``pattern``, any sub-region or stage.

    ``spoken``: the window's calls, if they are made ready already.
    """
    sentences = core.prospect_sentences(tables, window, spoken=spoken)
    candidates = core.matching_sentences(sentences, pattern).select(*QUOTE_COLUMNS)
    return ordering.top_k_recent(candidates, k)


def quote_search(tables: Tables, window: DateWindow, pattern: str) -> DataFrame:
    """Every prospect quote matching ``pattern``, with its call context; no limit."""
    sentences = core.prospect_sentences(tables, window)
    return core.matching_sentences(sentences, pattern).select(
        "event_id", "call_date", "apac_subregion", "current_stage_name", "rep_segment", "speaker_text"
    )


def approx_theme_prevalence(tables: Tables, window: DateWindow, rsd: float = 0.02,
                            lexicon: Lexicon | None = None) -> DataFrame:
    """The flagship report with an approximate distinct call count (relative error ``rsd``)."""
    return theme_prevalence_report(tables, window, lexicon, approx_rsd=rsd)


def theme_prevalence_all_regions(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Flagship shares for every rep region, in long form (one row per group and theme)."""
    lexicon = lexicon or core.lexicon_of(tables)
    keys = (*themes_keys_all_regions(),)
    reported = core.reported_call_themes(tables, window, lexicon, region=None, keys=keys)
    by = ["rep_region", "apac_subregion", "stage_group", "segment_bucket"]
    return aggregates.long_theme_shares(reported, by, lexicon.names).select(
        *by, "theme", "total_calls", "share"
    )


def themes_keys_all_regions() -> tuple[str, ...]:
    """The call keys plus the rep region, so regions stay apart when rows are summed."""
    from ..operators.themes import CALL_KEYS

    return (*CALL_KEYS, "rep_region")


def monthly_theme_prevalence(tables: Tables, first_month: dt.date, last_month: dt.date,
                             lexicon: Lexicon | None = None) -> DataFrame:
    """The flagship report for every calendar month from ``first_month`` to ``last_month``.

    One pass over the whole range: the per-call counts already carry ``call_date``, so
    the month is one more grouping key instead of one job per month.
    """
    lexicon = lexicon or core.lexicon_of(tables)
    start = first_month.replace(day=1)
    last = last_month.replace(day=1)
    end = dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    window = DateWindow(start, end)
    reported = core.reported_call_themes(tables, window, lexicon)
    reported = reported.withColumn("month", F.trunc("call_date", "month"))
    shares = lexicon.report_columns()
    keys = ["month", *REPORT_KEYS]
    report = aggregates.share_report(reported, keys, shares)
    report = report.withColumns(
        {"window_start": F.col("month"), "window_end": F.add_months(F.col("month"), 1)}
    )
    report = report.select(*keys, "total_calls", "window_start", "window_end", *[s[0] for s in shares])
    from ..functions import rank_of

    return report.orderBy("month", rank_of("apac_subregion", config.SUBREGION_ORDER), "stage_group",
                          "segment_bucket")
