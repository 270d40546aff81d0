"""Weeks in which a theme's share of calls shifted lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DateWindow
from ..functions import week_start
from ..operators import filters
from ..operators.themes import Lexicon
from ..sources import Tables
from . import core


def _cost(calls: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Twice the negative log-likelihood of ``hits`` of ``calls`` at one common share."""
    misses = calls - hits
    terms = [np.where(n > 0, n * np.log(np.maximum(n, 1) / calls), 0.0) for n in (hits, misses)]
    return -2.0 * (terms[0] + terms[1])


def run_starts(calls: np.ndarray, hits: np.ndarray, penalty: float, min_weeks: int) -> list[int]:
    """First weeks of the runs of least total cost plus ``penalty`` per run.

    Ties go to fewer runs, then to the earlier first break that differs.
    """
    n = len(calls)
    if n < 2 * min_weeks:
        return [0]
    all_calls, all_hits = np.r_[0, np.cumsum(calls)], np.r_[0, np.cumsum(hits)]
    best = [(np.inf, 0, n)] * n + [(0.0, 0, n)]  # cost, runs and next start of the best cut from each week on
    for start in range(n - min_weeks, -1, -1):
        ends = np.arange(start + min_weeks, n + 1)
        costs = _cost(all_calls[ends] - all_calls[start], all_hits[ends] - all_hits[start]) + penalty
        costs += np.array([best[end][0] for end in ends])
        # Costs that differ by rounding alone are ties.
        tied = [(best[end][1] + 1, int(end)) for end, c in zip(ends, costs) if c <= costs.min() + 1e-9 * max(1.0, abs(costs.min()))]
        runs, end = min(tied)
        best[start] = (float(costs.min()), runs, end)
    starts = [0]
    while best[starts[-1]][2] < n:
        starts.append(best[starts[-1]][2])
    return starts


def theme_trend_breaks(tables: Tables, window: DateWindow, penalty: float = 16.0, min_weeks: int = 4,
                       lexicon: Lexicon | None = None) -> DataFrame:
    """Runs of weeks over which each theme's share of a sub-region's calls stayed the same.

    Spark reduces the calls to two numbers per week, sub-region and theme. A series is as long as
    the window has weeks, so each is cut in one task.
    """
    lexicon = lexicon or core.lexicon_of(tables)
    names = lexicon.names
    staged = core.call_themes_staged(tables, window, lexicon, only=filters.filter_classified)
    keys = ["apac_subregion", week_start("call_date").alias("week")]
    per_call = staged.groupBy(*keys, "event_id").agg(*[F.max(F.col(n) >= 1).alias(n) for n in names])
    weeks = per_call.groupBy("apac_subregion", "week").agg(F.count("*").alias("calls"), *[F.count_if(n).alias(n) for n in names])
    series = weeks.unpivot(["apac_subregion", "week", "calls"], names, "theme", "hits")

    def cut(key: tuple, weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week", ignore_index=True)
        starts = run_starts(weeks["calls"].to_numpy(), weeks["hits"].to_numpy(), penalty, min_weeks)
        out = []
        for no, (start, end) in enumerate(zip(starts, [*starts[1:], len(weeks)]), 1):
            run = weeks.iloc[start:end]
            calls, hits = int(run["calls"].sum()), int(run["hits"].sum())
            out.append([*key, no, run["week"].iloc[0], run["week"].iloc[-1], end - start, calls, hits, hits / calls])
        return pd.DataFrame(out)

    return series.groupBy("apac_subregion", "theme").applyInPandas(
        cut, "apac_subregion string, theme string, run_no int, first_week date, last_week date, n_weeks int, "
             "n_calls long, n_hits long, share double")
