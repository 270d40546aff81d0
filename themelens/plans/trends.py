"""Theme shares cut other ways: by week, sentiment, product, pairs, outcome gaps, windows, days.

All of them start from the staged per-call theme counts and aggregate wide (one
pass, one distinct count per group) before turning the small result into rows.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DateWindow
from ..functions import rows_at_least, timestamp_literal, week_start
from ..operators import aggregates, dedup, enrich, filters
from ..operators.themes import Lexicon, call_themes
from ..session import stored
from ..sources import Tables
from . import core, reports


def _classified(tables: Tables, window: DateWindow, lexicon: Lexicon) -> DataFrame:
    return core.call_themes_staged(tables, window, lexicon, only=filters.filter_classified)


def theme_weekly_trend(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Weekly share of calls raising each theme per classified sub-region."""
    lexicon = lexicon or core.lexicon_of(tables)
    staged = _classified(tables, window, lexicon)
    staged = staged.withColumn("week_start", week_start("call_date"))
    return aggregates.long_theme_shares(staged, ["week_start", "apac_subregion"], lexicon.names)


def theme_prevalence_by_sentiment(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Closed-deal theme shares by recorded call sentiment and outcome."""
    lexicon = lexicon or core.lexicon_of(tables)
    staged = core.reported_call_themes(tables, window, lexicon)
    return aggregates.long_theme_shares(staged, ["call_sentiment", "stage_group"], lexicon.names)


def theme_prevalence_by_product(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Closed-deal theme shares by the deal's primary product interest and outcome."""
    lexicon = lexicon or core.lexicon_of(tables)
    staged = core.reported_call_themes(tables, window, lexicon)
    return aggregates.long_theme_shares(staged, ["primary_product_interest", "stage_group"], lexicon.names)


def theme_cooccurrence(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Per sub-region and theme pair: calls raising both, and their Jaccard overlap.

    Pairs come from the lexicon (fixed size), not from the data: each call contributes
    one row of flags and the pair counts are plain aggregate columns.
    """
    lexicon = lexicon or core.lexicon_of(tables)
    names = lexicon.names
    staged = _classified(tables, window, lexicon)
    per_call = staged.groupBy("apac_subregion", "event_id").agg(
        *[(F.sum(t) >= 1).alias(t) for t in names])
    pairs = list(combinations(range(len(names)), 2))
    agg = per_call.groupBy("apac_subregion").agg(
        F.count(F.lit(1)).alias("total_calls"),
        *[F.count_if(F.col(names[i])).alias(f"_r{i}") for i in range(len(names))],
        *[F.count_if(F.col(names[a]) & F.col(names[b])).alias(f"_b{a}_{b}") for a, b in pairs],
    )
    rows = F.array(*[
        F.struct(F.lit(names[a]).alias("theme_a"), F.lit(names[b]).alias("theme_b"),
                 F.col(f"_b{a}_{b}").alias("both_calls"),
                 (F.col(f"_r{a}") + F.col(f"_r{b}") - F.col(f"_b{a}_{b}")).alias("either_calls"))
        for a, b in pairs
    ])
    long = agg.select("apac_subregion", "total_calls", F.inline(rows)).where(F.col("both_calls") > 0)
    return long.select("apac_subregion", "theme_a", "theme_b", "both_calls", "total_calls",
                       (F.col("both_calls") / F.col("either_calls")).alias("jaccard"))


def theme_win_loss_gap(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Per sub-region and theme: won share minus lost share (unrounded)."""
    lexicon = lexicon or core.lexicon_of(tables)
    staged = core.reported_call_themes(tables, window, lexicon)
    long = aggregates.long_theme_shares(staged, ["apac_subregion", "stage_group"], lexicon.names, digits=None)
    won = F.col("stage_group") == F.lit("Closed Won")
    lost = F.col("stage_group") == F.lit("Closed Lost")
    out = long.groupBy("apac_subregion", "theme").agg(
        F.coalesce(F.max(F.when(won, F.col("total_calls"))), F.lit(0)).alias("won_calls"),
        F.coalesce(F.max(F.when(lost, F.col("total_calls"))), F.lit(0)).alias("lost_calls"),
        F.max(F.when(won, F.col("share"))).alias("won_share"),
        F.max(F.when(lost, F.col("share"))).alias("lost_share"),
    )
    return out.withColumn("gap", F.col("won_share") - F.col("lost_share"))


def theme_window_shift(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Per sub-region and theme: closed-deal share in the window and in the equally long one before."""
    lexicon = lexicon or core.lexicon_of(tables)
    both = DateWindow(window.previous().start, window.end)
    staged = core.reported_call_themes(tables, both, lexicon)
    staged = staged.withColumn("_current", F.col("call_date") >= F.lit(window.start))
    long = aggregates.long_theme_shares(staged, ["apac_subregion", "_current"], lexicon.names, digits=None)
    cur = F.col("_current")
    out = long.groupBy("apac_subregion", "theme").agg(
        F.coalesce(F.max(F.when(~cur, F.col("total_calls"))), F.lit(0)).alias("previous_calls"),
        F.coalesce(F.max(F.when(cur, F.col("total_calls"))), F.lit(0)).alias("current_calls"),
        F.max(F.when(~cur, F.col("share"))).alias("previous_share"),
        F.max(F.when(cur, F.col("share"))).alias("current_share"),
    )
    return out.withColumn("delta", F.col("current_share") - F.col("previous_share"))


HIT_BUCKETS = (("0", 0, 0), ("1", 1, 1), ("2", 2, 2), ("3-4", 3, 4), ("5-9", 5, 9), ("10+", 10, None))


def _in_bucket(col: Column, lo: int, hi: int | None) -> Column:
    return (col >= lo) if hi is None else col.between(lo, hi)


def theme_hit_histogram(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Per theme and hit bucket: how many per-call rows fall in it (all buckets, zeros included)."""
    lexicon = lexicon or core.lexicon_of(tables)
    counts = core.call_theme_counts(tables, window, lexicon)
    cells = [(t, b, lo, hi) for t in lexicon.names for b, lo, hi in HIT_BUCKETS]
    agg = counts.agg(*[F.count_if(_in_bucket(F.col(t), lo, hi)).alias(f"_{i}") for i, (t, _, lo, hi) in
                       enumerate(cells)])
    rows = F.array(*[F.struct(F.lit(t).alias("theme"), F.lit(b).alias("bucket"), F.col(f"_{i}").alias("n_rows"))
                     for i, (t, b, _, _) in enumerate(cells)])
    return agg.select(F.inline(rows))


def theme_rolling_28d_share(tables: Tables, window: DateWindow, days: int = 28,
                            lexicon: Lexicon | None = None) -> DataFrame:
    """Daily trailing ``days``-day share of calls raising each theme per classified sub-region.

    Rows are summed per call day first. Only these sums and the bare call ids are copied to
    the ``days`` report days whose trailing range holds them, for an exact distinct count.
    """
    lexicon = lexicon or core.lexicon_of(tables)
    names, keys = lexicon.names, ["day", "apac_subregion"]
    staged = stored(_classified(tables, window.widen_back(days - 1), lexicon).select(
        "call_date", "apac_subregion", "event_id", *names), "classified-themes")

    def on_report_days(rows: DataFrame) -> DataFrame:
        until = F.date_add(F.col("call_date"), days - 1)
        copies = rows.withColumn("day", F.explode(F.sequence(F.col("call_date"), until))).drop("call_date")
        return copies.where((F.col("day") >= F.lit(window.start)) & (F.col("day") < F.lit(window.end)))

    per_day = staged.groupBy("call_date", "apac_subregion").agg(*[rows_at_least(n, 1).alias(n) for n in names])
    raising = on_report_days(per_day).groupBy(*keys).agg(*[F.sum(n).alias(n) for n in names])
    calls = on_report_days(staged.select("call_date", "apac_subregion", "event_id").distinct()).groupBy(*keys).agg(
        F.count_distinct("event_id").alias("total_calls"))
    long = aggregates.shares_of_counts(calls.join(raising, keys), keys, names)
    return long.select("day", "apac_subregion", "theme", "total_calls", "share")


def first_theme_mention_per_deal(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Per deal and theme: the first call raising it and how many calls have raised it."""
    lexicon = lexicon or core.lexicon_of(tables)
    counts = core.call_theme_counts(tables, window, lexicon)
    latest = dedup.latest_per_key(tables.calls.select("event_id", "loaded_at", "opportunity_id"),
                                  ["event_id"], F.col("loaded_at")).select("event_id", "opportunity_id")
    rows = counts.join(latest, "event_id")
    long = rows.select("opportunity_id", "event_id", "call_date",
                       F.inline(F.array(*[F.struct(F.lit(t).alias("theme"), F.col(t).alias("hits"))
                                          for t in lexicon.names])))
    raised = long.where(F.col("hits") >= 1)
    out = raised.groupBy("opportunity_id", "theme").agg(
        F.min(F.struct("call_date", "event_id")).alias("_first"), F.count_distinct("event_id").alias("n_calls"))
    return out.select("opportunity_id", "theme", F.col("_first.call_date").alias("first_call_date"),
                      F.col("_first.event_id").alias("first_event_id"), "n_calls")


def late_row_report_drift(tables: Tables, window: DateWindow, cutoff_a: dt.datetime, cutoff_b: dt.datetime,
                          lexicon: Lexicon | None = None) -> DataFrame:
    """How each flagship share moves once call rows loaded between two cutoffs are included.

    The transcripts are tested once, for all rows loaded by the later cutoff; each row's
    counts then enter the report of every cutoff that it was loaded by.
    """
    lexicon = lexicon or core.lexicon_of(tables)
    columns = [name for name, _, _ in lexicon.report_columns()]
    keys = list(reports.REPORT_KEYS)
    last = F.col("loaded_at") <= F.greatest(timestamp_literal(cutoff_a), timestamp_literal(cutoff_b))
    cut = tables.with_calls(tables.calls.where(last), tables.speech_calls.where(last))
    rows = stored(core.call_theme_rows(cut, window, lexicon, extra_call_columns=["loaded_at"],
                                       only=core.restrict_to_reported), "theme-rows")

    def at(cutoff: dt.datetime, tag: str) -> DataFrame:
        loaded = rows.where(F.col("loaded_at") <= timestamp_literal(cutoff))
        staged = enrich.bucket_stage(call_themes(loaded, lexicon))
        report = reports.prevalence_from_staged(staged, lexicon, window)
        long = report.unpivot([*keys, "total_calls"], columns, "column_name", "share")
        return long.select(*keys, "column_name", F.col("total_calls").alias(f"calls_{tag}"),
                           F.col("share").alias(f"share_{tag}"))

    joined = at(cutoff_a, "a").join(at(cutoff_b, "b"), [*keys, "column_name"], "full_outer")
    return joined.select(
        *keys, "column_name",
        F.coalesce(F.col("calls_a"), F.lit(0)).alias("calls_a"), F.coalesce(F.col("calls_b"), F.lit(0)).alias("calls_b"),
        "share_a", "share_b", (F.col("share_b") - F.col("share_a")).alias("delta"),
    )
