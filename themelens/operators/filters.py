"""Row filters of the theme jobs.

Each filter is a plain ``where`` on columns Spark can push to the Parquet scan where
that is possible: date windows compare the raw timestamp, flags and durations are
simple comparisons. A predicate that evaluates to NULL drops the row, as in SQL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..config import DateWindow
from ..functions import in_utc_day_range, matches_lowered


def filter_date_window(calls: DataFrame, start: dt.date, end: dt.date, ts: str = "event_start") -> DataFrame:
    """Calls whose UTC date is in ``[start, end)``."""
    return calls.where(in_utc_day_range(ts, start, end))


def filter_rolling_window(calls: DataFrame, as_of: dt.date | None = None, days: int = config.ROLLING_DAYS,
                          ts: str = "event_start") -> DataFrame:
    """Calls dated in the ``days`` days before ``as_of`` (default: today, UTC), ``as_of`` excluded."""
    window = DateWindow.rolling(as_of, days)
    return filter_date_window(calls, window.start, window.end, ts)


def filter_transcribed(calls: DataFrame) -> DataFrame:
    """Calls flagged as transcribed that also carry a non-empty transcript array."""
    return calls.where(F.col("has_transcript")).where(F.size("transcript_details") > 0)


def filter_transcript_flag(calls: DataFrame) -> DataFrame:
    """Calls flagged as transcribed (the scalar half of :func:`filter_transcribed`)."""
    return calls.where(F.col("has_transcript"))


def filter_min_duration(calls: DataFrame, minutes: float = config.MIN_DURATION_MINUTES) -> DataFrame:
    """Calls lasting at least ``minutes``."""
    return calls.where(F.col("call_duration_minutes") >= F.lit(minutes))


def filter_min_length(sentences: DataFrame, chars: int = config.MIN_SENTENCE_CHARS,
                      text: str = "speaker_text") -> DataFrame:
    """Sentences of at least ``chars`` code points, untrimmed."""
    return sentences.where(F.length(text) >= F.lit(chars))


def filter_rep_region(df: DataFrame, region: str | None = config.REP_REGION, col: str = "rep_region") -> DataFrame:
    """Rows whose rep role is in ``region`` (exact); ``None`` keeps every region."""
    return df if region is None else df.where(F.col(col) == F.lit(region))


def filter_classified(df: DataFrame, fallback: str = config.SUBREGION_FALLBACK) -> DataFrame:
    """Drops rows whose sub-region fell to the unclassified label."""
    return df.where(F.col("apac_subregion") != F.lit(fallback))


def filter_stage_groups(df: DataFrame, groups: Iterable[str] = config.CLOSED_STAGES) -> DataFrame:
    """Rows whose stage group is one of ``groups``."""
    return df.where(F.col("stage_group").isin(list(groups)))


def filter_text_matches(sentences: DataFrame, pattern: str, text: str = "speaker_text") -> DataFrame:
    """Sentences whose lower-cased text contains a match of the RE2 ``pattern``."""
    return sentences.where(matches_lowered(text, pattern))


def eligible_calls(calls: DataFrame, window: DateWindow,
                   min_duration: float = config.MIN_DURATION_MINUTES,
                   require_transcript_array: bool = True) -> DataFrame:
    """The call-level rules of the theme jobs: window, transcript, duration.

    ``require_transcript_array=False`` applies only the scalar rules, for jobs that
    must not read the nested column (their result is then a superset).
    """
    df = filter_date_window(calls, window.start, window.end)
    df = filter_transcribed(df) if require_transcript_array else filter_transcript_flag(df)
    return filter_min_duration(df, min_duration)
