"""Column expressions shared by the operators: regex, dates, labels, shares, speech."""

from .dates import in_utc_day_range, timestamp_literal, utc_date, utc_midnight, week_start
from .labels import bucket, plus_acquisition, rank_of, segment_bucket, stage_group, subregion_label
from .metrics import round_half_up_ratio, rows_at_least, safe_ratio
from .regex import lowered, matches, matches_lowered, re2_to_java
from .speech import (
    all_sentences,
    employee_emails,
    is_prospect_sentence,
    lower_texts,
    not_in_list,
    prospect_sentences_array,
    texts,
)

__all__ = [
    "all_sentences",
    "bucket",
    "employee_emails",
    "in_utc_day_range",
    "is_prospect_sentence",
    "lower_texts",
    "lowered",
    "matches",
    "matches_lowered",
    "not_in_list",
    "plus_acquisition",
    "prospect_sentences_array",
    "rank_of",
    "re2_to_java",
    "round_half_up_ratio",
    "rows_at_least",
    "safe_ratio",
    "segment_bucket",
    "stage_group",
    "subregion_label",
    "texts",
    "timestamp_literal",
    "utc_date",
    "utc_midnight",
    "week_start",
]
