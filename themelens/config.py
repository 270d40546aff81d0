"""Default configuration of the theme jobs: thresholds, label mappings and windows.

Every operator takes these as keyword arguments, so a team can re-cut the reports
without editing code; the defaults reproduce the standard APAC report.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Rep-role region the standard reports are restricted to (exact, case-sensitive).
REP_REGION = "APAC"
# Calls shorter than this many minutes are not analysed.
MIN_DURATION_MINUTES = 5
# Sentences shorter than this many code points (untrimmed) are not analysed.
MIN_SENTENCE_CHARS = 30
# Length of the default rolling window, in days, ending before the as-of day.
ROLLING_DAYS = 90
# A call counts as raising a theme "intensely" at this many matching sentences.
INTENSE_HITS = 3
# Number of quotes returned by the quote report.
QUOTE_LIMIT = 200
# Rounding of every reported share.
SHARE_DIGITS = 3

# Account sub-region -> report sub-region label. Exact match; anything else falls back.
SUBREGION_LABELS = {
    "ANZ": "ANZ",
    "Japan": "Japan",
    "Greater China": "Greater China Region",
    "SEA": "Rest of Asia",
    "India": "Rest of Asia",
    "Rest of APAC": "Rest of Asia",
}
SUBREGION_FALLBACK = "Other / Unclassified"
# Report order of the sub-region labels.
SUBREGION_ORDER = ("ANZ", "Japan", "Greater China Region", "Rest of Asia")

# Rep role segment -> segment bucket. Exact match; anything else falls back.
SEGMENT_BUCKETS = {
    "Large": "large_accounts",
    "Enterprise": "large_accounts",
    "Unicorn": "large_accounts",
    "Large Mid-Mkt": "mid_market",
    "Mid-Mkt": "mid_market",
    "Mid-Mkt SMB": "smb",
    "SMB": "smb",
}
SEGMENT_FALLBACK = "other"

# Deal stage name -> stage group. Exact match; anything else falls back.
STAGE_GROUPS = {
    "Pre-Qualified": "Early-Stage",
    "Demonstrate": "Early-Stage",
    "Solution": "Early-Stage",
    "Envision": "Late-Stage",
    "Deal Craft": "Late-Stage",
    "Closed Won": "Closed Won",
    "Closed Lost": "Closed Lost",
}
STAGE_FALLBACK = "Other"
# Report order of the stage groups in the pipeline report.
STAGE_ORDER = ("Early-Stage", "Late-Stage", "Closed Won", "Closed Lost")
CLOSED_STAGES = ("Closed Won", "Closed Lost")

# Product and motion that together mark a "Plus acquisition" deal.
PLUS_PRODUCT = "Plus"
ACQUISITION_MOTION = "Acquisition"

# Default quote pattern: the AI theme without its two chatbot terms (RE2 syntax).
QUOTE_PATTERN = r"(?:\bai\b|artificial intelligence|machine learning|automat|sidekick|copilot|agentic)"

# Themes reported by the pipeline-stage report, in column order.
PIPELINE_THEMES = (
    ("pct_cost_tco", "theme_cost_tco"),
    ("pct_procurement", "theme_procurement_process"),
    ("pct_competitive", "theme_competitive"),
    ("pct_integration", "theme_integration_tech"),
    ("pct_risk", "theme_risk_concern"),
)
# Themes reported by the Plus-acquisition breakout, in column order.
PLUS_ACQUISITION_THEMES = (
    ("pct_cost_tco", "theme_cost_tco"),
    ("pct_integration", "theme_integration_tech"),
    ("pct_customization", "theme_customization"),
)


@dataclass(frozen=True)
class DateWindow:
    """A half-open range of UTC call dates, ``[start, end)``."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"window ends before it starts: {self.start} .. {self.end}")

    @classmethod
    def rolling(cls, as_of: dt.date | None = None, days: int = ROLLING_DAYS) -> DateWindow:
        """The ``days`` days before ``as_of`` (default: today in UTC), ``as_of`` excluded."""
        if as_of is None:
            as_of = dt.datetime.now(dt.timezone.utc).date()
        return cls(as_of - dt.timedelta(days=days), as_of)

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    def previous(self) -> DateWindow:
        """The equally long window that ends where this one starts."""
        return DateWindow(self.start - dt.timedelta(days=self.days), self.start)

    def widen_back(self, days: int) -> DateWindow:
        return DateWindow(self.start - dt.timedelta(days=days), self.end)

# Example searches of the quote index.
QUOTE_SEARCHES = ("black friday", "net.?(?:30|60|90)", "japanese|mandarin", r"\bai\b")
# Example revisions of theme patterns: theme, text in its pattern, and what replaces it.
PATTERN_REVISIONS = (("theme_localisation", "localiz", "locali[sz]"), ("theme_pos_omnichannel", "pos ", r"\bpos\b"))
