"""DataFrame operators of the theme jobs: filters, joins, flattening, counting, shares, order."""

from . import aggregates, dedup, enrich, filters, ordering, partitioning, themes
from .themes import CALL_KEYS, Lexicon, Theme

__all__ = [
    "CALL_KEYS",
    "Lexicon",
    "Theme",
    "aggregates",
    "dedup",
    "enrich",
    "filters",
    "ordering",
    "partitioning",
    "themes",
]
