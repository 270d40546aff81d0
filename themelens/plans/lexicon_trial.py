"""A revised lexicon on trial: against human reviewers, and in the report."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DateWindow
from ..functions.regex import matches_lowered
from ..operators import ordering
from ..operators.themes import CALL_KEYS, Lexicon
from ..session import stored
from ..sources import Tables
from . import core, reports


def with_patterns(lexicon: Lexicon, patterns: Mapping[str, str]) -> Lexicon:
    """The lexicon with new patterns for the named themes."""
    unknown = set(patterns) - set(lexicon.names)
    if unknown:
        raise ValueError(f"not in the lexicon: {sorted(unknown)}")
    return Lexicon(tuple(replace(t, pattern=patterns.get(t.theme, t.pattern)) for t in lexicon.themes))


def _reviewed(reviews: DataFrame, old: Lexicon, new: Lexicon) -> DataFrame:
    """Per theme: reviewed sentences that readers ticked, and those that the patterns match and match rightly."""
    read = reviews.where(F.col("themes").isNotNull() & F.col("speaker_text").isNotNull())
    per_theme = []
    for a, b in zip(old.themes, new.themes):
        ticked = F.coalesce(F.array_contains("themes", a.theme), F.lit(False))
        was, now = matches_lowered("speaker_text", a.pattern), matches_lowered("speaker_text", b.pattern)
        per_theme.append(F.struct(
            F.lit(a.theme).alias("theme"), F.count_if(ticked).alias("n_ticked"), F.count_if(was).alias("old_matched"),
            F.count_if(was & ticked).alias("old_right"), F.count_if(now).alias("new_matched"),
            F.count_if(now & ticked).alias("new_right")))
    return read.agg(F.array(*per_theme).alias("themes")).select(F.inline("themes"))


def lexicon_revision_trial(tables: Tables, window: DateWindow, reviews: DataFrame, revised: Mapping[str, str],
                           target: str, lexicon: Lexicon | None = None) -> DataFrame:
    """Compares each theme's pattern with its ``revised`` one on reviewed sentences and on the window's calls.

    Both versions of a theme are counted in one pass over the transcripts. The flagship report under
    the revised lexicon is written to ``target``.
    """
    old = lexicon or core.lexicon_of(tables)
    new = with_patterns(old, revised)
    changed = [t for t in new.themes if t.theme in revised]
    both = Lexicon(old.themes + tuple(replace(t, theme=f"revised_{t.theme}") for t in changed))
    staged = stored(core.call_themes_staged(tables, window, both), "both-lexicons")
    now = {t: f"revised_{t}" if t in revised else t for t in new.names}
    as_revised = staged.select(*CALL_KEYS, "stage_group", *[F.col(column).alias(t) for t, column in now.items()])
    report = reports.prevalence_from_staged(as_revised, new, window)
    ordering.sort_by_subregion_rank(report).coalesce(1).write.parquet(target)

    per_call = staged.groupBy("event_id").agg(*[F.max(F.col(t) >= 1).alias(t) for t in both.names])
    calls = per_call.agg(F.array(*[F.struct(F.lit(t).alias("theme"), F.count_if(t).alias("old_calls"), F.count_if(now[t]).alias(
        "new_calls")) for t in old.names]).alias("themes")).select(F.inline("themes"))
    return _reviewed(reviews, old, new).join(calls, "theme")
