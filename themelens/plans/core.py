"""The core theme pipeline: prospect sentences, per-call theme counts, staged counts.

Plan shape (see ``README.md``)::

    calls (four scalar columns) ── distinct (opportunity_id, call_date) ⋈ deals ⋈ accounts
       ⋈ owner role on that day ⋈ broadcast(roles), region and stage filters ─── deal-day context
    calls (narrow nested read) ── window/flag/duration filters (pushed to Parquet)
       ── only calls that have a context ── per call row: filter sentences (length,
       NOT IN employees), lower-case, count each theme ─── narrow count rows
    count rows ⋈ context on (opportunity_id, call_date) → sum by the ten call keys

The context is built first, so patterns are tested only on calls that the result can use.
Text never crosses a shuffle in the counting path: only numbers do. The sentence
path (:func:`prospect_sentences`) explodes the surviving sentences of each call and
joins them to the same context.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..config import DateWindow
from ..functions import speech
from ..operators import enrich, filters, themes, transcripts
from ..operators.partitioning import dealt_out, keep_matches
from ..operators.themes import CALL_KEYS, Lexicon
from ..session import stored
from ..sources import SPEECH_FIELDS, Tables

CALL_COLUMNS = ("event_id", "call_date", "call_sentiment", "call_disposition", "opportunity_id")

PROSPECT_SENTENCE_COLUMNS = (
    "event_id",
    "call_date",
    "call_sentiment",
    "call_disposition",
    "rep_segment",
    "rep_region",
    "rep_motion",
    "apac_subregion",
    "segment_bucket",
    "current_stage_name",
    "primary_product_interest",
    "is_plus_acquisition",
    "speaker_text",
)


def eligible_calls(tables: Tables, window: DateWindow,
                   min_duration: float = config.MIN_DURATION_MINUTES) -> DataFrame:
    """Call rows passing the call-level rules, with ``call_date``."""
    return enrich.project_call_context(filters.eligible_calls(tables.speech_calls, window, min_duration))


def calls_in_context(tables: Tables, window: DateWindow, context: DataFrame,
                     min_duration: float = config.MIN_DURATION_MINUTES, speech_only: bool = False,
                     min_chars: int = config.MIN_SENTENCE_CHARS) -> DataFrame:
    """Eligible calls that have a row in ``context``, dealt out for work on their transcripts.

    Testing patterns takes longer than moving the text, and files hold few, unequal
    row groups, so the calls that are left are always dealt out anew. With ``speech_only`` the prospect
    sentences take the place of the transcripts before that, so that nothing else of them is shuffled.
    """
    calls = keep_matches(eligible_calls(tables, window, min_duration), context, ["opportunity_id", "call_date"])
    if speech_only:
        said = F.transform(speech.prospect_speech(calls, min_chars), lambda s: F.struct(*[s[f].alias(f) for f in SPEECH_FIELDS]))
        calls = calls.withColumn(speech.PROSPECT_SPEECH, said).drop("transcript_details", "attendee_details")
    return dealt_out(calls, "event_id")


def call_context(tables: Tables, window: DateWindow, region: str | None = config.REP_REGION,
                 roles_by_day: DataFrame | None = None,
                 min_duration: float = config.MIN_DURATION_MINUTES,
                 only: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Context rows per ``(opportunity_id, call_date)`` of the window's eligible calls.

    Keys come from the scalar call rules only, so this scan reads four scalar columns
    and never the transcripts; the superset is trimmed by the join with the calls.
    ``only`` filters the rows by any context column or ``stage_group``.
    """
    scalar = enrich.project_call_context(filters.eligible_calls(tables.speech_calls, window, min_duration,
                                           require_transcript_array=False))
    context = context_for_keys(enrich.deal_days(scalar), tables, window, region, roles_by_day)
    return context if only is None else only(enrich.bucket_stage(context)).drop("stage_group")


def context_for_keys(keys: DataFrame, tables: Tables, window: DateWindow, region: str | None = config.REP_REGION,
                     roles_by_day: DataFrame | None = None) -> DataFrame:
    """Context rows for given ``(opportunity_id, call_date)`` keys (e.g. those of one stream batch)."""
    if roles_by_day is None:
        roles_by_day = enrich.owner_roles_on_day(tables.user_snapshots, window)
    return enrich.deal_day_context(keys, tables.opportunities, tables.accounts, roles_by_day,
                                   tables.user_roles, region)


class SpokenCalls(NamedTuple):
    """What several reports on one window share: its context, and the prospect sentences of each call that has one."""

    context: DataFrame
    calls: DataFrame


def spoken_calls(tables: Tables, window: DateWindow, clean: DataFrame) -> SpokenCalls:
    """The rows of ``clean``, a part of the calls in ``tables``, made ready for reports with the default rules.

    The context covers all calls of ``tables``, since it takes only their scalar columns; what
    only calls outside ``clean`` need finds no match later.
    """
    context = stored(call_context(tables, window), "context")
    calls = calls_in_context(tables.with_calls(clean), window, context, speech_only=True)
    return SpokenCalls(context, stored(calls.select(*CALL_COLUMNS, speech.PROSPECT_SPEECH), "prospect-speech"))


def prospect_sentences_detail(tables: Tables, window: DateWindow, region: str | None = config.REP_REGION,
                              roles_by_day: DataFrame | None = None,
                              min_duration: float = config.MIN_DURATION_MINUTES,
                              min_chars: int = config.MIN_SENTENCE_CHARS,
                              extra_call_columns: Sequence[str] = (),
                              before_join: Callable[[DataFrame], DataFrame] | None = None,
                              spoken: SpokenCalls | None = None) -> DataFrame:
    """Prospect sentences with every context column (deal, account, owner, raw labels, e-mail).

    Sentence rows carry ``n_chars`` (code points of the text). ``before_join`` runs on
    the sentence rows before they meet the context, so per-sentence work (pattern
    tests, filters) is done once per sentence and only what it keeps is joined.
    ``spoken``: the window's calls, if they are made ready already.
    """
    if spoken is None:
        ctx = stored(call_context(tables, window, region, roles_by_day, min_duration), "context")
        calls = calls_in_context(tables, window, ctx, min_duration)
    else:
        ctx, calls = spoken
    keep = [*CALL_COLUMNS, *extra_call_columns]
    sentences = transcripts.prospect_sentence_rows(calls, keep, min_chars)
    sentences = sentences.withColumn("n_chars", F.length("speaker_text").cast("long"))
    if before_join is not None:
        sentences = before_join(sentences)
    return sentences.join(ctx, ["opportunity_id", "call_date"])


def prospect_sentences(tables: Tables, window: DateWindow, region: str | None = config.REP_REGION,
                       roles_by_day: DataFrame | None = None,
                       min_duration: float = config.MIN_DURATION_MINUTES,
                       min_chars: int = config.MIN_SENTENCE_CHARS, spoken: SpokenCalls | None = None) -> DataFrame:
    """Enriched prospect-only sentences: one row per context combination and surviving sentence."""
    detail = prospect_sentences_detail(tables, window, region, roles_by_day, min_duration, min_chars, spoken=spoken)
    return detail.select(*PROSPECT_SENTENCE_COLUMNS)


def call_theme_rows(tables: Tables, window: DateWindow, lexicon: Lexicon,
                    region: str | None = config.REP_REGION, roles_by_day: DataFrame | None = None,
                    min_duration: float = config.MIN_DURATION_MINUTES,
                    min_chars: int = config.MIN_SENTENCE_CHARS,
                    extra_call_columns: Sequence[str] = (), only: Callable[[DataFrame], DataFrame] | None = None,
                    spoken: SpokenCalls | None = None, speech_only: bool = False) -> DataFrame:
    """Per call row and context combination: the context and the row's theme counts (ungrouped).

    ``spoken`` as in :func:`prospect_sentences_detail`, ``speech_only`` as in :func:`calls_in_context`.
    """
    if spoken is None:
        ctx = stored(call_context(tables, window, region, roles_by_day, min_duration, only), "context")
        calls = calls_in_context(tables, window, ctx, min_duration, speech_only, min_chars)
    else:
        ctx, calls = spoken
    keep = [*CALL_COLUMNS, *extra_call_columns]
    counts = themes.per_call_row_counts(calls, lexicon, keep, min_chars)
    return counts.join(ctx, ["opportunity_id", "call_date"])


def call_theme_counts(tables: Tables, window: DateWindow, lexicon: Lexicon,
                      region: str | None = config.REP_REGION, roles_by_day: DataFrame | None = None,
                      keys: Sequence[str] = CALL_KEYS,
                      min_duration: float = config.MIN_DURATION_MINUTES,
                      min_chars: int = config.MIN_SENTENCE_CHARS,
                      only: Callable[[DataFrame], DataFrame] | None = None,
                      spoken: SpokenCalls | None = None) -> DataFrame:
    """Per call and context: how many prospect sentences match each theme."""
    rows = call_theme_rows(tables, window, lexicon, region, roles_by_day, min_duration, min_chars, only=only, spoken=spoken)
    return themes.call_themes(rows, lexicon, keys)


def call_themes_staged(tables: Tables, window: DateWindow, lexicon: Lexicon,
                       region: str | None = config.REP_REGION, roles_by_day: DataFrame | None = None,
                       keys: Sequence[str] = CALL_KEYS,
                       only: Callable[[DataFrame], DataFrame] | None = None,
                       spoken: SpokenCalls | None = None) -> DataFrame:
    """Per-call theme counts with the deal's ``stage_group``; ``only`` as in :func:`call_context`."""
    return enrich.bucket_stage(call_theme_counts(tables, window, lexicon, region, roles_by_day, keys, only=only, spoken=spoken))


def reported_call_themes(tables: Tables, window: DateWindow, lexicon: Lexicon,
                         stage_groups: Sequence[str] = config.CLOSED_STAGES, region: str | None = config.REP_REGION,
                         roles_by_day: DataFrame | None = None, keys: Sequence[str] = CALL_KEYS) -> DataFrame:
    """Staged per-call counts of ``stage_groups`` in classified sub-regions; other calls are never tested."""
    return call_themes_staged(tables, window, lexicon, region, roles_by_day, keys,
                              only=lambda context: restrict_to_reported(context, stage_groups))


def lexicon_of(tables: Tables) -> Lexicon:
    """The lexicon stored with the tables."""
    if tables.theme_lexicon is None:
        raise ValueError("no theme_lexicon table was given")
    return Lexicon.from_table(tables.theme_lexicon)


def matching_sentences(sentences: DataFrame, pattern: str) -> DataFrame:
    """Sentences whose lower-cased text matches the RE2 ``pattern`` (case of the text kept)."""
    return filters.filter_text_matches(sentences, pattern)


def restrict_to_reported(df: DataFrame, stage_groups: Sequence[str] = config.CLOSED_STAGES) -> DataFrame:
    """Rows of the reported stage groups with a classified sub-region."""
    return filters.filter_classified(filters.filter_stage_groups(df, stage_groups))
