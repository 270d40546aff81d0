"""Ready-to-run jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds one Parquet dataset per table (``calls.parquet``, ...). Windows
default to the whole span of the calls table, so a job covers all the data it is
given; the rolling report ends at the day after the last call. The functions in
``themelens.plans`` take explicit windows and parameters for anything else.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import config, session
from .config import DateWindow
from .functions import timestamp_literal, utc_date
from .plans import (
    breaks, call_store, changelog, confidence, core, diagnostics, follow_up, journeys, lexicon_trial, models, profiles,
    publication, quote_index as quotes, reach, reports, roles, storage, text, trends)
from .sources import SPEECH_FIELDS, Tables, calls_schema, load_tables, table_path
from .streaming import calls as streaming


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def full_span(tables: Tables) -> DateWindow:
    """``[first call date, last call date + 1)`` over the calls table (UTC dates)."""
    day = utc_date("event_start")
    row = tables.calls.select(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if row is None or row.lo is None:
        today = dt.datetime.now(dt.timezone.utc).date()
        return DateWindow(today, today)
    return DateWindow(row.lo, row.hi + dt.timedelta(days=1))


def _setup(spark: SparkSession, root: str) -> tuple[Tables, DateWindow]:
    tables = load_tables(spark, root)
    return tables, full_span(tables)


def prospect_sentences(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return core.prospect_sentences(tables, window)


def call_theme_counts(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return core.call_theme_counts(tables, window, core.lexicon_of(tables))


def call_themes_staged(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return core.call_themes_staged(tables, window, core.lexicon_of(tables))


def theme_prevalence_report(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return reports.theme_prevalence_report(tables, window)


def rolling_theme_prevalence(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return reports.rolling_theme_prevalence(tables, as_of=window.end)


def open_and_closed_stage_report(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return reports.open_and_closed_stage_report(tables, window)


def plus_acquisition_report(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return reports.plus_acquisition_report(tables, window)


def theme_quotes(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return reports.theme_quotes(tables, window)


def approx_theme_prevalence(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return reports.approx_theme_prevalence(tables, window)


def theme_prevalence_all_regions(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return reports.theme_prevalence_all_regions(tables, window)


def monthly_theme_prevalence(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return reports.monthly_theme_prevalence(tables, window.start, window.end - dt.timedelta(days=1))


def _last_days(window: DateWindow, days: int) -> DateWindow:
    return DateWindow(max(window.start, window.end - dt.timedelta(days=days)), window.end)


def _cutoffs(tables: Tables, days_before_last: int = 30) -> tuple[dt.datetime, dt.datetime]:
    """Two load cutoffs: ``days_before_last`` days before the last load, and the last load."""
    # Microseconds since 1970: a collected timestamp would come in the driver's time zone.
    micros = tables.calls.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    last = dt.datetime.now(dt.timezone.utc) if micros is None else EPOCH + dt.timedelta(microseconds=micros)
    return last - dt.timedelta(days=days_before_last), last


def deal_theme_profile(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.deal_theme_profile(tables, window)


def account_theme_profile(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.account_theme_profile(tables, window)


def owner_theme_profile(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.owner_theme_profile(tables, window)


def call_talk_ratio(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.call_talk_ratio(tables, window)


def talk_ratio_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.talk_ratio_by_outcome(tables, window)


def prospect_engagement_per_call(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.prospect_engagement_per_call(tables, window)


def multi_theme_sentences(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.multi_theme_sentences(tables, window)


def theme_quotes_per_theme(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.theme_quotes_per_theme(tables, window)


def quote_search(spark: SparkSession, root: str) -> DataFrame:
    """Quotes about moving off the current site or platform (an example question)."""
    tables, window = _setup(spark, root)
    return reports.quote_search(tables, window, r"(?:move|moving|switch|switching|migrate|migrating) (?:from|off)")


def stage_segment_mix(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.stage_segment_mix(tables, window)


def theme_term_coverage(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.theme_term_coverage(tables, window)


def unmapped_label_values(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.unmapped_label_values(tables, window)


def employee_exclusion_effect(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.employee_exclusion_effect(tables, window)


def daily_call_volume(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.daily_call_volume(tables, window)


def approx_sentence_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.approx_sentence_length_quantiles(tables, window)


def approx_distinct_prospects(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return profiles.approx_distinct_prospects(tables, window)


def calls_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Splits the calls into a table of clean rows and a quarantine table with reasons; returns the latter."""
    target = session.fresh_folder(spark, "validated-calls")
    diagnostics.quarantine_calls(load_tables(spark, root), f"{target}/quarantine").write.parquet(f"{target}/clean")
    return spark.read.parquet(f"{target}/quarantine").select("event_id", "loaded_at", "reasons")


def calls_latest_delivery(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.calls_latest_delivery(load_tables(spark, root))


def opportunity_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.opportunity_key_conflicts(load_tables(spark, root))


def snapshot_role_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.snapshot_role_conflicts(load_tables(spark, root))


def owner_snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return diagnostics.owner_snapshot_gaps(tables, window)


def orphan_call_deals(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.orphan_call_deals(load_tables(spark, root))


def call_filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return diagnostics.call_filter_funnel(tables, window)


def late_arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.late_arrival_summary(load_tables(spark, root))


def duplicate_transcript_calls(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.duplicate_transcript_calls(load_tables(spark, root))


def transcript_text_profile(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.transcript_text_profile(load_tables(spark, root))


def theme_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return trends.theme_weekly_trend(tables, window)


def theme_prevalence_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return trends.theme_prevalence_by_sentiment(tables, window)


def theme_prevalence_by_product(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return trends.theme_prevalence_by_product(tables, window)


def theme_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return trends.theme_cooccurrence(tables, window)


def theme_win_loss_gap(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return trends.theme_win_loss_gap(tables, window)


def theme_window_shift(spark: SparkSession, root: str) -> DataFrame:
    """The last 90 days of the data against the 90 days before."""
    tables, window = _setup(spark, root)
    return trends.theme_window_shift(tables, _last_days(window, 90))


def theme_hit_histogram(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return trends.theme_hit_histogram(tables, window)


def theme_rolling_28d_share(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return trends.theme_rolling_28d_share(tables, window)


def first_theme_mention_per_deal(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return trends.first_theme_mention_per_deal(tables, window)


def late_row_report_drift(spark: SparkSession, root: str) -> DataFrame:
    """The whole-span report as loaded 30 days before the last load, against the final load."""
    tables, window = _setup(spark, root)
    a, b = _cutoffs(tables)
    return trends.late_row_report_drift(tables, window, a, b)


def owner_role_intervals(spark: SparkSession, root: str) -> DataFrame:
    return roles.owner_role_intervals(load_tables(spark, root))


def owner_role_transitions(spark: SparkSession, root: str) -> DataFrame:
    return roles.owner_role_transitions(load_tables(spark, root))


def asof_owner_role_context(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return roles.asof_owner_role_context(tables, window)


def theme_prevalence_asof_roles(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return roles.theme_prevalence_asof_roles(tables, window)


def call_themes_table_write(spark: SparkSession, root: str) -> DataFrame:
    """Writes the whole span to a fresh table under the checkpoint root and returns it."""
    tables, window = _setup(spark, root)
    target = session.fresh_folder(spark, "call-themes")
    return storage.write_call_themes(tables, window, target)


def call_themes_late_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stores the table as loaded by the earlier cutoff, then refreshes it to the last load."""
    tables, window = _setup(spark, root)
    a, b = _cutoffs(tables)
    loaded = F.col("loaded_at") <= timestamp_literal(a)
    early = tables.with_calls(tables.calls.where(loaded), tables.speech_calls.where(loaded))
    target = session.fresh_folder(spark, "call-themes")
    storage.write_call_themes(early, window, target)
    return storage.refresh_call_themes(tables, target, a, b)


def _stream_latest(spark: SparkSession, root: str, with_lexicon: bool, lateness_days: int | None = None):
    tables, window = _setup(spark, root)
    lexicon = core.lexicon_of(tables) if with_lexicon else None
    run = session.fresh_folder(spark, "stream")
    stream = streaming.read_call_stream(spark, table_path(root, "calls"))
    sink = f"{run}/sink"
    streaming.run_latest_calls(stream, sink, f"{run}/checkpoint", lexicon, lateness_days)
    return tables, window, lexicon, streaming.read_latest_calls(spark, sink, lexicon)


def streaming_call_theme_counts(spark: SparkSession, root: str) -> DataFrame:
    tables, window, lexicon, records = _stream_latest(spark, root, True)
    return streaming.theme_counts_from_records(records, tables, window, lexicon)


def streaming_daily_theme_share(spark: SparkSession, root: str) -> DataFrame:
    tables, window, lexicon, records = _stream_latest(spark, root, True, lateness_days=45)
    counts = streaming.theme_counts_from_records(records, tables, window, lexicon)
    return streaming.daily_theme_share(counts, lexicon)


def streaming_call_dedup(spark: SparkSession, root: str) -> DataFrame:
    _, _, _, records = _stream_latest(spark, root, False)
    return streaming.call_dedup_view(records)


def streaming_quote_feed(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    run = session.fresh_folder(spark, "quotes")
    stream = streaming.read_call_stream(spark, table_path(root, "calls"))
    streaming.run_quote_feed(stream, tables, window, f"{run}/sink", f"{run}/checkpoint")
    return streaming.read_quote_feed(spark, f"{run}/sink")


def top_prospect_terms(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return text.top_prospect_terms(tables, window)


def lexicon_term_suggestions(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return text.lexicon_term_suggestions(tables, window)


def near_duplicate_transcripts(spark: SparkSession, root: str) -> DataFrame:
    return text.near_duplicate_transcripts(load_tables(spark, root))


def prospect_account_clusters(spark: SparkSession, root: str) -> DataFrame:
    return text.prospect_account_clusters(load_tables(spark, root))


def deal_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return models.deal_outcome_model(tables, window)


def sentence_theme_classifier(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return models.sentence_theme_classifier(tables, window, spark.read.parquet(table_path(root, "sentence_reviews")))


def call_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    coached = spark.read.schema(calls_schema(SPEECH_FIELDS)).parquet(table_path(root, "coached_calls"))
    return models.call_sentiment_model(load_tables(spark, root), coached)


def theme_discovery_clusters(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return models.theme_discovery_clusters(tables, window)


def theme_carryover(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return follow_up.theme_carryover(tables, window)


def theme_replies(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return follow_up.theme_replies(tables, window)


def theme_report_publication(spark: SparkSession, root: str) -> DataFrame:
    """Publishes all reports to a fresh folder under the checkpoint root."""
    tables, window = _setup(spark, root)
    return publication.publish_reports(tables, window, session.fresh_folder(spark, "reports"))


def open_deal_briefing(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return follow_up.open_deal_briefing(tables, window)


def _two_loads(tables: Tables) -> tuple[Tables, Tables]:
    """The tables as loaded 30 days before the last load, and as they are now."""
    early = F.col("loaded_at") <= timestamp_literal(_cutoffs(tables)[0])
    return tables.with_calls(tables.calls.where(early), tables.speech_calls.where(early)), tables


def theme_report_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Keeps the flagship report current over two loads of calls, and lists every figure that a day moved."""
    tables, window = _setup(spark, root)
    lexicon, store = core.lexicon_of(tables), session.fresh_folder(spark, "report-changes")
    for loaded in _two_loads(tables):
        changelog.load_report_changes(loaded, window, store, lexicon)
    return changelog.report_changelog(spark, store, lexicon)


def quote_index(spark: SparkSession, root: str) -> DataFrame:
    """Indexes the calls in two loads and answers four example searches from the index."""
    tables, window = _setup(spark, root)
    store = session.fresh_folder(spark, "quote-index")
    for loaded in _two_loads(tables):
        quotes.index_calls(loaded.speech_calls, store)
    return quotes.search_quotes(store, tables, window, config.QUOTE_SEARCHES)


def lexicon_revision_trial(spark: SparkSession, root: str) -> DataFrame:
    """Tries British spelling of localisation, and "POS" before any punctuation."""
    tables, window = _setup(spark, root)
    lexicon = core.lexicon_of(tables)
    revised = {theme: lexicon.theme(theme).pattern.replace(old, new) for theme, old, new in config.PATTERN_REVISIONS
               if theme in lexicon.names}
    return lexicon_trial.lexicon_revision_trial(tables, window, spark.read.parquet(table_path(root, "sentence_reviews")),
                                                revised, session.fresh_folder(spark, "revised-report"), lexicon)


def theme_share_confidence(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return confidence.theme_share_confidence(tables, window)


def theme_trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return breaks.theme_trend_breaks(tables, window)


def frequent_theme_sequences(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return journeys.frequent_theme_sequences(tables, window)


def time_to_first_theme(spark: SparkSession, root: str) -> DataFrame:
    tables, window = _setup(spark, root)
    return journeys.time_to_first_theme(tables, window)


def theme_account_reach(spark: SparkSession, root: str) -> DataFrame:
    """Stores the daily summaries and answers every day of the whole span from them."""
    tables, window = _setup(spark, root)
    store = session.fresh_folder(spark, "account-reach")
    wider = DateWindow(window.start - dt.timedelta(days=config.ROLLING_DAYS), window.end)
    reach.write_account_summaries(tables, wider, store)
    return reach.theme_account_reach(spark, store, window)


def colocated_theme_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stores the calls in buckets once and counts their themes there."""
    tables, window = _setup(spark, root)
    table = f"speech_calls_{uuid.uuid4().hex}"
    call_store.store_calls(tables.speech_calls, table, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return call_store.call_theme_counts(tables, table, window)
