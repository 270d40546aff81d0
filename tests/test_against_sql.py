"""Each query against its independent DuckDB formulation, on the generated tables."""

from __future__ import annotations

import os

import pytest

from themelens import jobs
from themelens.plans import reference_sql as sql

from .conftest import duck_for, normalise

CASES = {
    "prospect_sentences": sql.PROSPECT_SENTENCES,
    "call_theme_counts": sql.CALL_THEME_COUNTS,
    "colocated_theme_counts": sql.CALL_THEME_COUNTS,
    "call_themes_staged": sql.CALL_THEMES_STAGED,
    "theme_prevalence_report": sql.THEME_PREVALENCE_REPORT,
    "open_and_closed_stage_report": sql.OPEN_AND_CLOSED_STAGE_REPORT,
    "plus_acquisition_report": sql.PLUS_ACQUISITION_REPORT,
    "theme_quotes": sql.THEME_QUOTES,
    "stage_segment_mix": sql.STAGE_SEGMENT_MIX,
    "theme_weekly_trend": sql.THEME_WEEKLY_TREND,
    "theme_prevalence_by_sentiment": sql.THEME_PREVALENCE_BY_SENTIMENT,
    "theme_prevalence_by_product": sql.THEME_PREVALENCE_BY_PRODUCT,
    "theme_hit_histogram": sql.THEME_HIT_HISTOGRAM,
    "account_theme_profile": sql.ACCOUNT_THEME_PROFILE,
    "owner_theme_profile": sql.OWNER_THEME_PROFILE,
    "deal_theme_profile": sql.DEAL_THEME_PROFILE,
    "prospect_engagement_per_call": sql.PROSPECT_ENGAGEMENT_PER_CALL,
    "multi_theme_sentences": sql.MULTI_THEME_SENTENCES,
    "quote_search": sql.QUOTE_SEARCH,
    "theme_quotes_per_theme": sql.THEME_QUOTES_PER_THEME,
    "theme_term_coverage": sql.THEME_TERM_COVERAGE,
    "unmapped_label_values": sql.UNMAPPED_LABEL_VALUES,
    "daily_call_volume": sql.DAILY_CALL_VOLUME,
    "calls_validation_quarantine": sql.CALLS_VALIDATION_QUARANTINE,
    "opportunity_key_conflicts": sql.OPPORTUNITY_KEY_CONFLICTS,
    "snapshot_role_conflicts": sql.SNAPSHOT_ROLE_CONFLICTS,
    "owner_snapshot_gaps": sql.OWNER_SNAPSHOT_GAPS,
    "orphan_call_deals": sql.ORPHAN_CALL_DEALS,
    "late_arrival_summary": sql.LATE_ARRIVAL_SUMMARY,
    "transcript_text_profile": sql.TRANSCRIPT_TEXT_PROFILE,
    "owner_role_intervals": sql.OWNER_ROLE_INTERVALS,
    "owner_role_transitions": sql.OWNER_ROLE_TRANSITIONS,
    "theme_cooccurrence": sql.THEME_COOCCURRENCE,
    "theme_win_loss_gap": sql.THEME_WIN_LOSS_GAP,
    "theme_prevalence_all_regions": sql.THEME_PREVALENCE_ALL_REGIONS,
    "monthly_theme_prevalence": sql.MONTHLY_THEME_PREVALENCE,
    "call_talk_ratio": sql.CALL_TALK_RATIO,
    "duplicate_transcript_calls": sql.DUPLICATE_TRANSCRIPT_CALLS,
    "first_theme_mention_per_deal": sql.FIRST_THEME_MENTION_PER_DEAL,
    "theme_rolling_28d_share": sql.THEME_ROLLING_28D_SHARE,
    "asof_owner_role_context": sql.ASOF_OWNER_ROLE_CONTEXT,
    "employee_exclusion_effect": sql.EMPLOYEE_EXCLUSION_EFFECT,
    "call_filter_funnel": sql.CALL_FILTER_FUNNEL,
    "talk_ratio_by_outcome": sql.TALK_RATIO_BY_OUTCOME,
    "top_prospect_terms": sql.TOP_PROSPECT_TERMS,
    "theme_prevalence_asof_roles": sql.THEME_PREVALENCE_ASOF_ROLES,
    "late_row_report_drift": sql.LATE_ROW_REPORT_DRIFT,
    "streaming_daily_theme_share": sql.STREAMING_DAILY_THEME_SHARE,
    "streaming_quote_feed": sql.STREAMING_QUOTE_FEED,
    "lexicon_term_suggestions": sql.LEXICON_TERM_SUGGESTIONS,
    "call_themes_table_write": sql.CALL_THEMES_TABLE_WRITE,
    "call_themes_late_refresh": sql.CALL_THEMES_LATE_REFRESH,
    "streaming_call_theme_counts": sql.STREAMING_CALL_THEME_COUNTS,
    "streaming_call_dedup": sql.STREAMING_CALL_DEDUP,
    "calls_latest_delivery": sql.CALLS_LATEST_DELIVERY,
    "theme_carryover": sql.THEME_CARRYOVER,
    "quote_index": sql.QUOTE_INDEX,
    "time_to_first_theme": sql.TIME_TO_FIRST_THEME,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf01, name):
    got = normalise(getattr(jobs, name)(spark, sf01).collect())
    want = normalise(duck_for(sf01).execute(sql.render(CASES[name])).fetchall())
    assert got == want


def test_rolling_report_matches_sql(spark, sf01):
    got = normalise(jobs.rolling_theme_prevalence(spark, sf01).collect())
    want = normalise(duck_for(sf01).execute(sql.render_rolling(sql.THEME_PREVALENCE_REPORT)).fetchall())
    assert got == want


def test_window_shift_matches_sql(spark, sf01):
    """The last 90 days of the data against the 90 days before."""
    got = normalise(jobs.theme_window_shift(spark, sf01).collect())
    want = normalise(duck_for(sf01).execute(sql.render_last_days(sql.THEME_WINDOW_SHIFT)).fetchall())
    assert got == want


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows_match_sql(spark, data_root, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy next to the generated tables")
    got = normalise(getattr(jobs, name)(spark, folder).collect())
    want = normalise(duck_for(folder).execute(sql.render(CASES[name])).fetchall())
    assert got == want


def test_funnel_ends_at_the_analysed_calls(spark, sf01):
    """The last step keeps exactly the calls that have prospect sentences; no step adds calls."""
    steps = sorted(jobs.call_filter_funnel(spark, sf01).collect())
    counts = [r.calls for r in steps]
    assert counts == sorted(counts, reverse=True)
    analysed = jobs.prospect_sentences(spark, sf01).select("event_id").distinct().count()
    assert counts[-1] == analysed


def test_term_suggestions_fill_short_themes(spark, tmp_path, sf001):
    """A theme raised in only three sentences still lists frequent words it never met, at lift 0."""
    import datetime as dt

    from .builders import call, say, sentence, write_tables

    snaps = [(dt.date(2024, 1, d), 1, "ent") for d in range(1, 29)]
    calls = [call(i, 1 + i % 28, 1, [sentence(say("weather"))]) for i in range(1, 41)]
    calls += [call(100 + i, 1 + i, 1, [sentence(say("budget"))]) for i in range(3)]
    folder = write_tables(spark, str(tmp_path / "terms"), sf001, calls=calls,
                          opportunities=[(1, 1, 1, "Closed Won", "Basic")],
                          accounts=[(1, "APAC", "ANZ", "APAC")], user_snapshots=snaps,
                          user_roles=[("ent", "Enterprise", "APAC", None, "Acquisition")])
    got = normalise(jobs.lexicon_term_suggestions(spark, folder).collect())
    want = normalise(duck_for(folder).execute(sql.render(sql.LEXICON_TERM_SUGGESTIONS)).fetchall())
    assert got == want
    assert ("theme_cost_tco", "weather", 0.0) in {(r[0], r[2], r[5]) for r in got}
