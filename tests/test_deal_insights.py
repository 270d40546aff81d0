"""Sequences, waiting times, breaks, ranges, briefings and lexicon trials against plain counting."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from themelens import config, jobs, load_tables
from themelens.plans import breaks, confidence, core, follow_up, journeys, lexicon_trial
from themelens.plans import reference_sql as sql

from .conftest import duck_for, normalise


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return load_tables(spark, sf01)


@pytest.fixture(scope="module")
def window(tables):
    return jobs.full_span(tables)


def test_sequences_match_a_search_of_every_deal(spark, tables, window):
    lexicon = core.lexicon_of(tables)
    deals, stages = defaultdict(list), defaultdict(set)
    for r in follow_up.deal_calls(tables, window, lexicon, 3).collect():
        deals[r.opportunity_id].append((r.day, r.event_id, {n for n, hit in zip(lexicon.names, r.raised) if hit}))
        stages[r.opportunity_id] |= set(r.stages)

    def shows(calls, sequence) -> bool:
        at = iter(calls)
        return all(any(theme in c[2] for c in at) for theme in sequence)

    ordered = {d: sorted(calls, key=lambda c: c[:2]) for d, calls in deals.items()}
    want, level = set(), [(n,) for n in lexicon.names]
    while level:
        frequent = []
        for sequence in level:
            by = [d for d, calls in ordered.items() if shows(calls, sequence)]
            if len(by) >= 10 and len(by) / len(ordered) >= 0.05:
                frequent.append(sequence)
                if len(sequence) > 1:
                    want.add((" > ".join(sequence), len(sequence), len(by), len(by) / len(ordered),
                              sum(stages[d] == {"Closed Won"} for d in by), sum(stages[d] == {"Closed Lost"} for d in by)))
        level = [(*s, n) for s in frequent for n in lexicon.names]
    got = journeys.frequent_theme_sequences(tables, window, min_share=0.05, min_deals=10)
    rows = got.select("sequence", "n_themes", "n_deals", "share", "n_won", "n_lost").collect()
    assert len(want) > 50 and normalise(rows) == normalise(want)


def test_next_mentions_follow_the_order_of_calls(spark):
    """Several calls a day, one theme raised on the same call as another."""
    import datetime as dt

    days = [dt.date(2025, 1, d) for d in (1, 1, 1, 3, 3, 9)]
    raised = [(True, False), (False, True), (True, True), (False, True), (True, False), (False, True)]
    calls = spark.createDataFrame([(7, d, i, r) for i, (d, r) in enumerate(zip(days, raised))],
                                  "opportunity_id long, day date, event_id long, raised array<boolean>")
    got = {r.event_id: [f and f.event_id for f in r.following] for r in journeys._next_mentions(calls, 2).collect()}
    assert got == {0: [2, 1], 1: [2, 2], 2: [4, 3], 3: [4, 5], 4: [None, 5], 5: [None, None]}


def slow_starts(calls, hits, penalty, min_weeks) -> list[int]:
    def cost(a: int, b: int) -> float:
        n, h = sum(calls[a:b]), sum(hits[a:b])
        return -2 * sum(x * math.log(x / n) for x in (h, n - h) if x)

    inner = range(1, len(calls))
    cuts = [(0, *c) for k in range(len(calls)) for c in itertools.combinations(inner, k)]
    fits = [c for c in cuts if len(c) == 1 or all(b - a >= min_weeks for a, b in zip(c, (*c[1:], len(calls))))]
    return list(min(fits, key=lambda c: (round(sum(cost(a, b) + penalty for a, b in zip(c, (*c[1:], len(calls)))), 7), len(c), c)))


def test_breaks_match_a_search_of_all_cuts():
    rng = random.Random(4)
    for _ in range(60):
        n, shares = rng.randint(1, 11), (rng.random(), rng.random())
        calls = [rng.randint(1, 40) for _ in range(n)]
        hits = [round(c * shares[2 * i > n]) for i, c in enumerate(calls)]
        for penalty, weeks in ((3, 1), (8, 2), (0, 3)):
            got = breaks.run_starts(np.array(calls), np.array(hits), penalty, weeks)
            assert got == slow_starts(calls, hits, penalty, weeks)
    assert breaks.run_starts(np.full(52, 10), np.full(52, 4), 16, 4) == [0]
    assert breaks.run_starts(np.full(52, 30), np.r_[np.full(20, 5), np.full(32, 20)], 16, 4) == [0, 20]


def test_break_runs_cover_all_weeks(spark, sf01, tables, window):
    rows = breaks.theme_trend_breaks(tables, window, penalty=2.0).collect()
    total = {r[:3]: r[3:] for r in duck_for(sf01).execute(
        f"SELECT apac_subregion, theme, count(*), sum(total_calls)::BIGINT FROM ({sql.render(sql.THEME_WEEKLY_TREND)}) GROUP BY ALL").fetchall()}
    weeks, calls = defaultdict(int), defaultdict(int)
    for r in rows:
        weeks[r.apac_subregion, r.theme] += r.n_weeks
        calls[r.apac_subregion, r.theme] += r.n_calls
        assert r.share == r.n_hits / r.n_calls
    assert {(*k, n, calls[k]) for k, n in weeks.items()} == {(*k[:2], k[2], v[0]) for k, v in total.items()}
    assert max(r.run_no for r in rows) > 1


def test_ranges_match_redrawing_every_call():
    rng = np.random.default_rng(5)
    rows = rng.choice([0, 1, 1, 2], 60)
    kinds = pd.Series(rows).value_counts()
    low, high = confidence._range(kinds, pd.Series(kinds.index, kinds.index), "x", 20_000, (0.025, 0.975))
    weights = rng.poisson(1.0, (100_000, 60))
    shares = weights @ rows / weights.sum(axis=1)
    assert np.quantile(shares, 0.015) <= low <= np.quantile(shares, 0.035)
    assert np.quantile(shares, 0.965) <= high <= np.quantile(shares, 0.985)
    assert confidence._range(pd.Series([1]), pd.Series([2]), "x", 1000, (0.025, 0.975)) == [2.0, 2.0]


def test_ranges_belong_to_the_report(spark, sf01, tables, window):
    rows = confidence.theme_share_confidence(tables, window).collect()
    report = duck_for(sf01).execute(sql.render(sql.THEME_PREVALENCE_REPORT)).fetchall()
    names = [name for name, _, _ in sql.REPORT_SHARES]
    want = {(*r[:3], name): (r[3], share) for r in report for name, share in zip(names, r[6:])}
    assert {tuple(r[:4]) for r in rows} == want.keys()
    assert all(r.total_calls == want[r[:4]][0] and abs(r.share - want[r[:4]][1]) <= 0.00051 for r in rows)
    assert all(r.low <= r.high for r in rows)
    again = confidence.theme_share_confidence(tables.with_calls(tables.calls.repartition(7), tables.speech_calls.repartition(3)), window)
    assert sorted(again.collect()) == sorted(rows)


def test_briefing_matches_the_replies(spark, tables, window):
    openness = defaultdict(set)
    for deal, stage in tables.opportunities.select("opportunity_id", "current_stage_name").collect():
        openness[deal].add(stage in ("Pre-Qualified", "Demonstrate", "Solution", "Envision", "Deal Craft"))
    latest = {}
    for r in tables.calls.select("event_id", "loaded_at", "opportunity_id", "event_start").collect():
        latest[r.event_id] = max(latest.get(r.event_id, r), r, key=lambda x: x.loaded_at)
    groups = defaultdict(list)
    for r in follow_up.theme_replies(tables, window).collect():
        call = latest[r.event_id]
        if openness[call.opportunity_id] == {True}:
            groups[call.opportunity_id, r.theme].append((call.event_start, r.event_id, r.transcript_no, r.sentence_no, r))
    want = []
    for key, rows in groups.items():
        last = max(rows, key=lambda x: x[:4])[4]
        want.append((*key, len({r[1] for r in rows}), len(rows), sum(r[4].reply_text is None for r in rows),
                     last.call_date, last.speaker_text, last.reply_text))
    doubled = tables.with_calls(tables.calls.union(tables.calls), tables.speech_calls.union(tables.speech_calls))
    assert want and normalise(follow_up.open_deal_briefing(doubled, window).collect()) == normalise(want)


def test_lexicon_trial_compares_both_versions(spark, sf01, tables, window, tmp_path):
    lexicon = core.lexicon_of(tables)
    revised = {"theme_localisation": "japan", "theme_growth": lexicon.theme("theme_growth").pattern}
    reviews = spark.read.parquet(f"{sf01}/sentence_reviews.parquet")
    got = {r.theme: r for r in lexicon_trial.lexicon_revision_trial(tables, window, reviews, revised, str(tmp_path / "report")).collect()}
    assert list(got) and set(got) == set(lexicon.names)
    con = duck_for(sf01)
    con.execute(f"CREATE VIEW reviews AS SELECT * FROM '{sf01}/sentence_reviews.parquet' WHERE themes IS NOT NULL AND speaker_text IS NOT NULL")
    sentences = sql.render(sql.PROSPECT_SENTENCES)
    for theme, r in got.items():
        patterns = [lexicon.theme(theme).pattern, revised.get(theme, lexicon.theme(theme).pattern)]
        want = [con.execute("SELECT count(*) FROM reviews WHERE list_contains(themes, ?)", [theme]).fetchall()[0][0]]
        for p in patterns:
            want += con.execute("SELECT count(*), count(*) FILTER (list_contains(themes, ?)) FROM reviews WHERE "
                                "regexp_matches(lower(speaker_text), ?)", [theme, p]).fetchall()[0]
        assert [r.n_ticked, r.old_matched, r.old_right, r.new_matched, r.new_right] == want
        if theme in revised:
            calls = [con.execute(f"SELECT count(DISTINCT event_id) FROM ({sentences}) WHERE regexp_matches(lower(speaker_text), ?)",
                                 [p]).fetchall()[0][0] for p in patterns]
            assert [r.old_calls, r.new_calls] == calls
        else:
            assert r.old_calls == r.new_calls
    report = spark.read.parquet(str(tmp_path / "report"))
    assert report.columns[:3] == ["apac_subregion", "stage_group", "segment_bucket"] and len(report.columns) == 33
    with pytest.raises(ValueError):
        lexicon_trial.with_patterns(lexicon, {"theme_unknown": "x"})


def test_example_revisions_apply(tables):
    lexicon = core.lexicon_of(tables)
    assert all(old in lexicon.theme(theme).pattern for theme, old, _ in config.PATTERN_REVISIONS)
