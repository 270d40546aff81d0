"""Replies to themes, and the publication of all reports. Sentences are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from themelens import jobs, load_tables
from themelens.functions import speech
from themelens.operators import dedup
from themelens.plans import diagnostics, follow_up, publication, reports

from .builders import BUYER, REP, attendee, call, say, sentence, write_tables
from .conftest import normalise


def test_reply_is_the_next_run_of_employee_speech(spark, sf001, tmp_path):
    ask, other = say("budget"), say("weather")
    talk = [(ask, BUYER), (None, REP), (other, BUYER), ("Sure.", REP), (None, BUYER), ("It is  low.", REP), ("Ok", BUYER),
            ("More", REP), (ask, None), (ask, REP), (ask, BUYER)]
    calls = [call(1, 10, 1, [sentence(t, who, i) for i, (t, who) in enumerate(talk)]),
             call(2, 11, 1, None, transcripts=[(None,), ([sentence(ask), sentence("Yes", REP)],)]),
             call(3, 11, 1, [sentence(ask)], attendees=[attendee(None, False)])]
    folder = write_tables(spark, str(tmp_path), sf001, calls=calls, opportunities=[], accounts=[], user_snapshots=[], user_roles=[])
    tables = load_tables(spark, folder)
    rows = follow_up.theme_replies(tables, jobs.full_span(tables)).where("theme = 'theme_cost_tco'").collect()
    assert sorted((r.event_id, r.transcript_no, r.sentence_no, r.reply_text, r.sentences_before_reply) for r in rows
                  if r.reply_text) == [(1, 1, 1, "Sure. It is  low.", 1), (2, 2, 1, "Yes", 0)]
    assert sorted((r.event_id, r.sentence_no) for r in rows if r.reply_text is None) == [(1, 11), (3, 1)]


def test_long_transcripts_are_paired_in_one_pass(spark, sf001, tmp_path):
    said = [sentence(f"What would number {i} cost us in the end?") if i % 3 else sentence(f"Answer {i}", REP) for i in range(1, 1501)]
    folder = write_tables(spark, str(tmp_path), sf001, calls=[call(1, 11, 1, said)], opportunities=[], accounts=[],
                          user_snapshots=[], user_roles=[])
    tables = load_tables(spark, folder)
    rows = follow_up.theme_replies(tables, jobs.full_span(tables)).where("theme = 'theme_cost_tco'").collect()
    assert {r.sentence_no: r.reply_text for r in rows} == {i: f"Answer {i // 3 * 3 + 3}" for i in range(1, 1501) if i % 3}


@pytest.fixture(scope="module")
def published(spark, sf001, tmp_path_factory):
    tables = load_tables(spark, sf001)
    target, window = str(tmp_path_factory.mktemp("published")), jobs.full_span(tables)
    first = normalise(publication.publish_reports(tables, window, target).collect())
    doubled = tables.with_calls(tables.calls.union(tables.calls))
    second = normalise(publication.publish_reports(doubled, window, target).collect())
    return tables, window, target, first, second


def test_publication_can_run_again(published):
    _, _, _, first, second = published
    assert first and first == second


def test_published_reports_are_those_of_clean_calls(spark, published):
    tables, window, target, first, _ = published
    clean, bad = diagnostics.split_valid_calls(dedup.current_calls(tables.calls))
    good = tables.with_calls(clean)
    assert spark.read.parquet(f"{target}/set_aside").count() == bad.count() > 0
    report = reports.theme_prevalence_report(good, window)
    got = spark.read.parquet(f"{target}/theme_prevalence_report").select(*report.columns)
    assert normalise(got.collect()) == normalise(report.collect())
    quotes = reports.theme_quotes(good, window)
    assert normalise(spark.read.parquet(f"{target}/theme_quotes").collect()) == normalise(quotes.collect())
    pct = [c for c in report.columns if c.startswith("pct_")]
    assert sum(r[0] == "theme_prevalence_report" for r in first) == len(pct) * report.count()
    assert spark.read.parquet(f"{target}/call_themes").where(F.col("event_id").isNotNull()).count() > 0


def test_publication_picks_out_speech_once(spark, sf001, tmp_path, monkeypatch):
    """Odd rows give the reports of the clean calls, and transcripts are searched for prospect speech in one place only."""
    ask = say("the budget for ai")
    calls = [call(1, 11, 1, [sentence(ask), sentence(ask, REP, 1), sentence(None, i=2), sentence("Ok", i=3)]),
             call(1, 11, 1, [sentence("An earlier delivery that talked about budget.")], loaded_days_late=-1),
             call(2, 11, 1, None, transcripts=[(None,), ([sentence(ask), sentence(ask, None)],)]),
             call(3, 12, 1, [sentence(ask)], attendees=[attendee(BUYER, None)]), call(4, 12, 1, [sentence(ask)], attendees=[]),
             call(5, 12, None, [sentence(ask)]), call(6, 12, 1, None, transcripts=[], has_transcript=False)]
    days = [(dt.date(2024, 1, day), 1, "ent") for day in (11, 11, 12)]
    folder = write_tables(spark, str(tmp_path / "in"), sf001, calls=[*calls, *calls[:3]], accounts=[(1, "APAC", "ANZ", "APAC")],
                          opportunities=[(1, 1, 1, "Closed Won", "Plus")], user_snapshots=days,
                          user_roles=[("ent", "Enterprise", "APAC", None, "Acquisition")])
    tables = load_tables(spark, folder)
    window, target, picked = jobs.full_span(tables), str(tmp_path / "out"), []
    good = tables.with_calls(diagnostics.split_valid_calls(dedup.current_calls(tables.calls))[0])
    expected = reports.theme_prevalence_report(good, window), reports.theme_quotes(good, window)
    search = speech.prospect_sentences_array
    monkeypatch.setattr(speech, "prospect_sentences_array", lambda *a: picked.append(a) or search(*a))
    publication.publish_reports(tables, window, target)
    for name, report in zip(("theme_prevalence_report", "theme_quotes"), expected):
        rows = normalise(report.collect())
        assert rows and normalise(spark.read.parquet(f"{target}/{name}").select(*report.columns).collect()) == rows
    assert sorted(r.event_id for r in spark.read.parquet(f"{target}/set_aside").collect()) == [4, 5]
    assert len(picked) == 1
