"""Stores that grow by loads give the results of one run over all calls."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from themelens import config, jobs, load_tables
from themelens.plans import changelog, core, loads, quote_index, reach
from themelens.plans import reference_sql as sql
from themelens.sources import scan_calls

from .builders import call, say, sentence, write_tables
from .conftest import duck_for, normalise


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return load_tables(spark, sf01)


def loaded(tables, low: str, high: str):
    part = (F.col("loaded_at") >= F.lit(low).cast("timestamp")) & (F.col("loaded_at") < F.lit(high).cast("timestamp"))
    return tables.with_calls(tables.calls.where(part), tables.speech_calls.where(part))


def test_quote_index_answers_as_a_full_scan(spark, sf01, tables, tmp_path):
    window, store = jobs.full_span(tables), str(tmp_path / "index")
    # The later half first, then a part twice, then all.
    for low, high in (("2025-07-01", "2027-01-01"), ("2025-03-01", "2025-08-01"), ("2025-01-01", "2027-01-01")):
        part = loaded(tables, low, high).speech_calls
        quote_index.index_calls(part.union(part.limit(20)), store)
    n = loads.read(spark, store, "deliveries", loads.DELIVERY).count()
    assert n == tables.calls.select("event_id", "loaded_at").distinct().count()
    patterns = [*config.QUOTE_SEARCHES, config.QUOTE_SEARCHES[0]]
    got = quote_index.search_quotes(store, tables, window, patterns).collect()
    assert normalise(got) == normalise(duck_for(sf01).execute(sql.render(sql.QUOTE_INDEX)).fetchall())
    assert got


def test_loads_that_are_mostly_new_leave_out_known_calls(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "BROADCAST_MAX_KEYS", 10)
    store, first = str(tmp_path / "index"), loaded(tables, "2025-01-01", "2025-03-01").speech_calls
    seen = loads.new_deliveries(first, store)
    loads.publish(store, {"deliveries": seen})
    new = loads.calls_of(tables.speech_calls, loads.new_deliveries(tables.speech_calls, store), store)
    keys = ["event_id", "loaded_at"]
    want = tables.calls.select(*keys).distinct().join(seen, keys, "left_anti")
    assert seen.count() > 10 and normalise(new.select(*keys).collect()) == normalise(want.collect())


def test_searches_with_enough_letters_read_few_calls(spark, tables, tmp_path):
    store = str(tmp_path / "index")
    quote_index.index_calls(tables.speech_calls, store)
    needed = {"black friday": quote_index.needed_triples("black friday")}
    may_match = quote_index._candidates(loads.read(spark, store, "triples", quote_index.TRIPLES), needed).count()
    assert 0 < may_match < loads.read(spark, store, "speech", quote_index.SPEECH).count() / 2


def test_triples_are_listed_once_per_block(spark, sf01, tables, tmp_path):
    """Far fewer rows than calls and triples, and every call is listed with exactly the triples of its speech."""
    store = str(tmp_path / "quotes")
    quote_index.index_calls(tables.speech_calls, store)
    lists = loads.read(spark, store, "triples", quote_index.TRIPLES)
    said = {r.number: "\n".join(r.texts).lower() for r in loads.read(spark, store, "speech", quote_index.SPEECH).collect()}
    expected = {(number, text[i:i + 3]) for number, text in said.items() for i in range(len(text) - 2)}
    listed = [(r.block * quote_index.BLOCK + place, "".join(chr(r.triple >> bits & 0x1FFFFF) for bits in (42, 21, 0)))
              for r in lists.collect() for place in r.places]
    assert len(listed) == len(expected) and set(listed) == expected
    assert lists.count() < len(expected) / 10


@pytest.mark.parametrize("pattern, triples", [
    ("japan", [{"jap", "apa", "pan"}]), ("(?:net.?30|abcd?)", [{"net"}, {"abc"}]), (r"\bai\b", None), ("abc|x", None),
    ("(?i)abc", None), ("", None), ("[abc]def", None)])
def test_triples_that_every_match_holds(pattern, triples):
    assert quote_index.needed_triples(pattern) == triples


def as_of(rows, day: dt.date) -> dict:
    """The report after ``day``, rebuilt from the changelog."""
    report = {}
    for r in sorted(rows, key=lambda r: r.load_date):
        if r.load_date <= day:
            report[r.apac_subregion, r.stage_group, r.segment_bucket, r.column_name] = (r.calls_after, r.share_after)
    return {k: v for k, v in report.items() if v[0]}


def test_changelog_follows_the_report(spark, sf01, tables, tmp_path):
    window, lexicon = jobs.full_span(tables), core.lexicon_of(tables)
    in_turn, mixed = str(tmp_path / "in-turn"), str(tmp_path / "mixed")
    for low, high in (("2025-01-01", "2025-10-01"), ("2025-10-01", "2025-10-02"), ("2025-10-02", "2027-01-01"),
                      ("2025-10-02", "2027-01-01")):
        changelog.load_report_changes(loaded(tables, low, high), window, in_turn, lexicon)
    for low, high in (("2025-06-01", "2027-01-01"), ("2025-01-01", "2027-01-01")):
        changelog.load_report_changes(loaded(tables, low, high), window, mixed, lexicon)
    rows = changelog.report_changelog(spark, in_turn, lexicon).collect()
    assert normalise(rows) == normalise(changelog.report_changelog(spark, mixed, lexicon).collect())
    con = duck_for(sf01)
    names = [name for name, _, _ in sql.REPORT_SHARES]
    for day in (dt.date(2025, 5, 31), dt.date(2025, 10, 1), dt.date(2026, 12, 31)):
        loaded_by = f"timezone('UTC', loaded_at) < TIMESTAMP '{day + dt.timedelta(days=1)}'"
        report = con.execute(sql.render(sql.report_as_loaded(loaded_by))).fetchall()
        want = {(*r[:3], name): (r[3], share) for r in report for name, share in zip(names, r[6:])}
        assert as_of(rows, day) == want
    assert normalise(changelog.current_report(spark, in_turn, lexicon).collect()) == normalise(report)
    before = {}
    for r in sorted(rows, key=lambda r: r.load_date):
        key = (r.apac_subregion, r.stage_group, r.segment_bucket, r.column_name)
        assert before.get(key, (0, None)) == (r.calls_before, r.share_before) != (r.calls_after, r.share_after)
        before[key] = (r.calls_after, r.share_after)


def test_account_reach_is_close_to_exact_counts(spark, sf01, tables, tmp_path):
    exact = {r[:3]: r[3] for r in duck_for(sf01).execute(sql.render(sql.THEME_ACCOUNT_REACH)).fetchall()}
    window, store = jobs.full_span(tables), str(tmp_path / "reach")
    middle = dt.date(2025, 6, 1)
    for part in (config.DateWindow(window.start - dt.timedelta(days=90), middle), config.DateWindow(middle, window.end)):
        reach.write_account_summaries(tables, part, store)
    got = {(r.day, r.apac_subregion, r.theme): r.accounts for r in reach.theme_account_reach(spark, store, window).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(n - exact[k]) <= max(1, exact[k] / 10) for k, n in got.items())


def test_later_loads_read_new_calls_from_their_copy(spark, sf001, tmp_path):
    """The sentences are made up for the test. Calls, some without a load time, come two times each."""
    ask = say("the budget for ai")
    old = [call(n, 11, 1, [sentence(ask)]) for n in (1, 2)]
    new = [call(3, 12, 1, [sentence(ask), sentence(ask, i=1)]), call(2, 11, 1, [sentence(ask)], loaded_days_late=2),
           call(4, 12, None, None, transcripts=[(None,)]), (*call(5, 12, 1, [sentence(ask)])[:-1], None)]
    folder = write_tables(spark, str(tmp_path / "in"), sf001, calls=[*old, *new, *old, *new])
    calls, store = scan_calls(spark, f"{folder}/calls.parquet"), str(tmp_path / "index")
    first = calls.where("loaded_at < '2024-01-12'")
    assert loads.calls_of(first, loads.new_deliveries(first, store), store).count() == 2
    quote_index.index_calls(first, store)
    later = loads.calls_of(calls, loads.new_deliveries(calls, store), store)
    assert sorted(r.event_id for r in later.collect()) == [2, 3, 4]
    assert not [path for path in later.inputFiles() if path.startswith(f"file://{folder}/")]
    quote_index.index_calls(calls, store)
    said = loads.read(spark, store, "speech", quote_index.SPEECH).collect()
    assert sorted((r.event_id, len(r.texts)) for r in said) == [(1, 1), (2, 1), (2, 1), (3, 2)]


def test_changelog_shuffles_no_whole_transcripts(spark, tables, tmp_path):
    store = str(tmp_path / "changes")
    keys = loads.new_deliveries(tables.calls, store)
    new = changelog._contributions(tables, jobs.full_span(tables), core.lexicon_of(tables), keys, store)
    with contextlib.redirect_stdout(io.StringIO()) as out:
        new.explain("formatted")
    dealt = [step for step in out.getvalue().split("\n\n") if "REPARTITION_BY_NUM" in step]
    assert dealt and not [step for step in dealt if "transcript_details" in step]
