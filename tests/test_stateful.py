"""Stored tables, late refresh and streaming jobs: results equal batch recomputation, reruns change nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from themelens import DateWindow, load_tables
from themelens.functions import timestamp_literal
from themelens.operators import dedup
from themelens.plans import core, storage
from themelens.sources import table_path
from themelens.streaming import calls as streaming

from .builders import call, say, sentence, write_tables
from .conftest import normalise

WINDOW = DateWindow(dt.date(2025, 1, 1), dt.date(2026, 1, 1))


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


@pytest.fixture(scope="module")
def lexicon(tables):
    return core.lexicon_of(tables)


def test_table_write_is_idempotent_and_partial(spark, tables, lexicon, tmp_path):
    target = str(tmp_path / "stored")
    first_half = DateWindow(dt.date(2025, 1, 1), dt.date(2025, 7, 1))
    storage.write_call_themes(tables, WINDOW, target, lexicon)
    before = normalise(storage.read_stored(spark, target, lexicon).where(F.col("call_date") >= "2025-07-01")
                       .collect())
    got = normalise(storage.write_call_themes(tables, first_half, target, lexicon).collect())
    again = normalise(storage.write_call_themes(tables, first_half, target, lexicon).collect())
    want = normalise(core.call_themes_staged(tables, first_half, lexicon).collect())
    assert got == want == again
    after = normalise(storage.read_stored(spark, target, lexicon).where(F.col("call_date") >= "2025-07-01")
                      .collect())
    assert before == after
    assert any(name.startswith("call_date=") for name in os.listdir(target))


def test_late_refresh_equals_full_recompute(spark, tables, lexicon, tmp_path):
    last = tables.calls.agg(F.max("loaded_at")).first()[0]
    cutoff = last - dt.timedelta(days=60)
    early_rows = F.col("loaded_at") <= timestamp_literal(cutoff)
    early = tables.with_calls(tables.calls.where(early_rows), tables.speech_calls.where(early_rows))
    target = str(tmp_path / "stored")
    storage.write_call_themes(early, WINDOW, target, lexicon)
    refreshed = normalise(storage.refresh_call_themes(tables, target, cutoff, last, lexicon).collect())
    assert refreshed
    dates = {r[1] for r in refreshed}
    full = core.call_themes_staged(tables, WINDOW, lexicon).where(F.col("call_date").isin(list(dates)))
    assert refreshed == normalise(full.collect())
    assert storage.is_refreshed(spark, target, cutoff, last)
    assert normalise(storage.refresh_call_themes(tables, target, cutoff, last, lexicon).collect()) == refreshed


def test_a_stopped_write_changes_nothing(spark, sf001, tmp_path, monkeypatch):
    """Stopped after its rows are written, but before they are noted."""
    b = [sentence(say("budget"))]
    tables = load_tables(spark, _tiny(spark, str(tmp_path / "a"), sf001, [call(1, 10, 1, b), call(2, 11, 1, b)]))
    one = tables.with_calls(tables.calls.where("event_id = 1"), tables.speech_calls.where("event_id = 1"))
    target, lexicon = str(tmp_path / "stored"), core.lexicon_of(tables)
    storage.write_call_themes(tables, JANUARY, target)
    with monkeypatch.context() as stopped:
        stopped.setattr(storage, "epoch_micros", lambda moment: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cutoff = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
            days = tables.calls.selectExpr("DATE'2024-01-10' AS call_date").distinct()
            storage._replace_dates(core.call_themes_staged(one, JANUARY, lexicon), days, target, cutoff, cutoff)
    assert spark.read.parquet(target).count() == 3
    assert sorted(r.event_id for r in storage.read_stored(spark, target, lexicon).collect()) == [1, 2]
    assert [r.event_id for r in storage.write_call_themes(one, JANUARY, target).collect()] == [1]


def _split_by_load(spark, src: str, folder: str, parts: int = 4) -> list[str]:
    """Writes the calls into ``parts`` files by load time, for replaying them as a stream."""
    calls = spark.read.parquet(src)
    bounds = calls.selectExpr(f"percentile_approx(loaded_at, array({','.join(str((i + 1) / parts) for i in range(parts - 1))}))").first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = calls
        if edges[i] is not None:
            part = part.where(F.col("loaded_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col("loaded_at") <= F.lit(edges[i + 1]))
        path = os.path.join(folder, f"part-{i:02d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_restart_matches_batch(spark, tables, lexicon, sf001, tmp_path):
    landing = tmp_path / "landing"
    staging = tmp_path / "staging"
    parts = _split_by_load(spark, table_path(sf001, "calls"), str(staging))
    landing.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def land(i: int) -> None:
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(parts[i], name), landing / f"{i:02d}-{name}")

    land(0)
    land(1)
    streaming.run_latest_calls(streaming.read_call_stream(spark, str(landing), 1), sink, ckpt, lexicon)
    land(2)
    land(3)
    streaming.run_latest_calls(streaming.read_call_stream(spark, str(landing), 1), sink, ckpt, lexicon)
    streaming.run_latest_calls(streaming.read_call_stream(spark, str(landing), 1), sink, ckpt, lexicon)
    records = streaming.read_latest_calls(spark, sink, lexicon)
    got = normalise(streaming.theme_counts_from_records(records, tables, WINDOW, lexicon).collect())
    latest = dedup.latest_per_key(tables.calls, ["event_id"], F.col("loaded_at"))
    latest_speech = dedup.latest_per_key(tables.speech_calls, ["event_id"], F.col("loaded_at"))
    want_tables = tables.with_calls(latest, latest_speech)
    want = normalise(core.call_theme_counts(want_tables, WINDOW, lexicon).collect())
    assert got == want
    dedup_view = normalise(streaming.call_dedup_view(records).select("event_id", "loaded_at").collect())
    assert dedup_view == normalise(latest.select("event_id", "loaded_at").collect())


def _tiny(spark, folder: str, lexicon_src: str, calls: list) -> str:
    """One Closed Won deal of one account whose owner has a role on every day of January 2024."""
    snaps = [(dt.date(2024, 1, d), 1, "ent") for d in range(1, 32)]
    return write_tables(spark, folder, lexicon_src, calls=calls, opportunities=[(1, 1, 1, "Closed Won", "Plus")],
                        accounts=[(1, "APAC", "ANZ", "APAC")], user_snapshots=snaps,
                        user_roles=[("ent", "Enterprise", "APAC", None, "Acquisition")])


JANUARY = DateWindow(dt.date(2024, 1, 1), dt.date(2024, 2, 1))


def test_write_empties_dates_that_lost_their_rows(spark, sf001, tmp_path):
    b = [sentence(say("budget"))]
    both = load_tables(spark, _tiny(spark, str(tmp_path / "a"), sf001, [call(1, 10, 1, b), call(2, 11, 1, b)]))
    one = load_tables(spark, _tiny(spark, str(tmp_path / "b"), sf001, [call(1, 10, 1, b)]))
    target = str(tmp_path / "stored")
    assert storage.write_call_themes(both, JANUARY, target).count() == 2
    assert [r.event_id for r in storage.write_call_themes(one, JANUARY, target).collect()] == [1]


def test_earlier_range_refreshes_after_a_newer_one(spark, sf001, tmp_path):
    b = [sentence(say("budget"))]
    calls = [call(1, 10, 1, b), call(2, 11, 1, b, loaded_days_late=5), call(3, 12, 1, b, loaded_days_late=10)]
    tables = load_tables(spark, _tiny(spark, str(tmp_path / "a"), sf001, calls))
    start, middle, end = (dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (12, 18, 28))
    early = tables.with_calls(tables.calls.where("event_id = 1"), tables.speech_calls.where("event_id = 1"))
    target = str(tmp_path / "stored")
    storage.write_call_themes(early, JANUARY, target)
    assert [r.event_id for r in storage.refresh_call_themes(tables, target, middle, end).collect()] == [3]
    assert [r.event_id for r in storage.refresh_call_themes(tables, target, start, middle).collect()] == [2]
    before = sorted(os.listdir(os.path.join(target, "call_date=2024-01-11")))
    storage.refresh_call_themes(tables, target, start, middle)
    assert sorted(os.listdir(os.path.join(target, "call_date=2024-01-11"))) == before
    storage.write_call_themes(early, JANUARY, target)
    assert [r.event_id for r in storage.refresh_call_themes(tables, target, start, middle).collect()] == [2]


def _land(spark, tables_dir: str, landing, name: str) -> None:
    """Copies the calls of a folder of tables into the landing folder as one more file."""
    part = next(f for f in os.listdir(f"{tables_dir}/calls.parquet") if f.endswith(".parquet"))
    os.link(f"{tables_dir}/calls.parquet/{part}", landing / f"{name}.parquet")


def test_later_delivery_without_a_start_replaces_the_earlier_one(spark, sf001, tmp_path):
    b = [sentence(say("budget"))]
    first, other = call(1, 10, 1, b), call(2, 10, 1, b)
    later = (1, None, *first[2:-1], first[-1] + dt.timedelta(days=1))
    landing = tmp_path / "landing"
    landing.mkdir()
    lexicon = sink = ckpt = None
    for i, rows in enumerate(([first, other], [later, other], [first])):
        folder = _tiny(spark, str(tmp_path / str(i)), sf001, rows)
        tables = load_tables(spark, folder)
        lexicon, sink, ckpt = core.lexicon_of(tables), str(tmp_path / "sink"), str(tmp_path / "ckpt")
        _land(spark, folder, landing, str(i))
        streaming.run_latest_calls(streaming.read_call_stream(spark, str(landing), 1), sink, ckpt, lexicon, lateness_days=45)
    records = streaming.read_latest_calls(spark, sink, lexicon)
    assert sorted((r.event_id, r.event_start is None) for r in records.collect()) == [(1, True), (2, False)]
    assert [r.event_id for r in streaming.theme_counts_from_records(records, tables, JANUARY, lexicon).collect()] == [2]


def test_quote_feed_restarts_and_keeps_late_files(spark, sf001, tmp_path):
    """The second file was loaded weeks before the first; the third repeats a delivery."""
    quote = [sentence(say("machine learning"))]
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, rows in enumerate(([call(1, 30, 1, quote)], [call(2, 3, 1, quote)], [call(1, 30, 1, quote), call(3, 4, 1, quote)])):
        folder = _tiny(spark, str(tmp_path / str(i)), sf001, rows)
        _land(spark, folder, landing, str(i))
        stream = streaming.read_call_stream(spark, str(landing), 1)
        streaming.run_quote_feed(stream, load_tables(spark, folder), JANUARY, str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    assert sorted(r.event_id for r in streaming.read_quote_feed(spark, str(tmp_path / "sink")).collect()) == [1, 2, 3]
    assert not (tmp_path / "ckpt" / "state").exists(), "deliveries are looked up in the log, not remembered"
