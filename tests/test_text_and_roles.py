"""Pair, cluster, as-of and top-k operators against brute force on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from themelens import DateWindow, load_tables
from themelens.plans import roles
from themelens.plans.profiles import top_k_per_group

from .builders import BUYER, REP, attendee, call, sentence, write_tables

WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november oscar papa".split()


def _speech(rng: random.Random, n: int) -> list[str]:
    return [" ".join(rng.choice(WORDS) for _ in range(12)) for _ in range(n)]


@pytest.fixture(scope="module")
def made_up(spark, sf001, tmp_path_factory):
    """Calls with re-uploaded and edited transcripts, and prospects shared across accounts."""
    rng = random.Random(3)
    base = [_speech(rng, 6) for _ in range(6)]
    texts = {
        1: base[0], 2: list(base[0]), 3: base[0][:5] + _speech(rng, 1), 4: base[1], 5: base[2],
        6: base[2][:3] + _speech(rng, 3), 7: base[3], 8: base[4], 9: base[5], 10: base[5][:1],
    }
    prospects = {1: "p1@a.example", 2: "p2@b.example", 3: "P1@A.example ", 4: "p3@c.example",
                 5: "p2@b.example", 6: "p4@d.example", 7: "p5@e.example", 8: "p5@e.example",
                 9: "p6@f.example", 10: "p7@g.example"}
    calls = []
    for e, lines in texts.items():
        sentences = [sentence(t, BUYER, i) for i, t in enumerate(lines)]
        calls.append(call(e, 5, e, sentences, month=3, year=2025,
                          attendees=[attendee(REP, True), attendee(prospects[e], False)]))
    opps = [(e, 100 + (e + 1) // 2, 1, "Closed Won", "Plus") for e in texts]
    accounts = [(100 + i, "APAC", "ANZ", "APAC") for i in range(1, 7)]
    folder = write_tables(spark, str(tmp_path_factory.mktemp("made_up")), sf001, calls=calls, opportunities=opps,
                          accounts=accounts, user_snapshots=[(dt.date(2025, 3, 5), 1, "r")],
                          user_roles=[("r", "SMB", "APAC", None, "Acquisition")])
    return load_tables(spark, folder), texts, prospects, {e: 100 + (e + 1) // 2 for e in texts}


def _shingles(lines: list[str]) -> set[str]:
    out = set()
    for line in lines:
        ws = line.lower().split()
        out.update(" ".join(ws[i:i + 5]) for i in range(len(ws) - 4))
    return out


def test_top_k_per_group_matches_sort(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), rng.randint(0, 30), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id long")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 7, spread_by="id", buckets=8)
    got = sorted((r.g, r.rank, r.id) for r in got.collect())
    want = []
    for g in "abc":
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:7]
        want += [(g, i + 1, r[2]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_asof_roles_fall_back_within_lag(spark, sf001, tmp_path):
    snaps = [(dt.date(2025, 3, 1), 7, "a"), (dt.date(2025, 3, 1), 7, "b"), (dt.date(2025, 3, 3), 7, None),
             (dt.date(2025, 2, 1), 8, "c")]
    calls = [call(1, 5, 11, [sentence("x" * 40)], month=3, year=2025),
             call(2, 5, 12, [sentence("x" * 40)], month=3, year=2025),
             call(3, 1, 11, [sentence("x" * 40)], month=3, year=2025)]
    opps = [(11, 1, 7, "Closed Won", "Plus"), (12, 1, 8, "Closed Won", "Plus")]
    folder = write_tables(spark, str(tmp_path), sf001, calls=calls, opportunities=opps,
                          accounts=[(1, "APAC", "ANZ", "APAC")], user_snapshots=snaps,
                          user_roles=[("a", "SMB", "APAC", None, "Acquisition")])
    tables = load_tables(spark, folder)
    rows = roles.asof_owner_role_context(tables, DateWindow(dt.date(2025, 3, 1), dt.date(2025, 4, 1))).collect()
    got = sorted((r.event_id, r.snapshot_date, r.user_role, r.lag_days) for r in rows)
    assert got == [(1, dt.date(2025, 3, 1), "a", 4), (1, dt.date(2025, 3, 1), "b", 4),
                   (2, None, None, None), (3, dt.date(2025, 3, 1), "a", 0), (3, dt.date(2025, 3, 1), "b", 0)]


def test_role_intervals_break_on_gaps(spark, sf001, tmp_path):
    days = [dt.date(2025, 1, d) for d in (1, 2, 3, 5, 6)]
    snaps = [(d, 1, "a") for d in days] + [(dt.date(2025, 1, 6), 1, "a"), (dt.date(2025, 1, 7), 1, "b")]
    folder = write_tables(spark, str(tmp_path), sf001, calls=[], opportunities=[], accounts=[],
                          user_snapshots=snaps, user_roles=[])
    got = sorted(tuple(r) for r in roles.owner_role_intervals(load_tables(spark, folder)).collect())
    assert got == [(1, "a", dt.date(2025, 1, 1), dt.date(2025, 1, 3), 3), (1, "a", dt.date(2025, 1, 5),
                                                                        dt.date(2025, 1, 6), 2),
                   (1, "b", dt.date(2025, 1, 7), dt.date(2025, 1, 7), 1)]
    transitions = [tuple(r) for r in roles.owner_role_transitions(load_tables(spark, folder)).collect()]
    assert transitions == [("a", "b", 1, 1)]
