"""Hand-derived results for twelve calls, covering every rule of the sentence job."""

from __future__ import annotations

import datetime as dt

import pytest

from themelens import DateWindow, load_tables
from themelens.plans import reports

from .builders import golden_tables, say

WINDOW = DateWindow(dt.date(2024, 1, 10), dt.date(2024, 1, 20))


@pytest.fixture(scope="module")
def golden(spark, sf001, tmp_path_factory):
    folder = golden_tables(spark, str(tmp_path_factory.mktemp("golden")), sf001)
    return load_tables(spark, folder)


def test_flagship_rows(golden):
    rows = [r.asDict() for r in reports.theme_prevalence_report(golden, WINDOW).collect()]
    assert [(r["apac_subregion"], r["stage_group"], r["segment_bucket"], r["total_calls"]) for r in rows] == [
        ("ANZ", "Closed Won", "large_accounts", 3), ("Japan", "Closed Lost", "smb", 1)]
    anz, japan = rows
    assert anz["window_start"] == WINDOW.start and anz["window_end"] == WINDOW.end
    nonzero = {k: v for k, v in anz.items() if k.startswith("pct_") and v}
    assert nonzero == {"pct_cost_tco": 0.667, "pct_cost_tco_3plus": 0.333, "pct_ai": 0.333}
    assert {k: v for k, v in japan.items() if k.startswith("pct_") and v} == {"pct_integration": 1.0}


def test_pipeline_stage_rows(golden):
    rows = [tuple(r) for r in reports.open_and_closed_stage_report(golden, WINDOW).collect()]
    assert rows == [
        ("ANZ", "Closed Won", 3, 0.667, 0.0, 0.0, 0.0, 0.0),
        ("Greater China Region", "Early-Stage", 1, 0.0, 0.0, 0.0, 0.0, 1.0),
        ("Japan", "Closed Lost", 1, 0.0, 0.0, 0.0, 1.0, 0.0),
    ]


def test_plus_acquisition_rows(golden):
    rows = [tuple(r) for r in reports.plus_acquisition_report(golden, WINDOW).collect()]
    assert rows == [("ANZ", "Closed Won", True, 3, 0.667, 0.0, 0.0), ("Japan", "Closed Lost", False, 1, 0.0, 1.0, 0.0)]


def test_quote_rows(golden):
    rows = [tuple(r) for r in reports.theme_quotes(golden, WINDOW).collect()]
    assert rows == [(dt.date(2024, 1, 14), "Other / Unclassified", "Closed Won", say("ai")),
                    (dt.date(2024, 1, 11), "ANZ", "Closed Won", say("ai"))]


def test_empty_window_keeps_schema(golden):
    empty = DateWindow(dt.date(2023, 1, 1), dt.date(2023, 1, 2))
    df = reports.theme_prevalence_report(golden, empty)
    assert df.count() == 0
    assert len(df.columns) == 33
