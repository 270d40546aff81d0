"""Physical plans: filters reach the scan, nested reads stay narrow, no Python runs per row."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from themelens import DateWindow, load_tables
from themelens.operators.partitioning import keep_matches
from themelens.plans import core, reports


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_snapshot_dates_are_bounded(spark, sf001):
    tables = load_tables(spark, sf001)
    df = core.call_context(tables, DateWindow(dt.date(2025, 3, 1), dt.date(2025, 4, 1)))
    plan = _plan(df)
    assert "GreaterThanOrEqual(date,2025-03-01)" in plan and "LessThanOrEqual(date,2025-04-01)" in plan


def test_quotes_use_top_k(spark, sf001):
    tables = load_tables(spark, sf001)
    df = reports.theme_quotes(tables, DateWindow(dt.date(2025, 1, 1), dt.date(2026, 1, 1)))
    assert "TakeOrderedAndProject" in _plan(df)


def test_calls_are_filtered_before_the_text_work(spark, sf001):
    """Calls without context drop out next to the scan, before they are dealt out and tested for themes."""
    tables = load_tables(spark, sf001)
    plan = _plan(reports.theme_prevalence_report(tables, DateWindow(dt.date(2025, 1, 1), dt.date(2026, 1, 1))), "simple")
    lines = plan.split("\n")
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "transcript_details" in line)
    semi_join = max(i for i, line in enumerate(lines[:scan]) if "LeftSemi" in line)
    dealt = max(i for i, line in enumerate(lines[:scan]) if "REPARTITION_BY_NUM" in line)
    patterns = [i for i, line in enumerate(lines) if "n_sentences" in line and "_texts" in line]
    assert patterns and max(patterns) < dealt < semi_join
    assert "BroadcastHashJoin" in lines[semi_join]


def test_matches_are_kept_as_they_are(spark):
    keys = spark.range(0, 50, 7).union(spark.range(0, 50, 7)).selectExpr("id AS a", "CAST(id AS string) AS b", "1 AS n")
    rows = spark.range(50).union(spark.range(50)).selectExpr("id AS a", "CAST(id AS string) AS b", "id % 3 AS n")
    kept = keep_matches(rows, keys, ["a", "b"])
    assert kept.columns == rows.columns
    assert sorted(r.a for r in kept.collect()) == sorted([*range(0, 50, 7)] * 2)
