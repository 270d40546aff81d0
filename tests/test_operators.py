"""Single operators put together step by step give the same rows as the jobs; hot keys lose nothing."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from themelens import DateWindow, jobs, load_tables
from themelens.operators import dedup, themes
from themelens.operators.graph import connected_components
from themelens.plans import core, diagnostics
from .conftest import normalise


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b").union(
        spark.createDataFrame([(900, 901), (901, 900), (5, 5), (None, 7)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_current_calls_and_clean_rows(spark, sf001, tmp_path):
    tables = load_tables(spark, sf001)
    got = dedup.current_calls(tables.calls)
    assert got.columns == tables.calls.columns
    latest = tables.calls.groupBy("event_id").agg(F.max("loaded_at").alias("loaded_at"))
    assert normalise(got.select("event_id", "loaded_at").collect()) == normalise(latest.collect())
    clean = diagnostics.quarantine_calls(tables, str(tmp_path / "quarantine"))
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert clean.count() + bad.count() == tables.calls.count() and 0 < bad.count() < clean.count()
    assert clean.columns == tables.calls.columns


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_cutoffs_do_not_follow_the_drivers_zone(spark, sf001, monkeypatch, zone):
    tables = load_tables(spark, sf001)
    micros = tables.calls.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        last = jobs._cutoffs(tables)[1]
        assert tables.calls.where(F.col("loaded_at") > jobs.timestamp_literal(last)).count() == 0
        assert last == dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_filtering_on_matched_themes_tests_each_text_once(spark, sf001):
    lexicon = core.lexicon_of(load_tables(spark, sf001))
    texts = spark.createDataFrame([("What does the PRICING look like?",), ("Nothing here",), (None,)], "speaker_text string")
    tagged = texts.withColumn("themes", themes.matched_theme_names("speaker_text", lexicon)).where("size(themes) > 0")
    assert tagged._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.themes for r in tagged.collect()] == [["theme_cost_tco"]]
