"""Calls stored in buckets give the counts of the plain table, and no report moves them."""

from __future__ import annotations

import contextlib
import io
import uuid

import pytest
from pyspark.sql import functions as F

from themelens import jobs, load_tables
from themelens.plans import call_store, core

from .conftest import normalise


@pytest.fixture
def table() -> str:
    return f"calls_{uuid.uuid4().hex}"


def test_loads_are_added(spark, sf001, table):
    tables = load_tables(spark, sf001)
    early = F.col("loaded_at") < F.lit("2025-06-01").cast("timestamp")
    for part in (tables.speech_calls.where(early), tables.speech_calls.where(~early), tables.speech_calls.limit(0)):
        call_store.store_calls(part, table, 3)
    window = jobs.full_span(tables)
    assert spark.table(table).count() == tables.calls.where("opportunity_id IS NOT NULL").count()
    expected = core.call_theme_counts(tables, window, core.lexicon_of(tables)).collect()
    assert normalise(call_store.call_theme_counts(tables, table, window).collect()) == normalise(expected)


def test_a_deal_with_most_calls_fills_many_buckets(spark, sf001, table):
    calls = load_tables(spark, sf001).speech_calls.withColumn("opportunity_id", F.lit(7).cast("long"))
    call_store.store_calls(calls, table, 4)
    per_file = spark.table(table).groupBy(F.input_file_name()).count().collect()
    assert len(per_file) == 4 and max(r["count"] for r in per_file) < calls.count() / 2
