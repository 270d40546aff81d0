"""Queries without a fixed answer: learned models on held-out rows, sketches against exact counts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from themelens import jobs
from themelens.operators.themes import matched_theme_names
from themelens.plans import core
from themelens.sources import load_tables

from .builders import call, say, sentence, write_tables

ROLES = [("ent", "Enterprise", "APAC", None, "Acquisition")]
ACCOUNTS = [(1, "APAC", "ANZ", "APAC")]


def _snapshots():
    import datetime as dt

    return [(dt.date(2024, 1, d), 1, "ent") for d in range(1, 29)]


def test_deal_outcome_model_scores_held_out_deals(spark, tmp_path, sf001):
    """Won deals raise growth, lost deals raise cost; open deals built the same way are scored by it."""
    rng = random.Random(3)
    opps, calls, truth = [], [], {}
    event = 0
    for deal in range(1, 81):
        won = deal % 2 == 0
        held_out = deal > 64
        stage = "Envision" if held_out else ("Closed Won" if won else "Closed Lost")
        opps.append((deal, 1, 1, stage, "Basic"))
        truth[deal] = won
        signal = "revenue" if won else "budget"
        for k in range(2):
            event += 1
            words = [say(signal)] if k == 0 or rng.random() < 0.5 else [say("weather")]
            calls.append(call(event, rng.randint(1, 28), deal, [sentence(w, i=i) for i, w in enumerate(words)]))
    folder = write_tables(spark, str(tmp_path / "deals"), sf001, calls=calls, opportunities=opps,
                          accounts=ACCOUNTS, user_snapshots=_snapshots(), user_roles=ROLES)
    rows = jobs.deal_outcome_model(spark, folder).collect()
    scored = {r.opportunity_id: r for r in rows}
    assert {r.opportunity_id for r in rows if not r.is_training} == set(range(65, 81))
    held = [d for d in range(65, 81)]
    right = sum((scored[d].won_probability > 0.5) == truth[d] for d in held)
    assert right / len(held) >= 0.9
    assert all(0.0 <= r.won_probability <= 1.0 for r in rows)


POSITIVE = ("wonderful", "delighted", "excellent", "fantastic", "smooth", "impressed")
NEGATIVE = ("frustrated", "broken", "terrible", "disappointed", "painful", "annoyed")


def test_approx_prevalence_is_close_to_exact(spark, sf01):
    keys = ["apac_subregion", "stage_group", "segment_bucket"]
    exact = {tuple(r[k] for k in keys): r for r in jobs.theme_prevalence_report(spark, sf01).collect()}
    approx = {tuple(r[k] for k in keys): r for r in jobs.approx_theme_prevalence(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        n, m = row.total_calls, approx[key].total_calls
        assert abs(n - m) <= max(1, 0.06 * n), key
        assert abs(row.pct_cost_tco - approx[key].pct_cost_tco) <= 0.06 * row.pct_cost_tco + 0.002


def test_approx_distinct_prospects_is_close_to_exact(spark, sf01):
    tables = load_tables(spark, sf01)
    window = jobs.full_span(tables)
    detail = core.prospect_sentences_detail(tables, window).where(F.col("speaker_email").isNotNull())
    exact = {(r.month, r.apac_subregion): r.n for r in detail.groupBy(
        F.trunc("call_date", "month").alias("month"), "apac_subregion").agg(
        F.count_distinct("speaker_email").alias("n")).collect()}
    approx = {(r.month, r.apac_subregion): r.prospects for r in jobs.approx_distinct_prospects(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(1, 0.06 * n), key


def test_length_quantiles_have_the_right_rank(spark, sf01):
    """Each reported quantile is a sentence length whose rank is within the sketch's error of p·n."""
    tables = load_tables(spark, sf01)
    window = jobs.full_span(tables)
    lengths = core.prospect_sentences_detail(tables, window).select("apac_subregion", "n_chars").toPandas()
    for r in jobs.approx_sentence_length_quantiles(spark, sf01).collect():
        values = sorted(lengths.loc[lengths.apac_subregion == r.apac_subregion, "n_chars"])
        n = len(values)
        assert r.n_sentences == n
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            below = sum(x < v for x in values)
            upto = sum(x <= v for x in values)
            slack = n / 10_000 + 1
            assert below - slack <= p * n <= upto + slack, (r.apac_subregion, p)


TOPICS = (("tomatoes", "seedlings", "compost", "garden"),
          ("goalkeeper", "stadium", "striker", "penalty"),
          ("recipe", "oven", "flour", "dough"))
