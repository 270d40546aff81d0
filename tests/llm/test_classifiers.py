"""Held-out accuracy and odd rows of the toxicity network and the quality classifier."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.builders import SCHEMA, documents
from themelens.llm import quality, toxicity


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_toxic_documents_are_found(corpus):
    docs, labels = corpus
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    rows = scored.where("held_out").join(labels, "doc_id").where("quality = 1").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert np.mean(toxic) > 0.9
    assert np.mean(clean) < 0.02


def test_good_documents_are_kept(corpus):
    docs, labels = corpus
    scored = quality.quality_scores(docs, quality.learn_quality(docs, labels))
    rows = scored.where(toxicity.held_out("doc_id")).join(labels, "doc_id").collect()
    assert np.mean([r.kept for r in rows if r.quality]) > 0.99
    assert np.mean([r.kept for r in rows if not r.quality]) < 0.05


def test_gradients_match_differences():
    network = toxicity.GatedNetwork({"a": 1.0, "b": -0.5, "c": 2.0})
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    ids, grams = network.features(["", "a", "b", "c", "other"])
    grams[0] = 0
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 5, (6, toxicity.WINDOW))
    windows[:, 0] = 1
    toxic = np.array([0, 1, 0, 1, 1, 0.0])

    def loss() -> float:
        p = toxicity._sigmoid(network.run(network.gates(ids, grams)[windows], windows > 0)[0])
        return -np.mean(toxic * np.log(p) + (1 - toxic) * np.log(1 - p))

    for name, gradient in network.gradients(ids, grams, windows, toxic).items():
        weights, gradient = network.weights[name].reshape(-1), gradient.reshape(-1)
        for i in np.argsort(-np.abs(gradient))[:4]:
            at = weights[i]
            weights[i] = at + 1e-4
            above = loss()
            weights[i] = at - 1e-4
            below = loss()
            weights[i] = at
            assert (above - below) / 2e-4 == pytest.approx(gradient[i], rel=1e-2, abs=1e-5)


def test_scorer_gives_the_logits_of_the_network(monkeypatch):
    monkeypatch.setattr(toxicity, "RUN_TOKENS", 50)
    monkeypatch.setattr(toxicity, "KNOWN_TOKENS", 10)
    network = toxicity.GatedNetwork({"a": 1.0, "b": -0.5})
    texts = ["", "A, b!", "a b c " * 40, "x y z w v " * 30, "b"]
    want = []
    for text in texts:
        found = [toxicity.plain_word(t) for t in text.split()]
        ids, grams = network.features(["", *found])
        grams[0] = 0
        windows = toxicity.windows_of(np.arange(1, len(found) + 1))
        gates = network.gates(ids, grams)
        gates[0] = toxicity.WindowScorer(network).network.gates(*network.features([""]))[0]
        want.append(network.run(gates[windows], windows > 0)[0].max())
    assert toxicity.WindowScorer(network).score(texts) == pytest.approx(want, abs=1e-4)


def test_text_without_spaces_is_read_to_its_end():
    """Made-up text: a change of any character changes the score."""
    text = "".join(chr(0x4E00 + i) for i in range(200))
    changed = [text[:i] + "x" + text[i + 1:] for i in range(200)]
    score, *others = toxicity.WindowScorer(toxicity.GatedNetwork({})).score([text, *changed])
    assert all(other != score for other in others)


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, [None, "", "fine words", "x" * 200_000, "a " * 50_000, "fine words"], ids=[None, 1, 2, 3, 4, 2])
    labels = spark.createDataFrame([(2, 1, 0), (3, None, None), (77, 0, 1)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, known)).collect()
        assert len(scored) == 6 and all(0 <= r.score <= 1 and r.predicted == 0 for r in scored)
        kept = quality.keep_good(docs, quality.learn_quality(docs, known))
        assert kept.columns == docs.columns and kept.count() == 6
    empty = spark.createDataFrame([], SCHEMA)
    assert toxicity.score_toxicity(empty, toxicity.learn_toxicity(empty, labels)).count() == 0
    assert quality.keep_good(empty, quality.learn_quality(empty, labels)).count() == 0


def test_one_in_five_ids_is_held_out(spark):
    share = spark.range(5000).select(F.avg(toxicity.held_out("id").cast("int"))).first()[0]
    assert 0.15 < share < 0.25


def test_views_pass_on_the_surest_of_the_whole_corpus(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 2)).astype(np.float32)
    pool = spark.createDataFrame([(i, [float(a)], [float(b)]) for i, (a, b) in enumerate(x)], quality._POOL).repartition(5)
    fitted = [quality.Logistic(np.array([[-1.0], [-0.9], [0.9], [1.0]] * 9), np.array([0, 0, 1, 1] * 9)) for _ in range(2)]
    handed = set(range(0, 3000, 2))
    examples = [quality._Examples(np.zeros((0, 1)), np.zeros(0), set()), quality._Examples(np.zeros((0, 1)), np.zeros(0), handed)]
    found = quality._surest(pool, fitted, examples, 50, 0.6)
    for view, column in enumerate(x.T):
        logits = fitted[view].logit(column[:, None].astype(float))
        free = [i for i in range(3000) if view or i not in handed]
        for label, sign in ((0, -1), (1, 1)):
            want = sorted(free, key=lambda i: (-sign * logits[i], i))[:50]
            assert found[(found["view"] == view) & (found["label"] == label)].sort_values("place")["doc_id"].tolist() == want
