"""Top-k search, source mixing and packing against brute force and round trips."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.builders import SCHEMA, documents, words
from themelens.llm import topk
from themelens.llm.mixing import mix_sources, mixing_plan
from themelens.llm.packing import cut_text, pack_documents, pack_sizes, word_count


@pytest.mark.parametrize("rows", [7, 2048])
def test_top_k_matches_brute_force(spark, monkeypatch, rows):
    monkeypatch.setattr(topk, "BLOCK_ROWS", rows)
    monkeypatch.setattr(topk, "QUERY_ROWS", rows)
    rng = random.Random(1)
    vectors = {i: [rng.choice([-1.5, -0.3, 0.0, 0.25, 0.7]) for _ in range(6)] for i in range(60)}
    odd = {100: None, 101: [1.0, None], 102: [float("nan")] * 6, 103: [float("inf")] * 6, 104: [], 105: [9.0], 0: vectors[1]}
    vectors |= odd
    df = spark.createDataFrame([(i, v, i) for i, v in vectors.items()], "vec_id long, embedding array<float>, score int")
    got = topk.top_k_inner_products(df, df.where("vec_id % 5 = 0"), k=4).collect()
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors.items()
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:4]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_blocks_out_of_reach_never_meet(spark):
    """Four groups of vectors in four directions: queries of one need only the block of their own."""
    rng = random.Random(3)
    rows = [(i, [100.0 * (j == i // 50) + rng.random() for j in range(4)], 5000.0) for i in range(200)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>, limit double").coalesce(1)
    blocks = topk.vector_blocks(df, 50)
    pairs = topk.block_pairs(topk.vector_blocks(df.where("vec_id < 50"), 50), blocks).collect()
    assert len(pairs) == 4 and [p.needed for p in sorted(pairs, key=lambda p: -p.near)] == [True, False, False, False]


def test_top_k_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (None, [3.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk.top_k_inner_products(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert topk.top_k_inner_products(df.limit(0), df.limit(0)).count() == 0


def slow_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        share = (total - sum(capped.values())) / max(1e-9, sum(weight[s] for s in free))
        over = [s for s in free if weight[s] * share > most * sizes[s]]
        if not over:
            return capped | {s: weight[s] * share for s in free}
        capped |= {s: most * sizes[s] for s in over}


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    sources = [rng.choice(["b", "a", "c", None, "é", "a", "a"]) for _ in range(900)]
    texts = [rng.choice([None, "", words(rng, rng.randint(1, 40))]) if i < 30 else words(rng, rng.randint(1, 40)) for i in range(900)]
    docs = documents(spark, texts, sources=sources)
    plan = mixing_plan(docs).collect()
    assert len(plan) == 900
    by_source: dict = defaultdict(list)
    for row in plan:
        assert row["size"] == len((texts[row.doc_id] or "").split())
        assert 0 <= row.taken <= 3 * row["size"]
        by_source[sources[row.doc_id]].append(row)
    targets = slow_targets({s: sum(r["size"] for r in rows) for s, rows in by_source.items()})
    for source, rows in by_source.items():
        assert {r.source_size for r in rows} == {sum(r["size"] for r in rows)}
        assert {round(r.target, 4) for r in rows} == {round(targets[source], 4)}
        assert abs(sum(r.taken for r in rows) - targets[source]) <= 0.05 * targets[source] + 40
    assert sorted(mixing_plan(docs).collect()) == sorted(plan)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    times: dict = defaultdict(int)
    for row in mixed.collect():
        times[row.doc_id] += 1
    assert times == {r.doc_id: r.copies for r in plan if r.copies}


def test_sources_of_few_words(spark):
    assert mixing_plan(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.copies for r in mixing_plan(documents(spark, [None, ""])).collect()] == [1, 1]


def test_packed_sequences_give_back_all_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n ", " ", "  lead " + words(rng, 500) + " trail ", *(words(rng, rng.randint(1, 60)) for _ in range(200))]
    docs = documents(spark, texts, ids=[None, *range(1, len(texts))])
    rows = pack_documents(docs, lengths=(16, 32, 64), run_words=700).collect()
    parts: dict = defaultdict(dict)
    for row in rows:
        assert row.n_words == sum(row.part_words) <= row.capacity
        assert row.capacity == min(c for c in (16, 32, 64) if c >= row.n_words)
        for i, part, n, text in zip(row.doc_ids, row.parts, row.part_words, row.texts):
            assert n == word_count(text)
            parts[i][part] = text
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert {i: "".join(p[k] for k in range(len(p))) for i, p in parts.items()} == {
        i or None: t or "" for i, t in enumerate(texts)}
    assert sum(r.n_words for r in rows) > 0.9 * sum(r.capacity for r in rows)
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_best_fit_of_sizes():
    bins = pack_sizes([30, 20, 10, 4, 0, 64], lengths=(16, 32, 64))
    assert sorted(i for _, items in bins for i in items) == list(range(6))
    assert sum(capacity for capacity, _ in bins) == 128
    assert cut_text("a b c", 2) == [("a b ", 2), ("c", 1)]


def test_copies_are_packed_apart():
    """Three copies each of ten documents; the last ones have nowhere else to go."""
    owners = [i // 3 for i in range(30)]
    packed = pack_sizes([40] * 30, (100, 200), owners)
    assert sorted(i for _, items in packed for i in items) == list(range(30))
    repeats = sum(len(items) - len({owners[i] for i in items}) for _, items in packed)
    assert repeats <= 2 and len(packed) <= 8
    assert pack_sizes([40, 40], (100,), [7, 7]) == [(100, [0, 1])]
