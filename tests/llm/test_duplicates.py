"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.conftest import normalise
from tests.llm.builders import SCHEMA, documents, words
from themelens.llm import reference_sql, simhash
from themelens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from themelens.llm.repeated_text import remove_repeated_text
from themelens.llm.simhash import drop_near_duplicates, near_duplicate_groups


def test_exact_duplicates_match_sql(spark):
    texts = ["a b", "ab", "a\tb ", None, "", " \n", "ab ", "é a", "éa", "x" * 300_000, "x" * 300_000 + " ", "c"]
    docs = documents(spark, texts, ids=[5, 4, 3, 2, 1, 0, 9, 8, 7, 6, 11, 10])
    documents_ = docs.select("doc_id", "text").toPandas()
    con = duckdb.connect()
    con.register("documents", documents_)
    assert normalise(exact_duplicates(docs).collect()) == normalise(con.sql(reference_sql.DOCUMENT_COPIES).fetchall())


def test_texts_that_share_a_digest_are_set_apart(spark):
    docs = documents(spark, ["ab", "a b", "cd", "c d", "e"])
    rows = {r.doc_id: r for r in exact_duplicates(docs, digest=lambda text: F.md5(F.lit("same"))).collect()}
    assert {i: (r.keep_id, r.group_size) for i, r in rows.items()} == {0: (1, 2), 1: (1, 2), 2: (3, 2), 3: (3, 2), 4: (4, 1)}


def test_dropping_exact_duplicates_keeps_columns(spark):
    docs = documents(spark, ["a b", "ab", "c", None, ""])
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def slow_fingerprint(text: str, k: int = 3) -> int:
    tokens = [t for t in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split(" ")]
    tokens = [t for x in tokens for t in x.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\f", " ").split(" ") if t]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + k]) for i in range(max(1, len(tokens) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], bits: int) -> dict[int, int]:
    names = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if names[b] < names[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    names[a], changed = names[b], True
    return names


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    base = [words(rng, 200) for _ in range(6)]
    texts = [None, "", " \t", "One", "one ", "A b", "É x y z", *base]
    for text in base * 6:
        tokens = text.split()
        tokens[rng.randrange(len(tokens))] = "new"
        texts.append(" ".join(tokens))
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    got = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == components(prints, 2)


@pytest.mark.parametrize("paired, bits", [(64, 2), (1, 2), (1, 1)])
def test_links_of_fingerprints_lose_no_component(spark, monkeypatch, paired, bits):
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", paired)
    rng = random.Random(paired + bits)
    prints = [rng.getrandbits(64) for _ in range(12)]
    for _ in range(100):
        changed = rng.choice(prints)
        for _ in range(rng.randint(1, 3)):
            changed ^= 1 << rng.randrange(64)
        prints.append(changed)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), bits).collect()
    unsigned = {i: p % (1 << 64) for i, p in enumerate(prints)}
    place = {p: i for i, p in enumerate(prints)}
    # Links must join exactly what brute force joins; a star's ends may lie up to twice as far apart.
    names = list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            low = min(names[place[a]], names[place[b]])
            names[place[a]] = names[place[b]] = low
    assert dict(enumerate(names)) == components(unsigned, bits)


def test_one_near_duplicate_stays(spark):
    text = words(random.Random(1), 300)
    docs = documents(spark, [text, text + " more", "other words here", None, ""])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_copies_are_dropped_row_by_row(spark, drop):
    """Ids that are missing or stand on several rows, with equal and with different texts."""
    rng = random.Random(4)
    a, b, c, d, e, f = (words(rng, 100) for _ in range(6))
    rows = [(None, a), (None, a), (None, b), (7, c), (7, c), (7, d), (8, d), (8, e), (None, f), (9, f + " ")]
    kept = drop(documents(spark, [t for _, t in rows], ids=[i for i, _ in rows])).collect()
    assert normalise([(r.doc_id, r.text) for r in kept]) == normalise(
        [(None, a), (None, b), (7, c), (7, d), (8, e), (9, f + " ")])


def without_repeats(texts: list[bytes], size: int) -> list[tuple]:
    counts = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for text in texts:
        hit = np.zeros(len(text) + 1, int)
        for i in range(len(text) - size + 1):
            if counts[text[i:i + size]] > 1:
                hit[i:i + size] = 1
        out.append((len(text), int(hit.sum()), int((np.diff(hit, prepend=0) == 1).sum()),
                    bytes(b for b, h in zip(text, hit) if not h)))
    return out


@pytest.mark.parametrize("seed, size, anchor, group", [(0, 40, 10, 20_000), (1, 40, 12, 2)])
def test_repeated_text_matches_brute_force(spark, seed, size, anchor, group):
    rng = random.Random(seed)

    def some(n: int) -> str:
        return "".join(rng.choice("abé ") for _ in range(n))

    passages = [some(rng.randint(30, 90)) for _ in range(4)]
    texts = [None, "", "a" * 100, "a" * 45, some(300)] + [
        some(rng.randint(0, 60)) + rng.choice(passages) + some(rng.randint(0, 60)) + rng.choice(passages)[rng.randint(0, 20):]
        for _ in range(40)]
    texts += [texts[7], texts[8] + "x"]
    docs = documents(spark, texts, ids=[None, *range(1, len(texts))])
    docs = docs.union(docs.where("doc_id = 9"))
    rows = docs.select("doc_id", "text").collect()
    want = [(r.doc_id, *w) for r, w in zip(rows, without_repeats([(r.text or "").encode() for r in rows], size))]
    got = remove_repeated_text(docs, min_bytes=size, anchor_bytes=anchor, group_rows=group).collect()
    assert normalise([(*r[:4], bytes(r.kept)) for r in got]) == normalise(want)


def test_long_texts_are_searched_in_blocks(spark):
    rng = random.Random(3)
    passage = "".join(rng.choice("abcdefgh") for _ in range(900))
    long = "".join(rng.choice("abcdefgh") for _ in range((1 << 20) - 500))
    docs = documents(spark, [long + passage + "tail", "x" + passage + "y"])
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in remove_repeated_text(docs).collect()}
    assert got == {0: (900, 1), 1: (900, 1)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for job in (exact_duplicates, near_duplicate_groups, remove_repeated_text, drop_exact_duplicates, drop_near_duplicates):
        assert job(docs).count() == 0
