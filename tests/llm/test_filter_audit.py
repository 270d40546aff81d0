"""Filter interactions against SQL that applies every order to every document."""

from __future__ import annotations

import random

import duckdb

from tests.conftest import normalise
from tests.llm.builders import words
from themelens.llm import queries, reference_sql
from themelens.llm.filter_audit import filter_interactions

DOCS = "doc_id long, text string, lang string, part string, failed int, hash long, n int, quality int"


def test_orders_match_sql(spark):
    rng = random.Random(5)
    texts = [None, "", "", " \n", "A" * 30, "a $", "é" * 100_000, "x " * 300]
    texts += [words(rng, rng.choice([50, 199, 200, 300]), rng.choice(["ab", "abcdefghijk", "abcdefghijkLMNO"])) for _ in range(60)]
    texts += [rng.choice(texts) for _ in range(60)]
    rows = [(i, t, rng.choice(["en", "de", None, ""]), "x", 1, 2, 3, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    labels = spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in range(0, 100, 3)], "doc_id long, quality int, toxic int")
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text", "lang").toPandas())
    con.register("labels", labels.toPandas())
    got = normalise(filter_interactions(docs, labels).collect())
    assert len(got) == 3 * 600
    assert got == normalise(con.execute(reference_sql.FILTER_INTERACTIONS).fetchall())


def test_job_matches_sql(spark, sf001):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    got = normalise(queries.filter_interactions(spark, sf001).collect())
    assert got == normalise(con.execute(reference_sql.FILTER_INTERACTIONS).fetchall())


def test_repeated_ids_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, None), (1, 1, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, "a")], "doc_id long, text string").selectExpr("*", "'en' lang")
    first = {r.filter_order: r for r in filter_interactions(docs, labels).collect() if r.step == 1}
    assert (first["EABCD"].removed, first["EABCD"].kept) == (1, 3)
    assert (first["ABCDE"].removed, first["ABCDE"].good_lost, first["ABCDE"].toxic_lost) == (4, 2, 2)
    assert filter_interactions(docs.limit(0), labels.limit(0)).count() == 0
