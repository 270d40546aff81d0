"""The corpus pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline
from themelens.llm import queries


def test_stages_pass_documents_on(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert sum(len(r.doc_ids) for r in packed.select("doc_ids").collect()) >= counts[4]


def test_queries_cover_their_tables(spark, sf001):
    n = spark.read.parquet(f"{sf001}/documents.parquet").count()
    for job in (queries.document_copies, queries.source_mix, queries.near_duplicates, queries.repeated_passages):
        assert job(spark, sf001).count() == n
    pages = spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert queries.page_archives(spark, sf001).count() == queries.page_text(spark, sf001).count() == pages


def test_pipeline_of_odd_and_empty_tables(spark, tmp_path, sf001):
    """Labels and documents as given, with NULLs and repeated rows among them, and no documents at all."""
    given = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "x", 0), (1, "", "en", "x", 0)], given.schema)
    for name, docs in (("odd", given.unionByName(odd)), ("empty", given.limit(0))):
        folder = str(tmp_path / name)
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.read.parquet(f"{sf001}/labels.parquet").limit(10 ** 6 if name == "odd" else 0).write.parquet(f"{folder}/labels.parquet")
        packed = corpus_pipeline.run(spark, folder).collect()
        assert bool(packed) == (name == "odd")
        assert all(r.n_words == sum(r.part_words) <= r.capacity for r in packed)
