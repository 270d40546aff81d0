"""Calls stored beside their context's keys, for reports that run often over the same transcripts.

The calls are dealt out once, when they are stored, into buckets of ``(opportunity_id, call_date)``.
A report then brings the far smaller context to the buckets and moves no transcript. The date in the
key spreads a deal with very many calls over as many buckets as it has call days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config
from ..config import DateWindow
from ..operators import enrich, filters, themes
from ..operators.partitioning import keep_matches
from ..operators.themes import Lexicon
from ..session import fresh_folder, stored
from ..sources import Tables
from . import core

KEYS = ("opportunity_id", "call_date")


def store_calls(calls: DataFrame, table: str, buckets: int) -> None:
    """Adds ``calls`` to the catalog table ``table``, which is made if there is none.

    Calls without a deal are left out, since no report can use them. Later loads have to name the same
    number of ``buckets``; choose it so that one bucket suits one task. Rows lie in order of their
    start, so a report on a short window skips most of a bucket.
    """
    spark = calls.sparkSession
    rows = enrich.project_call_context(calls).where(F.col("opportunity_id").isNotNull())
    writer = rows.repartition(buckets, *KEYS).write.format("parquet").mode("append")
    writer = writer.bucketBy(buckets, *KEYS).sortBy("event_start")
    if not spark.catalog.tableExists(table):
        writer = writer.option("path", fresh_folder(spark, "call-store"))
    writer.saveAsTable(table)


def call_theme_counts(tables: Tables, table: str, window: DateWindow, lexicon: Lexicon | None = None,
                      region: str | None = config.REP_REGION) -> DataFrame:
    """Theme counts per call and context, from the calls in ``table`` and today's deals, accounts and roles."""
    lexicon = lexicon or core.lexicon_of(tables)
    calls = tables.calls.sparkSession.table(table)
    context = stored(core.call_context(tables.with_calls(calls), window, region), "context")
    # ``call_date`` is read as stored: a date computed anew would hide from Spark how the rows are dealt out.
    kept = keep_matches(filters.eligible_calls(calls, window), context, KEYS)
    counts = themes.per_call_row_counts(kept, lexicon, core.CALL_COLUMNS)
    return themes.call_themes(counts.join(context, list(KEYS)), lexicon)
