"""The whole reporting job: from delivered call rows to published reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DateWindow
from ..operators import dedup
from ..operators.themes import Lexicon
from ..sources import Tables
from . import core, diagnostics, reports, storage

GROUPS = {"apac_subregion": "string", "stage_group": "string", "segment_bucket": "string", "is_plus_acquisition": "boolean"}


def publish_reports(tables: Tables, window: DateWindow, target: str, lexicon: Lexicon | None = None) -> DataFrame:
    """Sets bad calls aside, stores the speech and themes of the others once, and publishes every report from them.

    Writes to ``target``: ``set_aside`` (call rows with the rules they break), ``call_themes``
    (staged counts by call date), one table per share report, and ``theme_quotes``. A second run
    replaces each with the same content. Returns the share reports in long form.
    """
    spark = tables.calls.sparkSession
    lexicon = lexicon or core.lexicon_of(tables)
    clean = diagnostics.quarantine_calls(tables.with_calls(dedup.current_calls(tables.calls)), f"{target}/set_aside")
    good, spoken = tables.with_calls(clean), core.spoken_calls(tables, window, clean)
    staged = storage.write_call_themes(good, window, f"{target}/call_themes", lexicon, spoken)
    share_reports = {
        "theme_prevalence_report": reports.prevalence_from_staged(staged, lexicon, window),
        "open_and_closed_stage_report": reports.open_and_closed_stage_report(good, window, lexicon, staged=staged),
        "plus_acquisition_report": reports.plus_acquisition_report(good, window, lexicon, staged=staged),
    }
    for name, report in {**share_reports, "theme_quotes": reports.theme_quotes(good, window, spoken=spoken)}.items():
        report.write.mode("overwrite").parquet(f"{target}/{name}")

    def long(name: str) -> DataFrame:
        report = spark.read.schema(share_reports[name].schema).parquet(f"{target}/{name}")
        groups = [(F.col(g) if g in report.columns else F.lit(None).cast(kind)).alias(g) for g, kind in GROUPS.items()]
        shares = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("share")) for c in report.columns if c.startswith("pct_")]
        return report.select(F.lit(name).alias("report"), *groups, "total_calls", F.inline(F.array(*shares))).select(
            "report", *GROUPS, "column_name", "total_calls", "share")

    return reduce(DataFrame.unionByName, map(long, share_reports))
