"""The flagship report kept current from newly loaded calls, with a log of what every day moved.

Each delivery of a call adds one call and some theme hits to the groups of the report, and takes away
what the delivery before it had added. The store keeps what every delivery adds (``deliveries``) and
the signed sums per load day and group (``changes``). A load reads only new calls and the stored
contributions of the calls they belong to, in whatever order days are loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DateWindow
from ..functions import rows_at_least, utc_date
from ..functions.metrics import round_half_up_sql
from ..operators import enrich, ordering, themes
from ..operators.partitioning import keep_matches
from ..operators.themes import CALL_KEYS, Lexicon
from ..session import stored
from ..sources import Tables
from . import core, loads
from .reports import REPORT_KEYS

_KEYS = ", ".join(f"{k} string" for k in REPORT_KEYS)
ADDED = f"{loads.DELIVERY}, added array<struct<{_KEYS.replace(' string', ': string')}, sums: array<bigint>>>"
CHANGES = f"load_date date, {_KEYS}, sums array<bigint>"


def _contributions(tables: Tables, window: DateWindow, lexicon: Lexicon, keys: DataFrame, store: str) -> DataFrame:
    """What each delivery of ``keys`` adds to the groups of the report: a call, and rows per share column."""
    calls = loads.calls_of(tables.speech_calls, keys, store)
    rows = core.call_theme_rows(tables.with_calls(calls), window, lexicon, extra_call_columns=["loaded_at"],
                                only=core.restrict_to_reported, speech_only=True)
    staged = enrich.bucket_stage(themes.call_themes(rows, lexicon, [*CALL_KEYS, "loaded_at"]))
    sums = [F.lit(1).cast("long"), *[rows_at_least(theme, hits).cast("long") for _, theme, hits in lexicon.report_columns()]]
    groups = staged.groupBy("event_id", "loaded_at", *REPORT_KEYS).agg(F.array(*sums).alias("sums"))
    per_delivery = groups.groupBy("event_id", "loaded_at").agg(F.collect_list(F.struct(*REPORT_KEYS, "sums")).alias("added"))
    # A delivery without reported speech still replaces the one before it.
    return keys.drop("copies").join(per_delivery, ["event_id", "loaded_at"], "left").withColumn(
        "added", F.coalesce("added", F.array().cast(per_delivery.schema["added"].dataType)))


def _element_sums(width: int, sign: Column | None = None) -> Column:
    """The sums of the elements of ``sums``, one by one."""
    factor = F.lit(1) if sign is None else sign
    return F.array(*[F.sum(F.col("sums")[i] * factor).cast("long") for i in range(width)]).alias("sums")


def _timeline(deliveries: DataFrame, width: int, sign: int) -> DataFrame:
    """What the calls of ``deliveries`` move on each load day, times ``sign``.

    Of a day's deliveries of a call the last one counts, from that day until the call's next one.
    """
    of_day = Window.partitionBy("event_id", "load_date").orderBy(F.desc("loaded_at"))
    of_call = Window.partitionBy("event_id").orderBy("load_date")
    last = deliveries.withColumn("load_date", utc_date("loaded_at")).withColumn("place", F.row_number().over(of_day)).where("place = 1")
    turns = last.withColumn("replaced", F.lead("load_date").over(of_call)).select(
        "added", F.explode(F.array(F.struct(F.col("load_date"), F.lit(sign).alias("sign")),
                                   F.struct(F.col("replaced").alias("load_date"), F.lit(-sign).alias("sign")))).alias("turn"))
    moved = turns.where("turn.load_date IS NOT NULL").select("turn.*", F.inline("added"))
    return moved.groupBy("load_date", *REPORT_KEYS).agg(_element_sums(width, F.col("sign")))


def load_report_changes(tables: Tables, window: DateWindow, store: str, lexicon: Lexicon | None = None) -> None:
    """Brings the report in ``store`` up to date with the rows of ``tables.calls`` that it hasn't seen.

    ``tables.calls`` may hold one day's load, several, or all rows ever; the window and lexicon must
    stay the same. The current report is written as the store's table ``report``.
    """
    lexicon = lexicon or core.lexicon_of(tables)
    spark, width = tables.calls.sparkSession, 1 + len(lexicon.report_columns())
    keys = loads.new_deliveries(tables.calls, store)
    if keys.isEmpty():
        return
    new = stored(_contributions(tables, window, lexicon, keys, store), "contributions")
    before = keep_matches(loads.read(spark, store, "deliveries", ADDED), keys, ["event_id"])
    changes = stored(_timeline(before.unionByName(new), width, 1).unionByName(_timeline(before, width, -1)), "changes")
    total = loads.read(spark, store, "changes", CHANGES).unionByName(changes)
    loads.publish(store, {"deliveries": new, "changes": changes, "report": _report(total, window, lexicon)})


def _shares(lexicon: Lexicon, sums: str = "sums") -> list[Column]:
    """The report's share columns from the sums of a group."""
    return [round_half_up_sql(f"{sums}[{i}]", f"{sums}[0]", 3).alias(name)
            for i, (name, _, _) in enumerate(lexicon.report_columns(), 1)]


def _report(changes: DataFrame, window: DateWindow, lexicon: Lexicon) -> DataFrame:
    groups = changes.groupBy(*REPORT_KEYS).agg(_element_sums(1 + len(lexicon.report_columns()))).where("sums[0] > 0")
    return enrich.stamp_window(groups, window).select(
        *REPORT_KEYS, F.col("sums")[0].alias("total_calls"), "window_start", "window_end", *_shares(lexicon))


def current_report(spark: SparkSession, store: str, lexicon: Lexicon) -> DataFrame:
    """The flagship report as of the last load."""
    shares = ", ".join(f"{name} double" for name, _, _ in lexicon.report_columns())
    schema = f"{_KEYS}, total_calls long, window_start date, window_end date, {shares}"
    return ordering.sort_by_subregion_rank(loads.read(spark, store, "report", schema, last_only=True))


def report_changelog(spark: SparkSession, store: str, lexicon: Lexicon) -> DataFrame:
    """One row per load day, group and share column whose calls or share differ from the day before."""
    days = loads.read(spark, store, "changes", CHANGES).groupBy("load_date", *REPORT_KEYS).agg(
        _element_sums(1 + len(lexicon.report_columns())))
    # A row per group and load day is left, so the running sums are small.
    so_far = Window.partitionBy(*REPORT_KEYS).orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    running = F.array(*[F.sum(F.col("sums")[i]).over(so_far) for i in range(1 + len(lexicon.report_columns()))])
    reports = days.select("load_date", *REPORT_KEYS, running.alias("sums"))
    figures = F.array(*[F.struct(F.lit(name).alias("column_name"), share.alias("share")) for (name, _, _), share in
                        zip(lexicon.report_columns(), _shares(lexicon))])
    long = reports.select("load_date", *REPORT_KEYS, F.col("sums")[0].alias("calls_after"), F.inline(figures))
    before = Window.partitionBy(*REPORT_KEYS, "column_name").orderBy("load_date")
    both = long.select("load_date", *REPORT_KEYS, "column_name",
                       F.coalesce(F.lag("calls_after").over(before), F.lit(0)).cast("long").alias("calls_before"), "calls_after",
                       F.lag("share").over(before).alias("share_before"), F.col("share").alias("share_after"))
    return both.where((F.col("calls_before") != F.col("calls_after")) | ~F.col("share_before").eqNullSafe(F.col("share_after")))
