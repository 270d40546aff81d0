"""A stored per-call theme table, partitioned by call date, and its late-row refresh.

Several reports can read the staged per-call counts from this table instead of
re-running the regex pass over the transcripts. A write adds the new rows of its dates
and then, in one small file, the note that they count from now on. Nothing is deleted,
so a job stopped at any point leaves readers with the table as it was, and a rerun
gives the same table. Rows that were replaced stay in the folder and are skipped.
"""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DateWindow
from ..functions import timestamp_literal, utc_date
from ..functions.dates import epoch_micros
from ..operators.themes import CALL_KEYS, Lexicon
from ..session import stored
from ..sources import Tables
from . import core

WRITE_LOG = "_write_log"
LOG_SCHEMA = "version long, previous_micros long, current_micros long, call_date date"


def staged_schema(lexicon: Lexicon) -> T.StructType:
    """Schema of the stored table, in the column order of the staged counts."""
    types = {
        "event_id": T.LongType(), "call_date": T.DateType(), "is_plus_acquisition": T.BooleanType(),
    }
    fields = [T.StructField(k, types.get(k, T.StringType())) for k in CALL_KEYS]
    fields += [T.StructField(t, T.LongType()) for t in lexicon.names]
    fields.append(T.StructField("stage_group", T.StringType()))
    return T.StructType(fields)


def _write_log(spark: SparkSession, target: str) -> DataFrame:
    """Every finished write: a row for each date that it replaced, and one without a date."""
    path = os.path.join(target, WRITE_LOG)
    # An empty append makes the log, and leaves one that is there already as it is.
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _replace_dates(staged: DataFrame, dates: DataFrame, target: str, previous: dt.datetime | None = None,
                   current: dt.datetime | None = None) -> None:
    """Replace the rows of ``dates`` with those of ``staged``, all of which lie on them.

    A refresh also notes its load cutoffs.
    """
    spark = staged.sparkSession
    last = _write_log(spark, target).agg(F.max("version")).first()[0] or 0
    version = max(time.time_ns(), last + 1)
    rows = staged.withColumn("version", F.lit(version)).hint("rebalance", F.col("call_date"))
    rows.write.mode("append").partitionBy("call_date").parquet(target)
    cutoffs = [F.lit(None if c is None else epoch_micros(c)).cast("long") for c in (previous, current)]
    noted = dates.select("call_date").union(spark.createDataFrame([(None,)], "call_date date"))
    log = noted.select(F.lit(version).alias("version"), cutoffs[0].alias("previous_micros"),
                       cutoffs[1].alias("current_micros"), "call_date")
    log.coalesce(1).write.mode("append").parquet(os.path.join(target, WRITE_LOG))


def read_stored(spark: SparkSession, target: str, lexicon: Lexicon) -> DataFrame:
    """The stored table with its declared schema and column order: of every date, the rows written last."""
    schema = staged_schema(lexicon)
    written = T.StructType([*schema, T.StructField("version", T.LongType())])
    log = _write_log(spark, target).where("call_date IS NOT NULL")
    latest = log.groupBy("call_date").agg(F.max("version").alias("version"))
    # One short row per date of the table.
    rows = spark.read.schema(written).parquet(target).join(F.broadcast(latest), ["call_date", "version"], "left_semi")
    return rows.select(*schema.fieldNames())


def write_call_themes(tables: Tables, window: DateWindow, target: str, lexicon: Lexicon | None = None,
                      spoken: core.SpokenCalls | None = None) -> DataFrame:
    """Writes the window's staged per-call counts to ``target``, replacing only the window's dates.

    Returns the stored rows of the window after the write. Refreshes logged before it no
    longer count as done. ``spoken``: the window's calls, if they are made ready already.
    """
    spark = tables.calls.sparkSession
    lexicon = lexicon or core.lexicon_of(tables)
    days = spark.range(window.days).select(F.date_add(F.lit(window.start), F.col("id").cast("int")).alias("call_date"))
    _replace_dates(core.call_themes_staged(tables, window, lexicon, spoken=spoken), days, target)
    table = read_stored(spark, target, lexicon)
    return table.where((F.col("call_date") >= F.lit(window.start)) & (F.col("call_date") < F.lit(window.end)))


def affected_dates(calls: DataFrame, previous: dt.datetime, current: dt.datetime) -> DataFrame:
    """UTC call dates of the rows loaded in ``(previous, current]``."""
    landed = calls.where((F.col("loaded_at") > timestamp_literal(previous))
                         & (F.col("loaded_at") <= timestamp_literal(current))
                         & F.col("event_start").isNotNull())
    return landed.select(utc_date("event_start").alias("call_date")).distinct()


def is_refreshed(spark: SparkSession, target: str, previous: dt.datetime, current: dt.datetime) -> bool:
    """Whether a refresh between just these load cutoffs was completed since the last write."""
    same = (F.col("previous_micros") == epoch_micros(previous)) & (F.col("current_micros") == epoch_micros(current))
    written, refreshed = _write_log(spark, target).agg(
        F.max(F.when(F.col("current_micros").isNull(), F.col("version"))), F.max(F.when(same, F.col("version")))).first()
    return refreshed is not None and (written is None or refreshed > written)


def refresh_call_themes(tables: Tables, target: str, previous: dt.datetime, current: dt.datetime,
                        lexicon: Lexicon | None = None) -> DataFrame:
    """Recomputes the stored partitions of call dates touched by rows loaded in ``(previous, current]``.

    Each affected date is recomputed from all call rows loaded by ``current``; other
    dates are left alone. The pair of cutoffs is recorded with the write; a rerun with the
    same pair finds it and changes nothing. Returns the stored rows of the affected dates.
    """
    spark = tables.calls.sparkSession
    lexicon = lexicon or core.lexicon_of(tables)
    dates = stored(affected_dates(tables.calls, previous, current), "affected-dates")
    if not is_refreshed(spark, target, previous, current):
        span = dates.agg(F.min("call_date").alias("lo"), F.max("call_date").alias("hi")).first()
        # Without any affected date the window is empty, and only the cutoffs are noted.
        window = DateWindow(span.lo or current.date(), span.hi + dt.timedelta(days=1) if span.hi else current.date())
        loaded = F.col("loaded_at") <= timestamp_literal(current)
        cut = tables.with_calls(tables.calls.where(loaded), tables.speech_calls.where(loaded))

        def affected(context: DataFrame) -> DataFrame:
            return context.join(F.broadcast(dates), "call_date", "left_semi")

        _replace_dates(core.call_themes_staged(cut, window, lexicon, only=affected), dates, target, previous, current)
    table = read_stored(spark, target, lexicon)
    return table.join(F.broadcast(dates), "call_date", "left_semi").select(*staged_schema(lexicon).fieldNames())
