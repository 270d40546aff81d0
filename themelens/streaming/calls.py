"""Structured Streaming jobs over call rows arriving in load order.

Call rows stream in from a folder of Parquet files; deals, accounts, snapshots and
roles are static lookups.

* :func:`run_latest_calls` keeps a table of narrow records, one per delivery: scalar fields, the
  call-level eligibility flags and, with a lexicon, the per-row theme counts. Readers take
  the latest delivery of each call (greatest ``loaded_at``; copies count once). Every
  micro-batch adds a folder of its own, so nothing that is written is ever rewritten, and a batch
  replayed after a restart replaces just what it had written.
* :func:`run_quote_feed` appends matching prospect quotes of each new delivery to a
  folder per micro-batch, with a log of deliveries so superseded ones can be filtered
  out on read. A replayed batch replaces its own folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config
from ..config import DateWindow
from ..functions import in_utc_day_range, matches_lowered, speech, utc_date
from ..operators import aggregates, dedup, enrich, filters
from ..operators.themes import CALL_KEYS, Lexicon, theme_count_columns, theme_counts
from ..plans import core
from ..session import stored
from ..sources import SPEECH_FIELDS, Tables, calls_schema

RECORD_FIELDS = [T.StructField(name, kind) for name, kind in (
    ("event_id", T.LongType()), ("loaded_at", T.TimestampType()), ("event_start", T.TimestampType()),
    ("call_date", T.DateType()), ("opportunity_id", T.LongType()), ("call_sentiment", T.StringType()),
    ("call_disposition", T.StringType()), ("call_duration_minutes", T.DoubleType()), ("has_transcript", T.BooleanType()),
    ("n_transcripts", T.IntegerType()), ("eligible", T.BooleanType()), ("n_sentences", T.LongType()))]
RECORD_COLUMNS = tuple(f.name for f in RECORD_FIELDS)


def read_call_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Call rows as a stream from a Parquet dataset, with the narrow speech schema.

    New files landing in the dataset's folder are picked up in arrival order. A
    single-file dataset is read through a glob on its name, as the stream source
    watches folders.
    """
    reader = spark.readStream.schema(calls_schema(SPEECH_FIELDS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.endswith(".parquet") and not any(ch in source for ch in "*?["):
        source = source + "*"
    return reader.parquet(source)


def is_eligible(min_duration: float = config.MIN_DURATION_MINUTES) -> Column:
    """Whether a call row has a transcript and is long enough to be analysed (never NULL)."""
    return F.coalesce(F.col("has_transcript") & (F.size("transcript_details") > 0)
                      & (F.col("call_duration_minutes") >= F.lit(min_duration)), F.lit(False))


def call_records(calls: DataFrame, lexicon: Lexicon | None,
                 min_duration: float = config.MIN_DURATION_MINUTES,
                 min_chars: int = config.MIN_SENTENCE_CHARS) -> DataFrame:
    """One narrow record per call row: scalars, eligibility, surviving sentences, theme counts."""
    kept = speech.lower_texts(speech.prospect_sentences_array("transcript_details", "attendee_details", min_chars))
    eligible = is_eligible(min_duration)
    staged = calls.select(
        "event_id", "loaded_at", "event_start", utc_date("event_start").alias("call_date"), "opportunity_id",
        "call_sentiment", "call_disposition", "call_duration_minutes", "has_transcript",
        F.when(F.col("transcript_details").isNotNull(), F.size("transcript_details")).cast("int")
        .alias("n_transcripts"),
        eligible.alias("eligible"),
        F.when(eligible, kept).alias("_texts"),
    )
    records = staged.select(*RECORD_COLUMNS[:-1], F.coalesce(F.size("_texts"), F.lit(0)).cast("long").alias("n_sentences"),
                            *([theme_counts("_texts", lexicon).alias("_counts")] if lexicon else []))
    return records.select(*RECORD_COLUMNS, *(theme_count_columns("_counts", lexicon) if lexicon else []))


def run_latest_calls(stream: DataFrame, sink: str, checkpoint: str, lexicon: Lexicon | None = None,
                     lateness_days: int | None = None) -> None:
    """Runs the latest-delivery job until the source is drained (restartable from ``checkpoint``).

    With ``lateness_days``, deliveries that land later than that after the call began are
    left out; where the start is unknown, they count. Copies are then dropped on the way in, by keys
    that the stream forgets once no more copies within that time can come.
    """
    records = call_records(stream, lexicon)
    if lateness_days is not None:
        limit = F.col("event_start") + F.make_interval(days=F.lit(lateness_days))
        in_time = records.where(F.coalesce(F.col("loaded_at") <= limit, F.lit(True)))
        began = in_time.withColumn("began", F.coalesce("event_start", "loaded_at")).withWatermark("began", f"{lateness_days} days")
        records = began.dropDuplicatesWithinWatermark(["event_id", "loaded_at"]).drop("began")
    # An empty append makes the folder, and leaves a sink that is already there as it is.
    stream.sparkSession.createDataFrame([], records.schema).write.mode("append").parquet(os.path.join(sink, "batch_id=-1"))

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    query = (records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_latest_calls(spark: SparkSession, sink: str, lexicon: Lexicon | None = None) -> DataFrame:
    """The current record of every call."""
    schema = T.StructType([*RECORD_FIELDS, *[T.StructField(name, T.LongType()) for name in (lexicon.names if lexicon else [])]])
    records = spark.read.schema(schema).parquet(sink).select(*schema.names)
    return dedup.latest_per_key(records, ["event_id"], F.col("loaded_at"))


def theme_counts_from_records(records: DataFrame, tables: Tables, window: DateWindow, lexicon: Lexicon) -> DataFrame:
    """Per-call theme counts (the ten call keys) from current call records and the static lookups."""
    current = records.where(F.col("eligible") & (F.col("n_sentences") > 0)
                            & (F.col("call_date") >= F.lit(window.start)) & (F.col("call_date") < F.lit(window.end)))
    ctx = core.context_for_keys(enrich.deal_days(current), tables, window)
    rows = current.join(ctx, ["opportunity_id", "call_date"])
    return rows.groupBy(*CALL_KEYS).agg(*[F.sum(t).cast("long").alias(t) for t in lexicon.names])


def call_dedup_view(records: DataFrame) -> DataFrame:
    return records.select("event_id", "loaded_at", "event_start", "opportunity_id", "has_transcript",
                          "n_transcripts")


def daily_theme_share(counts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per call day, classified sub-region and theme: distinct calls and the rounded share raising it."""
    staged = filters.filter_classified(counts)
    long = aggregates.long_theme_shares(staged, ["call_date", "apac_subregion"], lexicon.names)
    return long.select("call_date", "apac_subregion", "theme", "total_calls", "share")


def run_quote_feed(stream: DataFrame, tables: Tables, window: DateWindow, sink: str, checkpoint: str,
                   pattern: str = config.QUOTE_PATTERN) -> None:
    """Appends matching prospect quotes of each new delivery, plus a delivery log, per micro-batch.

    Copies from earlier batches are found in the log, so the stream itself remembers nothing. A batch
    reads only the part of the log that was loaded at the same time as its own rows.
    """
    keys, log = ["event_id", "loaded_at"], os.path.join(sink, "deliveries")
    texts = speech.texts(speech.prospect_sentences_array("transcript_details", "attendee_details"))
    in_window = F.coalesce(in_utc_day_range("event_start", window.start, window.end), F.lit(False))
    hits = F.when(is_eligible() & in_window, F.filter(texts, lambda t: matches_lowered(t, pattern)))

    # An empty append makes the log, and leaves one that is already there as it is.
    stream.sparkSession.createDataFrame([], stream.select(*keys).schema).write.mode("append").parquet(os.path.join(log, "batch_id=-1"))

    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}"
        arrived = stored(batch.dropDuplicates(keys).select(
            *keys, utc_date("event_start").alias("call_date"), "opportunity_id", hits.alias("hits")), "arrived")
        loaded = arrived.agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).first()
        earlier = batch.sparkSession.read.parquet(log).where(
            (F.col("batch_id") < batch_id) & F.col("loaded_at").between(F.lit(loaded["first"]), F.lit(loaded["last"])))
        rows = stored(arrived.join(earlier, keys, "left_anti"), "deliveries")
        rows.select(*keys).write.mode("overwrite").parquet(os.path.join(log, part))
        found = rows.where(F.size("hits") > 0)
        ctx = core.context_for_keys(enrich.deal_days(found), tables, window)
        quotes = found.join(ctx, ["opportunity_id", "call_date"]).select(
            "event_id", "loaded_at", "call_date", "apac_subregion", "current_stage_name", F.explode("hits").alias("speaker_text"))
        quotes.write.mode("overwrite").parquet(os.path.join(sink, "quotes", part))

    query = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_quote_feed(spark: SparkSession, sink: str) -> DataFrame:
    """Quotes of each call's latest delivery."""
    deliveries = spark.read.parquet(os.path.join(sink, "deliveries"))
    latest = dedup.latest_load_per_call(deliveries)
    quotes = spark.read.parquet(os.path.join(sink, "quotes"))
    return quotes.join(latest, ["event_id", "loaded_at"], "left_semi").select(
        "event_id", "call_date", "apac_subregion", "current_stage_name", "speaker_text")


__all__ = [
    "call_dedup_view",
    "call_records",
    "daily_theme_share",
    "read_call_stream",
    "read_latest_calls",
    "read_quote_feed",
    "run_latest_calls",
    "run_quote_feed",
    "theme_counts_from_records",
]
