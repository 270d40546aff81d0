"""Data checks behind the reports: validation, duplicates, orphans, gaps, the filter funnel.

Per-call checks are computed inside each call row (array functions) and only the
small results are shuffled; checks that need the deals or snapshots work on
distinct ``(opportunity_id, call_date)`` keys first, so a deal carrying a large share
of the calls does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..config import DateWindow
from ..functions import speech, utc_date
from ..operators import dedup, enrich, filters
from ..operators.partitioning import broadcast_if_small
from ..sources import Tables
from . import core


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _non_empty(arr: str) -> Column:
    return _flag(F.size(arr) > 0)


def validation_reasons() -> Column:
    """Array of the rule codes a call row breaks, in rule order (empty when clean)."""
    td_empty = F.col("transcript_details").isNull() | (F.size("transcript_details") == 0)
    rules = [
        ("null_start", F.col("event_start").isNull()),
        ("bad_duration", F.col("call_duration_minutes").isNull() | (F.col("call_duration_minutes") < 0)),
        ("flag_mismatch", (_flag(F.col("has_transcript")) & td_empty)
         | (_flag(~F.col("has_transcript")) & _non_empty("transcript_details"))),
        ("null_flag", F.col("has_transcript").isNull()),
        ("no_opportunity", F.col("opportunity_id").isNull()),
        ("no_attendees", F.col("attendee_details").isNull() | (F.size("attendee_details") == 0)),
        ("null_employee_email", _flag(F.exists(
            "attendee_details", lambda a: _flag(a["is_employee"]) & a["attendee_email"].isNull()))),
    ]
    tagged = F.array(*[F.when(_flag(cond), F.lit(code)) for code, cond in rules])
    return F.filter(tagged, lambda x: x.isNotNull())


def split_valid_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean rows unchanged, failing rows with a ``reasons`` column)``."""
    tagged = calls.withColumn("reasons", validation_reasons())
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return clean, bad


def calls_validation_quarantine(tables: Tables) -> DataFrame:
    """Call rows breaking at least one rule, with the reasons."""
    _, bad = split_valid_calls(tables.calls)
    return bad.select("event_id", "loaded_at", "reasons")


def quarantine_calls(tables: Tables, quarantine_path: str) -> DataFrame:
    """Writes the failing rows with their reasons to ``quarantine_path``; returns the clean rows."""
    clean, bad = split_valid_calls(tables.calls)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return clean


def calls_latest_delivery(tables: Tables) -> DataFrame:
    """One current row per call: the delivery with the greatest ``loaded_at``."""
    return dedup.current_calls(tables.calls)


def opportunity_key_conflicts(tables: Tables) -> DataFrame:
    """Deals listed more than once, with their distinct stage names."""
    grouped = tables.opportunities.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("current_stage_name")).alias("stages"),
    )
    return grouped.where(F.col("n_rows") >= 2).select(
        "opportunity_id", "n_rows", F.size("stages").cast("long").alias("n_stages"), "stages"
    )


def snapshot_role_conflicts(tables: Tables) -> DataFrame:
    """User-days whose snapshot holds two or more distinct roles."""
    grouped = tables.user_snapshots.groupBy("date", "user_id").agg(
        F.array_sort(F.collect_set("user_role")).alias("roles"), F.count(F.lit(1)).alias("n_rows")
    )
    return grouped.where(F.size("roles") >= 2).select("date", "user_id", "roles", "n_rows")


def owner_snapshot_gaps(tables: Tables, window: DateWindow) -> DataFrame:
    """Calls whose deal owner has no role snapshot on the call's day."""
    calls = filters.filter_date_window(tables.calls, window.start, window.end)
    calls = calls.select("event_id", "opportunity_id", utc_date("event_start").alias("call_date"))
    keys = enrich.deal_days(calls)
    owners = keys.join(tables.opportunities.where(F.col("owner_id").isNotNull())
                       .select("opportunity_id", "owner_id"), "opportunity_id")
    snaps = enrich.owner_roles_on_day(tables.user_snapshots, window).select("user_id", "date").distinct()
    gaps = owners.join(snaps, (owners["owner_id"] == snaps["user_id"]) & (owners["call_date"] == snaps["date"]),
                       "left_anti")
    return calls.join(gaps, ["opportunity_id", "call_date"]).select(
        "event_id", "call_date", "opportunity_id", "owner_id").distinct()


def orphan_call_deals(tables: Tables) -> DataFrame:
    """Calls with a NULL deal id or a deal id missing from the deal table."""
    calls = tables.calls.select("event_id", "opportunity_id", utc_date("event_start").alias("call_date"))
    known = tables.opportunities.select("opportunity_id").distinct()
    unknown_ids = calls.where(F.col("opportunity_id").isNotNull()).select("opportunity_id").distinct() \
        .join(known, "opportunity_id", "left_anti")
    unknown = calls.join(broadcast_if_small(unknown_ids, 1_000_000), "opportunity_id", "left_semi") \
        .withColumn("is_null", F.lit(False))
    nulls = calls.where(F.col("opportunity_id").isNull()).withColumn("is_null", F.lit(True))
    both = unknown.unionByName(nulls)
    return both.groupBy("event_id").agg(
        F.when(F.max("is_null"), F.lit("null_id")).otherwise(F.lit("unknown_id")).alias("reason"),
        F.max("call_date").alias("call_date"),
    )


FUNNEL_STEPS = (
    "in_window",
    "transcribed",
    "long_enough",
    "has_deal",
    "has_account",
    "has_owner_snapshot",
    "has_role",
    "apac_role",
    "has_long_sentence",
    "has_prospect_sentence",
)


def deal_day_levels(keys: DataFrame, tables: Tables, window: DateWindow,
                    region: str = config.REP_REGION) -> DataFrame:
    """Per ``(opportunity_id, call_date)``: how far along the join chain some path gets (0–5).

    0 no deal, 1 deal, 2 account, 3 owner snapshot that day, 4 known role, 5 role in ``region``.
    """
    opps = tables.opportunities.select("opportunity_id", "account_id", "owner_id", F.lit(1).alias("_o"))
    accts = tables.accounts.select("account_id", F.lit(1).alias("_a"))
    snaps = enrich.owner_roles_on_day(tables.user_snapshots, window).withColumn("_s", F.lit(1))
    roles = tables.user_roles.select("user_role", (F.col("region") == F.lit(region)).alias("_apac"),
                                     F.lit(1).alias("_r"))
    df = keys.join(opps, "opportunity_id", "left").join(accts, "account_id", "left")
    df = df.join(snaps, (df["owner_id"] == snaps["user_id"]) & (df["call_date"] == snaps["date"]), "left")
    df = df.join(broadcast_if_small(roles), "user_role", "left")
    # A path gets only as far as its first missing link: a snapshot found through a deal
    # whose account is missing does not count, since the inner joins drop that path.
    level = (F.when(F.col("_o").isNull(), 0).when(F.col("_a").isNull(), 1).when(F.col("_s").isNull(), 2)
             .when(F.col("_r").isNull(), 3).when(F.coalesce(F.col("_apac"), F.lit(False)), 5).otherwise(4))
    return df.groupBy("opportunity_id", "call_date").agg(F.max(level).alias("level"))


def call_filter_funnel(tables: Tables, window: DateWindow) -> DataFrame:
    """Distinct calls left after each step of the prospect-sentence job, in order."""
    calls = filters.filter_date_window(tables.speech_calls, window.start, window.end)
    calls = calls.withColumn("call_date", utc_date("event_start"))
    sentences = speech.all_sentences("transcript_details")
    long_ones = F.filter(sentences, lambda s: F.length(s["speaker_text"]) >= F.lit(config.MIN_SENTENCE_CHARS))
    emails = speech.employee_emails("attendee_details")
    rows = calls.select(
        "event_id", "opportunity_id", "call_date",
        _flag(F.col("has_transcript") & (F.size("transcript_details") > 0)).alias("s2"),
        _flag(F.col("call_duration_minutes") >= F.lit(config.MIN_DURATION_MINUTES)).alias("s3"),
        _flag(F.size(long_ones) > 0).alias("s9"),
        _flag(F.exists(long_ones, lambda s: speech.not_in_list(s["speaker_email"], emails))).alias("s10"),
    )
    keys = enrich.deal_days(rows.where(F.col("s2") & F.col("s3")))
    levels = deal_day_levels(keys, tables, window)
    joined = rows.join(levels, ["opportunity_id", "call_date"], "left")
    lvl = F.coalesce(F.col("level"), F.lit(0))
    step = (F.when(~F.col("s2"), 1).when(~F.col("s3"), 2).when(lvl < 5, 3 + lvl)
            .when(~F.col("s9"), 8).when(~F.col("s10"), 9).otherwise(10))
    per_call = joined.groupBy("event_id").agg(F.max(step).alias("reached"))
    counts = per_call.agg(*[F.count_if(F.col("reached") >= i + 1).alias(f"_c{i}") for i in range(10)])
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"),
                               F.col(f"_c{i}").alias("calls")) for i, name in enumerate(FUNNEL_STEPS)])
    return counts.select(F.inline(steps))


def late_arrival_summary(tables: Tables) -> DataFrame:
    """Per call day: rows, rows landing two or more days late, the largest lag and the late share."""
    calls = tables.calls.where(F.col("event_start").isNotNull())
    lag = F.floor((F.unix_micros("loaded_at") - F.unix_micros("event_start")) / F.lit(86_400_000_000))
    rows = calls.select(utc_date("event_start").alias("call_date"), lag.cast("long").alias("lag_days"))
    return rows.groupBy("call_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag_days") >= 2).alias("n_late"),
        F.max("lag_days").alias("max_lag_days"),
    ).withColumn("p_late", F.col("n_late") / F.col("n_rows"))


def duplicate_transcript_calls(tables: Tables) -> DataFrame:
    """Calls (latest delivery) carrying the same transcript two or more times."""
    present = F.filter(F.transform("transcript_details", lambda t: t["full_transcript"]), lambda x: x.isNotNull())
    n_sentences = F.aggregate("transcript_details", F.lit(0).cast("long"),
                              lambda acc, t: acc + F.coalesce(F.size(t["full_transcript"]).cast("long"),
                                                              F.lit(0).cast("long")))
    per_row = tables.calls.select(
        "event_id", "loaded_at",
        F.size("transcript_details").cast("int").alias("n_transcripts"),
        F.size(present).alias("_present"),
        F.size(F.array_distinct(present)).cast("int").alias("n_distinct"),
        F.greatest(n_sentences, F.lit(0).cast("long")).alias("n_sentences"),
    )
    current = dedup.keep_latest_rows(per_row, tables.calls.select("event_id", "loaded_at"))
    return current.where(F.col("_present") > F.col("n_distinct")).select(
        "event_id", "n_transcripts", "n_distinct", "n_sentences")


def transcript_text_profile(tables: Tables) -> DataFrame:
    """Per call day: sentence counts, NULL, short and long texts, non-ASCII and odd line breaks."""
    calls = tables.speech_calls.where(F.col("event_start").isNotNull())
    s = speech.all_sentences("transcript_details")

    def count(pred) -> Column:
        return F.coalesce(F.size(F.filter(s, pred)), F.lit(0)).cast("long")

    per_row = calls.select(
        utc_date("event_start").alias("call_date"),
        F.coalesce(F.size(s), F.lit(0)).cast("long").alias("n"),
        count(lambda x: x["speaker_text"].isNull()).alias("nul"),
        count(lambda x: F.length(x["speaker_text"]) < 30).alias("short"),
        count(lambda x: F.length(x["speaker_text"]) > 1000).alias("long"),
        count(lambda x: x["speaker_text"].rlike("[^\\x00-\\x7F]")).alias("nonascii"),
        count(lambda x: x["speaker_text"].rlike("[\\r\\u2028]")).alias("odd"),
        F.array_max(F.transform(s, lambda x: F.length(x["speaker_text"]))).alias("mx"),
    )
    return per_row.groupBy("call_date").agg(
        F.sum("n").alias("n_sentences"), F.sum("nul").alias("n_null_text"), F.sum("short").alias("n_short"),
        F.sum("long").alias("n_long"), F.sum("nonascii").alias("n_non_ascii"), F.sum("odd").alias("n_odd_breaks"),
        F.max("mx").cast("long").alias("max_chars"),
    ).where(F.col("n_sentences") > 0)
