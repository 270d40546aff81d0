"""Per-entity theme profiles, talk ratios, engagement and sentence-level views.

Everything here starts from the core pipeline's narrow rows (per call row counts
joined to the deal-day context) or from the sentence rows with their text pruned,
so the shuffles move numbers and keys rather than transcripts wherever the output
allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..config import DateWindow
from ..functions import speech, utc_date
from ..operators import dedup, enrich, filters, ordering
from ..operators.themes import Lexicon, matched_theme_names
from ..session import stored
from ..sources import Tables
from . import core

EMPTY_LEXICON = Lexicon(())


def _theme_structs(theme_names: Sequence[str], fields: dict[str, str]) -> Column:
    """An array with one struct per theme, for turning wide per-theme columns into rows."""
    return F.array(*[
        F.struct(F.lit(t).alias("theme"), *[F.col(pattern.format(i=i)).alias(name) for name, pattern in fields.items()])
        for i, t in enumerate(theme_names)
    ])


def entity_theme_profile(rows: DataFrame, entity: str, theme_names: Sequence[str],
                         with_hits: bool = False, with_share: bool = False) -> DataFrame:
    """Per entity and theme: distinct calls, calls raising the theme, and optionally hits and share.

    Two plain aggregations instead of 22 distinct counts: first per (entity, call),
    then per entity, so no ``Expand`` multiplies the rows.
    """
    per_call = rows.groupBy(entity, "event_id").agg(*[F.sum(t).alias(t) for t in theme_names],
                                                    *_sentences_sum(rows))
    if "n_sentences" in rows.columns:
        per_call = per_call.where(F.col("n_sentences") > 0)
    aggs = [F.count(F.lit(1)).alias("n_calls")]
    aggs += [F.count_if(F.col(t) >= 1).alias(f"_r{i}") for i, t in enumerate(theme_names)]
    fields = {"calls_raising": "_r{i}"}
    if with_hits:
        aggs += [F.sum(t).cast("long").alias(f"_h{i}") for i, t in enumerate(theme_names)]
        fields["sentence_hits"] = "_h{i}"
    per_entity = per_call.groupBy(entity).agg(*aggs)
    long = per_entity.select(entity, "n_calls", F.inline(_theme_structs(theme_names, fields)))
    cols = [entity, "theme", "n_calls", "calls_raising"]
    if with_hits:
        cols.append("sentence_hits")
    out = long.select(*cols)
    if with_share:
        out = out.withColumn("share", F.col("calls_raising") / F.col("n_calls"))
    return out


def _sentences_sum(rows: DataFrame) -> list:
    return [F.sum("n_sentences").alias("n_sentences")] if "n_sentences" in rows.columns else []


def deal_theme_profile(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Per deal and theme: calls, calls raising it and sentence hits, over the window.

    The deal of a call is that of its latest delivery.
    """
    lexicon = lexicon or core.lexicon_of(tables)
    counts = core.call_theme_counts(tables, window, lexicon)
    latest = dedup.latest_per_key(tables.calls.select("event_id", "loaded_at", "opportunity_id"),
                                  ["event_id"], F.col("loaded_at")).select("event_id", "opportunity_id")
    rows = counts.join(latest, "event_id")
    return entity_theme_profile(rows, "opportunity_id", lexicon.names, with_hits=True)


def account_theme_profile(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Per account and theme: share of the account's calls raising the theme."""
    lexicon = lexicon or core.lexicon_of(tables)
    rows = core.call_theme_rows(tables, window, lexicon)
    return entity_theme_profile(rows, "account_id", lexicon.names, with_share=True)


def owner_theme_profile(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Per deal owner and theme: share of the owner's calls raising the theme."""
    lexicon = lexicon or core.lexicon_of(tables)
    rows = core.call_theme_rows(tables, window, lexicon)
    return entity_theme_profile(rows, "owner_id", lexicon.names, with_share=True)


def _sum_lengths(sentences: Column) -> Column:
    return F.aggregate(sentences, F.lit(0).cast("long"), lambda acc, s: acc + F.length(s["speaker_text"]))


def call_talk_ratio(tables: Tables, window: DateWindow) -> DataFrame:
    """Per call: employee and prospect sentences and characters, and the employee share of characters.

    A sentence is an employee's when its speaker e-mail is exactly one of the call's
    employee attendee e-mails; every other sentence with text is a prospect's.
    """
    calls = filters.filter_transcribed(filters.filter_date_window(tables.speech_calls, window.start, window.end))
    calls = calls.withColumn("call_date", utc_date("event_start"))
    emails = speech.employee_emails("attendee_details")
    spoken = F.filter(speech.all_sentences("transcript_details"), lambda s: s["speaker_text"].isNotNull())

    def is_emp(s: Column) -> Column:
        return F.coalesce(F.array_contains(emails, s["speaker_email"]), F.lit(False))

    per_row = calls.select(
        "event_id", "loaded_at", "call_date",
        F.filter(spoken, is_emp).alias("_emp"),
        F.filter(spoken, lambda s: ~is_emp(s)).alias("_pro"),
    ).select(
        "event_id", "loaded_at", "call_date",
        F.size("_emp").cast("long").alias("employee_sentences"),
        F.size("_pro").cast("long").alias("prospect_sentences"),
        _sum_lengths(F.col("_emp")).alias("employee_chars"),
        _sum_lengths(F.col("_pro")).alias("prospect_chars"),
    )
    latest = dedup.latest_per_key(per_row, ["event_id"], F.col("loaded_at"))
    total = F.col("employee_chars") + F.col("prospect_chars")
    return latest.select(
        "event_id", "call_date", "employee_sentences", "prospect_sentences", "employee_chars", "prospect_chars",
        F.when(total > 0, F.col("employee_chars") / total).alias("employee_share"),
    )


def talk_ratio_by_outcome(tables: Tables, window: DateWindow) -> DataFrame:
    """Average employee talk share by sub-region, segment bucket and closed outcome."""
    talk = call_talk_ratio(tables, window).where(F.col("employee_share").isNotNull())
    calls = core.eligible_calls(tables, window).select("event_id", "opportunity_id", "call_date").distinct()
    ctx = core.call_context(tables, window)
    staged = enrich.bucket_stage(calls.join(ctx, ["opportunity_id", "call_date"]))
    staged = core.restrict_to_reported(staged, config.CLOSED_STAGES)
    keys = ["apac_subregion", "segment_bucket", "stage_group"]
    groups = staged.select(*keys, "event_id").distinct()
    return groups.join(talk.select("event_id", "employee_share"), "event_id").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_calls"), F.avg("employee_share").alias("avg_employee_share")
    )


def prospect_engagement_per_call(tables: Tables, window: DateWindow) -> DataFrame:
    """Per call: prospect sentences, distinct speaking prospects, characters and the longest sentence."""
    detail = core.prospect_sentences_detail(tables, window)
    return detail.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_sentences"),
        F.count_distinct("speaker_email").alias("n_speakers"),
        F.sum("n_chars").cast("long").alias("total_chars"),
        F.max("n_chars").cast("long").alias("longest_chars"),
    )


def multi_theme_sentences(tables: Tables, window: DateWindow, min_themes: int = 4,
                          lexicon: Lexicon | None = None) -> DataFrame:
    """Prospect sentences matching at least ``min_themes`` themes, with the theme names."""
    lexicon = lexicon or core.lexicon_of(tables)

    def tag(sentences: DataFrame) -> DataFrame:
        tagged = sentences.withColumn("themes", matched_theme_names("speaker_text", lexicon))
        tagged = tagged.withColumn("n_themes", F.size("themes"))
        return tagged.where(F.col("n_themes") >= F.lit(min_themes))

    detail = core.prospect_sentences_detail(tables, window, before_join=tag)
    return detail.select("event_id", "call_date", "speaker_text", F.col("n_themes").cast("int"), "themes")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    spread_by: str, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with ``rank`` from 1.

    Two rounds so a large group never sorts in one task: each group is first split
    into ``buckets`` parts by a hash of ``spread_by``, each part keeps its own top
    ``k``, and the final ranking sorts at most ``k × buckets`` rows per group.
    """
    part = (F.abs(F.xxhash64(F.col(spread_by))) % F.lit(buckets)).alias("_part")
    staged = df.withColumn("_part", part)
    w1 = Window.partitionBy(*group, "_part").orderBy(*order)
    pre = staged.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_part")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)


def theme_quotes_per_theme(tables: Tables, window: DateWindow, k: int = 20,
                           lexicon: Lexicon | None = None) -> DataFrame:
    """The latest ``k`` prospect quotes for every theme, ranked from 1."""
    lexicon = lexicon or core.lexicon_of(tables)

    def tag(sentences: DataFrame) -> DataFrame:
        tagged = sentences.withColumn("_themes", matched_theme_names("speaker_text", lexicon))
        return tagged.where(F.size("_themes") > 0)

    detail = stored(core.prospect_sentences_detail(tables, window, before_join=tag).select(
        "_themes", "event_id", "call_date", "apac_subregion", "current_stage_name", "speaker_text"), "theme-sentences")
    # The latest days that hold k quotes decide; older ones are never sorted.
    days = detail.select(F.explode("_themes").alias("theme"), "call_date").groupBy("theme", "call_date").agg(F.count("*").alias("n"))
    later = Window.partitionBy("theme").orderBy(F.desc("call_date")).rowsBetween(Window.unboundedPreceding, -1)
    latest = days.withColumn("later", F.coalesce(F.sum("n").over(later), F.lit(0))).where(F.col("later") < k)
    quotes = detail.withColumn("theme", F.explode("_themes")).drop("_themes").join(
        F.broadcast(latest.select("theme", "call_date")), ["theme", "call_date"], "left_semi")
    top = top_k_per_group(quotes, ["theme"], ordering.quote_order(), k, spread_by="event_id")
    return top.select("theme", "rank", "call_date", "apac_subregion", "current_stage_name", "speaker_text")


def _sentence_count_rows(tables: Tables, window: DateWindow, extra: Sequence[str] = ()) -> DataFrame:
    """Per call row and context: ``n_sentences`` surviving, no theme work."""
    return core.call_theme_rows(tables, window, EMPTY_LEXICON, extra_call_columns=extra)


def _calls_with_sentences() -> Column:
    """Distinct calls among rows that carry at least one prospect sentence."""
    return F.count_distinct(F.when(F.col("n_sentences") > 0, F.col("event_id"))).alias("n_calls")


def stage_segment_mix(tables: Tables, window: DateWindow) -> DataFrame:
    """Calls and prospect sentences by sub-region, segment bucket and stage group."""
    rows = enrich.bucket_stage(_sentence_count_rows(tables, window))
    out = rows.groupBy("apac_subregion", "segment_bucket", "stage_group").agg(
        _calls_with_sentences(), F.sum("n_sentences").cast("long").alias("n_sentences"))
    return out.where(F.col("n_sentences") > 0)


def theme_term_coverage(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Per theme: matching prospect sentences, distinct calls, and share of all prospect sentences."""
    lexicon = lexicon or core.lexicon_of(tables)
    names = lexicon.names
    rows = core.call_theme_rows(tables, window, lexicon)
    per_call = rows.groupBy("event_id").agg(F.sum("n_sentences").alias("n_sentences"),
                                            *[F.sum(t).alias(t) for t in names]).where(F.col("n_sentences") > 0)
    totals = per_call.agg(
        F.coalesce(F.sum("n_sentences"), F.lit(0)).cast("long").alias("_all"),
        *[F.coalesce(F.sum(t), F.lit(0)).cast("long").alias(f"_s{i}") for i, t in enumerate(names)],
        *[F.count_if(F.col(t) >= 1).alias(f"_c{i}") for i, t in enumerate(names)],
    )
    long = totals.select("_all", F.inline(_theme_structs(names, {"n_sentences": "_s{i}", "n_calls": "_c{i}"})))
    ids = lexicon.theme_table(tables.calls.sparkSession)
    return ids.join(F.broadcast(long), "theme").select(
        "theme_id", "theme", "n_sentences", "n_calls",
        F.when(F.col("_all") > 0, F.col("n_sentences") / F.col("_all")).alias("share_of_sentences"),
    )


def unmapped_label_values(tables: Tables, window: DateWindow) -> DataFrame:
    """Raw sub-region, segment and stage values that fall to the fallback labels."""
    rows = enrich.bucket_stage(_sentence_count_rows(tables, window))
    parts = [
        ("subregion", "account_subregion", F.col("apac_subregion") == F.lit(config.SUBREGION_FALLBACK)),
        ("segment", "rep_segment", F.col("segment_bucket") == F.lit(config.SEGMENT_FALLBACK)),
        ("stage", "current_stage_name", F.col("stage_group") == F.lit(config.STAGE_FALLBACK)),
    ]
    tagged = rows.select(
        "event_id", "n_sentences",
        F.explode(F.array(*[
            F.when(test, F.struct(F.lit(name).alias("mapping"), F.col(raw).alias("raw_value")))
            for name, raw, test in parts
        ])).alias("_m"),
    ).where(F.col("_m").isNotNull())
    out = tagged.groupBy(F.col("_m.mapping").alias("mapping"), F.col("_m.raw_value").alias("raw_value")).agg(
        F.sum("n_sentences").cast("long").alias("n_sentences"), _calls_with_sentences())
    return out.where(F.col("n_sentences") > 0)


def employee_exclusion_effect(tables: Tables, window: DateWindow) -> DataFrame:
    """Per qualifying call: long sentences before and after the employee exclusion."""
    calls = core.eligible_calls(tables, window)
    long_enough = F.filter(speech.all_sentences("transcript_details"),
                           lambda s: F.length(s["speaker_text"]) >= F.lit(config.MIN_SENTENCE_CHARS))
    emails = speech.employee_emails("attendee_details")
    per_row = calls.select(
        "event_id", "opportunity_id", "call_date", "loaded_at",
        F.size(long_enough).cast("long").alias("before"),
        F.size(F.filter(long_enough, lambda s: speech.not_in_list(s["speaker_email"], emails))).cast("long")
        .alias("after"),
        F.coalesce(F.exists("attendee_details",
                            lambda a: F.coalesce(a["is_employee"], F.lit(False)) & a["attendee_email"].isNull()),
                   F.lit(False)).alias("null_email_employee"),
    )
    ctx_keys = core.call_context(tables, window).select("opportunity_id", "call_date").distinct()
    qualifying = per_row.join(ctx_keys, ["opportunity_id", "call_date"], "left_semi")
    latest = dedup.latest_per_key(qualifying, ["event_id"], F.col("loaded_at"))
    return latest.select("event_id", "before", "after", (F.col("before") - F.col("after")).alias("removed"),
                         "null_email_employee")


def daily_call_volume(tables: Tables, window: DateWindow) -> DataFrame:
    """Analysed calls, prospect sentences and average duration per day and sub-region."""
    rows = _sentence_count_rows(tables, window, extra=("call_duration_minutes",))
    per_call = rows.groupBy("call_date", "apac_subregion", "event_id").agg(
        F.sum("n_sentences").alias("n"), F.max("call_duration_minutes").alias("d")).where(F.col("n") > 0)
    return per_call.groupBy("call_date", "apac_subregion").agg(
        F.count(F.lit(1)).alias("analysed_calls"), F.sum("n").cast("long").alias("sentences"),
        F.avg("d").alias("avg_duration"),
    )


def approx_sentence_length_quantiles(tables: Tables, window: DateWindow, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of prospect sentence length per sub-region."""
    detail = core.prospect_sentences_detail(tables, window)
    q = F.percentile_approx("n_chars", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = detail.groupBy("apac_subregion").agg(F.count(F.lit(1)).alias("n_sentences"), q.alias("_q"))
    return agg.select("apac_subregion", "n_sentences",
                      *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def approx_distinct_prospects(tables: Tables, window: DateWindow, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct prospect speakers per month and sub-region (HyperLogLog++)."""
    detail = core.prospect_sentences_detail(tables, window).where(F.col("speaker_email").isNotNull())
    month = F.trunc("call_date", "month").alias("month")
    return detail.groupBy(month, "apac_subregion").agg(
        F.approx_count_distinct("speaker_email", rsd).cast("long").alias("prospects"),
        F.count_distinct("event_id").alias("n_calls"),
    )
