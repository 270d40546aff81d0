"""What happens after a theme is raised: on the deal's next call, and in the next reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DateWindow
from ..functions import speech
from ..operators import dedup, enrich, filters
from ..operators.partitioning import keep_matches
from ..operators.themes import Lexicon, matched_theme_names
from ..session import stored
from ..sources import Tables
from . import core


def deal_calls(tables: Tables, window: DateWindow, lexicon: Lexicon, min_hits: int = 1) -> DataFrame:
    """The window's analysed calls that belong to a deal: ``event_id, opportunity_id, day, stages, raised``.

    ``day`` is the call's earliest date, ``stages`` its stage groups, ``raised`` tells per theme of
    the lexicon whether any of the call's rows counts at least ``min_hits``. The deal is that of the
    call's latest delivery.
    """
    deals = dedup.latest_per_key(tables.calls.select("event_id", "loaded_at", "opportunity_id"), ["event_id"],
                                 F.col("loaded_at")).where("opportunity_id IS NOT NULL").select("event_id", "opportunity_id")
    return core.call_themes_staged(tables, window, lexicon).groupBy("event_id").agg(
        F.min("call_date").alias("day"), F.collect_set("stage_group").alias("stages"),
        F.array(*[F.max(F.col(n) >= min_hits) for n in lexicon.names]).alias("raised")).join(deals, "event_id")


def _with_next_call(calls: DataFrame) -> DataFrame:
    """Pairs each call of a deal with the next one, as ``following``; a deal's last call drops out.

    Calls are lined up day by day, then the days of a deal, so a deal with very many calls
    is never sorted as a whole.
    """
    in_day = Window.partitionBy("opportunity_id", "day").orderBy("event_id")
    lined = calls.withColumns({"_next": F.lead("raised").over(in_day), "_place": F.row_number().over(in_day)})
    of_deal = Window.partitionBy("opportunity_id").orderBy("day")
    days = lined.where("_place = 1").select("opportunity_id", "day", F.lead("raised").over(of_deal).alias("_next_day"))
    following = F.coalesce("_next", "_next_day")
    return lined.join(days, ["opportunity_id", "day"]).withColumn("following", following).where("following IS NOT NULL")


def theme_carryover(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Per stage group and theme: how often the deal's next call raises it, after a call that did and one that did not."""
    lexicon = lexicon or core.lexicon_of(tables)
    names = lexicon.names
    calls = deal_calls(tables, window, lexicon)
    pairs = _with_next_call(calls).select(F.explode("stages").alias("stage_group"), "raised", "following")

    def count(i: int, first: bool, then: bool | None = None) -> Column:
        hit = F.col("raised")[i] if first else ~F.col("raised")[i]
        return F.count_if(hit if then is None else hit & F.col("following")[i])

    wide = pairs.groupBy("stage_group").agg(*[
        F.struct(F.lit(n).alias("theme"), count(i, True).alias("n_raised"), count(i, True, True).alias("n_again"),
                 count(i, False).alias("n_quiet"), count(i, False, True).alias("n_new")).alias(n) for i, n in enumerate(names)])
    long = wide.select("stage_group", F.inline(F.array(*names)))
    return long.select(
        "stage_group", "theme", "n_raised", "n_again", F.try_divide("n_again", "n_raised").alias("again_share"),
        "n_quiet", "n_new", F.try_divide("n_new", "n_quiet").alias("new_share"))


def _with_replies(transcripts: DataFrame) -> DataFrame:
    """Per prospect sentence of ``transcripts``: its number and text, the employee reply after it, how many sentences came first.

    ``sentences`` and ``emails`` hold a transcript's sentences and the call's employees; other columns are
    kept. Each run of employee sentences is joined once per transcript, and every sentence takes the first one after it.
    """
    keep = [c for c in transcripts.columns if c not in ("sentences", "emails")]
    said = F.transform("sentences", lambda s, i: F.struct(
        (i + 1).alias("no"), s["speaker_text"].alias("speaker_text"), s["speaker_email"].alias("speaker_email"),
        F.coalesce(F.exists("emails", lambda e: e == s["speaker_email"]), F.lit(False)).alias("staff")))
    spoken = transcripts.select(*keep, "emails", F.filter(said, lambda s: s["speaker_text"].isNotNull()).alias("spoken"))

    def edges(step: int) -> Column:
        """Places of the employee sentences that have no other one ``step`` places on."""
        return F.filter(F.transform("spoken", lambda s, i: F.when(
            s["staff"] & ~F.coalesce(F.get("spoken", i + step)["staff"], F.lit(False)), i)), lambda i: i.isNotNull())

    def run(first: Column, last: Column) -> Column:
        texts = F.transform(F.slice("spoken", first + 1, last - first + 1), lambda s: s["speaker_text"])
        return F.struct(first.alias("place"), F.array_join(texts, " ").alias("text"))

    runs = spoken.select(*keep, "emails", "spoken", F.zip_with(edges(-1), edges(1), run).alias("runs"))
    prospects = F.filter(F.transform("spoken", lambda s, i: F.struct(i.alias("place"), s.alias("said"))),
                         lambda s: speech.is_prospect_sentence(s["said"], F.col("emails")))
    rows = runs.select(*keep, "runs", F.explode(prospects).alias("of"))
    rows = rows.select(*keep, "of", F.get(F.filter("runs", lambda r: r["place"] > F.col("of.place")), F.lit(0)).alias("reply"))
    return rows.select(*keep, F.col("of.said.no").alias("sentence_no"), "of.said.speaker_text", F.col("reply.text").alias("reply_text"),
                       (F.col("reply.place") - F.col("of.place") - 1).alias("sentences_before_reply"))


def theme_replies(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Every prospect sentence that raises a theme, with the next thing the call's employees say.

    All of it happens inside the call row. Of repeated calls the latest delivery counts.
    """
    lexicon = lexicon or core.lexicon_of(tables)
    calls = filters.eligible_calls(dedup.current_calls(tables.speech_calls), window)
    rows = enrich.project_call_context(calls).select(
        "event_id", "call_date", speech.employee_emails("attendee_details").alias("emails"),
        F.posexplode("transcript_details").alias("at", "transcript")).where("transcript.full_transcript IS NOT NULL")
    said = _with_replies(rows.select("event_id", "call_date", (F.col("at") + 1).alias("transcript_no"), "emails",
                                     F.col("transcript.full_transcript").alias("sentences")))
    return said.withColumn("themes", matched_theme_names("speaker_text", lexicon)).select(
        "event_id", "call_date", "transcript_no", "sentence_no", F.explode("themes").alias("theme"),
        "speaker_text", "reply_text", "sentences_before_reply")


def open_deal_briefing(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Per open deal and theme its prospects raised: how often, when last, in which words, and the reply.

    A deal is open if all its rows are in an open stage. Repeated rows of calls and deals change nothing.
    """
    stages = enrich.bucket_stage(tables.opportunities).groupBy("opportunity_id").agg(
        F.bool_and(F.col("stage_group").isin("Early-Stage", "Late-Stage")).alias("open"))
    open_deals = stages.where("open").select("opportunity_id")
    current = dedup.latest_per_key(tables.calls.select("event_id", "loaded_at", "opportunity_id", "event_start"), ["event_id"],
                                   F.col("loaded_at")).join(open_deals, "opportunity_id", "left_semi")
    calls = stored(current.select("event_id", "opportunity_id", "event_start"), "open-calls")
    mentions = theme_replies(tables.with_calls(*[keep_matches(c, calls, ["event_id"]) for c in (tables.calls, tables.speech_calls)]),
                             window, lexicon)
    place = F.struct("event_start", "event_id", "transcript_no", "sentence_no")
    last = F.max_by(F.struct("call_date", "speaker_text", "reply_text"), place)
    return mentions.join(calls, "event_id").groupBy("opportunity_id", "theme").agg(
        F.count_distinct("event_id").alias("n_calls"), F.count("*").alias("n_mentions"),
        F.count_if(F.col("reply_text").isNull()).alias("n_unanswered"), last.alias("last")).select(
        "opportunity_id", "theme", "n_calls", "n_mentions", "n_unanswered", F.col("last.call_date").alias("last_call_date"),
        F.col("last.speaker_text").alias("last_quote"), F.col("last.reply_text").alias("last_reply"))
