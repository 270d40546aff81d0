"""Themes over the life of a deal: in which order they come up, and how soon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..config import DateWindow
from ..operators.themes import Lexicon
from ..session import stored
from ..sources import Tables
from . import core, follow_up


def _next_mentions(calls: DataFrame, themes: int) -> DataFrame:
    """Adds ``following``: per theme, the place (``day, event_id``) of the deal's next call that stresses it.

    Calls are lined up day by day, then the days of a deal, so a deal with very many calls is never
    sorted as a whole.
    """
    def nearest(of: list[Column], window) -> Column:
        return F.array(*[F.last(c, ignorenulls=True).over(window) for c in of])

    here = [F.when(F.col("raised")[i], F.struct("day", "event_id")) for i in range(themes)]
    later_that_day = Window.partitionBy("opportunity_id", "day").orderBy(F.desc("event_id")).rowsBetween(Window.unboundedPreceding, -1)
    days = calls.groupBy("opportunity_id", "day").agg(F.array(*[F.min(c) for c in here]).alias("first"))
    later_days = Window.partitionBy("opportunity_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("opportunity_id", "day", nearest([F.col("first")[i] for i in range(themes)], later_days).alias("later"))
    placed = calls.withColumn("same_day", nearest(here, later_that_day)).join(days, ["opportunity_id", "day"])
    return placed.select("opportunity_id", "day", "event_id",
                         F.zip_with("same_day", "later", lambda a, b: F.coalesce(a, b)).alias("following"))


def frequent_theme_sequences(tables: Tables, window: DateWindow, min_share: float = 0.1, min_deals: int = 20,
                             lexicon: Lexicon | None = None, min_hits: int = config.INTENSE_HITS) -> DataFrame:
    """Orders of two or more themes that many deals show over their calls, and how those deals end.

    Sequences grow by one theme a round. A deal is carried along as the earliest call that completes
    the sequence, and moves on to its next call with the added theme, so a round is one join on
    single calls. The rounds end when no sequence is frequent.
    """
    lexicon = lexicon or core.lexicon_of(tables)
    spark, names = tables.calls.sparkSession, lexicon.names
    calls = stored(follow_up.deal_calls(tables, window, lexicon, min_hits), "deal-calls")
    stages = calls.select("opportunity_id", F.explode("stages").alias("stage")).groupBy("opportunity_id").agg(
        F.min("stage").alias("low"), F.max("stage").alias("high"))
    ended = [((F.col("low") == stage) & (F.col("high") == stage)).alias(name) for stage, name in
             (("Closed Won", "won"), ("Closed Lost", "lost"))]
    deals = stored(stages.select("opportunity_id", *ended), "deals")
    n_deals = deals.count()
    needed = max(min_deals, 1)
    stressing = stored(calls.where(F.exists("raised", lambda x: x)), "stressing-calls")
    following = stored(_next_mentions(stressing, len(names)), "next-mentions")

    first = [F.min(F.when(F.col("raised")[i], F.struct("day", "event_id"))) for i in range(len(names))]
    step = stressing.groupBy("opportunity_id").agg(F.array(*first).alias("following")).join(deals, "opportunity_id").select(
        "opportunity_id", "won", "lost", F.lit("").alias("prefix"), "following")
    theme = F.array(*map(F.lit, names))
    found = spark.createDataFrame([], "sequence string, n_themes int, n_deals long, share double, n_won long, n_lost long")
    length = 1
    while True:
        shown = step.select("opportunity_id", "won", "lost", "prefix", F.posexplode("following").alias("theme", "place")).where(
            "place IS NOT NULL").select("opportunity_id", "won", "lost", "place", F.concat(
                "prefix", F.element_at(theme, F.col("theme") + 1)).alias("sequence"))
        shown = stored(shown, "sequences")
        counts = shown.groupBy("sequence").agg(F.count("*").alias("n_deals"), F.count_if("won").alias("n_won"),
                                               F.count_if("lost").alias("n_lost"))
        frequent = stored(counts.withColumn("share", F.col("n_deals") / F.lit(n_deals)).where(
            (F.col("n_deals") >= needed) & (F.col("share") >= min_share)), "frequent-sequences")
        if frequent.isEmpty():
            return found
        if length > 1:
            found = found.unionByName(frequent.withColumn("n_themes", F.lit(length)))
        kept = shown.join(frequent.select("sequence"), "sequence", "left_semi").select(
            "opportunity_id", "won", "lost", F.concat("sequence", F.lit(" > ")).alias("prefix"), "place.*")
        step = kept.join(following, ["opportunity_id", "day", "event_id"])
        length += 1


def time_to_first_theme(tables: Tables, window: DateWindow, lexicon: Lexicon | None = None) -> DataFrame:
    """Per theme and day since a deal's first call: the estimated share of deals that have raised it by then.

    Deals that haven't raised a theme count as followed up to their last call (Kaplan-Meier estimate).
    """
    lexicon = lexicon or core.lexicon_of(tables)
    names = lexicon.names
    calls = follow_up.deal_calls(tables, window, lexicon)
    deals = calls.groupBy("opportunity_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last"),
        F.array(*[F.min(F.when(F.col("raised")[i], F.col("day"))) for i in range(len(names))]).alias("raised"))
    followed = deals.select("first", "last", F.posexplode("raised").alias("theme", "on")).select(
        F.element_at(F.array(*map(F.lit, names)), F.col("theme") + 1).alias("theme"),
        F.date_diff(F.coalesce("on", "last"), "first").alias("day"), F.col("on").isNotNull().alias("raised"))
    ends = followed.groupBy("theme", "day").agg(F.count("*").alias("n"), F.count_if("raised").alias("n_first"))
    # A row per theme and day is left, so the running figures are small.
    from_here = Window.partitionBy("theme").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    rows = ends.withColumn("n_followed", F.sum("n").over(from_here)).where("n_first > 0")
    so_far = Window.partitionBy("theme").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    left = F.aggregate(F.collect_list(F.struct("n_first", "n_followed")).over(so_far), F.lit(1.0),
                       lambda share, day: share * (1 - day["n_first"] / day["n_followed"]))
    return rows.select("theme", "day", "n_followed", "n_first", (1 - left).alias("share_by_day"))
