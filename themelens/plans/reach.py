"""How many different accounts raised each theme, for any window, from small daily summaries.

A summary is a sketch of the set of accounts. Sketches of any days can be merged, and an account that
is in several of them, or in one twice, still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..config import DateWindow
from ..operators import filters
from ..operators.themes import Lexicon
from ..session import stored
from ..sources import Tables
from . import core, loads

SUMMARY = "call_date date, apac_subregion string, theme string, accounts binary"
#: Base-two logarithm of a sketch's buckets: a standard error of about 1.6 % in at most 4 KB.
SKETCH_SIZE = 12


def write_account_summaries(tables: Tables, window: DateWindow, store: str, lexicon: Lexicon | None = None) -> None:
    """Adds a summary per call date of the window, classified sub-region and theme to ``store``.

    A date that is written again, for instance after late calls, gains what is new.
    """
    lexicon = lexicon or core.lexicon_of(tables)
    rows = core.call_theme_rows(tables, window, lexicon, only=filters.filter_classified)
    # Written with the number of sentences: without it, Spark plans the theme matching in a way that it can't run.
    rows = stored(rows.select("call_date", "apac_subregion", "account_id", "n_sentences", *lexicon.names), "account-themes")
    raised = F.array_compact(F.array(*[F.when(F.col(n) >= 1, F.lit(n)) for n in lexicon.names]))
    mentions = rows.select("call_date", "apac_subregion", "account_id", F.explode(raised).alias("theme")).distinct()
    loads.publish(store, {"accounts": mentions.groupBy("call_date", "apac_subregion", "theme").agg(
        F.hll_sketch_agg("account_id", SKETCH_SIZE).alias("accounts"))})


def theme_account_reach(spark: SparkSession, store: str, window: DateWindow, days: int = config.ROLLING_DAYS) -> DataFrame:
    """For every day of ``window``: about how many accounts raised each theme in the ``days`` days before it."""
    summaries = loads.read(spark, store, "accounts", SUMMARY)
    series = ["apac_subregion", "theme"]
    asked = summaries.select(*series).distinct().select(
        F.explode(F.sequence(F.lit(window.start), F.date_sub(F.lit(window.end), 1))).alias("day"), *series)
    # Sketches are merged inside the window frame, so none is copied to the days it counts for.
    both = summaries.withColumnRenamed("call_date", "day").unionByName(asked.withColumn("accounts", F.lit(None).cast("binary")))
    place = F.unix_date("day")
    before = Window.partitionBy(*series).orderBy(place).rangeBetween(-days, -1)
    merged = both.select("day", *series, "accounts", F.hll_union_agg("accounts").over(before).alias("merged"))
    return merged.where(F.col("accounts").isNull()).select("day", *series, F.hll_sketch_estimate("merged").alias("accounts")).where(
        "accounts > 0")
