"""An index from letter triples to the calls whose prospects use them, to answer many quote searches.

A search for ``black friday`` can only match calls in which all triples of those letters occur, so
it reads the speech of few calls. The store keeps three tables: ``deliveries``, every call row seen;
``speech``, the sentences of each analysed delivery, which it numbers; ``triples``, the numbers of the
deliveries that hold a triple, listed in one row per triple and block of neighbouring numbers. Deal and
role context is joined at the time of a search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..config import DateWindow
from ..functions import speech, utc_date
from ..functions.regex import matches_lowered, required_literal, top_level_alternatives
from ..operators import dedup, enrich, filters
from ..session import stored
from ..sources import Tables
from . import core, loads

SPEECH = "load string, number long, event_id long, loaded_at timestamp, call_date date, opportunity_id long, texts array<string>"
LISTS = "triple long, block long, places array<int>"
TRIPLES = f"load string, {LISTS}"
# Numbers in a block, and about how many letters are sorted at a time.
BLOCK = 1 << 10
SORTED_LETTERS = 2_000_000
QUOTE_COLUMNS = ("pattern", "event_id", "call_date", "apac_subregion", "current_stage_name", "rep_segment", "speaker_text")


def _triple_number(letters):
    """Three code points as one number."""
    first, second, third = letters
    return first << 42 | second << 21 | third


def _triple_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which of the numbered texts hold each triple of letters, for texts of one block at a time."""
    for batch in batches:
        numbers, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        sizes = np.array([len(text) for text in texts])
        parts = np.stack([numbers // BLOCK, np.cumsum(sizes) // SORTED_LETTERS])
        cuts = np.flatnonzero(np.diff(parts).any(axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(texts)]):
            points = np.frombuffer("".join(texts[start:end]).encode("utf-32-le"), np.uint32)
            place = np.repeat(numbers[start:end] % BLOCK, sizes[start:end])
            # Counted among the letters that occur, a triple and a place fit into one number, which sorts fast.
            used = np.zeros(0x110000, bool)
            used[points] = True
            letters, code = np.flatnonzero(used), (np.cumsum(used) - 1)[points]
            triple = (code[:-2] * len(letters) + code[1:-1]) * len(letters) + code[2:]
            keys = np.sort((triple * BLOCK + place[2:])[place[2:] == place[:-2]])
            keys = keys[np.diff(keys, prepend=-1) > 0]
            firsts = np.flatnonzero(np.diff(keys // BLOCK, prepend=-1))
            rest, third = np.divmod(keys[firsts] // BLOCK, len(letters) or 1)
            triples = _triple_number(letters[np.stack([*np.divmod(rest, len(letters) or 1), third])])
            places = pa.ListArray.from_arrays(pa.array(np.append(firsts, len(keys)), pa.int32()), pa.array(keys % BLOCK, pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(triples), pa.array(np.full(len(firsts), numbers[start] // BLOCK)), places],
                                             ["triple", "block", "places"])


def index_calls(calls: DataFrame, store: str, min_duration: float = config.MIN_DURATION_MINUTES,
                min_chars: int = config.MIN_SENTENCE_CHARS) -> None:
    """Adds the rows of ``calls`` that ``store`` hasn't indexed yet, in any order of loads."""
    keys = loads.new_deliveries(calls, store)
    if keys.isEmpty():
        return
    new = loads.calls_of(filters.filter_min_duration(filters.filter_transcribed(calls), min_duration), keys, store)
    texts = speech.texts(speech.prospect_sentences_array("transcript_details", "attendee_details", min_chars))
    numbered = new.select(F.monotonically_increasing_id().alias("number"), "event_id", "loaded_at",
                          utc_date("event_start").alias("call_date"), "opportunity_id", texts.alias("texts"))
    load = loads.new_load()
    # Written first, so that the triples are taken from the numbered speech as it is stored.
    said = loads.written(store, "speech", load, numbered.where(F.size("texts") > 0))
    found = said.select("number", F.lower(F.array_join("texts", "\n")).alias("text")).mapInArrow(_triple_lists, LISTS)
    loads.publish(store, {"deliveries": keys.drop("copies"),
                          # In order, so that a search skips all row groups but those of its triples.
                          "triples": found.repartition("triple").sortWithinPartitions("triple")}, load)


def needed_triples(pattern: str) -> list[set[str]] | None:
    """For each alternative of ``pattern``, triples that every match holds; None if one has no three fixed letters."""
    literals = [required_literal(a) or "" for a in top_level_alternatives(pattern)]
    if any(len(text) < 3 for text in literals):
        return None
    return [{text[i:i + 3] for i in range(len(text) - 2)} for text in literals]


def _candidates(triples: DataFrame, needed: dict[str, list[set[str]]]) -> DataFrame:
    """``load, number, patterns``: the deliveries that may match, with the patterns that they may match."""
    needed = {p: [{_triple_number(map(ord, triple)) for triple in s} for s in sets] for p, sets in needed.items()}
    wanted = sorted(set().union(*[s for sets in needed.values() for s in sets]))
    listed = triples.where(F.col("triple").isin(wanted)).select("load", "triple", "block", F.explode("places").alias("place"))
    held = listed.groupBy("load", (F.col("block") * BLOCK + F.col("place")).alias("number")).agg(F.collect_set("triple").alias("held"))

    def holds(sets: list[set[int]]) -> Column:
        return reduce(Column.__or__, [F.size(F.array_intersect("held", F.array(*map(F.lit, sorted(s))))) == len(s) for s in sets])

    patterns = F.array(*[F.when(holds(sets), F.lit(p)) for p, sets in needed.items()])
    return held.select("load", "number", F.array_compact(patterns).alias("patterns")).where(F.size("patterns") > 0)


def search_quotes(store: str, tables: Tables, window: DateWindow, patterns: Sequence[str]) -> DataFrame:
    """Every quote of the window that matches one of the RE2 ``patterns``, from the index alone.

    Only the latest delivery of a call counts. Patterns that have an alternative without three
    fixed letters are tested on all speech of the index, the others on calls that hold their letters.
    """
    spark, patterns = tables.opportunities.sparkSession, list(dict.fromkeys(patterns))
    needed = {p: needed_triples(p) for p in patterns}
    always = [p for p in patterns if needed[p] is None]
    listed = {p: sets for p, sets in needed.items() if sets is not None}
    said = loads.read(spark, store, "speech", SPEECH).where(
        (F.col("call_date") >= F.lit(window.start)) & (F.col("call_date") < F.lit(window.end)))
    latest = dedup.latest_load_per_call(loads.read(spark, store, "deliveries", loads.DELIVERY))
    everywhere = F.array(*map(F.lit, always)).cast("array<string>")
    if listed:
        found = _candidates(loads.read(spark, store, "triples", TRIPLES), listed)
        said = said.join(found, ["load", "number"], "left" if always else "inner").withColumn(
            "patterns", F.concat(F.coalesce("patterns", F.array().cast("array<string>")), everywhere))
    else:
        said = said.withColumn("patterns", everywhere)

    def quotes_of(pattern: str) -> Column:
        found = F.filter("texts", lambda t: matches_lowered(t, pattern))
        return F.struct(F.lit(pattern).alias("pattern"), F.when(F.array_contains("patterns", pattern), found).alias("quotes"))

    call = ["event_id", "loaded_at", "call_date", "opportunity_id"]
    quotes = said.select(*call, F.explode(F.array(*map(quotes_of, patterns))).alias("hit")).select(
        *call, "hit.pattern", F.explode("hit.quotes").alias("speaker_text"))
    quotes = stored(quotes, "quotes")
    context = core.context_for_keys(enrich.deal_days(quotes), tables, window)
    # Replaced deliveries go here, where only matching sentences are left to be shuffled.
    current = quotes.join(latest, ["event_id", "loaded_at"], "left_semi")
    return current.join(context, ["opportunity_id", "call_date"]).select(*QUOTE_COLUMNS)
