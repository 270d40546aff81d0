"""The theme lexicon and per-call theme counting.

A lexicon is an ordered list of themes, each a regular expression in RE2 syntax
matched anywhere in lower-cased sentence text. It is read from the ``theme_lexicon``
table, a small fixed configuration table (its size is checked).

Sentences are tested in Arrow batches: Arrow runs the patterns on RE2 itself, which reads a text
once per theme however many terms the theme has.

Counting runs inside each call row: the call's surviving sentences are lower-cased
once, and each theme counts how many of them match. A sentence counts once per theme
however many terms it holds, and can count for several themes. Only the counts
leave the row, so the transcript text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions import speech
from ..functions.regex import fast_matches

# The lexicon is configuration; more rows than this means the wrong table was passed.
MAX_THEMES = 1_000

CALL_KEYS = (
    "event_id",
    "call_date",
    "call_sentiment",
    "call_disposition",
    "rep_segment",
    "apac_subregion",
    "segment_bucket",
    "current_stage_name",
    "primary_product_interest",
    "is_plus_acquisition",
)


@dataclass(frozen=True)
class Theme:
    theme_id: int
    theme: str
    family: str | None
    report_column: str | None
    intensity_column: str | None
    pattern: str

@dataclass(frozen=True)
class Lexicon:
    themes: tuple[Theme, ...]

    @classmethod
    def from_table(cls, lexicon: DataFrame, max_themes: int = MAX_THEMES) -> Lexicon:
        """Read a lexicon table (ordered by ``theme_id``); fails if it exceeds ``max_themes``."""
        rows = lexicon.orderBy("theme_id").limit(max_themes + 1).collect()
        if len(rows) > max_themes:
            raise ValueError(f"theme lexicon has more than {max_themes} rows")
        return cls(tuple(Theme(r.theme_id, r.theme, r.family, r.report_column, r.intensity_column, r.pattern)
                         for r in rows))

    @property
    def names(self) -> list[str]:
        return [t.theme for t in self.themes]

    def theme(self, name: str) -> Theme:
        for t in self.themes:
            if t.theme == name:
                return t
        raise KeyError(name)

    def report_columns(self, min_hits_intense: int = config.INTENSE_HITS) -> list[tuple[str, str, int]]:
        """``(share column, count column, minimum hits)`` in report order.

        Each theme gives its ``report_column`` at one hit, followed by its
        ``intensity_column`` at ``min_hits_intense`` when it has one.
        """
        out = []
        for t in self.themes:
            if t.report_column:
                out.append((t.report_column, t.theme, 1))
            if t.intensity_column:
                out.append((t.intensity_column, t.theme, min_hits_intense))
        return out

    def theme_table(self, spark) -> DataFrame:
        """The lexicon as a small DataFrame ``(theme_id, theme)``."""
        return spark.createDataFrame([(t.theme_id, t.theme) for t in self.themes], "theme_id int, theme string")


def _lists(values: pa.Array, sizes: np.ndarray, missing: pa.Array | None = None) -> pa.Array:
    """``values`` cut into lists of these sizes."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values, mask=missing)


def theme_counts(lowered_texts: str, lexicon: Lexicon) -> Column:
    """Per theme, in lexicon order, how many texts of the array column ``lowered_texts`` match; NULL for a NULL array."""
    patterns = [t.pattern for t in lexicon.themes]

    def count(calls: pa.Array) -> pa.Array:
        texts, sizes = calls.flatten(), pc.list_value_length(calls).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        counts = np.empty((len(calls), len(patterns)), np.int64)
        for i, pattern in enumerate(patterns):
            hits = pc.match_substring_regex(texts, pattern).fill_null(False).to_numpy(zero_copy_only=False)
            so_far = np.append(0, np.cumsum(hits))
            counts[:, i] = so_far[ends] - so_far[ends - sizes]
        return _lists(pa.array(counts.ravel()), np.full(len(calls), len(patterns)), calls.is_null())

    return F.arrow_udf(count, "array<bigint>")(lowered_texts)


def theme_count_columns(counts: str, lexicon: Lexicon) -> list[Column]:
    """A BIGINT column per theme from the array column that :func:`theme_counts` gave."""
    return [F.expr(f"get({counts}, {i}) AS `{name}`") for i, name in enumerate(lexicon.names)]


def per_call_row_counts(eligible: DataFrame, lexicon: Lexicon, keep: Sequence[str],
                        min_chars: int = config.MIN_SENTENCE_CHARS) -> DataFrame:
    """Per call row: ``keep`` columns, ``n_sentences`` surviving and one count per theme.

    Rows whose sentences all drop out stay, with ``n_sentences = 0``; consumers drop
    them after aggregating (``HAVING``). A row filter on the array here would be pushed
    by the optimizer below the shuffle and compute the array twice.
    """
    kept = speech.prospect_speech(eligible, min_chars)
    staged = eligible.select(*keep, speech.lower_texts(kept).alias("_texts"))
    size = F.size("_texts").cast("long").alias("n_sentences")
    if not lexicon.themes:
        return staged.select(*keep, size)
    counted = staged.select(*keep, size, theme_counts("_texts", lexicon).alias("_counts"))
    return counted.select(*keep, "n_sentences", *theme_count_columns("_counts", lexicon))


def call_themes(rows: DataFrame, lexicon: Lexicon, keys: Sequence[str] = CALL_KEYS) -> DataFrame:
    """Sums per-row theme counts by the call keys: one row per key combination with a prospect sentence."""
    sums = rows.groupBy(*keys).agg(F.sum("n_sentences").alias("_n"),
                                   *[F.expr(f"sum(`{name}`) AS `{name}`") for name in lexicon.names])
    return sums.where(F.col("_n") > 0).drop("_n")


def theme_flags(sentences: DataFrame, lexicon: Lexicon, text: str = "speaker_text") -> DataFrame:
    """Adds a boolean column per theme to sentence rows (lower-casing the text once)."""
    low = F.lower(F.col(text))
    staged = sentences.withColumn("_low", low)
    return staged.select(
        *sentences.columns, *[fast_matches(F.col("_low"), t.pattern).alias(t.theme) for t in lexicon.themes]
    )


def matched_theme_names(text: str, lexicon: Lexicon) -> Column:
    """Array of the themes whose pattern the lower-cased SQL expression ``text`` matches, in lexicon order.

    Marked as non-deterministic, so that a filter on the result doesn't test every text a second time.
    """
    if not lexicon.themes:
        return F.array().cast("array<string>")
    patterns, names = [t.pattern for t in lexicon.themes], lexicon.names

    def match(texts: pa.Array) -> pa.Array:
        hits = np.stack([pc.match_substring_regex(texts, pattern).fill_null(False).to_numpy(zero_copy_only=False)
                         for pattern in patterns], axis=1)
        return _lists(pa.array(names, pa.string()).take(pa.array(np.nonzero(hits)[1])), hits.sum(axis=1))

    return F.arrow_udf(match, "array<string>").asNondeterministic()(F.lower(F.expr(text)))
