"""Declared schemas of the input tables.

Tables are read with these schemas instead of inferring them, so a changed file
layout fails loudly and nested reads stay narrow: the theme jobs read only the two
sentence fields they use, which keeps the Parquet scan from decoding the others.
"""

from __future__ import annotations

from pyspark.sql import types as T

SENTENCE_FIELDS = (
    T.StructField("transcript_block_start", T.DoubleType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("speaker_name", T.StringType()),
    T.StructField("speaker_email", T.StringType()),
    T.StructField("speaker_text", T.StringType()),
)

ATTENDEE = T.StructType(
    [
        T.StructField("attendee_email", T.StringType()),
        T.StructField("response_status", T.StringType()),
        T.StructField("is_organizer", T.BooleanType()),
        T.StructField("is_employee", T.BooleanType()),
    ]
)

# Sentence fields the theme jobs need; reading only these prunes the nested scan.
SPEECH_FIELDS = ("speaker_email", "speaker_text")


def transcripts_type(sentence_fields: tuple[str, ...] | None = None) -> T.ArrayType:
    """``array<struct<full_transcript: array<sentence>>>`` restricted to ``sentence_fields``."""
    fields = [f for f in SENTENCE_FIELDS if sentence_fields is None or f.name in sentence_fields]
    sentence = T.StructType(fields)
    return T.ArrayType(T.StructType([T.StructField("full_transcript", T.ArrayType(sentence))]))


def calls_schema(sentence_fields: tuple[str, ...] | None = None) -> T.StructType:
    """Schema of ``calls``; ``sentence_fields`` narrows the nested sentence struct."""
    return T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("event_start", T.TimestampType()),
            T.StructField("call_duration_minutes", T.DoubleType()),
            T.StructField("has_transcript", T.BooleanType()),
            T.StructField("transcript_details", transcripts_type(sentence_fields)),
            T.StructField("attendee_details", T.ArrayType(ATTENDEE)),
            T.StructField("opportunity_id", T.LongType()),
            T.StructField("call_sentiment", T.StringType()),
            T.StructField("call_disposition", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    )


CALLS = calls_schema()

OPPORTUNITIES = T.StructType(
    [
        T.StructField("opportunity_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("current_stage_name", T.StringType()),
        T.StructField("primary_product_interest", T.StringType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("account_region", T.StringType()),
        T.StructField("account_subregion", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

USER_SNAPSHOTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_role", T.StringType()),
    ]
)

USER_ROLES = T.StructType(
    [
        T.StructField("user_role", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("subregion", T.StringType()),
        T.StructField("motion", T.StringType()),
    ]
)

THEME_LEXICON = T.StructType(
    [
        T.StructField("theme_id", T.IntegerType()),
        T.StructField("theme", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("report_column", T.StringType()),
        T.StructField("intensity_column", T.StringType()),
        T.StructField("pattern", T.StringType()),
    ]
)

SCHEMAS = {
    "calls": CALLS,
    "opportunities": OPPORTUNITIES,
    "accounts": ACCOUNTS,
    "user_snapshots": USER_SNAPSHOTS,
    "user_roles": USER_ROLES,
    "theme_lexicon": THEME_LEXICON,
}
