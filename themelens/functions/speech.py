"""Expressions over a call's nested transcripts and attendees.

They work inside one call row with Spark's higher-order array functions, so the
per-sentence work of the theme jobs happens where the row is read, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config

# Holds a call's prospect sentences where an earlier step has picked them out already.
PROSPECT_SPEECH = "prospect_speech"


def all_sentences(transcripts: Column | str = "transcript_details") -> Column:
    """Every sentence of every transcript of the call, in order.

    A transcript whose ``full_transcript`` is NULL contributes nothing; the others keep
    their sentences (``flatten`` alone would turn the whole call NULL).
    """
    col = F.col(transcripts) if isinstance(transcripts, str) else transcripts
    present = F.filter(col, lambda t: t["full_transcript"].isNotNull())
    return F.flatten(F.transform(present, lambda t: t["full_transcript"]))


def employee_emails(attendees: Column | str = "attendee_details") -> Column:
    """E-mails of the attendees flagged as employees (NULL e-mails kept, NULL flag = not an employee).

    NULL when the attendee list is NULL.
    """
    col = F.col(attendees) if isinstance(attendees, str) else attendees
    return F.transform(F.filter(col, lambda a: a["is_employee"]), lambda a: a["attendee_email"])


def not_in_list(value: Column, values: Column) -> Column:
    """SQL ``value NOT IN (values)`` with three-valued logic, reduced to keep/drop.

    An empty or NULL list keeps every row, NULL speakers included. Otherwise a NULL
    value, a listed value, or any NULL in the list drops the row.
    """
    return values.isNull() | F.coalesce(F.forall(values, lambda e: e != value), F.lit(False))


def is_prospect_sentence(sentence: Column, emails: Column,
                         min_chars: int = config.MIN_SENTENCE_CHARS) -> Column:
    """A sentence long enough to analyse and not spoken by one of the call's employees."""
    return (F.length(sentence["speaker_text"]) >= F.lit(min_chars)) & not_in_list(sentence["speaker_email"], emails)


def prospect_sentences_array(transcripts: Column | str = "transcript_details",
                             attendees: Column | str = "attendee_details",
                             min_chars: int = config.MIN_SENTENCE_CHARS) -> Column:
    """The call's sentences that survive the length rule and the employee exclusion."""
    emails = employee_emails(attendees)
    return F.filter(all_sentences(transcripts), lambda s: is_prospect_sentence(s, emails, min_chars))


def prospect_speech(calls: DataFrame, min_chars: int = config.MIN_SENTENCE_CHARS) -> Column:
    """The prospect sentences of each of ``calls``: those that are picked out already, otherwise from the transcripts."""
    if PROSPECT_SPEECH in calls.columns:
        return F.col(PROSPECT_SPEECH)
    return prospect_sentences_array("transcript_details", "attendee_details", min_chars)


def texts(sentences: Column) -> Column:
    """The ``speaker_text`` of each sentence."""
    return F.transform(sentences, lambda s: s["speaker_text"])


def lower_texts(sentences: Column) -> Column:
    """Lower-cased ``speaker_text`` of each sentence."""
    return F.transform(sentences, lambda s: F.lower(s["speaker_text"]))
