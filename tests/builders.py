"""Small hand-made tables for edge-case tests, written with the declared schemas.

All names, e-mail addresses and sentences here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from themelens.sources import SCHEMAS

REP = "rep@example.com"
BUYER = "buyer@example.org"
UTC = dt.timezone.utc


def say(word: str) -> str:
    return f"We would like to hear about {word} this time."


def sentence(text, email=BUYER, i=0):
    return (float(i), i, None, email, text)


def attendee(email, employee):
    return (email, "accepted", False, employee)


def call(event_id, day, opportunity_id, sentences, minutes=5.0, attendees=None, has_transcript=True,
         hour=0, minute=0, loaded_days_late=0, month=1, year=2024, transcripts=None, sentiment="positive"):
    start = dt.datetime(year, month, day, hour, minute, tzinfo=UTC)
    if attendees is None:
        attendees = [attendee(REP, True), attendee(BUYER, False)]
    if transcripts is None:
        transcripts = [(sentences,)]
    loaded = start + dt.timedelta(hours=2, days=loaded_days_late)
    return (event_id, start, minutes, has_transcript, transcripts, attendees, opportunity_id, sentiment,
            "Connected", loaded)


def write_tables(spark: SparkSession, folder: str, lexicon_src: str, **rows) -> str:
    """Writes the given rows as ``<folder>/<table>.parquet``; the lexicon is copied from ``lexicon_src``."""
    for name, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    spark.read.parquet(os.path.join(lexicon_src, "theme_lexicon.parquet")).write.mode("overwrite").parquet(
        os.path.join(folder, "theme_lexicon.parquet"))
    return folder


def golden_tables(spark: SparkSession, folder: str, lexicon_src: str) -> str:
    """Twelve calls in January 2024 whose report rows are known by hand."""
    roles = [("ent", "Enterprise", "APAC", None, "Acquisition"), ("smb", "SMB", "APAC", None, "Expansion"),
             ("emea", "Enterprise", "EMEA", None, "Acquisition")]
    snaps = []
    for d in range(10, 21):
        day = dt.date(2024, 1, d)
        if d <= 14:
            snaps.append((day, 1, "ent"))
        elif d != 18:
            snaps.append((day, 1, "smb"))
        snaps.append((day, 2, "emea"))
    accounts = [(1, "APAC", "ANZ", "APAC"), (2, "APAC", "Japan", "APAC"), (3, "APAC", None, "APAC"),
                (4, "APAC", "Greater China", "APAC")]
    opps = [(1, 1, 1, "Closed Won", "Plus"), (2, 2, 1, "Closed Lost", "Plus"), (3, 3, 1, "Closed Won", "Basic"),
            (4, 4, 1, "Solution", "Basic"), (5, 1, 2, "Closed Won", "Plus")]
    b = say("budget")
    calls = [
        call(1, 10, 1, [sentence(b, i=0), sentence(b, i=1), sentence(b, i=2), sentence(say("legal"), REP, 3)]),
        call(2, 11, 1, [sentence(say("budget budget budget")), sentence(say("ai"), i=1)]),
        call(3, 12, 1, [sentence(say("weather"))]),
        call(4, 13, 1, [sentence("budget"), sentence(b, REP, 1)]),
        call(5, 16, 2, [sentence(say("middleware"))]),
        call(6, 14, 3, [sentence(say("ai"))]),
        call(7, 17, 4, [sentence(say("rollback"))]),
        call(8, 20, 1, [sentence(b)]),
        call(9, 18, 1, [sentence(b)]),
        call(10, 12, 5, [sentence(b)]),
        call(11, 12, 1, [sentence(b)], minutes=4.9),
        call(12, 12, 1, [sentence(b)], attendees=[attendee(REP, True), attendee(BUYER, False),
                                                  attendee(None, True)]),
    ]
    return write_tables(spark, folder, lexicon_src, calls=calls, opportunities=opps, accounts=accounts,
                        user_snapshots=snaps, user_roles=roles)
