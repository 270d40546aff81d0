"""Edge cases where an obvious Spark spelling would give a different answer."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from themelens.functions import matches_lowered, not_in_list, re2_to_java, round_half_up_ratio, utc_date
from themelens.functions.speech import all_sentences, employee_emails


@pytest.mark.parametrize("emails,speaker,keep", [
    (None, "a", True), (None, "z", True), (None, None, True),
    ([], "a", True), ([], "z", True), ([], None, True),
    (["a"], "a", False), (["a"], "z", True), (["a"], None, False),
    (["a", None], "a", False), (["a", None], "z", False), (["a", None], None, False),
])
def test_not_in_is_three_valued(spark, emails, speaker, keep):
    schema = "emails array<string>, speaker string"
    df = spark.createDataFrame([(emails, speaker)], schema)
    assert df.select(not_in_list(F.col("speaker"), F.col("emails")).alias("k")).first().k is keep


def test_employee_emails_skip_null_flags(spark):
    att = "array<struct<attendee_email:string,response_status:string,is_organizer:boolean,is_employee:boolean>>"
    df = spark.createDataFrame([([("r@x.example", None, None, True), ("p@x.example", None, None, None),
                                  ("q@x.example", None, None, False)],)], f"attendee_details {att}")
    assert df.select(employee_emails("attendee_details").alias("e")).first().e == ["r@x.example"]


@pytest.mark.parametrize("text,pattern,hit", [
    ("新しいAI機能", r"\bai\b", True),
    ("said", r"\bai\b", False),
    ("AI.", r"\bai\b", True),
    ("go\rlive", "go.live", True),
    ("go live", "go.live", True),
    ("go\nlive", "go.live", False),
    ("customer", "custom", True),
    ("POS.", "pos ", False),
    ("the POS terminal", "pos ", True),
    ("a[b", "a[[]b", True),
    ("a&b", "a[x&&y]b", True),
    ("axb", "a[x&&y]b", True),
    ("]x", "[]|]x", True),
    ("|x", "[]|]x", True),
    ("x", "[]|]x", False),
    ("a^b", "a[^]|]b", True),
    ("a|b", "a[^]|]b", False),
    ("a]b", "a[[:digit:]|]]b|c", False),
])
def test_re2_rules(spark, text, pattern, hit):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(matches_lowered("t", pattern).alias("m")).first().m is hit


def test_translation_leaves_classes_alone():
    assert re2_to_java(r"[\b]x") == r"(?d)[\b]x"
    assert re2_to_java("(?P<w>ab)$") == r"(?d)(?<w>ab)\z"


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        ts = dt.datetime(2024, 1, 10, 23, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        assert df.select(utc_date("ts").alias("d")).first().d == dt.date(2024, 1, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("k,n,want", [(201, 400, 0.503), (2, 3, 0.667), (1, 3, 0.333), (0, 5, 0.0),
                                      (1, 8, 0.125), (1, 2000, 0.001), (3, 2, 1.5), (1, 0, None)])
def test_half_up_rounding(spark, k, n, want):
    df = spark.createDataFrame([(k, n)], "k long, n long")
    assert df.select(round_half_up_ratio(F.col("k"), F.col("n")).alias("s")).first().s == want


def test_null_transcript_keeps_the_other(spark):
    sent = T.StructType([T.StructField("speaker_email", T.StringType()), T.StructField("speaker_text", T.StringType())])
    schema = T.StructType([T.StructField("td", T.ArrayType(T.StructType([
        T.StructField("full_transcript", T.ArrayType(sent))])))])
    df = spark.createDataFrame([([(None,), ([("a", "x"), ("b", "y")],)],)], schema)
    assert len(df.select(all_sentences("td").alias("s")).first().s) == 2


@pytest.mark.parametrize("pattern", [
    r"(?:cost|price|sign.?off)", r"(?:\bai\b|copilot)", r"(?:how (?:fast|long)|migrate.*(?:month|day))",
    r"(?:pos |point.of.sale)", r"(?:net.?(?:30|60))", r"(?:ab?c|x)", r"plain", r"(?:a|)",
])
def test_fast_matching_agrees_with_regex(spark, pattern):
    from themelens.functions.regex import fast_matches

    # Made-up strings chosen to sit on the edges of the patterns above.
    texts = ["cost", "signoff now", "sign-off", "new ai tool", "said", "how fast", "how  fast", "migrate in a month",
             "migrate\\nmonth", "pos terminal", "pos.", "point of sale", "net30", "net-60", "ac", "abc", "x", "",
             None, "go\\rlive", "plainly"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(fast_matches(F.col("t"), pattern).alias("f"), matches_lowered("t", pattern).alias("m"),
                     F.col("t").rlike(re2_to_java(pattern)).alias("r")).collect()
    assert [r.f for r in rows] == [r.r for r in rows]
