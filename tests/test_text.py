"""Text preparation: lowercasing, link removal, tokens and stop words."""

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from threadmill.functions import text as tx


def test_stop_words_are_the_english_list_plus_forum_words(spark):
    assert list(tx.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(tx.ENGLISH_STOP_WORDS) == 181
    assert len(tx.FORUM_STOP_WORDS) == 17
    assert len(tx.STOP_WORDS) == 197
    assert set(tx.STOP_WORDS) == set(tx.ENGLISH_STOP_WORDS) | set(tx.FORUM_STOP_WORDS)


CASES = [
    ("The QUICK fox, the fox!", "quick fox fox", "quick fox fox"),
    ("I don't think it'll work", "ll work", "ll work"),
    ("See https://t.co/Ab1 now", "ab1", ""),
    ("Café à Fès مرحبا", "caf f", "caf f"),
    ("snake_case 2024", "snake_case 2024", "snake_case 2024"),
    ("HTTP://X.Y httpd http", "http x y httpd http", "http"),
    ("?!", "", ""),
]


@pytest.mark.parametrize("text,post_tokens,comment_tokens", CASES)
def test_post_and_comment_tokens(spark, text, post_tokens, comment_tokens):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(
        F.array_join(tx.content_tokens(F.col("t")), " ").alias("p"),
        F.array_join(tx.comment_tokens(F.col("t")), " ").alias("c"),
    ).first()
    assert row["p"] == post_tokens
    assert row["c"] == comment_tokens


def test_nulls_and_empty_text(spark):
    df = spark.createDataFrame([(None,), ("",)], "t string")
    rows = df.select(tx.word_tokens(F.col("t")).alias("w"), tx.content_tokens(F.col("t")).alias("c")).collect()
    assert rows[0]["w"] is None and rows[0]["c"] is None
    assert rows[1]["w"] == [] and rows[1]["c"] == []


def test_link_strip_keeps_spaces_and_case(spark):
    df = spark.createDataFrame([("go http://a.b/c). ok",), ("HTTP://X stays, httpd goes, lone http stays",)], "t string")
    got = [r[0] for r in df.select(tx.strip_links(F.col("t"))).collect()]
    assert got == ["go  ok", "HTTP://X stays,  goes, lone http stays"]


def test_unicode_pattern_keeps_scripts(spark):
    df = spark.createDataFrame([("Café à Fès مرحبا 東京 naïve",)], "t string")
    got = df.select(tx.content_tokens(F.col("t"), tx.UNICODE_WORD)).first()[0]
    assert got == ["café", "à", "fès", "مرحبا", "東京", "naïve"]


def test_repeats_and_order_survive_stop_word_removal(spark):
    df = spark.createDataFrame([(["the", "fox", "the", "fox", "a", "dog"],)], "t array<string>")
    assert df.select(tx.drop_stop_words(F.col("t"))).first()[0] == ["fox", "fox", "dog"]


def test_link_hosts(spark):
    body = "see (http://a.com/x) and [https://B.org?q=1] plus https:///nothing and xhttp://no.host and http://c.net"
    df = spark.createDataFrame([(body,)], "t string")
    assert df.select(tx.link_hosts(F.lower(F.col("t")))).first()[0] == ["a.com", "b.org", "c.net"]


def test_starts_with_any(spark):
    prefixes = ["\nWelcome to r/A!", "\nWelcome to r/Bb!", "x", ""]
    df = spark.createDataFrame([("\nWelcome to r/A! hi",), ("Welcome",), ("xyz",), (None,)], "t string")
    got = [r[0] for r in df.select(tx.starts_with_any(F.col("t"), prefixes[:3])).collect()]
    assert got == [True, False, True, None]
    everything = [r[0] for r in df.select(tx.starts_with_any(F.col("t"), prefixes)).collect()]
    assert everything == [True, True, True, None]
    none = [r[0] for r in df.select(tx.starts_with_any(F.col("t"), [])).collect()]
    assert none == [False, False, False, None]


def test_days_of_times_off_the_calendar_are_null(spark):
    from pyspark.sql import functions as F

    from threadmill.functions.time import utc_day, utc_month, utc_week_start

    df = spark.createDataFrame([(1.7e15,), (-1e15,), (86_400.5,), (None,)], "t double")
    rows = df.select(utc_day(F.col("t")), utc_month(F.col("t")), utc_week_start(F.col("t"))).collect()
    assert [[v and str(v) for v in r] for r in rows] == [[None] * 3, [None] * 3, ["1970-01-02", "1970-01-01", "1969-12-29"], [None] * 3]
