"""Hand-worked cases for the text, header and word-count functions."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from quire.functions import (
    ENGLISH_STOP_WORDS,
    body_terms,
    clean_tokens,
    extract_author,
    extract_encoding,
    extract_language,
    extract_release_date,
    extract_title,
    release_year,
    strip_boilerplate,
    whitespace_tokens,
)
from quire.operators.wordcount import word_count_clean, word_count_raw


def one(spark, col, value):
    return spark.createDataFrame([(value,)], "text string").select(col.alias("x")).first()["x"]


def test_stop_words_equal_spark_default(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_tokenisers(spark):
    text = "It’s well-known: Café café, CAFE 42 -- 42!"
    assert one(spark, whitespace_tokens("text"), text) == [
        "It’s", "well-known:", "Café", "café,", "CAFE", "42", "--", "42!"]
    assert one(spark, clean_tokens("text"), text) == [
        "Its", "wellknown", "Caf", "caf", "CAFE", "42", "42"]
    assert one(spark, body_terms("text"), text) == ["wellknown", "caf", "caf", "cafe"]
    assert one(spark, whitespace_tokens("text"), "a\x0bb") == ["a\x0bb"]
    assert one(spark, body_terms("text"), "zz\x0byy") == ["zz", "yy"]
    assert one(spark, body_terms("text"), "don't stop") == ["dont", "stop"]


def test_header_fields(spark):
    assert one(spark, extract_title("text"), "Title: A\r\nB") == "A"
    assert one(spark, extract_title("text"), "Subtitle: S\nTitle: T") == "S"
    assert one(spark, extract_title("text"), "Title:\r\n\r\nAuthor: Z") == "Author: Z"
    assert one(spark, extract_title("text"), "no label") == ""
    assert one(spark, extract_title("text"), "Title:  Tab\there \t ") == "Tab\there \t"
    assert one(spark, extract_release_date("text"), "Release Date: March 2004") == ""
    assert one(spark, extract_language("text"), "Language: Old English") == "OLD"
    assert one(spark, extract_language("text"), "language: english, Latin") == "ENGLISH"
    assert one(spark, extract_encoding("text"), "Character set encoding: ISO Latin-1") == "ISO"
    assert one(spark, extract_author("text"), "Author: Ann Lee (1812-1870)") == "Ann Lee"
    assert one(spark, extract_author("text"), "Author: A. (Ann) Lee") == "A.  Lee"
    assert one(spark, extract_author("text"), "Author: (unknown)") == ""


def test_release_year(spark):
    for s in ["March 1, 2004", "Mar 1, 2004", "March, 2004", "Mar, 2004", "MARCH 01, 2004"]:
        assert one(spark, release_year("text"), s) == 2004
    assert one(spark, release_year("text"), "February 29, 2000") == 2000
    for s in ["Sept 5, 2001", "February 30, 2001", "February 29, 1900", ""]:
        assert one(spark, release_year("text"), s) is None


def test_boilerplate(spark):
    text = "h*** START OFa*** START OFb*** END OFc*** END OFd"
    assert one(spark, strip_boilerplate("text"), text) == "b"
    assert one(spark, strip_boilerplate("text"), "no markers") == "no markers"


def test_word_counts_of_two_small_files(spark):
    lines = spark.createDataFrame([("Hello World Bye World",), ("Hello Hadoop Goodbye Hadoop",)],
                                  "text string")
    expected = {"Bye": 1, "Goodbye": 1, "Hadoop": 2, "Hello": 2, "World": 2}
    assert {r.word: r.n for r in word_count_raw(lines).collect()} == expected
    assert {r.word: r.n for r in word_count_clean(lines).collect()} == expected


def test_word_count_laws(spark, sf001):
    from quire.operators.wordcount import token_total
    from quire.sources.tables import book_lines
    lines = book_lines(spark, sf001)
    total = token_total(lines).first()[0]
    counts = word_count_clean(lines)
    assert counts.agg(F.sum("n")).first()[0] == total
    spread_out = word_count_clean(lines.repartition(13))
    assert sorted(counts.collect()) == sorted(spread_out.collect())
    assert counts.filter(F.col("word") == "").count() == 0
