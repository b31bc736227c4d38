"""Stated guarantees of the approximate and housekeeping queries, checked by brute force."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from quire.operators.wordcount import word_count_clean
from quire.plans import corpus_jobs, similarity_jobs, wordcount_jobs
from quire.sources.tables import book_arrivals, book_files, book_lines


def test_approx_distinct_words_within_three_percent(spark, sf001):
    row = wordcount_jobs.approx_distinct_words(spark, sf001).first()
    exact = word_count_clean(book_lines(spark, sf001))
    assert abs(row.distinct_words - exact.count()) <= 0.03 * exact.count()
    assert row.tokens == exact.agg(F.sum("n")).first()[0]


def test_approx_top_words_guarantees(spark, sf001):
    exact = {r.word: r.n for r in word_count_clean(book_lines(spark, sf001)).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_estimate for r in wordcount_jobs.approx_top_words(spark, sf001).collect()}
    for word, n in exact.items():
        if n >= 0.001 * total:
            assert word in got
        if n < 0.0005 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.0005 * total


def test_length_quantiles_rank_error(spark, sf001):
    values = sorted(r.n_terms for r in similarity_jobs.book_statistics(spark, sf001).collect())
    m = len(values)
    for row in similarity_jobs.approx_book_length_quantiles(spark, sf001).collect():
        if row.p == 1.0:
            assert row.value == values[-1]
        else:
            rank = bisect.bisect_right(values, row.value)
            assert abs(rank - row.p * m) <= 0.01 * m + 1


def test_book_statistics_laws(spark, odd):
    stats = similarity_jobs.book_statistics(spark, odd).join(
        book_files(spark, odd).select("file_path", "file_size"), "file_path")
    assert stats.filter((F.col("n_distinct_terms") > F.col("n_terms"))
                        | (F.col("n_chars") > F.col("n_bytes"))
                        | (F.col("n_bytes") != F.col("file_size"))).count() == 0


def test_validation_laws(spark, odd):
    checks = corpus_jobs.corpus_validation(spark, odd)
    assert checks.count() == book_files(spark, odd).count()
    assert checks.filter(F.col("has_year") & ~F.col("has_date")).count() == 0
    flags = ["has_title", "has_author", "has_date", "has_year", "has_language", "has_encoding",
             "has_start", "has_end"]
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | F.col(f)
    assert checks.filter(F.col("is_empty") & any_flag).count() == 0


def test_exact_duplicate_groups(spark, odd):
    rows = corpus_jobs.exact_duplicate_books(spark, odd).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.group_path, []).append(r)
    for head, members in groups.items():
        assert sum(1 for m in members if m.file_path == head) == 1
        assert {m.copies for m in members} == {len(members)}


def test_delivery_lag_laws(spark, odd):
    lag = corpus_jobs.delivery_lag_by_day(spark, odd)
    assert lag.filter((F.col("n_late") > F.col("n_with_time"))
                      | (F.col("n_with_time") > F.col("n_deliveries"))).count() == 0
    distinct_ids = book_arrivals(spark, odd).select("arrival_id").distinct().count()
    assert lag.agg(F.sum("n_deliveries")).first()[0] == distinct_ids


def test_upsert_is_idempotent(spark, odd):
    from quire.operators.corpus import corpus_upsert
    files, arrivals = book_files(spark, odd), book_arrivals(spark, odd)
    once = corpus_upsert(files, arrivals)
    twice = corpus_upsert(once, arrivals)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.groupBy("file_path").count().filter("count > 1").count() == 0
