"""The writing jobs: file-to-file word count, report outputs, versioned upserts, quarantine."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, duck
from quire.plans import corpus_jobs, metadata_jobs, wordcount_jobs
from quire.sources.tables import current_version, read_current


def _line_folder(spark, sf001):
    root = tempfile.mkdtemp(prefix="quire-wc-")
    lines = spark.read.parquet(os.path.join(sf001, "book_lines.parquet"))
    # One folder of text files whose lines are the table's texts, in any order.
    lines.select("text").repartition(3).write.text(os.path.join(root, "in"))
    return root, lines


def test_run_word_count_writes_sorted_counts(spark, sf001):
    root, lines = _line_folder(spark, sf001)
    out = os.path.join(root, "out")
    report = wordcount_jobs.run_word_count(spark, os.path.join(root, "in"), out,
                                           split_bytes=65536)
    assert report["input_bytes"] > 0 and report["seconds"] > 0
    written = [r.value for r in spark.read.text(out).collect()]
    words = [w.split("\t")[0] for w in written]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    got = {w.split("\t")[0]: int(w.split("\t")[1]) for w in written}
    expected = {r[0]: r[1] for r in duck(sf001, wordcount_jobs.WORD_COUNT_CLEAN_SQL)}
    assert got == expected
    with pytest.raises(Exception):
        wordcount_jobs.run_word_count(spark, os.path.join(root, "in"), out)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) != "65536"


def test_metadata_report_outputs(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="quire-meta-"), "report")
    results = metadata_jobs.run_metadata_analysis(spark, sf001, out)
    assert set(os.listdir(out)) >= {"summary", "books_per_year", "language_distribution"}
    assert_same_rows(spark.read.parquet(os.path.join(out, "books_per_year")),
                     duck(sf001, metadata_jobs.BOOKS_PER_YEAR_SQL))
    years = [r.release_year for r in results["books_per_year"].collect()]
    assert years == sorted(years)
    counts = [r.n for r in results["language_distribution"].collect()]
    assert counts == sorted(counts, reverse=True)


def test_upsert_publishes_versions(spark, odd):
    root = tempfile.mkdtemp(prefix="quire-upsert-")
    table = os.path.join(root, "books")
    quarantine = os.path.join(root, "quarantine")
    files = os.path.join(odd, "book_files.parquet")
    arrivals = os.path.join(odd, "book_arrivals.parquet")
    assert current_version(spark, table) is None
    corpus_jobs.run_corpus_upsert(spark, files, arrivals, table, quarantine)
    first = current_version(spark, table)
    assert_same_rows(read_current(spark, table), duck(odd, corpus_jobs.CORPUS_UPSERT_SQL))
    reasons = {r.reason for r in spark.read.parquet(quarantine).collect()}
    assert reasons <= {"missing action", "unknown action", "missing modified_at",
                       "put without text"}
    corpus_jobs.run_corpus_upsert(spark, files, arrivals, table, quarantine)
    assert current_version(spark, table) > first
    assert_same_rows(read_current(spark, table), duck(odd, corpus_jobs.CORPUS_UPSERT_SQL))


def test_validation_quarantine(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="quire-valid-"), "quarantine")
    checks = corpus_jobs.run_corpus_validation(spark, odd, out)
    bad = {r.file_path for r in checks.filter(~F.col("usable")).collect()}
    assert {r.file_path for r in spark.read.parquet(out).collect()} == bad


def test_benchmark_book_job_reports_throughput(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="quire-bench-"), "counts")
    report = wordcount_jobs.run_benchmark_word_count(spark, sf001, out)
    assert report["seconds"] > 0 and report["input_bytes"] > 0
    assert report["bytes_per_second"] == pytest.approx(report["input_bytes"] / report["seconds"])
    written = [r.value for r in spark.read.text(out).collect()]
    got = {w.split("\t")[0]: int(w.split("\t")[1]) for w in written}
    expected = {r[0]: r[1] for r in duck(sf001, wordcount_jobs.BENCHMARK_BOOK_WORD_COUNT_SQL)}
    assert got == expected
    assert sum(got.values()) == report["tokens"]
