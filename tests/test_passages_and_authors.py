"""Phrases, shared passages, bursts, attribution and year ranges against SQL and plain Python."""

from __future__ import annotations

import itertools
import math
import tempfile

import numpy as np
import pytest
from quire.operators import bursts, passages
from quire.plans import passage_jobs as P


def test_phrases_over_line_ends_and_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(passages, "LINE_BLOCK", 2)
    lines = [("a", 1, "So far"), ("a", 2, ""), ("a", 3, "so, far; so"), ("a", 4, "FAR so far"), ("b", 1, "far"),
             ("a", 3, "so, far; so"), ("b", 9, "away")]
    index = passages.positional_index(spark.createDataFrame(lines, "file_path string, line_no bigint, text string"))
    found = passages.find_phrases(index, ["so far", "So far", "so far so", "...", "far away", "missing", "far"])
    assert sorted(map(tuple, found.collect())) == sorted(
        [(p, "a", *at) for p in ("so far", "So far") for at in [(1, 1), (3, 1), (3, 3), (4, 2)]]
        + [("so far so", "a", *at) for at in [(1, 1), (3, 1), (3, 3)]] + [("far away", "b", 1, 1), ("far", "b", 1, 1)]
        + [("far", "a", *at) for at in [(1, 2), (3, 2), (4, 1), (4, 3)]])


def test_saved_phrase_index(spark, odd):
    path = tempfile.mkdtemp(prefix="quire-phrases-") + "/index"
    P.run_phrase_index(spark, odd, path)
    expected = [tuple(r) for r in P.phrase_search(spark, odd, ["in the"]).collect()]
    assert expected and sorted(map(tuple, passages.find_phrases(spark.read.parquet(path), ["in the"]).collect())) == sorted(expected)


def test_stretches_match_every_choice():
    rng = np.random.default_rng(2)
    gains = rng.normal(0, 2, (60, 9)).round(1)
    marked = bursts.best_stretches(gains, 1.5)
    for row, chosen in zip(gains, marked):
        def value(c):
            return sum(g for g, m in zip(row, c) if m) - 1.5 * sum(b and not a for a, b in zip((0, *c), c))
        best = max(itertools.product([0, 1], repeat=9), key=lambda c: (round(value(c), 9), -sum(c)))
        assert (round(value(chosen), 9), sum(chosen)) == (round(value(best), 9), sum(best))


def test_bursts_of_invented_books(spark):
    """'comet' stands in all books of two years and in one other; every book holds 'sun'."""
    books = [("sun comet" if y in (1904, 1905) or (y, i) == (1901, 0) else "sun", y)
             for y in range(1900, 1912) for i in range(6)] + [("comet", None)]
    found = bursts.term_bursts(spark.createDataFrame(books, "text string, release_year int")).collect()
    assert [tuple(r)[:3] for r in found] == [("comet", 1904, 1905)]
    assert abs(found[0].strength - 12 * math.log(2)) < 1e-9


def test_bursts_pay_for_their_start(spark, sf001):
    rows = P.term_bursts(spark, sf001).collect()
    assert all(r.first_year <= r.last_year and r.strength > 0 for r in rows)
