"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from quire.llm.repeats import find_runs, periodic_runs, summarize_runs


def brute_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, 2 * period):
                found.setdefault((i, j + period), period)
            i = max(j, i) + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def invented(rng):
    """A text of few different words with some periodic stretches."""
    words = []
    while len(words) < rng.randrange(1, 150):
        unit = [rng.choice("abcd"[:rng.randrange(1, 5)]) for _ in range(rng.randrange(1, 12))]
        words += (unit * rng.randrange(1, 7))[:rng.randrange(1, 60)]
    return words


@pytest.mark.parametrize("least", [4, 7, 12, 30])
def test_runs_match_brute_force(least):
    rng = random.Random(least)
    texts = [invented(rng) for _ in range(400)] + [[], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 700, list("ab") * 300]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found = find_runs(np.array([ord(w) for t in texts for w in t], np.uint64), offsets, least)
    expected = [(i, *run) for i, t in enumerate(texts) for run in brute_runs(t, least)]
    assert [tuple(r) for r in found.to_numpy().tolist()] == expected
    assert len(expected) > 100


def test_documents(make_docs):
    rng = random.Random(3)
    rows = [(i, "  " + "\t\n ".join(invented(rng)) + " ") for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, "Word word " * 9), (104, "é  " * 20), (105, "x y z"),
             (105, "x y z"), (106, "one two three four five six " * 40_000)]
    docs = make_docs(rows).withColumnRenamed("source", "runs")
    got = sorted(tuple(r) for r in summarize_runs(periodic_runs(docs)).collect())
    expected = []
    for i, text in rows:
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = [(0, 240_000, 6)] if i == 106 else brute_runs(words)
        dropped = {w for s, n, p in runs for w in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        expected.append((i, len(runs), *best, best[1] and 1000 * best[1] // best[2],
                         hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
                         hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in dropped).encode()).hexdigest()))
    assert got == sorted(expected)


def test_empty_table(make_docs):
    assert summarize_runs(periodic_runs(make_docs([]))).count() == 0
