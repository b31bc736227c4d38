"""Exact and near-duplicate groups against brute force over small invented texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm import near_dedup
from quire.llm.components import connected_components
from quire.llm.exact_dedup import drop_copies, group_copies
from quire.llm.hyperminhash import REGISTERS, estimate, sketches
from quire.llm.texts import mix

TEXTS = [(1, "a b c"), (2, "a b c"), (3, None), (4, ""), (5, "A b c"), (6, "a b c "), (7, "x" * 300_000),
         (8, "x" * 300_000), (9, "a b c"), (9, "a b c"), (10, "é"), (11, "é")]


def brute_copies(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
                  for i, t in rows)


@pytest.mark.parametrize("digest", [None, lambda text: F.encode(F.substring(text, 1, 1), "utf-8")])
def test_copies_match_brute_force_even_when_digests_collide(make_docs, digest):
    docs = make_docs(TEXTS)
    found = group_copies(docs, digest=digest) if digest else group_copies(docs)
    assert sorted(map(tuple, found.collect())) == brute_copies(TEXTS)


def test_dropping_copies_keeps_whole_rows(make_docs):
    kept = drop_copies(make_docs(TEXTS).withColumn("digest", F.lit("own column")))
    assert kept.columns[-1] == "digest"
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 8, 9, 10, 11]
    assert drop_copies(make_docs([])).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (130, 129)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 131)}}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_estimate_is_unbiased_for_small_and_large_sets():
    for n in (8, 60, 3000):
        errors = []
        for trial in range(60):
            pool = mix(np.arange(n + n // 4, dtype=np.uint64), 1000 + trial)
            a, b = pool[:n], pool[n // 4:]
            rows = sketches(np.concatenate([a, b]), np.array([0, n, 2 * n if n % 4 == 0 else len(a) + len(b)]))
            truth = len(np.intersect1d(a, b)) / len(pool)
            errors.append(estimate((rows[0] == rows[1]).mean(), len(a), len(b)) - truth)
        assert abs(np.mean(errors)) < 0.03
        assert np.std(errors) < 3 / np.sqrt(REGISTERS)


def near_rows():
    """Invented texts: a chain of edits, a dense group with outliers, short texts and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, texts = [], []
    base = [rng.choice(vocabulary) for _ in range(120)]
    now = list(base)
    for _ in range(25):
        texts.append(" ".join(now))
        now[rng.randrange(len(now))] = rng.choice(vocabulary)
    for _ in range(60):
        copy = [rng.choice(vocabulary) if rng.random() < rng.choice([0.01, 0.03, 0.06]) else w for w in base]
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 9, 80]))) for _ in range(40)]
    texts += ["", None, "   ", "one", "ONE", "one two", "one\ttwo", "é à", "\xa0", texts[0].upper(), texts[0]]
    texts.append(" ".join(f"t{i}" for i in range(30_000)))
    texts.append(texts[-1] + " more")
    rng.shuffle(texts)
    for i, t in enumerate(texts):
        rows.append((i * 3, t))
    return rows + [rows[5]]


def brute_components(rows, size, percent):
    sets = []
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    label = list(range(len(rows)))

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                label[x] = y
    smallest = {}
    for k, (i, _) in enumerate(rows):
        smallest[find(k)] = min(smallest.get(find(k), i), i)
    return sorted((i, len(sets[k]), smallest[find(k)]) for k, (i, _) in enumerate(rows))


@pytest.mark.parametrize("size,percent,block", [(3, 85, None), (5, 80, None), (3, 85, 10)])
def test_near_duplicates_match_brute_force(make_docs, monkeypatch, size, percent, block):
    if block:
        monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", block)
    rows = near_rows()
    found = near_dedup.near_duplicates(make_docs(rows), size, percent)
    assert sorted(map(tuple, found.collect())) == brute_components(rows, size, percent)


def test_near_duplicates_of_no_documents(make_docs):
    assert near_dedup.near_duplicates(make_docs([])).count() == 0


def test_one_document_of_each_group_stays(make_docs):
    text = " ".join(f"w{i}" for i in range(200))
    kept = near_dedup.drop_near_duplicates(make_docs([(4, text), (2, text + " end"), (7, "other"), (8, None)]))
    assert sorted((r.doc_id, r.n_chars) for r in kept.collect()) == [(2, len(text) + 4), (7, 5), (8, None)]


def test_shingle_sets_are_sorted_and_distinct():
    sets, offsets = near_dedup.shingle_sets(pa.array(["a b a b a b", None, "x"]), 2)
    assert np.diff(offsets).tolist() == [2, 0, 1]
    assert sets[0] < sets[1]
