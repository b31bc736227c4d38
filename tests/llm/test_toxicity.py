"""Toxicity scores: tolerance of disguised insults, held-out accuracy, odd rows.

All texts and insults below are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from quire.llm import toxicity

SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "pra", "ste", "vor", "zil", "dan", "fu", "gre"]


def invented(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(5, 80))]
        toxic = i % 3 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["wretchrat", "slimehead", "dunghat"]))
        rows.append((" ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model():
    return toxicity.fit_toxicity(invented(600, 1))


def test_unseen_texts(model):
    rows = invented(300, 2)
    found = toxicity.scores(pa.array([t for t, _ in rows]), model) >= 0.5
    assert np.mean(found == np.array([y == 1 for _, y in rows])) > 0.97


def test_disguised_insults_score_above_clean_words(model):
    clean = toxicity.scores(pa.array(["bakelo mi vordan", "stezil", "pranu " * 5000]), model).max()
    disguised = ["sl-ime.head", "s l i m e h e a d", "SLIMEHEAD!", "slimexhead", "dunnghat", "bake wretch*rat lo"]
    assert toxicity.scores(pa.array(disguised), model).min() > clean


def test_odd_rows(make_docs, model):
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "slimehead"), (4, "slimehead"), (5, "x" * 100_000), (6, "é ü 漢")]
    found = {r.doc_id: (r.score, r.predicted) for r in toxicity.score_toxicity(make_docs(rows), model).collect()}
    assert found[1] == found[2] == found[3] and found[1][1] == 0 and found[4][1] == 1
    assert all(0 <= s <= 1 for s, _ in found.values()) and len(found) == 6
    assert toxicity.score_toxicity(make_docs([]), model).count() == 0


def test_without_both_labels_nothing_is_toxic(spark, make_docs):
    docs = make_docs([(1, "a b"), (2, "c")])
    labels = spark.createDataFrame([(1, None, 0), (2, None, None)], "doc_id bigint, quality int, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()
    assert [r.score for r in found] == [0.0, 0.0]


def test_insults_late_in_a_text_are_learned(spark, make_docs):
    rows = [(i, "bakelo mi vordan " * 300 + text, y) for i, (text, y) in enumerate(invented(150, 3))]
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int")
    learned = toxicity.learn_toxicity(make_docs([(i, text) for i, text, _ in rows]), labels)
    low, high = toxicity.scores(pa.array(["bakelo mi vordan", "bakelo slimehead vordan"]), learned)
    assert low < 0.5 < high


@pytest.mark.parametrize("gap", ["", " ", "."])
def test_insults_are_found_at_every_offset_of_a_long_run(model, gap):
    filler = "bakelomivordanpranustezilfugrelodanmiba" * 2
    runs = [gap.join(filler[:n] + "slimehead" + filler[n:][:m]) for n in range(0, 70) for m in (0, 25)]
    assert toxicity.scores(pa.array(runs), model).min() > 0.5
    assert toxicity.scores(pa.array([gap.join(filler)]), model).max() < 0.5


@pytest.mark.parametrize("sample", [
    [("vile rat", 1), ("good day", 0)], [("vile", 1), ("vile", 0)], [("a", 1), ("b", 0), ("c", 1)],
    [("same words", 1), ("same words", 1), ("same words", 0)], [("", 1), ("day", 0)], [("vile", 1), ("!", 0)]])
def test_tiny_label_sets(sample):
    found = toxicity.scores(pa.array([t for t, _ in sample] + [None]), toxicity.fit_toxicity(sample))
    assert ((found >= 0) & (found <= 1)).all()


def test_margins_match_an_explicit_kernel():
    """Folding the machine into one weight per subsequence changes nothing about the kernel's values."""
    def explicit(word):
        marked, out = "^" + word, {}
        for i in range(len(marked)):
            for j in range(i + 1, min(i + toxicity.REACH, len(marked))):
                for k in range(j + 1, min(i + toxicity.REACH, len(marked))):
                    key = marked[i] + marked[j] + marked[k]
                    out[key] = out.get(key, 0) + toxicity.DECAY ** (k - i - 2)
        return out

    words = ["slimehead", "slixmehead", "bake", "vordan", "ba", "headslime"]
    code, offsets, _ = toxicity._words(pa.array(words))
    for j, landmark in enumerate(words):
        weights = toxicity._features(*toxicity._select(code, offsets, np.array([j])))[0].astype(float)
        found = toxicity.word_margins(code, offsets, toxicity.ToxicityModel(weights, 0.0, None))
        own, size = explicit(landmark), toxicity._norms(np.array([len(landmark) + 1]))[0]
        for word, margin in zip(words, found):
            expected = sum(v * own.get(k, 0) for k, v in explicit(word).items()) / size
            assert margin == pytest.approx(expected / toxicity._norms(np.array([len(word) + 1]))[0], abs=1e-5)
