"""Benchmark passages in documents against a search by plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from quire.llm.decontamination import (
    contamination_report,
    cut_contaminated,
    find_contamination,
    remove_contaminated,
)

ITEM_SCHEMA = "item_id bigint, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(rows, items, size=10):
    out = []
    for doc_id, text in rows:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            iw = words(item)
            n = min(size, len(iw))
            grams = {tuple(iw[k:k + n]) for k in range(len(iw) - n + 1)} if n else set()
            at = [k for k in range(len(w) - n + 1) if n and tuple(w[k:k + n]) in grams]
            for k in at:
                hit.update(range(k, k + n))
            if at and item_id is not None:
                found.add(item_id)
        names = ",".join(sorted(map(str, found)))
        out.append((doc_id, len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return sorted(out)


def invented():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(50)] + ["Été", "über", "9"]
    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 25]))) for i in range(12)]
    items += [(50, None), (51, ""), (52, "..."), (53, items[4][1]), (4, items[4][1]), (None, items[2][1]), (102, "w1")]
    rows = []
    for i in range(60):
        parts = [text(rng.choice([0, 5, 40]))]
        for _ in range(rng.choice([0, 0, 1, 2])):
            passage = rng.choice(items[:12])[1].split()
            parts.append(", ".join(passage[rng.choice([0, 1]):]).upper())
            parts.append(text(rng.choice([0, 3])))
        rows.append((i, "\n".join(parts)))
    return rows + [(90, None), (91, ""), (92, "!!"), (93, rows[3][1]), (93, rows[3][1]), (94, text(30_000))], items


@pytest.mark.parametrize("block", [1_000_000, 20])
def test_report_matches_plain_search(spark, make_docs, block, monkeypatch):
    rows, items = invented()
    found = find_contamination(make_docs(rows), spark.createDataFrame(items, ITEM_SCHEMA), block_windows=block)
    monkeypatch.setattr("quire.llm.decontamination.find_contamination", lambda *a, **k: found)
    report = contamination_report(None, None)
    assert sorted(map(tuple, report.collect())) == brute(rows, items)


def test_removing_documents_or_passages(spark, make_docs):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = make_docs([(1, f"Ä before {passage.upper()} after"), (2, "clean text"), (3, None), (4, passage[:20])])
    items = spark.createDataFrame([(7, passage)], ITEM_SCHEMA)
    assert sorted(r.doc_id for r in remove_contaminated(docs, items).collect()) == [2, 3, 4]
    cut = {r.doc_id: r.text for r in cut_contaminated(docs, items).collect()}
    assert cut == {1: "Ä before  after", 2: "clean text", 3: None, 4: passage[:20]}


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], ITEM_SCHEMA)
    assert contamination_report(make_docs([]), none).count() == 0
    assert [r.n_words for r in contamination_report(make_docs([(1, "a b")]), none).collect()] == [2]
