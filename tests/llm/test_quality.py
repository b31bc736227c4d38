"""Quality scores: shrinkage against its formula, held-out accuracy, odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import quality

SCORED = "doc_id bigint, host string, path string, evidence double"


def test_sparse_sites_stay_close_to_the_prior(spark):
    rows = [(i, "bad.example", "a", 0.1 + 0.001 * (i % 7)) for i in range(200)]
    rows += [(200 + i, "good.example", "b" if i % 2 else "c", 0.9 - 0.001 * (i % 5)) for i in range(200)]
    rows += [(1000, "new.example", "a", 0.5), (1001, None, None, 0.5), (1002, "bad.example", None, 0.5),
             (1003, "bad.example", "new", 0.5), (1004, "good.example", "b", 0.5)]
    found = {r.doc_id: r for r in quality.combine_evidence(spark.createDataFrame(rows, SCORED)).collect()}
    overall = sum(r[3] for r in rows) / len(rows)
    assert len(found) == len(rows)
    assert found[1000].score == pytest.approx(0.5, abs=0.01)  # a site of its own adds nothing
    assert found[1001].path_mean == pytest.approx(overall) and found[1001].score == pytest.approx(0.5)
    assert found[1002].score < 0.2 and found[1003].score < 0.2 and found[1004].score > 0.8
    assert found[1002].path_mean == found[1002].host_mean


def test_a_document_does_not_count_in_its_own_site(spark):
    rows = [(i, f"h{i}", "p", 0.2 + 0.6 * (i % 2)) for i in range(50)]
    for r in quality.combine_evidence(spark.createDataFrame(rows, SCORED)).collect():
        assert r.score == pytest.approx(r.evidence, abs=1e-9)


def test_url_levels(spark):
    host, path = quality.url_site(F.col("u"))
    urls = ["http://Ab.example.com/fr/825?page=2", "https://u@m.example.net:80", "x", None, "ftp://h/#top", "s3://b/k"]
    found = spark.createDataFrame([(u,) for u in urls], "u string").select(host, path).collect()
    assert [tuple(r) for r in found] == [("ab.example.com", "fr"), ("m.example.net", None), (None, None), (None, None),
                                         ("h", None), ("b", "k")]


def test_odd_texts(make_docs):
    docs = make_docs([(1, None), (2, ""), (3, " "), (4, "a" * 100_000), (4, "a"), (5, "é ,.")])
    weights = quality.fit_classifier([("Some good text here.", 1), ("!!!! %%%%", 0)])
    found = quality.classify(docs, weights).collect()
    assert len(found) == 6 and all(0 < r.evidence < 1 for r in found)
    assert {r.evidence for r in quality.classify(docs, quality.fit_classifier([])).collect()} == {0.5}
    assert quality.classify(make_docs([]), weights).count() == 0


def test_no_documents(spark):
    assert quality.combine_evidence(spark.createDataFrame([], SCORED)).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    found = quality.document_quality(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    good, bad = ([r for r in found if r.quality == q] for q in (1, 0))
    assert sum(r.good for r in good) >= 0.95 * len(good)
    assert sum(not r.good for r in bad) >= 0.85 * len(bad)


def test_scores_match_the_formula(spark):
    """Leave-one-out means of path, host and corpus, written out for every document."""
    rng = random.Random(6)
    rows = [(i, f"h{i % 4}", f"p{i % 3}", rng.random() * (0.4 + 0.2 * (i % 4))) for i in range(90)]
    found = {r.doc_id: r for r in quality.combine_evidence(spark.createDataFrame(rows, SCORED)).collect()}

    def strength(groups, prior):
        n, values = sum(map(len, groups)), [np.array(g) for g in groups]
        within = sum(((v - v.mean()) ** 2).sum() for v in values) / (n - len(groups))
        between = sum(len(v) * (v.mean() - p) ** 2 for v, p in zip(values, prior))
        spread = (between - (len(groups) - 1) * within) / (n - sum(len(v) ** 2 for v in values) / n)
        return float(np.clip(within / spread, 1, 1e6)) if spread > 0 else 1e6

    def logit(p):
        return np.log(p / (1 - p))

    overall = np.mean([r[3] for r in rows])
    hosts = {h: [r[3] for r in rows if r[1] == h] for h in ("h0", "h1", "h2", "h3")}
    a = strength(list(hosts.values()), [overall] * 4)
    shrunk = {h: (sum(v) + a * overall) / (len(v) + a) for h, v in hosts.items()}
    paths = {(h, p): [r[3] for r in rows if r[1:3] == (h, p)] for h in hosts for p in ("p0", "p1", "p2")}
    b = strength(list(paths.values()), [shrunk[h] for h, _ in paths])
    for i, h, p, own in rows:
        host = (sum(hosts[h]) - own + a * overall) / (len(hosts[h]) - 1 + a)
        path = (sum(paths[h, p]) - own + b * host) / (len(paths[h, p]) - 1 + b)
        assert found[i].host_mean == pytest.approx(host) and found[i].path_mean == pytest.approx(path)
        assert logit(found[i].score) == pytest.approx(logit(own) + logit(path) - logit(overall))


def test_own_column_named_evidence(make_docs):
    docs = make_docs([(1, "Some text.")]).withColumn("evidence", F.lit("x"))
    assert quality.classify(docs, None).select("evidence").collect() == [(0.5,)]
