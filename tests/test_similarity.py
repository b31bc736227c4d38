"""TF-IDF on a hand-worked case, MLlib agreement, searches and approximate methods."""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import CountVectorizer, IDF, Normalizer
from pyspark.sql import functions as F

from quire.operators import tfidf as T
from quire.plans import similarity_jobs
from quire.sources.tables import book_files


@pytest.fixture(scope="module")
def toy(spark):
    rows = [("1", "apple apple pear fig"), ("2", "apple pear fig"), ("3", "pear plum fig"),
            ("4", "plum plum kiwi fig"), ("5", "fig solo solo solo solo solo solo")]
    return spark.createDataFrame(rows, "file_path string, text string")


def test_toy_model_and_cosines(spark, toy):
    model, _, vectors = T.corpus_vectors(toy)
    vocab = [r.term for r in model.orderBy("term_index").collect()]
    assert vocab == ["fig", "apple", "pear", "plum"]
    idf = {r.term: r.idf for r in model.collect()}
    assert idf["fig"] == 0.0
    assert math.isclose(idf["pear"], math.log(1.5))
    assert math.isclose(idf["apple"], math.log(2.0)) and math.isclose(idf["plum"], math.log(2.0))
    ids = toy.select(F.col("file_path").alias("id"))
    sims = {r.id: r.similarity for r in T.cosine_to_target(vectors, ids, "1").collect()}
    assert sims["1"] == pytest.approx(1.0)
    assert sims["2"] == pytest.approx(0.970199, abs=1e-6)
    assert sims["3"] == pytest.approx(0.141741, abs=1e-6)
    assert sims["4"] == 0.0 and sims["5"] == 0.0


def test_matches_mllib_pipeline(spark, sf001):
    books = spark.read.parquet(f"{sf001}/book_files.parquet").select("file_path", "text")
    model, _, vectors = T.corpus_vectors(books, vocab_size=1 << 20)
    docs = books.select("file_path", T.body_terms("text").alias("terms"))
    cv = CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=1 << 20, minDF=2.0).fit(docs)
    feats = Normalizer(inputCol="w", outputCol="v").transform(
        IDF(inputCol="tf", outputCol="w").fit(cv.transform(docs)).transform(cv.transform(docs)))
    vocab = cv.vocabulary
    ours = {(r.id, r.term): r.weight for r in vectors.collect()}
    for row in feats.select("file_path", "v").collect():
        for i, w in zip(row.v.indices, row.v.values):
            assert ours[(row.file_path, vocab[i])] == pytest.approx(w, abs=1e-9)


def test_unknown_target_fails(spark, sf001):
    with pytest.raises(ValueError, match="nope.txt"):
        similarity_jobs.tfidf_similarity_job(spark, sf001, target="nope.txt")


def test_all_pairs_laws(spark, sf001):
    top = similarity_jobs.all_pairs_top_similar(spark, sf001).collect()
    by_pair = {(r.file_path, r.neighbor_path): r.similarity for r in top}
    for (a, b), s in by_pair.items():
        assert -1e-9 <= s <= 1 + 1e-9
        if (b, a) in by_pair:
            assert by_pair[(b, a)] == pytest.approx(s, abs=1e-9)
    n_books = spark.read.parquet(f"{sf001}/book_files.parquet").count()
    assert len(top) == n_books * min(5, n_books - 1)


def test_batch_requests(spark, sf001):
    out = similarity_jobs.similar_books_batch(spark, sf001)
    ranks = out.groupBy("request_id").agg(F.max("rank").alias("m"), F.count("*").alias("c"))
    assert ranks.filter(F.col("m") != F.col("c")).count() == 0
    rejected = {r.reason for r in similarity_jobs.rejected_requests(spark, sf001).collect()}
    assert rejected <= {"null", "unknown", "ambiguous", "bad k"}


def test_ambiguous_target_fails(spark, odd):
    # The odd tables hold 29.txt both under /corpus/books and /corpus/archive.
    with pytest.raises(ValueError, match="29.txt"):
        similarity_jobs.cosine_to_target(spark, odd, target="29.txt")


def test_vectors_have_unit_length(spark, sf001):
    lengths = similarity_jobs.tfidf_vectors(spark, sf001).groupBy("file_path").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("sq")).collect()
    for r in lengths:
        assert r.sq == pytest.approx(1.0, abs=1e-6) or r.sq == pytest.approx(0.0, abs=1e-12)


def test_batch_without_answerable_requests(spark, odd, tmp_path):
    import shutil
    folder = tmp_path / "tables"
    folder.mkdir()
    shutil.copy(f"{odd}/book_files.parquet", folder / "book_files.parquet")
    # Made-up requests for the test: unknown names and a bad k only.
    spark.createDataFrame([(1, "no-such-book.txt", 5), (2, None, 3), (3, "10.txt", 0)],
                          "request_id long, target_name string, k int") \
        .withColumn("requested_at", F.current_timestamp()) \
        .coalesce(1).write.parquet(str(folder / "similarity_requests.parquet"))
    assert similarity_jobs.similar_books_batch(spark, str(folder)).count() == 0
    reasons = {r.request_id: r.reason
               for r in similarity_jobs.rejected_requests(spark, str(folder)).collect()}
    assert reasons == {1: "unknown", 2: "null", 3: "bad k"}


def test_a_scan_hands_on_only_the_best_answers(monkeypatch):
    monkeypatch.setattr(T, "BLOCK_ROWS", 4)
    monkeypatch.setattr(T, "QUERIES_AT_ONCE", 7)
    dense = np.random.default_rng(6).random((30, 5))
    dense[9] = dense[21]
    packed = pd.DataFrame({"id": [f"b{i:02d}" for i in range(30)], "codes": [np.arange(5)] * 30, "weights": list(dense),
                           "qk": 2 + np.arange(30) % 2})
    found = pd.concat(T._scan_top(SimpleNamespace(value=T._sent_vectors(packed)), True)([packed[12:], packed[:12]]))
    sims = np.round(dense @ dense.T, 9)
    for i, k in enumerate(packed["qk"]):
        best = sorted(set(range(30)) - {i}, key=lambda j: (-sims[i, j], j))[:k]
        assert sorted(found["id"][found["qid"] == f"b{i:02d}"]) == sorted(f"b{j:02d}" for j in best)


def test_scans_read_few_vectors_at_once(spark, monkeypatch):
    monkeypatch.setattr(T, "BLOCK_ROWS", 4)
    setting = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    packed = spark.createDataFrame([(f"b{i:03d}", [1], [1.0], 1) for i in range(600)],
                                   "id string, codes array<long>, weights array<double>, qk long")

    def sizes(batches):
        for batch in batches:
            yield batch[["id"]].head(1).assign(qid=batch["id"], similarity=float(len(batch)), qk=1)[
                ["qid", "id", "similarity", "qk"]]

    found = T.search_by_scans(packed, packed.drop("qk"), T._sent_vectors, lambda sent: sizes).collect()
    assert sum(r.similarity for r in found) == 600 and max(r.similarity for r in found) == 4
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == setting
