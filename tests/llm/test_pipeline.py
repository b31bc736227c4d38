"""The corpus pipeline over a small invented table."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_clean_documents_once(make_docs, spark, tmp_path):
    def text(k, n=60):
        return " ".join(f"word{k}x{i}" for i in range(n))

    passage = "the answer to this invented question is found in the second row"
    rows = [(1, text(1), "en"), (2, text(1), "en"), (3, text(3), "en"), (4, text(3) + " end", "en"), (5, None, "en"),
            (6, "123 !!", None), (7, text(7) + " " + passage, "en"), (8, text(8), "en"), (8, text(8), "en"),
            (9, "une phrase en français, différente", "fr"), (10, "", None), (11, text(11, 30_000), "en")]
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [2, 3, 8, 9, 11]
    texts = {i: t for i, t, _ in rows}
    assert all(r.text == texts[i] and r.n_tokens == len(r.ids) > 0 for i, r in found.items())


def test_no_documents(make_docs, spark, tmp_path):
    make_docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
