"""Columns of the documents that share a name with a result's, integer item ids, shared doc_ids."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quire.llm import bpe, decontamination
from quire.llm.exact_dedup import drop_copies

PASSAGE = "one two three four five six seven eight nine ten"


def test_encoding_replaces_columns_of_its_results(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = make_docs([(1, "some text")]).withColumn("ids", F.lit("own")).withColumn("n_tokens", F.lit("own"))
    row = bpe.encode_and_decode(docs, path).first()
    assert row.text == "some text" and row.n_tokens == len(row.ids) > 0


def test_cutting_keeps_a_column_named_hits(spark, make_docs):
    items = spark.createDataFrame([(7, PASSAGE)], "item_id int, text string")
    docs = make_docs([(1, f"before {PASSAGE} after"), (2, "clean")]).withColumn("hits", F.lit("own"))
    cut = {r.doc_id: (r.text, r.hits) for r in decontamination.cut_contaminated(docs, items).collect()}
    assert cut == {1: ("before  after", "own"), 2: ("clean", "own")}
    assert [r["items"] for r in decontamination.find_contamination(docs, items).orderBy("doc_id").collect()] == [[7], []]


def test_rows_that_share_an_id_but_not_their_text_stay(make_docs):
    kept = drop_copies(make_docs([(1, "a"), (1, "b"), (2, "a"), (3, None), (3, ""), (3, "c"), (3, "c")]))
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, "b"), (2, "a"), (3, ""), (3, "c")]
