"""Late deliveries, ties at the cut of top-k lists, published tables and plans of upserts.

The books and deliveries below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from quire.operators.corpus import corpus_upsert
from quire.operators.tfidf import top_k_neighbours
from quire.plans import corpus_jobs
from quire.sources.tables import book_files, replace_table

DAY = dt.datetime(2025, 6, 1)
ARRIVALS = ("arrival_id bigint, file_path string, action string, text string, "
            "modified_at timestamp, arrived_at timestamp")
FILES = "file_path string, text string, file_size bigint, modified_at timestamp"


def _arrival(i, days, path="/corpus/a.txt", text="new words here", action="put"):
    return i, path, action, text, DAY, DAY + dt.timedelta(days=days)


def _land(spark, landing, number, rows):
    """One more file in the landing folder, read as one more micro-batch."""
    folder = tempfile.mkdtemp(prefix="quire-land-")
    spark.createDataFrame(rows, ARRIVALS).coalesce(1).write.parquet(f"{folder}/out")
    part = next(f for f in os.listdir(f"{folder}/out") if f.startswith("part"))
    os.rename(f"{folder}/out/{part}", f"{landing}/{number}.parquet")


def test_many_ties_at_the_cut_keep_the_smallest_ids(spark):
    copies = [(f"c{i:03d}", "t", 1.0 - 1e-12 * (i % 7)) for i in range(300)]
    vectors = spark.createDataFrame(copies, "id string, term string, weight double")
    found = top_k_neighbours(vectors.filter("id = 'c299'"), vectors, vectors.select("id"), 5)
    assert [r.id for r in found.orderBy("rank").collect()] == [f"c{i:03d}" for i in range(5)]


def test_upsert_leaves_untouched_texts_where_they_are(spark, sf001):
    files = book_files(spark, sf001)
    arrivals = spark.createDataFrame([_arrival(1, 0)], ARRIVALS)
    merged = corpus_upsert(files, arrivals)
    merged.collect()
    plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    kept = plan[plan.index("Union"):plan.index("LeftAnti")]
    assert "BroadcastHashJoin" in kept and "Exchange" not in kept


def test_published_table_is_read_and_upserted_again(spark):
    folder = tempfile.mkdtemp(prefix="quire-published-")
    path = f"{folder}/book_files.parquet"
    replace_table(spark.createDataFrame([("/corpus/b.txt", "old", 3, DAY)], FILES), path)
    for i, text in enumerate(["one", "two"]):
        spark.createDataFrame([_arrival(i, i, text=text)], ARRIVALS).write.parquet(f"{folder}/log{i}")
        corpus_jobs.run_corpus_upsert(spark, path, f"{folder}/log{i}", path, f"{folder}/quarantine{i}")
    found = book_files(spark, folder).select("file_path", "text").orderBy("file_path").collect()
    assert [tuple(r) for r in found] == [("/corpus/a.txt", "two"), ("/corpus/b.txt", "old")]
    assert corpus_jobs.file_name_collisions(spark, folder).filter(F.col("n_paths") > 1).count() == 0
