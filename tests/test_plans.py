"""Physical-plan checks: core jobs stay in the JVM and never fall back to nested loops."""

from __future__ import annotations

import re

import pytest

from quire.plans import corpus_jobs, influence_jobs, metadata_jobs, passage_jobs, similarity_jobs
from quire.plans import wordcount_jobs

CORE = [
    wordcount_jobs.word_count_clean_job,
    wordcount_jobs.word_count_raw_job,
    wordcount_jobs.word_count_per_file,
    metadata_jobs.metadata_analysis_job,
    metadata_jobs.author_bibliography,
    influence_jobs.influence_edges,
    influence_jobs.out_degree,
    influence_jobs.influence_edges_per_year,
    corpus_jobs.corpus_upsert,
    corpus_jobs.exact_duplicate_books,
    similarity_jobs.tfidf_vectors,
    similarity_jobs.tfidf_similarity_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", CORE, ids=lambda f: f.__name__)
def test_no_python_and_no_nested_loops(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(wordcount_jobs.benchmark_book_word_count(spark, sf001))
    assert "PushedFilters: [IsNotNull(file_path), EqualTo(file_path," in plan
    assert "modified_at" not in plan


def test_terms_are_exploded_without_their_text(spark, sf001):
    plan = _plan(similarity_jobs.top_terms_per_year(spark, sf001))
    carried = re.findall(r"Generate explode\(.*\), \[([^\]]*)\], false", plan)
    assert carried and all("text#" not in columns for columns in carried)


def test_word_index_counts_words_without_a_table_of_places(spark, sf001):
    plan = _plan(wordcount_jobs.word_index(spark, sf001))
    above, explode, _ = plan.partition("Generate explode")
    assert explode and "Aggregate" not in above


def test_similarity_requests_shuffle_no_vectors(spark, sf001):
    plan = _plan(similarity_jobs.similar_books_batch(spark, sf001))
    assert "FlatMapGroupsInPandas" not in plan and "weight" not in plan


def test_runs_of_terms_are_shuffled_once(spark, sf001):
    plan = _plan(passage_jobs.reused_passages(spark, sf001))
    # Once by run and, of shared runs only, once by book.
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2 and plan.count("Generate") == 1
