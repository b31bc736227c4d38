"""Jobs straight from book files, path patterns, split sizes and the written word index."""

from __future__ import annotations

import os

from quire.plans import file_jobs, influence_jobs, metadata_jobs, similarity_jobs, wordcount_jobs
from quire.sources.files import MAX_PARTITION_BYTES, read_corpus, read_lines_split
from quire.sources.tables import book_files


def _write_books(spark, tables, root):
    for r in book_files(spark, tables).collect():
        os.makedirs(os.path.dirname(root + r.file_path), exist_ok=True)
        with open(root + r.file_path, "w", encoding="utf-8", newline="") as f:
            f.write(r.text)


def test_reports_from_files_equal_those_from_the_table(spark, sf001, tmp_path):
    root = str(tmp_path)
    _write_books(spark, sf001, root)
    matching = book_files(spark, sf001).filter(r"file_path rlike '^/corpus/[^/]*/[^/]*\\.txt$'")
    matching.write.parquet(f"{root}/tables/book_files.parquet")
    pattern, tables = f"{root}/corpus/*/*.txt", f"{root}/tables"
    for job, same in ((file_jobs.metadata_analysis, metadata_jobs.metadata_analysis_job),
                      (file_jobs.author_influence, influence_jobs.author_influence_job),
                      (file_jobs.tfidf_similarity, similarity_jobs.tfidf_similarity_job)):
        assert sorted(map(tuple, job(spark, pattern, root).collect())) == sorted(
            map(tuple, same(spark, tables).collect()))


def test_folder_file_and_pattern(spark, tmp_path):
    (tmp_path / "a").mkdir()
    for name, text in (("a/1+ (c).txt", "one"), ("a/e.txt", ""), ("b.txt", "two"), ("a/E.TXT", "no")):
        (tmp_path / name).write_text(text)

    def paths(path, **kw):
        return {r.file_path: r.text for r in read_corpus(spark, path, **kw).collect()}

    assert paths(str(tmp_path)) == {"/a/1+ (c).txt": "one", "/a/e.txt": "", "/b.txt": "two"}
    assert paths(f"file://{tmp_path}/*/*.txt") == {"/a/1+ (c).txt": "one", "/a/e.txt": ""}
    assert paths(f"{tmp_path}/a/e.*", root=str(tmp_path)) == {"/a/e.txt": ""}
    assert paths(f"{tmp_path}/b.txt") == {"/b.txt": "two"}


def test_split_size_stays_off_the_callers_session(spark, tmp_path):
    (tmp_path / "x.txt").write_text("line\n" * 50_000)
    before = spark.conf.get(MAX_PARTITION_BYTES)
    split = read_lines_split(spark, str(tmp_path), 65_536)
    assert split.rdd.getNumPartitions() > 1 and split.count() == 50_000
    assert spark.conf.get(MAX_PARTITION_BYTES) == before


def test_word_index_is_written_once_and_looked_up(spark, sf001, tmp_path):
    path = f"{tmp_path}/index"
    wordcount_jobs.run_word_index(spark, sf001, path)
    expected = wordcount_jobs.word_index(spark, sf001).filter("word = 'the'")
    found = wordcount_jobs.look_up_word(spark, path, "The")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect())) != []
    assert "EqualTo(word,the)" in found._jdf.queryExecution().executedPlan().toString()
