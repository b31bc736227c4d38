"""Word-count jobs over line tables and line files.

Each ``(spark, tables_dir)`` function reads the ``book_lines`` table of a
tables folder and returns the job's result as a DataFrame.  ``run_word_count``
is the file-to-file job: it reads a folder of line files and writes sorted
``word<TAB>n`` text lines, failing if the output folder exists.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
like the tables; the test suite compares the two.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.header import extract_language
from quire.operators.sketches import approx_distinct_words as _approx_distinct
from quire.operators.sketches import approx_top_words as _approx_top
from quire.operators.wordcount import (
    word_count_by_language as _by_language,
    word_index as _index,
    token_total,
    word_count_clean,
    word_count_per_file as _per_file,
    word_count_raw,
)
from quire.plans.metadata_jobs import BOOK_METADATA_SQL
from quire.sources.files import read_lines, split_size, write_word_counts
from quire.sources.tables import book_files, book_lines, read_table, spread

BENCHMARK_BOOK = "/corpus/bench/large_book.txt"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(book_lines(spark, tables_dir).select("file_path", "line_no", "text"),
                  "file_path", "line_no")


def word_count_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean word count over every stored line, repeated rows included."""
    return word_count_clean(_lines(spark, tables_dir))


def word_count_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw whitespace-token count over every stored line, repeated rows included."""
    return word_count_raw(_lines(spark, tables_dir))


def word_count_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean word count with tokens folded to lower case."""
    return word_count_clean(_lines(spark, tables_dir), lowercase=True)


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean word counts per input file."""
    return _per_file(_lines(spark, tables_dir))


def word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word with the files and lines where it occurs."""
    return _index(_lines(spark, tables_dir))


def run_word_index(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the word index sorted by word, so that a lookup reads only the parts that may hold it."""
    (word_index(spark, tables_dir).repartitionByRange("word").sortWithinPartitions("word", "file_path", "line_no")
     .write.mode("errorifexists").parquet(output_path))


def look_up_word(spark: SparkSession, index_path: str, word: str) -> DataFrame:
    """Places of one word in a written index; the filter reaches the scan."""
    return spark.read.parquet(index_path).filter(F.col("word") == word.lower())


def word_count_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean word counts per header language of the books that the line files were taken from."""
    languages = book_files(spark, tables_dir).select("file_path", extract_language("text").alias("language"))
    return _by_language(_lines(spark, tables_dir), read_table(spark, tables_dir, "line_sources"), languages)


def benchmark_book_word_count(spark: SparkSession, tables_dir: str,
                              path: str = BENCHMARK_BOOK) -> DataFrame:
    """Clean word count of the one large benchmark book (the filter reaches the scan)."""
    lines = book_lines(spark, tables_dir).filter(F.col("file_path") == F.lit(path))
    return word_count_clean(spread(lines.select("file_path", "line_no", "text"),
                                   "file_path", "line_no"))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct clean words, with the exact token total."""
    return _approx_distinct(_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent clean words (at least 0.1% of tokens) from Misra-Gries summaries."""
    return _approx_top(_lines(spark, tables_dir))


def run_word_count(spark: SparkSession, input_path: str, output_path: str, clean: bool = True,
                   split_bytes: int | None = None, lowercase: bool = False) -> dict:
    """Read every line file below ``input_path``, count, write sorted text lines.

    Fails, writing nothing, if ``output_path`` exists.  ``split_bytes`` caps
    the bytes per input partition for this job only.  Returns wall time,
    input bytes and throughput.
    """
    started = time.perf_counter()

    def run() -> None:
        lines = read_lines(spark, input_path)
        counts = word_count_clean(lines, lowercase=lowercase) if clean else word_count_raw(lines)
        write_word_counts(counts, output_path)

    if split_bytes:
        with split_size(spark, split_bytes):
            run()
    else:
        run()
    seconds = time.perf_counter() - started
    n_bytes = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .load(input_path).agg(F.sum("length")).first()[0] or 0
    return {"seconds": seconds, "input_bytes": int(n_bytes),
            "bytes_per_second": n_bytes / seconds if seconds > 0 else None}


def run_benchmark_word_count(spark: SparkSession, tables_dir: str, output_path: str,
                             path: str = BENCHMARK_BOOK) -> dict:
    """Time the clean word count of the benchmark book and write its sorted counts."""
    started = time.perf_counter()
    counts = benchmark_book_word_count(spark, tables_dir, path)
    write_word_counts(counts, output_path)
    seconds = time.perf_counter() - started
    n_bytes = (book_lines(spark, tables_dir).filter(F.col("file_path") == F.lit(path))
               .agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0)
    return {"seconds": seconds, "input_bytes": int(n_bytes),
            "bytes_per_second": n_bytes / seconds if seconds > 0 else None,
            "tokens": token_total(book_lines(spark, tables_dir)
                                  .filter(F.col("file_path") == F.lit(path))).first()[0]}


# ----------------------------------------------- the same results in DuckDB SQL

# Java's \s is [ \t\n\x0B\f\r]; the word-count delimiters are [ \t\n\r\f].
_CLEAN = r"regexp_replace(text, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')"
_SPLIT = r"string_split_regex({0}, '[ \t\n\r\f]+')"

WORD_COUNT_CLEAN_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_SPLIT.format(_CLEAN)}) AS word FROM book_lines)
WHERE word <> '' GROUP BY word
"""

WORD_COUNT_RAW_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_SPLIT.format('text')}) AS word FROM book_lines)
WHERE word <> '' GROUP BY word
"""

WORD_COUNT_LOWERCASE_SQL = f"""
SELECT lower(word) AS word, count(*)::BIGINT AS n
FROM (SELECT unnest({_SPLIT.format(_CLEAN)}) AS word FROM book_lines)
WHERE word <> '' GROUP BY lower(word)
"""

WORD_COUNT_PER_FILE_SQL = f"""
SELECT file_path, word, count(*)::BIGINT AS n
FROM (SELECT file_path, unnest({_SPLIT.format(_CLEAN)}) AS word FROM book_lines)
WHERE word <> '' GROUP BY file_path, word
"""

BENCHMARK_BOOK_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_SPLIT.format(_CLEAN)}) AS word FROM book_lines
      WHERE file_path = '{BENCHMARK_BOOK}')
WHERE word <> '' GROUP BY word
"""

WORD_INDEX_SQL = f"""
SELECT lower(word) AS word, file_path, line_no, count(*)::BIGINT AS n
FROM (SELECT file_path, line_no, unnest({_SPLIT.format(_CLEAN)}) AS word
      FROM (SELECT DISTINCT file_path, line_no, text FROM book_lines))
WHERE word <> '' GROUP BY ALL
"""

WORD_COUNT_BY_LANGUAGE_SQL = f"""
WITH meta AS ({BOOK_METADATA_SQL}),
words AS (SELECT file_path, unnest({_SPLIT.format(_CLEAN)}) AS word FROM book_lines)
SELECT language, word, count(*)::BIGINT AS n
FROM words JOIN line_sources USING (file_path) JOIN meta ON meta.file_path = book_path
WHERE word <> '' AND language <> '' GROUP BY ALL
"""
