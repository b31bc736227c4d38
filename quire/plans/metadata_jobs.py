"""Header-metadata jobs over the ``book_files`` table.

The header regexes run once per book in ``book_metadata``; every statistic
reads that narrow per-book table.  ``run_metadata_analysis`` and
``run_metadata_export`` are the writing jobs.  The ``*_SQL`` constants state
the results in DuckDB SQL over a ``book_files`` view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import metadata as M
from quire.session import materialize
from quire.sources.tables import book_files, spread


def metadata_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-book header fields of every book file (empty files included)."""
    books = spread(book_files(spark, tables_dir).select("file_path", "text"), "file_path")
    return M.book_metadata(books)


def book_metadata_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metadata_table(spark, tables_dir)


def books_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.books_per_year(metadata_table(spark, tables_dir))


def language_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.language_distribution(metadata_table(spark, tables_dir))


def encoding_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.encoding_distribution(metadata_table(spark, tables_dir))


def _rounded(df: DataFrame, *cols: str) -> DataFrame:
    """Report ratios to 9 decimals (engines differ in the last bits of a mean)."""
    return df.select(*[F.round(c, 9).alias(c) if c in cols else F.col(c) for c in df.columns])


def avg_title_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rounded(M.avg_title_length(metadata_table(spark, tables_dir)), "avg_title_length")


def date_extraction_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rounded(M.date_extraction_rate(metadata_table(spark, tables_dir)), "success_pct")


def peak_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.peak_year(metadata_table(spark, tables_dir))


def dominant_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dominant_language(metadata_table(spark, tables_dir))


def books_per_year_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.books_per_year_language(metadata_table(spark, tables_dir))


def metadata_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.metadata_field_coverage(metadata_table(spark, tables_dir))


def unparsed_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.unparsed_release_dates(metadata_table(spark, tables_dir))


def author_bibliography(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.author_bibliography(metadata_table(spark, tables_dir))


def author_bibliography_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.author_bibliography_by_decade(metadata_table(spark, tables_dir))


def author_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.author_name_variants(materialize(metadata_table(spark, tables_dir).select("author"), "authors"))


def metadata_analysis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-row report: totals, date rate, peak year, top language, mean title length."""
    return _rounded(M.metadata_summary(metadata_table(spark, tables_dir)),
                    "success_pct", "avg_title_length")


def run_metadata_analysis(spark: SparkSession, tables_dir: str, output_dir: str | None = None):
    """Compute the report and the per-year and per-language tables from one scan.

    The narrow metadata table is written once below the checkpoint folder,
    so the three results reuse one pass of the header regexes; with
    ``output_dir`` they are written as Parquet under ``summary``,
    ``books_per_year`` and ``language_distribution``.  Returns the three
    DataFrames.
    """
    meta = materialize(metadata_table(spark, tables_dir), "metadata")
    results = {
        "summary": M.metadata_summary(meta),
        "books_per_year": M.books_per_year(meta),
        "language_distribution": M.language_distribution(meta),
    }
    if output_dir:
        for name, df in results.items():
            df.coalesce(1).write.mode("errorifexists").parquet(f"{output_dir.rstrip('/')}/{name}")
    return results


def run_metadata_export(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write one metadata row per book file as Parquet."""
    book_metadata_export(spark, tables_dir).write.mode("errorifexists").parquet(output_path)


# ----------------------------------------------- the same results in DuckDB SQL

# DuckDB's regex engine differs from Java's: '.' and '\s' are spelled out so
# that they mean what Java means ('.' stops at CR, LF, U+0085, U+2028, U+2029;
# '\s' includes vertical tab).
_WS = r"[ \t\n\x0B\f\r]*"
_LINE = r"[^\r\n\x{85}\x{2028}\x{2029}]+"

BOOK_METADATA_SQL = rf"""
SELECT file_path, file_name, title, author, release_date_str,
       CAST(year(coalesce(try_strptime(release_date_str, '%B %d, %Y'),
                          try_strptime(release_date_str, '%b %d, %Y'),
                          try_strptime(release_date_str, '%B, %Y'),
                          try_strptime(release_date_str, '%b, %Y'))) AS INTEGER) AS release_year,
       language, encoding
FROM (
  SELECT file_path,
         regexp_extract(file_path, '[^/]*$') AS file_name,
         trim(regexp_extract(text, '(?i)Title:{_WS}({_LINE})', 1), ' ') AS title,
         trim(regexp_replace(regexp_extract(text, '(?i)Author:{_WS}({_LINE})', 1),
                             '\(.*?\)', '', 'g'), ' ') AS author,
         regexp_extract(text, '(?i)Release Date:{_WS}([A-Za-z]+ [0-9]{{1,2}}, [0-9]{{4}}|[A-Za-z]+, [0-9]{{4}})', 1)
           AS release_date_str,
         upper(regexp_extract(text, '(?i)Language:{_WS}([A-Za-z-]+)', 1)) AS language,
         regexp_extract(text, '(?i)Character set encoding:{_WS}([^ \t\n\x0B\f\r]+)', 1) AS encoding
  FROM book_files)
"""

_META = f"WITH meta AS ({BOOK_METADATA_SQL})\n"

BOOKS_PER_YEAR_SQL = _META + """
SELECT release_year, count(*)::BIGINT AS n FROM meta
WHERE release_year IS NOT NULL GROUP BY release_year
"""

LANGUAGE_DISTRIBUTION_SQL = _META + """
SELECT language, count(*)::BIGINT AS n FROM meta WHERE language <> '' GROUP BY language
"""

ENCODING_DISTRIBUTION_SQL = _META + """
SELECT encoding, count(*)::BIGINT AS n FROM meta WHERE encoding <> '' GROUP BY encoding
"""

AVG_TITLE_LENGTH_SQL = _META + """
SELECT round(avg(length(title)) FILTER (WHERE title <> ''), 9)::DOUBLE AS avg_title_length,
       count(*) FILTER (WHERE title <> '')::BIGINT AS titled_books
FROM meta
"""

DATE_EXTRACTION_RATE_SQL = _META + """
SELECT count(*)::BIGINT AS total_books, count(release_year)::BIGINT AS dated_books,
       round(CASE WHEN count(*) = 0 THEN NULL
                  ELSE 100.0 * count(release_year) / count(*) END, 9)::DOUBLE AS success_pct
FROM meta
"""

PEAK_YEAR_SQL = _META + """
SELECT release_year, count(*)::BIGINT AS n FROM meta WHERE release_year IS NOT NULL
GROUP BY release_year ORDER BY n DESC, release_year LIMIT 1
"""

DOMINANT_LANGUAGE_SQL = _META + """
SELECT language, count(*)::BIGINT AS n FROM meta WHERE language <> ''
GROUP BY language ORDER BY n DESC, language LIMIT 1
"""

BOOKS_PER_YEAR_LANGUAGE_SQL = _META + """
SELECT release_year, language, count(*)::BIGINT AS n FROM meta
WHERE release_year IS NOT NULL AND language <> '' GROUP BY release_year, language
"""

METADATA_FIELD_COVERAGE_SQL = _META + """
SELECT field, present::BIGINT AS present, missing::BIGINT AS missing, unparsed::BIGINT AS unparsed
FROM (
  SELECT 'title' AS field, count(*) FILTER (WHERE title <> '') AS present,
         count(*) FILTER (WHERE title = '') AS missing, 0 AS unparsed FROM meta
  UNION ALL
  SELECT 'author', count(*) FILTER (WHERE author <> ''), count(*) FILTER (WHERE author = ''), 0 FROM meta
  UNION ALL
  SELECT 'release_date', count(*) FILTER (WHERE release_date_str <> ''),
         count(*) FILTER (WHERE release_date_str = ''),
         count(*) FILTER (WHERE release_date_str <> '' AND release_year IS NULL) FROM meta
  UNION ALL
  SELECT 'language', count(*) FILTER (WHERE language <> ''), count(*) FILTER (WHERE language = ''), 0 FROM meta
  UNION ALL
  SELECT 'encoding', count(*) FILTER (WHERE encoding <> ''), count(*) FILTER (WHERE encoding = ''), 0 FROM meta)
"""

UNPARSED_RELEASE_DATES_SQL = _META + """
SELECT release_date_str, count(*)::BIGINT AS n FROM meta
WHERE release_date_str <> '' AND release_year IS NULL GROUP BY release_date_str
"""

METADATA_ANALYSIS_SQL = _META + """
SELECT (SELECT count(*) FROM meta)::BIGINT AS total_books,
       (SELECT count(release_year) FROM meta)::BIGINT AS dated_books,
       round((SELECT CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(release_year) / count(*) END
              FROM meta), 9)::DOUBLE AS success_pct,
       (SELECT release_year FROM meta WHERE release_year IS NOT NULL GROUP BY release_year
        ORDER BY count(*) DESC, release_year LIMIT 1)::INTEGER AS peak_year,
       (SELECT count(*) FROM meta WHERE release_year IS NOT NULL GROUP BY release_year
        ORDER BY count(*) DESC, release_year LIMIT 1)::BIGINT AS peak_year_books,
       (SELECT language FROM meta WHERE language <> '' GROUP BY language
        ORDER BY count(*) DESC, language LIMIT 1) AS top_language,
       (SELECT count(*) FROM meta WHERE language <> '' GROUP BY language
        ORDER BY count(*) DESC, language LIMIT 1)::BIGINT AS top_language_books,
       round((SELECT avg(length(title)) FROM meta WHERE title <> ''), 9)::DOUBLE AS avg_title_length
"""

AUTHOR_BIBLIOGRAPHY_SQL = _META + """
SELECT author, count(*)::BIGINT AS n_books, min(release_year)::INTEGER AS first_year,
       max(release_year)::INTEGER AS last_year, count(DISTINCT release_year)::BIGINT AS n_years,
       coalesce(list_sort(list_distinct(list(language) FILTER (WHERE language <> ''))), [])
         AS languages
FROM meta WHERE author <> '' GROUP BY author
"""

AUTHOR_BIBLIOGRAPHY_BY_DECADE_SQL = _META + """
SELECT author, (release_year // 10 * 10)::INTEGER AS decade, count(*)::BIGINT AS n_books
FROM meta WHERE author <> '' AND release_year IS NOT NULL GROUP BY ALL
"""

AUTHOR_NAME_VARIANTS_SQL = _META + """
, a AS (SELECT author, count(*)::BIGINT AS n_books,
               trim(regexp_replace(lower(CASE WHEN length(author) - length(replace(author, ',', '')) = 1
                 THEN split_part(author, ',', 2) || ' ' || split_part(author, ',', 1)
                 ELSE author END), '[[:space:]]+', ' ', 'g')) AS name_key
        FROM meta WHERE author <> '' GROUP BY author)
SELECT author, name_key, n_books FROM a QUALIFY count(*) OVER (PARTITION BY name_key) > 1
"""
