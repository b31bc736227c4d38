"""Corpus housekeeping jobs: size profiles, copies, validation, upserts, delivery lag.

``run_corpus_upsert`` and ``run_corpus_validation`` are the writing jobs:
they write their quarantine tables and replace the target table through a
fresh folder, so a rerun after a stop gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import corpus as C
from quire.operators import history
from quire.plans.metadata_jobs import BOOK_METADATA_SQL
from quire.sources.tables import book_arrivals, book_files, read_published, replace_table, spread


def _books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(book_files(spark, tables_dir).select("file_path", "text"), "file_path")


def exact_duplicate_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Hashing is cheap, so the texts are digested where they are read.
    return C.exact_duplicate_books(book_files(spark, tables_dir).select("file_path", "text"))


def file_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.file_name_collisions(book_files(spark, tables_dir).select("file_path"))


def title_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.title_duplicates(book_files(spark, tables_dir).select("file_path", "text"))


def corpus_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.corpus_validation(_books(spark, tables_dir))


def quarantined_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(arrival_id, file_path, reason) of every delivery the upsert rejects."""
    return C.quarantined_deliveries(book_arrivals(spark, tables_dir))


def corpus_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.corpus_upsert(book_files(spark, tables_dir), book_arrivals(spark, tables_dir))


def catalogue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books that the delivery log adds, removes or replaces, with their header fields."""
    return C.catalogue_changes(book_files(spark, tables_dir), book_arrivals(spark, tables_dir))


def corpus_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which version of each book the corpus held from when to when."""
    return history.corpus_history(book_files(spark, tables_dir), book_arrivals(spark, tables_dir))


def run_corpus_history(spark: SparkSession, tables_dir: str, history_path: str) -> None:
    """Publish the history as a table; ``history.corpus_as_of`` reads the corpus of any time from it."""
    replace_table(corpus_history(spark, tables_dir), history_path)


def delivery_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.delivery_lag_by_day(book_arrivals(spark, tables_dir))


def run_corpus_upsert(spark: SparkSession, files_path: str, arrivals_path: str,
                      output_path: str, quarantine_path: str) -> None:
    """Merge a delivery log into a book-file table and replace ``output_path`` with it.

    Invalid deliveries go to ``quarantine_path`` with their reason.  The new
    table is written to a fresh folder first and then swapped in, so readers
    see the old or the new table, never a partial one.
    """
    files = read_published(spark, files_path)
    arrivals = spark.read.parquet(arrivals_path)
    C.quarantined_deliveries(arrivals).write.mode("overwrite").parquet(quarantine_path)
    replace_table(C.corpus_upsert(files, arrivals), output_path)


def run_corpus_validation(spark: SparkSession, tables_dir: str, quarantine_path: str) -> DataFrame:
    """Validate every book file and write the unusable ones to ``quarantine_path``."""
    checks = corpus_validation(spark, tables_dir)
    checks.filter(~checks.usable).write.mode("overwrite").parquet(quarantine_path)
    return checks


# ----------------------------------------------- the same results in DuckDB SQL

EXACT_DUPLICATE_BOOKS_SQL = """
SELECT file_path, min(file_path) OVER w AS group_path, count(*) OVER w AS copies
FROM book_files WHERE text <> ''
WINDOW w AS (PARTITION BY text)
QUALIFY count(*) OVER w >= 2
"""

FILE_NAME_COLLISIONS_SQL = """
SELECT regexp_extract(file_path, '[^/]*$') AS file_name, count(*)::BIGINT AS n_paths,
       list_sort(list(file_path)) AS paths
FROM book_files GROUP BY 1 HAVING count(*) >= 2
"""

CORPUS_UPSERT_SQL = """
WITH d AS (SELECT DISTINCT * FROM book_arrivals),
v AS (SELECT * FROM d WHERE lower(trim(action)) IN ('put', 'delete') AND modified_at IS NOT NULL
        AND (lower(trim(action)) = 'delete' OR text IS NOT NULL)),
c AS (SELECT file_path, text, modified_at, 0 AS src, NULL::TIMESTAMPTZ AS arrived_at,
             NULL::BIGINT AS arrival_id, false AS is_delete FROM book_files
      UNION ALL
      SELECT file_path, text, modified_at, 1, arrived_at, arrival_id,
             lower(trim(action)) = 'delete' FROM v)
SELECT file_path, text, octet_length(encode(text))::BIGINT AS file_size, modified_at
FROM c
QUALIFY row_number() OVER (PARTITION BY file_path
          ORDER BY modified_at DESC, src DESC, arrived_at DESC NULLS LAST, arrival_id DESC NULLS LAST) = 1
    AND NOT is_delete
"""

DELIVERY_LAG_BY_DAY_SQL = """
WITH d AS (SELECT DISTINCT arrival_id, arrived_at, modified_at FROM book_arrivals)
SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_deliveries,
       count(modified_at)::BIGINT AS n_with_time,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(modified_at) > 86400000000)::BIGINT
         AS n_late,
       floor(max((epoch_us(arrived_at) - epoch_us(modified_at)) / 1000000.0))::BIGINT
         AS max_lag_seconds
FROM d GROUP BY 1
"""

CORPUS_VALIDATION_SQL = f"""
WITH meta AS ({BOOK_METADATA_SQL})
SELECT b.file_path, b.text = '' AS is_empty, m.title <> '' AS has_title,
       m.author <> '' AS has_author, m.release_date_str <> '' AS has_date,
       m.release_year IS NOT NULL AS has_year, m.language <> '' AS has_language,
       m.encoding <> '' AS has_encoding, contains(b.text, '*** START OF') AS has_start,
       contains(b.text, '*** END OF') AS has_end,
       count(*) OVER (PARTITION BY m.file_name) > 1 AS name_repeated,
       count(*) OVER (PARTITION BY b.text) > 1 AS text_repeated,
       b.text <> '' AND contains(b.text, '*** START OF') AS usable
FROM book_files b JOIN meta m USING (file_path)
"""

QUARANTINED_DELIVERIES_SQL = """
SELECT DISTINCT arrival_id, file_path,
       CASE WHEN action IS NULL THEN 'missing action'
            WHEN lower(trim(action)) NOT IN ('put', 'delete') THEN 'unknown action'
            WHEN modified_at IS NULL THEN 'missing modified_at'
            ELSE 'put without text' END AS reason
FROM book_arrivals
WHERE action IS NULL OR lower(trim(action)) NOT IN ('put', 'delete') OR modified_at IS NULL
   OR (lower(trim(action)) = 'put' AND text IS NULL)
"""

TITLE_DUPLICATES_SQL = f"""
WITH meta AS ({BOOK_METADATA_SQL}),
k AS (SELECT m.file_path, b.text,
             lower(regexp_replace(m.title, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS title_key
      FROM meta m JOIN book_files b USING (file_path) WHERE m.title <> '')
SELECT title_key, count(*)::BIGINT AS n_books, count(DISTINCT text)::BIGINT AS n_texts,
       list_sort(list(file_path)) AS paths
FROM k GROUP BY title_key HAVING count(DISTINCT text) >= 2
"""

CATALOGUE_CHANGES_SQL = f"""
WITH after AS ({CORPUS_UPSERT_SQL}),
o AS ({BOOK_METADATA_SQL}),
n AS ({BOOK_METADATA_SQL.replace("FROM book_files", "FROM after")}),
c AS (SELECT coalesce(b.file_path, a.file_path) AS file_path,
             CASE WHEN b.file_path IS NULL THEN 'added' WHEN a.file_path IS NULL THEN 'removed'
                  WHEN a.text <> b.text THEN 'replaced' END AS change
      FROM book_files b FULL JOIN after a ON a.file_path = b.file_path)
SELECT c.file_path, change, o.title AS old_title, n.title AS new_title, o.author AS old_author,
       n.author AS new_author, o.release_year AS old_year, n.release_year AS new_year,
       o.language AS old_language, n.language AS new_language
FROM c LEFT JOIN o ON o.file_path = c.file_path LEFT JOIN n ON n.file_path = c.file_path
WHERE change IS NOT NULL
"""

CORPUS_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT arrival_id, arrived_at, file_path, modified_at, lower(trim(action)) = 'delete' AS gone,
                  CASE WHEN lower(trim(action)) = 'put' THEN text END AS text
           FROM book_arrivals WHERE lower(trim(action)) IN ('put', 'delete') AND modified_at IS NOT NULL
             AND (lower(trim(action)) = 'delete' OR text IS NOT NULL)),
c AS (SELECT file_path, text, modified_at, 0 AS src, '0001-01-01 00:00:00+00'::TIMESTAMPTZ AS arrived_at,
             -1 AS arrival_id, false AS gone FROM book_files
      UNION ALL SELECT file_path, text, modified_at, 1, arrived_at, arrival_id, gone FROM v),
times AS (SELECT DISTINCT file_path, arrived_at AS t FROM c),
states AS (SELECT c.*, t FROM times JOIN c ON c.file_path = times.file_path AND c.arrived_at <= t
           QUALIFY row_number() OVER (PARTITION BY c.file_path, t
                     ORDER BY modified_at DESC, src DESC, c.arrived_at DESC, arrival_id DESC) = 1),
shown AS (SELECT file_path, t, CASE WHEN NOT gone THEN {'text': text, 'at': modified_at} END AS held FROM states),
changes AS (SELECT * FROM shown
            QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY file_path ORDER BY t)),
spans AS (SELECT *, lead(t) OVER (PARTITION BY file_path ORDER BY t) AS valid_to FROM changes)
SELECT file_path, held.text AS text, held.at AS modified_at,
       nullif(t, '0001-01-01 00:00:00+00'::TIMESTAMPTZ) AS valid_from, valid_to
FROM spans WHERE held IS NOT NULL
"""
