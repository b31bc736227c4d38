"""Jobs on phrases, shared passages, mentioned titles, bursts of words and damaged words.

The ``*_SQL`` constants state the results in DuckDB SQL over views of the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.header import extract_release_date, release_year
from quire.operators import bursts, passages, spelling
from quire.plans.metadata_jobs import BOOK_METADATA_SQL
from quire.plans.similarity_jobs import TOKENS_SQL
from quire.session import materialize
from quire.sources.tables import book_files, book_lines, spread

PHRASES = ("of the", "that he was")


def run_phrase_index(spark: SparkSession, tables_dir: str, index_path: str) -> None:
    """Write the positional word index of the line files, sorted by word.

    ``passages.find_phrases`` answers any number of phrases from it and reads only
    the parts that may hold their words.
    """
    (passages.positional_index(book_lines(spark, tables_dir)).repartitionByRange("word", "file_path", "pos")
     .sortWithinPartitions("word", "file_path", "pos").write.mode("errorifexists").parquet(index_path))


def phrase_search(spark: SparkSession, tables_dir: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Every place in the line files where one of the phrases stands."""
    index = passages.positional_index(book_lines(spark, tables_dir))
    return passages.find_phrases(materialize(index, "phrase-index"), phrases)


def reused_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of each book that stand word for word in another one."""
    return passages.reused_passages(spread(book_files(spark, tables_dir).select("file_path", "text"), "file_path"))


def term_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years in which a word appears in far more books than usual."""
    return bursts.term_bursts(spread(book_files(spark, tables_dir).select("file_path", "text"), "file_path").select(
        "text", release_year(extract_release_date("text")).alias("release_year")))


def title_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books that mention other books by title."""
    return passages.title_mentions(spread(book_files(spark, tables_dir).select("file_path", "text"), "file_path"))


def lost_character_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likely spelling of words in which a wrong encoding lost characters."""
    return spelling.lost_character_repair(book_files(spark, tables_dir).select("text"))


# ----------------------------------------------- the same results in DuckDB SQL

PHRASE_SEARCH_SQL = r"""
WITH lines AS (SELECT DISTINCT file_path, line_no, text FROM book_lines),
words AS (SELECT file_path, line_no, list_filter(string_split_regex(lower(regexp_replace(
            text, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g')), '[ \t\n\r\f]+'), lambda x: x <> '') AS w FROM lines),
placed AS (SELECT file_path, line_no, unnest(w) AS word, unnest(range(1, len(w) + 1))::INTEGER AS word_no FROM words),
t AS (SELECT *, lead(word) OVER f AS second, lead(word, 2) OVER f AS third FROM placed
      WINDOW f AS (PARTITION BY file_path ORDER BY line_no, word_no))
SELECT 'of the' AS phrase, file_path, line_no, word_no FROM t WHERE word = 'of' AND second = 'the'
UNION ALL
SELECT 'that he was', file_path, line_no, word_no FROM t WHERE word = 'that' AND second = 'he' AND third = 'was'
"""

REUSED_PASSAGES_SQL = f"""
WITH tok AS ({TOKENS_SQL}),
runs AS (SELECT file_path, pos, string_agg(term, ' ') OVER w AS run, count(*) OVER w AS n FROM tok
         WINDOW w AS (PARTITION BY file_path ORDER BY pos ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
places AS (SELECT run, file_path, min(pos) AS pos FROM runs WHERE n = 10 GROUP BY ALL),
shared AS (SELECT run FROM places GROUP BY run HAVING count(*) > 1),
reused AS (SELECT file_path, pos, run, pos - row_number() OVER (PARTITION BY file_path ORDER BY pos) AS island
           FROM runs SEMI JOIN shared USING (run) WHERE n = 10),
passages AS (SELECT file_path, min(pos) AS first_pos, max(pos) - min(pos) + 10 AS n_terms, min_by(run, pos) AS run
             FROM reused GROUP BY file_path, island)
SELECT p.file_path, p.first_pos, p.n_terms::INTEGER AS n_terms, count(*)::BIGINT AS n_books,
       min(o.file_path) AS example_path, min_by(o.pos, o.file_path) AS example_pos
FROM passages p JOIN places o ON o.run = p.run AND o.file_path <> p.file_path GROUP BY ALL
"""

TITLE_MENTIONS_SQL = rf"""
WITH meta AS ({BOOK_METADATA_SQL}),
books AS (SELECT file_path, list_filter(string_split_regex(regexp_replace(lower(
            string_split(string_split(text, '*** START OF')[-1], '*** END OF')[1]), '[^a-z \t\n\x0B\f\r]', '', 'g'),
            '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS words FROM book_files),
owned AS (SELECT file_path, list_filter(string_split_regex(regexp_replace(lower(title), '[^a-z \t\n\x0B\f\r]', '', 'g'),
            '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS words FROM meta),
titles AS (SELECT DISTINCT words FROM owned WHERE len(words) > 1),
pairs AS (SELECT b.file_path, t.words AS title FROM books b JOIN titles t
            ON contains(' ' || array_to_string(b.words, ' ') || ' ', ' ' || array_to_string(t.words, ' ') || ' ')
          ANTI JOIN owned o ON o.file_path = b.file_path AND o.words = t.words),
placed AS (SELECT file_path, unnest(words) AS word, unnest(range(len(words))) AS pos FROM books),
parts AS (SELECT words AS title, unnest(words) AS word, unnest(range(len(words))) AS step FROM titles),
starts AS (SELECT file_path, title, pos - step AS start FROM pairs JOIN parts USING (title) JOIN placed USING (file_path, word)
           GROUP BY ALL HAVING count(*) = len(title))
SELECT file_path, array_to_string(title, ' ') AS title, count(*)::BIGINT AS n FROM starts GROUP BY ALL
"""

LOST_CHARACTER_REPAIR_SQL = r"""
WITH words AS (SELECT lower(unnest(regexp_extract_all(text, '[\p{L}\x{FFFD}]+'))) AS word FROM book_files),
counts AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word),
damaged AS (SELECT * FROM counts WHERE contains(word, chr(65533))),
whole AS (SELECT * FROM counts WHERE NOT contains(word, chr(65533)) AND length(word) < strlen(word))
SELECT d.word, d.n, c.word AS suggestion, coalesce(c.n, 0) AS n_suggestion
FROM damaged d LEFT JOIN whole c ON length(c.word) = length(d.word)
  AND regexp_full_match(c.word, replace(d.word, chr(65533), '[^\x00-\x7F]'))
QUALIFY row_number() OVER (PARTITION BY d.word ORDER BY c.n DESC NULLS LAST, c.word) = 1
"""
