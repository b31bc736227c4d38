"""Word counts over line tables.

Every count is ``explode`` of a token array followed by ``groupBy().count()``:
Spark aggregates partially inside each scan task (the combiner) and shuffles
only one row per distinct word and task, so a hot word such as ``the`` never
concentrates raw tokens on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import clean_tokens, whitespace_tokens


def _count_words(tokens_col, df: DataFrame, *keys: str) -> DataFrame:
    exploded = df.select(*keys, F.explode(tokens_col).alias("word"))
    return exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count_raw(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): whitespace tokens with punctuation, digits and case kept."""
    return _count_words(whitespace_tokens(text_col), lines)


def word_count_clean(lines: DataFrame, text_col: str = "text",
                     lowercase: bool = False) -> DataFrame:
    """(word, n): tokens after deleting all but ASCII letters, digits and whitespace.

    With ``lowercase`` the cleaned tokens are folded to lower case (only
    ASCII letters remain, so this is A-Z to a-z).
    """
    return _count_words(clean_tokens(text_col, lowercase=lowercase), lines)


def word_count_per_file(lines: DataFrame, path_col: str = "file_path",
                        text_col: str = "text") -> DataFrame:
    """(file_path, word, n): clean word counts kept apart per input file."""
    return _count_words(clean_tokens(text_col), lines, path_col)


def token_total(lines: DataFrame, text_col: str = "text", clean: bool = True) -> DataFrame:
    """One row (tokens): the number of tokens, without materialising them."""
    toks = clean_tokens(text_col) if clean else whitespace_tokens(text_col)
    return lines.agg(F.coalesce(F.sum(F.size(toks)), F.lit(0)).cast("long").alias("tokens"))


def word_index(lines: DataFrame) -> DataFrame:
    """(word, file_path, line_no, n): where every lower-cased clean word occurs, repeated lines once.

    Words are counted inside their line: sorted, equal words stand together, and a
    word's count is the distance between its end and the end of the word before.
    So no task holds a table of all its words and places.
    """
    once = lines.select("file_path", "line_no", "text").dropDuplicates(["file_path", "line_no"])
    words = once.select("file_path", "line_no", F.sort_array(clean_tokens("text", lowercase=True)).alias("words"))
    following = F.slice("words", F.lit(2), F.size("words"))
    ends = words.select("file_path", "line_no", F.filter(
        F.transform(F.arrays_zip(F.col("words").alias("word"), following.alias("next")),
                    lambda e, i: F.struct(e["word"].alias("word"), e["next"].alias("next"), (i + 1).alias("upto"))),
        lambda e: ~e["word"].eqNullSafe(e["next"])).alias("ends"))
    counted = F.arrays_zip(F.col("ends").alias("end"), F.concat(F.array(F.lit(0)), F.col("ends.upto")).alias("before"))
    return (ends.select("file_path", "line_no", F.explode(counted).alias("at")).filter(F.col("at.end").isNotNull())
            .select(F.col("at.end.word").alias("word"), "file_path", "line_no",
                    (F.col("at.end.upto") - F.col("at.before")).cast("long").alias("n")))


def word_count_by_language(lines: DataFrame, sources: DataFrame, languages: DataFrame) -> DataFrame:
    """(language, word, n): clean word counts per language of the book that a line file comes from.

    ``sources`` maps a line file's file_path to a book_path; ``languages`` has
    file_path and language of the books.  The words are counted per file
    first, so the join sees one row per file and word.
    """
    known = (sources.join(languages.filter("language <> ''").withColumnRenamed("file_path", "book_path"), "book_path")
             .select("file_path", "language"))
    return (word_count_per_file(lines).join(known, "file_path").groupBy("language", "word")
            .agg(F.sum("n").alias("n")))
