"""Book header metadata and the statistics built on it.

``book_metadata`` turns whole book texts into one narrow row per book; every
statistic below reads that narrow table, so the text is scanned once per job
and the regexes run once per book.  All aggregates are single-key
``groupBy``s with partial aggregation, and the rankings break ties on the key
so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.header import (
    extract_author,
    extract_encoding,
    extract_language,
    extract_release_date,
    extract_title,
    file_name,
    release_year,
)

def book_metadata(books: DataFrame, path_col: str = "file_path",
                  text_col: str = "text") -> DataFrame:
    """One row per book: file_path, file_name, title, author, release_date_str,
    release_year, language, encoding.  Missing strings are '', a missing year NULL."""
    text = F.col(text_col)
    return books.select(
        F.col(path_col).alias("file_path"),
        file_name(path_col).alias("file_name"),
        extract_title(text).alias("title"),
        extract_author(text).alias("author"),
        extract_release_date(text).alias("release_date_str"),
        extract_language(text).alias("language"),
        extract_encoding(text).alias("encoding"),
    ).select(
        "file_path", "file_name", "title", "author", "release_date_str",
        release_year("release_date_str").alias("release_year"), "language", "encoding",
    )


def books_with_fields(meta: DataFrame, *fields: str) -> DataFrame:
    """Rows whose named string fields are non-empty (and year, if named, not NULL)."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & (F.col(f).isNotNull() if f == "release_year" else (F.col(f) != ""))
    return meta.filter(cond)


def books_per_year(meta: DataFrame) -> DataFrame:
    """(release_year, n) for every known year, in year order."""
    return (books_with_fields(meta, "release_year").groupBy("release_year")
            .agg(F.count(F.lit(1)).alias("n")).orderBy("release_year"))


def language_distribution(meta: DataFrame) -> DataFrame:
    """(language, n) for every non-empty language, most books first, ties by language."""
    return (books_with_fields(meta, "language").groupBy("language")
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "language"))


def encoding_distribution(meta: DataFrame) -> DataFrame:
    """(encoding, n) for every non-empty declared encoding, most books first."""
    return (books_with_fields(meta, "encoding").groupBy("encoding")
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "encoding"))


def books_per_year_language(meta: DataFrame) -> DataFrame:
    """(release_year, language, n) over books with a year and a language."""
    return (books_with_fields(meta, "release_year", "language")
            .groupBy("release_year", "language").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("release_year", "language"))


def avg_title_length(meta: DataFrame) -> DataFrame:
    """One row: mean code-point length of non-empty titles, and how many there are."""
    titled = F.col("title") != ""
    return meta.agg(
        F.avg(F.when(titled, F.char_length("title"))).alias("avg_title_length"),
        F.count(F.when(titled, F.lit(1))).alias("titled_books"),
    )


def date_extraction_rate(meta: DataFrame) -> DataFrame:
    """One row: total_books, dated_books and success_pct (NULL when there are no books)."""
    return meta.agg(
        F.count(F.lit(1)).alias("total_books"),
        F.count("release_year").alias("dated_books"),
    ).select(
        "total_books", "dated_books",
        F.try_divide(F.col("dated_books") * F.lit(100.0), F.col("total_books"))
        .alias("success_pct"),
    )


def peak_year(meta: DataFrame) -> DataFrame:
    """The year with the most books (ties to the earlier year); no row without years."""
    per_year = books_with_fields(meta, "release_year").groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n"))
    return per_year.orderBy(F.desc("n"), "release_year").limit(1)


def dominant_language(meta: DataFrame) -> DataFrame:
    """The language with the most books (ties to the smaller string); no row without any."""
    per_lang = books_with_fields(meta, "language").groupBy("language").agg(
        F.count(F.lit(1)).alias("n"))
    return per_lang.orderBy(F.desc("n"), "language").limit(1)


def metadata_summary(meta: DataFrame) -> DataFrame:
    """One row with every report figure, from one grouping-sets aggregate.

    Columns: total_books, dated_books, success_pct, peak_year,
    peak_year_books, top_language, top_language_books, avg_title_length.
    Values whose set is empty are NULL.  The per-year and per-language counts
    and the grand total come out of a single shuffle (``GROUPING SETS``), and a
    one-partition aggregate over those few rows picks the winners.
    """
    narrow = meta.select(
        "release_year",
        F.when(F.col("language") != "", F.col("language")).alias("language"),
        F.when(F.col("title") != "", F.char_length("title")).alias("title_len"),
    )
    sets = narrow.groupingSets(
        [["release_year"], ["language"], []], "release_year", "language",
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("release_year").alias("dated"),
        F.sum("title_len").alias("title_chars"),
        F.count("title_len").alias("titles"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits: release_year is bit 1, language bit 0 (1 = aggregated).
    by_year = (F.col("gid") == 1) & F.col("release_year").isNotNull()
    by_lang = (F.col("gid") == 2) & F.col("language").isNotNull()
    total = F.col("gid") == 3
    out = sets.agg(
        F.max(F.when(total, F.col("n"))).alias("total_books"),
        F.max(F.when(total, F.col("dated"))).alias("dated_books"),
        F.min_by(F.when(by_year, F.col("release_year")),
                 F.when(by_year, F.struct(-F.col("n"), F.col("release_year")))).alias("peak_year"),
        F.max(F.when(by_year, F.col("n"))).alias("peak_year_books"),
        F.min_by(F.when(by_lang, F.col("language")),
                 F.when(by_lang, F.struct(-F.col("n"), F.col("language")))).alias("top_language"),
        F.max(F.when(by_lang, F.col("n"))).alias("top_language_books"),
        F.max(F.when(total, F.try_divide(F.col("title_chars"), F.col("titles")))).alias("avg_title_length"),
    )
    return out.select(
        F.coalesce("total_books", F.lit(0)).cast("long").alias("total_books"),
        F.coalesce("dated_books", F.lit(0)).cast("long").alias("dated_books"),
        F.try_divide(F.col("dated_books") * F.lit(100.0), F.col("total_books")).alias("success_pct"),
        F.col("peak_year").cast("int"),
        F.col("peak_year_books").cast("long"),
        "top_language",
        F.col("top_language_books").cast("long"),
        F.col("avg_title_length").cast("double"),
    )


def metadata_field_coverage(meta: DataFrame) -> DataFrame:
    """(field, present, missing, unparsed) for each header field, in one pass."""
    cols = {
        "title": F.col("title"),
        "author": F.col("author"),
        "release_date": F.col("release_date_str"),
        "language": F.col("language"),
        "encoding": F.col("encoding"),
    }
    aggs = []
    for name, c in cols.items():
        aggs.append(F.count(F.when(c != "", F.lit(1))).alias(f"{name}_present"))
        aggs.append(F.count(F.when(c == "", F.lit(1))).alias(f"{name}_missing"))
    aggs.append(F.count(F.when((F.col("release_date_str") != "") & F.col("release_year").isNull(),
                               F.lit(1))).alias("release_date_unparsed"))
    wide = meta.agg(*aggs)
    rows = [F.struct(
        F.lit(name).alias("field"),
        F.col(f"{name}_present").alias("present"),
        F.col(f"{name}_missing").alias("missing"),
        (F.col("release_date_unparsed") if name == "release_date" else F.lit(0).cast("long"))
        .alias("unparsed"),
    ) for name in cols]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def unparsed_release_dates(meta: DataFrame) -> DataFrame:
    """(release_date_str, n): date strings that match the pattern but are not real dates."""
    return (meta.filter((F.col("release_date_str") != "") & F.col("release_year").isNull())
            .groupBy("release_date_str").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "release_date_str"))


def author_bibliography(meta: DataFrame) -> DataFrame:
    """Per author: n_books, first_year, last_year, n_years and sorted distinct languages.

    Every aggregate is partial (sets of years and languages are bounded by
    the number of distinct values), so an author owning a third of the
    books is combined inside the scan tasks before the shuffle.
    """
    return (books_with_fields(meta, "author").groupBy("author").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.size(F.collect_set("release_year")).cast("long").alias("n_years"),
        F.sort_array(F.collect_set(F.when(F.col("language") != "", F.col("language"))))
        .alias("languages"),
    ))


def author_bibliography_by_decade(meta: DataFrame) -> DataFrame:
    """(author, decade, n_books) for every author and decade with a dated book."""
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade")
    return (books_with_fields(meta, "author", "release_year").groupBy("author", decade)
            .agg(F.count(F.lit(1)).alias("n_books")))


def name_key(author: str = "author") -> Column:
    """A name without its spelling habits: 'Last, First' turned around, case and white space folded."""
    parts = F.split(author, ",", -1)
    turned = F.when(F.size(parts) == 2, F.concat_ws(" ", parts[1], parts[0])).otherwise(F.col(author))
    return F.trim(F.regexp_replace(F.lower(turned), r"(?U)\s+", " "))


def author_name_variants(meta: DataFrame) -> DataFrame:
    """(author, name_key, n_books) of distinct authors whose names differ only in spelling habits."""
    authors = (books_with_fields(meta, "author").groupBy("author").agg(F.count(F.lit(1)).alias("n_books"))
               .select("author", name_key().alias("name_key"), "n_books"))
    shared = authors.groupBy("name_key").count().filter("count > 1").select("name_key")
    return authors.join(shared, "name_key").select("author", "name_key", "n_books")
