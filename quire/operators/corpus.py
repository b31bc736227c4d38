"""Corpus housekeeping: size profiles, copies, name clashes, validation and upserts.

Whole texts are the wide column here, so the operators avoid shuffling them:
copies are found by a SHA-256 digest of the text (plus its byte length)
rather than by grouping on the text itself, and per-file checks are plain
projections.  Only the upsert moves texts, and only the winning version per
path after partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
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
from quire.functions.text import END_MARKER, START_MARKER, body_terms
from quire.session import materialize


def text_digest(text_col: str = "text"):
    """Byte-length-prefixed SHA-256 of a text: equal digests mean equal texts."""
    return F.concat_ws(":", F.octet_length(text_col).cast("string"), F.sha2(F.col(text_col), 256))


def book_statistics(books: DataFrame) -> DataFrame:
    """Per book: n_chars (code points), n_bytes (UTF-8), n_lines (LF count), n_terms, n_distinct_terms."""
    terms = body_terms("text")
    return books.select(
        "file_path",
        F.char_length("text").cast("long").alias("n_chars"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        (F.char_length("text") - F.char_length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))))
        .cast("long").alias("n_lines"),
        F.size(terms).cast("long").alias("n_terms"),
        F.size(F.array_distinct(terms)).cast("long").alias("n_distinct_terms"),
    )


def exact_duplicate_books(books: DataFrame) -> DataFrame:
    """(file_path, group_path, copies) for every non-empty book that has a byte-equal copy.

    Only (path, digest) pairs are shuffled; group_path is the smallest path
    of the group in code-point order.
    """
    keyed = materialize(
        books.filter(F.col("text") != "").select("file_path", text_digest().alias("digest")),
        "digests")
    # Group sizes by a partial aggregate, not a window: a text copied a
    # million times must not land in one task.
    groups = (keyed.groupBy("digest")
              .agg(F.min("file_path").alias("group_path"), F.count(F.lit(1)).alias("copies"))
              .filter(F.col("copies") >= 2))
    return keyed.join(groups, "digest").select("file_path", "group_path", "copies")


def title_duplicates(books: DataFrame) -> DataFrame:
    """(title_key, n_books, n_texts, paths): titles shared by books whose texts differ.

    The key is the header title lower-cased with whitespace runs folded to
    one space; only non-empty titles count.  Groups need at least two
    different texts (by digest), so pure copies are left to
    ``exact_duplicate_books``.  Counts are partial aggregates; ``paths`` is
    the sorted list of the group's file paths.
    """
    rows = books.select(
        "file_path", F.lower(F.regexp_replace(extract_title("text"), r"\s+", " ")).alias("title_key"),
        text_digest().alias("digest"))
    return (rows.filter(F.col("title_key") != "").groupBy("title_key")
            .agg(F.count(F.lit(1)).alias("n_books"),
                 F.count_distinct("digest").alias("n_texts"),
                 F.sort_array(F.collect_list("file_path")).alias("paths"))
            .filter(F.col("n_texts") >= 2))


def file_name_collisions(books: DataFrame) -> DataFrame:
    """(file_name, n_paths, paths) for each file name held by two or more paths."""
    return (books.select(file_name("file_path").alias("file_name"), "file_path")
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_paths"),
                 F.sort_array(F.collect_list("file_path")).alias("paths"))
            .filter(F.col("n_paths") >= 2))


def corpus_validation(books: DataFrame) -> DataFrame:
    """One row of checks per book file; ``usable`` means non-empty with a start marker.

    Header flags, marker checks and the digest come from one projection of
    the scan, written once as a narrow table; repeated names and texts are
    then counted by partial aggregates joined back, so no text leaves its
    scan task and a hot name or text is combined before any shuffle.
    """
    text = F.col("text")
    checks = books.select(
        "file_path",
        file_name("file_path").alias("file_name"),
        text_digest().alias("digest"),
        (text == "").alias("is_empty"),
        (extract_title(text) != "").alias("has_title"),
        (extract_author(text) != "").alias("has_author"),
        extract_release_date(text).alias("date_str"),
        (extract_language(text) != "").alias("has_language"),
        (extract_encoding(text) != "").alias("has_encoding"),
        text.contains(START_MARKER).alias("has_start"),
        text.contains(END_MARKER).alias("has_end"),
    )
    checks = materialize(checks, "validation")
    names = checks.groupBy("file_name").agg((F.count(F.lit(1)) > 1).alias("name_repeated"))
    texts = checks.groupBy("digest").agg((F.count(F.lit(1)) > 1).alias("text_repeated"))
    return checks.join(names, "file_name").join(texts, "digest").select(
        "file_path", "is_empty", "has_title", "has_author",
        (F.col("date_str") != "").alias("has_date"),
        release_year("date_str").isNotNull().alias("has_year"),
        "has_language", "has_encoding", "has_start", "has_end",
        "name_repeated", "text_repeated",
        (~F.col("is_empty") & F.col("has_start")).alias("usable"),
    )


# ---------------------------------------------------------------- upserts

def normalized_action():
    return F.lower(F.trim(F.col("action")))


def delivery_problem():
    """Why a delivery is unusable, or NULL when it is valid."""
    act = normalized_action()
    return (F.when(F.col("action").isNull(), F.lit("missing action"))
            .when(~act.isin("put", "delete"), F.lit("unknown action"))
            .when(F.col("modified_at").isNull(), F.lit("missing modified_at"))
            .when((act == "put") & F.col("text").isNull(), F.lit("put without text")))


def distinct_deliveries(arrivals: DataFrame, *cols: str) -> DataFrame:
    """One row per arrival_id (records delivered twice are identical copies).

    Pass the columns you need: the de-duplicating shuffle then carries only
    those, not the delivered texts.
    """
    narrow = arrivals.select("arrival_id", *[c for c in cols if c != "arrival_id"]) if cols \
        else arrivals
    return narrow.dropDuplicates(["arrival_id"])


def quarantined_deliveries(arrivals: DataFrame) -> DataFrame:
    """(arrival_id, file_path, reason) for every invalid delivery, once per arrival_id."""
    flagged = arrivals.select("arrival_id", "file_path", delivery_problem().alias("reason"))
    return distinct_deliveries(flagged.filter(F.col("reason").isNotNull()),
                               "file_path", "reason")


def _winning_deliveries(arrivals: DataFrame) -> DataFrame:
    """Per path the valid delivery that beats the others: greatest modified_at, then
    arrived_at, then arrival_id.  Only narrow columns are shuffled."""
    narrow = arrivals.filter(delivery_problem().isNull()).select(
        "file_path", F.struct("modified_at", "arrived_at", "arrival_id",
                              (normalized_action() == "delete").alias("is_delete")).alias("d"))
    return narrow.groupBy("file_path").agg(F.max("d").alias("d")).select("file_path", "d.*")


def corpus_upsert(files: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The book file table after applying the delivery log.

    One row per path whose newest valid version is a put or an existing
    row: file_path, text, file_size (UTF-8 bytes of text), modified_at.  A
    delivery beats an existing row of the same modified_at.

    Winners are found on narrow columns and written as a small table, so Spark
    knows its size.  Books that no delivery replaces pass
    through with their text where it was read (Spark broadcasts the replaced
    paths while they are few), and delivered texts are fetched for winning
    puts only.  Applying the same log twice gives the same table.
    """
    best = _winning_deliveries(arrivals)
    held = files.select("file_path", F.col("modified_at").alias("held_at"))
    applied = materialize(best.join(held, "file_path", "left").filter(
        F.col("held_at").isNull() | (F.col("modified_at") >= F.col("held_at"))), "applied")
    kept = files.join(applied.select("file_path"), "file_path", "left_anti")
    puts = applied.filter(~F.col("is_delete")).select("arrival_id")
    texts = (arrivals.filter(delivery_problem().isNull()).join(puts, "arrival_id", "left_semi")
             .select("arrival_id", "file_path", "text", "modified_at").dropDuplicates(["arrival_id"]))
    columns = ["file_path", "text", "modified_at"]
    return kept.select(columns).unionByName(texts.select(columns)).select(
        "file_path", "text", F.octet_length("text").cast("long").alias("file_size"), "modified_at")


def delivery_lag_by_day(arrivals: DataFrame) -> DataFrame:
    """Per UTC day of arrival: deliveries, those with a source time, late ones, max lag.

    Lag is arrived_at - modified_at in seconds; 'late' means above one day.
    Days are computed from epoch microseconds, so the session time zone
    does not matter.
    """
    d = distinct_deliveries(arrivals, "arrived_at", "modified_at")
    lag = (F.unix_micros("arrived_at") - F.unix_micros("modified_at")) / F.lit(1_000_000.0)
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000))
                                .cast("int"))
    return d.select(day.alias("day"), lag.alias("lag"), "modified_at").groupBy("day").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count("modified_at").alias("n_with_time"),
        F.count(F.when(F.col("lag") > 86_400, F.lit(1))).alias("n_late"),
        F.floor(F.max("lag")).cast("long").alias("max_lag_seconds"),
    )


def catalogue_changes(files: DataFrame, arrivals: DataFrame) -> DataFrame:
    """What the delivery log adds, removes or replaces, with the header fields before and after.

    Both states are reduced to header fields and a digest of the text where
    the texts are read, so only narrow rows meet.
    """
    def catalogue(books: DataFrame, side: str) -> DataFrame:
        return books.select(
            "file_path", F.sha2("text", 256).alias(f"{side}_digest"), extract_title("text").alias(f"{side}_title"),
            extract_author("text").alias(f"{side}_author"),
            release_year(extract_release_date("text")).alias(f"{side}_year"),
            extract_language("text").alias(f"{side}_language"))

    both = catalogue(files, "old").join(catalogue(corpus_upsert(files, arrivals), "new"), "file_path", "full")
    change = (F.when(F.col("old_digest").isNull(), "added").when(F.col("new_digest").isNull(), "removed")
              .when(F.col("old_digest") != F.col("new_digest"), "replaced"))
    pairs = [f"{side}_{name}" for name in ("title", "author", "year", "language") for side in ("old", "new")]
    return both.select("file_path", change.alias("change"), *pairs).filter("change IS NOT NULL")
