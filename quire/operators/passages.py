"""Words in their places: phrases across lines, passages that several books share, mentions of titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.header import extract_title
from quire.functions.text import body_terms, clean_tokens, normalize_text, regex_tokens, strip_boilerplate
from quire.session import materialize

LINE_BLOCK = 4096
RUN_TERMS = 10
WINDOW_LENGTHS = sorted(base << k for base in (2, 3) for k in range(29))  # each at most 1.5 times the one before


# ------------------------------------------------------------ phrase search

def positional_index(lines: DataFrame) -> DataFrame:
    """(word, file_path, pos, line_no, word_no): every word with its place in the file and the line.

    ``pos`` counts the words of a file from 0.  It is summed up over blocks of
    lines and then inside each block, so a file of any length is shared by many
    tasks.  Repeated (file_path, line_no) rows are copies, of which one counts.
    """
    tokens = materialize(
        lines.select("file_path", "line_no", clean_tokens("text", lowercase=True).alias("words"))
        .dropDuplicates(["file_path", "line_no"])
        .withColumn("block", F.floor(F.col("line_no") / LINE_BLOCK)), "line-words")
    blocks = tokens.groupBy("file_path", "block").agg(F.sum(F.size("words")).alias("n"))
    before = blocks.select("file_path", "block", (F.sum("n").over(
        Window.partitionBy("file_path").orderBy("block")) - F.col("n")).alias("before"))
    upto = Window.partitionBy("file_path", "block").orderBy("line_no")
    placed = tokens.join(before, ["file_path", "block"]).withColumn(
        "start", F.col("before") + F.sum(F.size("words")).over(upto) - F.size("words"))
    return placed.select("file_path", "line_no", "start", F.posexplode("words").alias("at", "word")).select(
        "word", "file_path", (F.col("start") + F.col("at")).alias("pos"), "line_no", (F.col("at") + 1).alias("word_no"))


def find_phrases(index: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """(phrase, file_path, line_no, word_no) of every place where all words of a phrase follow each other.

    Only the index rows of the phrases' words are read.  Each votes for the place
    where its phrase would begin; a place with a vote from every word is a hit.
    """
    spark = index.sparkSession
    wanted = (spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
              .select("phrase", clean_tokens("phrase", lowercase=True).alias("words")))
    words = sorted({w for r in wanted.collect() for w in r.words})
    parts = wanted.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("step", "word"))
    votes = index.filter(F.col("word").isin(words)).join(F.broadcast(parts), "word")
    return (votes.groupBy("phrase", "length", "file_path", (F.col("pos") - F.col("step")).alias("start"))
            .agg(F.count(F.lit(1)).alias("votes"), F.min_by(F.struct("line_no", "word_no"), "step").alias("first"))
            .filter(F.col("votes") == F.col("length")).select("phrase", "file_path", "first.line_no", "first.word_no"))


# ---------------------------------------------------------- shared passages

def reused_passages(books: DataFrame, run_terms: int = RUN_TERMS) -> DataFrame:
    """Longest passages of each book made of runs of ``run_terms`` terms that other books hold too.

    Columns: file_path, first_pos, n_terms, n_books (other books with the
    passage's first run), example_path (the smallest of them) and example_pos.

    Runs are compared by 96 bits of hashes.  Every run is shuffled once, to where
    all places of the same run meet and learn of each other; only places of shared
    runs go on to their book, where neighbours are joined to passages.
    """
    terms = books.select("file_path", body_terms("text").alias("terms"))
    last = F.size("terms") - (run_terms - 1)
    at = F.when(last > 0, F.sequence(F.lit(1), last))
    # An inner explode would hash all runs a second time, to filter out books without one.
    runs = terms.select("file_path", F.posexplode_outer(F.transform(at, lambda i: F.struct(
        F.xxhash64(F.slice("terms", i, run_terms)).alias("a"), F.hash(F.slice("terms", i, run_terms)).alias("b"))))
        .alias("pos", "run")).filter("pos IS NOT NULL").select("run.*", "file_path", "pos")

    same = Window.partitionBy("a", "b")
    by_book = same.orderBy("file_path", "pos")
    place = F.struct("file_path", "pos")
    met = runs.select("*", F.lag("file_path").over(by_book).alias("before"), F.lead("file_path").over(by_book).alias("after"),
                      F.first(place).over(by_book).alias("first")).filter("before IS NOT NULL OR after IS NOT NULL")
    begins = F.when(F.col("before").isNull() | (F.col("before") != F.col("file_path")), 1)
    own = F.col("first.file_path") == F.col("file_path")
    # The first book with a run is its own example; it takes the next one.
    shared = met.select("file_path", "pos", "first", (F.count(begins).over(same) - 1).alias("n_books"),
                        F.min(F.when(~own, place)).over(same).alias("next")).filter("n_books > 0").select(
        "file_path", "pos", "n_books", F.when(own, F.col("next")).otherwise(F.col("first")).alias("other"))

    island = F.col("pos") - F.row_number().over(Window.partitionBy("file_path").orderBy("pos"))
    return shared.withColumn("island", island).groupBy("file_path", "island").agg(
        F.min("pos").cast("int").alias("first_pos"), (F.max("pos") - F.min("pos") + run_terms).cast("int").alias("n_terms"),
        F.min_by(F.struct("n_books", "other"), "pos").alias("start")).select(
        "file_path", "first_pos", "n_terms", "start.n_books", F.col("start.other.file_path").alias("example_path"),
        F.col("start.other.pos").cast("int").alias("example_pos"))


# ----------------------------------------------------------- title mentions

def title_mentions(books: DataFrame) -> DataFrame:
    """(file_path, title, n): titles of other books that stand in a book's words, and how often.

    Titles of fewer than two words are left out, and so is the book's own title.

    A title is fixed by its first and its last window of the greatest of
    ``WINDOW_LENGTHS`` up to its own length, which overlap.  So books are cut into
    windows of a few lengths only, whatever lengths the titles have, and short
    titles are found as a whole, not by everyday pairs of words inside them.  A window votes for the place
    where the title would begin; a place with both votes is a mention.  Windows
    are compared by 96 bits of hashes.
    """
    def words(text):
        return regex_tokens(normalize_text(text), lowercase=False)

    def window(array, at, length):
        part = F.slice(array, at, length)
        return F.struct(length.cast("int").alias("length"), F.xxhash64(part).alias("a"), F.hash(part).alias("b"))

    owned = materialize(books.select("file_path", words(extract_title("text")).alias("words"))
                        .select("file_path", F.array_join("words", " ").alias("title"), "words"), "titles")
    titles = owned.select("title", "words").filter(F.size("words") > 1).distinct()
    span = F.array_max(F.filter(F.array(*map(F.lit, WINDOW_LENGTHS)), lambda n: n <= F.size("words")))
    ends = titles.withColumn("span", span).withColumn("last", F.size("words") - F.col("span"))
    parts = materialize(ends.select(
        "title", F.when(F.col("last") > 0, 2).otherwise(1).alias("needed"),
        F.explode(F.array_distinct(F.array(F.lit(0), "last"))).alias("offset"), "words", "span").select(
        "title", "needed", "offset", window("words", F.col("offset") + 1, F.col("span")).alias("part")), "title-windows")
    lengths = [r[0] for r in parts.select("part.length").distinct().collect()]  # some of WINDOW_LENGTHS
    if not lengths:
        return books.select("file_path", F.lit("").alias("title"), F.lit(0).cast("long").alias("n")).limit(0)
    bodies = books.select("file_path", words(strip_boilerplate("text")).alias("words"))
    places = bodies.select("file_path", "words", F.explode(F.array(*map(F.lit, sorted(lengths)))).alias("length")).filter(
        F.size("words") >= F.col("length")).select("file_path", F.posexplode(F.transform(
            F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
            lambda i: window("words", i, F.col("length")))).alias("pos", "part"))
    mentions = (places.join(parts, "part").groupBy("file_path", "title", "needed", (F.col("pos") - F.col("offset")).alias("start"))
                .agg(F.count(F.lit(1)).alias("votes")).filter(F.col("votes") == F.col("needed"))
                .groupBy("file_path", "title").agg(F.count(F.lit(1)).alias("n")))
    return mentions.join(owned.select("file_path", "title"), ["file_path", "title"], "left_anti")
