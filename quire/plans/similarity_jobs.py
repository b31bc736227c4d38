"""TF-IDF and similarity jobs over the ``book_files`` table.

Books are identified by ``file_path``; ``file_name`` (after the last '/')
is how users name a target.  The model is fitted on all book files, and the
vectors, searches and rankings derive from one tokenisation of the bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.header import extract_author, extract_release_date, file_name, release_year
from quire.functions.stopwords import ENGLISH_STOP_WORDS
from quire.plans.metadata_jobs import BOOK_METADATA_SQL
from quire.functions.text import body_terms
from quire.operators import tfidf as T
from quire.operators.corpus import book_statistics as _book_statistics
from quire.operators.corpus import distinct_deliveries, normalized_action
from quire.operators.sketches import approx_quantiles
from quire.sources.tables import book_arrivals, book_files, similarity_requests, spread

DEFAULT_TARGET = "10.txt"


def _books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(book_files(spark, tables_dir).select("file_path", "text"), "file_path")


def _ids(books: DataFrame) -> DataFrame:
    return books.select(F.col("file_path").alias("id"))


def book_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.book_bodies(_books(spark, tables_dir))


def book_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.book_tokens(_books(spark, tables_dir))


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of neighbouring terms and how much more often than chance they stand together."""
    return T.word_collocations(_books(spark, tables_dir))


def document_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.document_frequencies(T.term_counts(_books(spark, tables_dir)))


def tfidf_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, _ = T.corpus_vectors(_books(spark, tables_dir))
    return model.withColumn("idf", T.reported("idf"))


def run_tfidf_model(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Fit the vocabulary and IDF on all book files and save it for later jobs."""
    model, _, _ = T.corpus_vectors(_books(spark, tables_dir))
    T.save_model(model, model_path)
    return T.load_model(spark, model_path)


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    books = _books(spark, tables_dir)
    model, counts, _ = T.corpus_vectors(books)
    return T.vocabulary_counts(counts, model).withColumnRenamed("id", "file_path")


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, vectors = T.corpus_vectors(_books(spark, tables_dir))
    return vectors.select(F.col("id").alias("file_path"), "term", T.reported("weight").alias("weight"))


def run_tfidf_vectors(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Write the unit TF-IDF vectors of every book as a Parquet table."""
    _, _, vectors = T.corpus_vectors(_books(spark, tables_dir))
    vectors.withColumnRenamed("id", "file_path").write.mode("errorifexists").parquet(output_path)


def cosine_to_target(spark: SparkSession, tables_dir: str,
                     target: str = DEFAULT_TARGET) -> DataFrame:
    books = _books(spark, tables_dir)
    target_path = T.resolve_target(books, target)
    _, _, vectors = T.corpus_vectors(books)
    sims = T.cosine_to_target(vectors, _ids(books), target_path)
    return sims.select(F.col("id").alias("file_path"), file_name("id").alias("file_name"),
                       "similarity")


def tfidf_similarity_job(spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET,
                         k: int = 5) -> DataFrame:
    """(rank, file_path, file_name, similarity): the ``k`` books most like ``target``."""
    top = T.similar_books(_books(spark, tables_dir), target, k)
    return top.select("rank", F.col("id").alias("file_path"), file_name("id").alias("file_name"),
                      "similarity")


def book_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    _, _, vectors = T.corpus_vectors(_books(spark, tables_dir))
    return T.keywords(vectors, k).withColumnRenamed("id", "file_path")


def all_pairs_top_similar(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    books = _books(spark, tables_dir)
    _, _, vectors = T.corpus_vectors(books)
    top = T.top_k_neighbours(vectors, vectors, _ids(books), k, exclude_self=True)
    return top.select(F.col("qid").alias("file_path"), "rank",
                      F.col("id").alias("neighbor_path"), "similarity")


def author_vectors(books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The authors' summed, re-normalised book vectors (id, term, weight), and each book's author (id, group)."""
    _, _, vectors = T.corpus_vectors(books)
    authors = books.select(F.col("file_path").alias("id"),
                           extract_author("text").alias("group")).filter(F.col("group") != "")
    return T.combine_vectors(vectors, authors), authors


def author_similarity(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each author, the ``k`` authors whose summed, re-normalised book vectors are closest."""
    author_vecs, authors = author_vectors(_books(spark, tables_dir))
    author_ids = authors.select(F.col("group").alias("id")).distinct()
    # Authors whose books have no vocabulary term still need a (zero) vector row set.
    top = T.top_k_neighbours(author_vecs.unionByName(
        author_ids.select("id", F.lit(None).cast("string").alias("term"),
                          F.lit(0.0).alias("weight"))), author_vecs, author_ids, k)
    return top.select(F.col("qid").alias("author"), "rank", F.col("id").alias("other_author"),
                      "similarity")


def top_terms_per_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """(release_year, rank, term, n): the ``k`` most frequent body terms per release year.

    Year and terms come from the same projection of each book, so no join
    is needed; counts are partially aggregated per (year, term).  The year is
    read before the terms are exploded: beside ``explode`` it would be read
    again for every term, each with a copy of the whole text.
    """
    dated = _books(spark, tables_dir).select(
        release_year(extract_release_date("text")).alias("release_year"), body_terms("text").alias("terms"))
    per = (dated.filter(F.col("release_year").isNotNull())
           .select("release_year", F.explode("terms").alias("term"))
           .groupBy("release_year", "term").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("release_year").orderBy(F.desc("n"), F.asc("term"))
    return (per.select("release_year", "term", "n", F.row_number().over(w).alias("rank"))
            .filter(F.col("rank") <= int(k))
            .select("release_year", F.col("rank").cast("int"), "term", "n"))


def book_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _book_statistics(_books(spark, tables_dir))


def approx_book_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = _book_statistics(_books(spark, tables_dir))
    return approx_quantiles(stats, "n_terms", (0.5, 0.9, 0.99, 1.0))


def _valid_requests(books: DataFrame, requests: DataFrame):
    """Requests joined to the number of books holding their exact target name."""
    names = books.groupBy(file_name("file_path").alias("target_name")).agg(
        F.count(F.lit(1)).alias("n_named"), F.min("file_path").alias("target_path"))
    req = requests.select("request_id", "target_name",
                          F.coalesce(F.col("k"), F.lit(5)).alias("k"))
    joined = req.join(names, "target_name", "left")
    reason = (F.when(F.col("target_name").isNull(), F.lit("null"))
              .when(F.col("n_named").isNull(), F.lit("unknown"))
              .when(F.col("n_named") > 1, F.lit("ambiguous"))
              .when(F.col("k") < 1, F.lit("bad k")))
    return joined.withColumn("reason", reason)


def similar_books_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, rank, file_path, file_name, similarity) for every answerable request.

    Similarities are computed once per distinct target, not per request,
    so a popular target costs one scoring pass however often it is asked.
    """
    books = _books(spark, tables_dir)
    requests = _valid_requests(books, similarity_requests(spark, tables_dir))
    valid = requests.filter(F.col("reason").isNull())
    _, _, vectors = T.corpus_vectors(books)
    # Each distinct target is scored once, keeping as many neighbours as its
    # largest request asks for; a request for a huge k costs only its target.
    target_k = valid.groupBy(F.col("target_path").alias("id")).agg(F.max("k").alias("k"))
    target_vecs = vectors.join(target_k.select("id"), "id", "left_semi")
    top = T.top_k_neighbours(target_vecs, vectors, _ids(books), None, exclude_self=True,
                             query_k=target_k)
    answered = valid.select("request_id", F.col("target_path").alias("qid"), "k") \
        .join(top, "qid").filter(F.col("rank") <= F.col("k"))
    return answered.select("request_id", "rank", F.col("id").alias("file_path"),
                           file_name("id").alias("file_name"), "similarity")


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, reason) for requests that cannot be answered."""
    books = _books(spark, tables_dir)
    req = _valid_requests(books, similarity_requests(spark, tables_dir))
    return req.filter(F.col("reason").isNotNull()).select("request_id", "reason")


def run_similar_books_batch(spark: SparkSession, tables_dir: str, answers_path: str,
                            rejected_path: str) -> None:
    """Answer every request and write the answers and the rejected requests with reasons."""
    similar_books_batch(spark, tables_dir).write.mode("errorifexists").parquet(answers_path)
    rejected_requests(spark, tables_dir).write.mode("errorifexists").parquet(rejected_path)


def new_book_vectors(arrivals: DataFrame, model: DataFrame) -> DataFrame:
    """(id=arrival_id, term, weight): unit vectors of delivered books under a fitted model."""
    puts = (arrivals.filter((normalized_action() == "put") & F.col("text").isNotNull())
            .dropDuplicates(["arrival_id"]))
    counts = T.term_counts(puts, id_col="arrival_id")
    return T.tfidf_vectors(counts, model)


def similar_books_for_arrivals(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """(arrival_id, rank, file_path, similarity): nearest corpus books of each delivered book."""
    books = _books(spark, tables_dir)
    model, _, vectors = T.corpus_vectors(books)
    arrivals = book_arrivals(spark, tables_dir)
    puts = arrivals.filter((normalized_action() == "put") & F.col("text").isNotNull())
    ids = distinct_deliveries(puts).select(F.col("arrival_id").alias("id"))
    q = new_book_vectors(arrivals, model)
    q = q.unionByName(ids.select("id", F.lit(None).cast("string").alias("term"),
                                 F.lit(0.0).alias("weight")))
    top = T.top_k_neighbours(q, vectors, _ids(books), k, exclude_self=False)
    return top.select(F.col("qid").cast("long").alias("arrival_id"), "rank",
                      F.col("id").alias("file_path"), "similarity")


# ----------------------------------------------- the same results in DuckDB SQL

_STOP = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)

# Body: after the last start marker, then before the first end marker.
def _tokens_sql(table: str = "book_files", id_col: str = "file_path", where: str = "true") -> str:
    """Ordered body terms of every row of ``table`` as (id, pos, term)."""
    return rf"""
WITH b AS (
  SELECT {id_col} AS file_path,
         string_split(string_split(text, '*** START OF')[-1], '*** END OF')[1] AS body
  FROM {table} WHERE {where}),
t AS (
  SELECT file_path, list_filter(string_split_regex(
           regexp_replace(lower(body), '[^a-z \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+'),
           lambda x: x <> '' AND x NOT IN ({_STOP})) AS terms
  FROM b)
SELECT file_path, unnest(range(len(terms)))::INTEGER AS pos, unnest(terms) AS term FROM t
"""


TOKENS_SQL = _tokens_sql()

DOCUMENT_FREQUENCIES_SQL = f"""
WITH tok AS ({TOKENS_SQL})
SELECT term, count(*)::BIGINT AS total_count, count(DISTINCT file_path)::BIGINT AS doc_freq
FROM tok GROUP BY term
"""

_MODEL = f"""
WITH tok AS ({TOKENS_SQL}),
n AS (SELECT count(*) AS n FROM book_files),
df AS (SELECT term, count(*) AS total_count, count(DISTINCT file_path) AS doc_freq
       FROM tok GROUP BY term),
model AS (
  SELECT term, (row_number() OVER (ORDER BY total_count DESC, term) - 1)::INTEGER AS term_index,
         total_count::BIGINT AS total_count, doc_freq::BIGINT AS doc_freq,
         ln((n.n + 1.0) / (doc_freq + 1.0)) AS idf
  FROM df, n WHERE doc_freq >= 2
  ORDER BY total_count DESC, term LIMIT 10000),
tf AS (SELECT file_path, term, count(*)::BIGINT AS tf FROM tok
       WHERE term IN (SELECT term FROM model) GROUP BY file_path, term),
raw AS (SELECT file_path, term, tf * idf AS w FROM tf JOIN model USING (term)),
vec AS (SELECT file_path, term,
               CASE WHEN sqrt(sum(w * w) OVER (PARTITION BY file_path)) > 0
                    THEN w / sqrt(sum(w * w) OVER (PARTITION BY file_path)) ELSE 0.0 END AS weight
        FROM raw)
"""

TFIDF_MODEL_SQL = _MODEL + """
SELECT term, term_index, total_count, doc_freq, round(idf, 9) AS idf FROM model
"""

TERM_FREQUENCIES_SQL = _MODEL + "SELECT file_path, term, tf FROM tf"

TFIDF_VECTORS_SQL = _MODEL + "SELECT file_path, term, round(weight, 9) AS weight FROM vec"

_COSINE = _MODEL + f""",
target AS (SELECT file_path FROM book_files
           WHERE regexp_extract(file_path, '[^/]*$') = '{DEFAULT_TARGET}'),
sims AS (
  SELECT b.file_path, regexp_extract(b.file_path, '[^/]*$') AS file_name,
         round(coalesce(s.sim, 0.0), 9) AS similarity
  FROM book_files b LEFT JOIN (
    SELECT v.file_path, sum(v.weight * t.weight) AS sim
    FROM vec v JOIN vec t ON v.term = t.term
    WHERE t.file_path = (SELECT file_path FROM target)
    GROUP BY v.file_path) s USING (file_path))
"""

COSINE_TO_TARGET_SQL = _COSINE + "SELECT file_path, file_name, similarity FROM sims"

TFIDF_SIMILARITY_SQL = _COSINE + f"""
SELECT (row_number() OVER (ORDER BY similarity DESC, file_path))::INTEGER AS rank,
       file_path, file_name, similarity
FROM sims WHERE file_name <> '{DEFAULT_TARGET}'
ORDER BY similarity DESC, file_path LIMIT 5
"""

BOOK_KEYWORDS_SQL = _MODEL + """
SELECT file_path, rank::INTEGER AS rank, term, weight FROM (
  SELECT file_path, term, weight,
         row_number() OVER (PARTITION BY file_path ORDER BY weight DESC, term) AS rank
  FROM (SELECT file_path, term, round(weight, 9) AS weight FROM vec WHERE weight > 0))
WHERE rank <= 10
"""

BOOK_BODIES_SQL = r"""
SELECT file_path, string_split(string_split(text, '*** START OF')[-1], '*** END OF')[1] AS body
FROM book_files
"""

BOOK_TOKENS_SQL = TOKENS_SQL

BOOK_STATISTICS_SQL = f"""
WITH tok AS ({TOKENS_SQL}),
per AS (SELECT file_path, count(*) AS n_terms, count(DISTINCT term) AS n_distinct FROM tok
        GROUP BY file_path)
SELECT b.file_path, length(b.text)::BIGINT AS n_chars, octet_length(encode(b.text))::BIGINT AS n_bytes,
       (length(b.text) - length(replace(b.text, chr(10), '')))::BIGINT AS n_lines,
       coalesce(per.n_terms, 0)::BIGINT AS n_terms,
       coalesce(per.n_distinct, 0)::BIGINT AS n_distinct_terms
FROM book_files b LEFT JOIN per USING (file_path)
"""

TOP_TERMS_PER_YEAR_SQL = f"""
WITH meta AS ({BOOK_METADATA_SQL}),
tok AS ({TOKENS_SQL}),
c AS (SELECT m.release_year, t.term, count(*)::BIGINT AS n
      FROM tok t JOIN meta m USING (file_path) WHERE m.release_year IS NOT NULL
      GROUP BY 1, 2)
SELECT release_year, rank::INTEGER AS rank, term, n FROM (
  SELECT *, row_number() OVER (PARTITION BY release_year ORDER BY n DESC, term) AS rank FROM c)
WHERE rank <= 10
"""

_PAIRS = _MODEL + """,
pos AS (SELECT a.file_path AS q, b.file_path AS id, sum(a.weight * b.weight) AS s
        FROM vec a JOIN vec b ON a.term = b.term AND a.file_path <> b.file_path
        WHERE a.weight > 0 AND b.weight > 0 GROUP BY 1, 2),
ranked AS (
  SELECT q, id, sim, row_number() OVER (PARTITION BY q ORDER BY sim DESC, id) AS rank
  FROM (SELECT a.file_path AS q, b.file_path AS id, round(coalesce(pos.s, 0.0), 9) AS sim
        FROM book_files a JOIN book_files b ON a.file_path <> b.file_path
        LEFT JOIN pos ON pos.q = a.file_path AND pos.id = b.file_path))
"""

ALL_PAIRS_TOP_SIMILAR_SQL = _PAIRS + """
SELECT q AS file_path, rank::INTEGER AS rank, id AS neighbor_path, sim AS similarity
FROM ranked WHERE rank <= 5
"""

SIMILAR_BOOKS_BATCH_SQL = _PAIRS + """,
names AS (SELECT regexp_extract(file_path, '[^/]*$') AS target_name, count(*) AS n_named,
                 min(file_path) AS target_path FROM book_files GROUP BY 1),
req AS (SELECT r.request_id, coalesce(r.k, 5) AS k, n.target_path
        FROM similarity_requests r JOIN names n USING (target_name)
        WHERE n.n_named = 1 AND coalesce(r.k, 5) >= 1)
SELECT req.request_id, ranked.rank::INTEGER AS rank, ranked.id AS file_path,
       regexp_extract(ranked.id, '[^/]*$') AS file_name, ranked.sim AS similarity
FROM req JOIN ranked ON ranked.q = req.target_path AND ranked.rank <= req.k
"""

AUTHOR_PAIRS_SQL = _MODEL + f""",
meta AS ({BOOK_METADATA_SQL}),
av AS (SELECT m.author, v.term, sum(v.weight) AS w
       FROM vec v JOIN meta m USING (file_path) WHERE m.author <> '' GROUP BY 1, 2),
an AS (SELECT author, term,
              CASE WHEN sqrt(sum(w * w) OVER (PARTITION BY author)) > 0
                   THEN w / sqrt(sum(w * w) OVER (PARTITION BY author)) ELSE 0.0 END AS weight
       FROM av),
authors AS (SELECT DISTINCT author FROM meta WHERE author <> ''),
pos AS (SELECT a.author AS q, b.author AS id, sum(a.weight * b.weight) AS s
        FROM an a JOIN an b ON a.term = b.term AND a.author <> b.author
        WHERE a.weight > 0 AND b.weight > 0 GROUP BY 1, 2)
"""

AUTHOR_SIMILARITY_SQL = AUTHOR_PAIRS_SQL + """
SELECT q AS author, rank::INTEGER AS rank, id AS other_author, sim AS similarity FROM (
  SELECT q, id, sim, row_number() OVER (PARTITION BY q ORDER BY sim DESC, id) AS rank
  FROM (SELECT a.author AS q, b.author AS id, round(coalesce(pos.s, 0.0), 9) AS sim
        FROM authors a JOIN authors b ON a.author <> b.author
        LEFT JOIN pos ON pos.q = a.author AND pos.id = b.author))
WHERE rank <= 5
"""

_ARRIVAL_TOKENS = _tokens_sql(
    "(SELECT DISTINCT arrival_id, text FROM book_arrivals "
    "WHERE lower(trim(action)) = 'put' AND text IS NOT NULL)",
    "CAST(arrival_id AS VARCHAR)")

SIMILAR_BOOKS_FOR_ARRIVALS_SQL = _MODEL + f""",
atok AS ({_ARRIVAL_TOKENS}),
atf AS (SELECT file_path AS a, term, count(*) AS tf FROM atok
        WHERE term IN (SELECT term FROM model) GROUP BY 1, 2),
araw AS (SELECT a, term, tf * idf AS w FROM atf JOIN model USING (term)),
avec AS (SELECT a, term,
                CASE WHEN sqrt(sum(w * w) OVER (PARTITION BY a)) > 0
                     THEN w / sqrt(sum(w * w) OVER (PARTITION BY a)) ELSE 0.0 END AS weight
         FROM araw),
arrivals AS (SELECT DISTINCT CAST(arrival_id AS VARCHAR) AS a FROM book_arrivals
             WHERE lower(trim(action)) = 'put' AND text IS NOT NULL),
pos AS (SELECT x.a, v.file_path, sum(x.weight * v.weight) AS s
        FROM avec x JOIN vec v ON x.term = v.term WHERE x.weight > 0 AND v.weight > 0
        GROUP BY 1, 2)
SELECT CAST(a AS BIGINT) AS arrival_id, rank::INTEGER AS rank, file_path, sim AS similarity FROM (
  SELECT a, file_path, sim, row_number() OVER (PARTITION BY a ORDER BY sim DESC, file_path) AS rank
  FROM (SELECT arrivals.a, b.file_path, round(coalesce(pos.s, 0.0), 9) AS sim
        FROM arrivals JOIN book_files b ON true
        LEFT JOIN pos ON pos.a = arrivals.a AND pos.file_path = b.file_path))
WHERE rank <= 5
"""

REJECTED_REQUESTS_SQL = """
WITH names AS (SELECT regexp_extract(file_path, '[^/]*$') AS target_name, count(*) AS n_named
               FROM book_files GROUP BY 1)
SELECT r.request_id,
       CASE WHEN r.target_name IS NULL THEN 'null'
            WHEN n.n_named IS NULL THEN 'unknown'
            WHEN n.n_named > 1 THEN 'ambiguous'
            ELSE 'bad k' END AS reason
FROM similarity_requests r LEFT JOIN names n USING (target_name)
WHERE r.target_name IS NULL OR n.n_named IS NULL OR n.n_named > 1 OR coalesce(r.k, 5) < 1
"""

WORD_COLLOCATIONS_SQL = f"""
WITH tok AS ({TOKENS_SQL}),
p AS (SELECT term AS first_term, lead(term) OVER (PARTITION BY file_path ORDER BY pos) AS second_term FROM tok),
c AS (SELECT first_term, second_term, count(*)::BIGINT AS n FROM p WHERE second_term IS NOT NULL GROUP BY ALL)
SELECT first_term, second_term, n,
       n::DOUBLE * sum(n) OVER () / (sum(n) OVER (PARTITION BY first_term) * sum(n) OVER (PARTITION BY second_term))::DOUBLE
         AS lift
FROM c
"""
