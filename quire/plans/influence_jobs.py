"""Author-influence jobs over the ``book_files`` table.

Author-years come from the header metadata; degrees, rankings, reach,
components and PageRank are computed on year-set classes (see
``quire.operators.influence``) so no job but ``influence_edges`` builds the
quadratic edge list.  The ``*_SQL`` constants state the results in DuckDB
SQL with the plain theta self-join, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import influence as I
from quire.plans.metadata_jobs import BOOK_METADATA_SQL, metadata_table
from quire.session import materialize


def _author_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (author, year) pairs, written once as a narrow table.

    Every influence job reads this table several times; writing it under the
    checkpoint folder means the book texts are scanned and the header
    regexes run once per job.
    """
    return materialize(I.author_years(metadata_table(spark, tables_dir)), "author-years")


def author_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.author_years(metadata_table(spark, tables_dir))


def influence_edges(spark: SparkSession, tables_dir: str, window: int = 5) -> DataFrame:
    return I.influence_edges(_author_years(spark, tables_dir), window)


def out_degree(spark: SparkSession, tables_dir: str, window: int = 5) -> DataFrame:
    return I.out_degree(_author_years(spark, tables_dir), window)


def in_degree(spark: SparkSession, tables_dir: str, window: int = 5) -> DataFrame:
    return I.in_degree(_author_years(spark, tables_dir), window)


def top_influencers(spark: SparkSession, tables_dir: str, k: int = 5, window: int = 5) -> DataFrame:
    return I.top_authors(_author_years(spark, tables_dir), "out", k, window)


def top_influenced(spark: SparkSession, tables_dir: str, k: int = 5, window: int = 5) -> DataFrame:
    return I.top_authors(_author_years(spark, tables_dir), "in", k, window)


def mutual_influence_pairs(spark: SparkSession, tables_dir: str, window: int = 5) -> DataFrame:
    return I.mutual_pairs(_author_years(spark, tables_dir), window)


def influence_edges_per_year(spark: SparkSession, tables_dir: str, window: int = 5) -> DataFrame:
    return I.edges_per_year(_author_years(spark, tables_dir), window)


def author_degree_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.degree_by_window(_author_years(spark, tables_dir), list(range(1, 11)))


def influence_reach_two_hops(spark: SparkSession, tables_dir: str, window: int = 5) -> DataFrame:
    return I.reach_two_hops(_author_years(spark, tables_dir), window)


def influence_components(spark: SparkSession, tables_dir: str, window: int = 5) -> DataFrame:
    return I.influence_components(_author_years(spark, tables_dir), window)


def author_pagerank(spark: SparkSession, tables_dir: str, window: int = 5) -> DataFrame:
    return I.author_pagerank(_author_years(spark, tables_dir), window)


def author_influence_job(spark: SparkSession, tables_dir: str, k: int = 5,
                         window: int = 5) -> DataFrame:
    """(direction, rank, author, degree): top ``k`` by out-degree ('out') and in-degree ('in').

    Both directions come from one class-degree computation.
    """
    return I.top_both_ways(I.degree_by_window(_author_years(spark, tables_dir), [window]), k)


def run_author_influence(spark: SparkSession, tables_dir: str, k: int = 5, window: int = 5):
    """The report: the number of distinct author-year pairs and the two top-``k`` lists."""
    pairs = _author_years(spark, tables_dir)
    return {"author_year_pairs": pairs.count(), "ranking": I.top_both_ways(I.degree_by_window(pairs, [window]), k)}


# ----------------------------------------------- the same results in DuckDB SQL

_AY = f"""WITH meta AS ({BOOK_METADATA_SQL}),
ay AS (SELECT DISTINCT author, release_year AS year FROM meta
       WHERE author <> '' AND release_year IS NOT NULL),
edges AS (SELECT a.author AS influencer, b.author AS follower, a.year AS year_a, b.year AS year_b
          FROM ay a JOIN ay b ON a.author <> b.author AND a.year < b.year AND b.year <= a.year + 5)
"""

AUTHOR_YEARS_SQL = _AY + "SELECT author, year FROM ay"

INFLUENCE_EDGES_SQL = _AY + "SELECT influencer, follower, year_a, year_b FROM edges"

OUT_DEGREE_SQL = _AY + """
SELECT influencer, count(DISTINCT follower)::BIGINT AS out_degree_count FROM edges GROUP BY influencer
"""

IN_DEGREE_SQL = _AY + """
SELECT follower, count(DISTINCT influencer)::BIGINT AS in_degree_count FROM edges GROUP BY follower
"""

TOP_INFLUENCERS_SQL = _AY + """
SELECT (row_number() OVER (ORDER BY d DESC, influencer))::INTEGER AS rank, influencer AS author,
       d AS degree
FROM (SELECT influencer, count(DISTINCT follower)::BIGINT AS d FROM edges GROUP BY influencer)
ORDER BY d DESC, influencer LIMIT 5
"""

TOP_INFLUENCED_SQL = _AY + """
SELECT (row_number() OVER (ORDER BY d DESC, follower))::INTEGER AS rank, follower AS author,
       d AS degree
FROM (SELECT follower, count(DISTINCT influencer)::BIGINT AS d FROM edges GROUP BY follower)
ORDER BY d DESC, follower LIMIT 5
"""

AUTHOR_INFLUENCE_SQL = _AY + """
SELECT * FROM (
  SELECT 'out' AS direction, (row_number() OVER (ORDER BY d DESC, a))::INTEGER AS rank,
         a AS author, d AS degree
  FROM (SELECT influencer AS a, count(DISTINCT follower)::BIGINT AS d FROM edges GROUP BY 1)
  QUALIFY rank <= 5)
UNION ALL
SELECT * FROM (
  SELECT 'in', (row_number() OVER (ORDER BY d DESC, a))::INTEGER AS rank, a, d
  FROM (SELECT follower AS a, count(DISTINCT influencer)::BIGINT AS d FROM edges GROUP BY 1)
  QUALIFY rank <= 5)
"""

MUTUAL_INFLUENCE_PAIRS_SQL = _AY + """
SELECT DISTINCT e.influencer AS author_a, e.follower AS author_b
FROM edges e JOIN edges r ON e.influencer = r.follower AND e.follower = r.influencer
WHERE e.influencer < e.follower
"""

INFLUENCE_EDGES_PER_YEAR_SQL = _AY + """
SELECT year_a, year_b, count(*)::BIGINT AS n_edges, count(DISTINCT influencer)::BIGINT AS n_authors
FROM edges GROUP BY year_a, year_b
"""

INFLUENCE_REACH_TWO_HOPS_SQL = _AY + """,
pairs AS (SELECT DISTINCT influencer AS s, follower AS t FROM edges),
two AS (SELECT s, t FROM pairs UNION SELECT p.s, q.t FROM pairs p JOIN pairs q ON p.t = q.s)
SELECT p.s AS author, p.r1::BIGINT AS reach_1, w.r2::BIGINT AS reach_2
FROM (SELECT s, count(*) AS r1 FROM pairs GROUP BY s) p
JOIN (SELECT s, count(DISTINCT t) AS r2 FROM two WHERE t <> s GROUP BY s) w USING (s)
"""

AUTHOR_DEGREE_BY_WINDOW_SQL = f"""WITH meta AS ({BOOK_METADATA_SQL}),
ay AS (SELECT DISTINCT author, release_year AS year FROM meta
       WHERE author <> '' AND release_year IS NOT NULL),
e AS (SELECT w.wl, a.author AS s, b.author AS t
      FROM range(1, 11) w(wl) JOIN ay a ON true JOIN ay b
        ON a.author <> b.author AND a.year < b.year AND b.year <= a.year + w.wl),
o AS (SELECT wl, s AS author, count(DISTINCT t) AS od FROM e GROUP BY 1, 2),
i AS (SELECT wl, t AS author, count(DISTINCT s) AS idg FROM e GROUP BY 1, 2)
SELECT wl::INTEGER AS "window", author, coalesce(od, 0)::BIGINT AS out_degree,
       coalesce(idg, 0)::BIGINT AS in_degree
FROM o FULL JOIN i USING (wl, author)
"""
