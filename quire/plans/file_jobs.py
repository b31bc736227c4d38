"""Reports straight from book text files, without a prepared table.

Each job takes a folder, a single file or a path pattern.  The books are read
once into a ``book_files`` table below the session's shared folder, and the
table jobs run on it; ``import_books`` gives that table to any other job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans import influence_jobs, metadata_jobs, similarity_jobs
from quire.session import scratch_path
from quire.sources.files import read_corpus
from quire.sources.tables import table_path

logger = logging.getLogger(__name__)


def import_books(spark: SparkSession, path: str, root: str | None = None) -> str:
    """Read book files into a new tables folder and return it.

    ``file_path`` is the path below ``root`` (see ``read_corpus``).
    """
    tables_dir = scratch_path(spark, "books")
    read_corpus(spark, path, root=root).select(
        "file_path", "text", F.octet_length("text").cast("long").alias("file_size")).write.parquet(
        table_path(tables_dir, "book_files"))
    return tables_dir


def metadata_analysis(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """One row of corpus statistics; ``metadata_jobs.run_metadata_analysis`` on the folder that
    ``import_books`` returns also gives the tables per year and per language."""
    return metadata_jobs.metadata_analysis_job(spark, import_books(spark, path, root))


def author_influence(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """The five most influential and the five most influenced authors.

    The number of distinct author-year pairs behind them is logged.
    """
    report = influence_jobs.run_author_influence(spark, import_books(spark, path, root))
    logger.info("%d distinct author-year pairs", report["author_year_pairs"])
    return report["ranking"]


def tfidf_similarity(spark: SparkSession, path: str, root: str | None = None,
                     target: str = similarity_jobs.DEFAULT_TARGET) -> DataFrame:
    """The five books most similar to the file named ``target``."""
    return similarity_jobs.tfidf_similarity_job(spark, import_books(spark, path, root), target)
