"""Readers for the corpus tables stored as Parquet.

A tables folder holds one Parquet dataset per table (``book_files.parquet``,
``book_lines.parquet``, ``book_arrivals.parquet``,
``similarity_requests.parquet``).  Reads are lazy, so Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from quire.session import glob_paths


INPUT_PARTITIONS = "spark.quire.inputPartitions"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder: its current version if it is published in versions, else its files."""
    return read_published(spark, table_path(tables_dir, name))


def book_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per book file: file_path, text, file_size, modified_at."""
    return read_table(spark, tables_dir, "book_files")


def book_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored line: file_path, line_no, text, modified_at."""
    return read_table(spark, tables_dir, "book_lines")


def book_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery log: arrival_id, file_path, action, text, modified_at, arrived_at."""
    return read_table(spark, tables_dir, "book_arrivals")


def similarity_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests: request_id, target_name, k, requested_at."""
    return read_table(spark, tables_dir, "similarity_requests")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Reshuffle a scan into as many partitions as the session asks for, if it does.

    Off by default: a scan keeps its splits, and no text is shuffled.  Set
    ``spark.quire.inputPartitions`` where few, small files would leave most
    cores idle.  With keys the rows are hash-partitioned on them.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions), *keys) if partitions else df


def replace_table(df: DataFrame, root: str) -> str:
    """Publish ``df`` as the new current version of the table at ``root``.

    Each version is written to its own fresh folder ``root/v<millis>-<id>``;
    Spark's committer marks it complete with ``_SUCCESS`` only after every
    task has committed, and ``read_current`` only ever reads complete
    versions.  So readers see the old or the new table, never a partial one,
    and a rerun after a stop simply publishes another complete version.
    Older versions are left in place for the owner to expire.
    """
    version = f"{root.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version folder below ``root``, or None."""
    markers = glob_paths(spark, f"{root.rstrip('/')}/v*/_SUCCESS")
    versions = sorted(m.rsplit("/", 1)[0] for m in markers)
    return versions[-1] if versions else None


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a table written by ``replace_table``, or plain Parquet files."""
    return spark.read.parquet(current_version(spark, root) or root)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete table version below {root}")
    return spark.read.parquet(version)
