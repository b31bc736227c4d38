"""Plain-text file sources and the word-count text sink.

* ``read_lines`` reads a folder of text files as one row per line.
* ``read_lines_split`` does the same with a cap on the bytes per input split.
* ``read_corpus`` reads each file whole, one row per file, keeping empty files.
* ``write_word_counts`` writes ``word<TAB>n`` lines in byte order of the word.
"""

from __future__ import annotations

import contextlib
import os
import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.header import file_name
from quire.session import empty_files

MAX_PARTITION_BYTES = "spark.sql.files.maxPartitionBytes"


def read_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per stored line (column ``text``), read from every file below ``path``.

    Only LF ends a line, so CR, vertical tab and form feed inside a line come
    back unchanged; a blank line gives ''.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path).withColumnRenamed("value", "text")


@contextlib.contextmanager
def split_size(spark: SparkSession, split_bytes: int):
    """Temporarily cap the bytes per input split for scans planned inside the block."""
    previous = spark.conf.get(MAX_PARTITION_BYTES, None)
    spark.conf.set(MAX_PARTITION_BYTES, str(int(split_bytes)))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(MAX_PARTITION_BYTES)
        else:
            spark.conf.set(MAX_PARTITION_BYTES, previous)


def read_lines_split(spark: SparkSession, path: str, split_bytes: int = 1_048_576,
                     glob: str | None = None) -> DataFrame:
    """``read_lines`` with at most ``split_bytes`` of any file per input partition.

    Spark takes the split size from the session that a scan is planned in, so
    the files are read through a session of their own with the caller's
    settings; the caller's later scans keep their split size.  Line boundaries
    never depend on the split: a line that straddles a split is read once, by
    the split where it starts.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set(MAX_PARTITION_BYTES, str(int(split_bytes)))
    return read_lines(own, path, glob)


def _normalize_uri(path_col):
    # Scan paths are percent-encoded URIs; '+' is literal in them, so protect it
    # before url_decode (which would turn it into a space).  Then collapse
    # 'file:///x' and 'file:/x' to one form.
    decoded = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^([a-zA-Z][a-zA-Z0-9+.-]*):/+", "$1:/")


def read_corpus(spark: SparkSession, path: str, suffix: str = ".txt",
                min_partitions: int | None = None, root: str | None = None) -> DataFrame:
    """One row per book file: a folder, a single file, or a pattern such as ``/corpus/*/*.txt``.

    Below a folder, files whose names end in ``suffix`` (case-sensitive) are
    read; a pattern or a file names its files itself.  Columns: ``file_path``
    (the path below ``root``, starting with '/'), ``file_name`` and ``text``
    (the whole file, unchanged).  ``root`` is by default the folder, or the
    part of the path before its first wildcard or the file's name.

    Spark's scans skip empty files, so they are added back from a listing of
    the file system that keeps only zero-length files.  Texts are never
    shuffled.
    """
    wildcard = re.search(r"[*?\[{]", path)
    named = wildcard is not None or path.endswith(suffix)
    if named:
        texts = spark.read.text(path, wholetext=True)
    else:
        texts = spark.read.text(path, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
    texts = texts.select(_normalize_uri(F.col("_metadata.file_path")).alias("uri"),
                         F.col("value").alias("text"))
    empty = [(u,) for u in empty_files(spark, path, "" if named else suffix)]
    empties = (spark.createDataFrame(empty, "uri string")
               .select(_normalize_uri(F.col("uri")).alias("uri"), F.lit("").alias("text")))
    if root is None:
        root = (path[:wildcard.start()] if wildcard else path).rpartition("/")[0] if named else path
    # The file path is what follows the root's path part inside the full URI.
    out = texts.unionByName(empties).select(
        F.regexp_replace("uri", _root_pattern(root), "/").alias("file_path"), "text")
    out = out.select("file_path", file_name("file_path").alias("file_name"), "text")
    if min_partitions:
        out = out.repartition(min_partitions, "file_path")
    return out


def _root_pattern(root: str) -> str:
    """Matches scheme, authority and the path of ``root`` at the start of a normalised URI."""
    parsed = urlparse(root)
    path = parsed.path if parsed.scheme else os.path.abspath(root)
    authority = "/" + re.escape(parsed.netloc) if parsed.netloc else ""
    return rf"^[a-zA-Z][a-zA-Z0-9+.-]*:{authority}{re.escape(path.rstrip('/'))}/+"


def write_word_counts(counts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``word<TAB>n`` text lines ordered by word in byte order.

    The sort is a range-partitioned global sort, so part files are ordered
    among themselves.  With the default mode the write fails, writing
    nothing, if ``path`` exists.
    """
    (counts.orderBy("word")
     .select(F.concat_ws("\t", F.col("word"), F.col("n").cast("string")).alias("value"))
     .write.mode(mode).text(path))
