"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that cut lineage or keep streaming state need a folder every executor can
reach.  On a cluster that folder is named by ``spark.checkpoint.dir``; the
helpers below read it from the session and only fall back to a fresh private
folder when the setting is absent (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "quire") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster sets it (or a folder set
    earlier with ``setCheckpointDir``); only when neither exists does it make
    a private folder and register it as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="quire-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run of ``name``."""
    return f"{checkpoint_root(spark)}/quire/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as Parquet below the shared folder and return the re-read table.

    This cuts lineage with a single job (an eager ``checkpoint()`` computes
    its input twice), and the result lives in storage that survives the loss
    of any executor.  Each call writes to a new folder.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob, hidden names such as ``_SUCCESS`` included.

    Spark's file readers skip names that start with '_' or '.', so commit
    markers are listed through the Hadoop file system of the pattern.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path)
    return [] if found is None else [str(st.getPath().toString()) for st in found]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder in its Hadoop file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(place) and fs.getFileStatus(place).isDirectory()


def empty_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Zero-length files as qualified URIs: those a pattern names, or those below a folder
    whose names end in ``suffix``.

    Spark's file scans skip empty files, so they are found from a listing by
    the path's Hadoop file system (the same listing Spark makes to plan a
    scan); only the empty ones are returned.
    """
    jvm = spark.sparkContext._jvm
    start = jvm.org.apache.hadoop.fs.Path(path)
    fs = start.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for match in fs.globStatus(start) or []:
        if match.isFile():
            if match.getLen() == 0:
                found.append(str(match.getPath().toUri().toString()))
            continue
        if not suffix:
            continue
        below = fs.listFiles(match.getPath(), True)
        while below.hasNext():
            st = below.next()
            name = st.getPath().getName()
            if st.getLen() == 0 and name.endswith(suffix) and not name.startswith((".", "_")):
                found.append(str(st.getPath().toUri().toString()))
    return found
