"""Streaming jobs reproduce their batch counterparts; file readers and writers round-trip."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from quire.sources.files import read_corpus, read_lines, read_lines_split, write_word_counts


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel.lstrip("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_read_corpus_keeps_empty_files_and_odd_names(spark):
    root = tempfile.mkdtemp(prefix="quire-corpus-")
    _write(root, "/a/empty.txt", b"")
    _write(root, "/a/crlf.txt", b"x\r\ny\r\n")
    _write(root, "/a/a+b c.txt", b"plus and space")
    _write(root, "/a/h (copy).txt", b"copy")
    _write(root, "/a/skip.TXT", b"upper-case extension is not read")
    rows = {r.file_path: (r.file_name, r.text) for r in read_corpus(spark, root).collect()}
    assert rows == {"/a/empty.txt": ("empty.txt", ""), "/a/crlf.txt": ("crlf.txt", "x\r\ny\r\n"),
                    "/a/a+b c.txt": ("a+b c.txt", "plus and space"),
                    "/a/h (copy).txt": ("h (copy).txt", "copy")}


def test_read_lines_and_splits(spark):
    root = tempfile.mkdtemp(prefix="quire-lines-")
    body = "".join(f"line {i}\twith\x0btabs\n" for i in range(20000))
    _write(root, "/big.txt", body.encode())
    _write(root, "/Small FILE.TXT", b"\n \nlast\n")
    expected = sorted(body.split("\n")[:-1] + ["", " ", "last"])
    assert sorted(r.text for r in read_lines(spark, root).collect()) == expected
    split = read_lines_split(spark, root, 65536)
    assert split.rdd.getNumPartitions() > 1
    assert sorted(r.text for r in split.collect()) == expected


def test_word_count_sink(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="quire-sink-"), "counts")
    counts = spark.createDataFrame([("b", 2), ('"hi"', 1), ("a", 3)], "word string, n long")
    write_word_counts(counts, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert sorted(lines) == sorted(['"hi"\t1', "a\t3", "b\t2"])
    with pytest.raises(Exception):
        write_word_counts(counts, out)


def _split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` Parquet files (by ``key`` modulo), newest chunk first."""
    paths = []
    for i in reversed(range(parts)):
        path = os.path.join(folder, f"part{i}")
        df.filter(F.col(key) % parts == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _landing(spark, paths, landing):
    import shutil
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + ".parquet"))
