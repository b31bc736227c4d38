"""Benchmark decontamination: find test passages inside training documents.

The benchmark's items are cut into windows of consecutive normalised words.
Their hashes go to every executor as one broadcast set; each document is
scanned once, every window of its words is looked up, and a hit counts only
if the words themselves are the same.  There is no shuffle.

The set has a checked size: a benchmark with more than ``block_windows``
windows is split into blocks of that size, and the documents are scanned once
per block.

Defined cases: a null text has no words and no hits; an item without words
never matches; an item shorter than the window is one window of its own
length; repeated documents each get their row; an item without an id marks
words but is not listed among the items.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quire.llm.texts import (
    LETTERS_DIGITS,
    keep_rows,
    slices,
    utf8,
    window_hashes,
    word_hashes,
    word_spans,
)
from quire.session import materialize

WINDOW_WORDS = 10
BLOCK_WINDOWS = 1_000_000
_HITS = "array<struct<first:bigint,last:bigint,begin:bigint,finish:bigint>>"
_ARROW_HITS = pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "begin", "finish")]))


def _gram(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(data[s:e].tobytes() for s, e in zip(starts, ends)).lower()


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct window of the items: item_id, n (words), hash, gram (the words)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text")
            words, offsets = word_hashes(texts, LETTERS_DIGITS)
            hashes, runs = window_hashes(words, offsets, size)
            data, bounds = utf8(texts)
            starts, ends = word_spans(data, bounds, LETTERS_DIGITS)
            counts = np.diff(offsets)
            owner = np.repeat(np.arange(len(texts)), np.diff(runs))
            first = offsets[owner] + np.arange(len(hashes)) - runs[owner]
            n = np.minimum(counts[owner], size)
            yield pa.record_batch({
                "item_id": part.column("item_id").take(pa.array(owner)),
                "n": pa.array(n, pa.int32()),
                "hash": pa.array(hashes.view(np.int64)),
                "gram": pa.array([_gram(data, starts[f:f + k], ends[f:f + k])
                                  for f, k in zip(first, n)], pa.binary())})

    kind = items.schema["item_id"].dataType.simpleString()
    return (items.select("item_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(cut, f"item_id {kind}, n int, hash bigint, gram binary").distinct())


class _WindowSet:
    """Windows of one length: a bit table screens hashes before the sorted lookup."""

    BITS = 24

    def __init__(self, hashes: np.ndarray, grams: list, items: list):
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.grams = [grams[i] for i in order]
        self.items = [items[i] for i in order]
        self.screen = np.zeros(1 << self.BITS, bool)
        self.screen[self.hashes >> np.uint64(64 - self.BITS)] = True
        self.seen: dict[int, dict] = {}

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.screen[hashes >> np.uint64(64 - self.BITS)])
        spot = np.searchsorted(self.hashes, hashes[at])
        spot[spot == len(self.hashes)] = 0
        return at[self.hashes[spot] == hashes[at]]

    def items_of(self, value: np.uint64, gram: bytes) -> tuple | None:
        """The items holding exactly these words, or None."""
        known = self.seen.get(int(value))
        if known is None:
            known = {}
            lo, hi = (int(np.searchsorted(self.hashes, value, s)) for s in ("left", "right"))
            for i in range(lo, hi):
                known.setdefault(self.grams[i], set()).add(self.items[i])
            self.seen[int(value)] = known
        return known.get(gram)


def _window_sets(windows: DataFrame) -> dict[int, tuple]:
    """The windows' hashes, words and items by length; only for a table of checked size."""
    table = windows.toArrow()
    sets = {}
    for n in pc.unique(table["n"]).to_pylist():
        part = table.filter(pc.equal(table["n"], n))
        sets[n] = (part["hash"].to_numpy().view(np.uint64), part["gram"].to_pylist(),
                   part["item_id"].to_pylist())
    return sets


def _search(texts: pa.Array, lookups: dict[int, _WindowSet]) -> tuple[np.ndarray, list[list], list[set]]:
    """Number of words, hits and items of every text."""
    words, offsets = word_hashes(texts, LETTERS_DIGITS)
    hits: list[list] = [[] for _ in range(len(texts))]
    items: list[set] = [set() for _ in range(len(texts))]
    spans = None
    for n, known in lookups.items():
        hashes, runs = _whole_windows(words, offsets, n)
        at = known.candidates(hashes)
        if not len(at):
            continue
        if spans is None:
            data, bounds = utf8(texts)
            spans = word_spans(data, bounds, LETTERS_DIGITS)
        owner = np.searchsorted(runs, at, side="right") - 1
        for i, doc in zip(at.tolist(), owner.tolist()):
            first = i - int(runs[doc])
            w = int(offsets[doc]) + first
            found = known.items_of(hashes[i], _gram(data, spans[0][w:w + n], spans[1][w:w + n]))
            if found is not None:
                hits[doc].append((first, first + n, int(spans[0][w] - bounds[doc]),
                                  int(spans[1][w + n - 1] - bounds[doc])))
                items[doc] |= found
    return np.diff(offsets), hits, items


def _scan(docs: DataFrame, key: str, windows: DataFrame) -> DataFrame:
    """key, n_words, hits (word range and byte range) and items per document."""
    shared = docs.sparkSession.sparkContext.broadcast(_window_sets(windows))
    id_type = windows.schema["item_id"].dataType.simpleString()
    out_type = to_arrow_type(windows.schema["item_id"].dataType)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {n: _WindowSet(*parts) for n, parts in shared.value.items()}
        for part in slices(batches):
            n_words, hits, items = _search(part.column("text"), lookups)
            yield pa.record_batch({
                key: part.column(key), "n_words": pa.array(n_words, pa.int64()),
                "hits": pa.array([_merged(h) for h in hits], _ARROW_HITS),
                "items": pa.array([sorted(i - {None}) for i in items], pa.list_(out_type))})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, F.col("text").cast("string").alias("text"))
            .mapInArrow(scan, f"{key} {kind}, n_words bigint, hits {_HITS}, items array<{id_type}>"))


def _whole_windows(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of exactly ``n`` words: texts with fewer words have none."""
    hashes, runs = window_hashes(words, offsets, n)
    short = np.diff(offsets) < n
    if short.any():
        hashes = hashes[np.repeat(~short, np.diff(runs))]
        runs = np.concatenate([[0], np.cumsum(np.where(short, 0, np.diff(runs)))])
    return hashes, runs


def _merged(hits: list[tuple]) -> list[dict]:
    """Overlapping or touching hits joined into one."""
    out: list[list] = []
    for first, last, begin, finish in sorted(hits):
        if out and first <= out[-1][1]:
            if last > out[-1][1]:
                out[-1][1], out[-1][3] = last, finish
        else:
            out.append([first, last, begin, finish])
    return [dict(zip(("first", "last", "begin", "finish"), h)) for h in out]


def find_contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS,
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per document: doc_id, n_words, hits and items.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  ``hits``
    are the word ranges (``first`` to before ``last``, from 0) found in the
    benchmark with their UTF-8 byte ranges (``begin`` to before ``finish``);
    ``items`` are the ids of the items that they come from.
    """
    windows = item_windows(items, size)
    blocks = max(1, -(-windows.count() // block_windows))
    if blocks == 1:
        return _scan(docs, "doc_id", windows)
    rows = materialize(docs.select("doc_id", "text").withColumn(
        "row", F.monotonically_increasing_id()), "decontamination")
    windows = materialize(windows, "decontamination")
    scans = [_scan(rows, "row", windows.filter(F.pmod("hash", F.lit(blocks)) == b))
             for b in range(blocks)]
    merge = F.udf(lambda hits: _merged([tuple(h) for h in hits]), _HITS)
    return (reduce(DataFrame.unionByName, scans).groupBy("row")
            .agg(F.max("n_words").alias("n_words"),
                 merge(F.flatten(F.collect_list("hits"))).alias("hits"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .join(rows.select("row", "doc_id"), "row")
            .select("doc_id", "n_words", "hits", "items"))


def remove_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS,
                        block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """The documents that hold no window of the benchmark, with all their columns."""
    windows = item_windows(items, size)
    if windows.count() > block_windows:
        found = find_contamination(docs, items, size, block_windows).filter(F.size("hits") > 0)
        return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    shared = docs.sparkSession.sparkContext.broadcast(_window_sets(windows))
    prepared: dict[int, _WindowSet] = {}

    def clean(texts: pa.Array) -> np.ndarray:
        if not prepared:
            prepared.update({n: _WindowSet(*parts) for n, parts in shared.value.items()})
        return np.array([not hits for hits in _search(texts, prepared)[1]], bool)

    return keep_rows(docs, clean)


def cut_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """All documents, with every benchmark passage cut out of ``text``."""
    @F.udf("string")
    def cut(text, hits):
        if hits is None:
            return text
        raw = text.encode()
        for h in reversed(hits):
            raw = raw[:h["begin"]] + raw[h["finish"]:]
        return raw.decode()

    found = (find_contamination(docs, items, size).filter(F.size("hits") > 0)
             .select("doc_id", "hits").dropDuplicates(["doc_id"]))
    cleaned = [cut("d.text", "f.hits").alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    return docs.alias("d").join(found.alias("f"), F.col("d.doc_id") == F.col("f.doc_id"), "left").select(cleaned)


def contamination_report(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_hit (words inside benchmark windows), n_items,
    items_sha256 (digest of the items' ids, sorted as strings) and contaminated."""
    found = find_contamination(docs, items, size)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["last"] - h["first"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def benchmark_contamination(spark, tables_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark table."""
    return contamination_report(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
