"""Near-duplicate documents: HyperMinHash candidates, exact links, components.

1. Every document's set of word shingles is sketched (``hyperminhash``) and
   documents with identical sets are folded into one class.
2. Classes sharing all registers of a band are candidates.  A band's classes
   are tied to its smallest member instead of being paired with each other.
3. Each group of tied classes is resolved inside a task: registers estimate
   the similarity, and what passes is confirmed on the full shingle sets.  The
   search spreads from class to class and drops those already reached, so a
   dense group costs far less than all its pairs, and only one edge per class
   leaves the task.
4. A group too large for one task is cut into blocks.  Each block is resolved
   together with the first one; classes that this leaves outside the group's
   main component are then compared with every block.  No pair that could
   still join two components stays uncompared.

The bands are chosen so that a pair right at the threshold is missed with a
probability below one in a million.

Defined cases: a null text and a text without words have an empty set and are
linked with nothing; a text of fewer words than a shingle has its whole
sequence as its one shingle; repeated rows belong to the same component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.hyperminhash import REGISTERS, estimate, sketches
from quire.llm.texts import NON_SPACE, mix, slices, window_hashes, word_hashes
from quire.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BLOCK_CLASSES = 4000
BLOCK_SHINGLES = 2_000_000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, with offsets."""
    shingles, offsets = window_hashes(*word_hashes(texts, NON_SPACE), size)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[a:b].sort()
    first = np.ones(len(shingles), bool)
    first[1:] = shingles[1:] != shingles[:-1]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    return shingles[first], np.concatenate([[0], np.cumsum(first)])[offsets]


def smallest_linkable(percent: int) -> int:
    """Fewest shingles of a set that can reach the similarity with a different set."""
    return -(-percent // (100 - percent)) if percent < 100 else 2**31 - 1


def sketch_documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, set_key (digest of the set) and registers.

    Sets that can only be linked with identical ones have no registers, and
    empty sets no key.
    """
    least = smallest_linkable(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets, offsets = shingle_sets(part.column("text"), size)
            sizes = np.diff(offsets)
            keys = np.zeros((len(sizes), 2), np.uint64)
            full = np.flatnonzero(sizes)
            if len(full):
                for k in range(2):
                    keys[full, k] = np.add.reduceat(mix(sets, 7 + k), offsets[full])
            wanted = sizes >= least
            registers = np.zeros((len(sizes), REGISTERS), np.uint16)
            if wanted.any():
                bounds = np.concatenate([[0], np.cumsum(sizes[wanted])])
                registers[wanted] = sketches(sets[np.repeat(wanted, sizes)], bounds)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array([k.tobytes() if n else None for k, n in zip(keys, sizes)], pa.binary()),
                "registers": pa.array([r.tobytes() if w else None for r, w in zip(registers, wanted)],
                                      pa.binary())})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id bigint, n_shingles bigint, set_key binary, registers binary"))


def band_rows(percent: int) -> int:
    """Most registers per band that miss a pair at the threshold with a chance below 1e-6."""
    return max(r for r in range(1, 13)
               if r == 1 or (1 - (percent / 100) ** r) ** (REGISTERS // r) < 1e-6)


def _candidate_edges(classes: DataFrame, percent: int) -> DataFrame:
    rows = band_rows(percent)
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("registers", 2 * rows * b + 1, 2 * rows))
                      for b in range(REGISTERS // rows)])
    banded = classes.filter("registers IS NOT NULL").select("class_id", F.explode(bands).alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("class_id").alias("hub"), F.max("class_id").alias("last"))
            .filter("hub < last").select("band", "hub"))
    return (banded.join(hubs, "band").filter("class_id <> hub")
            .select(F.col("class_id").alias("a"), F.col("hub").alias("b")).distinct())


def linked_groups(sets: np.ndarray, offsets: np.ndarray, registers: np.ndarray, percent: int) -> np.ndarray:
    """For every set the index of one set of its component, by exact links among the given sets."""
    sizes = np.diff(offsets)
    shared, codes = np.unique(sets, return_inverse=True)
    marked = np.zeros(len(shared), bool)
    slack = 6 * np.sqrt(0.25 / REGISTERS)
    root = np.full(len(sizes), -1)
    for start in range(len(sizes)):
        if root[start] >= 0:
            continue
        root[start] = start
        frontier = [start]
        while frontier:
            here = frontier.pop()
            rest = np.flatnonzero(root < 0)
            rest = rest[(100 * np.minimum(sizes[rest], sizes[here])
                         >= percent * np.maximum(sizes[rest], sizes[here]))]
            if not len(rest):
                continue
            agreeing = (registers[rest] == registers[here]).mean(axis=1)
            rest = rest[estimate(agreeing, sizes[rest], sizes[here]) >= percent / 100 - slack]
            if not len(rest):
                continue
            marked[codes[offsets[here]:offsets[here + 1]]] = True
            ends = np.cumsum(sizes[rest])
            at = np.repeat(offsets[rest] - (ends - sizes[rest]), sizes[rest]) + np.arange(ends[-1])
            common = np.add.reduceat(marked[codes[at]].astype(np.int64), ends - sizes[rest])
            marked[codes[offsets[here]:offsets[here + 1]]] = False
            linked = rest[100 * common >= percent * (sizes[rest] + sizes[here] - common)]
            root[linked] = start
            frontier.extend(linked.tolist())
    return root


def _resolve(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) that join the linked classes of each (component, part, other)."""
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group.column("class_id").to_numpy()
        texts = group.column("text").combine_chunks()
        sets, offsets = shingle_sets(texts, size)
        registers = np.stack([np.frombuffer(r.as_buffer(), np.uint16) for r in group.column("registers")])
        order = np.argsort(ids, kind="stable")
        sizes = np.diff(offsets)[order]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(offsets[order] - bounds[:-1], sizes) + np.arange(bounds[-1])
        root = linked_groups(sets[at], bounds, registers[order], percent)
        ids = ids[order]
        keep = ids != ids[root]
        return pa.table({"a": pa.array(ids[keep], pa.int64()), "b": pa.array(ids[root][keep], pa.int64())})

    return rows.groupBy("component", "part", "other").applyInArrow(run, "a bigint, b bigint")


def _linked_classes(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, component) of the classes that are linked with another class."""
    tied = connected_components(_candidate_edges(classes, percent))
    members = materialize(tied.join(classes.select(F.col("class_id").alias("id"), "n_shingles", "registers"),
                                    "id"), "near_copies")
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    large = materialize(blocks.filter("blocks > 1"), "near_copies")
    texts = docs.select(F.col("doc_id").cast("long").alias("class_id"), F.col("text").cast("string").alias("text"))

    def with_texts(rows: DataFrame) -> DataFrame:
        return texts.join(rows.withColumnRenamed("id", "class_id"), "class_id")

    zero = F.lit(0).cast("long")
    if large.isEmpty():
        found = _resolve(with_texts(members.withColumns({"part": zero, "other": zero})), size, percent)
        return _stars(materialize(found, "near_copies"))
    small = members.join(large, "component", "left_anti").withColumns({"part": zero, "other": zero})
    cut = materialize(members.join(large, "component").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")), "near_copies")
    first = cut.withColumns({
        "part": F.explode(F.when(F.col("block") == 0, F.sequence(F.lit(1).cast("long"), F.col("blocks") - 1))
                          .otherwise(F.array("block"))), "other": zero})
    found = materialize(_resolve(with_texts(small.unionByName(first, allowMissingColumns=True)), size, percent),
                        "near_copies")
    so_far = materialize(cut.select("id", "component", "block", "blocks").join(
        connected_components(found).withColumnRenamed("component", "root"), "id", "left")
        .withColumn("root", F.coalesce("root", "id")), "near_copies")
    main = (so_far.groupBy("component", "root").count().groupBy("component")
            .agg(F.max_by("root", "count").alias("main")))
    outside = materialize(so_far.join(main, "component").filter("root <> main").select("id", "component"),
                          "near_copies")
    parts = outside.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_CLASSES).alias("parts"))
    every_block = F.explode(F.sequence(zero, F.col("blocks") - 1))
    again = (cut.join(parts, "component")
             .withColumns({"part": F.explode(F.sequence(zero, F.col("parts") - 1)), "other": F.col("block")})
             .unionByName(cut.join(outside.select("id"), "id", "left_semi").join(parts, "component")
                          .withColumns({"part": F.pmod(F.xxhash64("id", F.lit(1)), "parts"), "other": every_block}))
             .dropDuplicates(["id", "component", "part", "other"]))
    more = materialize(_resolve(with_texts(again), size, percent), "near_copies")
    return connected_components(found.unionByName(more))


def _stars(edges: DataFrame) -> DataFrame:
    """Labels from edges that already form one star around each component's smallest id."""
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct())


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Two documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest doc_id that links lead to.  ``docs`` needs doc_id and text.
    """
    features = materialize(sketch_documents(docs, size, percent), "near_copies")
    classes = materialize(features.filter("set_key IS NOT NULL").groupBy("set_key")
                          .agg(F.min("doc_id").alias("class_id"), F.max("n_shingles").alias("n_shingles"),
                               F.max("registers").alias("registers")), "near_copies")
    linked = _linked_classes(docs, classes, size, percent)
    labels = materialize(classes.select("set_key", F.col("class_id").alias("id")).join(linked, "id", "left")
                         .select("set_key", F.coalesce("component", "id").alias("component_id")), "near_copies")
    keyed = features.filter("set_key IS NOT NULL").select("doc_id", "n_shingles", "set_key")
    return (keyed.join(labels, "set_key").select("doc_id", "n_shingles", "component_id")
            .unionByName(features.filter("set_key IS NULL")
                         .select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS,
                         percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The document with the smallest doc_id of each component, with all its columns."""
    dropped = near_duplicates(docs, size, percent).filter("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: 3-word shingles, similarity 0.85 or more."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), 3, 85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
