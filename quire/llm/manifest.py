"""Merkle manifest of a dataset: one root digest, and for every document the proof that it belongs to it.

Every document is a leaf.  The leaves of a language, by doc_id, are hashed in
runs of eight until one node is left, the language's root; the languages' roots
are hashed in the same way to the dataset's root.  A digest is the SHA-256 of
the children's digests, as lowercase hex, one after the other.

The trees are built by time-forward processing.  Nodes are labelled so that
parents follow their children, and a priority queue ordered by label hands each
parent the digests of its children.  Spark's shuffle carries the queue between
tasks: it deals the messages out by blocks of ``8 ** BLOCK_LEVELS`` neighbouring
nodes, and each block's own queue takes them up to its one top node, which is a
message of the next round.  A reversed sweep then delivers every node's
proof to its children, block by block, down to the leaves.  No task sees more
than one block, so a language may have any number of documents.

A proof lists, from the leaf's level up to the dataset's root, the digests
standing left and right of the node among its parent's children.
``folded_root`` recomputes the root from a leaf and its proof.

Defined cases: null fields differ from empty ones; documents without a language
have a tree of their own; repeated rows are leaves of their own, and rows that
share a doc_id are ordered by digest; a null doc_id comes first; an empty table
gives no rows; only the columns named in ``FIELDS`` are hashed.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import materialize

CHILDREN = 8
BLOCK_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_BLOCK = CHILDREN ** BLOCK_LEVELS
_PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_PROOF_SQL = "array<struct<left:string,right:string>>"


def leaf_digest(**replaced: Column) -> Column:
    """Digest of a document; each field as its length in bytes, a colon and its value, or '-' if null.

    A field given by name is read from that column instead of its own.
    """
    values = [replaced.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The dataset's root as it follows from a leaf digest and that leaf's proof."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def _numbered(nodes: DataFrame, name: str, *order: str) -> DataFrame:
    """``nodes`` with their position in their tree (``pos``) and the tree's number of nodes (``n``)."""
    rows = materialize(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("seq", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("task", F.shiftright("seq", 33))
    parts = rows.groupBy("tree", "task").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "task", F.sum("rows").over(tree).alias("n"), (
        F.sum("rows").over(tree.orderBy("task")) - F.col("rows") - F.col("first")).alias("shift"))
    return rows.join(parts, ["tree", "task"]).withColumn("pos", F.col("seq") + F.col("shift")).drop(
        "seq", "task", "shift")


def _height(n: int) -> int:
    """Levels above the nodes of a block, where their tree has ``n`` such nodes."""
    height = 0
    while n > 1 and height < BLOCK_LEVELS:
        n, height = -(-n // CHILDREN), height + 1
    return height


def sweep_up(digests: list[str], height: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The top digest of a block, and the children's digests of every node above its leaves by label."""
    if height == 0:
        return digests[0], {}
    queue = [(1, at // CHILDREN, at, digest) for at, digest in enumerate(digests)]  # in order, so a heap
    children: dict[tuple[int, int], list[str]] = {}
    while True:
        level, node = queue[0][:2]
        own = []
        while queue and queue[0][:2] == (level, node):
            own.append(heapq.heappop(queue)[3])
        children[level, node] = own
        digest = hashlib.sha256("".join(own).encode()).hexdigest()
        if level == height:
            return digest, children
        heapq.heappush(queue, (level + 1, node // CHILDREN, node, digest))


def sweep_down(children: dict[tuple[int, int], list[str]], height: int, size: int, proof: tuple) -> list[tuple]:
    """The proofs of a block's leaves, given the proof of its top node."""
    proofs = {(height, 0): proof}
    queue = [(-height, 0)]
    while queue and queue[0][0] < 0:
        level, node = heapq.heappop(queue)
        own = children[-level, node]
        above = proofs.pop((-level, node))
        for i in range(len(own)):
            child = (-level - 1, node * CHILDREN + i)
            proofs[child] = (("".join(own[:i]), "".join(own[i + 1:])), *above)
            if child[0]:
                heapq.heappush(queue, (-child[0], child[1]))
    return [proofs[0, at] for at in range(size)]


def _tops(nodes: DataFrame) -> DataFrame:
    """One node per block: its top."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        n = block["n"][0].as_py()
        top, _ = sweep_up(block["digest"].to_pylist(), _height(n))
        return pa.table({"tree": block["tree"][:1], "pos": [block["pos"][0].as_py() // _BLOCK],
                         "n": [-(-n // _BLOCK)], "digest": [top]})

    return (nodes.select("tree", "pos", "n", "digest").groupBy("tree", F.floor(F.col("pos") / _BLOCK))
            .applyInArrow(run, "tree string, pos bigint, n bigint, digest string"))


def _deliver(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with the columns of their block's top beside them and their own proofs."""
    given = [c for c in tops.columns if c not in ("tree", "pos", "n", "digest", "proof")]
    kept = [f for f in nodes.schema.fields if f.name not in given]

    def run(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        height = _height(block["n"][0].as_py())
        _, children = sweep_up(block["digest"].to_pylist(), height)
        above = tuple((level["left"], level["right"]) for level in top["proof"][0].as_py())
        proofs = sweep_down(children, height, block.num_rows, above)
        flat = [level for proof in proofs for level in proof]
        levels = pa.StructArray.from_arrays([pa.array([s[side] for s in flat], pa.string()) for side in (0, 1)],
                                            fields=list(_PROOF.value_type))
        steps = len(proofs[0])
        proof = pa.ListArray.from_arrays(pa.array(range(0, steps * block.num_rows + 1, steps) if steps
                                                  else [0] * (block.num_rows + 1), pa.int32()), levels)
        columns = {f.name: block[f.name] for f in kept}
        columns |= {c: pa.repeat(top[c][0], block.num_rows) for c in given}
        return pa.table(columns | {"proof": proof})

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"`{c}` string" for c in given] + [f"proof {_PROOF_SQL}"])
    return (nodes.groupBy("tree", F.floor(F.col("pos") / _BLOCK).alias("block"))
            .cogroup(tops.groupBy("tree", F.col("pos").alias("block"))).applyInArrow(run, schema))


def _rounds(nodes: DataFrame, name: str) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of those, up to one node per tree."""
    rounds, most = [nodes], nodes.agg(F.max("n")).first()[0] or 1
    while most > 1:
        rounds.append(materialize(_tops(rounds[-1]), name))
        most = -(-most // _BLOCK)
    return rounds


def _proven(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    for nodes in reversed(rounds[:-1]):
        tops = _deliver(nodes, tops)
    return tops


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` with subroot (their language's root), root (the dataset's) and proof.

    ``leaves`` has doc_id, lang and digest, and may have more columns, named
    otherwise than those that are added and than tree, pos, n, seq and task.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))  # no language sorts first
    leaves = _numbered(materialize(leaves.withColumn("tree", tree), "leaves"), "ordered-leaves", "doc_id", "digest")
    languages = _rounds(leaves, "nodes")
    subroots = languages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), "digest").distinct()
    dataset = _rounds(_numbered(subroots, "subroots", "language"), "roots")
    root = dataset[-1].select("tree", "pos", "n", "digest", F.col("digest").alias("root"),
                              F.array().cast(_PROOF_SQL).alias("proof"))
    if len(dataset) == 1:  # a single language: its root is the dataset's
        root = root.join(subroots.select("tree", "language"), "tree")
    subroots = _proven(dataset, root).select(
        F.col("language").alias("tree"), F.lit(0).cast("long").alias("pos"), F.lit(1).cast("long").alias("n"),
        "digest", F.col("digest").alias("subroot"), "root", "proof")
    if len(languages) == 1:  # no language has two documents
        return leaves.join(subroots.select("tree", "subroot", "root", "proof"), "tree").drop("tree", "pos", "n")
    return _proven(languages, subroots).drop("tree", "pos", "n")


def manifest(docs: DataFrame) -> DataFrame:
    """doc_id, lang, digest (the document's), subroot, root and proof of every document."""
    return prove(docs.select("doc_id", "lang", leaf_digest().alias("digest")))


def audit_received(docs: DataFrame) -> DataFrame:
    """Check texts that were received against the manifest of the documents as they were sent.

    ``docs`` has the documents' columns and ``received_text``.  ``proof_sha256``
    is the digest of the proof's digests in order, ``folded_root`` the root that
    follows from the received document and the original proof, ``verified``
    whether that is the dataset's root.
    """
    leaves = docs.select("doc_id", "lang", leaf_digest().alias("digest"),
                         F.when(~F.col("text").eqNullSafe(F.col("received_text")),
                                leaf_digest(text=F.col("received_text"))).alias("received"))
    siblings = F.transform("proof", lambda level: F.concat(level["left"], level["right"]))
    return prove(leaves).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded_root(F.coalesce("received", "digest"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
