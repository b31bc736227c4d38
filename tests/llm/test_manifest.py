"""The manifest against a plain recursive hash tree over small invented tables."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quire.llm.manifest import audit_received, folded_root, leaf_digest, manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, received_text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(i, text, lang, source, n_chars):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n_chars, text)))


def brute_tree(digests):
    """Root and, per leaf, (left, right) siblings of each level."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, joined = [], []
        for at in range(0, len(digests), 8):
            run = digests[at:at + 8]
            for k in range(len(run)):
                for i in members[at + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(sha("".join(run)))
            joined.append(sum(members[at:at + 8], []))
        digests, members = above, joined
    return digests[0], paths


def brute(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0], leaf(*r[:5])))
        trees.append((own, *brute_tree([leaf(*r[:5]) for r in own])))
    root, tops = brute_tree([t[1] for t in trees])
    out = []
    for (own, subroot, paths), top in zip(trees, tops):
        for r, path in zip(own, paths):
            path = path + top
            digest = leaf(r[0], r[5], *r[2:5])
            for left, right in path:
                digest = sha(left + digest + right)
            out.append((r[0], leaf(*r[:5]), subroot, root, sha("".join(a + b for a, b in path)), digest, digest == root))
    return sorted(out)


def rows_of(sizes, seed=1):
    rng = random.Random(seed)
    ids = iter(rng.sample(range(10**6), sum(sizes.values())))
    return [(i, text, lang, rng.choice(["web", None, "é"]), rng.choice([None, 3]), received)
            for lang, n in sizes.items() for i in [next(ids) for _ in range(n)]
            for text in [rng.choice([None, "", f"Text {i}", "é" * 5])]
            for received in [text.lower() if text and i % 3 == 0 else text]]


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 9}, {None: 1, "de": 1, "en": 1}, {None: 3, "": 2, "en": 70, "fr": 8, "z": 1, "é": 64},
    {f"l{k:02}": 1 + k % 3 for k in range(20)}, {"en": 4097, "de": 4096, None: 5000}])
def test_manifest_matches_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, audit_received(docs).collect())) == brute(rows)


def test_repeated_rows_and_extra_columns(spark):
    rows = rows_of({"en": 30, "de": 2})
    rows += rows[:12] + [(rows[0][0], "other", *rows[0][2:5], "other")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("digest", F.lit(1)).withColumn("pos", F.lit("x"))
    assert sorted(map(tuple, audit_received(docs).collect())) == brute(rows)


def test_proofs_lead_to_the_root_and_a_change_does_not(spark):
    docs = spark.createDataFrame(rows_of({"en": 100, "fr": 20}), SCHEMA)
    proofs = manifest(docs)
    again = docs.select("doc_id", leaf_digest().alias("mine"), leaf_digest(text=F.lit("forged")).alias("forged"))
    checked = proofs.join(again, "doc_id").select(
        (folded_root(F.col("mine"), F.col("proof")) == F.col("root")).alias("kept"),
        (folded_root(F.col("forged"), F.col("proof")) == F.col("root")).alias("fooled"))
    assert {tuple(r) for r in checked.distinct().collect()} == {(True, False)}


def test_empty_table(spark):
    assert audit_received(spark.createDataFrame([], SCHEMA)).count() == 0
