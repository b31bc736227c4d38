"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import os

import numpy as np
import pytest

from quire.llm import vectors as V

SCHEMA = "id bigint, v array<double>, score string"


def brute(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    units = np.array([v / np.linalg.norm(v) for _, v in rows])
    out = {}
    for q, v in queries:
        cosine = units @ (v / np.linalg.norm(v))
        order = [i for i in np.lexsort((ids, -cosine.round(12))) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), cosine[i]) for i in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r[0], r[1])):
        out.setdefault(r[0], []).append((r[2], r[3]))
        assert r[1] == len(out[r[0]])
    return out


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 24))
    points = centres[rng.integers(0, 30, 6000)] + 0.3 * rng.standard_normal((6000, 24))
    points[3000:3900] = points[5]  # one vector repeated many times
    return [(i, p) for i, p in enumerate(points)]


def test_recall_and_exact_scores(spark, clustered, monkeypatch):
    monkeypatch.setattr(V, "QUERY_BLOCK_COMPONENTS", 2000)
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in clustered], SCHEMA).repartition(3)
    index = V.build_index(table, "id", "v")
    got = found(V.search(index, table.filter("id % 20 = 0"), "id", "v", k=5))
    expected = brute(clustered, clustered[::20], 5)
    assert got.keys() == expected.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.97 * 5 * len(expected)
    assert [i for i, _ in got[3000]] == [5, 3001, 3002, 3003, 3004]
    units = {i: v / np.linalg.norm(v) for i, v in clustered}
    assert all(abs(s - units[q] @ units[i]) < 1e-12 for q in got for i, s in got[q])


def test_stops_before_the_last_leaf(clustered):
    leaves = []
    for row in V._tree(np.arange(6000), np.array([v for _, v in clustered])).to_pylist():
        leaf = V._Leaf(row, np.dtype(np.float64), 5)
        leaves.append(leaf)
    visits = []

    class Counted(np.ndarray):
        @property
        def T(self):
            visits.append(1)
            return np.asarray(self).T

    for leaf in leaves:
        leaf.units = leaf.units.view(Counted)
    V._best(leaves, np.asarray(leaves[0].units[:1]), 5, 0.99)
    assert 0 < len(visits) < len(leaves)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [2.0, 0.0]), (8, [-1e200, 0.0]), (9, [1.0, 0.0, 0.0]), (10, [0.0, 3.0]), (10, [0.0, 3.0])]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = found(V.search(V.build_index(table, "id", "v"), table.dropDuplicates(["id"]), "id", "v", k=3))
    assert got == {0: [(7, 1.0), (10, 0.0), (10, 0.0)], 7: [(0, 1.0), (10, 0.0), (10, 0.0)],
                   8: [(10, 0.0), (10, 0.0), (0, -1.0)], 10: [(0, 0.0), (7, 0.0), (8, 0.0)]}


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert V.search(V.build_index(table, "id", "v"), table, "id", "v").count() == 0


def test_recall_on_the_embeddings(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r.vec_id, np.array(r.embedding, float))
            for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    expected = brute(rows, [r for r in rows if r[0] % 50 == 0], 5)
    got = found(V.nearest_embeddings(spark, tables))
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert got.keys() == expected.keys() and hits >= 0.9 * 5 * len(expected)
