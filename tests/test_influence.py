"""The influence graph: a hand-worked case, then whole-graph results against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from quire.operators import influence as I
from quire.plans import influence_jobs


@pytest.fixture(scope="module")
def small(spark):
    rows = [("A", 2000), ("A", 2000), ("A", 2003), ("B", 2000), ("C", 2005), ("D", 2006),
            ("E", 2020)]
    return spark.createDataFrame(rows, "author string, year int").distinct()


def test_small_edges_and_degrees(small):
    edges = {tuple(r) for r in I.influence_edges(small, 5).collect()}
    assert edges == {("A", "C", 2000, 2005), ("A", "C", 2003, 2005), ("A", "D", 2003, 2006),
                     ("B", "A", 2000, 2003), ("B", "C", 2000, 2005), ("C", "D", 2005, 2006)}
    assert dict(I.out_degree(small, 5).collect()) == {"A": 2, "B": 2, "C": 1}
    assert dict(I.in_degree(small, 5).collect()) == {"C": 2, "D": 2, "A": 1}


def test_window_must_be_positive(small):
    with pytest.raises(ValueError):
        I.influence_edges(small, 0)


def test_same_year_never_links(spark):
    ay = spark.createDataFrame([("A", 2000), ("B", 2000)], "author string, year int")
    assert I.influence_edges(ay, 5).count() == 0
    assert I.out_degree(ay, 5).count() == 0


def _graph(spark, sf001):
    pairs = {(r[0], r[1]) for r in influence_jobs.influence_edges(spark, sf001).collect()}
    nodes = {r[0] for r in influence_jobs.author_years(spark, sf001).collect()}
    return nodes, pairs


def test_components_reach_and_pagerank_brute_force(spark, sf001):
    nodes, pairs = _graph(spark, sf001)
    # Components by union-find over undirected pairs.
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.author: (r.component, r.component_size)
           for r in influence_jobs.influence_components(spark, sf001).collect()}
    assert got == expected

    succ = defaultdict(set)
    for a, b in pairs:
        succ[a].add(b)
    reach = {}
    for a, out in succ.items():
        two = set(out)
        for b in out:
            two |= succ.get(b, set())
        two.discard(a)
        reach[a] = (len(out), len(two))
    got = {r.author: (r.reach_1, r.reach_2)
           for r in influence_jobs.influence_reach_two_hops(spark, sf001).collect()}
    assert got == reach

    order = sorted(nodes)
    index = {n: i for i, n in enumerate(order)}
    v = len(order)
    x = np.full(v, 1.0 / v)
    for _ in range(500):
        nxt = np.full(v, 0.15 / v)
        dangling = sum(x[index[n]] for n in order if not succ.get(n))
        nxt += 0.85 * dangling / v
        for a, out in succ.items():
            share = 0.85 * x[index[a]] / len(out)
            for b in out:
                nxt[index[b]] += share
        x = nxt
    got = {r.author: r.score for r in influence_jobs.author_pagerank(spark, sf001).collect()}
    assert set(got) == set(order)
    for n in order:
        assert abs(got[n] - x[index[n]]) <= 1e-6 * x[index[n]]
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_edges_plan_is_an_equi_join(spark, sf001):
    plan = influence_jobs.influence_edges(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_degree_sums_agree(spark, sf001):
    from pyspark.sql import functions as F
    out_sum = influence_jobs.out_degree(spark, sf001).agg(F.sum("out_degree_count")).first()[0]
    in_sum = influence_jobs.in_degree(spark, sf001).agg(F.sum("in_degree_count")).first()[0]
    assert out_sum == in_sum
