"""Connected components of an edge table, by alternating star contractions.

Each round hangs every node's larger neighbours on its smallest neighbour and
then every node on the smallest of its smaller neighbours, until the edges
form one star per component.  Minima are combined before each shuffle and
every round is written to the shared folder, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (columns a and b, bigint).

    ``component`` is the smallest id that the node can reach.  Self-loops and
    repeated edges are harmless; a node named only in self-loops is left out.
    """
    now = materialize(edges.filter("a <> b")
                      .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "components")
    state = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")),
                             "components")
        large = materialize(both.join(lowest, "a").filter("b > a")
                            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
                            "components")
        lowest = materialize(large.groupBy("a").agg(F.min("b").alias("low")), "components")
        small = large.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = materialize(small.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "components")
        before, state = state, _state(now)
        if before == state:
            break
    roots = now.select(F.col("b").alias("id")).distinct()
    return (now.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(roots.select("id", F.col("id").alias("component"))))
