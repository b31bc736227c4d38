"""Approximate nearest neighbours by cosine: stable projections, kd-trees and a chi-square stopping test.

For unit vectors the nearest by cosine are the nearest by distance.  The squared
distance of two vectors after a Gaussian projection to ``PROJECTED`` dimensions,
divided by their squared distance before it, follows a chi-square distribution
with that many degrees of freedom.

``build_index`` projects every vector, sorts each task's vectors into the leaves
of a kd-tree over the projections, and writes one row per leaf with the box
around it.  ``search`` visits the leaves in order of their boxes' distance from
the projected query and compares whole vectors.  It stops when the next box is so
far away that a vector nearer than the k-th found would lie behind it with a
probability of at most ``1 - confidence``.

The queries are sent to all tasks in blocks of bounded size, one pass over the
index per block, so neither the number of queries nor that of vectors is limited.
Equal vectors share an entry of their leaf, so a vector that is repeated any
number of times is compared once.

Defined cases: vectors that are null, empty, zero or hold null or non-finite
components neither ask nor answer; vectors are compared with those of the same
length; of equally near vectors the smaller id comes first; rows repeated with
their id are separate candidates; a query gets fewer than k rows if there are
fewer candidates, and is never its own neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import materialize

PROJECTED = 8
CONFIDENCE = 0.99
LEAF_VECTORS = 256
TREE_COMPONENTS = 8_000_000
QUERY_BLOCK_COMPONENTS = 4_000_000
_AT_ONCE = 512
_LEAF = ("width int, entries int, vectors binary, copies binary, ids binary, low binary, high binary")


def usable(vector: Column) -> Column:
    """True for vectors that have a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def chi_square_quantile(probability: float, freedom: int) -> float:
    """Wilson and Hilferty's approximation, within 1% for probabilities above 0.5."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(probability) * spread ** 0.5) ** 3


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _projected(units: np.ndarray) -> np.ndarray:
    return units @ np.random.default_rng(units.shape[1]).standard_normal((units.shape[1], PROJECTED))


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of an (id, vector) batch, for each length of vectors."""
    ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
    widths = lists.value_lengths().to_numpy(zero_copy_only=False)
    for width in np.unique(widths):
        rows = lists.filter(pa.array(widths == width))
        yield ids[widths == width], rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def kd_leaves(points: np.ndarray, size: int = LEAF_VECTORS) -> list[np.ndarray]:
    """Rows of ``points`` by leaf: halves along the longest side until a leaf has at most ``size``."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        own = points[rows]
        side = np.argmax(own.max(axis=0) - own.min(axis=0))
        order = np.argpartition(own[:, side], len(rows) // 2)
        open_ += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def _tree(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    """The leaves of one kd-tree; equal vectors are one entry with several ids, in order."""
    keys = np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    order = np.lexsort((ids, np.unique(keys, return_inverse=True)[1]))
    new = np.ones(len(ids), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.flatnonzero(new)
    copies = np.diff(np.append(first, len(ids)))
    distinct, ids = vectors[order[first]], ids[order]
    points = _projected(_units(distinct))
    rows = []
    for leaf in kd_leaves(points):
        own = np.concatenate([ids[a:a + n] for a, n in zip(first[leaf], copies[leaf])])
        rows.append({"width": vectors.shape[1], "entries": len(leaf), "vectors": distinct[leaf].tobytes(),
                     "copies": copies[leaf].tobytes(), "ids": own.tobytes(),
                     "low": points[leaf].min(axis=0).tobytes(), "high": points[leaf].max(axis=0).tobytes()})
    return pa.RecordBatch.from_pylist(rows, pa.schema([
        ("width", pa.int32()), ("entries", pa.int32()), *[(c, pa.binary()) for c in (
            "vectors", "copies", "ids", "low", "high")]]))


def build_index(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Write the kd-tree leaves of all usable vectors and return the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for ids, rows in _by_width(batch):
                own = held.setdefault(rows.shape[1], [])
                own.append((ids, rows))
                if sum(r.size for _, r in own) >= TREE_COMPONENTS:
                    yield _tree(*map(np.concatenate, zip(*held.pop(rows.shape[1]))))
        for own in held.values():
            yield _tree(*map(np.concatenate, zip(*own)))

    return materialize(vectors.filter(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long"), vector_col).mapInArrow(run, _LEAF), "vector-index")


class _Leaf:
    """A leaf as read from the index."""

    def __init__(self, row: dict, dtype: np.dtype, k: int):
        self.units = _units(np.frombuffer(row["vectors"], dtype).reshape(row["entries"], row["width"]))
        self.box = np.frombuffer(row["low"]), np.frombuffer(row["high"])
        copies = np.frombuffer(row["copies"], np.int64)
        ids, first = np.frombuffer(row["ids"], np.int64), np.cumsum(copies) - copies
        # A query can be given k copies of one vector, besides itself.
        self.ids = [ids[a:a + min(n, k + 1)] for a, n in zip(first.tolist(), copies.tolist())]


def _best(leaves: list[_Leaf], units: np.ndarray, k: int, confidence: float) -> tuple[np.ndarray, np.ndarray]:
    """Leaf and entry of each query's nearest entries, k + 2 at most: one for the query itself
    and one that keeps rounding from deciding; -1 where there are fewer."""
    keep = k + 2
    points = _projected(units)
    low, high = (np.array([leaf.box[side] for leaf in leaves]) for side in (0, 1))
    away = np.zeros((len(points), len(leaves)))
    for axis in range(PROJECTED):
        x = points[:, axis, None]
        away += np.maximum(0, np.maximum(low[:, axis] - x, x - high[:, axis])) ** 2
    order = np.argsort(away, axis=1)
    turn = np.empty_like(order)
    np.put_along_axis(turn, order, np.arange(len(leaves))[None, :], axis=1)

    near = np.full((len(points), keep), -np.inf)
    where = np.full((len(points), keep, 2), -1)
    reach = np.full(len(points), np.inf)
    quantile = chi_square_quantile(confidence, PROJECTED)
    done, upto = 0, 1
    while done < len(leaves):
        due = (turn >= done) & (turn < upto) & (away <= reach[:, None])
        if not due.any():
            break
        for at in np.flatnonzero(due.any(axis=0)):
            asking = np.flatnonzero(due[:, at])
            cosines = units[asking] @ leaves[at].units.T
            better = cosines.max(axis=1) > near[asking, -1]
            asking, cosines = asking[better], cosines[better]
            if cosines.shape[1] > keep:
                top = np.argpartition(-cosines, keep - 1, axis=1)[:, :keep]
            else:
                top = np.broadcast_to(np.arange(cosines.shape[1]), cosines.shape)
            both = np.concatenate([near[asking], np.take_along_axis(cosines, top, axis=1)], axis=1)
            places = np.concatenate([where[asking], np.stack([np.full(top.shape, at), top], axis=2)], axis=1)
            ranked = np.argsort(-both, axis=1, kind="stable")[:, :keep]
            near[asking] = np.take_along_axis(both, ranked, axis=1)
            where[asking] = np.take_along_axis(places, ranked[:, :, None], axis=1)
        reach = np.where(np.isfinite(near[:, k]), (2 - 2 * near[:, k]) * quantile, np.inf)
        done, upto = upto, 3 * upto
    return where[:, :, 0], where[:, :, 1]


def _answers(leaves: list[_Leaf], ids: np.ndarray, units: np.ndarray, k: int,
             confidence: float) -> Iterator[pa.RecordBatch]:
    """The k nearest of these leaves for every query, with exact cosines."""
    for a in range(0, len(ids), _AT_ONCE):
        own, queries = ids[a:a + _AT_ONCE], units[a:a + _AT_ONCE]
        rows, slots = np.nonzero((found := _best(leaves, queries, k, confidence))[0] >= 0)
        places = list(zip(found[0][rows, slots].tolist(), found[1][rows, slots].tolist()))
        if not places:
            continue
        cosine = (queries[rows] * np.array([leaves[i].units[j] for i, j in places])).sum(axis=1)
        members = [leaves[i].ids[j] for i, j in places]
        count = np.array([len(m) for m in members])
        row, cosine, member = np.repeat(rows, count), np.repeat(cosine, count), np.concatenate(members)
        other = member != own[row]
        row, cosine, member = row[other], cosine[other], member[other]
        order = np.lexsort((member, -cosine, row))
        row, cosine, member = row[order], cosine[order], member[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = rank < k
        yield pa.record_batch({"query_id": pa.array(own[row[kept]]), "id": pa.array(member[kept]),
                               "score": pa.array(cosine[kept])})


def _pass(index: DataFrame, dtype: np.dtype, queries: dict[int, tuple], k: int, confidence: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[_Leaf]] = {}
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                width = row["width"]
                if width not in queries:
                    continue
                held.setdefault(width, []).append(_Leaf(row, dtype, k))
                if sum(leaf.units.size for leaf in held[width]) >= TREE_COMPONENTS:
                    yield from _answers(held.pop(width), *queries[width], k, confidence)
        for width, leaves in held.items():
            yield from _answers(leaves, *queries[width], k, confidence)

    return index.mapInArrow(run, "query_id bigint, id bigint, score double")


def search(index: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int = 5,
           confidence: float = CONFIDENCE) -> DataFrame:
    """query_id, rank (from 1), id and score: the ``k`` nearest vectors of every query, its own id apart.

    ``queries`` has the vector type of the indexed table.
    """
    asked = queries.filter(usable(F.col(vector_col))).select(F.col(id_col).cast("long").alias("id"), vector_col)
    dtype = np.dtype(np.float32 if asked.schema[1].dataType.elementType.simpleString() == "float" else np.float64)
    size = asked.agg(F.sum(F.size(vector_col))).first()[0] or 0
    blocks = -(-size // QUERY_BLOCK_COMPONENTS)
    found = None
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        by_width = {rows.shape[1]: (ids, _units(rows)) for batch in part.to_batches() for ids, rows in _by_width(batch)}
        # Written at once, so that one block's queries are held at a time.
        answers = materialize(_pass(index, dtype, by_width, k, confidence), "neighbours")
        found = answers if found is None else found.unionByName(answers)
    if found is None:
        return queries.sparkSession.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every embedding whose vec_id is divisible by 50."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    found = search(build_index(embeddings, "vec_id", "embedding"), embeddings.filter("vec_id % 50 = 0"),
                   "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
