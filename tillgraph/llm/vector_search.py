"""Nearest neighbours by inner product with a vantage-point tree per shard.

Inner products become distances by one added coordinate that brings all
vectors of a tree to the same norm. A shard's tree splits its vectors again and again at
the median distance to a vantage point; a query skips a half when the triangle
inequality says that it lies beyond the query's best distances so far. That
bound is divided by ``relax``: 1 keeps the search exact, more skips more.

Queries go in blocks to every shard; each pair of a shard and a block is one
task of bounded size, and a query's partial results are merged by Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillgraph.llm.vectors import matrix, usable
from tillgraph.session import ship_package

SHARD_ROWS = 16_384
_LEAF = 512


def _row_dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


class VantageTree:
    """A tree over some rows of ``points``; rows are referred to by their number.

    Nearness is Euclidean, or by inner product if ``norm`` names a length that no
    row exceeds: every row then gets one more coordinate that brings it to that length.
    """

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None, norm: float | None = None):
        self.points = points
        squares = _row_dots(points, points)
        self.lift = np.zeros(len(points)) if norm is None else np.sqrt(np.maximum(norm**2 - squares, 0))
        # A row is the closer to a query, the larger their product less ``halves``.
        self.halves = squares / 2 if norm is None else np.zeros(len(points))
        self.square = 0.0 if norm is None else norm**2
        self.error = 1e-7 * (np.sqrt(squares.max(initial=0)) if norm is None else norm)
        self.root = self._grow(np.arange(len(points)) if rows is None else rows)

    def _grow(self, rows: np.ndarray) -> tuple:
        if len(rows) <= _LEAF:
            return (rows,)
        apart = self.points[rows] - self.points[rows[0]]
        away = np.sqrt(_row_dots(apart, apart) + (self.lift[rows] - self.lift[rows[0]]) ** 2)
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        return rows[0], away[order[half]], self._grow(rows[order[:half]]), self._grow(rows[order[half:]])

    def search(
        self, queries: np.ndarray, k: int, relax: float = 1.0, found: tuple[np.ndarray, np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest rows found for each query, and how close they are (-1 and -infinity beyond).

        Of equally close rows the smaller ones are kept. ``found`` goes on from the
        result of another tree over the same points.
        """
        found = found or (np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf))
        squares = _row_dots(queries, queries)
        who = np.arange(len(queries))
        if self.square:
            # No row of the tree can be closer than both lengths allow.
            who = who[np.sqrt(squares * self.square) * (1 + 1e-9) >= found[1].min(axis=1)]
        self._visit(self.root, queries, squares, who, found, relax)
        return found

    def _visit(
        self, node: tuple, queries: np.ndarray, squares: np.ndarray, who: np.ndarray, found: tuple, relax: float
    ) -> None:
        if not len(who):
            return
        rows, close = found
        if len(node) == 1:
            known = np.hstack([rows[who], np.broadcast_to(node[0], (len(who), len(node[0])))])
            every = np.hstack([close[who], queries[who] @ self.points[node[0]].T - self.halves[node[0]]])
            rows[who], close[who] = _closest(known, every, rows.shape[1])
            return
        point, border, inner, outer = node

        def distance(closeness: np.ndarray, own: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(squares[own] + self.square - 2 * closeness, 0))

        away = distance(queries[who] @ self.points[point] - self.halves[point], who)
        inside = away < border
        for near, far, side in ((inner, outer, inside), (outer, inner, ~inside)):
            own = who[side]
            self._visit(near, queries, squares, own, found, relax)
            reach = distance(close[own].min(axis=1), own) / relax + self.error + 1e-7 * np.sqrt(squares[own])
            self._visit(far, queries, squares, own[np.abs(away[side] - border) <= reach], found, relax)


def _closest(rows: np.ndarray, close: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` closest of each line, the smaller rows of equally close ones."""
    keep = np.argpartition(-close, k - 1, axis=1)[:, :k]
    least = np.take_along_axis(close, keep, 1).min(axis=1)
    for i in np.flatnonzero((close >= least[:, None]).sum(axis=1) > k):
        tied = np.flatnonzero(close[i] >= least[i])
        keep[i] = tied[np.lexsort((rows[i, tied], -close[i, tied]))[:k]]
    return np.take_along_axis(rows, keep, 1), np.take_along_axis(close, keep, 1)


def _search_shard(own: pa.Table, asked: pa.Table, k: int, relax: float) -> pa.Table:
    empty = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    if not own.num_rows or not asked.num_rows:
        return pa.table({n: pa.array([], t) for n, t in empty.items()})
    ids, vectors = own["vec_id"].to_numpy(), matrix(own["embedding"])
    order = np.argsort(ids, kind="stable")
    # Equal vectors are one point; of its ids the k + 1 smallest can matter.
    points, first, which = np.unique(vectors[order], axis=0, return_index=True, return_inverse=True)
    # Points are numbered by their smallest id, which decides between equally near ones.
    by_id = np.argsort(first)
    points, ids, which = points[by_id], ids[order], np.argsort(by_id)[which.ravel()]
    by_point = np.argsort(which, kind="stable")
    starts = np.searchsorted(which[by_point], np.arange(len(points) + 1))
    queries, query_ids = matrix(asked["embedding"]), asked["vec_id"].to_numpy()
    # Vectors of very different lengths share no tree: next to a long one, the short ones would all seem alike.
    norms = np.sqrt(_row_dots(points, points))
    ranges = np.frexp(norms)[1] // 2
    found = None
    for own_range in np.unique(ranges)[::-1]:
        members = np.flatnonzero(ranges == own_range)
        tree = VantageTree(points, members, norms[members].max())
        found = tree.search(queries, min(k + 1, len(points)), relax, found)
    rows, _ = found
    out = []
    for query, query_id, near in zip(queries, query_ids, rows, strict=True):
        near = near[near >= 0]
        # The reported measure: products of the original vectors, summed alike for every pair.
        scores = (points[near] * query).sum(axis=1)
        members = [ids[by_point[starts[p] : min(starts[p + 1], starts[p] + k + 1)]] for p in near]
        found = np.concatenate(members)
        scores = np.repeat(scores, [len(m) for m in members])
        other = found != query_id
        found, scores = found[other], scores[other]
        best = np.lexsort((found, -scores))[:k]
        out.append((np.full(len(best), query_id), found[best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)]
    return pa.table({n: pa.array(c, t) for (n, t), c in zip(empty.items(), columns, strict=True)})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id (unique) and embedding; a query's own row is no
    candidate. Ties go to the smaller vec_id. Rows without a usable vector (see
    ``vectors.usable``) neither ask nor answer; an empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    own, asked = usable(vectors), usable(queries)
    shards = max(1, -(-own.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // SHARD_ROWS))

    def dealt(table: DataFrame, own_key: str, own_parts: int, other_key: str, other_parts: int) -> DataFrame:
        # Both tables must deal by keys of one type: Spark hashes an int and a long of equal value differently.
        place = F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int").alias(own_key)
        return table.select("*", place, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other_key))

    found = (
        dealt(own, "shard", shards, "block", blocks)
        .groupBy("shard", "block")
        .cogroup(dealt(asked, "block", blocks, "shard", shards).groupBy("shard", "block"))
        .applyInArrow(lambda a, b: _search_shard(a, b, k, relax), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
