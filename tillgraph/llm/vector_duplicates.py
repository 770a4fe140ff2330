"""Near-duplicate vectors by an exact metric range join.

On unit vectors a cosine of at least ``c`` is a distance of at most
``sqrt(2 - 2c)``. Pivots divide the vectors into cells, each vector living with
its nearest pivot. By the triangle inequality a vector within that distance of
a cell's border may have partners beyond it, so a copy goes there as well; in
Euclidean space the border is a plane, which gives the sharpest such test.
Afterwards every cell finds the partners of its own vectors without the others.

Equal vectors are compared once and counted as often as they occur. Large
cells are joined block against block, so that a task's memory is bounded.
Links are counted where they are found and only those that join two groups are
handed on, so a cluster of n near copies makes no n * n rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgraph.llm.memory import released
from tillgraph.llm.vectors import matrix, usable
from tillgraph.operators.components import connected_components
from tillgraph.session import new_work_folder, ship_package

CELL_ROWS = 16_384
_TILE = 1_024


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling first keeps the squares of very large and very small components finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def cells(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and whether it has to be copied to each cell (its own excluded)."""
    squares = 2 - 2 * vectors @ pivots.T
    home = squares.argmin(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    to_border = (squares - squares.min(axis=1, keepdims=True)) / np.maximum(2 * between, 1e-12)
    copied = to_border <= reach + 1e-9
    copied[np.arange(len(vectors)), home] = False
    return home, copied


def _joined(table: pa.Table, least: float) -> pa.Table:
    """Weighted link counts of the unit's left vectors, and links that join groups."""
    is_left = table["left"].to_numpy(zero_copy_only=False)
    ids, weights, vectors = table["vec_id"].to_numpy(), table["weight"].to_numpy(), _unit(matrix(table["embedding"]))
    left, right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
    root = np.unique(ids, return_inverse=True)[1]
    counted, firsts, seconds = [], [], []
    for at in range(0, len(left), _TILE):
        rows = left[at : at + _TILE]
        near = vectors[rows] @ vectors[right].T >= least
        near &= ids[rows][:, None] != ids[right]
        counted.append(near @ weights[right])
        for x, partners in ((rows[i], right[near[i]]) for i in np.flatnonzero(near.any(axis=1))):
            groups, first = np.unique(root[partners], return_index=True)
            for group, y in zip(groups, partners[first], strict=True):
                if group != root[x]:
                    firsts.append(ids[x])
                    seconds.append(ids[y])
                    root[root == group] = root[x]
    counts = np.concatenate(counted) if counted else np.empty(0, dtype=np.int64)
    some = counts > 0
    return pa.table(
        {
            "a": pa.array(np.concatenate([ids[left][some], np.array(firsts, dtype=np.int64)]), pa.int64()),
            "b": pa.array([None] * int(some.sum()) + seconds, pa.int64()),
            "n": pa.array(np.concatenate([counts[some], np.zeros(len(firsts))]).astype(np.int64)),
        }
    )


def vector_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding).

    Two vectors link if their cosine, in double precision, is at least
    ``least``. component_id is the smallest vec_id reachable over links.
    Vectors without a direction (see ``vectors.usable``) link with nothing.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_work_folder(spark, "vector-duplicates")
    distinct = usable(vectors).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("weight"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    parts = max(1, -(-distinct.count() // CELL_ROWS))
    chosen = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(parts).select("embedding").toArrow()
    pivots = _unit(matrix(chosen["embedding"])) if chosen.num_rows else np.empty((0, 0))
    reach = float(np.sqrt(2 - 2 * least))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            if not batch.num_rows:
                continue
            home, copied = cells(_unit(matrix(batch.column("embedding"))), pivots, reach)
            copied[np.arange(len(home)), home] = True
            row, cell = np.nonzero(copied)
            own = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(cell), pa.array(home[row] == cell)],
                names=["vec_id", "weight", "embedding", "cell", "home"],
            )

    kind = distinct.schema["embedding"].dataType.simpleString()
    dealt = distinct.select("vec_id", "weight", "embedding").mapInArrow(
        deal, f"vec_id long, weight long, embedding {kind}, cell long, home boolean"
    )
    dealt.write.parquet(f"{folder}/dealt")
    dealt = spark.read.parquet(f"{folder}/dealt")
    sizes = dealt.groupBy("cell").agg(
        F.ceil(F.count_if("home") / CELL_ROWS).alias("lefts"), F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("rights")
    )
    dealt = dealt.join(F.broadcast(sizes), "cell")

    def side(rows: DataFrame, own: str, other: str, left: bool) -> DataFrame:
        return rows.select(
            "cell",
            F.pmod(F.xxhash64("vec_id"), F.col(own)).alias(own[0]),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other[0]),
            F.lit(left).alias("left"),
            "vec_id",
            "weight",
            "embedding",
        )

    units = side(dealt.where("home"), "lefts", "rights", True).unionByName(side(dealt, "rights", "lefts", False))
    found = units.groupBy("cell", "l", "r").applyInArrow(lambda t: _joined(t, least), "a long, b long, n long")
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    counts = found.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("b is not null")).withColumnRenamed("node", "first")
    classes = (
        distinct.select("embedding", F.col("vec_id").alias("first"), "weight")
        .join(counts, "first", "left")
        .join(groups, "first", "left")
        .select(
            F.col("embedding").alias("same"),
            (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
            F.coalesce("component", "first").alias("component"),
        )
    )
    own = usable(vectors).join(classes, F.col("embedding") == F.col("same")).select("vec_id", "links", "component")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(own, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
