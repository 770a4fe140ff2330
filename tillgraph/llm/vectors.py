"""What the vector operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that have a direction.

    Leaves out null and empty vectors, those with a null, infinite or NaN
    component, and zero vectors. The others must have one common length.
    """
    return vectors.select("vec_id", "embedding").where(
        "vec_id is not null and embedding is not null"
        " and forall(embedding, x -> x is not null and abs(x) < double('Infinity'))"
        " and exists(embedding, x -> x <> 0)"
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column without nulls as a matrix of doubles, one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
