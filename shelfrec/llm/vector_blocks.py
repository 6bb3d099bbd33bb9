"""Vectors of whole numbers, as Spark columns and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DOUBLE = 2**53
EXACT_LONG = 2**63


def fixed_point(vector: Column, scale: int) -> Column:
    """floor(scale * component) of each component as a long; null unless every
    component is a finite number whose product fits into a long."""
    scaled = F.transform(vector, lambda c: c.cast("double") * scale)
    usable = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < float(EXACT_LONG), F.lit(False)))
    # the condition is repeated inside, as Spark may compute the branch before it
    return F.when(usable, F.transform(scaled, lambda c: F.floor(F.when(F.abs(c) < float(EXACT_LONG), c)).cast("long")))


def matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """A list column without nulls, all lists ``dimension`` long, as a matrix of int64."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    values = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in chunks]
    return np.concatenate([np.empty(0, np.int64), *values]).reshape(len(vectors), dimension)


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left @ right without rounding: int64, or Python integers where sums might need more."""
    largest = [int(np.abs(side.astype(np.float64)).max(initial=0)) + 1 for side in (left, right)]
    if largest[0] * largest[1] * left.shape[1] < EXACT_DOUBLE:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left.astype(object) @ right.astype(object)
