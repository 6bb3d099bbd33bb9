"""Dense vector algebra on ``array<float>`` factor columns.

With a known rank the expressions are unrolled into plain arithmetic so they
compile into whole-stage code; without one they fall back to higher-order
functions, which Spark interprets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _elem(arr: Column, i: int) -> Column:
    return F.get(arr, i).cast("double")


def dot(a: Column, b: Column, rank: int | None = None) -> Column:
    """Inner product in double precision, summed in index order."""
    if rank:
        total = _elem(a, 0) * _elem(b, 0)
        for i in range(1, rank):
            total = total + _elem(a, i) * _elem(b, i)
        return total
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def squared_distance(a: Column, b: Column, rank: int | None = None) -> Column:
    """Squared Euclidean distance in double precision."""
    if rank:
        total = F.pow(_elem(a, 0) - _elem(b, 0), 2)
        for i in range(1, rank):
            total = total + F.pow(_elem(a, i) - _elem(b, i), 2)
        return total
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), 2)),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def squared_norm(a: Column, rank: int | None = None) -> Column:
    return dot(a, a, rank)


def to_double_array(a: Column) -> Column:
    return F.transform(a, lambda x: x.cast("double"))


def factor_rank(df, features: str = "features") -> int:
    """Rank of a factor table, read from one row (0 for an empty table)."""
    row = df.select(F.size(features).alias("n")).limit(1).collect()
    return int(row[0]["n"]) if row else 0
