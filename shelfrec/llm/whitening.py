"""Whitening of embedding vectors.

Whitened vectors have components of variance 1 that don't correlate, so that distances
between them aren't ruled by a few strong directions. The directions are the main
eigenvectors of the covariance of all distinct vectors. Spark gathers the covariance,
whose size depends on the vectors' length alone, and ``interval_eigen`` finds its
eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.llm.common import Workspace
from shelfrec.llm.interval_eigen import largest_pairs
from shelfrec.llm.vector_blocks import exact_product, fixed_point, matrix
from shelfrec.session import ship_package
from shelfrec.sources.tables import read_table

WHOLE = "decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """The fitted transform: ``sums`` adds up the ``n`` distinct vectors, ``directions``
    holds an eigenvector in each column, and ``explained`` its share of the variance.

    ``identity_error`` is the largest difference between the identity and the covariance
    of the whitened distinct vectors.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """n * x - sums without rounding."""
        largest = 2 * self.n * (int(np.abs(vectors.astype(np.float64)).max(initial=0)) + 1)
        # the sum of their squares must fit too
        kind = np.int64 if largest**2 * vectors.shape[1] < 2**63 else object
        return vectors.astype(kind) * self.n - self.sums.astype(kind)

    def apply(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / max(self.n, 1)).astype(np.float64) @ self.directions / np.sqrt(self.variances)


def _total(vectors: DataFrame, dimension: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the matrix that ``measure`` makes of each batch of them."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (measure(matrix(batch["x"], dimension)) for batch in batches if batch.num_rows)
        total = next(parts, None)
        if total is None:
            return
        total = sum(parts, total)
        row, column = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch([pa.array(row, pa.int32()), pa.array(column, pa.int32()),
                               pa.array(map(str, total.ravel().tolist()), pa.string())], ["row", "column", "value"])

    cells = vectors.select("x").mapInArrow(partial, "row int, column int, value string").groupBy("row", "column").agg(
        F.sum(F.col("value").cast(kind))
    ).collect()
    result = np.zeros([1 + max(cell[place] for cell in cells) for place in (0, 1)], object)
    for row, column, value in cells:
        result[row, column] = value if kind == "double" else int(value)
    return result


def fit_whitening(distinct: DataFrame, dimension: int, n_components: int) -> Whitening:
    """Fit on distinct vectors ``x`` of whole numbers, all of the given length."""
    n = distinct.count()
    if not n or not dimension:
        none = np.empty(0)
        return Whitening(n, np.empty(dimension, object), np.empty((dimension, 0)), none, none)
    sums = _total(distinct, dimension, lambda x: exact_product(np.ones((1, len(x)), np.int64), x).astype(object), WHOLE)[0]
    # centred on whole numbers, for exact products; the rest of the mean is less than 1
    middle = (sums // n).astype(np.int64)
    rest = sums - n * middle.astype(object)

    def products(x: np.ndarray) -> np.ndarray:
        return exact_product((x - middle).T, x - middle).astype(object)

    covariance = ((n * _total(distinct, dimension, products, WHOLE) - np.outer(rest, rest)) / n**2).astype(np.float64)
    variances, directions = largest_pairs(covariance, n_components)
    if not len(variances):
        return Whitening(n, sums, directions, variances, variances)
    fitted = Whitening(n, sums, directions, variances, variances / np.trace(covariance))

    def squares(x: np.ndarray) -> np.ndarray:
        whitened = fitted.apply(fitted.deviations(x))
        return whitened.T @ whitened

    spread = _total(distinct, dimension, squares, "double").astype(np.float64) / n
    return replace(fitted, identity_error=float(np.abs(spread - np.eye(len(spread))).max()))


def whiten_vectors(vectors: DataFrame, work: Workspace, n_components: int = 4, scale: int = 256) -> tuple[DataFrame, Whitening]:
    """Whiten ``vectors`` (vec_id, embedding): rows (vec_id, whitened, deviation), and the fit.

    Components first become whole numbers, floor(scale * component). ``whitened`` lists
    the main components, largest variance first; those without variance are left out, so
    the list may be shorter than ``n_components``. ``deviation`` is the squared distance
    from the mean times n * n.

    Each distinct vector counts once in the fit, and each row is whitened, repeated ones
    too. Vectors that are null or have a null, NaN, infinite or too large component are
    left out, and so are those of another length than most.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), fixed_point(F.col("embedding"), scale).alias("x"))
    rows = rows.where(F.col("x").isNotNull())
    distinct = work.keep(rows.select("x").distinct(), "distinct")
    common = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimension = common["length"] if common else 0
    fitted = fit_whitening(distinct.where(F.size("x") == dimension), dimension, n_components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations = fitted.deviations(matrix(batch["x"], dimension))
            squares = (deviations**2).sum(1).tolist() if dimension else [0] * batch.num_rows
            yield pa.record_batch(
                [batch["vec_id"], pa.array(list(fitted.apply(deviations)), pa.list_(pa.float64())),
                 pa.array(map(str, squares), pa.string())],
                ["vec_id", "whitened", "deviation"],
            )

    whitened = rows.where(F.size("x") == dimension).mapInArrow(
        whiten, "vec_id long, whitened array<double>, deviation string"
    )
    return whitened.withColumn("deviation", F.col("deviation").cast(WHOLE)), fitted


def whitened_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings table whitened to four components, a row for each of them.

    A deviation beyond 64 bits is null here.
    """
    rows, fitted = whiten_vectors(read_table(spark, sf_dir, "embeddings"), Workspace(spark, "whitening"))
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened", F.get(explained, "place").alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
