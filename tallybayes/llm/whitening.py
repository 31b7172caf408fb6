"""Whitening of embeddings by their principal components.

The components come from Golub-Kahan-Lanczos bidiagonalisation: products of
the centred rows X with a vector, and of the transposed rows with the result,
take turns.  Each turn is one Spark job that returns a few numbers per
dimension.  The left vectors are as long as the table, so they aren't stored:
each is X times a short vector, and tasks compute their part anew.  New vectors
are made orthogonal to all earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir

# Larger entries could overflow sums; what is smaller fits into four bytes.
LARGEST = 2**31 - 1


def scaled_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``key, x``: the usable vectors, with each entry c as the integer ``floor(scale * c)``.

    A vector is left out if it is null or empty, holds a null, infinite or
    missing number or an entry beyond 31 bits, or isn't of the most frequent
    length (the longer one of equally frequent ones).
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(scale * c.cast("double")) < LARGEST, F.lit(False)))
    whole = vectors.where(usable & (F.size(vector) > 0)).select(
        F.col(key), F.transform(vector, lambda c: F.floor(scale * c.cast("double")).cast("int")).alias("x"))
    size = F.size("x").alias("size")
    usual = whole.groupBy(size).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size("x") == (usual["size"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class DistinctRows:
    """The distinct vectors of a table, saved, with sums over all of them."""

    def __init__(self, vectors: DataFrame, width: int):
        path = fresh_dir(vectors.sparkSession, "distinct-vectors")
        vectors.select("x").distinct().write.parquet(path)
        self.rows, self.width = vectors.sparkSession.read.parquet(path), width
        self.n = self.rows.count()
        self.sums = self._add(lambda x: x.sum(0, dtype=np.int64), "long")
        self.mean = self.sums / max(self.n, 1)

    def _add(self, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(measure(_matrix(batch.column(0))) for batch in batches if len(batch))
            if not np.isscalar(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                                 ["place", "value"])

        rows = self.rows.mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value")).collect()
        return np.array([value for _, value in sorted(rows)])

    def total(self, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of a measure of the centred rows, taken batch by batch."""
        mean = self.mean
        return self._add(lambda x: measure(x - mean), "double")


@dataclass(frozen=True)
class Components:
    """Unit vectors of the highest variances (columns), those variances, and the variance over all dimensions."""

    vectors: np.ndarray
    variances: np.ndarray
    total: float


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def principal_components(rows: DistinctRows, count: int, exact: float = 1e-14) -> Components:
    """The components of the ``count`` highest variances above rounding errors, by bidiagonalisation.

    It ends when the wanted components no longer change and the variance that
    the vectors so far leave over is too small to hide another one; at the
    latest after as many steps as there are dimensions.
    """
    width, random = rows.width, np.random.default_rng(0)
    scatter = float(rows.total(lambda x: np.array([np.sum(x * x)]))[0]) if rows.n else 0.0
    if scatter == 0:
        return Components(np.zeros((width, 0)), np.zeros(0), 0.0)
    right = np.zeros((width, 0))      # V: orthonormal directions
    makers = np.zeros((width, 0))     # W: the left vectors are X W
    products = np.zeros((width, 0))   # the transposed rows times the left vectors
    diagonal, above = [], []
    vector = random.standard_normal(width)
    vector /= np.linalg.norm(vector)
    while True:
        maker = vector - makers @ (products.T @ vector)
        for _ in range(2):
            def turn(x: np.ndarray, maker=maker, makers=makers) -> np.ndarray:
                left = x @ maker
                return np.concatenate([[left @ left], (left @ x) @ makers, left @ x])

            sums = rows.total(turn)
            overlap, product = sums[1:-width], sums[-width:]
            length = np.sqrt(max(0.0, sums[0] - overlap @ overlap))
            clean = np.linalg.norm(overlap) <= 1e-10 * length
            maker, product = maker - makers @ overlap, product - products @ overlap
            if clean:
                break
        if length <= exact * np.sqrt(scatter):  # no variance this way
            length, maker, product = 0.0, np.zeros(width), np.zeros(width)
        else:
            maker, product = maker / length, product / length
        right = np.column_stack([right, vector])
        makers, products = np.column_stack([makers, maker]), np.column_stack([products, product])
        diagonal.append(length)
        step = len(diagonal)
        lefts, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
        following = _orthogonal(product - length * vector, right)
        norm = np.linalg.norm(following)
        wanted = min(count, step)
        hidden = scatter - np.sum(values**2)
        settled = np.all(norm * np.abs(lefts[-1, :wanted]) <= exact * values[0])
        if step == width or step >= count and settled and hidden < values[wanted - 1]**2 * (1 - 1e-6):
            break
        if norm <= exact * np.sqrt(scatter):  # these directions are closed: go on with a new one
            following, norm = _orthogonal(random.standard_normal(width), right), 0.0
        above.append(norm)
        vector = _orthogonal(following / np.linalg.norm(following), right)
        vector /= np.linalg.norm(vector)
    kept = min(count, int(np.sum(values**2 > 1e-12 * scatter)))
    return Components(right @ turned[:kept].T, values[:kept]**2 / rows.n, scatter / rows.n)


def whitened(vectors: DataFrame, count: int = 4, key: str = "vec_id", vector: str = "embedding",
             scale: int = 256) -> DataFrame:
    """Per usable vector and component: ``key, component, n, deviation, whitened, explained, identity_error``.

    Mean and components are those of the ``n`` distinct vectors, so copies
    don't count.  ``whitened`` is the centred vector's part along the component
    over its standard deviation, ``explained`` the component's share of all
    variance, and ``identity_error`` how far the covariance of the whitened
    distinct vectors is from the identity.  ``deviation`` is the exact sum of
    ``(n * x - S)^2`` over all dimensions, where S are the sums of the distinct
    vectors; null where it needs more than 64 bits.

    ``scaled_vectors`` says which rows are usable.  Repeated rows and null keys
    stay; other columns don't matter.  Components without variance aren't
    returned, so equal or single vectors give no rows, as does an empty table.
    """
    spark = vectors.sparkSession
    path = fresh_dir(spark, "scaled-vectors")
    scaled_vectors(vectors, key, vector, scale).write.parquet(path)
    usable = spark.read.parquet(path)
    first = usable.select(F.size("x")).first()
    rows = DistinctRows(usable, first[0] if first else 1)
    found = principal_components(rows, count)
    kept = len(found.variances)
    to_white = found.vectors / np.sqrt(found.variances)
    error = 0.0
    if kept:
        def moments(x: np.ndarray) -> np.ndarray:
            white = x @ to_white
            return np.concatenate([white.sum(0), (white.T @ white).ravel()])

        sums = rows.total(moments) / rows.n
        means = sums[:kept]
        error = float(np.abs(sums[kept:].reshape(kept, kept) - np.outer(means, means) - np.eye(kept)).max())
    n, sums, mean, shares = rows.n, rows.sums, rows.mean, found.variances / max(found.total, 1e-300)
    key_type = usable.schema[key].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not kept or not len(batch):
                continue
            x = _matrix(batch.column("x"))
            white = (x - mean) @ to_white
            rough = ((n * (x - mean))**2).sum(1).max()
            number = np.int64 if rough < 2.0**62 and n * float(np.abs(x).max()) < 2.0**62 else object
            apart = ((n * x.astype(number) - sums.astype(number))**2).sum(1)
            deviation = pa.array([d if d < 2**63 else None for d in apart.tolist()], pa.int64())
            each = np.repeat(np.arange(len(x)), kept)
            again = lambda values: pa.array(np.tile(values, len(x)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(each)), again(np.arange(1, kept + 1, dtype=np.int32)),
                 again(np.full(kept, n)), deviation.take(pa.array(each)), pa.array(white.ravel()), again(shares),
                 again(np.full(kept, error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, f"`{key}` {key_type}, component int, n long, deviation long, whitened double, "
                                      "explained double, identity_error double")
